"""Byte-level BPE encoding and decoding from a local rank file."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from listkeeper.llm.corpus import id_and_text
from listkeeper.llm.pretokens import SPLIT_PATTERN, safe_sections

#: The library's pattern engine overflows its stack on far longer runs of white space.
_LONG_BLANK = re.compile(r"\s{10000}")
_ROWS_AT_ONCE = 200


def read_ranks(path: str) -> bytes:
    """The rank file's content: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> ByteCodec:
    """The codec of a rank file, built once per Python process."""
    return ByteCodec(rank_file)


class ByteCodec:
    """Encodes texts to token ids and ids back to the exact bytes."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        build = {"mergeable_ranks": ranks, "special_tokens": {}}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, **build)
        self.one_piece = tiktoken.Encoding("piece", pat_str=r"[\s\S]+", **build)
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.decimal = [str(i) for i in range(max(ranks.values(), default=0) + 1)]

    def encode_sections(self, text: str) -> Iterator[list[int]]:
        """Token ids of consecutive sections of a text, for texts of any length."""
        for section in safe_sections(text):
            if len(section) >= 10000 and _LONG_BLANK.search(section):
                yield [i for p in self.pieces.findall(section) for i in self.one_piece.encode_ordinary(p)]
            else:
                yield self.encoding.encode_ordinary(section)

    def encode(self, text: str) -> list[int]:
        return [i for ids in self.encode_sections(text) for i in ids]

    def decode(self, ids: list[int]) -> bytes:
        return self.encoding.decode_bytes(ids)


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, checked by decoding them again.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids`` and ``exact``,
    whether the ids decode to the text's own bytes. An empty text has no ids; a
    null text has null ids and counts 0 tokens.
    """
    ranks = read_ranks(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks)
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS_AT_ONCE):
                batch = whole.slice(at, _ROWS_AT_ONCE)
                texts = batch.column(1).to_pylist()
                ids = [None if t is None else bpe.encode(t) for t in texts]
                exact = [t is None or bpe.decode(i) == t.encode() for t, i in zip(texts, ids, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(i or ()) for i in ids], pa.int64()),
                     pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())],
                    ["doc_id", "n_tokens", "ids", "exact"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        encode, "doc_id long, n_tokens long, ids array<int>, exact boolean")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and the exact bytes that an ``ids`` array stands for; null stays null."""
    ranks = read_ranks(ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks)
        for batch in batches:
            data = [None if (ids := x.as_py()) is None else bpe.decode(ids) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())],
                                             ["doc_id", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, data binary")


def round_trip_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text; keep counts and digests instead of the ids.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by commas), ``decoded_sha256`` (of the decoded bytes)
    and ``exact``, whether these are the text's own bytes. A null text counts
    as an empty one. Long texts pass through in sections, so memory stays
    bounded.
    """
    ranks = read_ranks(ranks_path)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks)
        for batch in batches:
            rows = [_digest(bpe, t.as_py() or "") for t in batch.column(1)]
            counts, ids, decoded, exact = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string()), pa.array(exact, pa.bool_())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "exact"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, exact boolean")


def _digest(bpe: ByteCodec, text: str) -> tuple[int, str, str, bool]:
    id_hash, data_hash, count = hashlib.sha256(), hashlib.sha256(), 0
    for ids in bpe.encode_sections(text):
        if ids:
            joined = ",".join(map(bpe.decimal.__getitem__, ids))
            id_hash.update((("," if count else "") + joined).encode())
            data_hash.update(bpe.decode(ids))
            count += len(ids)
    decoded = data_hash.hexdigest()
    return count, id_hash.hexdigest(), decoded, decoded == hashlib.sha256(text.encode()).hexdigest()
