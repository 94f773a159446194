"""Token counts of whole texts, with a shortcut for words that are one token.

Most pieces of ordinary text are entries of the vocabulary. Which entries
encode alone as exactly one token is proved once, before the job starts, by
encoding every entry. The tasks then count matching pieces by a set lookup and
run the merges only for the rest.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from listkeeper.llm.corpus import id_and_text
from listkeeper.llm.pretokens import SPLIT_PATTERN, safe_sections

_CACHE_ENTRIES = 500_000
#: Three or more blanks in a row can form pieces across single spaces.
_BLANK_RUN = re.compile(r"\s \s")
#: Characters whose class may differ between Unicode versions; their units go to the tokenizer whole.
_UNUSUAL = re.compile("[^\x00-\x7e\u00a0-\u024f\u0391-\u03a1\u03a3-\u03ff\u0400-\u0481\u2010-\u2027\u3041-\u3096\u4e00-\u9fa5\uac00-\ud7a3]")


def _byte_symbols() -> dict[int, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 0x100 + i for i, b in enumerate(hidden)}


_BYTE_SYMBOLS = _byte_symbols()


def single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """The strings that are one piece and encode to exactly one token."""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ids = [i for t, i in tokenizer.get_vocab(with_added_tokens=False).items() if t not in special]
    strings = [s for s in tokenizer.decode_batch([[i] for i in ids]) if s and "�" not in s]
    pieces = regex.compile(SPLIT_PATTERN)
    strings = [s for s in strings if pieces.fullmatch(s) and pieces.match(s).end() == len(s)]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1)


def _check_supported(tokenizer_json: str) -> None:
    spec = json.loads(tokenizer_json)
    split = spec.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True)
    if spec.get("normalizer") or not plain or split.get("add_prefix_space"):
        raise ValueError("only byte-level BPE files without normaliser or prefix space are supported")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec.get("added_tokens", [])):
        raise ValueError("added tokens that take in surrounding text are not supported")


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str, whole: frozenset[str]) -> TokenCounter:
    return TokenCounter(tokenizer_json, whole)


class TokenCounter:
    """Counts tokens of texts in one Python process.

    A space after any other character starts a new piece, so a text falls into
    units at its single spaces, each counted on its own. Units repeat a lot;
    their counts are remembered, up to a bound.
    """

    def __init__(self, tokenizer_json: str, whole: frozenset[str]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.whole = whole
        self.known: dict[str, int] = {}
        self.pieces = regex.compile(SPLIT_PATTERN)
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()),
                         key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(self._section(s) for part in parts for s in safe_sections(part))

    def _section(self, text: str) -> int:
        if _BLANK_RUN.search(text):
            return self._unit(text)
        first, *units = text.split(" ")
        if len(self.known) > _CACHE_ENTRIES:
            self.known.clear()
        known = self.known
        for unit in units:
            if unit not in known:
                known[unit] = self._unit(" " + unit)
        return self._unit(first) + sum(map(known.__getitem__, units))

    def _unit(self, text: str) -> int:
        if text in self.whole:
            return 1
        if _UNUSUAL.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        return sum(1 if piece in self.whole else
                   len(self.merge(piece.encode().decode("latin-1").translate(_BYTE_SYMBOLS)))
                   for piece in self.pieces.findall(text))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count of every row's whole text, as the tokenizer file defines it.

    Begin and end markers are not added; the strings of special tokens inside
    a text count as those tokens. One row per input row (repeated rows repeat):
    ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``. A null
    text counts as an empty one, with no tokens; a null id stays null.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    _check_supported(spec)
    whole = single_token_strings(Tokenizer.from_str(spec))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(spec, whole)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    sized = id_and_text(docs, id_col, text_col).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
