"""Document fingerprints by consistent weighted sampling.

A text is a weighted set: its two-word shingles with their counts. For each of
``SAMPLES`` draws every term gets a random arrival time that depends only on the
term, the draw and the term's weight level (built from two gamma variables and
a uniform one), and the earliest term is the sample. Two texts draw the same
sample with a probability equal to the generalised Jaccard similarity of their
weighted sets: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listkeeper.llm.corpus import id_and_text
from listkeeper.llm.hashing import mix, shingle_hashes, word_hashes

SAMPLES = 128
SHINGLE_WORDS = 2
_TERMS_AT_ONCE = 512
_LEVELS = 256
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: An odd multiplier for each sample.
_KEYS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


def _draws(terms: np.ndarray) -> np.ndarray:
    """64 random bits for every term and sample, one row a term."""
    out = terms[:, None] * _KEYS
    out ^= out >> np.uint64(32)
    out *= _STEP
    return out


def _exponential(bits: np.ndarray) -> np.ndarray:
    """Exponential variables that grow with the bits."""
    return -np.log1p(-((bits >> np.uint64(12)) + 0.5) * 2.0**-52)


def _arrivals(draws: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log arrival times and weight levels, one row a term.

    A gamma variable of shape two is a sum of two exponential ones, which a
    uniform variable splits. So ``rate``, ``offset`` and ``scale`` can be built
    such that a term of weight one arrives at ``_exponential(draws)``.
    """
    more = mix(draws + _STEP)
    single = _exponential(draws)
    scale = single + _exponential(more)
    below = _exponential(more << np.uint64(32))
    rate = below + np.log(scale / single)
    offset = below / rate
    level = np.floor(np.log(weights)[:, None] / rate + offset)
    return np.log(scale) - rate * (level - offset + 1), level


def _samples(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """64 bits for each sample that name the earliest term and its weight level."""
    once, heavy = terms[weights == 1], weights > 1
    first = np.full(SAMPLES, np.iinfo(np.uint64).max)
    for k in range(0, len(once), _TERMS_AT_ONCE):
        np.minimum(first, _draws(once[k : k + _TERMS_AT_ONCE]).min(axis=0), out=first)
    least = np.log(_exponential(first)) if len(once) else np.full(SAMPLES, np.inf)
    terms, weights = terms[heavy], weights[heavy]
    for k in range(0, len(terms), _TERMS_AT_ONCE):
        draws = _draws(terms[k : k + _TERMS_AT_ONCE])
        times, levels = _arrivals(draws, weights[k : k + _TERMS_AT_ONCE])
        at = times.argmin(axis=0), np.arange(SAMPLES)
        named = draws[at] + levels[at].astype(np.uint64) * _STEP
        first = np.where(times[at] < least, named, first)
        least = np.minimum(least, times[at])
    return first


def sample_codes(column: pa.Array) -> np.ndarray:
    """One byte for each sample, one row for each text."""
    hashes, at = shingle_hashes(*word_hashes(column), SHINGLE_WORDS)
    first = np.zeros((len(at) - 1, SAMPLES), np.uint64)
    for row in np.flatnonzero(np.diff(at)):
        first[row] = _samples(*np.unique(hashes[at[row] : at[row + 1]], return_counts=True))
    return (mix(first) >> np.uint64(56)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated generalised Jaccard similarity of rows of codes, 0 to 1.

    Unequal samples share a one-byte code now and then; their expected share is
    taken off.
    """
    equal = (a == b).mean(axis=-1)
    return np.clip((equal - 1 / _LEVELS) / (1 - 1 / _LEVELS), 0.0, 1.0)


def fingerprint_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hex) of every whole text, one row per input row.

    Texts that are equal, or differ only in white space or the case of A-Z,
    have equal fingerprints. A text without words, or a null one, has the
    fingerprint of the empty set.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = sample_codes(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c.tobytes().hex() for c in codes], pa.string())],
                ["doc_id", "fingerprint"])

    return id_and_text(docs, id_col, text_col).mapInArrow(sign, "doc_id long, fingerprint string")


def _with_successors(docs: DataFrame) -> DataFrame:
    """Rows dealt into id ranges, each range followed by the first row after it.

    Rows of a range are sorted by descending id (null ids last, ties by text).
    The driver sees one id per range. The last range is followed by the very
    first row.
    """
    spark = docs.sparkSession
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    cuts = docs.select(key.alias("key")).agg(
        F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10000)).first()[0] or []
    bounds = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))]) if cuts else F.array().cast("array<long>")
    placed = docs.select("doc_id", "text", key.alias("key")).withColumn(
        "part", F.size(F.filter(bounds, lambda c: c >= F.col("key"))))
    heads = sorted(((r["head"], r["part"]) for r in placed.groupBy("part").agg(F.max("key").alias("head")).collect()),
                   reverse=True)
    before = [(head, heads[i - 1][1]) for i, (head, _) in enumerate(heads)]
    guests = spark.createDataFrame(before, "key long, earlier int")
    copies = F.array_compact(F.array(
        F.struct(F.col("part"), F.lit(False).alias("guest")),
        F.when(F.col("earlier").isNotNull(), F.struct(F.col("earlier").alias("part"), F.lit(True).alias("guest")))))
    return (placed.join(F.broadcast(guests), "key", "left")
            .select("key", "doc_id", "text", F.explode(copies).alias("place"))
            .select("place.part", "place.guest", "key", "doc_id", "text")
            .repartition("part")
            .sortWithinPartitions("part", "guest", F.desc("key"), F.xxhash64("text"), "text"))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints recognise a text whose last third was replaced.

    The edited text keeps all but the last third of the code points and goes on
    with as many from the start of the next document (by descending id; the
    last document is followed by the first), or with all it has. One row per
    input row: ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints,
    and the likeness of the text's fingerprint to the edited text's
    (``near_edited``) and to the next document's (``near_next``). Null texts
    count as empty; two texts without words are alike, one with and one
    without are not.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            parts, guests, ids = (batch.column(i).to_pylist() for i in (0, 1, 3))
            texts = [t or "" for t in batch.column(4).to_pylist()]
            if held is not None:
                parts, guests, ids, texts = ([h, *x] for h, x in zip(held, (parts, guests, ids, texts), strict=True))
            held = parts[-1], guests[-1], ids[-1], texts[-1]
            rows = [i for i in range(len(ids) - 1) if not guests[i]]
            if rows:
                yield _compared(ids, texts, rows)

    columns = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
               "edited_fingerprint string, near_edited double, near_next double")
    return _with_successors(id_and_text(docs, id_col, text_col)).mapInArrow(compare, columns)


def _compared(ids: list, texts: list[str], rows: list[int]) -> pa.RecordBatch:
    cuts = [len(texts[i]) // 3 for i in rows]
    edited = [texts[i][: len(texts[i]) - n] + texts[i + 1][:n] for i, n in zip(rows, cuts, strict=True)]
    codes = sample_codes(pa.array(texts, pa.large_string()))
    edited_codes = sample_codes(pa.array(edited, pa.large_string()))
    at = np.array(rows)
    return pa.RecordBatch.from_arrays(
        [pa.array([ids[i] for i in rows], pa.int64()), pa.array([len(texts[i]) for i in rows], pa.int64()),
         pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
         pa.array([codes[i].tobytes().hex() for i in rows]), pa.array([c.tobytes().hex() for c in edited_codes]),
         pa.array(likeness(codes[at], edited_codes)), pa.array(likeness(codes[at], codes[at + 1]))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
