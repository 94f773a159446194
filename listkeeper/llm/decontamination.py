"""Documents that hold test items of a benchmark, word for word or edited.

Every run of four words of the test items is looked up in every document. Where one
occurs, the surrounding passage is aligned with the item word by word
(Smith-Waterman), so that replaced, added and missing words lower the score but
do not hide the copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listkeeper.llm.corpus import id_and_text
from listkeeper.llm.hashing import shingle_hashes, word_hashes

SEED_WORDS = 4
#: Words of test items that one pass over the documents carries.
WORDS_PER_PASS = 2_000_000
_MEMORY = 20_000


@dataclass
class _Items:
    """Test items as word hashes, with their n-grams as seeds in ascending order."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> _Items:
        hashes, rows = word_hashes(pa.array(texts, pa.large_string()))
        words = [hashes[a:b] for a, b in zip(rows[:-1], rows[1:], strict=True)]
        seeds, at = shingle_hashes(hashes, rows, SEED_WORDS)
        item = np.repeat(np.arange(len(ids)), np.diff(at))
        place = np.arange(len(seeds)) - at[item]
        usable = np.array([len(w) >= SEED_WORDS for w in words], bool)[item]
        order = np.argsort(seeds[usable], kind="stable")
        return cls(ids, words, *(x[usable][order] for x in (seeds, item, place)))


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: score as a share of the item's words, and the passage's span.

    An equal word counts 1; a replaced, added or missing one costs a half.
    """
    width = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    begins = width.copy()
    for word in item:
        step = np.where(passage == word, 1.0, -0.5)
        diagonal, above = row[:-1] + step, row[1:] - 0.5
        down = above > diagonal
        score = np.concatenate([[0.0], np.where(down, above, diagonal)])
        begin = np.concatenate([[0], np.where(down, begins[1:], begins[:-1])])
        fresh = score <= 0
        score[fresh], begin[fresh] = 0.0, width[fresh]
        slid = score + 0.5 * width
        source = np.maximum.accumulate(np.where(slid >= np.maximum.accumulate(slid), width, 0))
        row = slid[source] - 0.5 * width
        begins = np.where(row > 0, begin[source], width)
        row = np.maximum(row, 0.0)
        if row.max() > best:
            end = int(row.argmax())
            best, start = float(row[end]), int(begins[end])
    return (best / len(item), start, end) if best else (0.0, 0, 0)


def _hits(column: pa.Array, items: _Items) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, word place and seed index (first of equal ones) of every seed in the texts."""
    words, rows = word_hashes(column)
    grams, at = shingle_hashes(words, rows, SEED_WORDS)
    found = np.searchsorted(items.seeds, grams)
    found[found == len(items.seeds)] = 0
    hits = np.flatnonzero(items.seeds[found] == grams) if len(items.seeds) else np.zeros(0, int)
    row = np.searchsorted(at, hits, "right") - 1
    return words, rows, row, hits - at[row], found[hits]


def _passes(items: DataFrame, item_id: str, text_col: str) -> Iterator[_Items]:
    """The test items in blocks of bounded size."""
    sized = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(text_col).alias("text")).where(
        "item_id is not null and text is not null")
    total = sized.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = int(total // (4 * WORDS_PER_PASS)) + 1
    for block in range(blocks):
        rows = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect() if total else []
        yield _Items.of([r["item_id"] for r in rows], [r["text"] for r in rows])


def find_contamination(docs: DataFrame, items: DataFrame, min_score: float = 0.5, id_col: str = "doc_id",
                       text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every document that holds a test item, with the item and the passage.

    One row per document row and item: ``doc_id``, ``item_id``, ``score`` (1 for
    an exact copy), ``first_word`` and ``last_word`` of the aligned passage.
    Items with fewer than four words identify nothing and are passed over, as
    are null ids and texts. Test items travel to the tasks in blocks of bounded
    size, each with a pass of its own over the documents.
    """
    docs = id_and_text(docs, id_col, text_col).where("doc_id is not null and text is not null")
    found = None
    for items_block in _passes(items, item_id, item_text):
        part = _aligned(docs, items_block, min_score)
        found = part if found is None else found.unionByName(part)
    return found


def without_contamination(docs: DataFrame, items: DataFrame, min_score: float = 0.5, id_col: str = "doc_id",
                          text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs``, all columns, without the rows that hold a test item.

    Rows are judged where they are read, so nothing is shuffled. Null texts stay.
    """
    place = docs.columns.index(text_col)
    for block in _passes(items, item_id, item_text):
        docs = docs.mapInArrow(_filter_with(block, place, min_score), docs.schema)
    return docs


def _filter_with(items: _Items, place: int, min_score: float) -> Callable:
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            keep[[row for row, *_ in _contained(batch.column(place), items, min_score, known)]] = False
            yield batch.filter(pa.array(keep))

    return clean


def _aligned(docs: DataFrame, items: _Items, min_score: float) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            out = _contained(batch.column(1), items, min_score, known)
            rows, *columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                ["doc_id", "item_id", "score", "first_word", "last_word"])

    return docs.mapInArrow(align, "doc_id long, item_id long, score double, first_word long, last_word long")


def _contained(column: pa.Array, items: _Items, min_score: float, known: dict) -> list[tuple[int, int, float, int, int]]:
    """Row, item, score and span of every test item that a text of the column holds."""
    words, rows, row, place, seed = _hits(column, items)
    candidates: dict[tuple[int, int], list[int]] = {}
    for r, p, s in zip(row.tolist(), place.tolist(), seed.tolist(), strict=True):
        value = items.seeds[s]
        while s < len(items.seeds) and items.seeds[s] == value:
            candidates.setdefault((r, int(items.item[s])), []).append(p - int(items.place[s]))
            s += 1
    found = ((r, items.ids[i], *_best_passage(words[rows[r] : rows[r + 1]], items.words[i], i, starts, min_score, known))
             for (r, i), starts in candidates.items())
    return [f for f in found if f[2] >= min_score]


def _best_passage(words: np.ndarray, item: np.ndarray, number: int, starts: list[int], min_score: float,
                  known: dict) -> tuple[float, int, int]:
    """The best alignment near the places where a seed puts the item's start.

    An alignment scores at most the share of the item's words that the passage
    has at all, so passages with too few of them are not aligned.
    """
    slack = max(4, len(item) // 4)
    best, covered = (0.0, 0, 0), None
    for start in sorted(set(starts)):
        if covered is not None and start - covered <= slack // 2:
            continue
        covered = start
        low = max(0, start - slack)
        passage = words[low : max(0, start) + len(item) + 2 * slack]
        key = number, passage.tobytes()
        if key not in known:
            if len(known) > _MEMORY:
                known.clear()
            shared = np.isin(item, passage).mean()
            known[key] = alignment(item, passage) if shared >= min_score else (0.0, 0, 0)
        score, first, end = known[key]
        if score > best[0]:
            best = score, low + first, low + end - 1
    return best
