"""URL rules by host and path, looked up in a cascade of Bloom filters.

A rule such as ``example.com/en/`` fits a host, all its subdomains and every
path that starts with the rule's. A url can only fit a few keys: for each number
of host labels and each path length that some rule has, one ending of its host
with one beginning of its path. Those keys of all urls are the whole universe of
questions, so the filters can be made exact for it: the first one holds the
rules' keys, the next one the other keys that slip through the first, then the
rules' keys that slip through the second, and so on until nothing does.

The filters' size follows the number of rules: the first filter is the larger
the more other keys there are, but only by their logarithm, and it lets through
about as many of them as there are rules. Long lists of rules are dealt over
several cascades, so that none outgrows ``max_bytes``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listkeeper.llm.hashing import mix
from listkeeper.session import fresh_run_dir, shared_dir

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hash functions of every filter after the first; one key in eight slips through.
_LATER_HASHES = 3


@dataclass
class BloomFilter:
    """Bits set by the hashes of the encoded keys; ``salt`` makes each filter err on other keys."""

    bits: np.ndarray
    hashes: int
    salt: int

    @staticmethod
    def words_for(keys: int, hashes: int) -> int:
        """64-bit words that keep half of the bits unset."""
        return math.ceil(keys * hashes / math.log(2) / 64) + 1

    def places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bit numbers of keys given by two 64-bit hashes, one row for each hash function."""
        turn = np.uint64((2 * self.salt + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        start, step = mix(a.view(np.uint64) ^ turn), mix(b.view(np.uint64) + turn) | np.uint64(1)
        rounds = np.arange(self.hashes, dtype=np.uint64)[:, None]
        return mix(start + rounds * step) % np.uint64(64 * len(self.bits))

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        places = self.places(a, b)
        return ((self.bits[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=0)


@dataclass
class FilterCascade:
    """Exact membership for every key of the universe it was built over."""

    levels: list[BloomFilter]

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """A key's first filter that lacks it tells: the odd ones in the row hold listed keys."""
        found = np.full(len(a), len(self.levels) % 2 == 1)
        open_ = np.arange(len(a))
        for depth, level in enumerate(self.levels):
            inside = level.holds(a[open_], b[open_])
            found[open_[~inside]] = depth % 2 == 1
            open_ = open_[inside]
        return found


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")]


def _encoded(keys: DataFrame, count: int, hashes: int, salt: int) -> BloomFilter:
    """A filter that holds ``keys``; tasks set bits, and only its words reach the driver."""
    found = BloomFilter(np.zeros(BloomFilter.words_for(count, hashes), np.uint64), hashes, salt)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = found.places(*(np.asarray(c, np.int64) for c in batch.columns)).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array((places >> np.uint64(6)).astype(np.int64)),
                 pa.array((np.uint64(1) << (places & np.uint64(63))).view(np.int64))], ["word", "bits"])

    table = keys.mapInArrow(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    found.bits[table.column("word").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return found


def _slipping(keys: DataFrame, level: BloomFilter) -> DataFrame:
    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(level.holds(*(np.asarray(c, np.int64) for c in batch.columns))))

    return keys.mapInArrow(passing, keys.schema)


def build_cascade(listed: DataFrame, universe: DataFrame) -> FilterCascade:
    """The cascade that tells the keys of ``listed`` from all others in ``universe``.

    Both have one column ``key``; null keys are ignored, repeated ones count
    once. Keys are told apart by 128 bits of hash. Without listed keys the
    cascade holds nothing.
    """
    shared_dir(listed.sparkSession)
    inside, outside = (df.where("key is not null").select(*_hashes(F.col("key"))) for df in (listed, universe))
    inside = inside.distinct().checkpoint()
    count = inside.count()
    if not count:
        return FilterCascade([])
    hashes = max(_LATER_HASHES, math.ceil(math.log2(max(1, outside.count()) / count)))
    levels = [_encoded(inside, count, hashes, 0)]
    # Listed keys may be most of what passes: they are counted once before they are taken out.
    encoded, others = _slipping(outside, levels[0]).distinct().join(inside, ["a", "b"], "left_anti").checkpoint(), inside
    while count := encoded.count():
        levels.append(_encoded(encoded, count, _LATER_HASHES, len(levels)))
        encoded, others = _slipping(others, levels[-1]).checkpoint(), encoded
    return FilterCascade(levels)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    return (_lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _candidate_keys(shapes: list[tuple[int, int]]) -> Column:
    """Keys that ``host`` and ``path`` can fit, longest first, for rules of these shapes."""
    known = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(m).alias("chars")) for n, m in shapes])
    host, path = F.col("host"), F.col("path")
    dots = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit("")))

    def key(shape: Column) -> Column:
        ending = F.call_function("substring_index", host, F.lit("."), -shape["labels"])
        return F.concat(ending, path.substr(F.lit(1), shape["chars"]))

    fitting = F.filter(known, lambda s: (dots >= s["labels"] - 1) & (F.length(path) >= s["chars"]))
    by_length = F.array_sort(F.transform(fitting, lambda s: F.struct(F.length(key(s)).alias("n"), key(s).alias("key"))))
    return F.transform(F.reverse(by_length), lambda k: k["key"])


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = ALLOW, max_bytes: int = 64 << 20,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``rules`` has ``rule`` (a host, then a path prefix from the first slash on)
    and ``verdict`` (``allow`` or ``block``). The longest rule that fits a url
    decides, of equally long ones the last in code-point order; a rule given
    with both verdicts blocks. Urls that no rule fits have a null rule and the
    verdict ``unlisted``. Null urls and those without a host fit no rule.
    ``max_bytes`` bounds the first filter of each cascade, by far the largest.
    """
    host = F.substring_index("rule", "/", 1)
    listed = (rules.where("rule is not null and verdict is not null")
              .select(F.concat(_lower_ascii(host), F.col("rule").substr(F.length(host) + 1, F.length("rule"))).alias("key"),
                      (F.col("verdict") == BLOCK).alias("blocks"), F.size(F.split(host, "[.]")).alias("labels"),
                      (F.length("rule") - F.length(host)).alias("chars"))
              .groupBy("key").agg(*[F.max(c).alias(c) for c in ("blocks", "labels", "chars")]))
    shapes = sorted((r["labels"], r["chars"]) for r in listed.select("labels", "chars").distinct().collect())
    host, path = split_url(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    if not shapes:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))
    keys = urls.select(F.explode(_candidate_keys(shapes)).alias("key"))
    judged = urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))
    parts = math.ceil(listed.count() * 64 / 8 / max_bytes)
    folder = fresh_run_dir(pages.sparkSession, "urls")
    for part in range(parts):
        def mine(df: DataFrame, part: int = part) -> DataFrame:
            return df.where(F.pmod(F.xxhash64(F.lit(2), "key"), F.lit(parts)) == part)

        own = mine(listed)
        ruled = build_cascade(own.select("key"), mine(keys))
        # Only keys of rules are asked for their verdict, so they are this cascade's universe.
        blocked = build_cascade(own.where("blocks").select("key"), own.select("key"))
        judged = _looked_up(judged, shapes, ruled, blocked)
        if parts > 1:
            judged.write.parquet(f"{folder}/{part}")
            judged = pages.sparkSession.read.parquet(f"{folder}/{part}")
    return judged


def _looked_up(urls: DataFrame, shapes: list[tuple[int, int]], ruled: FilterCascade, blocked: FilterCascade) -> DataFrame:
    """``urls`` with the longest rule that the cascade holds, where it beats the one found before."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(np.asarray(batch.column("keys").offsets))
            keys = batch.column("keys").flatten()
            a, b = (np.asarray(batch.column(c).flatten(), np.int64) for c in "ab")
            fits = np.flatnonzero(ruled.holds(a, b))
            rows, first = np.unique(np.repeat(np.arange(len(sizes)), sizes)[fits], return_index=True)
            chosen = fits[first]
            blocks = blocked.holds(a[chosen], b[chosen])
            rules, verdicts = batch.column("rule").to_pylist(), batch.column("verdict").to_pylist()
            for row, rule, block in zip(rows, keys.take(pa.array(chosen)).to_pylist(), blocks, strict=True):
                if rules[row] is None or (len(rule), rule) > (len(rules[row]), rules[row]):
                    rules[row], verdicts[row] = rule, BLOCK if block else ALLOW
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], names)

    names = ["page_id", "host", "path", "rule", "verdict"]
    with_keys = urls.select(*names, _candidate_keys(shapes).alias("keys")).select(
        "*", F.transform("keys", lambda k: _hashes(k)[0]).alias("a"), F.transform("keys", lambda k: _hashes(k)[1]).alias("b"))
    return with_keys.mapInArrow(look, urls.schema)
