"""Groups of near-identical documents, by MinHash bands, odd sketches and an exact check.

1. Every text becomes the set of its word shingles, and the set a short
   signature: band keys made of MinHash samples, and an odd sketch, a bitmap in
   which each sample flips one bit. Texts with equal sets share one node.
2. Nodes that agree in a band are compared by sketch: the number of differing
   bits estimates a high similarity well. Plausible links join nodes to
   candidate groups; nothing that could be similar is left apart.
3. Only the sets of candidate groups are gathered, and links are confirmed on
   the full sets. Large groups are cut into blocks that meet pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listkeeper.llm.components import connected_components
from listkeeper.llm.corpus import id_and_text
from listkeeper.llm.hashing import distinct_per_row, mix, shingle_hashes, word_hashes
from listkeeper.session import shared_dir

SAMPLES = 128
BANDS = 40
BAND_SAMPLES = 6
SKETCH_BITS = 256
#: How far below the threshold a sketch's estimate may lie; some five standard deviations.
SKETCH_MARGIN = 0.25
_BLOCK_MEMBERS = 1024
#: Shingles that one comparison block holds; 8 bytes each.
_BLOCK_SHINGLES = 2_000_000


@lru_cache(maxsize=1)
def _sampling() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20240131)
    factors = rng.integers(0, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)
    bands = np.stack([rng.permutation(SAMPLES)[:BAND_SAMPLES] for _ in range(BANDS)])
    return factors, bands


def _min_samples(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash samples of non-empty sets, one row each."""
    factors, _ = _sampling()
    out = np.full((len(sets), SAMPLES), 0xFFFFFFFF, np.uint32)
    for row, members in enumerate(sets):
        short = (members >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(short), 4096):
            products = factors[:, None] * short[None, at : at + 4096]
            np.minimum(out[row], products.min(axis=1), out=out[row])
    return out


def _signatures(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (one row of longs a set) and odd sketches (one row of four longs)."""
    _, bands = _sampling()
    wide = samples.astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(samples), BANDS))
    for k in range(BAND_SAMPLES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + wide[:, bands[:, k]])
    bits = mix(wide * np.uint64(0xD1342543DE82EF95) + np.arange(SAMPLES, dtype=np.uint64)) >> np.uint64(56)
    flips = np.zeros((len(samples), SKETCH_BITS), np.uint8)
    for k in range(SAMPLES):
        flips[np.arange(len(samples)), bits[:, k].astype(np.int64)] ^= 1
    return keys.view(np.int64), np.packbits(flips, axis=1).view(np.int64)


def _set_key(members: np.ndarray) -> int:
    """Names a set: equal sets have equal keys."""
    total = mix(members).sum(dtype=np.uint64) + np.uint64(len(members))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    return distinct_per_row(*shingle_hashes(*word_hashes(column), width))


def _signed(docs: DataFrame, width: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _shingle_sets(batch.column(1), width)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys, sketches = _signatures(_min_samples([sets[i] for i in full]))
            nodes = [_set_key(s) if len(s) else None for s in sets]
            at = np.zeros(len(sets) + 1, np.int32)
            at[np.array(full, int) + 1] = 1
            at = np.cumsum(at, dtype=np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(at * m.shape[1], pa.int32()), pa.array(m.ravel()))
                     for m in (keys, sketches)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(nodes, pa.int64()), *lists],
                ["doc_id", "n_shingles", "node", "bands", "sketch"])

    return docs.mapInArrow(
        sign, "doc_id long, n_shingles long, node long, bands array<long>, sketch array<long>")


def _candidate_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Links between nodes that share a band and whose sketches are close.

    Rows are dealt by ranges of band and node, so that a band shared by many
    nodes spreads over several tasks. The parts of such a band, and its blocks
    within a task, meet in a node that stands for the band itself.
    """
    floor = percent / 100 - SKETCH_MARGIN
    most = int(SKETCH_BITS / 2 * (1 - np.exp((floor - 1) * 4 * SAMPLES / SKETCH_BITS)))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for band, members, sketches, partial in _runs(batches):
            roots = _close_sketches(sketches, most)
            ends = [(members[i], members[r]) for i, r in enumerate(roots) if i != r]
            if partial:
                ends += [(members[r], band) for r in set(roots)]
            if ends:
                a, b = zip(*ends, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    dealt = (nodes.select(F.explode("bands").alias("band"), "node", "sketch")
             .repartitionByRange("band", "node").sortWithinPartitions("band", "node"))
    return dealt.mapInArrow(link, "a long, b long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    """The members of each band in blocks; ``partial`` if others may lie elsewhere."""
    held: list[tuple[int, np.ndarray, np.ndarray]] = []
    first = True
    for batch in batches:
        if not batch.num_rows:
            continue
        bands, members = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        sketches = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(bands), -1)
        cuts = [0, *(np.flatnonzero(bands[1:] != bands[:-1]) + 1), len(bands)]
        for s, e in zip(cuts[:-1], cuts[1:], strict=True):
            if held and held[0][0] != bands[s]:
                yield from _blocks(held, first)
                first, held = False, []
            held.append((int(bands[s]), members[s:e], sketches[s:e]))
            if sum(len(h[1]) for h in held) > 64 * _BLOCK_MEMBERS:
                yield from _blocks(held, True)
                first, held = True, []
    if held:
        yield from _blocks(held, True)


def _blocks(held: list, partial: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    members, sketches = np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])
    partial = partial or len(members) > _BLOCK_MEMBERS
    if len(members) > 1 or partial:
        for at in range(0, len(members), _BLOCK_MEMBERS):
            yield held[0][0], members[at : at + _BLOCK_MEMBERS], sketches[at : at + _BLOCK_MEMBERS], partial


def _close_sketches(sketches: np.ndarray, most: int) -> list[int]:
    """Each row's first connected row, by sketches that differ in ``most`` bits at most."""
    sketches = np.ascontiguousarray(sketches).view(np.uint64)
    roots = [-1] * len(sketches)
    for start in range(len(sketches)):
        if roots[start] >= 0:
            continue
        roots[start], waiting = start, [start]
        open_rows = np.array([i for i in range(start + 1, len(roots)) if roots[i] < 0], int)
        while waiting and len(open_rows):
            row = waiting.pop()
            near = np.bitwise_count(sketches[open_rows] ^ sketches[row]).sum(axis=1) <= most
            for i in open_rows[near].tolist():
                roots[i] = start
                waiting.append(i)
            open_rows = open_rows[~near]
    return roots


def _linked_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """Each set's first connected set, by 100 * intersection >= percent * union.

    Walks from set to set; each step counts common members with all sets not
    reached yet, through an index from member to sets.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(ranks, np.cumsum(sizes)[:-1])
    roots = np.full(len(sets), -1)
    order = np.argsort(ranks, kind="stable")
    index_ranks, index_owners = ranks[order], owners[order]
    starts = np.searchsorted(index_ranks, np.arange(ranks.max() + 2))
    left = indexed = len(sets)
    for first in range(len(sets)):
        if roots[first] >= 0:
            continue
        roots[first], waiting = first, [first]
        left -= 1
        while waiting and left:
            if left < indexed // 2:
                keep = roots[index_owners] < 0
                index_ranks, index_owners = index_ranks[keep], index_owners[keep]
                starts = np.searchsorted(index_ranks, np.arange(len(starts)))
                indexed = left
            one = waiting.pop()
            begin, end = starts[own[one]], starts[own[one] + 1]
            counts = end - begin
            places = np.arange(counts.sum()) + np.repeat(begin - np.cumsum(counts) + counts, counts)
            common = np.bincount(index_owners[places], minlength=len(sets))
            linked = (roots < 0) & (100 * common >= percent * (sizes + sizes[one] - common))
            for i in np.flatnonzero(linked).tolist():
                roots[i] = first
                waiting.append(i)
                left -= 1
    return roots.tolist()


def _confirmed_links(docs: DataFrame, nodes: DataFrame, groups: DataFrame, width: int,
                     percent: int) -> DataFrame:
    """Links within candidate groups, confirmed on the full shingle sets."""
    members = nodes.join(groups, "node").select("node", "root", "first_doc", "n_shingles")
    sizes = (members.groupBy("root").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("total"))
             .where("members > 1").select("root", F.ceil(F.col("total") / _BLOCK_SHINGLES).alias("parts")))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    wanted = members.join(sizes, "root").select(
        F.col("first_doc").alias("doc_id"), "node", "root", "parts", part.alias("part"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _shingle_sets(batch.column(0), width)
            right = [i for i, n in enumerate(batch.column(1).to_pylist()) if len(sets[i]) and _set_key(sets[i]) == n]
            columns = [batch.column(i).take(pa.array(right, pa.int64())) for i in (1, 2, 3, 4)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([sets[i].tobytes() for i in right], pa.binary())],
                ["node", "root", "parts", "part", "members"])

    sets = (docs.join(wanted, "doc_id").select("text", "node", "root", "parts", "part")
            .mapInArrow(gather, "node long, root long, parts long, part long, members binary"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("parts") - 1, F.lit(0)))).alias("other")
    blocks = sets.select("node", "root", "part", "members", other).select(
        "root", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "members")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, sets in _sorted_blocks(batches):
            ends = [(names[i], names[r]) for i, r in enumerate(_linked_sets(sets, percent)) if i != r]
            if ends:
                a, b = zip(*ends, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    keys = ["root", "low", "high"]
    return blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(confirm, "a long, b long")


def _sorted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    key, names, sets = None, [], []
    for batch in batches:
        columns = [batch.column(i).to_pylist() for i in range(5)]
        for root, low, high, node, members in zip(*columns, strict=True):
            if (root, low, high) != key:
                if len(names) > 1:
                    yield names, sets
                key, names, sets = (root, low, high), [], []
            names.append(node)
            sets.append(np.frombuffer(members, np.uint64))
    if len(names) > 1:
        yield names, sets


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each document's near-duplicate component.

    Words are runs without ASCII white space, with A-Z lower-cased. A text's
    set holds its distinct runs of ``width`` words; with fewer words, the whole
    sequence is its one member. Two documents are linked if 100 times the size
    of their sets' intersection is at least ``percent`` times that of their
    union.

    One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether
    that is its own). Texts without words, and null texts, are linked with
    nothing. Rows with a null id are kept and have a null component.
    """
    shared_dir(docs.sparkSession)
    docs = id_and_text(docs, id_col, text_col)
    signed = _signed(docs, width).checkpoint()
    nodes = (signed.where("node is not null and doc_id is not null").groupBy("node")
             .agg(F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n_shingles")))
    distinct = signed.where("node is not null and doc_id is not null").dropDuplicates(["node"])
    groups = connected_components(_candidate_links(distinct.select("node", "bands", "sketch"), percent))
    links = connected_components(_confirmed_links(docs, nodes, groups, width, percent))
    rooted = nodes.join(links, "node", "left").select(
        "node", "first_doc", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("least"))
    named = rooted.join(smallest, "root").select("node", "least")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
    return signed.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
