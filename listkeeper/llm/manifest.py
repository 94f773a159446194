"""Merkle manifest of a dataset: one root digest, and a short proof for every row.

Rows are leaves, ranked by id within their group. Runs of ``fanout`` neighbours
are hashed together, level by level, up to one digest for each group, and the
groups' digests likewise up to the root. What the store keeps are records from a
digest to the digests it was made of, in pages that span several levels: a page
is one task's work and holds at most ``fanout ** levels`` leaves, however large
a group is. A proof is found from the root down: the digits of a row's rank say
which child to follow, and the children passed by are the proof. A row's own
digest, hashed with them from the bottom up, must give the root again.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listkeeper.session import fresh_run_dir

_HEX = 64
#: Rows of a table of sorted runs that may be sent to every task.
_SENT_ROWS = 100_000
_PATH = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (hex) of the values, each with its length in bytes; null differs from every text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest gives together with its proof."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 (hex) of a proof's digests, from the leaf's level upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


@dataclass
class _Forest:
    """Trees over ranked nodes, stored as pages; ``levels`` go from the leaves upwards."""

    nodes: DataFrame
    levels: list[DataFrame]
    tops: DataFrame


class MerkleManifest:
    """The stored manifest of ``leaves`` and the proofs of all its rows.

    ``leaves`` has ``tree`` (the group, null allowed), ``id`` and ``digest``;
    other columns are kept. Leaves ascend by id (null first, ties by digest, so
    that repeated rows are leaves of their own), groups by name (null first,
    then by UTF-8 bytes). A run's last nodes may be fewer than ``fanout``; one
    alone is hashed too, unless it is the only node left.
    """

    def __init__(self, leaves: DataFrame, fanout: int = 2, levels: int = 12) -> None:
        self.spark = leaves.sparkSession
        self.fanout, self.size = fanout, fanout**levels
        self.height = levels
        self.folder = fresh_run_dir(self.spark, "manifest")
        name = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))
        self.groups = self._grown(leaves.withColumn("tree", name), ["tree", "id", "digest"], "groups")
        subroots = self.groups.tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
        self.whole = self._grown(subroots, ["tree", "name"], "whole")
        top = self.whole.tops.first()
        #: The dataset's digest; None for an empty one.
        self.root = top["digest"] if top else None

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _ranked(self, nodes: DataFrame, order: list[str], name: str) -> DataFrame:
        """``nodes`` with their rank within the tree and the tree's ``total``, without a global window.

        Sorted ranges are numbered by place; what lies before each range within
        its tree comes from one row per range and tree.
        """
        spread = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
        placed = self._stored(spread.withColumn("place", F.monotonically_increasing_id()), name).withColumn(
            "part", F.shiftright("place", 33))
        runs = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("size"))
        tree = Window.partitionBy("tree")
        before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        runs = self._stored(runs.select(
            "tree", "part", (F.sum("size").over(before) - F.col("size") - F.col("first")).alias("shift"),
            F.sum("size").over(tree).alias("total")), f"{name}-runs")
        if runs.count() <= _SENT_ROWS:
            runs = F.broadcast(runs)
        return placed.join(runs, ["tree", "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop(
            "place", "part", "shift")

    def _grown(self, leaves: DataFrame, order: list[str], name: str) -> _Forest:
        fanout, size, height = self.fanout, self.size, self.height

        def page(table: pa.Table) -> pa.Table:
            ranks = table.column("rank").to_numpy()
            nodes = table.column("digest").take(pa.array(ranks.argsort())).to_pylist()
            tree, number, total = (table.column(c)[0].as_py() for c in ("tree", "page", "total"))
            parents, children, grown = [], [], 0
            while len(nodes) > 1 if total <= size else grown < height:
                runs = ["".join(nodes[k : k + fanout]) for k in range(0, len(nodes), fanout)]
                nodes = [hashlib.sha256(run.encode()).hexdigest() for run in runs]
                parents += nodes
                children += runs
                grown += 1
            return pa.table({"tree": [tree], "page": [number], "total": [total], "digest": nodes, "height": [grown],
                             "parents": pa.array([parents], pa.list_(pa.string())),
                             "children": pa.array([children], pa.list_(pa.string()))})

        ranked = self._ranked(leaves, order, name)
        nodes, levels = ranked.select("tree", "rank", "total", "digest"), []
        while True:
            paged = nodes.withColumn("page", F.floor(F.col("rank") / size))
            pages = self._stored(paged.groupBy("tree", "page").applyInArrow(
                page, "tree string, page long, total long, digest string, height long, "
                      "parents array<string>, children array<string>"), f"{name}-{len(levels)}")
            levels.append(pages)
            nodes = pages.select("tree", F.col("page").alias("rank"), F.ceil(F.col("total") / size).alias("total"), "digest")
            if (pages.agg(F.max("total")).first()[0] or 0) <= size:
                return _Forest(ranked, levels, nodes.select("tree", "digest"))

    def _descended(self, forest: _Forest, tops: DataFrame, requests: DataFrame) -> DataFrame:
        """``requests`` (rows of the forest's nodes) with ``path`` and ``subroot`` of ``tops`` carried down.

        Each level asks for the pages that the level below needs, once each, by
        their digest. Steps of a path go from the top to the leaf.
        """
        fanout = self.fanout

        def follow(asked: pa.Table, pages: pa.Table) -> pa.Table:
            if not asked.num_rows or not pages.num_rows:
                return asked.slice(0, 0).append_column("found", pa.array([], pa.string())).append_column(
                    "path", pa.array([], pages.schema.field("path").type)).append_column("subroot", pa.array([], pa.string()))
            known = pages.slice(0, 1).to_pylist()[0]
            records = dict(zip(known["parents"], known["children"], strict=True))
            found, paths = [], []
            for rank in asked.column("rank").to_pylist():
                node, path = known["digest"], list(known["path"])
                for level in range(known["height"] - 1, -1, -1):
                    children, at = records[node], rank // fanout**level % fanout * _HEX
                    path.append({"left": children[:at], "right": children[at + _HEX :]})
                    node = children[at : at + _HEX]
                found.append(node)
                paths.append(path)
            return (asked.append_column("found", pa.array(found, pa.string()))
                    .append_column("path", pa.array(paths, pages.schema.field("path").type))
                    .append_column("subroot", pa.array([known["subroot"]] * len(found), pa.string())))

        known = tops.withColumn("page", F.lit(0).cast("long"))
        for depth in range(len(forest.levels) - 1, -1, -1):
            asked = requests
            if depth:
                asked = requests.select("tree", F.floor(F.col("rank") / self.size**depth).alias("rank")).distinct()
            asked = asked.withColumn("page", F.floor(F.col("rank") / self.size))
            records = forest.levels[depth].select("digest", "height", "parents", "children").dropDuplicates(["digest"])
            pages = known.join(records, "digest")
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in asked.schema)
            reached = asked.groupBy("tree", "page").cogroup(pages.groupBy("tree", "page")).applyInArrow(
                follow, f"{schema}, found string, path {_PATH}, subroot string")
            known = reached.select("tree", F.col("rank").alias("page"), F.col("found").alias("digest"), "path", "subroot")
        return reached

    def proofs(self) -> DataFrame:
        """All leaves with ``subroot``, ``root`` and ``path``, the proof from the leaf upwards.

        A step of the path has the digests to the ``left`` and ``right`` of the
        node in its run. ``found`` is the leaf that the descent ended at.
        """
        whole = self.whole.tops.select("tree", "digest", F.array().cast(_PATH).alias("path"), F.lit("").alias("subroot"))
        subroots = self._descended(self.whole, whole, self.whole.nodes).select(
            F.col("name").alias("tree"), F.col("found").alias("digest"), "path", F.col("found").alias("subroot"))
        leaves = self._descended(self.groups, subroots, self.groups.nodes)
        return leaves.withColumn("path", F.reverse("path")).withColumn("root", F.lit(self.root).cast("string")).withColumn(
            "tree", F.when(F.col("tree") != "", F.col("tree").substr(F.lit(2), F.length("tree")))).drop("page", "rank", "total")


def audit_copies(docs: DataFrame, received: dict[str, Column], fanout: int = 2, levels: int = 12) -> DataFrame:
    """Whether every row, as received, still is the one that the manifest of ``docs`` was made of.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``;
    ``received`` gives the columns whose values arrived otherwise. One row per
    document: ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root``,
    ``proof_sha256``, ``folded_root`` (the root that the received row gives) and
    ``verified``. An empty table gives no rows.
    """
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    leaves = docs.select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("id"), leaf_digest(*map(F.col, fields)).alias("digest"),
        leaf_digest(*[received.get(c, F.col(c)) for c in fields]).alias("received"))
    found = MerkleManifest(leaves, fanout, levels).proofs()
    root = folded(F.col("received"), F.col("path"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        path_digest(F.col("path")).alias("proof_sha256"), root.alias("folded_root")).withColumn(
            "verified", F.col("folded_root") == F.col("root"))
