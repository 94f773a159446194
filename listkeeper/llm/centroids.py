"""k-means over integer vectors, with a vantage-point tree to find the nearest centroid.

Every round builds a tree over the centroids and sends it to the tasks. A vector
visits the tree's nodes best first: it measures its distance to the node's
centroid, learns from it how near the centroids on either side of the node's
radius can be, and stops once no open node can hold a nearer or an equally near
one. Distances are exact integers, so results don't depend on how the vectors
are partitioned; each task hands on one sum for each centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listkeeper.session import fresh_run_dir

#: Larger components could overflow a 64-bit distance.
_LARGEST = 1 << 26
_ROWS_AT_ONCE = 4096
#: Cells of the table of open nodes that a batch keeps.
_CELLS_AT_ONCE = 1 << 22
_FARTHEST = np.iinfo(np.int64).max


@dataclass
class VantageTree:
    """Nodes in preorder, the root first; every node is one centroid.

    ``near`` and ``far`` are the two subtrees' roots (-1 for none) and ``spans``
    the least and the greatest distance from the node to the centroids in each.
    """

    centroids: np.ndarray
    node: np.ndarray
    near: np.ndarray
    far: np.ndarray
    spans: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> VantageTree:
        count = len(centroids)
        tree = cls(centroids, *(np.full(count, -1) for _ in range(3)), np.zeros((count, 2, 2)))
        waiting, used = [(np.arange(count), None)], 0
        while waiting:
            members, parent = waiting.pop()
            at, used = used, used + 1
            if parent is not None:
                parent[0][parent[1]] = at
            # The vantage point is the member farthest from the first one: it splits the rest best.
            first = _squares(centroids[members], centroids[members[0]])
            point = members[first.argmax()]
            tree.node[at] = point
            rest = members[members != point]
            distances = np.sqrt(_squares(centroids[rest], centroids[point]).astype(float))
            order = distances.argsort(kind="stable")
            half = (len(rest) + 1) // 2
            for side, (child, part) in enumerate(((tree.near, order[:half]), (tree.far, order[half:]))):
                if len(part):
                    tree.spans[at, side] = distances[part[0]], distances[part[-1]]
                    waiting.append((rest[part], (child, at)))
        return tree

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid (the smallest of equally near ones) and the squared distance."""
        step = max(1, min(_ROWS_AT_ONCE, _CELLS_AT_ONCE // len(self.node)))
        parts = [self._search(vectors[k : k + step]) for k in range(0, len(vectors), step)]
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(column) for column in zip(*parts, strict=True))

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best, least = np.full(len(vectors), len(self.node)), np.full(len(vectors), _FARTHEST)
        # Least distance that the centroids below each open node can have; infinite where closed.
        bounds = np.full((len(vectors), len(self.node)), np.inf)
        bounds[:, 0] = 0.0
        active = np.arange(len(vectors))
        while len(active):
            at = bounds[active].argmin(axis=1)
            # Equally near centroids must be seen too, and a root may be rounded: the radius is inclusive.
            reach = np.sqrt(least[active].astype(float)) * (1 + 1e-9) + 1e-6
            going = bounds[active, at] <= reach
            active, at = active[going], at[going]
            if not len(active):
                break
            bounds[active, at] = np.inf
            number = self.node[at]
            squares = _squares(vectors[active], self.centroids[number])
            better = (squares < least[active]) | ((squares == least[active]) & (number < best[active]))
            best[active[better]], least[active[better]] = number[better], squares[better]
            distance = np.sqrt(squares.astype(float))
            for side, child in enumerate((self.near[at], self.far[at])):
                has = child >= 0
                low, high = self.spans[at[has], side].T
                gap = np.maximum(np.maximum(distance[has] - high, low - distance[has]), 0.0)
                bounds[active[has], child[has]] = gap
        return best, least


def _squares(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    difference = vectors - others
    return np.einsum("ij,ij->i", difference, difference)


def whole_vectors(vectors: DataFrame, size: int, scale: int, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``cells``: each component times ``scale``, rounded down.

    Vectors of another length, and those with a null, infinite or NaN component
    or one beyond 2**26 after scaling, are left out.
    """
    usable = F.col(vector_col)
    cells = F.transform(usable, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(usable, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < _LARGEST))
    return vectors.where((F.size(usable) == size) & finite).select(
        F.col(id_col).alias("vec_id"), cells.cast("array<int>").alias("cells"))


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(-1, size)


def _moved(cells: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; one without vectors stays."""
    tree, (count, size) = VantageTree.over(centroids), centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), size)
            cluster, _ = tree.nearest(vectors)
            np.add.at(sums, cluster, vectors)
            members += np.bincount(cluster, minlength=count)
        used = np.flatnonzero(members)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(members[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            ["cluster", "members", "sums"])

    parts = cells.select("cells").mapInArrow(totals, "cluster long, members long, sums array<long>")
    total = parts.groupBy("cluster").agg(
        F.sum("members").alias("members"),
        F.array(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(size)]).alias("sums"))
    moved = centroids.copy()
    for row in total.collect():
        moved[row["cluster"]] = [int(s) // row["members"] for s in row["sums"]]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024,
                    seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: its cluster, and how tight the clusters are.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>`` (vectors without an id last, ties by components); fewer
    vectors than ``clusters`` give fewer centroids. After ``rounds`` rounds the
    vectors are assigned once more. Columns: ``vec_id``, ``cluster``,
    ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (its sum over the
    cluster and over all), ``centroid_sha256`` (of the centroid's components,
    joined by commas). ``whole_vectors`` says which vectors are usable.
    """
    spark, folder = vectors.sparkSession, fresh_run_dir(vectors.sparkSession, "clusters")
    whole_vectors(vectors, size, scale, id_col, vector_col).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = cells.orderBy(draw.asc_nulls_last(), "cells").limit(clusters).collect()
    columns = "vec_id long, cluster int, distance long"
    if not first:
        return spark.createDataFrame(
            [], f"{columns}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([row["cells"] for row in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(cells, centroids)
    tree = VantageTree.over(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = tree.nearest(_matrix(batch.column(1), size))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    cells.select(F.col("vec_id").cast("long"), "cells").mapInArrow(assign, columns).write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    spread = {r["cluster"]: r["spread"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return assigned.select(
        "*", _by_cluster([spread.get(i, 0) for i in range(len(centroids))]).alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"), _by_cluster(digests).alias("centroid_sha256"))


def _by_cluster(values: list) -> Column:
    """The value of each row's cluster; there are as many values as centroids."""
    kind = "string" if isinstance(values[0], str) else "long"
    return F.element_at(F.array(*[F.lit(v).cast(kind) for v in values]), F.col("cluster") + 1)
