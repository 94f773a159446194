"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listkeeper.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every linked node.

    ``links`` has two long columns, ``a`` and ``b``. Each round hangs every
    node's neighbours on the smallest of them, first the larger and then the
    smaller ones, which takes a number of rounds that grows with the logarithm
    of the longest chain. Rounds are written to the shared checkpoint folder, so
    a lost executor costs no earlier round. Links with a null end are ignored.
    """
    shared_dir(links.sparkSession)
    stars = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .where("node > root and a is not null and b is not null").distinct().checkpoint())
    before = _digest(stars)
    while True:
        stars = _small_star(_large_star(stars)).distinct().checkpoint()
        after = _digest(stars)
        if after == before:
            break
        before = after
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def _digest(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    return (both.where("root > node").join(smallest, "node")
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    smallest = stars.groupBy("node").agg(F.min("root").alias("least"))
    moved = (stars.join(smallest, "node").where("root > least")
             .select(F.col("root").alias("node"), F.col("least").alias("root")))
    return moved.unionByName(smallest.withColumnRenamed("least", "root"))
