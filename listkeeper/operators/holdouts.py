"""Control groups: a fixed share of each newsletter's readers who are not mailed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hexadecimal digits of a draw that name its bucket: 65,536 buckets for each newsletter.
_BUCKET_DIGITS = 4


def smallest_draws(members: DataFrame, share: int) -> DataFrame:
    """Of each newsletter's members, the ``1 / share`` (rounded down) that come first.

    ``members`` has ``newsletter``, ``stays`` and ``draw``, an evenly spread
    hexadecimal text; members who stay come first, then small draws. Buckets are
    counted, and only the one that the limit falls into is sorted, so no task
    sorts a whole newsletter.
    """
    placed = members.withColumn("_bucket", F.concat(
        F.when(F.col("stays"), "0").otherwise("1"), F.substring("draw", 1, _BUCKET_DIGITS)))
    newsletter = Window.partitionBy("newsletter")
    counts = placed.groupBy("newsletter", "_bucket").agg(F.count("*").alias("_size")).select(
        "newsletter", "_bucket", F.floor(F.sum("_size").over(newsletter) / share).alias("_limit"),
        (F.sum("_size").over(newsletter.orderBy("_bucket")) - F.col("_size")).alias("_before"), "_size")
    chosen = placed.join(counts.where(F.col("_before") < F.col("_limit")), ["newsletter", "_bucket"])
    whole = chosen.where(F.col("_before") + F.col("_size") <= F.col("_limit"))
    cut = chosen.where(F.col("_before") + F.col("_size") > F.col("_limit")).withColumn(
        "_place", F.row_number().over(Window.partitionBy("newsletter", "_bucket").orderBy("draw")))
    return whole.select(members.columns).unionByName(
        cut.where(F.col("_before") + F.col("_place") <= F.col("_limit")).select(members.columns))


def held_out(audience: DataFrame, before: DataFrame | None = None, share: int = 10) -> DataFrame:
    """``newsletter, email, stayed``: the control group of each newsletter in ``audience``.

    ``before`` is the last group. Its members stay while they are in the
    audience, as far as the group's size allows; new readers displace nobody.
    """
    draw: Column = F.md5(F.concat("newsletter", "email"))
    members = audience.select("newsletter", "email").distinct().withColumn("draw", draw)
    if before is None:
        members = members.withColumn("stays", F.lit(False))
    else:
        members = members.join(before.select("newsletter", "email", F.lit(True).alias("stays")),
                               ["newsletter", "email"], "left").fillna(False, ["stays"])
    return smallest_draws(members, share).select("newsletter", "email", F.col("stays").alias("stayed"))
