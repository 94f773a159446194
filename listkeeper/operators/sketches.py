"""Estimates of distinct addresses from small stored summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listkeeper.functions.emails import normalize_email

SKETCHES = "day date, app_id string, sketch binary"
#: Logarithm of a summary's registers: an error of about 0.7 % and at most 16 kB each.
PRECISION = 14
EVERYWHERE = "all"


def daily_sketches(events: DataFrame) -> DataFrame:
    """One summary of the addresses per day and newsletter application; repeated events don't matter."""
    named = events.select(F.to_date("event_ts").alias("day"), "app_id", normalize_email("destination").alias("email"))
    return named.where(F.col("email") != "").groupBy("day", "app_id").agg(
        F.hll_sketch_agg("email", PRECISION).alias("sketch"))


def addresses_by_period(sketches: DataFrame) -> DataFrame:
    """``period, starts_on, app_id, approx_addresses`` per day, week and month, merged from the summaries.

    The application ``all`` stands for all of them together. Addresses are not read again.
    """
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "day")).alias("starts_on"))
                        for p in ("day", "week", "month")])
    apps = F.array(F.col("app_id"), F.lit(EVERYWHERE))
    spread = sketches.select(F.explode(periods).alias("at"), "app_id", "sketch").select(
        "at.*", F.explode(apps).alias("app_id"), "sketch")
    return spread.groupBy("period", "starts_on", "app_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_addresses"))
