"""Mail domains that suddenly reject far more than usual, from the stream of bounces.

Two chained aggregations do the work: bounces per domain and clock hour, then,
for every hour, the hours of the day before it. Both forget what the watermark
has passed, so the state holds about two days of hourly counts and the ids of
one day's events, however long the stream runs.

An hour is judged once the events' clock is ``LATEST`` past it, so each alert is
raised once and never changes. A source that falls quiet moves the clock on with
a row that has a time but no destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ALERTS = "domain string, hour timestamp_ntz, bounces bigint, usual double"
#: Events that arrive later than this after they happened don't count.
ON_TIME = "loaded_at <= _at + interval 24 hours"
#: One hour more, in which deliveries may overtake each other.
LATEST = "25 hours"
LEAST_BOUNCES = 5
#: How many standard deviations above the usual number of bounces (taken as Poisson) are a burst.
DEVIATIONS = 3


def bounce_bursts(events: DataFrame) -> DataFrame:
    """``domain, hour, bounces, usual`` for each hour in which a domain bounced far more than usual.

    ``usual`` is the domain's hourly mean over the 24 hours before. ``events``
    may be a stream in order of arrival or a whole table; the result is the
    same. Copies of an event count once; events without a domain don't count.
    """
    # The domain depends on the time, so that no filter on it can slip below the watermark
    # and hide the rows that only move the clock.
    domain = F.when(F.expr(ON_TIME) & F.contains("destination", F.lit("@")),
                    F.lower(F.trim(F.substring_index("destination", "@", -1))))
    hourly = (events.select("event_id", "destination", "loaded_at", F.col("event_ts").cast("timestamp").alias("_at"))
              .withWatermark("_at", LATEST)
              .withColumn("domain", domain).where("domain is not null")
              .dropDuplicates(["event_id", "_at"])
              .groupBy("domain", F.window("_at", "1 hour").alias("window")).count())
    days = hourly.groupBy("domain", F.window("window", "25 hours", "1 hour").alias("day")).agg(
        F.sum("count").alias("all"), F.max(F.struct("window.end", "count")).alias("last"))
    usual = (F.col("all") - F.col("last.count")) / 24
    return (days.where("last.end = day.end")
            .select("domain", F.expr("cast(day.end - interval 1 hour as timestamp_ntz)").alias("hour"),
                    F.col("last.count").alias("bounces"), usual.alias("usual"))
            .where((F.col("bounces") >= LEAST_BOUNCES)
                   & (F.col("bounces") > F.col("usual") + DEVIATIONS * F.sqrt("usual"))))


def start_burst_alerts(events: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Append the alerts of the stream ``events`` to ``folder``, each exactly once, across restarts too."""
    return (bounce_bursts(events).writeStream.format("parquet").outputMode("append")
            .option("path", folder).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts raised so far."""
    return spark.read.schema(ALERTS).parquet(folder)
