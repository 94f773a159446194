"""Event logs that arrive in deliveries, so that a run reads only what is new.

Each delivery is a folder named after the time up to which it holds events, for
example ``delivery=20240131T082000Z``. Names sort by time, and Spark prunes the
folders by name: files of earlier deliveries are never opened.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENTS = "event_id bigint, destination string, event_ts timestamp_ntz, loaded_at timestamp, app_id string"
SECONDS_PER_DAY = 86400


def delivery_label(moment: datetime) -> str:
    """The name of the delivery that ends at ``moment``."""
    return moment.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def new_deliveries(spark: SparkSession, folder: str, after: str | None, until: str) -> DataFrame:
    """Events of the deliveries later than ``after`` (all if None), up to and including ``until``."""
    events = spark.read.schema(f"{EVENTS}, delivery string").parquet(folder)
    wanted = F.col("delivery") <= until
    return events.where(wanted if after is None else wanted & (F.col("delivery") > after))


def write_deliveries(events: DataFrame, folder: str, cut: datetime) -> None:
    """Lay an event log out in daily deliveries that end at ``cut``'s time of day (UTC).

    An event loaded exactly at the cut belongs to the delivery that ends there.
    """
    offset = int(cut.timestamp()) % SECONDS_PER_DAY
    # Rounded up to the next cut; microseconds count.
    days = F.ceil((F.unix_micros("loaded_at") - offset * 1_000_000) / (SECONDS_PER_DAY * 1_000_000))
    ends = F.timestamp_seconds(days * SECONDS_PER_DAY + offset)
    label = F.date_format(F.to_utc_timestamp(ends, F.current_timezone()), "yyyyMMdd'T'HHmmss'Z'")
    # A rebalance gives small days one file each and splits large ones.
    (events.where("loaded_at is not null").withColumn("delivery", label).hint("rebalance", "delivery")
     .write.partitionBy("delivery").parquet(folder))
