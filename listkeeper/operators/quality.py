"""Data-quality checks on contacts, partners and event logs, and monitoring counts.

All checks are per-row expressions or keyed aggregations; nothing is
collected. Approximate counts use HyperLogLog++ sketches merged across
partitions, so their cost does not grow with the number of distinct values.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listkeeper.config import Newsletter
from listkeeper.functions.emails import normalize_email
from listkeeper.functions.national_ids import (
    NATIONAL_ID_PATTERN,
    expected_check_digit,
    given_check_digit,
)
from listkeeper.operators.exports import newsletter_audience

# Address problems that make a contact unusable, in the order they are tested.
QUARANTINE_PROBLEMS = ("null", "empty", "no_at", "multiple_at", "comma", "inner_space")

# relative standard deviation of the sketches: 2% keeps 95% of estimates within 5%
APPROX_RSD = 0.02


def email_problem(email: Column) -> Column:
    """First defect of an address: null, empty, no_at, multiple_at, comma,
    inner_space, padded, case, else ok (spaces and tabs count as padding)."""
    stripped = F.regexp_replace(email, r"^[ \t]+|[ \t]+\z", "")
    at_count = F.length(email) - F.length(F.regexp_replace(email, "@", ""))
    return (
        F.when(email.isNull(), F.lit("null"))
        .when(email == "", F.lit("empty"))
        .when(~email.contains("@"), F.lit("no_at"))
        .when(at_count > 1, F.lit("multiple_at"))
        .when(email.contains(","), F.lit("comma"))
        .when(stripped.rlike("[ \t]"), F.lit("inner_space"))
        .when(email != stripped, F.lit("padded"))
        .when(stripped != F.lower(stripped), F.lit("case"))
        .otherwise(F.lit("ok"))
    )


def contact_email_quality(contacts: DataFrame) -> DataFrame:
    """One row per contact id (exported copies count once) with its first address defect."""
    one = contacts.dropDuplicates(["contact_id"])
    return one.select("contact_id", "email", email_problem(F.col("email")).alias("problem"))


def contact_quarantine(contacts: DataFrame) -> DataFrame:
    """Usable versus quarantined contacts, with the reason for quarantine."""
    q = contact_email_quality(contacts)
    bad = F.col("problem").isin(*QUARANTINE_PROBLEMS)
    return q.select("contact_id", bad.alias("quarantined"),
                    F.when(bad, F.col("problem")).alias("reason"))


def national_id_problem(nid: Column) -> Column:
    return (
        F.when(nid.isNull(), F.lit("null"))
        .when(nid.contains("@"), F.lit("has_at"))
        .when(nid.contains(" "), F.lit("has_space"))
        .when(nid.contains("RESERVED"), F.lit("reserved"))
        .when(~nid.rlike(NATIONAL_ID_PATTERN), F.lit("bad_format"))
        .when(given_check_digit(nid) != expected_check_digit(nid), F.lit("bad_check_digit"))
        .otherwise(F.lit("ok"))
    )


def national_id_quality(partners: DataFrame) -> DataFrame:
    return partners.select("id", "national_id", national_id_problem(F.col("national_id")).alias("problem"))


def event_duplicates(logs: Mapping[str, DataFrame]) -> DataFrame:
    """``source, event_id, copies`` for event ids exported more than once."""
    tagged = reduce(DataFrame.unionByName,
                    [df.select(F.lit(name).alias("source"), "event_id") for name, df in logs.items()])
    return (tagged.groupBy("source", "event_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_events(logs: Mapping[str, DataFrame], threshold_hours: float = 24.0) -> DataFrame:
    """Per source and UTC arrival day: events that arrived more than ``threshold_hours`` late.

    Copies of one event count once; ``event_ts`` is read as UTC wall clock.
    """
    parts = []
    for name, df in logs.items():
        delay = (F.unix_micros(F.col("loaded_at"))
                 - F.unix_micros(F.col("event_ts").cast("timestamp"))) / F.lit(3_600_000_000.0)
        # Copies of an event are identical, so the few late ones are picked before copies are.
        late = df.where(delay > threshold_hours).dropDuplicates(["event_id"])
        parts.append(late.select(F.lit(name).alias("source"),
                                 F.to_date("loaded_at").alias("arrival_date"),
                                 delay.alias("delay_hours")))
    rows = reduce(DataFrame.unionByName, parts)
    return (rows.groupBy("source", "arrival_date")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.max("delay_hours").alias("max_delay_hours")))


def approx_audience_sizes(segments: DataFrame, catalog: Sequence[Newsletter],
                          ledgers: DataFrame) -> DataFrame:
    """Estimated distinct addresses per newsletter audience and over all suppression ledgers."""
    per_list = (newsletter_audience(segments, catalog).groupBy(F.col("newsletter").alias("name"))
                .agg(F.approx_count_distinct("email", APPROX_RSD).cast("double").alias("approx_count")))
    suppressed = ledgers.groupBy().agg(
        F.approx_count_distinct("email", APPROX_RSD).cast("double").alias("approx_count")
    ).select(F.lit("suppressed").alias("name"), "approx_count")
    names = segments.sparkSession.createDataFrame([(n.name,) for n in catalog], "name string")
    filled = names.join(per_list, "name", "left").select(
        "name", F.coalesce(F.col("approx_count"), F.lit(0.0)).alias("approx_count"))
    return filled.unionByName(suppressed)


def approx_bounce_destinations_by_day(events: DataFrame) -> DataFrame:
    """Estimated distinct (normalised) bouncing destinations per event day."""
    return (events.where(F.col("destination").isNotNull())
            .groupBy(F.to_date("event_ts").alias("event_date"))
            .agg(F.approx_count_distinct(normalize_email("destination"), APPROX_RSD)
                 .cast("double").alias("approx_destinations")))


def top_bounce_destinations(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-bounced normalised destinations, ranked; ties by destination.

    Counting aggregates map-side (a catch-all address collapses to one row per
    task); the top-k is a per-partition take-ordered merge, so only ``k`` rows
    per partition ever reach the final task.
    """
    counts = (events.dropDuplicates(["event_id"])
              .where(F.col("destination").isNotNull())
              .groupBy(normalize_email("destination").alias("destination"))
              .agg(F.count(F.lit(1)).alias("bounces")))
    top = counts.orderBy(F.col("bounces").desc(), F.col("destination").asc()).limit(k)
    order = Window.orderBy(F.col("bounces").desc(), F.col("destination").asc())
    return top.select("destination", "bounces", F.row_number().over(order).alias("rank"))


def bounce_codes_by_day(events: DataFrame) -> DataFrame:
    """Per event day and bounce code: events (copies once) and distinct normalised destinations."""
    one = events.dropDuplicates(["event_id"])
    return (one.groupBy(F.to_date("event_ts").alias("event_date"), "bounce_code")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct(normalize_email("destination")).alias("destinations")))


def suppression_overlap(segments: DataFrame, catalog: Sequence[Newsletter],
                        ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Per newsletter and ledger: addresses with the newsletter flag set that the ledger lists.

    Shows how much of each audience a ledger suppresses, or would suppress if
    applied; every (newsletter, ledger) pair is reported, zero included.
    """
    entries = F.array(*[F.when(F.col(n.flag).eqNullSafe(True), F.lit(n.name)) for n in catalog])
    flagged = segments.select("email", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("newsletter"))
    listed = reduce(DataFrame.unionByName, [
        df.select("email").where(F.col("email").isNotNull()).distinct().withColumn("ledger", F.lit(name))
        for name, df in ledgers.items()])
    counts = flagged.join(listed, "email").groupBy("newsletter", "ledger").agg(
        F.countDistinct("email").alias("addresses"))
    pairs = segments.sparkSession.createDataFrame(
        [(n.name, name) for n in catalog for name in ledgers], "newsletter string, ledger string")
    return pairs.join(counts, ["newsletter", "ledger"], "left").select(
        "newsletter", "ledger", F.coalesce(F.col("addresses"), F.lit(0)).cast("bigint").alias("addresses"))
