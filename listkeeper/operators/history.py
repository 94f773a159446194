"""What the job's own logs tell: when addresses were listed, where segments pointed, what flags held.

Logs may repeat rows. Per key they hold a handful of entries a day, so a window
per key stays small; whatever can be folded first is aggregated before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listkeeper.config import TEST_SEGMENT_PREFIX
from listkeeper.functions.emails import normalize_email
from listkeeper.functions.times import local_day

SEGMENT_KEY = ("app_id", "segment_id")


def first_listed(batches: DataFrame) -> DataFrame:
    """``ledger, email, added_at``: when each address was first committed to a ledger.

    Rows without a commit time belong to a batch that was never committed.
    """
    return (batches.where(F.col("committed_at").isNotNull())
            .groupBy("ledger", "email").agg(F.min("committed_at").alias("added_at")))


def ledger_growth(batches: DataFrame, tz: str) -> DataFrame:
    """``ledger, day, added, total``: addresses that joined each ledger per local day, and so far."""
    joined = (first_listed(batches).groupBy("ledger", local_day("added_at", tz).alias("day"))
              .agg(F.count("*").alias("added")))
    so_far = Window.partitionBy("ledger").orderBy("day")
    return joined.withColumn("total", F.sum("added").over(so_far))


def suppression_delay(events: Mapping[str, DataFrame], batches: DataFrame) -> DataFrame:
    """How long each address stayed mailable after its first event.

    ``events`` maps a ledger to its event log. ``exposed_hours`` is 0 for an
    address listed before its first event and null for one never listed. Ledger
    entries count as stored, so one with outer spaces matches no address.
    Event times carry no zone and are read as the session's clock (UTC).
    """
    seen = reduce(DataFrame.unionByName, [
        log.select(F.lit(ledger).alias("ledger"), normalize_email("destination").alias("address"), "event_ts")
        for ledger, log in events.items()])
    first = seen.where(F.col("address") != "").groupBy("ledger", "address").agg(F.min("event_ts").alias("first_event"))
    listed = first_listed(batches).select("ledger", F.col("email").alias("address"), F.col("added_at").alias("listed_at"))
    micros = F.unix_micros("listed_at") - F.unix_micros(F.col("first_event").cast("timestamp"))
    return first.join(listed, ["ledger", "address"], "left").select(
        "ledger", "address", "first_event", "listed_at",
        F.when(micros < 0, 0.0).otherwise(micros / 3_600_000_000).alias("exposed_hours"))


def pointing_periods(updates: DataFrame) -> DataFrame:
    """The batches each campaign segment pointed at, one row per uninterrupted period.

    A batch that returns after another one opens a new period.
    """
    order = Window.partitionBy(*SEGMENT_KEY).orderBy("updated_at", "update_id")
    changed = ~F.col("include_id").eqNullSafe(F.lag("include_id").over(order)) | (F.row_number().over(order) == 1)
    numbered = (updates.select("update_id", *SEGMENT_KEY, "include_id", "name", "updated_at").distinct()
                .withColumn("_changed", changed.cast("int"))
                .withColumn("position", F.sum("_changed").over(order).cast("int")))
    first = F.min_by(F.struct("include_id", "name", "updated_at"), F.struct("updated_at", "update_id"))
    periods = numbered.groupBy(*SEGMENT_KEY, "position").agg(first.alias("_first"), F.count("*").alias("updates"))
    following = Window.partitionBy(*SEGMENT_KEY).orderBy("position")
    return periods.select(
        *SEGMENT_KEY, "position", "_first.include_id", "_first.name",
        F.col("_first.updated_at").alias("pointed_from"),
        F.lead("_first.updated_at").over(following).alias("pointed_until"), "updates")


def update_verdicts(updates: DataFrame, day: date, tz: str) -> DataFrame:
    """Whether each campaign segment was repointed on ``day``, to a new batch and by a real run.

    ``verdict`` is ``stale`` (not updated that day), ``test`` (by a test run),
    ``old_batch`` (to a batch it already had on an earlier day) or ``ok``.
    Later days' updates are ignored.
    """
    dated = updates.withColumn("_day", local_day("updated_at", tz)).where(F.col("_day") <= F.lit(day))
    latest = F.struct("updated_at", "update_id", "name", "include_id", "_day")
    per_batch = dated.groupBy(*SEGMENT_KEY, "include_id").agg(
        F.max(latest).alias("_last"), F.min("_day").alias("_first_day"))
    last = per_batch.groupBy(*SEGMENT_KEY).agg(F.max(F.struct("_last", "_first_day")).alias("_u"))
    verdict = (F.when(F.col("_u._last._day") < F.lit(day), "stale")
               .when(F.col("_u._last.name").startswith(TEST_SEGMENT_PREFIX), "test")
               .when(F.col("_u._first_day") < F.lit(day), "old_batch")
               .otherwise("ok"))
    return last.select(*SEGMENT_KEY, "_u._last.include_id", "_u._last.updated_at", verdict.alias("verdict"))


def daily_changes(tables: Sequence[tuple[date, DataFrame]], before: DataFrame | None = None,
                  key: str = "email") -> DataFrame:
    """What each day's table changed since the one before it, the first one since ``before``.

    All have one row per key. The result has the rows that are new or hold other
    values, and the keys that are gone, with their ``day``. ``gone`` marks the
    latter; their other columns are null. A column of the last table that others
    lack counts as null there. Null equals null. Every table is shuffled once.
    """
    last = tables[-1][1]
    columns = [c for c in last.columns if c != key]
    if before is None and len(tables) == 1:
        return last.withColumns({"gone": F.lit(False), "day": F.lit(tables[0][0])})
    known = [] if before is None else [before]
    states = known + [table for _, table in tables]
    rows = reduce(DataFrame.unionByName, [state.select(key, F.lit(i).alias("_i"), F.struct(*[
        (F.col(c) if c in state.columns else F.lit(None)).cast(last.schema[c].dataType).alias(c)
        for c in columns]).alias("_row")) for i, state in enumerate(states)])
    order = Window.partitionBy(key).orderBy("_i")
    marked = rows.withColumns({
        "_same": F.lag("_i").over(order).eqNullSafe(F.col("_i") - 1)
                 & F.lag("_row").over(order).eqNullSafe(F.col("_row")),
        "_stays": F.lead("_i").over(order).eqNullSafe(F.col("_i") + 1) | (F.col("_i") == len(states) - 1)})
    nothing = F.lit(None).cast(rows.schema["_row"].dataType).alias("_row")
    changes = F.array_compact(F.array(
        F.when((F.col("_i") >= len(known)) & ~F.col("_same"), F.struct("_i", "_row")),
        F.when(~F.col("_stays"), F.struct((F.col("_i") + 1).alias("_i"), nothing))))
    days = F.array(*[F.lit(day) for day, _ in tables])
    return (marked.select(key, F.explode(changes).alias("_change"))
            .select(key, *[F.col("_change._row")[c].alias(c) for c in columns],
                    F.col("_change._row").isNull().alias("gone"),
                    days[F.col("_change._i") - len(known)].alias("day")))


def value_periods(changes: DataFrame, key: str = "email") -> DataFrame:
    """One row per key and period in which all its other columns kept their values.

    ``changes`` are the ``daily_changes`` of successive days.
    ``valid_to`` is null for a period that hasn't ended.
    """
    following = F.lead("day").over(Window.partitionBy(key).orderBy("day"))
    values = [c for c in changes.columns if c not in (key, "day", "gone")]
    return (changes.withColumn("valid_to", F.date_sub(following, 1)).where("not gone")
            .select(key, F.col("day").alias("valid_from"), "valid_to", *values))
