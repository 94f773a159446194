"""The job registry: gate the daily run on its upstream, then record it.

Registry times are zoned instants; "today" is the run's local calendar day
in the business time zone, never the clock of the machine running the job.
The registry holds one row per job, so its results are tiny; only the gate's
one-row verdict is brought to the Spark driver, to decide whether to go on.
"""

from __future__ import annotations

from datetime import datetime
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listkeeper.config import RunContext
from listkeeper.functions.times import (
    format_elapsed,
    local_day,
    next_run_at,
    seconds_between,
    truncate_to_second,
)

REGISTRY_COLUMNS = ("name", "language", "last_run", "elapsed", "frequency", "next_run")


def latest_runs(registry: DataFrame) -> DataFrame:
    """One row per job name with its latest non-null last run (deterministic first-per-key)."""
    return registry.groupBy("name").agg(F.max("last_run").alias("last_run"))


def _latest_of(registry: DataFrame, jobs: Sequence[str]) -> DataFrame:
    """One row holding, per job, whether it has a registry row and its latest last run.

    A single conditional aggregation over the registry: no join, one shuffle
    of at most one partial row per task.
    """
    name = F.col("name")
    aggs = []
    for i, job in enumerate(jobs):
        aggs += [F.bool_or(name == job).alias(f"_seen{i}"),
                 F.max(F.when(name == job, F.col("last_run"))).alias(f"_last{i}")]
    return registry.where(name.isin(*jobs)).groupBy().agg(*aggs)


def _freshness(seen: Column, last: Column, run: RunContext) -> Column:
    return (F.when(~F.coalesce(seen, F.lit(False)) | last.isNull(), F.lit("missing"))
            .when(local_day(last, run.tz) == F.lit(run.as_of), F.lit("fresh"))
            .otherwise(F.lit("stale")))


def _status(seen: Column, last: Column, run: RunContext, test: bool) -> Column:
    status = F.when(~F.coalesce(seen, F.lit(False)), F.lit("first_run"))
    if not test:
        status = status.when(local_day(last, run.tz) == F.lit(run.as_of), F.lit("done_today"))
    return status.otherwise(F.lit("due"))


def upstream_freshness(registry: DataFrame, jobs: Sequence[str], run: RunContext) -> DataFrame:
    """Per required job: ``missing``, ``stale`` or ``fresh`` (ran on the run's local day)."""
    one = _latest_of(registry, jobs)
    rows = F.array(*[
        F.struct(F.lit(job).alias("job"), F.col(f"_last{i}").alias("last_run"),
                 _freshness(F.col(f"_seen{i}"), F.col(f"_last{i}"), run).alias("verdict"))
        for i, job in enumerate(jobs)
    ])
    return one.select(F.inline(rows))


def run_status(registry: DataFrame, job: str, run: RunContext, test: bool = False) -> DataFrame:
    """``first_run`` (no row), ``done_today`` or ``due``; test mode never reports ``done_today``."""
    one = _latest_of(registry, [job])
    return one.select(F.lit(job).alias("job"), F.col("_last0").alias("last_run"),
                      _status(F.col("_seen0"), F.col("_last0"), run, test).alias("status"))


def gate_verdict(registry: DataFrame, upstream: str, job: str, run: RunContext,
                 test: bool = False) -> DataFrame:
    """One row: ``proceed``, ``reason`` and this job's ``status`` (to know a first run)."""
    one = _latest_of(registry, [upstream, job])
    up = _freshness(F.col("_seen0"), F.col("_last0"), run)
    status = _status(F.col("_seen1"), F.col("_last1"), run, test)
    reason = (F.when(up == "missing", F.lit("upstream_missing"))
              .when(up == "stale", F.lit("upstream_stale"))
              .when(status == "done_today", F.lit("done_today"))
              .otherwise(F.lit("ok")))
    return one.select((reason == "ok").alias("proceed"), reason.alias("reason"), status.alias("status"))


def run_gate(registry: DataFrame, upstream: str, job: str, run: RunContext,
             test: bool = False) -> DataFrame:
    """One row: whether today's run proceeds, and the first failing check otherwise."""
    return gate_verdict(registry, upstream, job, run, test).select("proceed", "reason")


def upsert_by_key(target: DataFrame, updates: DataFrame, key: Sequence[str] | str,
                  update_columns: Sequence[str]) -> DataFrame:
    """Insert rows whose key is absent; for present keys replace only ``update_columns``."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"_t_{c}") if c not in keys else F.col(c) for c in cols]) \
        .withColumn("_t", F.lit(True))
    u = updates.select(*[F.col(c).alias(f"_u_{c}") if c not in keys else F.col(c) for c in cols]) \
        .withColumn("_u", F.lit(True))
    both = t.join(u, keys, "full_outer")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in update_columns:
            out.append(F.when(F.col("_u").isNotNull(), F.col(f"_u_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.when(F.col("_t").isNotNull(), F.col(f"_t_{c}")).otherwise(F.col(f"_u_{c}")).alias(c))
    return both.select(*out)


def run_record(spark: SparkSession, job: str, started: datetime, finished: datetime, tz: str,
               next_hour: int = 3, language: str = "Python", frequency: str = "Diaria") -> DataFrame:
    """The registry row describing one finished run."""
    times = spark.createDataFrame([(job, started, finished)],
                                  "name string, _start timestamp, _end timestamp")
    return times.select(
        "name",
        F.lit(language).alias("language"),
        truncate_to_second("_end").alias("last_run"),
        format_elapsed(seconds_between("_start", "_end")).alias("elapsed"),
        F.lit(frequency).alias("frequency"),
        next_run_at("_end", tz, next_hour).alias("next_run"),
    )


def record_run(registry: DataFrame, job: str, started: datetime, finished: datetime, tz: str,
               next_hour: int = 3) -> DataFrame:
    """Registry after recording a run: insert on a first run, else update three columns."""
    row = run_record(registry.sparkSession, job, started, finished, tz, next_hour)
    return upsert_by_key(registry.select(*REGISTRY_COLUMNS), row, "name",
                         ("last_run", "elapsed", "next_run"))
