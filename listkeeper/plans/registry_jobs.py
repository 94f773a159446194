"""Registry jobs: upstream freshness, run status, the gate, and recording a run."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listkeeper.config import EXTRACT_SETTINGS
from listkeeper.functions.times import format_elapsed, local_day, next_run_at, seconds_between
from listkeeper.operators.registry import (
    latest_runs,
    record_run,
    run_gate,
    run_status,
    upstream_freshness,
)
from listkeeper.plans.state import REGISTRY, new_store
from listkeeper.session import use_utc
from listkeeper.sources.tables import COLUMNS, SourceTables

# Upstream jobs whose output the newsletter job reads.
REQUIRED_JOBS = ("upstream_sync", "crm_extract", "ledger_feed")
# When the recorded run of the bundled extract finished.
EXTRACT_RUN_END = datetime(2024, 1, 31, 8, 38, 41, 700000, tzinfo=timezone.utc)


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return SourceTables(spark, tables_dir).job_registry


def upstream_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each required upstream job is missing, stale or fresh today."""
    return upstream_freshness(_registry(spark, tables_dir), REQUIRED_JOBS, EXTRACT_SETTINGS.run)


def run_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the newsletter job is due, done today, or running for the first time."""
    s = EXTRACT_SETTINGS
    return run_status(_registry(spark, tables_dir), s.job_name, s.run, s.test)


def run_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether today's run proceeds, with the reason."""
    s = EXTRACT_SETTINGS
    return run_gate(_registry(spark, tables_dir), s.upstream_job, s.job_name, s.run, s.test)


def record_run_job(spark: SparkSession, tables_dir: str,
                   finished: datetime = EXTRACT_RUN_END) -> DataFrame:
    """The registry after recording a run that started at the run time and ended at ``finished``."""
    s = EXTRACT_SETTINGS
    registry = _registry(spark, tables_dir).select(*COLUMNS["job_registry"])
    store = new_store(spark, "registry")
    store.write_snapshot(REGISTRY, registry)
    updated = record_run(store.read_snapshot(REGISTRY), s.job_name, s.run.run_ts, finished,
                         s.run.tz, s.next_run_hour)
    version = store.write_snapshot(REGISTRY, updated)
    return store.read_snapshot(REGISTRY, version)


def first_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One registry row per job name: its latest last run."""
    return latest_runs(_registry(spark, tables_dir))


def next_run_at_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """03:00 local time on the local day after each job's last run."""
    r = _registry(spark, tables_dir).where(F.col("last_run").isNotNull())
    return r.select("name", next_run_at("last_run", EXTRACT_SETTINGS.run.tz).alias("next_run"))


def format_elapsed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from each job's last run to its next run as HH:MM:SS (wrapping at a day)."""
    r = _registry(spark, tables_dir).where(F.col("last_run").isNotNull() & F.col("next_run").isNotNull())
    return r.select("name", format_elapsed(seconds_between("last_run", "next_run")).alias("elapsed_text"))


def local_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The local calendar day of each job's last run."""
    r = _registry(spark, tables_dir).where(F.col("last_run").isNotNull())
    return r.select("name", local_day("last_run", EXTRACT_SETTINGS.run.tz).alias("local_date"))


# --- The same checks restated in plain SQL (DuckDB, session time zone UTC) ---

_LOCAL = "CAST(timezone('America/Santiago', {c}) AS DATE)"

UPSTREAM_FRESHNESS_SQL = f"""
WITH req(job) AS (VALUES {", ".join(f"('{j}')" for j in REQUIRED_JOBS)}),
latest AS (SELECT name, max(last_run) AS last_run, true AS seen FROM job_registry GROUP BY name)
SELECT req.job, latest.last_run,
  CASE WHEN latest.seen IS NULL OR latest.last_run IS NULL THEN 'missing'
       WHEN {_LOCAL.format(c="latest.last_run")} = DATE '2024-01-31' THEN 'fresh'
       ELSE 'stale' END AS verdict
FROM req LEFT JOIN latest ON latest.name = req.job
"""

RUN_STATUS_SQL = f"""
WITH latest AS (SELECT name, max(last_run) AS last_run FROM job_registry GROUP BY name)
SELECT 'newsletters' AS job, (SELECT last_run FROM latest WHERE name = 'newsletters') AS last_run,
  CASE WHEN NOT EXISTS (SELECT 1 FROM latest WHERE name = 'newsletters') THEN 'first_run'
       WHEN (SELECT {_LOCAL.format(c="last_run")} FROM latest WHERE name = 'newsletters')
            = DATE '2024-01-31' THEN 'done_today'
       ELSE 'due' END AS status
"""

RUN_GATE_SQL = f"""
WITH up AS (SELECT verdict FROM ({UPSTREAM_FRESHNESS_SQL}) WHERE job = 'upstream_sync'),
st AS (SELECT status FROM ({RUN_STATUS_SQL}))
SELECT reason = 'ok' AS proceed, reason FROM (
  SELECT CASE WHEN (SELECT verdict FROM up) = 'missing' THEN 'upstream_missing'
              WHEN (SELECT verdict FROM up) = 'stale' THEN 'upstream_stale'
              WHEN (SELECT status FROM st) = 'done_today' THEN 'done_today'
              ELSE 'ok' END AS reason)
"""

RECORD_RUN_SQL = """
SELECT name, language,
  CASE WHEN name = 'newsletters' THEN TIMESTAMPTZ '2024-01-31 08:38:41+00' ELSE last_run END AS last_run,
  CASE WHEN name = 'newsletters' THEN '00:18:41' ELSE elapsed END AS elapsed,
  frequency,
  CASE WHEN name = 'newsletters' THEN TIMESTAMPTZ '2024-02-01 06:00:00+00' ELSE next_run END AS next_run
FROM job_registry
"""

FIRST_PER_KEY_SQL = "SELECT name, max(last_run) AS last_run FROM job_registry GROUP BY name"

NEXT_RUN_AT_SQL = f"""
SELECT name, timezone('America/Santiago', ({_LOCAL.format(c="last_run")} + 1) + TIME '03:00:00') AS next_run
FROM job_registry WHERE last_run IS NOT NULL
"""

FORMAT_ELAPSED_SQL = """
SELECT name, CASE WHEN s < 0 THEN NULL ELSE
  lpad(CAST((s % 86400) // 3600 AS VARCHAR), 2, '0') || ':' ||
  lpad(CAST((s % 3600) // 60 AS VARCHAR), 2, '0') || ':' ||
  lpad(CAST(s % 60 AS VARCHAR), 2, '0') END AS elapsed_text
FROM (SELECT name, CAST(floor((epoch_us(next_run) - epoch_us(last_run)) / 1000000) AS BIGINT) AS s
      FROM job_registry WHERE last_run IS NOT NULL AND next_run IS NOT NULL)
"""

LOCAL_DAY_SQL = f"""
SELECT name, {_LOCAL.format(c="last_run")} AS local_date FROM job_registry WHERE last_run IS NOT NULL
"""
