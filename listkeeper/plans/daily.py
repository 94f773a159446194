"""The daily newsletter job, end to end.

Order matters: gate; snapshot the subscriber audiences; grow
the ledgers; store the refreshed segment table; publish endpoint batches;
repoint the campaign segments; record the run. The registry is written last,
so a run that fails anywhere is not marked done and simply runs again: the
ledgers add nothing twice, a segment snapshot already stored for this run
day only gains suppressions listed since, and republishing a batch replaces
it.

In test mode the gate's once-a-day check is skipped and every write goes to a
``_test`` twin copied from the live state; the live tables and the registry
are not touched.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listkeeper.config import EXTRACT_SETTINGS, JobSettings, RunContext
from listkeeper.operators.audiences import Audiences
from listkeeper.operators.exports import export_sizes, newsletter_audience
from listkeeper.operators.ledgers import LEDGERS, stored_ledger
from listkeeper.operators.registry import gate_verdict, record_run
from listkeeper.operators.segments import FLAG_COLUMNS
from listkeeper.plans.audience_jobs import sizes
from listkeeper.plans.backfill import DAYS_AT_ONCE, SharedInputs
from listkeeper.plans.export_jobs import publish
from listkeeper.plans.flag_history import record_day
from listkeeper.plans.segment_jobs import refresh_and_store, run_tag
from listkeeper.plans.state import (
    DEFINITIONS,
    ENDPOINTS,
    REGISTRY,
    SEGMENTS,
    SUBSCRIBERS,
    bootstrap,
    new_store,
    write_live_lines,
)
from listkeeper.session import use_utc
from listkeeper.sinks.endpoints import read_endpoints
from listkeeper.sinks.store import TableStore
from listkeeper.sources.tables import SourceTables


@dataclass
class DailyRun:
    proceed: bool
    reason: str
    segments_version: int | None = None
    #: Each live ledger as it was when the run began; a test run is compared with these too.
    ledgers_before: dict[str, DataFrame] = field(default_factory=dict)
    #: The live segment table's version when the run began.
    segments_before: int | None = None


def run_daily(store: TableStore, src: SourceTables, settings: JobSettings,
              sheet: DataFrame | None = None) -> DailyRun:
    """Run the whole daily job against ``store``; returns what happened.

    A catalog entry whose flag the segment table lacks is an error, raised
    before anything is written.
    """
    started = time.monotonic()
    registry = store.read_snapshot(REGISTRY)
    gate = gate_verdict(registry, settings.upstream_job, settings.job_name, settings.run,
                        settings.test).first()
    if not gate["proceed"]:
        return DailyRun(False, gate["reason"])
    sink = store.for_test() if settings.test else store
    known = {*store.read_snapshot(SEGMENTS).columns, *FLAG_COLUMNS}
    if lacking := [n.name for n in settings.catalog if n.flag not in known]:
        raise ValueError(f"the segment table has no flag for: {', '.join(lacking)}")
    before = {name: stored_ledger(store, name) for name in LEDGERS}
    # A retry is compared with the table as it was before the attempt that it continues.
    tags = store.tags(SEGMENTS)
    others = [v for v in store.versions(SEGMENTS) if tags.get(v) != run_tag(settings)]
    segments_before = max(others, default=store.versions(SEGMENTS)[0])

    # The subscriber audiences are written once and reused by the refresh and the exports.
    audiences = Audiences.from_sources(src, settings.run, settings.codes, settings.products)
    v_facts = sink.write_snapshot(SUBSCRIBERS, audiences.facts)
    facts = sink.read_snapshot(SUBSCRIBERS, v_facts)
    subscribers = facts.where("active").select("email")

    version = refresh_and_store(store, src, settings, registry, sheet, facts,
                                first_run=gate["status"] == "first_run")
    if settings.keep_history and not settings.test:
        record_day(store, settings.run.as_of, version)
    publish(store, sink.read_snapshot(SEGMENTS, version), subscribers, settings)

    if not settings.test:
        finished = settings.run.run_ts + timedelta(seconds=time.monotonic() - started)
        # Other jobs may record their runs at the same time.
        store.change_snapshot(REGISTRY, lambda now: record_run(
            now, settings.job_name, settings.run.run_ts, finished, settings.run.tz, settings.next_run_hour))
    return DailyRun(True, gate["reason"], version, before, segments_before)


def _growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: a table's ``previous`` size, the rows ``added`` and its ``total`` now."""
    sizes = before.select(F.lit(1).alias("old"), F.lit(0).alias("now")).unionByName(
        after.select(F.lit(0).alias("old"), F.lit(1).alias("now"))).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("old", "now")])
    return sizes.select(F.col("old").alias("previous"), (F.col("now") - F.col("old")).alias("added"),
                        F.col("now").alias("total"))


def _ledger_growth(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Summary rows of one ledger: its size before the run, what was added, and its size now."""
    steps = {"ledger_before": "previous", "ledger_added": "added", "ledger": "total"}
    return _growth(before, after).select(F.inline(F.array(*[
        F.struct(F.lit(step).alias("step"), F.lit(name).alias("item"), F.col(rows).alias("rows"))
        for step, rows in steps.items()])))


def run_summary(store: TableStore, result: DailyRun, settings: JobSettings) -> DataFrame:
    """What one run left behind: ``step, item, rows`` read from the stored tables."""
    spark = store.spark
    sink = store.for_test() if settings.test else store
    parts = [spark.createDataFrame([("gate", result.reason, 1 if result.proceed else 0)],
                                   "step string, item string, rows bigint")]
    if result.proceed:
        for name, before in result.ledgers_before.items():
            parts.append(_ledger_growth(name, before, stored_ledger(sink, name)))
        parts.append(sink.read_snapshot(SEGMENTS).groupBy().count().select(
            F.lit("segments").alias("step"), F.lit("rows").alias("item"), F.col("count").alias("rows")))
        endpoints = read_endpoints(spark, sink.path(ENDPOINTS))
        defs = sink.read_snapshot(DEFINITIONS).select("app_id", F.col("include_id").alias("batch"))
        parts.append(endpoints.join(defs, ["app_id", "batch"]).groupBy("app_id").count()
                     .select(F.lit("export").alias("step"), F.col("app_id").alias("item"),
                             F.col("count").alias("rows")))
        parts.append(store.read_snapshot(REGISTRY).where(F.col("name") == settings.job_name)
                     .select(F.lit("registry").alias("step"), F.col("elapsed").alias("item"),
                             F.lit(1).cast("bigint").alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole daily job over the extract in a fresh store, summarised."""
    use_utc(spark)
    src = SourceTables(spark, tables_dir)
    store = new_store(spark, "daily")
    bootstrap(store, src)
    result = run_daily(store, src, EXTRACT_SETTINGS)
    return run_summary(store, result, EXTRACT_SETTINGS)


def closing_report(store: TableStore, src: SourceTables, result: DailyRun, settings: JobSettings) -> DataFrame:
    """``section, name, previous, added, total`` of a run that proceeded on the live tables.

    Ledgers and the segment table are compared with their state before the
    run; audiences and exports have a total only.
    """
    prior, now = (store.read_snapshot(SEGMENTS, v) for v in (result.segments_before, result.segments_version))
    aud = Audiences.from_sources(src, settings.run, settings.codes, settings.products, prior_segments=prior)
    aud.facts = store.read_snapshot(SUBSCRIBERS)
    aud.live_any = write_live_lines(store, aud)
    exports = newsletter_audience(now, settings.sent).select("newsletter").unionByName(
        aud.active_subscribers.select(F.lit(settings.editorial.name).alias("newsletter")))
    names = [n.name for n in settings.sent] + [settings.editorial.name]

    def part(section: str, name: Column, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(section).alias("section"), name.alias("name"), *[
            (F.col(c) if c in rows.columns else F.lit(None)).cast("bigint").alias(c)
            for c in ("previous", "added", "total")])

    parts = [part("ledger", F.lit(name), _growth(before, stored_ledger(store, name)))
             for name, before in result.ledgers_before.items()]
    parts += [part("audience", F.col("audience"), sizes(aud).withColumnRenamed("size", "total")),
              part("segments", F.lit("rows"), _growth(prior, now)),
              part("export", F.col("batch"), export_sizes(exports, names).withColumnRenamed("rows", "total"))]
    return reduce(DataFrame.unionByName, parts)


def daily_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job's closing report: ledger, audience, segment and export sizes."""
    use_utc(spark)
    src = SourceTables(spark, tables_dir)
    store = new_store(spark, "daily-report")
    bootstrap(store, src)
    return closing_report(store, src, run_daily(store, src, EXTRACT_SETTINGS), EXTRACT_SETTINGS)


def segment_refresh_test_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job in test mode; returns the refreshed test twin of the segment table."""
    use_utc(spark)
    settings = replace(EXTRACT_SETTINGS, test=True)
    src = SourceTables(spark, tables_dir)
    store = new_store(spark, "daily-test")
    bootstrap(store, src)
    result = run_daily(store, src, settings)
    return store.for_test().read_snapshot(SEGMENTS, result.segments_version)


def day_settings(settings: JobSettings, day: date) -> JobSettings:
    """Settings of a backfilled day: its own clock, and no event from after that day."""
    end = datetime(day.year, day.month, day.day) + timedelta(days=1)
    run = RunContext(datetime(day.year, day.month, day.day, settings.run.run_ts.hour,
                              settings.run.run_ts.minute, tzinfo=timezone.utc), settings.run.tz)
    return replace(settings, run=run, hardbounce_until=end, unsubscribe_until=end)


def replay_days(store: TableStore, src: SourceTables, settings: JobSettings,
                first: date, last: date) -> list[int]:
    """Run the segment refresh for each day in ``[first, last]``, each feeding the next.

    Each day stores its own snapshot, so the chain's lineage is cut at every
    day and any day can be inspected afterwards. The source tables are read
    once for many days, not for each.
    """
    versions = []
    registry = store.read_snapshot(REGISTRY)
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    for start in range(0, len(days), DAYS_AT_ONCE):
        some = [day_settings(settings, day) for day in days[start:start + DAYS_AT_ONCE]]
        shared = SharedInputs.write(store, src, some)
        for i, day in enumerate(some):
            versions.append(refresh_and_store(store, shared.sources_on(i), day, registry, facts=shared.facts_on(i),
                                              all_members=shared.members_on(i)))
    return versions


def multi_day_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill 2024-01-25 to 2024-01-31 and return the segment table after the last day."""
    use_utc(spark)
    src = SourceTables(spark, tables_dir)
    store = new_store(spark, "replay")
    bootstrap(store, src)
    versions = replay_days(store, src, EXTRACT_SETTINGS, date(2024, 1, 25), date(2024, 1, 31))
    return store.read_snapshot(SEGMENTS, versions[-1])
