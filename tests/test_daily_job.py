"""The daily job end to end: gate, test mode isolation, reruns, replay, exports."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from table_rows import tables_dir
from listkeeper.config import EXTRACT_SETTINGS, RunContext
from listkeeper.operators.ledgers import LEDGERS, stored_ledger
from listkeeper.plans.daily import replay_days, run_daily, run_summary
from listkeeper.plans.export_jobs import publish, resolved
from listkeeper.plans.state import DEFINITIONS, ENDPOINTS, REGISTRY, SEGMENTS, bootstrap
from listkeeper.sinks.store import TableStore
from listkeeper.sources.tables import SourceTables


def fresh(spark, scale="sf0.001"):
    src = SourceTables(spark, tables_dir(scale))
    store = TableStore(spark, tempfile.mkdtemp(prefix="daily-"))
    bootstrap(store, src)
    return src, store


def listing(store: TableStore) -> list[str]:
    root = store.root.replace("file:", "")
    return sorted(os.path.relpath(os.path.join(d, f), root) for d, _, fs in os.walk(root) for f in fs)


def test_refused_gate_writes_nothing(spark):
    src, store = fresh(spark)
    before = listing(store)
    late = replace(EXTRACT_SETTINGS, run=RunContext.at("2024-02-02T08:20:00Z"))   # upstream stale
    result = run_daily(store, src, late)
    assert not result.proceed and result.reason == "upstream_stale"
    assert listing(store) == before


def test_second_run_the_same_day_is_refused(spark):
    src, store = fresh(spark)
    assert run_daily(store, src, EXTRACT_SETTINGS).proceed
    again = run_daily(store, src, EXTRACT_SETTINGS)
    assert not again.proceed and again.reason == "done_today"
    row = store.read_snapshot(REGISTRY).where(F.col("name") == "newsletters").first()
    assert row.next_run.replace(tzinfo=timezone.utc) == datetime(2024, 2, 1, 6, 0, tzinfo=timezone.utc)


@pytest.mark.parametrize("test", [False, True])
def test_summary_tells_how_each_ledger_grew(spark, test):
    src, store = fresh(spark)
    settings = replace(EXTRACT_SETTINGS, test=test)
    before = {name: stored_ledger(store, name).count() for name in LEDGERS}
    result = run_daily(store, src, settings)
    rows = {(r["step"], r["item"]): r["rows"] for r in run_summary(store, result, settings).collect()}
    sink = store.for_test() if test else store
    for name in LEDGERS:
        after = stored_ledger(sink, name).count()
        assert after > before[name]
        assert [rows[step, name] for step in ("ledger_before", "ledger_added", "ledger")] == [
            before[name], after - before[name], after]


def test_test_mode_leaves_live_state_untouched(spark):
    src, store = fresh(spark)
    live = [p for p in listing(store) if "_test" not in p.split(os.sep)[0]]
    result = run_daily(store, src, replace(EXTRACT_SETTINGS, test=True))
    assert result.proceed
    assert [p for p in listing(store) if "_test" not in p.split(os.sep)[0]] == live
    names = [r.name for r in store.for_test().read_snapshot(DEFINITIONS).collect()]
    assert names and all(n.startswith("NO USAR - ") for n in names)


def test_no_suppressed_address_is_exported(spark):
    src, store = fresh(spark, "sf0.01")
    run_daily(store, src, EXTRACT_SETTINGS)
    segments = store.read_snapshot(SEGMENTS)
    bad = segments.where(F.col("hardbounce").eqNullSafe(True) | F.col("do_not_contact").eqNullSafe(True))
    exported = resolved(store).where(F.col("app_id") != EXTRACT_SETTINGS.editorial.app_id)
    assert exported.join(bad, exported["Address"] == bad["email"], "left_semi").count() == 0


def test_older_batches_drop_out_of_segments(spark):
    src, store = fresh(spark)
    segments, subs = src.segments, spark.createDataFrame([("a@x.org",)], "email string")
    publish(store, segments, subs, EXTRACT_SETTINGS)
    later = replace(EXTRACT_SETTINGS, run=RunContext.at("2024-02-01T08:20:00Z"))
    publish(store, segments.limit(3), subs, later)       # a smaller batch the next day
    counts = {r.app_id: r["count"] for r in resolved(store).groupBy("app_id").count().collect()}
    assert all(v <= 3 for k, v in counts.items() if k != EXTRACT_SETTINGS.editorial.app_id)


def test_endpoint_files_carry_export_headers(spark):
    src, store = fresh(spark)
    publish(store, src.segments, spark.createDataFrame([("a@x.org",)], "email string"), EXTRACT_SETTINGS)
    root = store.path(ENDPOINTS).replace("file:", "")
    first = next(os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs
                 if f.endswith(".csv") and "app_news_daily" in d)
    with open(first, encoding="utf-8") as fh:
        assert fh.readline().strip() == ("ChannelType,Address,Attributes.md5,Attributes.includeId,"
                                         "Attributes.newsletter,Attributes.tipo_usuario_img,"
                                         "Attributes.tipo_usuario_url")


def test_replay_never_loses_addresses_or_clears_latches(spark):
    src, store = fresh(spark)
    versions = replay_days(store, src, EXTRACT_SETTINGS, date(2024, 1, 29), date(2024, 1, 31))
    assert len(versions) == 3
    prev = src.segments
    for v in versions:
        cur = store.read_snapshot(SEGMENTS, v)
        assert prev.join(cur, "email", "left_anti").count() == 0
        cleared = prev.where("hardbounce").join(cur.where("hardbounce"), "email", "left_anti")
        assert cleared.count() == 0
        prev = cur
    for name in LEDGERS:
        led = stored_ledger(store, name)
        assert led.count() == led.distinct().count()


def test_editorial_suppression_option(spark):
    from listkeeper.operators.exports import editorial_endpoints
    subs = spark.createDataFrame([("a@x.org",), ("b@x.org",), ("c@x.org",)], "email string")
    segs = spark.createDataFrame([("a@x.org", True, None), ("b@x.org", None, None)],
                                 "email string, hardbounce boolean, do_not_contact boolean")
    run, ed = EXTRACT_SETTINGS.run, EXTRACT_SETTINGS.editorial
    assert editorial_endpoints(subs, run, ed).count() == 3
    kept = sorted(r.address for r in editorial_endpoints(subs, run, ed, segs).collect())
    assert kept == ["b@x.org", "c@x.org"]


def test_command_line_runs_once_a_day(spark):
    from listkeeper.__main__ import main
    store = tempfile.mkdtemp(prefix="cli-")
    tables = tables_dir("sf0.001")
    assert main(["bootstrap", "--tables", tables, "--store", store]) == 0
    run = ["daily", "--tables", tables, "--store", store, "--run-ts", "2024-01-31T08:20:00Z"]
    assert main(run) == 0
    assert main(run) == 1          # already done today: the gate refuses
    assert main(run + ["--test"]) == 0
