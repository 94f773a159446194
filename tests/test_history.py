"""Logs of past runs, ledger compaction and settings files, on small made-up rows."""

from __future__ import annotations

import json
import random
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from builders import contact, df, header, line, segment
from listkeeper.config import EXTRACT_SETTINGS, Newsletter, with_file
from listkeeper.operators.audiences import unreachable_subscribers
from listkeeper.operators.history import daily_changes, ledger_growth, pointing_periods, suppression_delay, update_verdicts
from listkeeper.operators.ledgers import LEDGER_SCHEMA, compact_ledger, ledger_table, stored_ledger
from listkeeper.operators.segments import Latch, apply_steps
from listkeeper.plans import audience_jobs, history_jobs
from listkeeper.plans.daily import run_daily
from listkeeper.plans.export_jobs import exported
from listkeeper.plans.flag_history import CHANGES, flag_periods, record_day, record_days
from listkeeper.plans.state import DEFINITIONS, SEGMENTS, bootstrap, new_store
from listkeeper.sources.tables import SourceTables
from table_rows import assert_same_rows, tables_dir

TZ = "America/Santiago"


def utc(day, hour=12, month=1):
    return datetime(2024, month, day, hour, tzinfo=timezone.utc)


def emails(frame):
    return sorted(r.email for r in frame.collect())


@pytest.mark.parametrize("job, sql", [
    (history_jobs.compact_ledgers, history_jobs.COMPACT_LEDGERS_SQL),
    (history_jobs.ledger_growth_by_day, history_jobs.LEDGER_GROWTH_BY_DAY_SQL),
    (history_jobs.suppression_delay_job, history_jobs.SUPPRESSION_DELAY_SQL),
    (history_jobs.segment_update_check, history_jobs.SEGMENT_UPDATE_CHECK_SQL),
    (audience_jobs.unreachable_subscribers_job, audience_jobs.UNREACHABLE_SUBSCRIBERS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_job_equals_its_sql(spark, job, sql):
    folder = tables_dir("sf0.01")
    assert_same_rows(job(spark, folder), folder, sql)


def test_compaction_keeps_every_address_once(spark):
    store = new_store(spark, "compaction")
    table = ledger_table("dnc")
    for batch in (["a@x.test", "b@x.test"], ["b@x.test", " a@x.test"]):
        store.append(table, spark.createDataFrame([(e,) for e in batch], LEDGER_SCHEMA))
    old_reader = stored_ledger(store, "dnc")
    assert compact_ledger(store, "dnc")
    assert emails(stored_ledger(store, "dnc")) == [" a@x.test", "a@x.test", "b@x.test"]
    assert len(store.batches(table)) == 1 and old_reader.count() == 4
    store.append(table, spark.createDataFrame([("c@x.test",)], LEDGER_SCHEMA))
    compact_ledger(store, "dnc")
    assert emails(stored_ledger(store, "dnc")) == [" a@x.test", "a@x.test", "b@x.test", "c@x.test"]


def test_compaction_keeps_a_batch_committed_meanwhile(spark):
    store = new_store(spark, "compaction")
    store.append("t", spark.createDataFrame([("a@x.test",)], LEDGER_SCHEMA))

    def merge(rows):
        store.append("t", spark.createDataFrame([("late@x.test",)], LEDGER_SCHEMA))
        return rows.distinct()

    store.compact("t", LEDGER_SCHEMA, merge)
    assert emails(store.read_all("t", LEDGER_SCHEMA)) == ["a@x.test", "late@x.test"]


def test_failed_compaction_leaves_the_old_batches(spark):
    store = new_store(spark, "compaction")
    store.append("t", spark.createDataFrame([("a@x.test",)], LEDGER_SCHEMA))

    def fail(rows):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        store.compact("t", LEDGER_SCHEMA, fail)
    assert emails(store.read_all("t", LEDGER_SCHEMA)) == ["a@x.test"]


def test_growth_counts_local_days_and_committed_batches_only(spark):
    rows = [("dnc", "b1", utc(2, 2), "a@x.test"), ("dnc", "b2", utc(2), "a@x.test"), ("dnc", "b2", utc(2), "b@x.test"),
            ("dnc", "b3", None, "c@x.test")]
    batches = spark.createDataFrame(rows, "ledger string, batch string, committed_at timestamp, email string")
    got = sorted(map(tuple, ledger_growth(batches, TZ).collect()))
    assert got == [("dnc", date(2024, 1, 1), 1, 1), ("dnc", date(2024, 1, 2), 1, 2)]
    events = spark.createDataFrame([(" A@x.test", datetime(2024, 1, 1, 2)), ("b@x.test", datetime(2024, 1, 3)),
                                    ("c@x.test", datetime(2024, 1, 3)), (" ", datetime(2024, 1, 3)), (None, datetime(2024, 1, 3))],
                                   "destination string, event_ts timestamp_ntz")
    delays = {r.address: r.exposed_hours for r in suppression_delay({"dnc": events}, batches).collect()}
    assert delays == {"a@x.test": 24.0, "b@x.test": 0.0, "c@x.test": None}


def test_segment_pointers(spark):
    rows = [(1, "A", "s", "x", "one", utc(1)), (1, "A", "s", "x", "one", utc(1)), (2, "A", "s", "x", "two", utc(2)),
            (3, "A", "s", "y", None, utc(3)), (4, "A", "s", "x", "back", utc(4)),
            (5, "B", "s", "z", "NO USAR - z", utc(4)), (6, "C", "s", "z", "z", utc(3)), (7, "D", "s", "n", None, utc(4)),
            (8, "C", "s", "w", "later", utc(9))]
    updates = spark.createDataFrame(rows, "update_id bigint, app_id string, segment_id string, include_id string, "
                                          "name string, updated_at timestamp")
    periods = pointing_periods(updates).where("app_id = 'A'").orderBy("position").collect()
    assert [(p.position, p.include_id, p.name, p.updates) for p in periods] == [
        (1, "x", "one", 2), (2, "y", None, 1), (3, "x", "back", 1)]
    assert [p.pointed_until for p in periods] == [periods[1].pointed_from, periods[2].pointed_from, None]
    verdicts = {r.app_id: r.verdict for r in update_verdicts(updates, date(2024, 1, 4), TZ).collect()}
    assert verdicts == {"A": "old_batch", "B": "test", "C": "stale", "D": "ok"}


def test_flag_periods(spark):
    """Five days of made-up tables: values change and return, addresses come, go and come back, a flag is added."""
    draw = random.Random(3)
    store = new_store(spark, "flags")
    days = {}
    for day in range(1, 6):
        flags = {f"{i}@x.test": draw.choice([True, False, None]) for i in range(40) if draw.random() < 0.8}
        if day == 4:
            flags = days[3]
        days[day] = flags
        table = df(spark, "segments", [segment(email, flag) for email, flag in flags.items()])
        version = store.write_snapshot(SEGMENTS, table if day < 3 else table.withColumn("nl_new", F.lit(None).cast("boolean")))
        assert record_day(store, date(2024, 1, day), version)
        assert not record_day(store, date(2024, 1, day), version)
    assert spark.read.parquet(store.batches(CHANGES)[3]).count() == 0
    periods = flag_periods(store).collect()
    for day, flags in days.items():
        valid = [r for r in periods if r.valid_from.day <= day and (r.valid_to is None or r.valid_to.day >= day)]
        assert Counter((r.email, r.nl_optin) for r in valid) == Counter(flags.items())
    by_address = sorted(periods, key=lambda r: (r.email, r.valid_from))
    for one, other in zip(by_address, by_address[1:]):
        if one.email == other.email and (other.valid_from - one.valid_to).days == 1:
            assert one.nl_optin is not other.nl_optin


def test_days_recorded_together(spark):
    """Made-up tables whose addresses come, go and change: one pass finds what single days find, shuffling each table once."""
    draw = random.Random(5)
    single, together = new_store(spark, "flags"), new_store(spark, "flags")
    versions = {}
    for day in range(1, 7):
        table = df(spark, "segments", [segment(f"{i}@x.test", draw.choice([True, False, None]))
                                       for i in range(40) if draw.random() < 0.7])
        versions[date(2024, 1, day)] = together.write_snapshot(SEGMENTS, table)
        record_day(single, date(2024, 1, day), single.write_snapshot(SEGMENTS, table))
    early = {day: version for day, version in versions.items() if day.day < 4}
    assert [record_days(together, some) for some in (early, versions, versions)] == [3, 3, 0]
    assert Counter(flag_periods(together).collect()) == Counter(flag_periods(single).collect())
    tables = [(day, together.read_snapshot(SEGMENTS, version)) for day, version in versions.items()]
    plan = daily_changes(tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_unreachable_reasons(spark):
    people = range(1, 7)
    got = unreachable_subscribers(
        df(spark, "contacts", [contact(1, 1, "ok@x.test"), contact(2, 1, "blocked@x.test"), contact(3, 2, "nothing"),
                               contact(4, 3, "old@x.test", active="N"), contact(5, 4, "blocked@x.test"),
                               contact(6, 3, None, active=None), contact(7, None, "nobody@x.test")]),
        df(spark, "partners", [(i, f"{i}", "J" if i == 6 else "N") for i in people]),
        df(spark, "lines", [line(i, i, i, "PLAN DIGITAL") for i in people]),
        df(spark, "headers", [header(i, i) for i in people]), "%DIGITAL%",
        df(spark, "blocks", [("blocked@x.test",), (None,)]))
    assert {r.partner_id: r.reason for r in got.collect()} == {
        2: "no_address", 3: "not_usable", 4: "blocked", 5: "no_contact"}


def test_a_refresh_takes_any_number_of_key_sets(spark):
    sets = {f"k{i}": df(spark, "blocks", [(f"{i}@x.test",)]) for i in range(70)}
    rows = df(spark, "segments", [segment("0@x.test"), segment("69@x.test"), segment("70@x.test")])
    got = apply_steps(rows, sets, [Latch("hardbounce", tuple(sets))])
    assert {r.email: r.hardbounce for r in got.collect()} == {"0@x.test": True, "69@x.test": True, "70@x.test": None}


@pytest.mark.parametrize("job", [audience_jobs.members, audience_jobs.audience_sizes])
def test_lines_are_scanned_at_most_once(spark, job):
    plan = job(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("sub_lines.parquet") <= 1


def test_run_under_a_settings_file(spark, tmp_path):
    catalog = [{"name": n, "flag": flag, "app_id": f"app_{n}", "segment_id": n, "attribute": n, "enabled": on}
               for n, flag, on in (("morning", "nl_optin", True), ("weekend", "nl_product_b", False))]
    path = tmp_path / "job.json"
    path.write_text(json.dumps({"catalog": catalog, "hardbounce_since": "2023-12-01", "unsubscribes_suppress": True}, indent=1))
    settings = with_file(spark, EXTRACT_SETTINGS, str(path))
    assert settings.hardbounce_since == datetime(2023, 12, 1)
    src = SourceTables(spark, tables_dir("sf0.001"))
    store = new_store(spark, "configured")
    bootstrap(store, src)
    unknown = Newsletter("x", "nl_unknown", "app_x", "x", "x")
    with pytest.raises(ValueError, match="no flag for: x"):
        run_daily(store, src, replace(settings, catalog=(unknown,)))
    version = run_daily(store, src, settings).segments_version
    want = store.read_snapshot(SEGMENTS, version).where(
        "nl_optin and not coalesce(hardbounce, false) and not coalesce(do_not_contact, false)")
    got = exported(store, settings).collect()
    assert {r.newsletter for r in got} == {"morning"} and sorted(r.address for r in got) == emails(want)
    assert "weekend" not in [r.segment_id for r in store.read_snapshot(DEFINITIONS).collect()]
