"""A backfill shares the work on the source tables between its days and changes no day's result."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest

from builders import contact, header, line, segment
from builders import SCHEMAS as BUILT
from listkeeper.config import EXTRACT_SETTINGS
from listkeeper.operators.ledgers import LEDGERS, stored_ledger
from listkeeper.plans.daily import day_settings, replay_days
from listkeeper.plans.segment_jobs import refresh_and_store
from listkeeper.plans.state import SEGMENTS, bootstrap
from listkeeper.session import fresh_run_dir
from listkeeper.sinks.store import TableStore
from listkeeper.sources.tables import SCHEMAS, SourceTables

FIRST, LAST = date(2024, 1, 28), date(2024, 1, 30)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Made-up source tables in which lines, contracts and events begin and end within the backfilled days."""
    draw = random.Random(11)
    root = str(tmp_path_factory.mktemp("tables"))
    people = range(1, 121)

    def day() -> date:
        return date(2024, 1, 25) + timedelta(days=draw.randrange(8))

    def at() -> datetime:
        return datetime(day().year, 1, day().day, draw.randrange(24))

    def event(i: int) -> tuple:
        return (i, draw.choice([f"P{i % 50}@x.test", f"p{i % 50}@x.test", None]), at(),
                datetime(2024, 2, 1, tzinfo=timezone.utc), "app")

    lines = []
    for i in range(1, 201):
        start, end = draw.choice([(date(2023, 1, 1), day()), (day(), date(2025, 1, 1)), (day(), None)])
        who = draw.choice(people)
        lines.append(line(i, draw.randrange(1, 101), who, draw.choice(["PLAN DIGITAL", "PLAN PRINT", "OTHER"]),
                          f"n{who}", start, end))
    rows = {
        "partners": [(i, f"n{i}", draw.choice("NNNJ")) for i in people],
        "contacts": [contact(i, i % 120 + 1, draw.choice(["P{}@x.test", " p{}@x.test", "p{}@x.test"]).format(i % 90),
                             f"n{i % 120 + 1}") for i in range(1, 181)],
        "sub_headers": [header(i, draw.choice(people), activated=at()) for i in range(1, 101)],
        "sub_lines": lines,
        "relations": [(f"n{draw.choice(people)}", f"n{draw.choice(people)}", draw.choice("YSN1")) for _ in range(90)],
        "address_blocks": [(f"p{i}@x.test", "blocked", date(2024, 1, 1)) for i in range(0, 90, 17)],
        "unsubscribe_events": [(*event(i), "link") for i in range(80)],
        "hardbounce_events": [(*event(i), "550", None) for i in range(80)],
        "dnc_sheet": [("P7@x.test", None, None, None)],
        "suppression_ledgers": [("hardbounce", "p3@x.test")],
        "segments": [segment(f"p{i}@x.test", draw.choice([True, False, None]), benefit=draw.choice([True, False]),
                             benefit_date=draw.choice([None, date(2024, 1, 2)])) for i in range(0, 90, 2)],
        "job_registry": [(EXTRACT_SETTINGS.job_name, "python", datetime(2024, 1, 24, tzinfo=timezone.utc), None, None, None)],
    }
    for name, found in rows.items():
        spark.createDataFrame(found, SCHEMAS.get(name) or BUILT[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


class WatchedStore(TableStore):
    """Notes which source tables each write reads."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.read = Counter()

    def note(self, df):
        self.read.update({f.split("/")[-2] for f in df.inputFiles() if f.split("/")[-2].endswith(".parquet")})

    def stage(self, name, df):
        self.note(df)
        return super().stage(name, df)

    def write_snapshot(self, name, df, *args, **options):
        self.note(df)
        return super().write_snapshot(name, df, *args, **options)


def new(spark, src) -> WatchedStore:
    store = WatchedStore(spark, fresh_run_dir(spark, "backfill"))
    bootstrap(store, src)
    store.read.clear()
    return store


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_a_backfill_stores_what_single_days_store(spark, tables):
    src = SourceTables(spark, tables)
    together, single = new(spark, src), new(spark, src)
    versions = replay_days(together, src, EXTRACT_SETTINGS, FIRST, LAST)
    seen = []
    for i, version in enumerate(versions):
        want = refresh_and_store(single, src, day_settings(EXTRACT_SETTINGS, FIRST + timedelta(days=i)))
        seen.append(rows(single.read_snapshot(SEGMENTS, want)))
        assert rows(together.read_snapshot(SEGMENTS, version)) == seen[-1]
    assert len({frozenset(s) for s in seen}) == len(seen)
    for flag in (1, 2, 3, 4):
        assert {r[flag] for r in seen[-1]} >= {True}
    for name in LEDGERS:
        assert rows(stored_ledger(together, name)) == rows(stored_ledger(single, name))


def test_more_days_read_the_source_tables_no_more_often(spark, tables):
    src = SourceTables(spark, tables)
    reads = []
    for last in (FIRST, LAST):
        store = new(spark, src)
        replay_days(store, src, EXTRACT_SETTINGS, FIRST, last)
        reads.append({name: times for name, times in store.read.items() if name != "dnc_sheet.parquet"})
    assert reads[0] == reads[1] and "sub_lines.parquet" in reads[0]
