"""Control groups, recoverable bounces and stored summaries against plain Python.

All addresses and events are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import tempfile
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from builders import df, segment
from listkeeper.config import EXTRACT_SETTINGS
from listkeeper.operators import holdouts
from listkeeper.operators.holdouts import held_out
from listkeeper.operators.sketches import SKETCHES, addresses_by_period, daily_sketches
from listkeeper.operators.timelines import merged_periods
from listkeeper.plans.export_jobs import exported, publish
from listkeeper.sinks.store import TableStore


def draw(row):
    return hashlib.md5("".join(row).encode()).hexdigest()


def plain_group(audience, before):
    group = set()
    for name in {n for n, _ in audience}:
        own = sorted((r for r in audience if r[0] == name), key=lambda r: (r not in before, draw(r)))
        group |= {(*r, r in before) for r in own[: len(own) // 10]}
    return group


@pytest.mark.parametrize("digits", [4, 1])
def test_control_groups_are_exact_and_stable(spark, monkeypatch, digits):
    monkeypatch.setattr(holdouts, "_BUCKET_DIGITS", digits)
    rng = random.Random(digits)
    readers = [("daily", f"r{i}@x.org") for i in range(230)] + [("weekly", f"r{i}@x.org") for i in range(19)] + [("new", "a@x.org")]
    before: set = set()
    for day in range(3):
        audience = {r for r in readers if rng.random() < (0.9, 0.5, 0.95)[day]}
        rows = spark.createDataFrame(sorted(audience), "newsletter string, email string")
        last = spark.createDataFrame(sorted(before), "newsletter string, email string") if day else None
        got = {tuple(r) for r in held_out(rows.repartition(5), last).collect()}
        assert got == plain_group(audience, before)
        before = {r[:2] for r in got}


def test_a_held_out_tenth_is_not_sent(spark):
    emails = [f"r{i}@x.org" for i in range(40)]
    segments = df(spark, "segments", [segment(e, True) for e in emails])
    store = TableStore(spark, tempfile.mkdtemp(prefix="holdout-"))
    settings = replace(EXTRACT_SETTINGS, hold_out=True)
    for _ in range(2):
        publish(store, segments, segments.select("email"), settings)
        sent = {r.address for r in exported(store, settings).collect()}
        assert {e for e in emails if e not in sent} == {e for _, e, _ in plain_group({("Daily Digest", e) for e in emails}, set())}


def test_periods_merge_when_they_touch(spark):
    day = date(2024, 1, 1)
    rng = random.Random(8)
    rows = [(rng.randrange(6), day + timedelta(a), day + timedelta(a + rng.randrange(-1, 9)))
            for a in (rng.randrange(60) for _ in range(60))]
    got = merged_periods(spark.createDataFrame(rows, "k int, first date, last date"), ["k"]).collect()
    covered = {(k, a + timedelta(i)) for k, a, b in rows for i in range((b - a).days + 1)}
    starts = {(k, d) for k, d in covered if (k, d - timedelta(1)) not in covered}
    assert {(r.k, r.first) for r in got} == starts and len(got) == len(starts)
    assert {(r.k, r.first + timedelta(i)) for r in got for i in range((r.last - r.first).days + 1)} == covered


def test_summaries_of_days_answer_weeks_and_months(spark):
    rng = random.Random(9)
    events = [(datetime(2024, 1, 1) + timedelta(days=rng.randrange(40)), rng.choice(["a", "b"]),
               f" R{rng.randrange(3000)}@x.org"[rng.randrange(2):]) for _ in range(9000)]
    odd = [(events[0][0], "a", None), (events[0][0], "a", "  ")]
    logs = spark.createDataFrame(events + events[:50] + odd, "event_ts timestamp_ntz, app_id string, destination string")
    store = TableStore(spark, tempfile.mkdtemp(prefix="sketches-"))
    for part in (logs.where("event_ts < '2024-01-20'"), logs.where("event_ts >= '2024-01-20'")):
        store.append("lost", daily_sketches(part))
    got = {tuple(r)[:3]: r.approx_addresses for r in addresses_by_period(store.read_all("lost", SKETCHES)).collect()}
    want: dict = {}
    for moment, app, email in events:
        day = moment.date()
        for period, start in (("day", day), ("week", day - timedelta(day.weekday())), ("month", day.replace(day=1))):
            for name in (app, "all"):
                want.setdefault((period, start, name), set()).add(email.strip().lower())
    assert got.keys() == want.keys()
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in want.items())
