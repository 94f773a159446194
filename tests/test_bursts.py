"""Alerts on sudden bounces equal a plain count, as a table and as a stream that stops half-way."""

from __future__ import annotations

import math
import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

from listkeeper.streaming.bursts import bounce_bursts, burst_alerts, start_burst_alerts

EVENTS = "event_id bigint, destination string, event_ts timestamp_ntz, loaded_at timestamp"
START = datetime(2024, 1, 1)


def made_up_events():
    """A week of bounces in order of arrival: bursts, late arrivals, repeated rows and unusable addresses."""
    draw = random.Random(5)
    rows = []
    for number in range(1500):
        burst = number % 5 == 0
        minutes = draw.choice([3000, 3050, 7000]) + draw.randrange(40) if burst else draw.randrange(7 * 1440)
        at = START + timedelta(minutes=minutes)
        delay = draw.choice([1, 60, 24 * 60, 24 * 60 + 1, 9000])
        to = draw.choice(["a@One.test ", "b@one.test", "x@y@two.test", None, "nobody", "c@"] if burst else
                         ["a@one.test", "d@three.test", "e@two.test"])
        rows += [(number, to, at, (at + timedelta(minutes=delay)).replace(tzinfo=timezone.utc))] * draw.choice([1, 1, 2])
    return sorted(rows, key=lambda r: r[3])


def counted(rows):
    """The alerts by looking back over the day before each hour."""
    hours = Counter()
    for _, to, at, loaded in set(rows):
        if to and "@" in to and loaded.replace(tzinfo=None) - at <= timedelta(hours=24):
            hours[to.rsplit("@", 1)[1].strip(" ").lower(), at.replace(minute=0)] += 1
    alerts = set()
    for (domain, hour), bounces in hours.items():
        usual = sum(hours.get((domain, hour - timedelta(hours=h)), 0) for h in range(1, 25)) / 24
        if bounces >= 5 and bounces > usual + 3 * math.sqrt(usual):
            alerts.add((domain, hour, bounces, round(usual, 6)))
    return alerts


def alerts_of(frame):
    rows = [(r.domain, r.hour, r.bounces, round(r.usual, 6)) for r in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_alerts_of_a_table(spark):
    rows = made_up_events()
    want = counted(rows)
    assert len({domain for domain, *_ in want}) >= 3
    assert alerts_of(bounce_bursts(spark.createDataFrame(rows, EVENTS))) == want
    assert alerts_of(bounce_bursts(spark.createDataFrame([], EVENTS))) == set()


def test_alerts_of_a_stream_that_stops(spark):
    rows = made_up_events()
    later = rows[-1][3] + timedelta(days=3)
    root = tempfile.mkdtemp(prefix="bursts-")
    parts = [rows[:600], rows[600:1100], rows[1100:], [(None, None, later.replace(tzinfo=None), later)]]
    raised = set()
    for number, part in enumerate(parts):
        spark.createDataFrame(part, EVENTS).coalesce(1).write.parquet(f"{root}/in/{number}")
        stream = spark.readStream.schema(EVENTS).parquet(f"{root}/in/*")
        start_burst_alerts(stream, f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
        now = alerts_of(burst_alerts(spark, f"{root}/alerts"))
        assert raised <= now
        raised = now
    assert raised == counted(rows)
