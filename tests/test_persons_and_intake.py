"""Person-level suppression against a plain search, and ledgers fed from deliveries.

All people, addresses and events are made up for the tests.
"""

from __future__ import annotations

import glob
import random
import tempfile
from collections import defaultdict, deque
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest

from builders import SCHEMAS
from listkeeper.config import EXTRACT_SETTINGS, RunContext
from listkeeper.operators.ledgers import compact_ledger, ledger_table, ledger_times, stored_ledger
from listkeeper.operators.links import connected_components
from listkeeper.operators.persons import personal_keys, persons_of
from listkeeper.plans.ledger_jobs import take_deliveries, update_ledgers
from listkeeper.sinks.store import TableStore
from listkeeper.sources.deliveries import write_deliveries


def plain_persons(held, asked):
    """Distances by breadth-first search, and each partner's person by merging."""
    person = {p: p for partners in held.values() for p in partners}
    for partners in held.values():
        merged = {person[p] for p in partners}
        person = {p: min(merged) if q in merged else q for p, q in person.items()}
    hops = {k: 0 for k in held if k in asked}
    waiting = deque(hops)
    while waiting:
        key = waiting.popleft()
        for other in held:
            if other not in hops and held[other] & held[key]:
                hops[other] = hops[key] + 1
                waiting.append(other)
    return {k: (min(person[p] for p in held[k]), n) for k, n in hops.items() if "@" in k}


@pytest.mark.parametrize("seed", [1, 2])
def test_persons_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    contacts = [(i, rng.randrange(60) or None, f"{' ' * rng.randrange(2)}A{rng.randrange(70)}@x.org") for i in range(90)]
    contacts += [(200 + i, i, "office@x.org") for i in range(1, 9)] + [(300, 5, None), (301, 5, "nowhere"), contacts[0]]
    ids = ["11111111-1", "22222222-2", "33333333-3", "no id", None]
    partners = [(i, rng.choice(ids) if i % 9 == 0 else None, "N") for i in range(1, 60)]
    tables = (spark.createDataFrame([(c, p, None, e, "Y", "Y", "03") for c, p, e in contacts], SCHEMAS["contacts"]),
              spark.createDataFrame(partners, SCHEMAS["partners"]))
    held = defaultdict(set)
    for _, partner, email in contacts:
        if partner and email and "@" in email:
            held[email.strip().lower()].add(partner)
    for partner, national_id, _ in partners:
        if national_id in ids[:3]:
            held[national_id].add(partner)
    held = {k: p for k, p in held.items() if len(p) <= 3}
    asked = {f"a{i}@x.org" for i in rng.sample(range(70), 6)} | {"office@x.org"}
    requests = spark.createDataFrame([(f" {a} ",) for a in asked] + [(None,), ("11111111-1",)], "email string")
    got = persons_of(personal_keys(*tables), requests).collect()
    assert {r.address: (r.person_id, r.hops) for r in got} == plain_persons(held, asked)
    for row in got:
        assert row.path[0] in asked and row.path[-1] == row.address and len(row.path) == 2 * row.hops + 1
        assert all(int(row.path[i]) in held[row.path[i - 1]] & held[row.path[i + 1]] for i in range(1, len(row.path), 2))
    assert persons_of(personal_keys(*tables), requests.limit(0)).count() == 0


def test_components_of_a_hub_and_a_chain(spark):
    links = [(1, i) for i in range(2, 300)] + [(1000 + i, 1001 + i) for i in range(40)] + [(None, 4), (7, 7)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 1 for i in range(1, 300)}, **{1000 + i: 1000 for i in range(41)}}


DAY = datetime(2024, 1, 25, 8, 20, tzinfo=timezone.utc)
EVENTS = "event_id bigint, destination string, event_ts timestamp_ntz, loaded_at timestamp, app_id string"


def test_deliveries_are_taken_once_and_old_files_stay_unread(spark):
    # The second event arrives exactly at the cut; the last address is listed already.
    loaded = [timedelta(hours=-30), timedelta(0), timedelta(microseconds=1), timedelta(hours=30), timedelta(hours=31)]
    events = [(i, f"P{i}@x.org" if i < 4 else "p0@x.org", datetime(2024, 1, 24), DAY + t, "app") for i, t in enumerate(loaded)]
    folder = tempfile.mkdtemp(prefix="deliveries-")
    write_deliveries(spark.createDataFrame([*events, events[1]], EVENTS), f"{folder}/unsubscribe", DAY)
    store = TableStore(spark, tempfile.mkdtemp(prefix="intake-"))

    def run(day):
        settings = replace(EXTRACT_SETTINGS, run=RunContext(DAY + timedelta(days=day)))
        done = take_deliveries(store, folder, settings, ("unsubscribe",))["unsubscribe"]
        return sorted(r.email for r in done.added.collect())

    assert run(0) == ["p0@x.org", "p1@x.org"]
    for old in glob.glob(f"{folder}/unsubscribe/delivery=2024012[45]*/*.parquet"):
        with open(old, "wb") as file:
            file.write(b"no longer a Parquet file")
    assert run(0) == []
    assert run(1) == ["p2@x.org"]
    compact_ledger(store, "unsubscribe")
    assert store.latest_mark(ledger_table("unsubscribe")) == "20240126T082000Z"
    assert run(2) == ["p3@x.org"] and run(3) == []
    joined = {r.email: r.added_at for r in ledger_times(store, "unsubscribe").collect()}
    assert len(joined) == stored_ledger(store, "unsubscribe").count() == 4
    assert joined["p3@x.org"] - joined["p0@x.org"] == timedelta(days=2)


def test_the_daily_update_can_read_deliveries(spark):
    folder = tempfile.mkdtemp(prefix="deliveries-")
    events = [(i, f"p{i}@x.org", datetime(2024, 1, 24), DAY + timedelta(days=i), "app") for i in range(2)]
    write_deliveries(spark.createDataFrame(events, EVENTS), f"{folder}/unsubscribe", DAY)
    store = TableStore(spark, tempfile.mkdtemp(prefix="intake-"))
    for day in range(2):
        settings = replace(EXTRACT_SETTINGS, run=RunContext(DAY + timedelta(days=day)), deliveries=folder)
        for target in (store.for_test(), store.for_test(), store):
            done = update_ledgers(target, None, settings, ("unsubscribe",))["unsubscribe"]
        assert [r.email for r in done.added.collect()] == [f"p{day}@x.org"]
    assert stored_ledger(store.for_test(), "unsubscribe").count() == 2
