"""Several writers of one table, test twins, settings files and reruns.

All addresses are made up for the tests.
"""

from __future__ import annotations

import json
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from builders import df, segment
from listkeeper.config import EXTRACT_SETTINGS, with_file
from listkeeper.operators.ledgers import LEDGER_SCHEMA, ledger_table, stored_ledger
from listkeeper.plans.segment_jobs import record_opt_outs
from listkeeper.plans.state import SEGMENTS, copy_live_to_twins
from listkeeper.sinks.store import OutdatedSnapshotError, TableStore


def store_of(spark, *emails):
    store = TableStore(spark, tempfile.mkdtemp(prefix="writers-"))
    store.write_snapshot(SEGMENTS, df(spark, "segments", [segment(e, True) for e in emails]), tag="run-1")
    return store


def test_an_outdated_commit_is_refused_and_leaves_nothing(spark):
    store = store_of(spark, "a@x.org")
    base = store.versions(SEGMENTS)[-1]
    newer = store.write_snapshot(SEGMENTS, df(spark, "segments", [segment("b@x.org")]))
    with pytest.raises(OutdatedSnapshotError):
        store.write_snapshot(SEGMENTS, df(spark, "segments", [segment("c@x.org")]), base=base)
    assert store.versions(SEGMENTS) == [base, newer]
    assert not [c for c in store._children(store.path(SEGMENTS)) if c.startswith("draft-")]


@pytest.mark.parametrize("first", ["hardbounce", "do_not_contact"])
def test_two_interleaved_writers_lose_nothing(spark, first):
    store = store_of(spark, "a@x.org", "b@x.org")
    second = ({"hardbounce", "do_not_contact"} - {first}).pop()
    tries = []

    def change(segments):
        tries.append(1)
        if len(tries) == 1:     # the other job starts later and commits earlier
            store.change_snapshot(SEGMENTS, lambda s: s.withColumn(first, F.lit(True)))
        return segments.withColumn(second, F.lit(True))

    store.change_snapshot(SEGMENTS, change)
    assert len(tries) == 2
    assert store.read_snapshot(SEGMENTS).where("hardbounce and do_not_contact").count() == 2
    assert store.latest_tag(SEGMENTS)[1] == "run-1"


def test_opt_outs_change_only_their_newsletter(spark):
    store = store_of(spark, "a@x.org", "b@x.org", " a@x.org")
    events = spark.createDataFrame([(" A@x.org ", "app_news_daily"), ("b@x.org", "other"), (None, "app_news_daily")],
                                   "destination string, app_id string")
    record_opt_outs(store, events, EXTRACT_SETTINGS.catalog[0])
    got = {r.email: r.nl_optin for r in store.read_snapshot(SEGMENTS).collect()}
    assert got == {"a@x.org": False, "b@x.org": True, " a@x.org": True}


def test_twins_forget_earlier_tests(spark):
    store = store_of(spark, "a@x.org")
    store.append(ledger_table("hardbounce"), spark.createDataFrame([("a@x.org",)], LEDGER_SCHEMA))
    test = store.for_test()
    test.append(ledger_table("hardbounce"), spark.createDataFrame([("left@over.org",)], LEDGER_SCHEMA))
    for _ in range(2):
        copy_live_to_twins(store)
        assert [r.email for r in stored_ledger(test, "hardbounce").collect()] == ["a@x.org"]
        assert stored_ledger(test, "dnc").count() == 0
    assert [r.email for r in stored_ledger(store, "hardbounce").collect()] == ["a@x.org"]


def from_file(spark, content):
    folder = tempfile.mkdtemp(prefix="settings-")
    with open(f"{folder}/job.json", "w", encoding="utf-8") as file:
        json.dump(content, file)
    return with_file(spark, EXTRACT_SETTINGS, f"{folder}/job.json")


def test_banners_and_editorial_come_from_the_file(spark):
    got = from_file(spark, {"banners": {"subscriber_url": "/mine"}, "editorial": {"name": "letters"},
                            "hardbounce_until": "2024-01-30", "admit_secondary": True})
    assert got.banners == replace(EXTRACT_SETTINGS.banners, subscriber_url="/mine")
    assert got.editorial == replace(EXTRACT_SETTINGS.editorial, name="letters")
    assert got.hardbounce_until.year == 2024 and got.admit_secondary


@pytest.mark.parametrize("wrong", [
    {"banners": {"colour": "red"}}, {"banners": "red"}, {"editorial": {"name": 3}}, {"catalog": {"name": "x"}},
    {"catalog": [{"name": "x"}]}, {"hardbounce_since": "soon"}, {"unsubscribe_until": 5}, {"run": "now"},
    {"admit_secondary": "yes"}, {"colour": "red"}, ["banners"]])
def test_a_wrong_setting_is_refused_on_reading(spark, wrong):
    with pytest.raises(ValueError):
        from_file(spark, wrong)
