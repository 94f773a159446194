"""Ledger growth, the state store's commit rules, and strict CSV loading."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StringType, StructField, StructType

from listkeeper.operators.ledgers import (
    dnc_candidates,
    ensure_ledgers,
    hardbounce_candidates,
    ledger_table,
    stored_ledger,
    update_ledger,
)
from listkeeper.sinks.files import export_csv
from listkeeper.sinks.store import TableStore
from listkeeper.sources.csv import MalformedCsvError, load_csv

EVENTS = "event_id bigint, destination string, event_ts timestamp_ntz"


def fresh_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def emails(frame):
    return sorted(r.email for r in frame.collect())


def test_update_appends_only_new_and_rerun_adds_nothing(spark):
    store = fresh_store(spark)
    store.append(ledger_table("unsubscribe"), spark.createDataFrame([("a@x.org",)], "email string"))
    cands = spark.createDataFrame([("a@x.org",), ("b@x.org",)], "email string")
    first = update_ledger(store, "unsubscribe", cands)
    assert first.wrote and emails(first.added) == ["b@x.org"]
    assert {(r.email, r.is_new) for r in first.result.collect()} == {("a@x.org", False), ("b@x.org", True)}
    batches = store.batches(ledger_table("unsubscribe"))
    second = update_ledger(store, "unsubscribe", cands)
    assert not second.wrote
    assert store.batches(ledger_table("unsubscribe")) == batches   # skipped write: no new batch
    assert emails(stored_ledger(store, "unsubscribe")) == ["a@x.org", "b@x.org"]


def test_half_written_batch_is_invisible(spark):
    store = fresh_store(spark)
    folder = store.append(ledger_table("dnc"), spark.createDataFrame([("a@x.org",)], "email string"))
    os.remove(os.path.join(folder.replace("file:", ""), "_SUCCESS"))
    assert stored_ledger(store, "dnc").count() == 0


def test_ensure_creates_missing_and_keeps_existing(spark):
    store = fresh_store(spark)
    store.append(ledger_table("hardbounce"), spark.createDataFrame([("a@x.org",)], "email string"))
    created = ensure_ledgers(store)
    assert created == {"unsubscribe": True, "hardbounce": False, "dnc": True}
    assert ensure_ledgers(store) == {"unsubscribe": False, "hardbounce": False, "dnc": False}
    assert stored_ledger(store, "hardbounce").count() == 1 and stored_ledger(store, "dnc").count() == 0


def test_sheet_case_twins_give_one_row_and_empty_strings_stay(spark):
    # made-up sheet rows
    sheet = spark.createDataFrame([("A@x.org",), ("a@x.org",), ("",), (None,), ("b@x.org ",)],
                                  "correo string")
    assert emails(dnc_candidates(sheet)) == ["", "a@x.org", "b@x.org "]
    assert emails(dnc_candidates(sheet, trim=True)) == ["a@x.org", "b@x.org"]


def test_bounce_cutoff_is_inclusive_and_padding_is_kept(spark):
    since = datetime(2024, 1, 20)
    events = spark.createDataFrame([(1, "At@X.org", since), (2, "before@x.org", datetime(2024, 1, 19, 23, 59)),
                                    (3, " pad@x.org", datetime(2024, 1, 25)), (4, None, since),
                                    (5, "late@x.org", None)], EVENTS)
    assert emails(hardbounce_candidates(events, since)) == [" pad@x.org", "at@x.org"]


def test_snapshot_switch_keeps_previous_readable(spark):
    store = fresh_store(spark)
    store.write_snapshot("segments", spark.createDataFrame([("a@x.org",)], "email string"))
    v2 = store.write_snapshot("segments", spark.createDataFrame([("b@x.org",)], "email string"), tag="run-1")
    assert store.latest_tag("segments") == (v2, "run-1")
    broken = os.path.join(store.path("segments").replace("file:", ""), "v00000003")
    os.makedirs(broken)                               # a replacement that died before committing
    assert emails(store.read_snapshot("segments")) == ["b@x.org"]
    assert store.write_snapshot("segments", spark.createDataFrame([("c@x.org",)], "email string")) == 4


def test_test_mode_uses_twins(spark):
    store = fresh_store(spark)
    store.for_test().write_snapshot("segments", spark.createDataFrame([("t@x.org",)], "email string"))
    assert not store.has_snapshot("segments") and store.for_test().has_snapshot("segments")


SCHEMA = StructType([StructField("email", StringType(), True)])


def write_text(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "part.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_round_trip_is_byte_for_byte(spark):
    # made-up addresses, including awkward ones
    values = [" lead@x.org", "trail@x.org ", 'quo"te@x.org', "com,ma@x.org", "ñandú@x.org", ""]
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "ledger")
    export_csv(spark.createDataFrame([(v,) for v in values], "email string"), folder)
    assert sorted(emails(load_csv(spark, folder, SCHEMA))) == sorted(values)


def test_short_row_is_padded_and_long_row_fails(spark):
    two = StructType([StructField("email", StringType()), StructField("note", StringType())])
    got = load_csv(spark, write_text("email,note\na@x.org\nb@x.org,hi\n"), two).collect()
    assert sorted((r.email, r.note) for r in got) == [("a@x.org", None), ("b@x.org", "hi")]
    with pytest.raises(MalformedCsvError):
        load_csv(spark, write_text("email\na@x.org\nb@x.org,extra\n"), SCHEMA)
    with pytest.raises(MalformedCsvError):
        load_csv(spark, write_text("email\na@x.org,\n"), SCHEMA)


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00\r"),
               max_size=12)


@settings(max_examples=10, deadline=None)
@given(values=st.lists(text, min_size=1, max_size=8))
def test_csv_round_trip_property(spark, values):
    one_line = [v.replace("\n", " ") for v in values]
    for rows, multi in ((one_line, False), (values, True)):
        folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
        export_csv(spark.createDataFrame([(v,) for v in rows], "email string"), folder)
        got = sorted(r.email for r in load_csv(spark, folder, SCHEMA, multi_line=multi).collect())
        assert got == sorted(rows)


address = st.sampled_from(["a@x.org", "A@x.org", " a@x.org", "b@x.org", "", "c@y.org"])


@settings(max_examples=8, deadline=None)
@given(prior=st.sets(address), new=st.lists(address, max_size=8))
def test_ledger_update_property(spark, prior, new):
    store = fresh_store(spark)
    store.append(ledger_table("dnc"), spark.createDataFrame([(e,) for e in sorted(prior)], "email string"))
    cands = spark.createDataFrame([(e,) for e in new], "email string").distinct()
    first = update_ledger(store, "dnc", cands)
    second = update_ledger(store, "dnc", cands)
    stored = [r.email for r in stored_ledger(store, "dnc").collect()]
    assert sorted(stored) == sorted(set(prior) | set(new))          # grows by exactly the new values
    assert first.wrote == bool(set(new) - set(prior)) and not second.wrote
    assert sorted(e for e, n in first.result.collect() if n) == sorted(set(new) - set(prior))
