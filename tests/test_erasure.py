"""Erased addresses leave every table and stay away from later lists."""

from __future__ import annotations

from dataclasses import replace

import pytest

from builders import df, segment
from listkeeper.config import EXTRACT_SETTINGS
from listkeeper.operators.erasure import erase_rows, erasure_digests, record_requests
from listkeeper.plans.erasure_jobs import ADDRESS_COLUMNS, ERASURE_REQUESTS_SQL, erase, erasure_requests
from listkeeper.plans.export_jobs import publish
from listkeeper.plans.state import ENDPOINTS, new_store
from listkeeper.sinks.endpoints import read_endpoints
from listkeeper.sources.tables import SourceTables
from table_rows import assert_same_rows, tables_dir


def asked(spark, *addresses):
    return erasure_digests(spark.createDataFrame([(a, "legal") for a in addresses], "correo string, requested_by string"))


def emails(frame):
    return sorted((r.email for r in frame.collect()), key=str)


def test_proof_equals_its_sql(spark):
    folder = tables_dir("sf0.01")
    assert_same_rows(erasure_requests(spark, folder), folder, ERASURE_REQUESTS_SQL)


def test_a_second_erasure_finds_nothing(spark):
    src = SourceTables(spark, tables_dir("sf0.001"))
    store = new_store(spark, "erasure")
    digests = erasure_digests(src.dnc_sheet)
    tables = {t: src.table(t) for t in ADDRESS_COLUMNS}
    first = {t: 0 for t in tables}
    for row in erase(store, digests, tables).collect():
        first[row.table_name] += row.erased
    assert first["dnc_sheet"] and first["contacts"]
    for table, rows in tables.items():
        assert store.read_snapshot(table).count() == rows.count() - first[table]
    again = erase(store, digests).collect()
    assert len(again) == len(tables) * digests.count() and not any(r.erased for r in again)
    assert all(store.versions(t) == [1] for t in tables)


def test_only_whole_addresses_match(spark):
    store = new_store(spark, "erasure")
    rows = ["a@x.test", " A@x.test ", "a@x.test,b@x.test", "\ta@x.test", "", None, "c@x.test"]
    store.write_snapshot("t", df(spark, "blocks", [(r,) for r in rows]), tag="kept")
    assert asked(spark, None, "", " ").count() == 0
    erased = erase_rows(store, "t", "email", asked(spark, "A@X.test", " ", None))
    assert [r.erased for r in erased.collect()] == [2]
    assert emails(store.read_snapshot("t")) == sorted(["a@x.test,b@x.test", "\ta@x.test", "", None, "c@x.test"], key=str)
    assert store.latest_tag("t") == (2, "kept")


def test_rows_stored_meanwhile_are_erased_too(spark, monkeypatch):
    store = new_store(spark, "erasure")
    store.write_snapshot("t", df(spark, "blocks", [("a@x.test",), ("b@x.test",)]))
    write, others = store.write_snapshot, [df(spark, "blocks", [("a@x.test",), ("a@x.test",), ("new@x.test",)])]

    def interrupted(name, rows, tag=None, base=None):
        if others:
            write(name, others.pop())
        return write(name, rows, tag, base)

    monkeypatch.setattr(store, "write_snapshot", interrupted)
    erased = erase_rows(store, "t", "email", asked(spark, "a@x.test"))
    assert [r.erased for r in erased.collect()] == [2]
    assert emails(store.read_snapshot("t")) == ["new@x.test"]


@pytest.mark.parametrize("test_run", [False, True])
def test_no_later_list_holds_an_erased_address(spark, test_run):
    store = new_store(spark, "erasure")
    record_requests(store, asked(spark, "gone@x.test"))
    record_requests(store, asked(spark, "gone@x.test", "other@x.test"))
    segments = df(spark, "segments", [segment("gone@x.test", True), segment("stays@x.test", True)])
    publish(store, segments, segments.select("email"), replace(EXTRACT_SETTINGS, test=test_run))
    sink = store.for_test() if test_run else store
    listed = [r.address for r in read_endpoints(spark, sink.path(ENDPOINTS)).collect()]
    assert listed == ["stays@x.test"] * 2
