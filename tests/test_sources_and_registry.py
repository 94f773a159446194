"""Workbook folders, registry clock rules and the run gate."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from listkeeper.config import RunContext
from listkeeper.functions.national_ids import expected_check_digit
from listkeeper.functions.times import format_elapsed, local_day, next_run_at
from listkeeper.operators.registry import record_run, run_gate, run_status, upsert_by_key, upstream_freshness
from listkeeper.sources.sheets import scan_sheets

REGISTRY = "name string, language string, last_run timestamp, elapsed string, frequency string, next_run timestamp"
RUN = RunContext.at("2024-01-31T08:20:00Z")


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def xlsx(sheets: dict[str, list[list]], shared: bool = False) -> bytes:
    """A tiny .xlsx; with ``shared`` the strings go to the shared-string table."""
    table: list[str] = []

    def cell(ref, v):
        if v is None:
            return ""
        if shared:
            table.append(str(v))
            return f'<c r="{ref}" t="s"><v>{len(table) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'

    parts = {}
    for i, (name, rows) in enumerate(sheets.items(), start=1):
        body = "".join(f'<row r="{r}">' + "".join(cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(row))
                       + "</row>" for r, row in enumerate(rows, start=1))
        parts[f"xl/worksheets/sheet{i}.xml"] = (
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f"<sheetData>{body}</sheetData></worksheet>")
    ns_r = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet_tags = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>'
                         for i, n in enumerate(sheets, start=1))
    rels = "".join(f'<Relationship Id="rId{i}" Type="{ns_r}/worksheet" Target="worksheets/sheet{i}.xml"/>'
                   for i in range(1, len(sheets) + 1))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   f'xmlns:r="{ns_r}"><sheets>{sheet_tags}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f"{rels}</Relationships>")
        for path, xml in parts.items():
            z.writestr(path, xml)
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in table)
            z.writestr("xl/sharedStrings.xml",
                       f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{items}</sst>')
    return buf.getvalue()


def test_scan_sheets_reads_named_sheet_of_every_workbook(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    # made-up do-not-contact rows
    books = {
        "a.xlsx": xlsx({"Notas": [["x"], ["y"]], "Correos": [["Correo", "note"], ["A@x.org", "n1"], [None, "n2"]]}),
        "b.xlsx": xlsx({"Correos": [["note", "Correo"], ["n3", "b@x.org"], ["n4", "b@x.org"]]}, shared=True),
        "c.xlsx": xlsx({"Other": [["Correo"], ["c@x.org"]]}),
    }
    for name, data in books.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    got = scan_sheets(spark, folder, "Correos", ["Correo"]).collect()
    assert sorted((r.Correo or "") for r in got) == ["", "A@x.org", "b@x.org", "b@x.org"]


def registry(spark, rows):
    return spark.createDataFrame(rows, REGISTRY)


def test_local_day_and_next_run_follow_the_zone(spark):
    df = spark.createDataFrame([(utc(2024, 1, 31, 2, 30),), (utc(2024, 7, 15, 12, 0),)], "t timestamp")
    got = df.select(local_day("t", "America/Santiago").alias("d"),
                    next_run_at("t", "America/Santiago").alias("n")).collect()
    assert got[0].d == date(2024, 1, 30)
    assert got[0].n.replace(tzinfo=timezone.utc) == datetime(2024, 1, 31, 6, 0, tzinfo=timezone.utc)
    # July is winter time in Santiago (UTC-4)
    assert got[1].n.replace(tzinfo=timezone.utc) == datetime(2024, 7, 16, 7, 0, tzinfo=timezone.utc)


def test_format_elapsed_wraps_and_rejects_negatives(spark):
    df = spark.createDataFrame([(1121,), (86400 + 61,), (-5,), (None,)], "s long")
    assert [r.t for r in df.select(format_elapsed("s").alias("t")).collect()] == [
        "00:18:41", "00:01:01", None, None]


def test_check_digit(spark):
    # made-up national ids with their modulo-11 digits
    df = spark.createDataFrame([("12345678-5",), ("11111111-1",), ("6-K",)], "n string")
    got = [r.d for r in df.select(expected_check_digit(F.col("n")).alias("d")).collect()]
    assert got == ["5", "1", "K"]


def test_status_and_gate(spark):
    reg = registry(spark, [("upstream_sync", "Python", utc(2024, 1, 31, 7), "00:01:00", "Diaria", None),
                           ("newsletters", "Python", utc(2024, 1, 31, 4), "00:10:00", "Diaria", None)])
    assert run_status(reg, "newsletters", RUN).first().status == "done_today"
    assert run_status(reg, "newsletters", RUN, test=True).first().status == "due"
    assert run_status(reg, "other", RUN).first().status == "first_run"
    assert run_gate(reg, "upstream_sync", "newsletters", RUN).first().asDict() == {
        "proceed": False, "reason": "done_today"}
    assert run_gate(reg, "upstream_sync", "newsletters", RUN, test=True).first().proceed
    stale = registry(spark, [("upstream_sync", "Python", utc(2024, 1, 31, 2, 30), "", "Diaria", None)])
    assert run_gate(stale, "upstream_sync", "newsletters", RUN).first().reason == "upstream_stale"
    assert run_gate(stale, "missing_job", "newsletters", RUN).first().reason == "upstream_missing"
    fresh = upstream_freshness(reg, ["upstream_sync", "nope"], RUN)
    assert {r.job: r.verdict for r in fresh.collect()} == {"upstream_sync": "fresh", "nope": "missing"}


def test_record_run_inserts_then_updates_three_columns(spark):
    reg = registry(spark, [("other", "R", utc(2024, 1, 1), "01:00:00", "Mensual", None)])
    first = record_run(reg, "newsletters", RUN.run_ts, utc(2024, 1, 31, 8, 38, 41, 700000), RUN.tz)
    row = {r.name: r for r in first.collect()}["newsletters"]
    assert (row.language, row.frequency, row.elapsed) == ("Python", "Diaria", "00:18:41")
    edited = first.withColumn("language", F.when(F.col("name") == "newsletters", "Py3").otherwise(F.col("language")))
    again = {r.name: r for r in record_run(edited, "newsletters", RUN.run_ts, utc(2024, 1, 31, 9), RUN.tz).collect()}
    assert again["newsletters"].language == "Py3" and again["newsletters"].elapsed == "00:40:00"
    assert again["other"].elapsed == "01:00:00"


def test_upsert_by_key(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, w string")
    updates = spark.createDataFrame([("b", 20, "yy"), ("c", 30, "zz")], "k string, v int, w string")
    got = sorted(map(tuple, upsert_by_key(target, updates, "k", ["v"]).collect()))
    assert got == [("a", 1, "x"), ("b", 20, "y"), ("c", 30, "zz")]


def test_partitioned_jdbc_read_needs_bounds(spark):
    import pytest
    from listkeeper.sources.warehouse import read_query
    with pytest.raises(ValueError):
        read_query(spark, "jdbc:none://nowhere", "SELECT 1", partition_column="id", num_partitions=4)


def test_run_together_returns_by_name_and_reraises():
    import pytest
    from listkeeper.plans.concurrency import run_together
    assert run_together({"a": lambda: 1, "b": lambda: 2}) == {"a": 1, "b": 2}

    def boom():
        raise RuntimeError("write failed")
    with pytest.raises(RuntimeError):
        run_together({"ok": lambda: 1, "bad": boom})
