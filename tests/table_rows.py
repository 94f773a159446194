"""Reading the test tables and comparing rows as multisets, in Spark and in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb

TABLES = ("partners", "contacts", "sub_headers", "sub_lines", "relations", "address_blocks",
          "unsubscribe_events", "hardbounce_events", "dnc_sheet", "suppression_ledgers",
          "segments", "job_registry", "ledger_batches", "segment_updates")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(folder: str, sql: str) -> Counter:
    con = duck(folder)
    try:
        return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same_rows(df, folder: str, sql: str) -> None:
    got, want = rows_of_spark(df), rows_of_sql(folder, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
