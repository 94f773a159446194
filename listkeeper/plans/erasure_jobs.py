"""Erasure of people who legally demanded it, from every table that holds addresses."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listkeeper.operators.erasure import DIGEST, erase_rows, erasure_digests, record_requests
from listkeeper.plans.concurrency import run_together
from listkeeper.plans.state import new_store
from listkeeper.session import use_utc
from listkeeper.sinks.store import TableStore
from listkeeper.sources.tables import SourceTables

#: The tables that hold addresses, and the column with the address.
ADDRESS_COLUMNS = {
    "dnc_sheet": "correo",
    "contacts": "email",
    "address_blocks": "email",
    "unsubscribe_events": "destination",
    "hardbounce_events": "destination",
    "suppression_ledgers": "email",
    "ledger_batches": "email",
    "segments": "email",
}


def erase(store: TableStore, digests: DataFrame, incoming: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Erase the requested addresses from every table; one row per request and table says how many rows went.

    The requests are recorded first, so that a run that stops half-way can
    start again and no list published meanwhile holds them. ``incoming`` are tables that
    the store doesn't have yet.
    """
    asked = record_requests(store, digests)
    erased = run_together({
        table: lambda table=table, column=column: erase_rows(store, table, column, asked, (incoming or {}).get(table))
        for table, column in ADDRESS_COLUMNS.items()})
    counts = reduce(DataFrame.unionByName, [
        rows.withColumn("table_name", F.lit(table)) for table, rows in erased.items()])
    tables = F.explode(F.array(*[F.lit(t) for t in ADDRESS_COLUMNS]))
    return asked.withColumn("table_name", tables).join(counts, [DIGEST, "table_name"], "left").select(
        DIGEST, "table_name", F.coalesce("erased", F.lit(0)).alias("erased"))


def erasure_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all tables without the people who legally demanded erasure, and prove it per address and table."""
    use_utc(spark)
    src = SourceTables(spark, tables_dir)
    return erase(new_store(spark, "erasure"), erasure_digests(src.dnc_sheet),
                 {table: src.table(table) for table in ADDRESS_COLUMNS})


# --- The same result restated in plain SQL (DuckDB) --------------------------

_STORED = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, lower(trim({column}, ' ')) AS address FROM {table}"
    for table, column in ADDRESS_COLUMNS.items())

ERASURE_REQUESTS_SQL = f"""
WITH stored AS ({_STORED}),
asked AS (SELECT DISTINCT lower(trim(correo, ' ')) AS address FROM dnc_sheet
          WHERE requested_by = 'legal' AND trim(correo, ' ') <> '')
SELECT md5(a.address) AS address_md5, t.table_name, count(s.address) AS erased
FROM asked a CROSS JOIN (SELECT DISTINCT table_name FROM stored) t
LEFT JOIN stored s ON s.address = a.address AND s.table_name = t.table_name
GROUP BY ALL
"""
