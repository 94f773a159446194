"""Erasing people's addresses from stored tables, with proof and without keeping their names.

A request is kept as the MD5 digest of the address. Rows are compared by the
digest of their own address, trimmed of spaces and lower-cased, so the same
digests also keep erased addresses out of later lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listkeeper.functions.emails import email_md5, normalize_email
from listkeeper.sinks.store import OutdatedSnapshotError, TableStore

ERASED = "erased_addresses"
ERASED_SCHEMA = "address_md5 string"
DIGEST = "address_md5"


def address_digest(column: str) -> Column:
    return email_md5(normalize_email(column))


def erasure_digests(sheet: DataFrame, demanded_by: str = "legal") -> DataFrame:
    """The digests of the do-not-contact sheet's addresses whose erasure was demanded."""
    return (sheet.where((F.col("requested_by") == demanded_by) & (normalize_email("correo") != ""))
            .select(address_digest("correo").alias(DIGEST)).distinct())


def record_requests(store: TableStore, digests: DataFrame) -> DataFrame:
    """Keep the digests in the store, each once, and return them."""
    asked, _ = store.stage(ERASED, digests.select(DIGEST).distinct())
    store.append(ERASED, asked.join(store.read_all(ERASED, ERASED_SCHEMA), DIGEST, "left_anti"))
    return asked


def without_erased(store: TableStore, rows: DataFrame, column: str) -> DataFrame:
    """``rows`` without those of an address that was ever erased."""
    if not store.batches(ERASED):
        return rows
    return _without(rows, column, store.read_all(ERASED, ERASED_SCHEMA))


def _without(rows: DataFrame, column: str, digests: DataFrame) -> DataFrame:
    gone = digests.select(F.col(DIGEST).alias("_erased"))
    return rows.join(gone, address_digest(column) == F.col("_erased"), "left_anti")


def erase_rows(store: TableStore, table: str, column: str, digests: DataFrame,
               incoming: DataFrame | None = None) -> DataFrame:
    """Store ``table`` without the rows of the requested addresses; returns ``address_md5, erased``.

    Readers see the version before or the one after. A table that holds no such
    row isn't written again. If another job stores the table meanwhile, its rows
    are searched anew. ``incoming`` are the rows of a table that the store
    doesn't have yet. Versions from before stay on disk until they are pruned.
    """
    while True:
        base, tag = store.latest_tag(table) or (None, None)
        rows = incoming if incoming is not None else store.read_snapshot(table, base)
        found = (rows.select(address_digest(column).alias(DIGEST)).join(digests, DIGEST, "left_semi")
                 .groupBy(DIGEST).agg(F.count("*").alias("erased")))
        erased, addresses = store.stage(f"{table}_erased", found)
        if incoming is None and not addresses:
            return erased
        try:
            store.write_snapshot(table, _without(rows, column, digests), tag, base)
            return erased
        except OutdatedSnapshotError:
            continue
