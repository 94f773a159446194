"""Writing CSV exports and staging files exactly as the values are.

Spark's CSV writer trims surrounding spaces and escapes quotes with a
backslash by default; the options below keep every value byte for byte and
double embedded quotes, and write nulls as empty cells.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (),
               mode: str = "overwrite") -> None:
    """Write headed CSV; with ``partition_by`` each partition is replaced on its own."""
    writer = df.write.options(**CSV_OPTIONS).mode(mode)
    if len(df.columns) == 1:
        # A one-field line of spaces would read back as a blank line, which CSV
        # readers skip; quoting every field keeps such a value.
        writer = writer.option("quoteAll", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
