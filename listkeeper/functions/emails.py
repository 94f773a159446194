"""Column expressions on e-mail addresses and export ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_email(col: Column | str) -> Column:
    """Lower-case only; ledgers keep surrounding spaces exactly as received."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def normalize_email(col: Column | str) -> Column:
    """Strip leading and trailing spaces (U+0020 only, tabs stay), then lower-case."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def email_md5(col: Column | str) -> Column:
    """Hex MD5 of the address's UTF-8 bytes, as stored."""
    return F.md5(F.col(col) if isinstance(col, str) else col)


def batch_id(run_utc_text: str, name: Column | str) -> Column:
    """Batch id of one export: MD5 of the run's UTC second text followed by the list name."""
    name_col = F.col(name) if isinstance(name, str) else name
    return F.md5(F.concat(F.lit(run_utc_text), name_col))


def segment_name(run_utc_date_text: str, name: Column | str, test: bool, prefix: str) -> Column:
    """Campaign segment title: UTC date, a space and the list name; marked in test mode."""
    name_col = F.lit(name) if isinstance(name, str) else name
    head = f"{prefix if test else ''}{run_utc_date_text} "
    return F.concat(F.lit(head), name_col)
