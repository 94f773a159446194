"""Shared row predicates and key-set joins used by every audience.

Key sets are one-column DataFrames. Membership tests are joins against
*distinct* keys: the ``distinct`` aggregates map-side first, so a key that
holds a third of all rows is collapsed before the shuffle and the join that
follows reuses the aggregate's hash partitioning.

A key set may cover several days at once: its column ``DAYS`` then has one bit
for each day on which the key belongs to it. The helpers here carry that column
along, so that one pass over the tables answers for all the days.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listkeeper.config import Codes

DAYS = "_days"


def like_any(col: Column, patterns: str | tuple[str, ...] | list[str]) -> Column:
    """Case-sensitive SQL LIKE against one pattern or any of several."""
    if isinstance(patterns, str):
        patterns = (patterns,)
    cond = None
    for p in patterns:
        cond = col.like(p) if cond is None else (cond | col.like(p))
    return cond


def usable_contact(codes: Codes) -> Column:
    """Active default e-mail contact whose address is non-empty and contains '@'."""
    email = F.col("email")
    return (
        (F.col("active") == codes.active)
        & (F.col("is_default") == codes.default)
        & (F.col("contact_type") == codes.email_contact_type)
        & email.isNotNull()
        & (email != "")
        & email.contains("@")
    )


def clean_member_contact(codes: Codes) -> Column:
    """Usable contact whose raw address also has no space and no comma."""
    email = F.col("email")
    return (
        (F.col("active") == codes.active)
        & (F.col("is_default") == codes.default)
        & (F.col("contact_type") == codes.email_contact_type)
        & email.contains("@")
        & ~email.contains(" ")
        & ~email.contains(",")
    )


def is_person(codes: Codes) -> Column:
    return F.col("person_type").isin(*codes.person_types)


def confirmed_header(codes: Codes) -> Column:
    """Confirmed contract whose type is known and not the excluded one."""
    return (
        (F.col("state") == codes.confirmed_state)
        & F.col("sub_type").isNotNull()
        & (F.col("sub_type") != codes.excluded_type)
    )


def valid_on(day: date, start: str = "valid_from", end: str = "valid_to") -> Column:
    """``start < day <= end``: a line starting that day is not live yet, one ending that day is.

    A null bound fails.
    """
    d = F.lit(day)
    return (F.col(start) < d) & (F.col(end) >= d)


def on_day(col: Column | str, day: date) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c) == F.lit(day)


def on_days(col: Column | str, first: date, last: date) -> Column:
    """Date part of ``col`` within ``[first, last]``; null fails."""
    c = F.to_date(F.col(col) if isinstance(col, str) else col)
    return (c >= F.lit(first)) & (c <= F.lit(last))


def days_when(test: Callable[[date], Column], days: Sequence[date]) -> Column:
    """Bit ``i`` is set when ``test`` holds for ``days[i]``; there may be 63 days."""
    return reduce(Column.bitwiseOR, [
        F.when(test(day), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")) for i, day in enumerate(days)])


def has_day(mask: Column | str, i: int) -> Column:
    """Whether the bit of the ``i``-th day is set."""
    c = F.col(mask) if isinstance(mask, str) else mask
    return c.bitwiseAND(F.lit(1 << i).cast("long")) != 0


def days_of(df: DataFrame) -> list[str]:
    """The column ``DAYS`` if ``df`` covers several days, to be selected with others."""
    return [DAYS] if DAYS in df.columns else []


def distinct_keys(df: DataFrame, col: Column | str, name: str) -> DataFrame:
    """Distinct non-null values of one expression, as a one-column key set (and its days)."""
    c = F.col(col) if isinstance(col, str) else col
    keys = df.select(c.alias(name), *days_of(df)).where(F.col(name).isNotNull())
    return keys.groupBy(name).agg(F.bit_or(DAYS).alias(DAYS)) if days_of(df) else keys.distinct()


def keep_keys(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the distinct ``keys``, on the days on which both are there."""
    if not days_of(keys):
        return df.join(keys, key, "left_semi")
    both = F.col("_also").bitwiseAND(F.col(DAYS)) if days_of(df) else F.col("_also")
    return (df.join(keys.withColumnRenamed(DAYS, "_also"), key)
            .withColumn(DAYS, both).drop("_also").where(F.col(DAYS) != 0))


def drop_keys(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among the distinct ``keys``, on the days on which only they are there."""
    if not days_of(keys):
        return df.join(keys, key, "left_anti")
    free = F.col(DAYS).bitwiseAND(F.bitwise_not(F.coalesce("_also", F.lit(0).cast("long"))))
    return (df.join(keys.withColumnRenamed(DAYS, "_also"), key, "left")
            .withColumn(DAYS, free).drop("_also").where(F.col(DAYS) != 0))


def exclude_keys(df: DataFrame, key: str, keys: DataFrame, keys_col: str = "email",
                 null_aware: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among ``keys``.

    ``null_aware=False`` ignores null keys on both sides (a null key on the left
    is kept). ``null_aware=True`` gives SQL ``NOT IN``: one null among the keys
    empties the result, and a null on the left never qualifies unless the key
    set is empty. The null test is a single-row action; the exclusion itself is
    a shuffled anti-join, never a broadcast of an unbounded key set.
    """
    nonnull = distinct_keys(keys, keys_col, key)
    kept = df.join(nonnull, key, "left_anti").select(df.columns)
    if not null_aware:
        return kept
    if not keys.where(F.col(keys_col).isNull()).isEmpty():
        return df.where(F.lit(False))
    if keys.isEmpty():
        return df
    return kept.where(F.col(key).isNotNull())


def mark_membership(df: DataFrame, key: str, keys: DataFrame, out: str,
                    keys_col: str = "email") -> DataFrame:
    """Add ``out``: whether ``key`` is among ``keys`` (never null; rows unchanged)."""
    marks = distinct_keys(keys, keys_col, key).withColumn("_hit", F.lit(True))
    joined = df.join(marks, key, "left")
    return joined.withColumn(out, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")
