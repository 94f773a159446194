"""Zone-aware calendar arithmetic, independent of the machine's clock.

Instants are ``TimestampType``; the results below do not depend on the
session time zone, so a job computes the same days wherever it runs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def local_day(ts: Column | str, tz: str) -> Column:
    """Calendar day of an instant in zone ``tz``."""
    shifted = F.from_utc_timestamp(_c(ts), tz)
    return F.date_from_unix_date(F.floor(F.unix_seconds(shifted) / SECONDS_PER_DAY).cast("int"))


def local_at(day: Column, hour: int, tz: str) -> Column:
    """The instant at ``hour``:00:00 local time in ``tz`` on calendar ``day``."""
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour),
                            F.lit(0), F.lit(0), F.lit(tz))


def next_run_at(ts: Column | str, tz: str, hour: int = 3) -> Column:
    """``hour``:00 local time on the local day after the one ``ts`` falls on."""
    return local_at(F.date_add(local_day(ts, tz), 1), hour, tz)


def truncate_to_second(ts: Column | str) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_micros(_c(ts)) / 1_000_000))


def format_elapsed(seconds: Column | str) -> Column:
    """``HH:MM:SS`` of whole seconds, wrapping at 24 hours; negative or null gives null."""
    s = _c(seconds).cast("long")
    day = F.pmod(s, F.lit(SECONDS_PER_DAY))
    text = F.concat_ws(
        ":",
        F.lpad((day / 3600).cast("long").cast("string"), 2, "0"),
        F.lpad(((day % 3600) / 60).cast("long").cast("string"), 2, "0"),
        F.lpad((day % 60).cast("string"), 2, "0"),
    )
    return F.when(s >= 0, text)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (floor)."""
    micros = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return F.floor(micros / 1_000_000)


def wall_clock(moment: datetime) -> Column:
    """A time without zone as a literal that no machine or session zone shifts."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
