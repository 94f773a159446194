"""What every address had agreed to on any day, kept up from day to day.

Each day adds only the rows of the segment table that changed, so the stored
history grows with the changes and not with the table times the days.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from listkeeper.operators.history import daily_changes, value_periods
from listkeeper.plans.state import SEGMENTS
from listkeeper.sinks.store import TableStore

CHANGES = "segment_changes"


def record_day(store: TableStore, day: date, version: int) -> bool:
    """Add what ``version`` of the segment table changed since the day recorded last.

    The first day adds the whole table. A day is recorded once: False if it, or
    a later one, is there already; changes made after that count from the next
    recorded day. The version recorded last has to be kept until then.
    """
    return record_days(store, {day: version}) == 1


def record_days(store: TableStore, versions: Mapping[date, int]) -> int:
    """``record_day`` for several days in one pass, which are committed together; how many were new."""
    last = store.latest_mark(CHANGES)
    before = None
    days = sorted(versions)
    if last is not None:
        last_day, last_version = last.split(".v")
        days = [day for day in days if day > date.fromisoformat(last_day)]
        before = store.read_snapshot(SEGMENTS, int(last_version))
    if days:
        tables = [(day, store.read_snapshot(SEGMENTS, versions[day])) for day in days]
        store.append(CHANGES, daily_changes(tables, before), mark=f"{days[-1].isoformat()}.v{versions[days[-1]]}")
    return len(days)


def flag_periods(store: TableStore) -> DataFrame:
    """Every address's flags by period: ``email, valid_from, valid_to`` and the segment table's columns."""
    version = int(store.latest_mark(CHANGES).split(".v")[1])
    schema = store.read_snapshot(SEGMENTS, version).schema.add("gone", "boolean").add("day", "date")
    return value_periods(store.read_all(CHANGES, schema))
