"""Append-only suppression ledgers: unsubscribed, hard-bounced and do-not-contact.

A ledger only grows. Each run reads every candidate address from its source
(the event logs, or the hand-kept sheet), removes those already listed with
an anti-join, and appends the rest as one committed batch. Candidates are
de-duplicated first; the aggregation combines map-side, so a catch-all
destination that bounces millions of times costs one row per task before the
shuffle.

By default addresses are lower-cased but *not* trimmed, matching what was
stored historically; ``trim=True`` also strips surrounding spaces (and then
drops empty results) so padded addresses can match the audiences.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listkeeper.functions.emails import lower_email, normalize_email
from listkeeper.functions.times import wall_clock
from listkeeper.sinks.store import TableStore

LEDGER_SCHEMA = "email string"
#: The same with the time of the run that added an address; null for imported ones.
LEDGER_TIMES = "email string, added_at timestamp"
UNSUBSCRIBE = "unsubscribe"
HARDBOUNCE = "hardbounce"
DNC = "dnc"
LEDGERS = (UNSUBSCRIBE, HARDBOUNCE, DNC)
ROWS_PER_FILE = 2_000_000


def ledger_table(ledger: str) -> str:
    return f"ledger_{ledger}"


def _addresses(df: DataFrame, col: str, trim: bool) -> DataFrame:
    value = normalize_email(col) if trim else lower_email(col)
    out = df.where(F.col(col).isNotNull()).select(value.alias("email"))
    if trim:
        out = out.where(F.col("email") != "")
    return out.distinct()


def unsubscribe_candidates(events: DataFrame, trim: bool = False,
                           until: datetime | None = None) -> DataFrame:
    """Distinct lower-cased destinations of unsubscribe events (optionally before ``until``)."""
    if until is not None:
        events = events.where(F.col("event_ts") < wall_clock(until))
    return _addresses(events, "destination", trim)


def hardbounce_candidates(events: DataFrame, since: datetime, trim: bool = False,
                          until: datetime | None = None) -> DataFrame:
    """Distinct lower-cased destinations that bounced at or after ``since`` (wall clock)."""
    cond = F.col("event_ts") >= wall_clock(since)
    if until is not None:
        cond = cond & (F.col("event_ts") < wall_clock(until))
    return _addresses(events.where(cond), "destination", trim)


def first_events(events: DataFrame, since: datetime | None = None) -> DataFrame:
    """``destination, event_ts``: each lower-cased destination's first event, at or after ``since`` if given.

    For every ``until``, the log and this much smaller one have the same candidates.
    """
    if since is not None:
        events = events.where(F.col("event_ts") >= wall_clock(since))
    return (events.where(F.col("destination").isNotNull())
            .groupBy(lower_email("destination").alias("destination")).agg(F.min("event_ts").alias("event_ts")))


def dnc_candidates(sheet: DataFrame, column: str = "correo", trim: bool = False) -> DataFrame:
    """Distinct sheet addresses, lower-cased *before* de-duplication so case twins collapse."""
    return _addresses(sheet, column, trim)


def grown_ledger(prior: DataFrame, candidates: DataFrame) -> DataFrame:
    """The ledger after adding ``candidates`` to ``prior``, with ``is_new`` marking additions."""
    added = candidates.join(prior.select("email").distinct(), "email", "left_anti")
    return prior.select("email", F.lit(False).alias("is_new")).unionByName(
        added.select("email", F.lit(True).alias("is_new")))


@dataclass
class LedgerUpdate:
    """Outcome of one ledger update: what was there, what was added, whether it wrote."""

    ledger: str
    prior: DataFrame
    added: DataFrame
    wrote: bool

    @property
    def result(self) -> DataFrame:
        """The whole ledger after the run: ``email, is_new``."""
        return self.prior.select("email", F.lit(False).alias("is_new")).unionByName(
            self.added.select("email", F.lit(True).alias("is_new")))


def update_ledger(store: TableStore, ledger: str, candidates: DataFrame, added_at: datetime | None = None,
                  mark: str | None = None) -> LedgerUpdate:
    """Append the candidates not yet listed; skip the write when nothing is new.

    The delta is computed against the ledger as committed right now and
    staged (written and counted in one job) before the append, so the prior
    state and the delta both stay fixed while the ledger grows, and an empty
    delta costs no write to the ledger. Rerunning with
    the same input adds nothing. ``added_at`` is stored with the addresses;
    ``mark`` says how far the source was read and is committed with them, also
    if there are none.
    """
    table = ledger_table(ledger)
    store.ensure(table, LEDGER_SCHEMA)
    prior = store.read_all(table, LEDGER_SCHEMA)
    delta = candidates.select("email").join(prior, "email", "left_anti")
    added, rows = store.stage(table, delta)
    wrote = rows > 0
    if wrote or mark:
        # One file per ROWS_PER_FILE addresses: a day's delta is small, so do not
        # spread it over every shuffle partition as a crowd of tiny files.
        timed = added.withColumn("added_at", F.lit(added_at).cast("timestamp"))
        store.append(table, timed.coalesce(rows // ROWS_PER_FILE + 1), mark)
    return LedgerUpdate(ledger, prior, added, wrote)


def stored_ledger(store: TableStore, ledger: str) -> DataFrame:
    return store.read_all(ledger_table(ledger), LEDGER_SCHEMA)


def ledger_times(store: TableStore, ledger: str) -> DataFrame:
    """``email`` and ``added_at`` of every listed address."""
    return store.read_all(ledger_table(ledger), LEDGER_TIMES)


def compact_ledger(store: TableStore, ledger: str) -> bool:
    """Merge the ledger's batches into one that lists every address once, with the time it joined.

    An address that an import without times holds has none.
    """
    joined = F.when(F.count("*") == F.count("added_at"), F.min("added_at")).alias("added_at")
    return store.compact(ledger_table(ledger), LEDGER_TIMES, lambda listed: listed.groupBy("email").agg(joined))


def ensure_ledgers(store: TableStore, ledgers: tuple[str, ...] = LEDGERS) -> dict[str, bool]:
    """Create each missing ledger with one string column ``email``; existing ones are untouched."""
    return {name: store.ensure(ledger_table(name), LEDGER_SCHEMA) for name in ledgers}


def seed_tasks(store: TableStore, ledgers: DataFrame,
               names: tuple[str, ...] = LEDGERS) -> dict[str, Callable[[], object]]:
    """One write per ledger that the store lacks, importing it from a ``(ledger, email)`` extract."""
    return {
        name: (lambda n=name: store.append(ledger_table(n),
                                           ledgers.where(F.col("ledger") == n).select("email")))
        for name in names if not store.batches(ledger_table(name))
    }


def seed_ledgers(store: TableStore, ledgers: DataFrame, names: tuple[str, ...] = LEDGERS) -> None:
    """Import an existing ``(ledger, email)`` extract into empty ledgers of the store."""
    for task in seed_tasks(store, ledgers, names).values():
        task()


def ledger_counts(results: dict[str, DataFrame]) -> DataFrame:
    """Previous, added and total rows per ledger from ``email, is_new`` results."""
    tagged = reduce(DataFrame.unionByName,
                    [df.select(F.lit(name).alias("ledger"), "is_new") for name, df in results.items()])
    counts = tagged.groupBy("ledger").agg(
        F.count(F.when(~F.col("is_new"), 1)).alias("previous"),
        F.count(F.when(F.col("is_new"), 1)).alias("added"),
        F.count(F.lit(1)).alias("total"),
    )
    names = tagged.sparkSession.createDataFrame([(n,) for n in results], "ledger string")
    return names.join(counts, "ledger", "left").select(
        "ledger",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("previous", "added", "total")],
    )
