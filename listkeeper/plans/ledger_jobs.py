"""Ledger jobs: grow the three suppression ledgers from their sources.

Each job opens a fresh store, imports the extract's ledgers as the state
before the run, performs the update (append only what is new, skip empty
deltas) and returns the whole ledger after the run with ``is_new``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listkeeper.config import EXTRACT_SETTINGS, JobSettings
from listkeeper.operators.ledgers import (
    DNC,
    HARDBOUNCE,
    LEDGERS,
    UNSUBSCRIBE,
    LedgerUpdate,
    dnc_candidates,
    grown_ledger,
    hardbounce_candidates,
    ledger_counts,
    ledger_table,
    seed_ledgers,
    unsubscribe_candidates,
    update_ledger,
)
from listkeeper.plans.concurrency import run_together
from listkeeper.plans.state import new_store
from listkeeper.session import use_utc
from listkeeper.sinks.store import TableStore
from listkeeper.sources.deliveries import delivery_label, new_deliveries
from listkeeper.sources.tables import SourceTables


def candidates(src: SourceTables, settings: JobSettings, sheet: DataFrame | None = None,
               ledgers: tuple[str, ...] = LEDGERS) -> dict[str, DataFrame]:
    """Candidate addresses of each ledger from this run's sources."""
    out: dict[str, DataFrame] = {}
    trim = settings.trim_ledgers
    if UNSUBSCRIBE in ledgers:
        out[UNSUBSCRIBE] = unsubscribe_candidates(src.unsubscribe_events, trim=trim,
                                                  until=settings.unsubscribe_until)
    if HARDBOUNCE in ledgers:
        out[HARDBOUNCE] = hardbounce_candidates(src.hardbounce_events, settings.hardbounce_since,
                                                trim=trim, until=settings.hardbounce_until)
    if DNC in ledgers:
        out[DNC] = dnc_candidates(src.dnc_sheet if sheet is None else sheet, trim=trim)
    return out


def update_ledgers(store: TableStore, src: SourceTables, settings: JobSettings,
                   ledgers: tuple[str, ...] = LEDGERS,
                   sheet: DataFrame | None = None) -> dict[str, LedgerUpdate]:
    """Update the named ledgers; each is its own table, so the updates run side by side.

    With ``settings.deliveries`` the event-fed ones read only what no run has taken yet.
    """
    taken = {}
    if settings.deliveries:
        fed = tuple(n for n in ledgers if n != DNC)
        taken = take_deliveries(store, settings.deliveries, settings, fed)
    rest = tuple(n for n in ledgers if n not in taken)
    found = candidates(src, settings, sheet, rest)
    return taken | run_together({name: (
        lambda n=name: update_ledger(store, n, found[n], settings.run.run_ts)) for name in rest})


def take_deliveries(store: TableStore, events_dir: str, settings: JobSettings,
                    ledgers: tuple[str, ...] = (UNSUBSCRIBE, HARDBOUNCE)) -> dict[str, LedgerUpdate]:
    """Grow the event-fed ledgers from deliveries that no committed run has taken, up to the run's time.

    ``events_dir`` has one folder for each ledger's log, as ``deliveries.write_deliveries``
    lays it out. A run's addresses and how far it read are committed
    together: a run that stops before that leaves its deliveries to the next.
    """
    until = delivery_label(settings.run.run_ts)
    rules = {
        UNSUBSCRIBE: lambda e: unsubscribe_candidates(e, settings.trim_ledgers, settings.unsubscribe_until),
        HARDBOUNCE: lambda e: hardbounce_candidates(e, settings.hardbounce_since, settings.trim_ledgers,
                                                    settings.hardbounce_until),
    }

    def take(ledger: str) -> LedgerUpdate:
        # A test run's ledgers are copies of the live ones, so it goes on from where those are.
        taken = TableStore(store.spark, store.root).latest_mark(ledger_table(ledger))
        news = new_deliveries(store.spark, f"{events_dir}/{ledger}", taken, until)
        return update_ledger(store, ledger, rules[ledger](news), settings.run.run_ts, max(until, taken or ""))

    return run_together({name: (lambda n=name: take(n)) for name in ledgers})


def grown_ledgers(src: SourceTables, settings: JobSettings,
                  ledgers: tuple[str, ...] = LEDGERS) -> dict[str, DataFrame]:
    """The ledgers after this run's update, computed without writing (for audits)."""
    found = candidates(src, settings, None, ledgers)
    return {name: grown_ledger(src.prior_ledger(name), found[name]) for name in ledgers}


def _single(spark: SparkSession, tables_dir: str, ledger: str) -> DataFrame:
    use_utc(spark)
    src = SourceTables(spark, tables_dir)
    store = new_store(spark, f"{ledger}-ledger")
    seed_ledgers(store, src.suppression_ledgers, (ledger,))
    return update_ledgers(store, src, EXTRACT_SETTINGS, (ledger,))[ledger].result


def unsubscribe_ledger_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsubscribe ledger after adding every unsubscribed destination not yet listed."""
    return _single(spark, tables_dir, UNSUBSCRIBE)


def hardbounce_ledger_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard-bounce ledger after adding destinations that bounced since the cutoff."""
    return _single(spark, tables_dir, HARDBOUNCE)


def dnc_ledger_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do-not-contact ledger after adding the hand-kept sheet's addresses."""
    return _single(spark, tables_dir, DNC)


def ledger_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous, added and total sizes of the three ledgers after one run."""
    use_utc(spark)
    src = SourceTables(spark, tables_dir)
    store = new_store(spark, "ledger-counts")
    seed_ledgers(store, src.suppression_ledgers)
    updates = update_ledgers(store, src, EXTRACT_SETTINGS)
    return ledger_counts({name: u.result for name, u in updates.items()})


def ledger_update_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three ledger updates with candidates trimmed of surrounding spaces."""
    use_utc(spark)
    src = SourceTables(spark, tables_dir)
    settings = JobSettings(run=EXTRACT_SETTINGS.run, trim_ledgers=True)
    store = new_store(spark, "ledgers-trimmed")
    seed_ledgers(store, src.suppression_ledgers)
    updates = update_ledgers(store, src, settings)
    return reduce(DataFrame.unionByName, [
        u.result.select(F.lit(name).alias("ledger"), "email", "is_new") for name, u in updates.items()
    ])


def dnc_sheet_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The do-not-contact sheet's address column, every row as given."""
    return SourceTables(spark, tables_dir).dnc_sheet.select("correo")


# --- The same results restated in plain SQL (DuckDB) -------------------------

_GROWN_SQL = """
WITH prior AS (SELECT email FROM suppression_ledgers WHERE ledger = '{ledger}'),
cand AS (SELECT DISTINCT {value} AS email FROM {source} WHERE {column} IS NOT NULL {extra})
SELECT email, false AS is_new FROM prior
UNION ALL
SELECT email, true AS is_new FROM cand WHERE email NOT IN (SELECT email FROM prior)
"""

UNSUBSCRIBE_LEDGER_UPDATE_SQL = _GROWN_SQL.format(
    ledger="unsubscribe", value="lower(destination)", source="unsubscribe_events",
    column="destination", extra="")

HARDBOUNCE_LEDGER_UPDATE_SQL = _GROWN_SQL.format(
    ledger="hardbounce", value="lower(destination)", source="hardbounce_events",
    column="destination", extra="AND event_ts >= TIMESTAMP '2024-01-20 00:00:00'")

DNC_LEDGER_UPDATE_SQL = _GROWN_SQL.format(
    ledger="dnc", value="lower(correo)", source="dnc_sheet", column="correo", extra="")

LEDGER_COUNTS_SQL = f"""
SELECT ledger, count(*) FILTER (WHERE NOT is_new) AS previous,
       count(*) FILTER (WHERE is_new) AS added, count(*) AS total
FROM (SELECT 'unsubscribe' AS ledger, * FROM ({UNSUBSCRIBE_LEDGER_UPDATE_SQL})
      UNION ALL SELECT 'hardbounce', * FROM ({HARDBOUNCE_LEDGER_UPDATE_SQL})
      UNION ALL SELECT 'dnc', * FROM ({DNC_LEDGER_UPDATE_SQL}))
GROUP BY ledger
"""

_TRIMMED = """
SELECT '{ledger}' AS ledger, * FROM (
  WITH prior AS (SELECT email FROM suppression_ledgers WHERE ledger = '{ledger}'),
  cand AS (SELECT DISTINCT lower(trim({column}, ' ')) AS email FROM {source}
           WHERE {column} IS NOT NULL AND lower(trim({column}, ' ')) <> '' {extra})
  SELECT email, false AS is_new FROM prior
  UNION ALL
  SELECT email, true FROM cand WHERE email NOT IN (SELECT email FROM prior))
"""

LEDGER_UPDATE_TRIMMED_SQL = " UNION ALL ".join([
    _TRIMMED.format(ledger="unsubscribe", column="destination", source="unsubscribe_events", extra=""),
    _TRIMMED.format(ledger="hardbounce", column="destination", source="hardbounce_events",
                    extra="AND event_ts >= TIMESTAMP '2024-01-20 00:00:00'"),
    _TRIMMED.format(ledger="dnc", column="correo", source="dnc_sheet", extra=""),
])

DNC_SHEET_READ_SQL = "SELECT correo FROM dnc_sheet"
