"""Jobs over the logs of past runs: ledger growth, suppression delay, segment pointers, flag history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listkeeper.config import EXTRACT_SETTINGS
from listkeeper.operators.history import (
    first_listed,
    ledger_growth,
    pointing_periods,
    suppression_delay,
    update_verdicts,
)
from listkeeper.operators.ledgers import HARDBOUNCE, UNSUBSCRIBE
from listkeeper.plans.daily import replay_days
from listkeeper.plans.flag_history import flag_periods, record_days
from listkeeper.plans.state import SEGMENTS, bootstrap, new_store
from listkeeper.session import use_utc
from listkeeper.sources.tables import SourceTables

LISTED = "listed_addresses"
LISTED_SCHEMA = "ledger string, email string, added_at timestamp"


def compact_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed address once per ledger, with the time it joined, from the ledgers' many batches.

    The committed batches are imported into a store and merged there.
    """
    use_utc(spark)
    batches = SourceTables(spark, tables_dir).ledger_batches
    store = new_store(spark, "ledger-batches")
    store.append(LISTED, batches.where(F.col("committed_at").isNotNull()).select(
        "ledger", "email", F.col("committed_at").alias("added_at")))
    store.compact(LISTED, LISTED_SCHEMA, lambda listed: first_listed(
        listed.withColumnRenamed("added_at", "committed_at")))
    return store.read_all(LISTED, LISTED_SCHEMA)


def ledger_growth_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that joined each ledger per local day, and the ledger's size by then."""
    return ledger_growth(SourceTables(spark, tables_dir).ledger_batches, EXTRACT_SETTINGS.run.tz)


def suppression_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit: hours from each address's first bounce or unsubscribe until its ledger listed it."""
    use_utc(spark)
    src = SourceTables(spark, tables_dir)
    return suppression_delay({UNSUBSCRIBE: src.unsubscribe_events, HARDBOUNCE: src.hardbounce_events},
                             src.ledger_batches)


def segment_definitions_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batches each campaign segment pointed at over time."""
    return pointing_periods(SourceTables(spark, tables_dir).segment_updates)


def segment_update_check(spark: SparkSession, tables_dir: str, day: date = date(2024, 1, 30)) -> DataFrame:
    """Whether every campaign segment was repointed on ``day``, to a new batch and by a real run."""
    return update_verdicts(SourceTables(spark, tables_dir).segment_updates, day, EXTRACT_SETTINGS.run.tz)


def segment_history(spark: SparkSession, tables_dir: str, first: date = date(2024, 1, 25),
                    last: date = date(2024, 1, 31)) -> DataFrame:
    """Every address's flags by period: the given segment table, then one refresh per day."""
    use_utc(spark)
    src = SourceTables(spark, tables_dir)
    store = new_store(spark, "segment-history")
    bootstrap(store, src)
    versions = [store.versions(SEGMENTS)[-1], *replay_days(store, src, EXTRACT_SETTINGS, first, last)]
    record_days(store, {first + timedelta(days=number): version for number, version in enumerate(versions, -1)})
    return flag_periods(store)


# --- The same results restated in plain SQL (DuckDB) -------------------------

COMPACT_LEDGERS_SQL = """
SELECT ledger, email, min(committed_at) AS added_at FROM ledger_batches
WHERE committed_at IS NOT NULL GROUP BY ledger, email
"""

LEDGER_GROWTH_BY_DAY_SQL = f"""
WITH joined AS (SELECT ledger, CAST(added_at AT TIME ZONE 'America/Santiago' AS DATE) AS day FROM ({COMPACT_LEDGERS_SQL}))
SELECT ledger, day, count(*) AS added,
       CAST(sum(count(*)) OVER (PARTITION BY ledger ORDER BY day) AS BIGINT) AS total
FROM joined GROUP BY ledger, day
"""

SUPPRESSION_DELAY_SQL = f"""
WITH seen AS (SELECT 'unsubscribe' AS ledger, destination, event_ts FROM unsubscribe_events
              UNION ALL SELECT 'hardbounce', destination, event_ts FROM hardbounce_events),
firsts AS (SELECT ledger, lower(trim(destination, ' ')) AS address, min(event_ts) AS first_event
           FROM seen WHERE trim(destination, ' ') <> '' GROUP BY 1, 2)
SELECT f.ledger, address, first_event, added_at AS listed_at,
       greatest(0, epoch_us(added_at) - epoch_us(first_event)) / 3.6e9
         * CASE WHEN added_at IS NULL THEN NULL ELSE 1 END AS exposed_hours
FROM firsts f LEFT JOIN ({COMPACT_LEDGERS_SQL}) l ON l.ledger = f.ledger AND l.email = f.address
"""

SEGMENT_UPDATE_CHECK_SQL = """
WITH dated AS (SELECT *, CAST(updated_at AT TIME ZONE 'America/Santiago' AS DATE) AS day FROM segment_updates),
known AS (SELECT * FROM dated WHERE day <= DATE '2024-01-30'),
latest AS (SELECT DISTINCT * FROM known QUALIFY rank() OVER (
             PARTITION BY app_id, segment_id ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT app_id, segment_id, include_id, updated_at,
       CASE WHEN day < DATE '2024-01-30' THEN 'stale'
            WHEN starts_with(name, 'NO USAR - ') THEN 'test'
            WHEN EXISTS (SELECT 1 FROM known k WHERE k.app_id = l.app_id AND k.segment_id = l.segment_id
                         AND k.include_id = l.include_id AND k.day < l.day) THEN 'old_batch'
            ELSE 'ok' END AS verdict
FROM latest l
"""
