"""Validation and monitoring jobs over the extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listkeeper.config import EXTRACT_SETTINGS
from listkeeper.operators.quality import (
    approx_audience_sizes,
    bounce_codes_by_day,
    approx_bounce_destinations_by_day,
    contact_email_quality,
    contact_quarantine,
    event_duplicates,
    late_events,
    national_id_quality,
    suppression_overlap,
    top_bounce_destinations,
)
from listkeeper.plans.ledger_jobs import (
    DNC_LEDGER_UPDATE_SQL,
    HARDBOUNCE_LEDGER_UPDATE_SQL,
    UNSUBSCRIBE_LEDGER_UPDATE_SQL,
    grown_ledgers,
)
from listkeeper.plans.state import new_store
from listkeeper.session import use_utc
from listkeeper.sources.tables import SourceTables

QUARANTINE = "contact_quarantine"


def _src(spark: SparkSession, tables_dir: str) -> SourceTables:
    use_utc(spark)
    return SourceTables(spark, tables_dir)


def contact_email_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact's address classified by its first defect."""
    return contact_email_quality(_src(spark, tables_dir).contacts)


def contact_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable versus quarantined contacts; quarantined rows go to a side table with the reason."""
    src = _src(spark, tables_dir)
    split = contact_quarantine(src.contacts)
    store = new_store(spark, "quarantine")
    side = split.where("quarantined").join(
        src.contacts.dropDuplicates(["contact_id"]), "contact_id").drop("quarantined")
    store.append(QUARANTINE, side)
    return split


def event_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids exported more than once, per event log."""
    src = _src(spark, tables_dir)
    return event_duplicates({"unsubscribe": src.unsubscribe_events, "hardbounce": src.hardbounce_events})


def late_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that arrived more than a day late, per log and arrival day."""
    src = _src(spark, tables_dir)
    return late_events({"unsubscribe": src.unsubscribe_events, "hardbounce": src.hardbounce_events})


def national_id_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each partner's national id classified by its first defect."""
    return national_id_quality(_src(spark, tables_dir).partners)


def approx_audience_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct addresses per newsletter audience and over all ledgers."""
    src = _src(spark, tables_dir)
    return approx_audience_sizes(src.segments, EXTRACT_SETTINGS.catalog,
                                 src.suppression_ledgers.select("email"))


def approx_bounce_destinations_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct bouncing destinations per event day."""
    return approx_bounce_destinations_by_day(_src(spark, tables_dir).hardbounce_events)


def top_bounce_destinations_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most-bounced destinations."""
    return top_bounce_destinations(_src(spark, tables_dir).hardbounce_events, k)


def bounce_codes_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard bounces per event day and bounce code, with distinct destinations."""
    return bounce_codes_by_day(_src(spark, tables_dir).hardbounce_events)


def suppression_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many flagged addresses of each newsletter each updated ledger lists."""
    src = _src(spark, tables_dir)
    ledgers = grown_ledgers(src, EXTRACT_SETTINGS)
    return suppression_overlap(src.segments, EXTRACT_SETTINGS.catalog, ledgers)


# --- The same results restated in plain SQL (DuckDB) -------------------------

_PROBLEM = r"""
CASE WHEN email IS NULL THEN 'null'
     WHEN email = '' THEN 'empty'
     WHEN email NOT LIKE '%@%' THEN 'no_at'
     WHEN length(email) - length(replace(email, '@', '')) > 1 THEN 'multiple_at'
     WHEN email LIKE '%,%' THEN 'comma'
     WHEN regexp_matches(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]') THEN 'inner_space'
     WHEN email <> regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g') THEN 'padded'
     WHEN regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')
          <> lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) THEN 'case'
     ELSE 'ok' END
"""

CONTACT_EMAIL_QUALITY_SQL = f"""
SELECT contact_id, email, {_PROBLEM} AS problem
FROM (SELECT DISTINCT contact_id, email FROM contacts)
"""

CONTACT_QUARANTINE_SQL = f"""
SELECT contact_id, problem IN ('null', 'empty', 'no_at', 'multiple_at', 'comma', 'inner_space')
         AS quarantined,
       CASE WHEN problem IN ('null', 'empty', 'no_at', 'multiple_at', 'comma', 'inner_space')
            THEN problem END AS reason
FROM ({CONTACT_EMAIL_QUALITY_SQL})
"""

EVENT_DUPLICATES_SQL = """
SELECT 'unsubscribe' AS source, event_id, count(*) AS copies FROM unsubscribe_events
GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'hardbounce', event_id, count(*) FROM hardbounce_events GROUP BY event_id HAVING count(*) > 1
"""

_LATE = """
SELECT '{src}' AS source, CAST(loaded_at AS DATE) AS arrival_date, count(*) AS late_rows,
       max((epoch_us(loaded_at) - epoch_us(event_ts)) / 3600000000.0) AS max_delay_hours
FROM (SELECT DISTINCT * FROM {table})
WHERE (epoch_us(loaded_at) - epoch_us(event_ts)) / 3600000000.0 > 24
GROUP BY 1, 2
"""

LATE_EVENTS_SQL = (_LATE.format(src="unsubscribe", table="unsubscribe_events") + " UNION ALL "
                   + _LATE.format(src="hardbounce", table="hardbounce_events"))

NATIONAL_ID_QUALITY_SQL = """
SELECT id, national_id,
  CASE WHEN national_id IS NULL THEN 'null'
       WHEN national_id LIKE '%@%' THEN 'has_at'
       WHEN national_id LIKE '% %' THEN 'has_space'
       WHEN national_id LIKE '%RESERVED%' THEN 'reserved'
       WHEN NOT regexp_full_match(national_id, '[0-9]{1,9}-[0-9K]') THEN 'bad_format'
       WHEN split_part(national_id, '-', 2) <> CASE d WHEN 11 THEN '0' WHEN 10 THEN 'K'
                                                   ELSE CAST(d AS VARCHAR) END
         THEN 'bad_check_digit'
       ELSE 'ok' END AS problem
FROM (SELECT id, national_id,
             11 - list_sum(list_transform(range(length(split_part(national_id, '-', 1))),
                   lambda i: TRY_CAST(substr(reverse(split_part(national_id, '-', 1)), i + 1, 1) AS INT)
                             * (i % 6 + 2))) % 11 AS d
      FROM partners)
"""

TOP_BOUNCE_DESTINATIONS_SQL = """
SELECT destination, bounces, CAST(row_number() OVER (ORDER BY bounces DESC, destination) AS INT) AS rank
FROM (SELECT lower(trim(destination, ' ')) AS destination, count(*) AS bounces
      FROM (SELECT DISTINCT * FROM hardbounce_events) WHERE destination IS NOT NULL GROUP BY 1)
ORDER BY bounces DESC, destination LIMIT 20
"""

BOUNCE_CODES_BY_DAY_SQL = """
SELECT CAST(event_ts AS DATE) AS event_date, bounce_code, count(*) AS events,
       count(DISTINCT lower(trim(destination, ' '))) AS destinations
FROM (SELECT DISTINCT * FROM hardbounce_events) GROUP BY 1, 2
"""

_FLAGGED = " UNION ALL ".join(
    f"SELECT email, '{n.name}' AS newsletter FROM segments WHERE {n.flag} IS TRUE"
    for n in EXTRACT_SETTINGS.catalog)

SUPPRESSION_OVERLAP_SQL = f"""
WITH f AS ({_FLAGGED}),
l AS (SELECT DISTINCT 'unsubscribe' AS ledger, email FROM ({UNSUBSCRIBE_LEDGER_UPDATE_SQL})
      UNION SELECT DISTINCT 'hardbounce', email FROM ({HARDBOUNCE_LEDGER_UPDATE_SQL})
      UNION SELECT DISTINCT 'dnc', email FROM ({DNC_LEDGER_UPDATE_SQL})),
pairs(newsletter, ledger) AS (VALUES {", ".join(
    f"('{n.name}', '{g}')" for n in EXTRACT_SETTINGS.catalog for g in ("unsubscribe", "hardbounce", "dnc"))})
SELECT p.newsletter, p.ledger, count(DISTINCT f.email) AS addresses
FROM pairs p LEFT JOIN l ON l.ledger = p.ledger
LEFT JOIN f ON f.newsletter = p.newsletter AND f.email = l.email
GROUP BY 1, 2
"""
