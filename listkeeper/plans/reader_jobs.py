"""Jobs on readers over time: subscriber numbers, win-backs, control groups and lost addresses."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listkeeper.config import EXTRACT_SETTINGS, JobSettings
from listkeeper.functions.emails import normalize_email
from listkeeper.operators.ledgers import HARDBOUNCE, LEDGERS
from listkeeper.operators.sketches import SKETCHES, addresses_by_period, daily_sketches
from listkeeper.operators.timelines import former_subscribers, subscribers_by_day, subscription_periods
from listkeeper.plans.audience_jobs import audiences_for
from listkeeper.plans.export_jobs import renew_holdout
from listkeeper.plans.ledger_jobs import LEDGER_UPDATE_TRIMMED_SQL, grown_ledgers
from listkeeper.plans.segment_jobs import run_refresh
from listkeeper.plans.state import new_store
from listkeeper.session import use_utc
from listkeeper.sources.tables import SourceTables

LOST = "lost_addresses"
#: Bounce codes that start so say that the address itself is wrong or unknown.
BAD_ADDRESS = "5.1."


def live_subscribers_by_day(spark: SparkSession, tables_dir: str, first: date = date(2021, 8, 1),
                            last: date = EXTRACT_SETTINGS.run.as_of) -> DataFrame:
    """Digital and print subscribers of every day, with joiners and leavers."""
    src, products = SourceTables(spark, tables_dir), EXTRACT_SETTINGS.products
    names = {"digital": products.primary, "print": products.secondary}
    return subscribers_by_day(subscription_periods(src.lines, src.headers, names), list(names), first, last)


def winback_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Former digital subscribers who may still be mailed, with when they left and for how long they subscribed."""
    use_utc(spark)
    src = SourceTables(spark, tables_dir)
    ledgers = grown_ledgers(src, JobSettings(run=EXTRACT_SETTINGS.run, trim_ledgers=True))
    barred = reduce(DataFrame.unionByName, [src.block_emails, *[ledgers[n].select("email") for n in LEDGERS]])
    periods = subscription_periods(src.lines, src.headers, {"digital": EXTRACT_SETTINGS.products.primary})
    return former_subscribers(periods, src.partners, src.contacts, barred, EXTRACT_SETTINGS.run.as_of)


def recoverable_bounces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active subscribers on the hard-bounce ledger of whom no server said that the address is wrong."""
    aud = audiences_for(spark, tables_dir)
    src = SourceTables(spark, tables_dir)
    listed = grown_ledgers(src, EXTRACT_SETTINGS, (HARDBOUNCE,))[HARDBOUNCE].select("email")
    suppressed = aud.active_subscribers.join(listed, "email", "left_semi")
    events = src.hardbounce_events.select(
        normalize_email("destination").alias("email"), "event_id", "event_ts", "bounce_code")
    # Events of other addresses, the catch-all one's among them, go before copies are looked for.
    own = events.join(suppressed, "email", "left_semi").distinct()
    return own.groupBy("email").agg(
        F.count("*").alias("bounces"), F.array_sort(F.collect_set("bounce_code")).alias("codes"),
        F.max("event_ts").alias("last_bounce")).where(~F.exists("codes", lambda c: c.startswith(BAD_ADDRESS)))


def newsletter_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's control group of every newsletter, after yesterday's."""
    use_utc(spark)
    store = new_store(spark, "holdout")
    renew_holdout(store, SourceTables(spark, tables_dir).segments, EXTRACT_SETTINGS)
    return renew_holdout(store, run_refresh(spark, tables_dir), EXTRACT_SETTINGS)


def lost_addresses_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct addresses that each newsletter lost per day, week and month, from stored daily summaries."""
    use_utc(spark)
    src, store = SourceTables(spark, tables_dir), new_store(spark, "lost-addresses")
    columns = ("event_ts", "app_id", "destination")
    store.append(LOST, daily_sketches(src.unsubscribe_events.select(*columns).unionByName(
        src.hardbounce_events.select(*columns))))
    return addresses_by_period(store.read_all(LOST, SKETCHES))


# --- The same results restated in plain SQL (DuckDB) -------------------------
# One row per subscriber and day, which only small tables allow.

_SUBSCRIBED_DAYS = """
SELECT DISTINCT name, partner_id, day::DATE AS day
FROM sub_lines JOIN sub_headers h ON h.id = header_id
JOIN (VALUES ('digital', '%DIGITAL%'), ('print', '%PRINT%')) p(name, pattern) ON product LIKE pattern,
     generate_series(valid_from + 1, valid_to::TIMESTAMP, INTERVAL 1 DAY) g(day)
WHERE h.state = 'CO' AND h.sub_type <> 'EXCLUDED' AND partner_id IS NOT NULL AND valid_from < valid_to
"""

LIVE_SUBSCRIBERS_BY_DAY_SQL = f"""
WITH on_day AS ({_SUBSCRIBED_DAYS}),
marked AS (
  SELECT *, lag(day) OVER w IS DISTINCT FROM day - 1 AS joins, lead(day) OVER w IS DISTINCT FROM day + 1 AS leaves
  FROM on_day WINDOW w AS (PARTITION BY name, partner_id ORDER BY day))
SELECT name, d::DATE,
  (SELECT count(*) FROM marked m WHERE m.name = n.name AND day = d),
  (SELECT count(*) FROM marked m WHERE m.name = n.name AND day = d AND joins),
  (SELECT count(*) FROM marked m WHERE m.name = n.name AND day = d - INTERVAL 1 DAY AND leaves)
FROM (VALUES ('digital'), ('print')) n(name), generate_series(DATE '2021-08-01', DATE '2024-01-31', INTERVAL 1 DAY) g(d)
"""

WINBACK_AUDIENCE_SQL = f"""
WITH on_day AS ({_SUBSCRIBED_DAYS}),
barred AS (SELECT lower(trim(email, ' ')) AS email FROM address_blocks WHERE email IS NOT NULL
           UNION SELECT lower(trim(email, ' ')) FROM ({LEDGER_UPDATE_TRIMMED_SQL}))
SELECT email, max(day), count(*) FROM (
  SELECT DISTINCT lower(trim(c.email, ' ')) AS email, day
  FROM on_day JOIN partners p ON p.id = partner_id AND person_type IN ('N', 'M') JOIN contacts c USING (partner_id)
  WHERE name = 'digital' AND active = 'Y' AND is_default = 'Y' AND contact_type = '03' AND c.email LIKE '%@%')
WHERE email NOT IN (SELECT email FROM barred) GROUP BY email HAVING max(day) < DATE '2024-01-31'
"""
