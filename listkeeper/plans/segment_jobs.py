"""Segment-table jobs: the daily reconciliation and the single rules it is made of."""

from __future__ import annotations

from dataclasses import replace
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listkeeper.config import EXTRACT_SETTINGS, JobSettings, Newsletter
from listkeeper.functions.emails import email_md5, normalize_email
from listkeeper.operators.audiences import Audiences
from listkeeper.operators.ledgers import DNC, HARDBOUNCE, LEDGERS, UNSUBSCRIBE
from listkeeper.operators.persons import personal_keys, persons_of
from listkeeper.operators.registry import run_status
from listkeeper.operators.segments import (
    Admit,
    Flag,
    OptIn,
    apply_steps,
    apply_suppression,
    daily_steps,
    drop_columns_like,
    duplicate_keys,
    flag_changes,
    flags_to_int,
    mirror_rule,
    opt_out,
)
from listkeeper.plans.ledger_jobs import (
    DNC_LEDGER_UPDATE_SQL,
    HARDBOUNCE_LEDGER_UPDATE_SQL,
    UNSUBSCRIBE_LEDGER_UPDATE_SQL,
    grown_ledgers,
    update_ledgers,
)
from listkeeper.plans.concurrency import run_together
from listkeeper.plans.state import REGISTRY, SEGMENTS, bootstrap, copy_live_to_twins, new_store, write_live_lines
from listkeeper.session import fresh_run_dir, use_utc
from listkeeper.sinks.files import export_csv
from listkeeper.sinks.store import TableStore
from listkeeper.sources.csv import load_csv
from listkeeper.sources.tables import SourceTables


def is_first_run(registry: DataFrame, settings: JobSettings) -> bool:
    """True when the registry has no row for this job (one row, decided on the Spark driver)."""
    return run_status(registry, settings.job_name, settings.run).first()["status"] == "first_run"


def run_tag(settings: JobSettings) -> str:
    """Identifies one run of the job: its name and local run day."""
    return f"{settings.job_name}-{settings.run.as_of.isoformat()}"


def key_sets(aud: Audiences, ledgers: Mapping[str, DataFrame]) -> dict[str, DataFrame | Flag]:
    """The named key sets the daily steps refer to."""
    return {
        "active_subscribers": Flag(aud.facts, "active"),
        "new_subscribers": Flag(aud.facts, "new"),
        "secondary_subscribers": Flag(aud.facts, "secondary"),
        "members": aud.members,
        "hardbounce_ledger": ledgers[HARDBOUNCE].select("email"),
        "dnc_ledger": ledgers[DNC].select("email"),
        "unsubscribe_ledger": ledgers[UNSUBSCRIBE].select("email"),
    }


def refreshed_segments(prior: DataFrame, aud: Audiences, ledgers: Mapping[str, DataFrame],
                       settings: JobSettings, first_run: bool) -> DataFrame:
    """The segment table after the daily steps (lazy; nothing written)."""
    steps = daily_steps(first_run=first_run, admit_secondary=settings.admit_secondary,
                        unsubscribes_suppress=settings.unsubscribes_suppress)
    return apply_steps(prior, key_sets(aud, ledgers), steps)


def refresh_and_store(store: TableStore, src: SourceTables, settings: JobSettings,
                      registry: DataFrame | None = None, sheet: DataFrame | None = None,
                      facts: DataFrame | None = None, first_run: bool | None = None,
                      all_members: DataFrame | None = None) -> int:
    """Update the three ledgers, then store the refreshed segment table as a new snapshot.

    The prior snapshot stays readable until the new one is committed, and the
    members audience is computed against that prior snapshot. The snapshot is
    tagged with the run. A retry of the same run finds its tag and does not
    apply the rules a second time (rows admitted late in the first pass would
    be re-evaluated by the earlier rules); it still grows the ledgers and
    latches what they list by now. A test run starts from a fresh copy of the
    live tables and always applies the rules. If another job stores the table
    meanwhile, the rules are applied again, to what that job left. ``facts`` and
    ``all_members`` (before opt-outs) pass in audiences already worked out.
    """
    sink = store.for_test() if settings.test else store
    tag = run_tag(settings)
    if settings.test:
        copy_live_to_twins(store)
    elif (latest := sink.latest_tag(SEGMENTS)) is not None and latest[1] == tag:
        listed = {n: u.result for n, u in update_ledgers(sink, src, settings, LEDGERS, sheet).items()}
        return sink.change_snapshot(SEGMENTS, lambda stored: apply_suppression(
            stored, listed[HARDBOUNCE], listed[DNC], listed[UNSUBSCRIBE] if settings.unsubscribes_suppress else None))
    if first_run is None:
        registry = store.read_snapshot(REGISTRY) if registry is None else registry
        first_run = is_first_run(registry, settings)

    def audiences(prior: DataFrame) -> Audiences:
        found = Audiences.from_sources(src, settings.run, settings.codes, settings.products, prior_segments=prior)
        found.all_members = all_members
        if facts is not None:
            found.facts = facts
        return found

    # Writing the live lines and updating the ledgers are independent, so they run side by side.
    tasks = {"ledgers": lambda: update_ledgers(sink, src, settings, LEDGERS, sheet)}
    if all_members is None:
        tasks["live"] = lambda: write_live_lines(sink, audiences(sink.read_snapshot(SEGMENTS)))
    done = run_together(tasks)
    after = {name: u.result for name, u in done["ledgers"].items()}
    if settings.suppress_persons:
        after[DNC] = with_other_addresses(sink, src, after[DNC])

    def refreshed(prior: DataFrame) -> DataFrame:
        aud = audiences(prior)
        if "live" in done:
            aud.live_any = done["live"]
        return refreshed_segments(prior, aud, after, settings, first_run)

    return sink.change_snapshot(SEGMENTS, refreshed, tag)


def with_other_addresses(store: TableStore, src: SourceTables, requests: DataFrame) -> DataFrame:
    """``requests`` (column ``email``) and all other addresses of the same persons."""
    linked = persons_of(personal_keys(src.contacts, src.partners), requests.select("email"))
    others = store.stage("persons", linked.select(F.col("address").alias("email")))[0]
    return requests.select("email").unionByName(others).distinct()


def record_opt_outs(store: TableStore, events: DataFrame, newsletter: Newsletter) -> int:
    """Take everyone who unsubscribed from one newsletter off it in the stored segment table.

    ``events`` are unsubscribe events. Only the newsletter's flag changes; other
    jobs may write the table at the same time. Returns the new version.
    """
    left = events.where(F.col("app_id") == newsletter.app_id).select(normalize_email("destination").alias("email"))
    return store.change_snapshot(SEGMENTS, lambda segments: opt_out(segments, left, newsletter.flag))


def run_refresh(spark: SparkSession, tables_dir: str, settings: JobSettings = EXTRACT_SETTINGS,
                registry: DataFrame | None = None) -> DataFrame:
    """Refresh the extract's segment table in a fresh store and read the stored snapshot back."""
    use_utc(spark)
    src = SourceTables(spark, tables_dir, settings.codes)
    store = new_store(spark, "segment-refresh")
    bootstrap(store, src)
    version = refresh_and_store(store, src, settings, registry)
    sink = store.for_test() if settings.test else store
    return sink.read_snapshot(SEGMENTS, version)


def segment_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily reconciliation of the segment table, stored as a new snapshot."""
    return run_refresh(spark, tables_dir)


def segment_refresh_admit_secondary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily reconciliation that also admits print subscribers before mirroring their flag."""
    return run_refresh(spark, tables_dir, replace(EXTRACT_SETTINGS, admit_secondary=True))


def _pure(spark: SparkSession, tables_dir: str, settings: JobSettings = EXTRACT_SETTINGS):
    use_utc(spark)
    src = SourceTables(spark, tables_dir, settings.codes)
    aud = Audiences.from_sources(src, settings.run, settings.codes, settings.products)
    return src, aud


def refreshed_extract(spark: SparkSession, tables_dir: str,
                      settings: JobSettings = EXTRACT_SETTINGS) -> DataFrame:
    """The refreshed segment table computed lazily from the extract (nothing stored)."""
    src, aud = _pure(spark, tables_dir, settings)
    ledgers = {name: df.select("email") for name, df in grown_ledgers(src, settings).items()}
    return refreshed_segments(src.segments, aud, ledgers, settings,
                              is_first_run(src.job_registry, settings))


def admit_new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments plus an all-null row for each active subscriber not yet present."""
    src, aud = _pure(spark, tables_dir)
    return apply_steps(src.segments, {"a": aud.active_subscribers}, [Admit("a")])


def optin_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admit active subscribers, then apply the opt-in rule to the daily flag."""
    src, aud = _pure(spark, tables_dir)
    first = is_first_run(src.job_registry, EXTRACT_SETTINGS)
    sets = {"eligible": aud.active_subscribers, "joiners": aud.new_subscribers}
    return apply_steps(src.segments, sets,
                       [Admit("eligible"), OptIn("nl_optin", "eligible", "joiners", everyone=first)])


def mirror_rule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The print flag set to exactly membership of the secondary subscribers."""
    src, aud = _pure(spark, tables_dir)
    return mirror_rule(src.segments, aud.secondary_subscribers, "nl_product_b")


def apply_suppression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard-bounce and do-not-contact flags latched from the updated ledgers."""
    src, _ = _pure(spark, tables_dir)
    led = grown_ledgers(src, EXTRACT_SETTINGS, (HARDBOUNCE, DNC))
    return apply_suppression(src.segments, led[HARDBOUNCE], led[DNC])


def apply_suppression_with_unsubscribes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the suppression latch, with unsubscribes also setting do-not-contact."""
    src, _ = _pure(spark, tables_dir)
    led = grown_ledgers(src, EXTRACT_SETTINGS)
    return apply_suppression(src.segments, led[HARDBOUNCE], led[DNC], led[UNSUBSCRIBE])


def segment_csv_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refreshed table staged as headed CSV with flags as 1, 0 or empty, read back."""
    encoded = flags_to_int(run_refresh(spark, tables_dir))
    path = f"{fresh_run_dir(spark, 'segment-csv')}/segments"
    export_csv(encoded, path)
    return load_csv(spark, path, encoded.schema)


def segment_flag_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many addresses joined, left or kept each flag in today's refresh."""
    src = SourceTables(spark, tables_dir)
    return flag_changes(src.segments, run_refresh(spark, tables_dir))


def secondary_missing_from_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit: print subscribers with no row in the refreshed segment table.

    The refresh keeps every row and admits active subscribers and members, so
    these three decide; events and ledgers never add or remove a row.
    """
    src, aud = _pure(spark, tables_dir)
    missing = aud.secondary_subscribers
    for present in (src.segments, aud.active_subscribers, aud.members):
        missing = missing.join(present.select("email"), "email", "left_anti")
    return missing


def segment_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation: addresses present more than once once trimmed and lower-cased."""
    return duplicate_keys(SourceTables(spark, tables_dir).segments)


def drop_date_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segment table without its date columns."""
    return drop_columns_like(SourceTables(spark, tables_dir).segments, "date")


def email_md5_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hex MD5 of every segment address, as exported."""
    segments = SourceTables(spark, tables_dir).segments
    return segments.select("email", email_md5("email").alias("md5"))


# --- The same results restated in plain SQL (DuckDB) -------------------------
# The refresh restated step by step over the audiences' SQL.

_NULLS = ("NULL::BOOLEAN AS nl_optin, NULL::BOOLEAN AS nl_product_b, NULL::BOOLEAN AS nl_members, "
          "NULL::BOOLEAN AS hardbounce, NULL::BOOLEAN AS do_not_contact, "
          "NULL::BOOLEAN AS benefit_active, NULL::DATE AS benefit_date")


def _suppression_sql(unsubscribes: bool) -> str:
    dnc = f"SELECT email FROM ({DNC_LEDGER_UPDATE_SQL})"
    if unsubscribes:
        dnc += f" UNION SELECT email FROM ({UNSUBSCRIBE_LEDGER_UPDATE_SQL})"
    return f"""
SELECT * REPLACE (
  CASE WHEN email IN (SELECT email FROM ({HARDBOUNCE_LEDGER_UPDATE_SQL})) THEN TRUE
       ELSE hardbounce END AS hardbounce,
  CASE WHEN email IN ({dnc}) THEN TRUE ELSE do_not_contact END AS do_not_contact)
FROM segments
"""


APPLY_SUPPRESSION_SQL = _suppression_sql(False)
APPLY_SUPPRESSION_WITH_UNSUBSCRIBES_SQL = _suppression_sql(True)


SEGMENT_DUPLICATES_SQL = """
SELECT lower(trim(email, ' ')) AS email_key, count(*) AS copies FROM segments
WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

DROP_DATE_COLUMNS_SQL = ("SELECT email, nl_optin, nl_product_b, nl_members, hardbounce, "
                         "do_not_contact, benefit_active FROM segments")

EMAIL_MD5_SQL = "SELECT email, md5(email) AS md5 FROM segments"
