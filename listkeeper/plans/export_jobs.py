"""Export jobs: newsletter audiences, endpoint batches, segment definitions, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listkeeper.config import EXTRACT_SETTINGS, JobSettings
from listkeeper.operators.erasure import without_erased
from listkeeper.operators.exports import (
    editorial_endpoints,
    export_sizes,
    newsletter_audience,
    newsletter_endpoints,
    resolve_segments,
    segment_definitions,
)
from listkeeper.operators.holdouts import held_out
from listkeeper.operators.ledgers import UNSUBSCRIBE
from listkeeper.operators.registry import upsert_by_key
from listkeeper.plans.audience_jobs import audiences_for
from listkeeper.plans.ledger_jobs import UNSUBSCRIBE_LEDGER_UPDATE_SQL, grown_ledgers
from listkeeper.plans.state import DEFINITIONS, ENDPOINTS, HOLDOUT, new_store
from listkeeper.sinks.endpoints import publish_endpoints, read_endpoints
from listkeeper.sinks.store import TableStore
from listkeeper.sources.tables import SourceTables


def audience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per newsletter, segment addresses with its flag set and no suppression flag set."""
    segments = SourceTables(spark, tables_dir).segments
    return newsletter_audience(segments, EXTRACT_SETTINGS.catalog).select("newsletter", "app_id", "email")


def endpoints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoint rows of every newsletter over the current segment table."""
    aud = audiences_for(spark, tables_dir)
    s = EXTRACT_SETTINGS
    return newsletter_endpoints(aud.prior_segments, aud.active_subscribers, s.catalog, s.run, s.banners)


def editorial_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The editorial batch: every active subscriber."""
    aud = audiences_for(spark, tables_dir)
    return editorial_endpoints(aud.active_subscribers, EXTRACT_SETTINGS.run, EXTRACT_SETTINGS.editorial)


def renew_holdout(store: TableStore, segments: DataFrame, settings: JobSettings) -> DataFrame:
    """Store and return the control groups for the audiences in ``segments``, starting from the last ones."""
    before = store.read_snapshot(HOLDOUT) if store.has_snapshot(HOLDOUT) else None
    version = store.write_snapshot(HOLDOUT, held_out(newsletter_audience(segments, settings.catalog), before))
    return store.read_snapshot(HOLDOUT, version)


def publish(store: TableStore, segments: DataFrame, subscribers: DataFrame,
            settings: JobSettings) -> None:
    """Publish this run's endpoint batches, then repoint every segment at its new batch.

    Definitions are upserted by ``(app_id, segment_id)`` only after the
    endpoints are written, so a segment never points at a batch that is missing.
    With ``hold_out`` a tenth of each newsletter's audience is not sent to.
    Addresses whose erasure was demanded are on no list.
    """
    sink = store.for_test() if settings.test else store
    rows = newsletter_endpoints(segments, subscribers, settings.sent, settings.run, settings.banners)
    if settings.hold_out:
        group = renew_holdout(sink, segments, settings).select("newsletter", F.col("email").alias("address"))
        rows = rows.join(group, ["newsletter", "address"], "left_anti")
    editorial = editorial_endpoints(subscribers, settings.run, settings.editorial,
                                    segments if settings.suppress_editorial else None)
    rows, editorial = (without_erased(store, part, "address") for part in (rows, editorial))
    publish_endpoints(rows, editorial, sink.path(ENDPOINTS))
    spark = segments.sparkSession
    fresh = segment_definitions(spark, settings.sent, settings.editorial, settings.run, settings.test)
    if sink.has_snapshot(DEFINITIONS):
        sink.change_snapshot(DEFINITIONS, lambda now: upsert_by_key(
            now, fresh, ["app_id", "segment_id"], ["include_id", "name"]))
    else:
        sink.write_snapshot(DEFINITIONS, fresh)


def resolved(store: TableStore, test: bool = False) -> DataFrame:
    sink = store.for_test() if test else store
    endpoints = read_endpoints(store.spark, sink.path(ENDPOINTS))
    return resolve_segments(endpoints, sink.read_snapshot(DEFINITIONS))


def exported(store: TableStore, settings: JobSettings) -> DataFrame:
    """What the last run published per newsletter: ``newsletter, address, attribute, md5``."""
    sink = store.for_test() if settings.test else store
    names = store.spark.createDataFrame([(n.app_id, n.segment_id, n.name) for n in settings.sent],
                                        "app_id string, segment_id string, newsletter string")
    current = sink.read_snapshot(DEFINITIONS).join(names, ["app_id", "segment_id"]).select(
        "app_id", F.col("include_id").alias("batch"), "newsletter")
    return read_endpoints(store.spark, sink.path(ENDPOINTS)).join(current, ["app_id", "batch"]).select(
        "newsletter", F.col("Address").alias("address"), F.col("newsletter_attribute").alias("attribute"), "md5")


def campaign(store: TableStore, settings: JobSettings) -> DataFrame:
    """Every list's members as last published, the editorial list included.

    ``list, app_id, address, include_id, image, link``: the batch that the list's
    segment points at and the banner shown; the editorial list has no banner.
    """
    sink = store.for_test() if settings.test else store
    lists = store.spark.createDataFrame(
        [(n.app_id, n.segment_id, n.name) for n in (*settings.sent, settings.editorial)],
        "app_id string, segment_id string, list string")
    current = sink.read_snapshot(DEFINITIONS).join(lists, ["app_id", "segment_id"]).select(
        "app_id", F.col("include_id").alias("batch"), "list")
    return read_endpoints(store.spark, sink.path(ENDPOINTS)).join(current, ["app_id", "batch"]).select(
        "list", "app_id", F.col("Address").alias("address"), F.col("batch").alias("include_id"),
        F.col("user_type_img").alias("image"), F.col("user_type_url").alias("link"))


def resolve_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the batches and definitions, then list each campaign segment's members."""
    aud = audiences_for(spark, tables_dir)
    store = new_store(spark, "segments-resolve")
    publish(store, aud.prior_segments, aud.active_subscribers, EXTRACT_SETTINGS)
    return resolved(store)


def newsletter_export_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows exported per newsletter batch and for the editorial list."""
    s = EXTRACT_SETTINGS
    src = SourceTables(spark, tables_dir)
    rows = newsletter_audience(src.segments, s.catalog).select("newsletter").unionByName(
        editorial_job(spark, tables_dir).select("newsletter"))
    return export_sizes(rows, [n.name for n in s.catalog] + [s.editorial.name])


def unsubscribed_in_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit: newsletter audience rows whose address is on the unsubscribe ledger."""
    src = SourceTables(spark, tables_dir)
    ledger = grown_ledgers(src, EXTRACT_SETTINGS, (UNSUBSCRIBE,))[UNSUBSCRIBE].select("email")
    listed = newsletter_audience(src.segments, EXTRACT_SETTINGS.catalog).select("newsletter", "email")
    return listed.join(ledger.distinct(), "email", "left_semi").select("newsletter", "email")


def suppressed_in_editorial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit: editorial addresses flagged hard-bounced or do-not-contact in the segment table."""
    aud = audiences_for(spark, tables_dir)
    flagged = aud.prior_segments.where(
        F.col("hardbounce").eqNullSafe(True) | F.col("do_not_contact").eqNullSafe(True)).select("email")
    editorial = editorial_endpoints(aud.active_subscribers, EXTRACT_SETTINGS.run, EXTRACT_SETTINGS.editorial)
    return editorial.select(F.col("address").alias("email")).join(flagged.distinct(), "email", "left_semi")


# --- The same results restated in plain SQL (DuckDB) -------------------------

_AUDIENCE = """
SELECT '{name}' AS newsletter, '{app}' AS app_id, email FROM segments
WHERE {flag} IS TRUE AND hardbounce IS NOT TRUE AND do_not_contact IS NOT TRUE
"""

NEWSLETTER_AUDIENCE_SQL = " UNION ALL ".join(
    _AUDIENCE.format(name=n.name, app=n.app_id, flag=n.flag) for n in EXTRACT_SETTINGS.catalog)


UNSUBSCRIBED_IN_AUDIENCE_SQL = f"""
SELECT newsletter, email FROM ({NEWSLETTER_AUDIENCE_SQL})
WHERE email IN (SELECT email FROM ({UNSUBSCRIBE_LEDGER_UPDATE_SQL}))
"""
