"""Approximate monitoring counts against exact ones, and the one-pass audiences against the general operator."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_rows import tables_dir
from listkeeper.config import DEFAULT_CATALOG, EXTRACT_SETTINGS
from listkeeper.functions.emails import normalize_email
from listkeeper.operators.audiences import Audiences, subscribers
from listkeeper.operators.exports import newsletter_audience
from listkeeper.plans.quality_jobs import approx_audience_sizes_job, approx_bounce_destinations_by_day_job
from listkeeper.sources.tables import SourceTables


def within(estimate: float, exact: int, tolerance: float = 0.05) -> bool:
    return abs(estimate - exact) <= tolerance * max(exact, 1)


def test_approx_audience_sizes_are_within_five_percent(spark):
    folder = tables_dir("sf0.1")
    src = SourceTables(spark, folder)
    exact = {r.newsletter: r["n"] for r in newsletter_audience(src.segments, DEFAULT_CATALOG)
             .groupBy("newsletter").agg(F.countDistinct("email").alias("n")).collect()}
    exact["suppressed"] = src.suppression_ledgers.select("email").distinct().count()
    got = {r.name: r.approx_count for r in approx_audience_sizes_job(spark, folder).collect()}
    assert set(got) == {n.name for n in DEFAULT_CATALOG} | {"suppressed"}
    for name, n in exact.items():
        assert within(got[name], n), (name, got[name], n)


def test_approx_bounce_destinations_are_within_five_percent(spark):
    folder = tables_dir("sf0.1")
    events = SourceTables(spark, folder).hardbounce_events.where(F.col("destination").isNotNull())
    exact = {r.d: r["n"] for r in events.groupBy(F.to_date("event_ts").alias("d"))
             .agg(F.countDistinct(normalize_email("destination")).alias("n")).collect()}
    got = {r.event_date: r.approx_destinations
           for r in approx_bounce_destinations_by_day_job(spark, folder).collect()}
    assert set(got) == set(exact)
    misses = [d for d, n in exact.items() if not within(got[d], n)]
    assert len(misses) <= max(1, len(exact) // 20), misses   # 95% of days within 5%


def test_one_pass_audiences_equal_the_general_operator(spark):
    src = SourceTables(spark, tables_dir("sf0.01"))
    aud = Audiences.from_sources(src, EXTRACT_SETTINGS.run)
    y = EXTRACT_SETTINGS.run.yesterday
    args = (src.contacts, src.partners, src.lines, src.headers)
    pairs = {
        "active": subscribers(*args, "%DIGITAL%", blocks=src.block_emails),
        "active_normalized_match": subscribers(*args, "%DIGITAL%", blocks=src.block_emails, match="normalized"),
        "new": subscribers(*args, "%DIGITAL%", blocks=src.block_emails, activated_between=(y, y)),
        "secondary": subscribers(*args, "%PRINT%"),
        "new_secondary": subscribers(*args, "%PRINT%", line_starts_on=y),
    }
    for flag, general in pairs.items():
        one_pass = aud.facts.where(F.col(flag)).select("email")
        assert one_pass.exceptAll(general).count() == 0 and general.exceptAll(one_pass).count() == 0, flag
