"""Physical plans: no Python UDF, no cartesian product, filters and pruning at the scan."""

from __future__ import annotations

import pytest

from table_rows import tables_dir
from listkeeper.config import EXTRACT_SETTINGS
from listkeeper.operators.ledgers import hardbounce_candidates
from listkeeper.plans import audience_jobs as A, export_jobs as E, quality_jobs as Q
from listkeeper.plans.segment_jobs import refreshed_extract
from listkeeper.sources.tables import SourceTables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "active_subscribers": A.active_subscribers,
    "members": A.members,
    "payers": A.payers,
    "segment_refresh": refreshed_extract,
    "newsletter_endpoints": E.endpoints_job,
    "top_bounce_destinations": Q.top_bounce_destinations_job,
    "national_id_quality": Q.national_id_quality_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cartesian_operators(spark, name):
    text = plan_text(JOBS[name](spark, tables_dir("sf0.01")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_contact_filters_reach_the_scan(spark):
    text = plan_text(A.active_subscribers(spark, tables_dir("sf0.01")))
    scan = next(line for line in text.splitlines() if "contacts.parquet" in line)
    assert "PushedFilters: [IsNotNull(email), EqualTo(active,Y)" in scan or "EqualTo(active,Y)" in scan
    assert "ReadSchema: struct<partner_id:bigint,email:string,active:string" in scan


def test_bounce_scan_reads_two_columns_with_the_cutoff_pushed(spark):
    src = SourceTables(spark, tables_dir("sf0.01"))
    text = plan_text(hardbounce_candidates(src.hardbounce_events, EXTRACT_SETTINGS.hardbounce_since))
    scan = next(line for line in text.splitlines() if "hardbounce_events.parquet" in line)
    assert "ReadSchema: struct<destination:string,event_ts:timestamp_ntz>" in scan
    assert "GreaterThanOrEqual(event_ts" in scan


def test_hot_destination_is_combined_before_the_shuffle(spark):
    src = SourceTables(spark, tables_dir("sf0.01"))
    text = plan_text(hardbounce_candidates(src.hardbounce_events, EXTRACT_SETTINGS.hardbounce_since))
    assert text.count("HashAggregate") >= 2   # partial (map-side) and final aggregation
