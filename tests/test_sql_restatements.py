"""Every job compared with its plain-SQL restatement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from table_rows import assert_same_rows, tables_dir
from listkeeper.plans import (
    audience_jobs as A,
    export_jobs as E,
    ledger_jobs as L,
    quality_jobs as Q,
    reader_jobs as P,
    registry_jobs as R,
    segment_jobs as S,
)

CASES = {
    "live_lines": (A.live_lines, A.LIVE_LINES_SQL),
    "usable_contacts": (A.usable_contacts_job, A.USABLE_CONTACTS_SQL),
    "normalize_emails": (A.normalize_emails, A.NORMALIZE_EMAILS_SQL),
    "null_aware_exclusion": (A.null_aware_exclusion, A.NULL_AWARE_EXCLUSION_SQL),
    "unsubscribe_ledger_update": (L.unsubscribe_ledger_update, L.UNSUBSCRIBE_LEDGER_UPDATE_SQL),
    "hardbounce_ledger_update": (L.hardbounce_ledger_update, L.HARDBOUNCE_LEDGER_UPDATE_SQL),
    "dnc_ledger_update": (L.dnc_ledger_update, L.DNC_LEDGER_UPDATE_SQL),
    "ledger_counts": (L.ledger_counts_job, L.LEDGER_COUNTS_SQL),
    "ledger_update_trimmed": (L.ledger_update_trimmed, L.LEDGER_UPDATE_TRIMMED_SQL),
    "dnc_sheet_read": (L.dnc_sheet_read, L.DNC_SHEET_READ_SQL),
    "apply_suppression": (S.apply_suppression_job, S.APPLY_SUPPRESSION_SQL),
    "apply_suppression_with_unsubscribes": (S.apply_suppression_with_unsubscribes,
                                            S.APPLY_SUPPRESSION_WITH_UNSUBSCRIBES_SQL),
    "segment_duplicates": (S.segment_duplicates, S.SEGMENT_DUPLICATES_SQL),
    "drop_date_columns": (S.drop_date_columns, S.DROP_DATE_COLUMNS_SQL),
    "email_md5": (S.email_md5_job, S.EMAIL_MD5_SQL),
    "newsletter_audience": (E.audience_job, E.NEWSLETTER_AUDIENCE_SQL),
    "unsubscribed_in_audience": (E.unsubscribed_in_audience, E.UNSUBSCRIBED_IN_AUDIENCE_SQL),
    "upstream_freshness": (R.upstream_freshness_job, R.UPSTREAM_FRESHNESS_SQL),
    "run_status": (R.run_status_job, R.RUN_STATUS_SQL),
    "run_gate": (R.run_gate_job, R.RUN_GATE_SQL),
    "record_run": (R.record_run_job, R.RECORD_RUN_SQL),
    "first_per_key": (R.first_per_key, R.FIRST_PER_KEY_SQL),
    "next_run_at": (R.next_run_at_job, R.NEXT_RUN_AT_SQL),
    "format_elapsed": (R.format_elapsed_job, R.FORMAT_ELAPSED_SQL),
    "local_day": (R.local_day_job, R.LOCAL_DAY_SQL),
    "contact_email_quality": (Q.contact_email_quality_job, Q.CONTACT_EMAIL_QUALITY_SQL),
    "contact_quarantine": (Q.contact_quarantine_job, Q.CONTACT_QUARANTINE_SQL),
    "event_duplicates": (Q.event_duplicates_job, Q.EVENT_DUPLICATES_SQL),
    "late_events": (Q.late_events_job, Q.LATE_EVENTS_SQL),
    "national_id_quality": (Q.national_id_quality_job, Q.NATIONAL_ID_QUALITY_SQL),
    "top_bounce_destinations": (Q.top_bounce_destinations_job, Q.TOP_BOUNCE_DESTINATIONS_SQL),
    "bounce_codes_by_day": (Q.bounce_codes_by_day_job, Q.BOUNCE_CODES_BY_DAY_SQL),
    "live_subscribers_by_day": (P.live_subscribers_by_day, P.LIVE_SUBSCRIBERS_BY_DAY_SQL),
    "winback_audience": (P.winback_audience, P.WINBACK_AUDIENCE_SQL),
    "suppression_overlap": (Q.suppression_overlap_job, Q.SUPPRESSION_OVERLAP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_restatement(spark, name):
    job, sql = CASES[name]
    folder = tables_dir("sf0.01")
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("name", ["hardbounce_ledger_update", "contact_email_quality",
                                  "national_id_quality", "late_events", "top_bounce_destinations",
                                  "bounce_codes_by_day", "suppression_overlap", "live_subscribers_by_day",
                                  "winback_audience"])
def test_matches_sql_restatement_on_odd_rows(spark, name):
    """The odd copy of the tables has nulls, repeated rows and repeated keys."""
    job, sql = CASES[name]
    folder = tables_dir("odd")
    assert_same_rows(job(spark, folder), folder, sql)
