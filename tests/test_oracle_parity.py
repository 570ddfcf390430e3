"""Each job equals its reference SQL on the shared test tables, including the
small table set with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from tripfold.plans import bookings_sql as b
from tripfold.plans import jobs
from tripfold.plans import payments_sql as p
from tripfold.plans import quality_sql as q
from tripfold.plans import searches_sql as s

CASES = {
    "stage_gds_bookings": b.STAGED_GDS_BOOKINGS_SQL,
    "stage_lcc_bookings": b.STAGED_LCC_BOOKINGS_SQL,
    "gds_bookings_latest": b.GDS_LATEST_STATE_SQL,
    "lcc_bookings_latest": b.LCC_LATEST_STATE_SQL,
    "unified_bookings": b.UNIFIED_BOOKINGS_SQL,
    "priced_bookings": b.PRICED_BOOKINGS_SQL,
    "net_bookings_fact": b.NET_BOOKINGS_FACT_SQL,
    "headline_totals": b.HEADLINE_TOTALS_SQL,
    "status_breakdown": b.STATUS_BREAKDOWN_SQL,
    "cross_feed_overlap": b.CROSS_FEED_OVERLAP_SQL,
    "lcc_repair_audit": b.LCC_REPAIR_AUDIT_SQL,
    "unmapped_status_report": b.UNMAPPED_STATUS_REPORT_SQL,
    "late_state_changes": b.LATE_STATE_CHANGES_SQL,
    "check_fact_grain_unique": b.CHECK_FACT_GRAIN_UNIQUE_SQL,
    "check_fact_not_null": b.CHECK_FACT_NOT_NULL_SQL,
    "check_fact_airline_exists": b.CHECK_FACT_AIRLINE_EXISTS_SQL,
    "check_no_cancelled_leak": b.CHECK_NO_CANCELLED_LEAK_SQL,
    "check_no_pending_leak": b.CHECK_NO_PENDING_LEAK_SQL,
    "check_no_cross_feed_duplicates": b.CHECK_NO_CROSS_FEED_DUPLICATES_SQL,
    "check_fx_complete": b.CHECK_FX_COMPLETE_SQL,
    "check_currency_defaulted": b.CHECK_CURRENCY_DEFAULTED_SQL,
    "check_timezone_coverage": b.CHECK_TIMEZONE_COVERAGE_SQL,
    "stage_payments": p.STAGED_PAYMENTS_SQL,
    "payment_rollup": p.PAYMENT_ROLLUP_SQL,
    "payment_reconciliation": p.PAYMENT_RECONCILIATION_SQL,
    "orphaned_payments": p.ORPHANED_PAYMENTS_SQL,
    "confirmed_not_captured": p.CONFIRMED_NOT_CAPTURED_SQL,
    "check_settlement_tolerance": p.SETTLEMENT_TOLERANCE_SQL,
    "classify_variances": p.VARIANCE_CAUSES_SQL,
    "payment_date_fx_reconciliation": p.CASH_RECONCILIATION_SQL,
    "check_mixed_payment_currencies": p.MIXED_PAYMENT_CURRENCIES_SQL,
    "check_staging_not_null": q.STAGING_NOT_NULL_SQL,
    "check_payment_id_unique": q.PAYMENT_ID_UNIQUE_SQL,
    "check_lookup_codes_unique": q.LOOKUP_CODES_UNIQUE_SQL,
    "check_fx_key_unique": q.FX_KEY_UNIQUE_SQL,
    "check_status_code_key_unique": q.STATUS_CODE_KEY_UNIQUE_SQL,
    "check_fx_calendar_gaps": q.FX_CALENDAR_GAPS_SQL,
    "profile_gds_feed": q.GDS_FEED_PROFILE_SQL,
    "profile_lcc_feed": q.LCC_FEED_PROFILE_SQL,
    "profile_payments": q.PAYMENTS_PROFILE_SQL,
    "select_since_watermark": q.WATERMARK_SUMMARY_SQL,
    "new_records_summary": q.NEW_RECORDS_SUMMARY_SQL,
    "check_freshness": q.FRESHNESS_SQL,
    "run_quality_checks": q.QUALITY_CHECK_RESULTS_SQL,
    "stage_fx_rates": b.STAGED_FX_RATES_SQL,
    "stage_airports": b.STAGED_AIRPORTS_SQL,
    "stage_airlines": b.STAGED_AIRLINES_SQL,
    "stage_status_codes": b.STAGED_STATUS_CODES_SQL,
    "confirmed_bookings": b.CONFIRMED_BOOKINGS_SQL,
    "unioned_bookings": b.UNIONED_BOOKINGS_SQL,
    "ordered_fact": b.ORDERED_FACT_SQL,
    "refunds_owed": p.REFUNDS_OWED_SQL,
    "restate_defaulted_currencies": p.RESTATED_CURRENCIES_SQL,
    "check_fx_rate_positive": b.FX_RATE_POSITIVE_SQL,
    "apply_late_fx_rates": b.CORRECTED_RATES_FACT_SQL,
    "booking_status_history": b.STATUS_HISTORY_SQL,
    "fact_restatement_report": b.FACT_RESTATEMENT_SQL,
    "timezone_gap_causes": b.TIMEZONE_GAPS_SQL,
    "look_to_book_by_origin_date": b.LOOK_TO_BOOK_SQL,
    "revenue_by_airline_route_month": b.REVENUE_REPORT_SQL,
    "find_double_captures": p.DOUBLE_CAPTURES_SQL,
    "search_sessions": s.SEARCH_SESSIONS_SQL,
    "attribute_bookings_to_searches": s.ATTRIBUTED_BOOKINGS_SQL,
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, path)
    assert_same(df, duck(path), CASES[name])
