"""Reference SQL (DuckDB dialect) for the data checks, profiles and
ingestion bookkeeping queries."""

from tripfold.plans import bookings_sql as b
from tripfold.plans import payments_sql as p
from tripfold.plans.bookings_sql import INSTANT

STAGING_NOT_NULL_SQL = """
SELECT 'payments' AS table_name, 'payment_id' AS column_name,
       CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS null_rows FROM payments
UNION ALL SELECT 'payments', 'booking_ref',
       CAST(count(*) FILTER (WHERE booking_ref IS NULL) AS BIGINT) FROM payments
UNION ALL SELECT 'gds_bookings', 'pnr',
       CAST(count(*) FILTER (WHERE pnr IS NULL) AS BIGINT) FROM gds_bookings
UNION ALL SELECT 'lcc_bookings', 'booking_reference',
       CAST(count(*) FILTER (WHERE booking_reference IS NULL) AS BIGINT) FROM lcc_bookings
UNION ALL SELECT 'airports', 'iata_code',
       CAST(count(*) FILTER (WHERE iata_code IS NULL) AS BIGINT) FROM airports
UNION ALL SELECT 'airlines', 'airline_code',
       CAST(count(*) FILTER (WHERE airline_code IS NULL) AS BIGINT) FROM airlines"""

PAYMENT_ID_UNIQUE_SQL = """
SELECT payment_id, CAST(count(*) AS BIGINT) AS n_rows FROM payments
WHERE payment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

LOOKUP_CODES_UNIQUE_SQL = """
SELECT 'airports' AS table_name, iata_code AS code, CAST(count(*) AS BIGINT) AS n_rows
FROM airports WHERE iata_code IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'airlines', airline_code, CAST(count(*) AS BIGINT)
FROM airlines WHERE airline_code IS NOT NULL GROUP BY 2 HAVING count(*) > 1"""

FX_KEY_UNIQUE_SQL = """
SELECT currency, rate_date, CAST(count(*) AS BIGINT) AS num_rows
FROM fx_rates GROUP BY 1, 2 HAVING count(*) > 1"""

STATUS_CODE_KEY_UNIQUE_SQL = """
SELECT feed, raw_status, CAST(count(*) AS BIGINT) AS num_rows
FROM status_codes GROUP BY 1, 2 HAVING count(*) > 1"""

FX_CALENDAR_GAPS_SQL = """
WITH spans AS (
    SELECT currency, min(rate_date) AS lo, max(rate_date) AS hi FROM fx_rates GROUP BY 1
),
days AS (
    SELECT currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date
    FROM spans
)
SELECT d.currency, d.missing_date FROM days d
WHERE NOT EXISTS (SELECT 1 FROM fx_rates f
                  WHERE f.currency = d.currency AND f.rate_date = d.missing_date)"""

GDS_FEED_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS events,
    CAST(count(DISTINCT pnr) AS BIGINT) AS bookings,
    CAST(count(*) FILTER (WHERE flight_no IS NOT NULL OR origin IS NOT NULL
                          OR destination IS NOT NULL OR departure_local IS NOT NULL) AS BIGINT)
        AS flat_events,
    CAST(count(*) FILTER (WHERE coalesce(len(segments), 0) > 0) AS BIGINT) AS segmented_events,
    CAST(count(*) FILTER (WHERE (flight_no IS NOT NULL OR origin IS NOT NULL
                                 OR destination IS NOT NULL OR departure_local IS NOT NULL)
                            AND coalesce(len(segments), 0) > 0) AS BIGINT) AS both_shapes,
    min({INSTANT.format(c='record_created_utc')}) AS first_event_at,
    max({INSTANT.format(c='record_created_utc')}) AS last_event_at
FROM gds_bookings"""

LCC_FEED_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS events,
    CAST(count(DISTINCT booking_reference) AS BIGINT) AS bookings,
    CAST(count(*) FILTER (WHERE currency IS NULL) AS BIGINT) AS missing_currency,
    CAST(count(*) FILTER (WHERE departure_utc > 100000000000) AS BIGINT) AS millisecond_departures,
    to_timestamp(min(created_ts)) AS first_event_at,
    to_timestamp(max(created_ts)) AS last_event_at
FROM lcc_bookings"""

PAYMENTS_PROFILE_SQL = f"""
SELECT status, CAST(count(*) AS BIGINT) AS events,
    CAST(count(DISTINCT booking_ref) AS BIGINT) AS booking_refs,
    CAST(count(DISTINCT payment_id) AS BIGINT) AS payment_ids,
    CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
    min({INSTANT.format(c='event_ts_utc')}) AS first_event_at,
    max({INSTANT.format(c='event_ts_utc')}) AS last_event_at
FROM payments GROUP BY status"""

WATERMARK_SUMMARY_SQL = """
SELECT l.source,
    CAST(count(*) FILTER (WHERE m.high_water_mark IS NULL OR l.received_at > m.high_water_mark)
         AS BIGINT) AS selected_records,
    coalesce(max(l.received_at) FILTER (WHERE m.high_water_mark IS NULL
                                        OR l.received_at > m.high_water_mark),
             max(m.high_water_mark)) AS next_mark
FROM feed_lines l LEFT JOIN ingest_marks m ON m.source = l.source
GROUP BY l.source"""

NEW_RECORDS_SUMMARY_SQL = """
WITH per_source AS (
    SELECT source, CAST(coalesce(sum(new_records) FILTER (WHERE status = 'SUCCEEDED'), 0)
                        AS BIGINT) AS new_records
    FROM ingest_runs GROUP BY source
),
total AS (SELECT CAST(coalesce(sum(new_records), 0) AS BIGINT) AS n FROM per_source)
SELECT source, new_records, (SELECT n FROM total) > 0 AS run_build FROM per_source
UNION ALL
SELECT 'TOTAL', n, n > 0 FROM total"""

FRESHNESS_SQL = """
WITH params AS (SELECT TIMESTAMPTZ '2027-01-28 00:00:00+00' AS as_of),
ok AS (
    SELECT r.source,
        count(*) FILTER (WHERE r.finished_at > p.as_of - INTERVAL 24 HOURS) AS n,
        max(r.finished_at) AS last_success
    FROM ingest_runs r, params p
    WHERE r.status = 'SUCCEEDED' AND r.finished_at <= p.as_of
    GROUP BY r.source
)
SELECT e.source, CAST(coalesce(ok.n, 0) AS BIGINT) AS successes, ok.last_success,
       coalesce(ok.n, 0) = 0 AS stale
FROM (SELECT DISTINCT source FROM ingest_marks) e LEFT JOIN ok ON ok.source = e.source"""


RECORDS_BY_HOUR_SQL = """
SELECT source, to_timestamp(CAST(floor(epoch(received_at) / 3600) * 3600 AS BIGINT)) AS hour_start,
       CAST(count(*) AS BIGINT) AS lines
FROM feed_lines GROUP BY 1, 2"""

LANDED_LINES_SQL = """
SELECT line_id, source, batch_file, received_at, line,
       CAST(timezone('UTC', received_at) AS DATE) AS created_date
FROM feed_lines"""


def _count(name: str, severity: str, sql: str) -> str:
    return (f"SELECT '{name}' AS check_name, '{severity}' AS severity, "
            f"CAST(count(*) AS BIGINT) AS violations FROM ({sql}) q")


QUALITY_CHECK_RESULTS_SQL = "SELECT *, CASE WHEN violations = 0 THEN 'pass' ELSE severity END " \
    "AS outcome FROM (\n" + "\nUNION ALL\n".join([
        _count("check_staging_not_null", "error",
               f"SELECT * FROM ({STAGING_NOT_NULL_SQL}) s WHERE null_rows > 0"),
        _count("check_payment_id_unique", "error", PAYMENT_ID_UNIQUE_SQL),
        _count("check_lookup_codes_unique", "error", LOOKUP_CODES_UNIQUE_SQL),
        _count("check_fact_grain_unique", "error", b.CHECK_FACT_GRAIN_UNIQUE_SQL),
        _count("check_fact_not_null", "error", b.CHECK_FACT_NOT_NULL_SQL),
        _count("check_fact_airline_exists", "error", b.CHECK_FACT_AIRLINE_EXISTS_SQL),
        _count("check_no_cancelled_leak", "error", b.CHECK_NO_CANCELLED_LEAK_SQL),
        _count("check_no_pending_leak", "error", b.CHECK_NO_PENDING_LEAK_SQL),
        _count("check_no_cross_feed_duplicates", "error", b.CHECK_NO_CROSS_FEED_DUPLICATES_SQL),
        _count("check_fx_complete", "error", b.CHECK_FX_COMPLETE_SQL),
        _count("check_currency_defaulted", "warn", b.CHECK_CURRENCY_DEFAULTED_SQL),
        _count("check_settlement_tolerance", "warn", p.SETTLEMENT_TOLERANCE_SQL),
    ]) + "\n) c"
