"""Reference SQL (DuckDB dialect) for the booking pipeline's queries.

Each constant states, over the raw tables registered as views under their
own names, what the matching job in :mod:`tripfold.plans.jobs` returns.  The
test suite runs both and compares them.  The statements are built from one
shared chain of common table expressions so that every query states the same
staging, latest-state, dedup and pricing rules.
"""

# Text instant: a trailing Z or offset is honoured, no offset means UTC.
INSTANT = ("(CASE WHEN regexp_matches({c}, '(Z|z|[+-]\\d{{2}}(:?\\d{{2}})?)$') THEN {c} "
           "ELSE {c} || 'Z' END)::TIMESTAMPTZ")

# First non-NULL value of a segment field by lowest seq (then smallest value).
FIRST_SEGMENT = ("list_min(list_transform(list_filter(segments, lambda s: s.seq IS NOT NULL "
                 "AND s.{f} IS NOT NULL), lambda s: {{'seq': s.seq, 'v': s.{f}}})).v")

GDS_STAGED_CTE = f"""
gds_staged AS (
    SELECT
        pnr,
        {INSTANT.format(c='record_created_utc')} AS record_created_utc,
        status,
        carrier,
        pax_count,
        fare.base AS fare_base,
        fare.tax AS fare_tax,
        fare.currency AS fare_currency,
        channel,
        coalesce(flight_no, {FIRST_SEGMENT.format(f='flight_no')}) AS flight_no,
        coalesce(origin, {FIRST_SEGMENT.format(f='origin')}) AS origin,
        coalesce(destination, {FIRST_SEGMENT.format(f='destination')}) AS destination,
        CAST(coalesce(departure_local, {FIRST_SEGMENT.format(f='departure_local')}) AS TIMESTAMP)
            AS departure_local_raw,
        CAST(greatest(coalesce(len(segments), 0), 1) AS BIGINT) AS leg_count
    FROM gds_bookings
)"""

LCC_STAGED_CTE = """
lcc_staged AS (
    SELECT
        booking_reference,
        to_timestamp(created_ts) AS created_ts,
        state,
        airline_code,
        flight,
        src,
        route,
        departure_utc AS departure_utc_raw,
        passengers,
        amount,
        currency
    FROM lcc_bookings
)"""

# Latest event per key: newest time, then greatest raw status, then greatest
# fare, then the remaining fields, all descending with NULLs last.
GDS_LATEST_CTE = """
gds_ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY pnr ORDER BY
            record_created_utc DESC NULLS LAST, status DESC NULLS LAST, fare_base DESC NULLS LAST,
            carrier DESC NULLS LAST, pax_count DESC NULLS LAST, fare_tax DESC NULLS LAST,
            fare_currency DESC NULLS LAST, channel DESC NULLS LAST, flight_no DESC NULLS LAST,
            origin DESC NULLS LAST, destination DESC NULLS LAST,
            departure_local_raw DESC NULLS LAST, leg_count DESC NULLS LAST) AS rn,
        min(record_created_utc) OVER (PARTITION BY pnr) AS booking_made_at
    FROM gds_staged
),
gds_latest_wide AS (
    SELECT
        g.pnr,
        g.booking_made_at,
        g.record_created_utc AS latest_event_at,
        sc.canonical_status,
        g.carrier,
        g.pax_count,
        g.fare_base,
        g.fare_tax,
        g.fare_currency,
        g.flight_no,
        g.origin,
        g.destination,
        g.departure_local_raw,
        g.leg_count,
        'gds_bookings' AS source_feed,
        g.status
    FROM gds_ranked g
    LEFT JOIN status_codes sc ON sc.feed = 'gds_bookings' AND sc.raw_status = g.status
    WHERE g.rn = 1
),
gds_latest AS (
    SELECT * EXCLUDE (status) FROM gds_latest_wide
)"""

LCC_LATEST_CTE = """
lcc_ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY booking_reference ORDER BY
            created_ts DESC NULLS LAST, state DESC NULLS LAST, amount DESC NULLS LAST,
            airline_code DESC NULLS LAST, flight DESC NULLS LAST, src DESC NULLS LAST,
            route DESC NULLS LAST, departure_utc_raw DESC NULLS LAST,
            passengers DESC NULLS LAST, currency DESC NULLS LAST) AS rn,
        min(created_ts) OVER (PARTITION BY booking_reference) AS booking_made_at
    FROM lcc_staged
),
lcc_latest_wide AS (
    SELECT
        l.booking_reference AS pnr,
        l.booking_made_at,
        l.created_ts AS latest_event_at,
        sc.canonical_status,
        l.airline_code AS carrier,
        l.passengers AS pax_count,
        l.amount AS fare_amount,
        coalesce(l.currency, 'PKR') AS fare_currency,
        l.currency IS NULL AS currency_was_defaulted,
        l.flight,
        split_part(l.route, '-', 1) AS origin,
        split_part(l.route, '-', 2) AS destination,
        to_timestamp(CASE WHEN l.departure_utc_raw > 100000000000
                          THEN l.departure_utc_raw // 1000 ELSE l.departure_utc_raw END)
            AS departure_utc_normalized,
        'lcc_bookings' AS source_feed,
        l.state,
        l.departure_utc_raw
    FROM lcc_ranked l
    LEFT JOIN status_codes sc ON sc.feed = 'lcc_bookings' AND sc.raw_status = l.state
    WHERE l.rn = 1
),
lcc_latest AS (
    SELECT * EXCLUDE (state, departure_utc_raw) FROM lcc_latest_wide
)"""

UNIFIED_CTE = """
unioned AS (
    SELECT pnr, booking_made_at, latest_event_at, canonical_status, carrier, pax_count,
        CAST(fare_base + fare_tax AS DECIMAL(19,2)) AS fare_amount, fare_currency,
        false AS currency_was_defaulted, flight_no, origin, destination, departure_local_raw,
        CAST(NULL AS TIMESTAMPTZ) AS departure_utc_normalized, leg_count, source_feed
    FROM gds_latest
    UNION ALL
    SELECT pnr, booking_made_at, latest_event_at, canonical_status, carrier, pax_count,
        CAST(fare_amount AS DECIMAL(19,2)), fare_currency, currency_was_defaulted,
        flight AS flight_no, origin, destination, CAST(NULL AS TIMESTAMP),
        departure_utc_normalized, CAST(1 AS BIGINT), source_feed
    FROM lcc_latest
),
unified AS (
    SELECT u.* EXCLUDE (copies, home_feed)
    FROM (
        SELECT un.*, count(*) OVER (PARTITION BY un.pnr) AS copies, a.feed AS home_feed
        FROM unioned un LEFT JOIN airlines a ON a.airline_code = un.carrier
    ) u
    WHERE u.copies = 1 OR u.home_feed IS NULL OR u.source_feed = u.home_feed
)"""

PRICED_CTE = """
localized AS (
    SELECT u.*, ap.timezone AS origin_timezone,
        CASE WHEN u.source_feed = 'gds_bookings' THEN CAST(u.departure_local_raw AS DATE)
             ELSE CAST(timezone(ap.timezone, u.departure_utc_normalized) AS DATE)
        END AS departure_date_local
    FROM unified u LEFT JOIN airports ap ON ap.iata_code = u.origin
),
priced AS (
    SELECT l.*, fx.pkr_per_unit,
        CAST(l.fare_amount * fx.pkr_per_unit AS DECIMAL(38,8)) AS fare_amount_pkr,
        fx.pkr_per_unit IS NULL AS fx_rate_missing
    FROM localized l
    LEFT JOIN fx_rates fx
        ON fx.currency = l.fare_currency
       AND fx.rate_date = CAST(timezone('UTC', l.booking_made_at) AS DATE)
)"""

FACT_CTE = """
fact AS (
    SELECT carrier AS airline_code, departure_date_local,
        CAST(count(*) AS BIGINT) AS net_confirmed_bookings,
        CAST(sum(pax_count) AS BIGINT) AS net_pax,
        CAST(sum(fare_amount_pkr) AS DECIMAL(38,8)) AS net_revenue_pkr
    FROM priced
    WHERE canonical_status = 'CONFIRMED'
    GROUP BY carrier, departure_date_local
)"""

BOOKING_CTES = ",".join([GDS_STAGED_CTE, LCC_STAGED_CTE, GDS_LATEST_CTE, LCC_LATEST_CTE,
                         UNIFIED_CTE, PRICED_CTE, FACT_CTE])


def _with(select: str) -> str:
    return f"WITH {BOOKING_CTES}\n{select}"


STAGED_GDS_BOOKINGS_SQL = _with("SELECT * FROM gds_staged")
STAGED_LCC_BOOKINGS_SQL = _with("SELECT * FROM lcc_staged")
GDS_LATEST_STATE_SQL = _with("SELECT * FROM gds_latest")
LCC_LATEST_STATE_SQL = _with("SELECT * FROM lcc_latest")
UNIFIED_BOOKINGS_SQL = _with("SELECT * FROM unified")
PRICED_BOOKINGS_SQL = _with("SELECT * FROM priced")
NET_BOOKINGS_FACT_SQL = _with("SELECT * FROM fact")
HEADLINE_TOTALS_SQL = _with("""
SELECT CAST(sum(net_confirmed_bookings) AS BIGINT) AS total_bookings,
       CAST(sum(net_pax) AS BIGINT) AS total_pax,
       CAST(sum(net_revenue_pkr) AS DECIMAL(38,8)) AS total_revenue_pkr
FROM fact""")
STATUS_BREAKDOWN_SQL = _with("""
SELECT canonical_status, CAST(count(*) AS BIGINT) AS bookings FROM unified GROUP BY 1""")
CROSS_FEED_OVERLAP_SQL = _with("""
SELECT g.pnr, g.canonical_status AS gds_status, l.canonical_status AS lcc_status,
       coalesce(g.carrier = l.carrier, false) AS same_carrier,
       coalesce(g.flight_no = l.flight_no, false) AS same_flight,
       coalesce(g.fare_amount = l.fare_amount AND g.fare_currency = l.fare_currency, false)
           AS same_fare
FROM (SELECT * FROM unioned WHERE source_feed = 'gds_bookings') g
JOIN (SELECT * FROM unioned WHERE source_feed = 'lcc_bookings') l ON g.pnr = l.pnr""")
LCC_REPAIR_AUDIT_SQL = _with("""
SELECT canonical_status, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE departure_utc_raw > 100000000000) AS BIGINT)
           AS millisecond_departures,
       CAST(count(*) FILTER (WHERE currency_was_defaulted) AS BIGINT) AS defaulted_currencies
FROM lcc_latest_wide GROUP BY 1""")
UNMAPPED_STATUS_REPORT_SQL = _with("""
SELECT source_feed, raw_status, CAST(count(*) AS BIGINT) AS bookings
FROM (
    SELECT source_feed, status AS raw_status, canonical_status FROM gds_latest_wide
    UNION ALL
    SELECT source_feed, state, canonical_status FROM lcc_latest_wide
) WHERE canonical_status IS NULL GROUP BY 1, 2""")
LATE_STATE_CHANGES_SQL = _with("""
SELECT pnr, source_feed, canonical_status, departure_date_local, latest_event_at
FROM priced
WHERE latest_event_at > CASE WHEN source_feed = 'gds_bookings'
                             THEN timezone(origin_timezone, departure_local_raw)
                             ELSE departure_utc_normalized END""")
CHECK_FACT_GRAIN_UNIQUE_SQL = _with("""
SELECT airline_code, departure_date_local, CAST(count(*) AS BIGINT) AS num_rows
FROM fact GROUP BY 1, 2 HAVING count(*) > 1""")
CHECK_FACT_NOT_NULL_SQL = _with("""
SELECT * FROM fact
WHERE airline_code IS NULL OR departure_date_local IS NULL OR net_confirmed_bookings IS NULL
   OR net_pax IS NULL OR net_revenue_pkr IS NULL""")
CHECK_FACT_AIRLINE_EXISTS_SQL = _with("""
SELECT f.* FROM fact f
WHERE f.airline_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM airlines a WHERE a.airline_code = f.airline_code)""")
_LEAK = """
WITH {ctes},
slices AS (
    SELECT DISTINCT carrier, departure_date_local FROM priced WHERE canonical_status = '{status}'
),
recount AS (
    SELECT carrier, departure_date_local, count(*) AS expected FROM priced
    WHERE canonical_status = 'CONFIRMED' GROUP BY 1, 2
)
SELECT f.airline_code, f.departure_date_local, f.net_confirmed_bookings,
       CAST(coalesce(r.expected, 0) AS BIGINT) AS expected_net_confirmed_bookings
FROM fact f
JOIN slices s ON s.carrier = f.airline_code AND s.departure_date_local = f.departure_date_local
LEFT JOIN recount r ON r.carrier = f.airline_code
                   AND r.departure_date_local = f.departure_date_local
WHERE f.net_confirmed_bookings <> coalesce(r.expected, 0)"""
CHECK_NO_CANCELLED_LEAK_SQL = _LEAK.format(ctes=BOOKING_CTES, status="CANCELLED")
CHECK_NO_PENDING_LEAK_SQL = _LEAK.format(ctes=BOOKING_CTES, status="PENDING")
CHECK_NO_CROSS_FEED_DUPLICATES_SQL = _with("""
SELECT pnr, CAST(count(DISTINCT source_feed) AS BIGINT) AS feed_count
FROM unified GROUP BY pnr HAVING count(DISTINCT source_feed) > 1""")
CHECK_FX_COMPLETE_SQL = _with("""
SELECT pnr, source_feed, fare_currency,
       CAST(timezone('UTC', booking_made_at) AS DATE) AS booking_date
FROM priced WHERE canonical_status = 'CONFIRMED' AND fx_rate_missing""")
CHECK_CURRENCY_DEFAULTED_SQL = _with("""
SELECT pnr, carrier, fare_amount, fare_amount_pkr
FROM priced WHERE canonical_status = 'CONFIRMED' AND currency_was_defaulted""")
CHECK_TIMEZONE_COVERAGE_SQL = _with("""
SELECT pnr, source_feed, origin, canonical_status FROM priced WHERE origin_timezone IS NULL""")
CURRENT_BOOKINGS_SQL = _with("""
SELECT pnr, source_feed, booking_made_at, latest_event_at, canonical_status, carrier, pax_count,
       fare_amount, fare_currency
FROM unioned""")
STAGED_FX_RATES_SQL = """
SELECT CAST(rate_date AS DATE) AS rate_date, currency,
       CAST(pkr_per_unit AS DECIMAL(18,6)) AS pkr_per_unit
FROM fx_rates"""
STAGED_AIRPORTS_SQL = """
SELECT iata_code, airport_name, city, country_code, timezone FROM airports"""
STAGED_AIRLINES_SQL = "SELECT airline_code, airline_name, feed FROM airlines"
STAGED_STATUS_CODES_SQL = "SELECT feed, raw_status, canonical_status, notes FROM status_codes"
CONFIRMED_BOOKINGS_SQL = _with("SELECT * FROM priced WHERE canonical_status = 'CONFIRMED'")
UNIONED_BOOKINGS_SQL = _with("SELECT * FROM unioned")
ORDERED_FACT_SQL = _with(
    "SELECT * FROM fact ORDER BY airline_code ASC NULLS LAST, departure_date_local ASC NULLS LAST")
FX_RATE_POSITIVE_SQL = """
SELECT 'fx_rates' AS table_name, rate_date, currency, pkr_per_unit FROM fx_rates WHERE pkr_per_unit <= 0
UNION ALL
SELECT 'fx_rate_updates', rate_date, currency, pkr_per_unit FROM fx_rate_updates WHERE pkr_per_unit <= 0"""
CORRECTED_RATES_FACT_SQL = f"""
WITH newest AS (
    SELECT rate_date, currency, pkr_per_unit FROM fx_rate_updates WHERE pkr_per_unit > 0
    QUALIFY row_number() OVER (PARTITION BY currency, rate_date
                               ORDER BY received_at DESC, pkr_per_unit DESC) = 1
),
corrected_rates AS (
    SELECT * FROM fx_rates r WHERE NOT EXISTS (
        SELECT 1 FROM newest n WHERE n.currency = r.currency AND n.rate_date = r.rate_date)
    UNION ALL
    SELECT * FROM newest
),
{BOOKING_CTES.replace("JOIN fx_rates fx", "JOIN corrected_rates fx")}
SELECT * FROM fact"""
STATUS_HISTORY_SQL = _with("""
, departures AS (
    SELECT DISTINCT pnr, source_feed, timezone(ap.timezone, departure_local_raw) AS departure
    FROM gds_latest LEFT JOIN airports ap ON ap.iata_code = origin
    UNION ALL
    SELECT DISTINCT pnr, source_feed, departure_utc_normalized FROM lcc_latest
),
events AS (
    SELECT pnr, 'gds_bookings' AS source_feed, record_created_utc AS event_at, status AS raw FROM gds_staged
    UNION ALL
    SELECT booking_reference, 'lcc_bookings', created_ts, state FROM lcc_staged
),
ordered AS (
    SELECT e.*, sc.canonical_status,
        row_number() OVER w AS n, lag(sc.canonical_status) OVER w AS before
    FROM events e LEFT JOIN status_codes sc ON sc.feed = e.source_feed AND sc.raw_status = e.raw
    WINDOW w AS (PARTITION BY pnr, source_feed
                 ORDER BY event_at NULLS FIRST, raw NULLS FIRST, sc.canonical_status NULLS FIRST)
),
steps AS (
    SELECT pnr, source_feed, row_number() OVER (PARTITION BY pnr, source_feed ORDER BY n) AS step,
        canonical_status, event_at AS changed_at
    FROM ordered WHERE n = 1 OR canonical_status IS DISTINCT FROM before
)
SELECT s.*, s.changed_at > d.departure AS after_departure
FROM steps s LEFT JOIN departures d ON d.pnr = s.pnr AND d.source_feed = s.source_feed""")
TIMEZONE_GAPS_SQL = _with("""
, origins AS (
    SELECT origin, 1 AS booking, NULL AS search_id FROM unified
    UNION ALL SELECT origin, 0, search_id FROM search_logs
)
SELECT origin,
    CASE WHEN origin IN (SELECT iata_code FROM airports) THEN 'zone_missing'
         WHEN origin IN (SELECT location_code FROM location_codes) THEN 'lookup_missing'
         ELSE 'bad_text' END AS cause,
    CAST(sum(booking) AS BIGINT) AS bookings, count(DISTINCT search_id) AS searches
FROM origins o
WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.iata_code = o.origin AND a.timezone IS NOT NULL)
GROUP BY origin""")
LOOK_TO_BOOK_SQL = _with("""
, looked AS (
    SELECT origin, departure_date, count(DISTINCT search_id) AS searches,
        count(DISTINCT visitor_id) AS visitors
    FROM search_logs GROUP BY 1, 2
),
booked AS (
    SELECT origin, departure_date_local AS departure_date, count(*) AS bookings
    FROM localized WHERE canonical_status = 'CONFIRMED' GROUP BY 1, 2
)
SELECT coalesce(l.origin, b.origin) AS origin, coalesce(l.departure_date, b.departure_date) AS departure_date,
    coalesce(searches, 0) AS searches, coalesce(visitors, 0) AS visitors,
    coalesce(bookings, 0) AS confirmed_bookings, coalesce(bookings, 0) / searches AS bookings_per_search
FROM looked l FULL JOIN booked b
    ON l.origin IS NOT DISTINCT FROM b.origin AND l.departure_date IS NOT DISTINCT FROM b.departure_date""")


def _ctes_as_of(cutoff: str) -> str:
    """The booking chain over the events before ``cutoff`` or without a time."""
    return (BOOKING_CTES
            .replace("FROM gds_bookings\n", f"FROM gds_bookings WHERE record_created_utc IS NULL "
                     f"OR {INSTANT.format(c='record_created_utc')} < TIMESTAMPTZ '{cutoff}'\n")
            .replace("FROM lcc_bookings\n", f"FROM lcc_bookings WHERE created_ts IS NULL "
                     f"OR to_timestamp(created_ts) < TIMESTAMPTZ '{cutoff}'\n"))

FACT_RESTATEMENT_SQL = f"""
WITH reported AS (WITH {_ctes_as_of('2026-10-01T00:00:00Z')} SELECT * FROM fact),
present AS (WITH {BOOKING_CTES} SELECT * FROM fact)
SELECT coalesce(r.airline_code, c.airline_code) AS airline_code,
    coalesce(r.departure_date_local, c.departure_date_local) AS departure_date_local,
    coalesce(r.net_confirmed_bookings, 0) AS reported_bookings,
    coalesce(c.net_confirmed_bookings, 0) AS current_bookings,
    r.net_pax AS reported_pax, c.net_pax AS current_pax,
    r.net_revenue_pkr AS reported_revenue_pkr, c.net_revenue_pkr AS current_revenue_pkr
FROM reported r FULL JOIN present c
    ON r.airline_code IS NOT DISTINCT FROM c.airline_code AND r.departure_date_local = c.departure_date_local
WHERE coalesce(r.departure_date_local, c.departure_date_local) < DATE '2026-10-01'
  AND (r.net_confirmed_bookings IS DISTINCT FROM c.net_confirmed_bookings
       OR r.net_pax IS DISTINCT FROM c.net_pax OR r.net_revenue_pkr IS DISTINCT FROM c.net_revenue_pkr)"""


REVENUE_REPORT_SQL = _with("""
SELECT CASE grouping(carrier, origin, destination, month)
        WHEN 15 THEN 'total' WHEN 7 THEN 'airline' WHEN 14 THEN 'month' WHEN 6 THEN 'airline_month'
        WHEN 1 THEN 'airline_route' ELSE 'airline_route_month' END AS level,
    carrier AS airline_code, origin, destination, month, count(*) AS net_confirmed_bookings,
    CAST(sum(pax_count) AS BIGINT) AS net_pax, CAST(sum(fare_amount_pkr) AS DECIMAL(38,8)) AS net_revenue_pkr
FROM (SELECT *, CAST(date_trunc('month', departure_date_local) AS DATE) AS month FROM priced
      WHERE canonical_status = 'CONFIRMED')
GROUP BY GROUPING SETS ((), (carrier), (month), (carrier, month), (carrier, origin, destination),
                        (carrier, origin, destination, month))""")
