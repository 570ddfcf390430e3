"""Reference SQL (DuckDB dialect) for the queries over flight searches."""

from tripfold.plans.bookings_sql import BOOKING_CTES, INSTANT

SEARCHED_AT = INSTANT.format(c="searched_at_utc")

SEARCH_SESSIONS_SQL = f"""
WITH searches AS (
    SELECT DISTINCT visitor_id, {SEARCHED_AT} AS searched_at, search_id, origin, destination, offers
    FROM search_logs WHERE visitor_id IS NOT NULL AND searched_at_utc IS NOT NULL
),
steps AS (
    SELECT *, coalesce(searched_at - lag(searched_at) OVER w >= INTERVAL 30 MINUTE, TRUE) AS starts
    FROM searches WINDOW w AS (PARTITION BY visitor_id ORDER BY searched_at, search_id)
),
numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY visitor_id ORDER BY searched_at, search_id) AS session
    FROM steps
)
SELECT visitor_id, min(searched_at) AS session_start, max(searched_at) AS session_end,
    count(DISTINCT search_id) AS searches, count(DISTINCT ROW(origin, destination)) AS routes,
    count(DISTINCT search_id) FILTER (offers = 0) AS searches_without_offers
FROM numbered GROUP BY visitor_id, session"""

ATTRIBUTED_BOOKINGS_SQL = f"""
WITH {BOOKING_CTES},
searches AS (
    SELECT origin, destination, departure_date, {SEARCHED_AT} AS searched_at, max(search_id) AS search_id,
        max_by(ROW(visitor_id), search_id) AS visitor
    FROM search_logs GROUP BY ALL
)
SELECT b.pnr, b.source_feed, b.canonical_status, b.booking_made_at, s.search_id, s.searched_at,
    s.visitor[1] AS visitor_id
FROM localized b ASOF LEFT JOIN searches s
    ON s.origin = b.origin AND s.destination = b.destination AND s.departure_date = b.departure_date_local
   AND s.searched_at <= b.booking_made_at"""

ACTIVE_VISITORS_SQL = f"""
WITH active AS (
    SELECT DISTINCT CAST(timezone('UTC', {SEARCHED_AT}) AS DATE) AS day, visitor_id
    FROM search_logs WHERE visitor_id IS NOT NULL AND searched_at_utc IS NOT NULL
)
SELECT d.day, count(DISTINCT a.visitor_id) FILTER (a.day = d.day) AS visitors,
    count(DISTINCT a.visitor_id) AS visitors_30_days
FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day"""
