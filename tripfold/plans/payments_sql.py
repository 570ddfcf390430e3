"""Reference SQL (DuckDB dialect) for the payment queries; see
:mod:`tripfold.plans.bookings_sql` for the shared booking chain."""

from tripfold.plans.bookings_sql import BOOKING_CTES, INSTANT

STAGED_PAYMENTS_CTE = f"""
staged_payments AS (
    SELECT payment_id, booking_ref, {INSTANT.format(c='event_ts_utc')} AS event_at_utc,
           amount, currency, method, status AS payment_status
    FROM payments
)"""

ROLLUP_CTE = """
rollup AS (
    SELECT booking_ref, max(currency) AS payment_currency,
        CAST(coalesce(sum(CASE WHEN status = 'CAPTURED' THEN amount ELSE 0 END), 0)
             AS DECIMAL(28,2)) AS captured_amount_native,
        CAST(coalesce(sum(CASE WHEN status = 'REFUNDED' THEN amount ELSE 0 END), 0)
             AS DECIMAL(28,2)) AS refunded_amount_native
    FROM payments GROUP BY booking_ref
)"""

RECONCILIATION_CTE = """
recon AS (
    SELECT p.pnr AS booking_ref, p.source_feed, p.canonical_status, p.currency_was_defaulted,
        p.fare_amount_pkr,
        CAST(CAST(coalesce(r.captured_amount_native, 0) - coalesce(r.refunded_amount_native, 0)
                  AS DECIMAL(19,2)) * fx.pkr_per_unit AS DECIMAL(38,8)) AS net_settled_pkr,
        CAST(CAST(CAST(coalesce(r.captured_amount_native, 0)
                       - coalesce(r.refunded_amount_native, 0) AS DECIMAL(19,2))
                  * fx.pkr_per_unit AS DECIMAL(38,8)) - p.fare_amount_pkr AS DECIMAL(38,8))
            AS difference_pkr,
        coalesce(r.captured_amount_native, 0) > 0 AS has_any_captured
    FROM priced p
    LEFT JOIN rollup r ON r.booking_ref = p.pnr
    LEFT JOIN fx_rates fx
        ON fx.currency = coalesce(r.payment_currency, p.fare_currency)
       AND fx.rate_date = CAST(timezone('UTC', p.booking_made_at) AS DATE)
    WHERE p.canonical_status = 'CONFIRMED' AND p.fare_amount_pkr IS NOT NULL
)"""

PAYMENT_CTES = ",".join([BOOKING_CTES, STAGED_PAYMENTS_CTE, ROLLUP_CTE, RECONCILIATION_CTE])


def _with(select: str) -> str:
    return f"WITH {PAYMENT_CTES}\n{select}"


STAGED_PAYMENTS_SQL = f"WITH {STAGED_PAYMENTS_CTE}\nSELECT * FROM staged_payments"
PAYMENT_ROLLUP_SQL = f"WITH {ROLLUP_CTE}\nSELECT * FROM rollup"
PAYMENT_RECONCILIATION_SQL = _with("SELECT * FROM recon")
ORPHANED_PAYMENTS_SQL = _with("""
SELECT s.* FROM staged_payments s
WHERE s.booking_ref IS NULL
   OR NOT EXISTS (SELECT 1 FROM unified u WHERE u.pnr = s.booking_ref)""")
CONFIRMED_NOT_CAPTURED_SQL = _with("""
SELECT booking_ref, source_feed, fare_amount_pkr FROM recon WHERE NOT has_any_captured""")
SETTLEMENT_TOLERANCE_SQL = _with("""
SELECT * FROM recon
WHERE has_any_captured AND NOT currency_was_defaulted AND canonical_status = 'CONFIRMED'
  AND abs(difference_pkr) > 1""")
VARIANCE_CAUSES_SQL = _with("""
SELECT CASE WHEN currency_was_defaulted THEN 'defaulted_currency'
            WHEN net_settled_pkr = 2 * fare_amount_pkr THEN 'double_capture'
            ELSE 'other' END AS cause,
       CAST(count(*) AS BIGINT) AS rows
FROM recon WHERE has_any_captured AND abs(difference_pkr) > 1 GROUP BY 1""")
CASH_RECONCILIATION_SQL = _with("""
, cash AS (
    SELECT s.booking_ref,
        CAST(sum(CAST(CAST(CASE WHEN s.payment_status = 'CAPTURED' THEN s.amount
                                ELSE -s.amount END AS DECIMAL(19,2)) * fx.pkr_per_unit
                      AS DECIMAL(38,8))) AS DECIMAL(38,8)) AS cash,
        count(*) FILTER (WHERE fx.pkr_per_unit IS NULL) AS missing
    FROM staged_payments s
    LEFT JOIN fx_rates fx
        ON fx.currency = s.currency
       AND fx.rate_date = CAST(timezone('UTC', s.event_at_utc) AS DATE)
    WHERE s.payment_status IN ('CAPTURED', 'REFUNDED')
    GROUP BY s.booking_ref
)
SELECT r.booking_ref, r.source_feed, r.fare_amount_pkr,
    CAST(CASE WHEN c.booking_ref IS NULL THEN 0
              WHEN c.missing > 0 THEN NULL ELSE coalesce(c.cash, 0) END AS DECIMAL(38,8))
        AS cash_settled_pkr,
    CAST(CAST(CASE WHEN c.booking_ref IS NULL THEN 0
                   WHEN c.missing > 0 THEN NULL ELSE coalesce(c.cash, 0) END AS DECIMAL(38,8))
         - r.fare_amount_pkr AS DECIMAL(38,8)) AS cash_difference_pkr
FROM recon r LEFT JOIN cash c ON c.booking_ref = r.booking_ref""")
MIXED_PAYMENT_CURRENCIES_SQL = """
SELECT booking_ref, CAST(count(DISTINCT currency) AS BIGINT) AS currencies,
       max(currency) AS chosen_currency
FROM payments WHERE booking_ref IS NOT NULL
GROUP BY booking_ref HAVING count(DISTINCT currency) > 1"""
REFUNDS_OWED_SQL = _with("""
, cancelled AS (
    SELECT pnr FROM unified GROUP BY pnr
    HAVING count(*) FILTER (WHERE canonical_status IS DISTINCT FROM 'CANCELLED') = 0
),
owed AS (
    SELECT booking_ref, currency,
        CAST(coalesce(sum(amount) FILTER (WHERE status = 'CAPTURED'), 0) AS DECIMAL(28,2)) AS captured_amount,
        CAST(coalesce(sum(amount) FILTER (WHERE status = 'REFUNDED'), 0) AS DECIMAL(28,2)) AS refunded_amount
    FROM (SELECT DISTINCT * FROM payments) GROUP BY booking_ref, currency
)
SELECT *, CAST(captured_amount - refunded_amount AS DECIMAL(28,2)) AS owed_amount
FROM owed WHERE captured_amount > refunded_amount AND booking_ref IN (SELECT pnr FROM cancelled)""")
RESTATED_CURRENCIES_SQL = _with("""
, restated AS (
    SELECT p.*, (SELECT CASE WHEN count(DISTINCT currency) = 1 THEN min(currency) END FROM payments y
                 WHERE y.booking_ref = p.pnr AND y.status = 'CAPTURED' AND y.amount = p.fare_amount)
        AS paid_currency
    FROM priced p WHERE canonical_status = 'CONFIRMED' AND currency_was_defaulted
)
SELECT r.pnr, r.carrier, r.fare_amount, r.paid_currency, r.fare_amount_pkr,
    CAST(r.fare_amount * fx.pkr_per_unit AS DECIMAL(38,8)) AS restated_fare_pkr
FROM restated r LEFT JOIN fx_rates fx
    ON fx.currency = r.paid_currency AND fx.rate_date = CAST(timezone('UTC', r.booking_made_at) AS DATE)""")

DOUBLE_CAPTURES_SQL = f"""
WITH captures AS (
    SELECT DISTINCT payment_id, booking_ref, amount, currency, {INSTANT.format(c='event_ts_utc')} AS captured_at
    FROM payments
    WHERE status = 'CAPTURED' AND booking_ref IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL
      AND event_ts_utc IS NOT NULL
),
ordered AS (
    SELECT *, lag(payment_id) OVER w AS previous_payment_id,
        date_diff('second', lag(captured_at) OVER w, captured_at) AS seconds_after
    FROM captures WINDOW w AS (PARTITION BY booking_ref, amount, currency ORDER BY captured_at, payment_id)
)
SELECT * FROM ordered WHERE seconds_after <= 86400"""
