"""Payment jobs: staging, per-booking rollup, reconciliation and orphans.

The rollup aggregates before any join (partial aggregation absorbs replayed
or hot references), so the reconciliation joins one rollup row per booking
reference.  FX lookups are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripfold.functions import parse_instant, utc_date
from tripfold.operators.enrich import convert_currency, money_difference
from tripfold.plans.bookings import CANCELLED, CONFIRMED

CAPTURED = "CAPTURED"
REFUNDED = "REFUNDED"
DEFAULT_TOLERANCE_PKR = 1

STAGED_PAYMENT_COLUMNS = [
    "payment_id", "booking_ref", "event_at_utc", "amount", "currency", "method",
    "payment_status",
]
RECONCILIATION_COLUMNS = [
    "booking_ref", "source_feed", "canonical_status", "currency_was_defaulted",
    "fare_amount_pkr", "net_settled_pkr", "difference_pkr", "has_any_captured",
]


def stage_payments(raw: DataFrame) -> DataFrame:
    """Type gateway events: event time as an instant (no offset means UTC),
    status renamed to ``payment_status``; text untouched."""
    return raw.select(
        "payment_id", "booking_ref",
        parse_instant("event_ts_utc").alias("event_at_utc"),
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        "currency", "method",
        F.col("status").alias("payment_status"),
    )


def _sum_where(status: str, status_col: str) -> F.Column:
    amount = F.when(F.col(status_col) == F.lit(status), F.col("amount")).otherwise(F.lit(0))
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")


def payment_rollup(payments: DataFrame, status_col: str = "status") -> DataFrame:
    """Per booking reference (NULL its own row): the greatest currency over all
    rows, failed ones included, and captured and refunded totals in native
    units.  Replayed rows count each time: double captures are the finding."""
    return payments.groupBy("booking_ref").agg(
        F.max("currency").alias("payment_currency"),
        _sum_where(CAPTURED, status_col).alias("captured_amount_native"),
        _sum_where(REFUNDED, status_col).alias("refunded_amount_native"),
    )


def reconcile_payments(priced: DataFrame, rollup: DataFrame, fx_rates: DataFrame,
                       checked: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Billed versus settled PKR for confirmed, priced bookings.

    Settled = captured - refunded in the payment currency (else the fare
    currency), converted at the booking-date rate.  No payments: settled 0.
    No rate: settled and difference NULL.  Never rounded.  Columns of ``priced``
    named in ``keep`` are added at the end.
    """
    confirmed = priced.where((F.col("canonical_status") == F.lit(CONFIRMED))
                             & F.col("fare_amount_pkr").isNotNull())
    roll = rollup.withColumnRenamed("booking_ref", "_ref")
    joined = confirmed.join(roll, confirmed["pnr"] == roll["_ref"], "left")
    captured = F.coalesce(F.col("captured_amount_native"), F.lit(0).cast("decimal(28,2)"))
    refunded = F.coalesce(F.col("refunded_amount_native"), F.lit(0).cast("decimal(28,2)"))
    settle = (joined
              .withColumn("_captured", captured)
              .withColumn("_net_native", (captured - refunded).cast("decimal(19,2)"))
              .withColumn("_settle_ccy", F.coalesce(F.col("payment_currency"),
                                                    F.col("fare_currency"))))
    settle = convert_currency(settle, fx_rates, amount="_net_native", currency="_settle_ccy",
                              at="booking_made_at", rate_col="_settle_rate",
                              out_col="net_settled_pkr", missing_col=None, checked=checked)
    return settle.select(
        F.col("pnr").alias("booking_ref"), "source_feed", "canonical_status",
        "currency_was_defaulted", "fare_amount_pkr", "net_settled_pkr",
        money_difference(F.col("net_settled_pkr"), F.col("fare_amount_pkr")).alias("difference_pkr"),
        (F.col("_captured") > 0).alias("has_any_captured"), *keep,
    )


def orphan_payments(staged: DataFrame, bookings: DataFrame) -> DataFrame:
    """Payment rows whose reference matches no booking (exact text); a NULL
    reference is an orphan.

    NULL references bypass the join entirely, so they never pile into one
    shuffle partition; the rest is a left-anti join, which adaptive execution
    splits if one reference is hot.
    """
    refs = bookings.select(F.col("pnr").alias("_pnr"))
    with_ref = staged.where(F.col("booking_ref").isNotNull())
    unmatched = with_ref.join(refs, with_ref["booking_ref"] == refs["_pnr"], "left_anti")
    return staged.where(F.col("booking_ref").isNull()).unionByName(unmatched)


def unknown_references(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """The distinct booking references of payments that match no booking, in ``booking_ref``."""
    refs = payments.where(F.col("booking_ref").isNotNull()).select("booking_ref").distinct()
    return refs.join(bookings.select(F.col("pnr").alias("booking_ref")), "booking_ref", "left_anti")


def payments_without_booking(staged: DataFrame, unknown: DataFrame) -> DataFrame:
    """:func:`orphan_payments` by the stored :func:`unknown_references`.

    These are few, so that as a rule they are sent to the payments, which then
    need no shuffle.
    """
    refs = unknown.select(F.col("booking_ref").alias("_ref"))
    unmatched = staged.join(refs, staged["booking_ref"] == refs["_ref"], "left_semi")
    return staged.where(F.col("booking_ref").isNull()).unionByName(unmatched)


def cash_reconciliation(recon: DataFrame, staged: DataFrame, fx_rates: DataFrame,
                        checked: bool = False) -> DataFrame:
    """Cash view: each captured (+) or refunded (-) payment converted at the
    rate of its own payment date, summed per booking; NULL when any of those
    payments lacks a rate, 0 when there are none."""
    moves = staged.where(F.col("payment_status").isin(CAPTURED, REFUNDED))
    signed = F.when(F.col("payment_status") == F.lit(CAPTURED), F.col("amount")).otherwise(
        -F.col("amount"))
    moves = moves.withColumn("_signed", signed.cast("decimal(19,2)"))
    converted = convert_currency(moves, fx_rates, amount="_signed", currency="currency",
                                 at="event_at_utc", rate_col="_rate", out_col="_pkr",
                                 missing_col="_no_rate", checked=checked)
    per_ref = converted.groupBy("booking_ref").agg(
        F.sum("_pkr").cast("decimal(38,8)").alias("_cash"),
        F.count_if(F.col("_no_rate")).alias("_missing"))
    per_ref = per_ref.withColumnRenamed("booking_ref", "_ref")
    joined = recon.join(per_ref, recon["booking_ref"] == per_ref["_ref"], "left")
    cash = (F.when(F.col("_ref").isNull(), F.lit(0).cast("decimal(38,8)"))
            .when(F.col("_missing") > 0, F.lit(None).cast("decimal(38,8)"))
            .otherwise(F.coalesce(F.col("_cash"), F.lit(0).cast("decimal(38,8)"))))
    out = joined.withColumn("cash_settled_pkr", cash.cast("decimal(38,8)"))
    return out.select(
        "booking_ref", "source_feed", "fare_amount_pkr", "cash_settled_pkr",
        money_difference(F.col("cash_settled_pkr"), F.col("fare_amount_pkr"))
        .alias("cash_difference_pkr"),
    )


def classify_variances(recon: DataFrame, tolerance=DEFAULT_TOLERANCE_PKR) -> DataFrame:
    """Count captured, out-of-tolerance rows by likely cause."""
    out_of_tolerance = recon.where(F.col("has_any_captured")
                                   & (F.abs(F.col("difference_pkr")) > F.lit(tolerance)))
    cause = (F.when(F.col("currency_was_defaulted"), F.lit("defaulted_currency"))
             .when(F.col("net_settled_pkr") == F.col("fare_amount_pkr") * F.lit(2),
                   F.lit("double_capture"))
             .otherwise(F.lit("other")))
    return (out_of_tolerance.groupBy(cause.alias("cause"))
            .agg(F.count(F.lit(1)).alias("rows")))


def confirmed_not_captured(recon: DataFrame) -> DataFrame:
    """Confirmed, priced bookings with no captured payment at all."""
    return recon.where(~F.col("has_any_captured")).select(
        "booking_ref", "source_feed", "fare_amount_pkr")


def check_settlement_tolerance(recon: DataFrame, tolerance=DEFAULT_TOLERANCE_PKR) -> DataFrame:
    """Warn: confirmed, captured, non-defaulted bookings whose settled PKR
    differs from the billed PKR by strictly more than ``tolerance``."""
    return recon.where(F.col("has_any_captured")
                       & ~F.col("currency_was_defaulted")
                       & (F.col("canonical_status") == F.lit(CONFIRMED))
                       & (F.abs(F.col("difference_pkr")) > F.lit(tolerance)))


def check_mixed_payment_currencies(payments: DataFrame) -> DataFrame:
    """References whose payment rows carry more than one non-NULL currency."""
    return (payments.where(F.col("booking_ref").isNotNull())
            .groupBy("booking_ref")
            .agg(F.count_distinct("currency").alias("currencies"),
                 F.max("currency").alias("chosen_currency"))
            .where(F.col("currencies") > 1))


def refunds_owed(payments: DataFrame, unified: DataFrame) -> DataFrame:
    """Captured money not yet refunded for cancelled bookings, per currency.

    A reference counts when every booking row under it is cancelled.  Rows that
    repeat a payment id are one payment.  Currencies are never mixed.
    """
    cancelled = F.coalesce(F.col("canonical_status") == F.lit(CANCELLED), F.lit(False))
    refs = (unified.groupBy(F.col("pnr").alias("booking_ref"))
            .agg(F.bool_and(cancelled).alias("_cancelled")).where("_cancelled"))
    owed = (payments.dropDuplicates(["payment_id"]).groupBy("booking_ref", "currency")
            .agg(_sum_where(CAPTURED, "status").alias("captured_amount"),
                 _sum_where(REFUNDED, "status").alias("refunded_amount"))
            .where(F.col("captured_amount") > F.col("refunded_amount")))
    return owed.join(refs, "booking_ref", "left_semi").select(
        "booking_ref", "currency", "captured_amount", "refunded_amount",
        (F.col("captured_amount") - F.col("refunded_amount")).cast("decimal(28,2)").alias("owed_amount"))


def restate_defaulted_currencies(priced: DataFrame, payments: DataFrame, fx_rates: DataFrame,
                                 checked: bool = False) -> DataFrame:
    """Confirmed bookings whose missing currency was defaulted, repriced in the
    currency of the captured payments of exactly the fare's amount.

    Payments in several currencies name none; then, or without a rate on the
    booking date, the restated fare is NULL.
    """
    paid = (payments.where(F.col("status") == F.lit(CAPTURED))
            .groupBy(F.col("booking_ref").alias("pnr"),
                     F.col("amount").cast("decimal(19,2)").alias("fare_amount"))
            .agg(F.min("currency").alias("_least"), F.max("currency").alias("_greatest"))
            .select("pnr", "fare_amount",
                    F.when(F.col("_least") == F.col("_greatest"), F.col("_least")).alias("paid_currency")))
    defaulted = priced.where((F.col("canonical_status") == F.lit(CONFIRMED))
                             & F.col("currency_was_defaulted"))
    restated = convert_currency(
        defaulted.drop("pkr_per_unit").join(paid, ["pnr", "fare_amount"], "left"), fx_rates,
        amount="fare_amount", currency="paid_currency", at="booking_made_at",
        out_col="restated_fare_pkr", missing_col=None, checked=checked)
    return restated.select("pnr", "carrier", "fare_amount", "paid_currency", "fare_amount_pkr",
                           "restated_fare_pkr")


def find_double_captures(payments: DataFrame) -> DataFrame:
    """Captures that repeat one of the same booking, amount and currency at most 24 hours older.

    Each is listed with its predecessor by time, then payment id.  An older
    capture can only lie on the same UTC date or the one before, so the dates of
    a booking are handled apart, each with the last capture of the date before.
    Rows that repeat a payment id are one capture.
    """
    same = ["booking_ref", "amount", "currency"]
    captures = (stage_payments(payments).where(F.col("payment_status") == F.lit(CAPTURED))
                .select(*same, "payment_id", F.col("event_at_utc").alias("captured_at")).dropna().distinct()
                .withColumns({"day": utc_date("captured_at"), "listed": F.lit(True)}))
    last = (captures.groupBy(*same, "day").agg(F.max(F.struct("captured_at", "payment_id")).alias("last"))
            .select(*same, "last.payment_id", "last.captured_at", F.date_add("day", 1).alias("day"),
                    F.lit(False).alias("listed")))
    order = Window.partitionBy(*same, "day").orderBy("captured_at", "payment_id")
    micros = F.unix_micros("captured_at") - F.unix_micros(F.lag("captured_at").over(order))
    return (captures.unionByName(last)
            .withColumns({"previous_payment_id": F.lag("payment_id").over(order), "micros": micros})
            .where(F.col("listed") & (F.col("micros") <= 86_400_000_000))
            .select("payment_id", *same, "captured_at", "previous_payment_id",
                    F.floor(F.col("micros") / 1_000_000).alias("seconds_after")))


def one_error_apart(wrong: DataFrame, right: DataFrame) -> DataFrame:
    """``(wrong, right)`` for texts that differ by one typing error.

    An error is a character replaced, left out or added, or two neighbours
    swapped.  Two such texts share a form with at most one character left out,
    so the forms of both sides are joined and the pairs then checked.  Both
    inputs hold distinct texts in one column of that name.
    """
    def forms(rows: DataFrame, name: str) -> DataFrame:
        without = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
            F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
        without = F.when(F.length(name) > 0, without).otherwise(F.array().cast("array<string>"))
        return rows.select(name, F.explode(F.array_distinct(F.array_append(without, F.col(name)))).alias("form"))

    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length("wrong") - 1, F.lit(1))), lambda i: F.concat(
        F.substring("wrong", F.lit(1), i - 1), F.substring("wrong", i + 1, F.lit(1)), F.substring("wrong", i, F.lit(1)),
        F.substring("wrong", i + 2, F.length("wrong"))) == F.col("right"))
    pairs = forms(wrong, "wrong").join(forms(right, "right"), "form").select("wrong", "right").distinct()
    return pairs.where((F.col("wrong") != F.col("right")) & ((F.levenshtein("wrong", "right") == 1) | swapped))


def match_orphaned_payments(orphans: DataFrame, unified: DataFrame) -> DataFrame:
    """Bookings that each orphaned payment may belong to: their reference is one typing error away.

    ``same_fare`` marks those with a fare of exactly the payment's amount and
    currency.  Payments without a reference or a match have no row.
    """
    paid = orphans.where("booking_ref IS NOT NULL").select("payment_id", "booking_ref", "amount", "currency").distinct()
    pairs = one_error_apart(paid.select(F.col("booking_ref").alias("wrong")).distinct(),
                            unified.where("pnr IS NOT NULL").select(F.col("pnr").alias("right")).distinct())
    fares = unified.select("pnr", "fare_amount", "fare_currency")
    same = F.coalesce((F.col("fare_amount") == F.col("amount")) & (F.col("fare_currency") == F.col("currency")), F.lit(False))
    return (paid.join(pairs, F.col("booking_ref") == F.col("wrong")).join(fares, F.col("right") == F.col("pnr"))
            .groupBy("payment_id", "booking_ref", "pnr").agg(F.bool_or(same).alias("same_fare")))


__all__ = [
    "stage_payments", "payment_rollup", "reconcile_payments", "orphan_payments",
    "payments_without_booking", "unknown_references",
    "cash_reconciliation", "classify_variances", "confirmed_not_captured",
    "check_settlement_tolerance", "check_mixed_payment_currencies", "refunds_owed",
    "find_double_captures", "match_orphaned_payments", "one_error_apart",
    "restate_defaulted_currencies",
]
