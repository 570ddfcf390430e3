"""Incremental maintenance of the payment reconciliation.

Bookings come from a :class:`~tripfold.plans.incremental.BookingStore`.  Beside
them lie the payment totals and exchange rates of every batch, each in a folder
of its own.  The mart has one partition per UTC date on which bookings were
made, because that date also decides the exchange rate.  A batch replaces the
partitions of

* bookings with new events or new payments;
* dates for which it brings a rate.

All other partitions stay as stored.  A batch that stopped anywhere is mended by
applying it again.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.plans import bookings as bk
from tripfold.plans.incremental import BookingStore, standing_at
from tripfold.plans.payments import payment_rollup, reconcile_payments
from tripfold.sources.files import read_stored
from tripfold.sources.marts import read_partitions, replace_partitions
from tripfold.sources.tables import Lookups

RATES = "rate_date date, currency string, pkr_per_unit decimal(18,6)"
TOTALS = ("booking_ref string, payment_currency string, captured_amount_native decimal(28,2), "
          "refunded_amount_native decimal(28,2)")
MART = ("booking_ref string, source_feed string, canonical_status string, currency_was_defaulted boolean, "
        "fare_amount_pkr decimal(38,8), net_settled_pkr decimal(38,8), difference_pkr decimal(38,8), "
        "has_any_captured boolean")


class ReconciliationStore:
    """Payment reconciliation under ``root``, refreshed batch by batch.

    Rates come with the batches; ``lookups.fx_rates`` prices nothing here.
    """

    def __init__(self, spark: SparkSession, root: str, lookups: Lookups):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lookups = lookups

    def mart(self) -> DataFrame:
        """The reconciliation after the last batch."""
        return read_partitions(self.spark, f"{self.root}/reconciliation", MART)

    def apply(self, gds_events: DataFrame, lcc_events: DataFrame, payments: DataFrame,
              fx_rates: DataFrame, batch: str) -> None:
        """Bring the reconciliation up to date with a batch of raw rows."""
        new_totals, new_rates = f"{self.root}/payments/batch={batch}", f"{self.root}/rates/batch={batch}"
        payment_rollup(payments).write.mode("overwrite").parquet(new_totals)
        bk.stage_fx_rates(fx_rates).write.mode("overwrite").parquet(new_rates)
        rates = read_stored(self.spark, f"{self.root}/rates", RATES)
        store = BookingStore(self.spark, self.root, replace(self.lookups, fx_rates=rates))
        changed = store.add(gds_events, lcc_events, batch)

        paid = read_stored(self.spark, new_totals, TOTALS).select(F.col("booking_ref").alias("pnr"))
        days = (standing_at(store.standing(), changed.union(paid).distinct()).select("booked_on")
                .union(read_stored(self.spark, new_rates, RATES).select("rate_date")).distinct().checkpoint())
        # Payments are added up for the bookings of those days only.
        there = standing_at(store.standing(), days).select(F.col("pnr").alias("booking_ref")).distinct()
        totals = (standing_at(read_stored(self.spark, f"{self.root}/payments", TOTALS), there).groupBy("booking_ref")
                  .agg(F.max("payment_currency").alias("payment_currency"),
                       *[F.sum(c).cast("decimal(28,2)").alias(c)
                         for c in ("captured_amount_native", "refunded_amount_native")]))
        rows = reconcile_payments(store.bookings_standing_at(days), totals, store.refs.fx_rates, checked=True,
                                  keep=("booked_on",))
        replace_partitions(rows, days, f"{self.root}/reconciliation")
