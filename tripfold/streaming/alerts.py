"""Alerts for captured payments that no confirmed booking follows in time.

Only the earliest confirmation of a reference matters, whenever it is delivered.
So the stream keeps that one time beside the reference's payments, without a
watermark: no event is too late.  A payment's alert is open once the newest
event time seen has passed its due time; a timely confirmation that is delivered
later withdraws it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.operators.lookups import map_status
from tripfold.plans.bookings import CONFIRMED, stage_gds_bookings, stage_lcc_bookings
from tripfold.plans.payments import CAPTURED, stage_payments
from tripfold.sources.schemas import GDS_BOOKINGS, GDS_FEED, LCC_BOOKINGS, LCC_FEED, PAYMENTS
from tripfold.streaming.changelog import latest_per_key, read_changelog, run_update_stream
from tripfold.streaming.jobs import read_landing

PAYMENT = "struct<payment_id: string, amount: decimal(18,2), currency: string, due_at: timestamp>"
#: Payments without a reference are kept apart by payment id.
KEY = ["booking_ref", "unreferenced_id"]
STATE = f"booking_ref string, unreferenced_id string, payments array<{PAYMENT}>, confirmed_at timestamp, seen_at timestamp"


def _events(payments: DataFrame, gds: DataFrame, lcc: DataFrame, status_codes: DataFrame, hours: int) -> DataFrame:
    """Captures and confirmations of all references in one shape."""
    due = F.timestamp_add("HOUR", F.lit(hours), F.col("event_at_utc"))
    captured = (stage_payments(payments).where(F.col("payment_status") == CAPTURED).where("event_at_utc IS NOT NULL")
                .select("booking_ref", F.when(F.col("booking_ref").isNull(), F.col("payment_id")).alias("unreferenced_id"),
                        F.struct("payment_id", "amount", "currency", due.alias("due_at")).alias("payment"),
                        F.lit(None).cast("timestamp").alias("confirmed_at"), F.col("event_at_utc").alias("seen_at")))

    def confirmations(staged: DataFrame, feed: str, status: str, ref: str, at: str) -> DataFrame:
        mapped = map_status(staged, status_codes, feed, status)
        return (mapped.where((F.col("canonical_status") == CONFIRMED) & F.col(ref).isNotNull() & F.col(at).isNotNull())
                .select(F.col(ref).alias("booking_ref"), F.lit(None).cast("string").alias("unreferenced_id"),
                        F.lit(None).cast(PAYMENT).alias("payment"), F.col(at).alias("confirmed_at"), F.col(at).alias("seen_at")))

    return (captured.union(confirmations(stage_gds_bookings(gds), GDS_FEED, "status", "pnr", "record_created_utc"))
            .union(confirmations(stage_lcc_bookings(lcc), LCC_FEED, "state", "booking_reference", "created_ts")))


def stream_unconfirmed_payments(spark: SparkSession, payments: str, gds: str, lcc: str, root: str,
                                status_codes: DataFrame, hours: int = 24, files_per_batch: int | None = None) -> None:
    """Consume the files that have arrived in the three landing folders; a later call resumes after them."""
    events = _events(read_landing(spark, payments, PAYMENTS, files_per_batch),
                     read_landing(spark, gds, GDS_BOOKINGS, files_per_batch),
                     read_landing(spark, lcc, LCC_BOOKINGS, files_per_batch), status_codes, hours)
    updates = events.groupBy(*KEY).agg(F.collect_set("payment").alias("payments"),
                                       F.min("confirmed_at").alias("confirmed_at"), F.max("seen_at").alias("seen_at"))
    run_update_stream(updates, f"{root}/unconfirmed", f"{root}/_checkpoints/unconfirmed")


def unconfirmed_payment_alerts(spark: SparkSession, root: str, as_of: Column | None = None) -> DataFrame:
    """Open alerts: payments due by ``as_of`` without a confirmation at or before their due time.

    Without ``as_of``, time has come as far as the newest event that was read.
    """
    log = read_changelog(spark, f"{root}/unconfirmed", spark.createDataFrame([], STATE).schema)
    if log is None:
        log = spark.createDataFrame([], f"{STATE}, batch_id bigint")
    if as_of is None:
        as_of = F.lit(log.agg(F.max("seen_at")).first()[0]).cast("timestamp")
    due = latest_per_key(log, KEY).select("booking_ref", "confirmed_at", F.inline("payments"))
    timely = F.coalesce(F.col("confirmed_at") <= F.col("due_at"), F.lit(False))
    return due.where((F.col("due_at") <= as_of) & ~timely).select("payment_id", "booking_ref", "amount", "currency", "due_at")
