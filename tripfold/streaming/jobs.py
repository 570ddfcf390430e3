"""Streaming jobs: latest booking state, payment rollup, orphan payments, the
net-bookings fact, delivered lines per hour, and exactly-once landing of raw
lines into bronze.

Every job reads a landing folder of Parquet files as a file stream (declared
schema, no inference), keeps its progress in a checkpoint folder, and runs
with ``availableNow`` so a scheduled run processes what has arrived and
stops; rerunning resumes from the checkpoint.  No watermark is used: a
booking can be cancelled long after it was made, and a late event must still
change the state.  Late or out-of-order events are harmless because the
latest state is a maximum over (time, tie-breakers), not "last seen".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfold.functions import utc_date, utc_hour_start
from tripfold.operators.latest import WINNER
from tripfold.operators.lookups import dedup_feed_pair
from tripfold.plans import bookings as bk
from tripfold.plans import payments as pay
from tripfold.plans.incremental import FactStore
from tripfold.session import apply_correctness_settings
from tripfold.sources.bronze import PARTITION_COLUMN
from tripfold.sources.schemas import FEED_LINES, GDS_BOOKINGS, LCC_BOOKINGS, PAYMENTS
from tripfold.sources.tables import Lookups
from tripfold.streaming.changelog import latest_per_key, read_changelog, run_update_stream


def read_landing(spark: SparkSession, folder: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``folder`` with a declared schema.

    A batch takes all files that have arrived, or ``files_per_batch`` at most.
    """
    apply_correctness_settings(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


# ---- latest booking state ----------------------------------------------------

def _newest_events(staged: DataFrame, key: str, order: list[str], payload: list[str],
                   ts_col: str) -> DataFrame:
    fields = list(dict.fromkeys([*order, *payload]))
    return staged.groupBy(key).agg(F.max(F.struct(*fields)).alias(WINNER),
                                   F.min(ts_col).alias("booking_made_at"))


def _winners_from_changelog(spark: SparkSession, root: str, staged_probe: DataFrame, key: str,
                            order: list[str], payload: list[str]) -> DataFrame:
    """Winners over every changelog row: "newest" is a maximum and "first seen"
    a minimum, so the rows of all batches combine to the state after all input."""
    fields = list(dict.fromkeys([*order, *payload]))
    schema = T.StructType([
        T.StructField(key, T.StringType()),
        T.StructField(WINNER, staged_probe.select(F.struct(*fields)).schema.fields[0].dataType),
        T.StructField("booking_made_at", T.TimestampType()),
    ])
    log = read_changelog(spark, root, schema)
    if log is None:
        log = spark.createDataFrame([], schema)
    merged = log.groupBy(key).agg(F.max(WINNER).alias(WINNER),
                                  F.min("booking_made_at").alias("booking_made_at"))
    return merged.select(key, *[F.col(f"{WINNER}.{c}").alias(c) for c in payload],
                         "booking_made_at")


_GDS_PAYLOAD = [c for c in bk.GDS_STAGED_COLUMNS if c != "pnr"]
_LCC_PAYLOAD = [c for c in bk.LCC_STAGED_COLUMNS if c != "booking_reference"]


def stream_lcc_state(spark: SparkSession, landing: str, root: str,
                     files_per_batch: int | None = None) -> None:
    """Consume LCC event files in ``landing`` into the latest-state changelog.

    Each batch adds the newest of its own events per booking.  The stream itself
    keeps no bookings, so its memory depends on a batch, not on all input.
    """
    staged = bk.stage_lcc_bookings(read_landing(spark, landing, LCC_BOOKINGS, files_per_batch))
    run_update_stream(staged, f"{root}/lcc", f"{root}/_checkpoints/lcc", reduce=lambda batch: _newest_events(
        batch, "booking_reference", bk.LCC_ORDER, _LCC_PAYLOAD, "created_ts"))


def stream_gds_state(spark: SparkSession, landing: str, root: str,
                     files_per_batch: int | None = None) -> None:
    """Consume GDS event files in ``landing`` into the latest-state changelog, as :func:`stream_lcc_state` does."""
    staged = bk.stage_gds_bookings(read_landing(spark, landing, GDS_BOOKINGS, files_per_batch))
    run_update_stream(staged, f"{root}/gds", f"{root}/_checkpoints/gds", reduce=lambda batch: _newest_events(
        batch, "pnr", bk.GDS_ORDER, _GDS_PAYLOAD, "record_created_utc"))


def lcc_winners_state(spark: SparkSession, root: str) -> DataFrame:
    probe = bk.stage_lcc_bookings(spark.createDataFrame([], LCC_BOOKINGS))
    return _winners_from_changelog(spark, f"{root}/lcc", probe, "booking_reference",
                                   bk.LCC_ORDER, _LCC_PAYLOAD)


def gds_winners_state(spark: SparkSession, root: str) -> DataFrame:
    probe = bk.stage_gds_bookings(spark.createDataFrame([], GDS_BOOKINGS))
    return _winners_from_changelog(spark, f"{root}/gds", probe, "pnr", bk.GDS_ORDER,
                                   _GDS_PAYLOAD)


def current_lcc_bookings(spark: SparkSession, root: str, status_codes: DataFrame) -> DataFrame:
    """LCC latest state as maintained by :func:`stream_lcc_state`."""
    return bk.lcc_latest_from_winners(lcc_winners_state(spark, root), status_codes)


def current_unified_bookings(spark: SparkSession, root: str, lookups: Lookups) -> DataFrame:
    """Both feeds' streamed latest state, unioned and deduplicated."""
    refs = bk.checked_lookups(lookups)
    gds = bk.gds_latest_from_winners(gds_winners_state(spark, root), refs.status_codes,
                                     checked=True)
    lcc = bk.lcc_latest_from_winners(lcc_winners_state(spark, root), refs.status_codes,
                                     checked=True)
    return dedup_feed_pair(*bk.conform_feeds(gds, lcc), refs.airlines, checked=True).select(
        *bk.UNIFIED_COLUMNS)


# ---- payments -----------------------------------------------------------------

ROLLUP_SCHEMA = T.StructType([
    T.StructField("booking_ref", T.StringType()),
    T.StructField("payment_currency", T.StringType()),
    T.StructField("captured_amount_native", T.DecimalType(28, 2)),
    T.StructField("refunded_amount_native", T.DecimalType(28, 2)),
])


def stream_payment_rollup(spark: SparkSession, landing: str, root: str,
                          files_per_batch: int | None = None) -> None:
    """Running per-reference payment totals; each batch emits the touched
    references' new totals."""
    updates = pay.payment_rollup(read_landing(spark, landing, PAYMENTS, files_per_batch))
    run_update_stream(updates, f"{root}/rollup", f"{root}/_checkpoints/rollup")


def current_payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    log = read_changelog(spark, f"{root}/rollup", ROLLUP_SCHEMA)
    if log is None:
        return spark.createDataFrame([], ROLLUP_SCHEMA)
    return latest_per_key(log, ["booking_ref"]).select(*ROLLUP_SCHEMA.fieldNames())


def stream_payments_to_store(spark: SparkSession, landing: str, root: str,
                             files_per_batch: int | None = None) -> None:
    """Append staged payment events to ``<root>/payments`` exactly once (file
    sink with its own commit log)."""
    staged = pay.stage_payments(read_landing(spark, landing, PAYMENTS, files_per_batch))
    query = (staged.writeStream.format("parquet").outputMode("append")
             .option("path", f"{root}/payments")
             .option("checkpointLocation", f"{root}/_checkpoints/payments")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_orphan_payments(spark: SparkSession, root: str, lookups: Lookups) -> DataFrame:
    """Payments seen so far whose reference matches no current booking of any
    status; a payment flagged earlier drops out once its booking arrives."""
    staged_schema = pay.stage_payments(spark.createDataFrame([], PAYMENTS)).schema
    payments = spark.read.schema(staged_schema).parquet(f"{root}/payments")
    return pay.orphan_payments(payments, current_unified_bookings(spark, root, lookups))


# ---- net-bookings fact --------------------------------------------------------

_FEED_TAG = "_feed"


def booking_event_stream(spark: SparkSession, gds_landing: str, lcc_landing: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Both booking feeds as one stream, tagged with their feed."""
    gds = read_landing(spark, gds_landing, GDS_BOOKINGS, files_per_batch).withColumn(
        _FEED_TAG, F.lit("gds"))
    lcc = read_landing(spark, lcc_landing, LCC_BOOKINGS, files_per_batch).withColumn(
        _FEED_TAG, F.lit("lcc"))
    return gds.unionByName(lcc, allowMissingColumns=True)


def stream_net_bookings_fact(spark: SparkSession, gds_landing: str, lcc_landing: str,
                             root: str, lookups: Lookups,
                             files_per_batch: int | None = None
                             ) -> FactStore:
    """Keep the stored fact current as booking events stream in.

    Each micro-batch is applied to a :class:`FactStore`, which replaces only the
    departure dates that the batch touches.  A replayed micro-batch replaces what
    it stored before.
    """
    store = FactStore(spark, f"{root}/store", lookups)

    def apply(batch: DataFrame, batch_id: int) -> None:
        gds = batch.where(F.col(_FEED_TAG) == "gds").select(*GDS_BOOKINGS.fieldNames())
        lcc = batch.where(F.col(_FEED_TAG) == "lcc").select(*LCC_BOOKINGS.fieldNames())
        store.apply(gds, lcc, batch=f"stream-{batch_id}")

    query = (booking_event_stream(spark, gds_landing, lcc_landing, files_per_batch).writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", f"{root}/_checkpoints/fact")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store


# ---- raw lines ----------------------------------------------------------------

HOURLY_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("lines", T.LongType()),
])


def stream_new_records_by_hour(spark: SparkSession, landing: str, root: str,
                               files_per_batch: int | None = None) -> None:
    """Delivered lines per source and UTC delivery hour; late deliveries
    update their own hour (no watermark, nothing dropped)."""
    lines = read_landing(spark, landing, FEED_LINES, files_per_batch)
    updates = (lines.groupBy("source", utc_hour_start("received_at").alias("hour_start"))
               .agg(F.count(F.lit(1)).alias("lines")))
    run_update_stream(updates, f"{root}/hourly", f"{root}/_checkpoints/hourly")


def current_records_by_hour(spark: SparkSession, root: str) -> DataFrame:
    log = read_changelog(spark, f"{root}/hourly", HOURLY_SCHEMA)
    if log is None:
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return latest_per_key(log, ["source", "hour_start"]).select(*HOURLY_SCHEMA.fieldNames())


def ingest_lines(spark: SparkSession, landing: str, bronze_root: str, checkpoint: str,
                 files_per_batch: int | None = None) -> int:
    """Land newly delivered lines into ``<bronze_root>/source=…/created_date=…``
    exactly once; returns how many lines this run read.

    The file sink commits each micro-batch in its own log, and the query's
    progress advances only after that commit, so a stop at any point and a
    restart neither skip nor duplicate lines.  Only this job writes to the
    bronze folder.  Lines are brought together by source and date, so a batch
    adds few files to each folder, however many tasks read it.
    """
    lines = read_landing(spark, landing, FEED_LINES, files_per_batch=files_per_batch)
    stamped = (lines.withColumn(PARTITION_COLUMN, utc_date("received_at"))
               .hint("rebalance", F.col("source"), F.col(PARTITION_COLUMN)))
    query = (stamped.writeStream.format("parquet").outputMode("append")
             .partitionBy("source", PARTITION_COLUMN)
             .option("path", bronze_root)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    # Rows read by this run's micro-batches, from the query's own progress
    # reports (no listing of the landed data).  Spark keeps the most recent
    # reports only (``spark.sql.streaming.numRecentProgressUpdates``); the
    # figure is exact below that many batches and always non-zero when
    # anything was landed, which is what the skip decision needs.
    return sum(int(p["numInputRows"]) for p in query.recentProgress)


def read_bronze_lines(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Landed lines (only files committed by the sink)."""
    schema = T.StructType([*FEED_LINES.fields, T.StructField(PARTITION_COLUMN, T.DateType())])
    return spark.read.schema(schema).parquet(bronze_root).select(
        "line_id", "source", "batch_file", "received_at", "line", PARTITION_COLUMN)
