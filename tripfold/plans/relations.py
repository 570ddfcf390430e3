"""The pipeline's staging and intermediate tables as relations for SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.operators.enrich import local_departure_date
from tripfold.operators.lookups import dedup_feed_pair
from tripfold.plans import bookings as bk
from tripfold.plans.payments import orphan_payments, stage_payments
from tripfold.sources.files import materialize, publish_view


def sql_relations(build: bk.BookingBuild, payments: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Every relation of the pipeline by its SQL name.

    Staging relations are views of the raw tables.  The latest state of each
    feed and the bookings of both are stored under ``folder``, so that queries
    read them instead of building them again.
    """
    spark, refs, lookups = build.gds_raw.sparkSession, build.refs, build.lookups
    gds = materialize(spark, build.gds_latest, f"{folder}/gds_latest")
    lcc = materialize(spark, build.lcc_latest, f"{folder}/lcc_latest")
    both = dedup_feed_pair(*bk.conform_feeds(gds, lcc), refs.airlines, checked=True).select(*bk.UNIFIED_COLUMNS)
    unified = materialize(spark, both, f"{folder}/bookings")
    paid = stage_payments(payments)
    return {
        "stg_gds_bookings": build.gds_staged,
        "stg_lcc_bookings": build.lcc_staged,
        "stg_payments": paid,
        "stg_fx_rates": bk.stage_fx_rates(lookups.fx_rates),
        "stg_airports": bk.stage_airports(lookups.airports),
        "stg_airlines": bk.stage_airlines(lookups.airlines),
        "stg_status_codes": bk.stage_status_codes(lookups.status_codes),
        "int_gds_bookings_latest": gds,
        "int_lcc_bookings_latest": lcc,
        "int_bookings_unioned": unified,
        "int_bookings_local_departure": local_departure_date(unified, refs.airports, checked=True),
        "int_bookings_fx_converted": bk.price_bookings(unified, refs.airports, refs.fx_rates, checked=True),
        "int_payments_orphaned": orphan_payments(paid, unified),
    }


def publish_relations(spark: SparkSession, relations: dict[str, DataFrame]) -> DataFrame:
    """Open relations to SQL for the rest of the session, and count each one's rows through SQL.

    A name that is published again stands for the new relation.
    """
    for name, rows in relations.items():
        publish_view(rows, name)
    counts = [spark.sql(f"SELECT count(*) AS row_count FROM {name}").select(F.lit(name).alias("relation"), "row_count")
              for name in relations]
    return reduce(DataFrame.union, counts)
