"""Loading the raw tables of one data folder with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripfold.sources.files import scan_csv, scan_ndjson
from tripfold.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema (no inference)."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Lookups:
    """The four small reference tables."""

    airlines: DataFrame
    airports: DataFrame
    status_codes: DataFrame
    fx_rates: DataFrame


@dataclass(frozen=True)
class Feeds:
    """Raw event feeds and the lookups they are enriched with."""

    gds: DataFrame
    lcc: DataFrame
    payments: DataFrame
    lookups: Lookups


def load_lookups(spark: SparkSession, folder: str) -> Lookups:
    return Lookups(
        airlines=read_table(spark, folder, "airlines"),
        airports=read_table(spark, folder, "airports"),
        status_codes=read_table(spark, folder, "status_codes"),
        fx_rates=read_table(spark, folder, "fx_rates"),
    )


def load_feeds(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(
        gds=read_table(spark, folder, "gds_bookings"),
        lcc=read_table(spark, folder, "lcc_bookings"),
        payments=read_table(spark, folder, "payments"),
        lookups=load_lookups(spark, folder),
    )


def scan_raw_files(spark: SparkSession, folder: str) -> Feeds:
    """Feeds and lookups from delivered files: ``<folder>/<table>`` holds JSON
    lines for the two booking feeds and headered CSV files for all others."""
    def csv_table(name: str) -> DataFrame:
        return scan_csv(spark, f"{folder.rstrip('/')}/{name}", TABLE_SCHEMAS[name], multi_line=True)

    def json_table(name: str) -> DataFrame:
        return scan_ndjson(spark, f"{folder.rstrip('/')}/{name}", TABLE_SCHEMAS[name])

    return Feeds(
        gds=json_table("gds_bookings"),
        lcc=json_table("lcc_bookings"),
        payments=csv_table("payments"),
        lookups=Lookups(*[csv_table(name) for name in ("airlines", "airports", "status_codes", "fx_rates")]),
    )
