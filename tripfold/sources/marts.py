"""Published marts: tables that are replaced as a whole, several at a time.

A new version of a mart is written to a folder of its own, beside the version
that readers use.  One small record then switches readers to all new versions
at once.  A run that stops before it leaves every earlier mart as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.sources.files import read_stored

RELEASES = "mart string, folder string, released_at timestamp"


def publish_marts(spark: SparkSession, warehouse: str, folders: dict[str, str]) -> None:
    """Make the Parquet folders the current versions of the marts they are given for."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(mart, folder, now) for mart, folder in folders.items()]
    spark.createDataFrame(rows, RELEASES).coalesce(1).write.mode("append").parquet(f"{warehouse}/releases")


def write_marts(spark: SparkSession, warehouse: str, marts: dict[str, DataFrame]) -> None:
    """Replace marts in full; other marts of the warehouse stay as they are.

    The new rows may be derived from the marts that they replace.
    """
    version = f"{warehouse}/marts/version-{uuid.uuid4().hex[:12]}"
    for name, rows in marts.items():
        rows.write.parquet(f"{version}/{name}")
    publish_marts(spark, warehouse, {name: f"{version}/{name}" for name in marts})


def current_folder(spark: SparkSession, warehouse: str, name: str) -> str | None:
    """Folder of a mart's current version, or None if it was never published."""
    releases = read_stored(spark, f"{warehouse}/releases", RELEASES)
    return releases.where(F.col("mart") == name).agg(F.max_by("folder", "released_at")).first()[0]


def read_mart(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The current version of a published mart."""
    folder = current_folder(spark, warehouse, name)
    if folder is None:
        raise LookupError(f"{warehouse} has no published mart {name}")
    return spark.read.parquet(folder)


def replace_partitions(rows: DataFrame, touched: DataFrame, path: str) -> None:
    """Replace the ``touched`` partitions of a stored table by ``rows``; all other files stay.

    ``touched`` holds distinct values of the partition column, and ``rows`` only
    rows with one of them.  A partition that has lost all its rows keeps one that
    :func:`read_partitions` leaves out, since Spark replaces only partitions that
    it writes to.
    """
    (column,) = touched.columns
    marked = rows.withColumn("_kept", F.lit(True)).unionByName(
        touched.withColumn("_kept", F.lit(False)), allowMissingColumns=True)
    (marked.hint("rebalance", F.col(column)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def read_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a table that :func:`replace_partitions` maintains."""
    return read_stored(spark, path, f"{schema}, _kept boolean").where("_kept").drop("_kept")
