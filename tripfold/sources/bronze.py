"""Bronze storage: raw records appended under ``<root>/<source>/created_date=…``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfold.functions import utc_date

PARTITION_COLUMN = "created_date"


def land_bronze(df: DataFrame, root: str, source: str, ts: Column | str) -> None:
    """Append ``df`` under ``<root>/<source>/created_date=YYYY-MM-DD``, where the
    date is the UTC calendar date of the instant ``ts``.  Appends never
    replace earlier partitions.  Rows are brought together by date first, so
    the number of files follows the size of each date, not the number of tasks."""
    stamped = df.withColumn(PARTITION_COLUMN, utc_date(ts)).hint("rebalance", F.col(PARTITION_COLUMN))
    (stamped.write.mode("append").partitionBy(PARTITION_COLUMN)
     .parquet(f"{root.rstrip('/')}/{source}"))


def scan_bronze(spark: SparkSession, root: str, source: str, start: dt.date | str,
                end: dt.date | str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of ``source`` whose partition date lies in ``[start, end]``.

    The range is a partition filter, so folders outside it are never listed
    for data or read.
    """
    path = f"{root.rstrip('/')}/{source}"
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(T.StructType(
            [*schema.fields, T.StructField(PARTITION_COLUMN, T.DateType())]))
    df = reader.parquet(path)
    lo = F.lit(str(start)).cast("date")
    hi = F.lit(str(end)).cast("date")
    return df.where(F.col(PARTITION_COLUMN).between(lo, hi))
