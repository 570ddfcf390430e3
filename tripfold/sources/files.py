"""File scans and sinks: headered CSV, newline-delimited JSON, views, stored steps."""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Stands for an absent value while a CSV file is read; no text holds it.
_ABSENT = "\x00absent\x00"


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False, multi_line: bool = False) -> DataFrame:
    """Read headered CSV (quoted fields may hold commas).

    Columns are matched by header **name**, not position: each file is read
    under its own header and then selected and cast by name, so files of one
    folder may differ in column order, and columns that a file lacks are NULL.
    With a schema, nothing between two commas is NULL and ``""`` is empty text.
    Without one the columns stay named strings, or get inferred types when
    ``infer`` is set (an extra pass over the data, meant for small lookups).

    ``multi_line`` admits line breaks inside quoted fields.  Such a file is
    read by one task, so large deliveries should come in many files.
    Where the file's own lines end in CR LF, that pair is read as LF inside
    fields too.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("mode", "FAILFAST").option("multiLine", multi_line))
    if schema is None and infer:
        reader = reader.option("inferSchema", True)
    if schema is None:
        return reader.csv(path)
    reader = reader.option("nullValue", _ABSENT)

    def typed(field: T.StructField, header: tuple[str, ...]) -> Column:
        if field.name not in header:
            return F.lit(None).cast(field.dataType).alias(field.name)
        text = F.col(field.name)
        if not isinstance(field.dataType, T.StringType):
            text = F.nullif(text, F.lit(""))
        return text.cast(field.dataType).alias(field.name)

    rows = [reader.schema(T.StructType([T.StructField(name, T.StringType()) for name in header])).csv(files)
            .select(*[typed(f, header) for f in schema.fields])
            for header, files in files_by_header(spark, path).items()]
    return reduce(DataFrame.union, rows) if rows else spark.createDataFrame([], schema)


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files at ``path``, grouped by the column names of their first line."""
    headers = (spark.read.text(path).where("_metadata.file_block_start = 0")
               .select("value", F.col("_metadata.file_path").alias("file"),
                       F.monotonically_increasing_id().alias("row"))
               .groupBy("file").agg(F.min_by("value", "row").alias("header")).collect())
    found: dict[tuple[str, ...], list[str]] = {}
    for row in sorted(headers):
        found.setdefault(tuple(next(csv.reader([row.header]))), []).append(unquote(row.file))
    return found


def scan_ndjson(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read newline-delimited JSON; records may differ in shape and absent keys
    become NULL.  With a declared schema there is no inference pass; without
    one the keys of all records are unioned by name.  A malformed line fails
    the read."""
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation to SQL under ``name`` (session-scoped view)."""
    df.createOrReplaceTempView(name)
    return df


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage so that
    several later actions share one computation (and survive the loss of the
    executors that computed it)."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Parquet rows under ``path`` with the columns of ``schema``; none if nothing has been written there."""
    nothing = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(nothing.schema).parquet(path).select(*nothing.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return nothing
