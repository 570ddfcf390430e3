"""Streaming aggregations published through a per-batch changelog.

A streaming aggregation in ``update`` mode emits, for every micro-batch,
the new aggregate of each key the batch touched.  ``foreachBatch`` writes
those rows to ``<root>/changelog/batch_id=N``, overwriting that one
partition, so a micro-batch replayed after a failure rewrites the same rows
instead of appending duplicates.  State lives in the streaming state store
under the checkpoint; progress is the checkpoint's offset log, so a restarted
query resumes after the last committed batch.  Readers take each key's row
from its newest batch.

Where the rows of several batches combine, as maxima do, the stream needs no
state: each batch is reduced by itself, and readers combine all of its key's rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def changelog_writer(root: str, reduce: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function writing each micro-batch's updated keys.

    ``reduce`` makes them of a batch's rows; without it the rows are written as they are.
    """
    path = f"{root.rstrip('/')}/changelog"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch if reduce is None else reduce(batch)
        (rows.write.mode("overwrite")
         .parquet(f"{path}/{BATCH_COLUMN}={batch_id:012d}"))

    return write


def run_update_stream(updates: DataFrame, root: str, checkpoint: str,
                      query_name: str | None = None,
                      reduce: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Run a streaming aggregation, or the ``reduce`` of each batch, until the available input is consumed."""
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(changelog_writer(root, reduce))
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    return query


def read_changelog(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """All changelog rows with their batch id, or None before the first batch."""
    path = f"{root.rstrip('/')}/changelog"
    try:
        with_batch = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        return (spark.read.schema(with_batch)
                .option("basePath", path).parquet(path))
    except AnalysisException:
        return None


def latest_per_key(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the newest batch that updated it."""
    values = [c for c in changelog.columns if c not in keys and c != BATCH_COLUMN]
    newest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
    return changelog.groupBy(*keys).agg(newest).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in values])
