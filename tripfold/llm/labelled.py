"""Labelled training documents: which labels may be learned, and a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents whose labels are kept for measuring."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def training_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``documents`` with their 0/1 ``label``: at most ``per_class`` of either class.

    Held-out documents, and labels that are null, are left out.  The sample is
    the same for the same rows, however they are partitioned.
    """
    usable = labels.where(~held_out() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    known = documents.select("doc_id").join(usable, "doc_id")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = (known.where("label = 1").orderBy(*order).limit(per_class)
              .union(known.where("label = 0").orderBy(*order).limit(per_class)))
    kept = documents.drop("label")
    return kept.join(F.broadcast(chosen), "doc_id")
