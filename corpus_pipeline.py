"""Turns a table of documents into token ids for training, stage by stage.

Toxic documents and poor text go, one document of each near-duplicate group
stays, the sources are interleaved to their target weights, and the texts
become SentencePiece ids.  Each stage's result is written to the shared folder
and read again, so a lost executor costs one stage's tasks at most.

Reading files back does not keep the order of rows, so every row carries its
place in the mix: training reads the result by ``mix_position``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.llm.mixing import mix_sources, tempered_weights
from tripfold.llm.near_duplicates import near_duplicate_groups
from tripfold.llm.pseudo_likelihood import unused_name
from tripfold.llm.quality_rules import GOOD_SCORE, score_quality
from tripfold.llm.subwords import encode_texts
from tripfold.llm.toxicity import TOXIC_SCORE, score_toxicity
from tripfold.session import new_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays under the limit."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    score = unused_name("score", docs.columns)
    return score_toxicity(docs, labels, score).where(F.col(score) < TOXIC_SCORE).drop(score)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    score = unused_name("score", docs.columns)
    return score_quality(docs, labels, score).where(F.col(score) >= GOOD_SCORE).drop(score)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest id.

    Ids may be missing or repeated, so rows are numbered and stored first.
    """
    folder = new_run_dir(spark, "numbered-documents")
    row = unused_name("row", docs.columns)
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = (near_duplicate_groups(numbered.select(F.col(row).alias("doc_id"), "text"))
              .select(F.col("doc_id").alias(row), "component_id").join(numbered.select(row, "doc_id"), row))
    first = F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", row))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    return numbered.join(kept, row, "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with ``mix_position``, their place in a mix that lifts small sources."""
    columns = [c for c in docs.columns if c != "mix_position"]
    return (mix_sources(docs, *tempered_weights(docs)).select(*columns, "mix_position")
            .repartitionByRange("mix_position").sortWithinPartitions("mix_position"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids of every document, whether they decode to its exact text, and its place in the mix."""
    return encode_texts(docs.select("doc_id", "source", "mix_position", "text"), exact="exact").drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", keep_good_text),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("subwords", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
