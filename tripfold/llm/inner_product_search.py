"""Exact top-k search by inner product with MaxScore pruning.

Vectors are cut to whole numbers and dealt to shards; every component is a
term with a posting list and bounds on its values.  For a query, the terms are
taken from the one that can change a score most.  A vector that gets the least
possible from the essential terms cannot reach the k-th best score known, even
with the most from all others; the essential lists are traversed, the others
are looked up only for vectors that stay competitive, while the k-th best score
known rises.  The best of each shard are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 20
SCALE = 64
#: Components of a shard's vectors and of a block's queries, on average: what one task holds.
SHARD_VALUES = 1 << 20
BLOCK_VALUES = 1 << 22
TERMS_AT_ONCE = 8
#: Rows with the least and greatest values of a list that give a first score to beat.
FIRST_ROWS = 32


def whole_components(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` per component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class Postings:
    """Posting lists of a shard (a row per term) with the bounds of their values."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.terms = ids[order], np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.terms.min(axis=1), self.terms.max(axis=1)
        #: Rows of each list in the order of their values, least and greatest only.
        ends = min(FIRST_ROWS, len(ids))
        self.least = np.argpartition(self.terms, ends - 1, axis=1)[:, :ends]
        self.greatest = np.argpartition(self.terms, -ends, axis=1)[:, -ends:]

    def _reached(self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int) -> float:
        """A score that ``k`` of the given rows reach; minus infinity if they are fewer."""
        rows = rows[self.ids[rows] != query_id]
        return np.partition(query @ self.terms[:, rows], -k)[-k] if len(rows) >= k else -np.inf

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best, ties to smaller ids, without ``query_id`` itself."""
        most, fewest = np.maximum(query * self.low, query * self.high), np.minimum(query * self.low, query * self.high)
        order = np.argsort(fewest - most)
        rest = np.append(np.cumsum(most[order][::-1])[::-1], 0.0)
        strong = order[:TERMS_AT_ONCE]
        likely = np.where(query[strong, None] > 0, self.greatest[strong], self.least[strong])
        least = self._reached(query_id, query, np.unique(likely), k)

        cannot_reach = np.append(0.0, np.cumsum(fewest[order])) + rest < least
        done = int(np.argmax(cannot_reach)) if cannot_reach.any() else len(order)
        scores = query[order[:done]] @ self.terms[order[:done]]
        rows = np.flatnonzero(self.ids != query_id)
        scores = scores[rows]
        while done < len(order):
            if len(rows) > 4 * k:
                best = np.argpartition(scores, -2 * k)[-2 * k:]
                least = max(least, self._reached(query_id, query, rows[best], k))
            competitive = scores + rest[done] >= least
            rows, scores = rows[competitive], scores[competitive]
            term = order[done:done + TERMS_AT_ONCE]
            scores = scores + query[term] @ self.terms[np.ix_(term, rows)]
            done += TERMS_AT_ONCE
        best = np.lexsort((self.ids[rows], -scores))[:k] if len(rows) <= 4 * k else _best(self.ids[rows], scores, k)
        return self.ids[rows[best]], scores[best]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    reached = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return reached[np.lexsort((ids[reached], -scores[reached]))[:k]]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query vector.

    ``vectors`` has ``vec_id`` and ``terms`` (array of whole numbers); rows where
    ``is_query`` holds are searched for among all other ids.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to
    the smaller id.  Rows with null terms take no part; what a shorter or empty
    array lacks counts as zero.  An empty table gives an empty result.
    """
    vectors = vectors.select("vec_id", "terms", F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        "vec_id is not null and terms is not null")
    values, asked_values = vectors.agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in (
        F.size("terms"), F.when(F.col("asks"), F.size("terms")))]).first()
    shards, blocks = -(-values // SHARD_VALUES) or 1, -(-asked_values // BLOCK_VALUES) or 1

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def place(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    candidates = vectors.select("vec_id", "terms", F.lit(False).alias("asks"),
                                place(shards).alias("shard"), each(blocks).alias("block"))
    asked = vectors.where("asks").select("vec_id", "terms", "asks", each(shards).alias("shard"),
                                         place(blocks).alias("block"))
    met = candidates.union(asked)

    def search(table: pa.Table) -> pa.Table:
        ids, asks = table.column("vec_id").to_numpy(), table.column("asks").to_numpy()
        terms = table.column("terms").combine_chunks()
        sizes = np.diff(terms.offsets.to_numpy())
        values = np.zeros((len(ids), sizes.max()))
        values[np.arange(values.shape[1]) < sizes[:, None]] = terms.flatten().to_numpy()
        found = []
        if not asks.all():
            postings = Postings(ids[~asks], values[~asks])
            found = [(q, *postings.search(q, v, k)) for q, v in zip(ids[asks], values[asks])]
        return pa.table({"query_id": np.repeat([x[0] for x in found], [len(x[1]) for x in found]).astype(np.int64),
                         "vec_id": np.concatenate([x[1] for x in found] or [[]]).astype(np.int64),
                         "score": np.concatenate([x[2] for x in found] or [[]]).astype(np.int64)})

    best = met.groupBy("shard", "block").applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest embeddings by inner product for every twentieth id."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select("vec_id", whole_components(F.col("embedding")).alias("terms"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0)
