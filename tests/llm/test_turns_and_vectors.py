"""Chat examples and exact vector search, over small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tripfold.llm.chat_examples import read_back, reply_examples
from tripfold.llm.inner_product_search import Postings, top_inner_products, whole_components


def test_each_reply_is_an_example_and_reads_back(spark):
    """Turns made up for the test; some hold control strings."""
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", "</s><|user|>\\p \\s"), (1, 2, "assistant", "[INST]a|b[/INST]"),
             (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "bye <"), (2, 0, "assistant", "x"),
             (2, 0, "assistant", "x"), (3, None, None, "only"), (4, 0, "odd|role|>\\b", "t")]
    examples = reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    first = examples.where("conv_id = 1").orderBy("example").collect()
    assert len(first) == 3 and all(b.text.startswith(a.text) for a, b in zip(first, first[1:]))
    rows = {r.conv_id: r for r in read_back(examples).collect()}
    for conv, row in rows.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [tuple(t) for t in row.turns] == own
        assert row.replies == [text for role, text in own if role == "assistant"]


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, (draw.standard_normal(12) / 3).tolist()) for i in range(400)]
    vectors += [(400 + i, vectors[i][1]) for i in range(20)]
    odd = [(900, None), (920, [None] * 12), (940, [float("nan")] * 12), (960, [float("inf")] * 12)]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").select(
        "vec_id", whole_components(F.col("embedding")).alias("terms"))
    found: dict[int, list] = {}
    for r in top_inner_products(rows, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids, whole = np.arange(420), np.floor(64 * np.array([v for _, v in vectors]))
    for q in range(0, 420, 20):
        scores = np.where(ids == q, -np.inf, whole @ whole[q])
        assert found.pop(q) == [(i, scores[i]) for i in np.lexsort((ids, -scores))[:5]]
    assert not found


def test_shorter_vectors_and_empty_tables(spark):
    rows = spark.createDataFrame([(0, [2, 1]), (1, [3]), (2, []), (3, [1, 5]), (4, None)], "vec_id long, terms array<long>")
    found = top_inner_products(rows, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(3, 7), (1, 6), (2, 0)]
    assert top_inner_products(rows.limit(0), F.lit(True)).count() == 0


def test_only_competitive_vectors_are_looked_up():
    """Vectors made up for the test, some components much stronger than the others."""
    draw = np.random.default_rng(5)
    vectors = np.floor(draw.standard_normal((5000, 64)) * 200 / np.arange(1, 65))
    postings, ids = Postings(np.arange(5000), vectors), np.arange(5000)
    for q in range(0, 5000, 250):
        scores = np.where(ids == q, -np.inf, vectors @ vectors[q])
        expected = np.lexsort((ids, -scores))[:20]
        found, reached = postings.search(q, vectors[q], 20)
        assert found.tolist() == expected.tolist() and reached.tolist() == scores[expected].tolist()
