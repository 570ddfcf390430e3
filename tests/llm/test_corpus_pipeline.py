"""The stages of the corpus pipeline, run over files as a cluster writes them."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tripfold.llm.mixing import mix_sources, tempered_weights


def test_result_tells_the_order_of_the_mix(spark, tmp_path, monkeypatch):
    """Later rows have longer texts, so the files differ in size and are not read in the order of the mix."""
    rows = [(i, "word " * (1 + i // 10), "big" if i % 10 else "small") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")
    try:
        result = corpus_pipeline.run(spark, str(tmp_path))
    finally:
        spark.conf.set(adaptive, before)
    assert len(result.inputFiles()) > 1
    expected = mix_sources(docs, *tempered_weights(docs)).orderBy("mix_position")
    assert ([r.doc_id for r in result.orderBy("mix_position").collect()]
            == [r.doc_id for r in expected.collect()])


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    """Rows with repeated and missing ids, made up for the test."""
    one, two, three = ("".join(f"{name}{i} " for i in range(30)) for name in "abc")
    rows = [(1, one), (1, one), (None, two), (None, two), (5, one), (5, three), (7, ""), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one), (None, two), (5, three), (7, ""), (7, "")])


def test_filtering_stages_leave_other_columns_alone(spark, tmp_path):
    """Texts, labels and extra columns made up for the test."""
    rows = [(i, " ".join(f"word{i * 7 + j}" for j in range(12)), "a", i, -i, 2 * i, 3 * i) for i in range(40)]
    names = "doc_id long, text string, source string, score long, _score long, row long, _row long"
    docs = spark.createDataFrame(rows, names)
    docs.selectExpr("doc_id", "0L AS toxic", "1L AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.remove_toxic, corpus_pipeline.keep_good_text, corpus_pipeline.remove_near_duplicates):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        found = list(map(tuple, kept.collect()))
        assert found and set(found) <= set(rows)
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
