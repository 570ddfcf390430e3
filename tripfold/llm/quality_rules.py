"""Text quality from a sparse ensemble of rules over text statistics.

Boosted shallow trees over a sample of labelled documents supply candidate
rules: every path to a node is a conjunction of comparisons.  A logistic model
with an L1 penalty keeps the few rules that matter.  Statistics and rules are
Spark column expressions, so scoring stays inside the query plan.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.llm.labelled import held_out, training_sample

#: Labelled texts of either class that the rules are learned from.
TRAINING_TEXTS = 5000
TREES = 40
DEPTH = 3
CUTS = 24
#: Scores at or above this keep a document.
GOOD_SCORE = 0.5


class Condition(NamedTuple):
    """``statistic > cut``, or ``<=`` if not ``above``."""
    statistic: int
    cut: float
    above: bool


Rule = tuple[Condition, ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text; all are 0 for a null or an empty text."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = F.split(F.trim(text), "[ \\n\\t]+")
    count = F.size(words)

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / size

    lines = F.split(text, "\n")
    return {
        "log_length": F.log1p(F.length(text)),
        "word_length": F.length(text) / count,
        "distinct_words": F.when(F.length(text) > 0, F.size(F.array_distinct(words)) / count).otherwise(0.0),
        "distinct_lines": F.when(F.length(text) > 0, F.size(F.array_distinct(lines)) / F.size(lines)).otherwise(0.0),
        "upper_case": F.when(F.length(text) > 0, share("\\p{Lu}+")).otherwise(0.0),
        "digits": F.when(F.length(text) > 0, share("[0-9]+")).otherwise(0.0),
        "symbols": F.length(F.regexp_replace(text, "[\\p{L}\\p{N}\\s.,;:'\"()?-]+", "")) / size,
    }


def _grow(x: np.ndarray, cuts: list[np.ndarray], rows: np.ndarray, residual: np.ndarray, weight: np.ndarray,
          path: Rule, values: np.ndarray, rules: list[Rule]) -> None:
    """Split ``rows`` greedily; note each path and set the leaf values of a boosting step."""
    if path:
        rules.append(path)
    total, mass = residual[rows].sum(), weight[rows].sum()
    values[rows] = total / (mass + 1)
    if len(path) == DEPTH or len(rows) < 20:
        return
    best = (1e-3 + total**2 / (mass + 1), None)
    for j, own in enumerate(cuts):
        if not len(own):
            continue
        cell = np.searchsorted(own, x[rows, j])
        sums, masses = (np.cumsum(np.bincount(cell, v[rows], len(own) + 1))[:-1] for v in (residual, weight))
        counts = np.cumsum(np.bincount(cell, minlength=len(own) + 1))[:-1]
        gain = sums**2 / (masses + 1) + (total - sums)**2 / (mass - masses + 1)
        gain[(counts < 10) | (counts > len(rows) - 10)] = -1
        if gain.max() > best[0]:
            best = (gain.max(), (j, float(own[gain.argmax()])))
    if best[1]:
        j, cut = best[1]
        above = x[rows, j] > cut
        for side in (False, True):
            _grow(x, cuts, rows[above == side], residual, weight, (*path, Condition(j, cut, side)), values, rules)


def candidate_rules(x: np.ndarray, labels: np.ndarray) -> list[Rule]:
    """Distinct paths of boosted trees, each grown on a half of the sample."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 2)[1:-1])) for column in x.T]
    draw = np.random.default_rng(4)
    logits, rules = np.zeros(len(x)), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-logits))
        values = np.zeros(len(x))
        rows = np.flatnonzero(draw.random(len(x)) < 0.5)
        grown: list[Rule] = []
        _grow(x, cuts, rows, labels - p, p * (1 - p), (), values, grown)
        logits += 0.3 * values
        rules += grown
    return list(dict.fromkeys(tuple(sorted(rule)) for rule in rules))


def rule_matrix(x: np.ndarray, rules: list[Rule]) -> np.ndarray:
    return np.column_stack([np.logical_and.reduce([(x[:, c.statistic] > c.cut) == c.above for c in rule])
                            for rule in rules]).astype(float)


def sparse_weights(x: np.ndarray, labels: np.ndarray, penalty: float = 0.002, steps: int = 600) -> tuple[np.ndarray, float]:
    """L1-penalised logistic weights and intercept, by accelerated proximal gradient."""
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)
    x = np.column_stack([x, np.ones(len(x))])
    step = 4 / np.linalg.eigvalsh((x * balance[:, None]).T @ x)[-1]
    weights = ahead = np.zeros(x.shape[1])
    for i in range(steps):
        slope = x.T @ (balance * (1 / (1 + np.exp(-x @ ahead)) - labels))
        moved = ahead - step * slope
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step * penalty, 0)
        weights, ahead = moved, moved + i / (i + 3) * (moved - weights)
    return weights[:-1], float(weights[-1])


def compile_rules(rules: list[Rule], weights: np.ndarray, intercept: float, names: list[str]) -> Column:
    """The probability of the model as one column expression over named statistics."""
    logit = F.lit(intercept)
    for rule, weight in zip(rules, weights):
        if weight:
            holds = F.lit(True)
            for c in rule:
                holds &= F.col(names[c.statistic]) > c.cut if c.above else F.col(names[c.statistic]) <= c.cut
            logit += F.when(holds, float(weight)).otherwise(0.0)
    return 1 / (1 + F.exp(-logit))


def score_quality(documents: DataFrame, labels: DataFrame, column: str = "quality_score") -> DataFrame:
    """Add ``column`` (0 to 1) to every row; an equal-named column is replaced.

    Needs ``doc_id`` and ``text``, and ``labels`` with ``doc_id`` and
    ``quality``.  Rules come from up to ``TRAINING_TEXTS`` labelled texts of
    either class that aren't held out; without both classes every text gets
    the share of good ones (1 if there are no labels).
    """
    statistics = text_statistics(F.col("text"))
    names = [f"_statistic_{name}" for name in statistics]
    sample = (training_sample(documents.select("doc_id", "text"), labels, "quality", TRAINING_TEXTS)
              .select("doc_id", "label", *(c.cast("double") for c in statistics.values())).toPandas()
              .sort_values("doc_id").to_numpy(float))
    target, x = sample[:, 1], sample[:, 2:]
    if len(np.unique(target)) < 2:
        score = F.lit(float(target.mean()) if len(target) else 1.0)
    else:
        rules = candidate_rules(x, target)
        score = (compile_rules(rules, *sparse_weights(rule_matrix(x, rules), target), names) if rules
                 else F.lit(float(target.mean())))
    # A generator is a border for the optimizer: the statistics are computed once per
    # row, however many rules and later filters refer to them.
    once = F.inline(F.array(F.struct(*(c.alias(n) for n, c in zip(names, statistics.values())))))
    measured = documents.drop(column).select("*", once)
    return measured.withColumn(column, score).drop(*names)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with the held-out flag and the decision."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"))
