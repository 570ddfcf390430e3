"""Spelling variants: words one typing error apart, grouped under their commonest form.

The words of one length form a trie, kept as a distributed table of edges.  A
word starts at the node of its own first half and walks down level by level: a
join takes each state (word, position, node, errors so far) along the edges of
its node, and at most one edge may differ.  States that reach the end with one
error are neighbours.  Errors in the first half are found in the same way from
the end, in tries of reversed words, so no walk starts at a crowded root.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfold.session import storage_root

LETTERS = r"[A-Za-zÀ-ÿ]"
#: Levels of one letter at the end of a word; before them each level is as long as all after it.
SINGLE_LETTERS = 8
NODE = ["size", "backward", "node"]


def text_words(documents: DataFrame, shortest: int = 1) -> DataFrame:
    """``(doc_id, word)`` for every run of at least ``shortest`` letters in ``text``.

    A-Z are lower-cased.  Null and empty texts have no words.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0)))
    only_ascii = F.length("run") == F.octet_length("run")
    lower = F.when(only_ascii, F.lower("run")).otherwise(
        F.translate("run", string.ascii_uppercase, string.ascii_lowercase))
    return documents.select("doc_id", run.alias("run")).select("doc_id", lower.alias("word"))


def _levels(longest: int) -> list[tuple[int, int]]:
    """Letters left before and after each level that words up to ``longest`` letters need."""
    left = list(range(SINGLE_LETTERS + 1))
    while left[-1] < (longest + 1) // 2:
        left.append(2 * left[-1])
    return [(far, near) for near, far in zip(left, left[1:]) if near < (longest + 1) // 2][::-1]


def _walk(states: DataFrame, edges: DataFrame, letters: int) -> DataFrame:
    """Take every state along the edges of its node that leave it with one error at most."""
    shorter = F.length("word") > F.col("size")
    own = F.substring("word", F.col("position") + 1, F.lit(letters))
    one_more = F.substring("word", F.col("position") + 1, F.lit(letters + 1))
    exact = F.col("label") == own
    replaced = ~shorter & (F.col("label") > own) & (F.levenshtein("label", own, 1) == 1)
    left_out = shorter & (F.levenshtein("label", one_more, 1) == 1)
    error = F.when(exact, 0).when((F.col("errors") == 0) & (replaced | left_out), 1)
    return (states.join(edges, NODE).withColumn("error", error).where("error IS NOT NULL")
            .select("word", (F.col("position") + letters + F.when(shorter, F.col("error")).otherwise(0)).alias("position"),
                    "size", "backward", F.concat("node", "label").alias("node"),
                    (F.col("errors") + F.col("error")).alias("errors")))


def near_words(words: DataFrame, longest: int) -> DataFrame:
    """``(word, near)`` for every two of ``words`` that one letter inserted, deleted or replaced makes equal.

    ``words`` holds distinct words of up to ``longest`` letters in ``word``;
    every pair is returned both ways round.  Each pair is looked for from one
    side only: from the longer word, or from the one whose letter comes first.
    """
    both = (words.select("word", F.lit(False).alias("backward"))
            .union(words.select(F.reverse("word"), F.lit(True))).withColumn("length", F.length("word")))
    states = None
    for far, near in _levels(longest):
        def taking_part(size: Column) -> Column:
            half = F.floor((size + F.when(F.col("backward"), 0).otherwise(1)) / 2)
            return half > near

        def node(size: Column) -> Column:
            return F.substring("word", F.lit(1), size - far)

        length = F.col("length")
        edges = both.where(taking_part(length)).select(
            length.alias("size"), "backward", node(length).alias("node"),
            F.substring("word", length - far + 1, F.lit(far - near)).alias("label")).distinct()
        sizes = F.explode(F.array(length, length - 1)).alias("size")
        size = F.col("size")
        starting = (both.select("word", "backward", sizes)
                    .where(taking_part(size) & (F.floor((size + F.when(F.col("backward"), 0).otherwise(1)) / 2) <= far))
                    .select("word", (size - far).alias("position"), "size", "backward", node(size).alias("node"),
                            F.lit(0).alias("errors")))
        states = _walk(starting if states is None else states.union(starting), edges, far - near)
    if states is None:
        return words.select("word", F.col("word").alias("near")).limit(0)
    ends = states.where((F.col("errors") == 1) | (F.length("word") > F.col("size")))

    def forward(text: str) -> Column:
        return F.when(F.col("backward"), F.reverse(text)).otherwise(F.col(text))

    found = ends.select(forward("word").alias("word"), forward("node").alias("near"))
    return found.union(found.select("near", "word")).distinct()


def spelling_forms(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Group the spellings of each word under the form that is much more frequent.

    ``words`` holds a row per occurrence of ``word``; null words are ignored, and
    an empty table gives an empty one.  Words with ``shortest`` letters and
    ``least`` occurrences or more take part.  Returns ``word``, ``n`` (its
    occurrences), ``n_near`` (words one error away), ``form`` (the most frequent
    of them, if it is at least ``ratio`` times as frequent; ties go to the
    smallest), ``form_n``, and ``root``: the last form on the way from word to
    form, or the word itself.
    """
    storage_root(words.sparkSession)  # names a checkpoint folder in local sessions
    counts = (words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
              .where(F.col("n") >= least).checkpoint())
    longest, largest = counts.agg(F.max(F.length("word")), F.max("n")).first()
    near = near_words(counts, longest or 0).join(counts.select(F.col("word").alias("near"), "n"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    forms = counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")).checkpoint()

    # Each form is ``ratio`` times as frequent as the one before, which bounds the way to the last.
    steps = int(math.log(max(largest or 1, 1), ratio)) + 1
    onward = forms.where("form IS NOT NULL").select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(steps - 1):
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
