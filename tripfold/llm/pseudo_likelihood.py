"""Document scores from a masked window network.

A small network predicts each word from the two words on either side of it.
Summed over a document, the log-probabilities of its words given their
neighbours are its pseudo-likelihood.

Frequent words have tokens of their own, rare ones share tokens by hash.  A rare
word has its token's probability times its share of the token's occurrences, so
unusual words score lower than common ones however large the vocabulary is.  The
output is a softmax over classes of tokens and one over the class's tokens.
The network is trained where the data is: each task goes over the positions of
all its documents, and the results are averaged, weighted by positions, in
groups of tasks before they reach the driver.  The rounds divide the positions
among them, so every word is learned from once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.llm.words import pieces, split_words
from tripfold.session import new_run_dir

CLASSES = 64
TOKENS = CLASSES * CLASSES
#: Words with a token of their own; the others share the remaining tokens, a power of two.
OWN_TOKENS = 3072
WIDTH = 16
AROUND = (-2, -1, 1, 2)
#: Times the tasks' networks are averaged; each round trains on its share of all positions.
ROUNDS = 2
RATE = 0.1
BATCH = 8192
#: Networks averaged by one task.
FAN_IN = 32
#: Most words whose counts every task holds; the counts of all others are joined.
LISTED_WORDS = 1 << 18

Weights = dict[str, np.ndarray]
SHAPES = {"words": (TOKENS + 1, WIDTH), "places": (len(AROUND), WIDTH), "shift": (WIDTH,),
          "classes": (CLASSES, WIDTH), "class_bias": (CLASSES,), "tokens": (TOKENS, WIDTH), "token_bias": (TOKENS,)}


def word_counts(documents: DataFrame) -> DataFrame:
    """``hash`` and ``count`` of every distinct word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            hashes, counts = np.unique(split_words(batch.column("text")).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["hash", "count"])

    return (documents.select("text").mapInArrow(count, "hash long, count long")
            .groupBy("hash").agg(F.sum("count").alias("count")))


def find(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted hash is in the sorted ``hashes``, and whether it is there."""
    if not len(hashes):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return at, hashes[at] == wanted


def listed_counts(counts: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The most frequent words, at most ``LISTED_WORDS``: their least count, sorted hashes and log counts.

    The list ends between two steps of counts, so that words need not be ranked.
    """
    step = F.floor(F.log2("count") * 8)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("count").alias("least")).collect()
    least, room = np.iinfo(np.int64).max, LISTED_WORDS
    for row in sorted(steps, reverse=True):
        room -= row.words
        if room < 0:
            break
        least = row.least
    listed = counts.where(F.col("count") >= int(least)).toArrow()
    hashes = listed.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return int(least), hashes[order], np.log(listed.column("count").to_numpy()[order])


class Tokenizer:
    """Turns words into tokens, the most frequent words into the smallest."""

    def __init__(self, frequent: np.ndarray):
        self.order = np.argsort(frequent)
        self.hashes = frequent[self.order]

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        shared = OWN_TOKENS + (hashes % np.uint64(TOKENS - OWN_TOKENS)).astype(np.int64)
        if not len(self.hashes):
            return shared
        at, found = find(self.hashes, hashes)
        return np.where(found, self.order[at], shared)

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of all rows, the neighbours of each, the first token of each row, and the words' hashes."""
        words = split_words(column)
        tokens, starts = self.tokens(words.hashes), words.row_starts
        row = np.repeat(np.arange(len(column)), np.diff(starts))
        around = np.full((len(tokens), len(AROUND)), TOKENS)
        for i, step in enumerate(AROUND):
            here, there = slice(max(-step, 0), max(len(row) - max(step, 0), 0)), slice(max(step, 0), len(row) + min(step, 0))
            around[here, i] = np.where(row[here] == row[there], tokens[there], TOKENS)
        return tokens, around, starts, words.hashes


def initial_weights(token_counts: np.ndarray) -> Weights:
    """Random inputs; output biases start at the tokens' frequencies."""
    draw = np.random.default_rng(6)
    weights = {k: (0.1 * draw.standard_normal(shape)).astype(np.float32) for k, shape in SHAPES.items()}
    weights["places"][:] = 1
    weights["token_bias"][:] = np.log(token_counts + 1)
    weights["class_bias"][:] = np.log((token_counts + 1).reshape(CLASSES, CLASSES).sum(axis=1))
    return weights


def log_probabilities(w: Weights, tokens: np.ndarray, around: np.ndarray,
                      gradient: Weights | None = None) -> np.ndarray:
    """Log-probability of each token given its neighbours; adds to ``gradient`` if given.

    Tokens are sorted by class, so that one product covers all tokens of a class.
    ``scores`` holds both softmaxes, over classes and over the tokens of a class.
    Their inputs end with a 1, which the biases are multiplied by.
    """
    order = np.argsort((tokens // CLASSES).astype(np.uint8), kind="stable")
    tokens, places = tokens[order], np.ascontiguousarray(around.take(order, axis=0).T)
    chosen = np.stack(np.divmod(tokens, CLASSES))
    hidden = np.tanh(sum((w["words"] * place).take(near, axis=0) for near, place in zip(places, w["places"]))
                     + w["shift"])
    inputs = np.ones((WIDTH + 1, len(tokens)), np.float32)
    inputs[:WIDTH] = hidden.T
    by_token = np.column_stack((w["tokens"], w["token_bias"]))
    ends = np.searchsorted(chosen[0], np.arange(CLASSES + 1))
    groups = [(slice(ends[k], ends[k + 1]), slice(k * CLASSES, (k + 1) * CLASSES)) for k in np.flatnonzero(np.diff(ends))]

    scores = np.empty((2, CLASSES, len(tokens)), np.float32)
    by_class, within = scores
    np.matmul(np.column_stack((w["classes"], w["class_bias"])), inputs, out=by_class)
    for rows, own in groups:
        np.matmul(by_token[own], inputs[:, rows], out=within[:, rows])
    scores -= scores.max(axis=1, keepdims=True)
    at = np.arange(2)[:, None], chosen, np.arange(len(tokens))
    found = scores[at]
    np.exp(scores, out=scores)
    total = scores.sum(axis=1)
    result = np.empty(len(tokens), np.float32)
    result[order] = (found - np.log(total)).sum(axis=0)
    if gradient is None:
        return result

    scores /= total[:, None]
    scores[at] -= 1
    slopes = by_class @ inputs.T
    gradient["classes"] += slopes[:, :WIDTH]
    gradient["class_bias"] += slopes[:, WIDTH]
    back = by_class.T @ w["classes"]
    for rows, own in groups:
        slopes = within[:, rows] @ inputs[:, rows].T
        gradient["tokens"][own] += slopes[:, :WIDTH]
        gradient["token_bias"][own] += slopes[:, WIDTH]
        back[rows] += within[:, rows].T @ w["tokens"][own]
    back *= 1 - hidden * hidden
    gradient["shift"] += back.sum(axis=0)
    columns, words = (x.T.astype(np.float64, order="C") for x in (back, w["words"]))
    slopes = np.zeros_like(words)
    for i, near in enumerate(places):
        by_word = np.stack([np.bincount(near, column, TOKENS + 1) for column in columns])
        gradient["places"][i] += np.einsum("wn,wn->w", by_word, words)
        slopes += by_word * w["places"][i][:, None]
    gradient["words"] += slopes.T
    return result


def learn(weights: Weights, squares: Weights, tokens: np.ndarray, around: np.ndarray) -> None:
    """One step of gradient descent with a rate per weight."""
    gradient = {k: np.zeros_like(v) for k, v in weights.items()}
    log_probabilities(weights, tokens, around, gradient)
    for k, g in gradient.items():
        g /= len(tokens)
        squares[k] += g * g
        weights[k] -= RATE * g / (np.sqrt(squares[k]) + 1e-6)


def _flat(weights: Weights) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in SHAPES])


def _shaped(flat: np.ndarray) -> Weights:
    ends = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])
    return {k: x.reshape(s).copy() for (k, s), x in zip(SHAPES.items(), np.split(flat, ends[:-1]))}


def _mean(table: pa.Table) -> pa.Table:
    sizes = table.column("positions").to_numpy().astype(np.float64)
    total = np.zeros(sum(int(np.prod(s)) for s in SHAPES.values()))
    for size, network in zip(sizes, table.column("network")):
        total += size * np.frombuffer(network.as_py(), np.float32)
    mean = (total / sizes.sum()).astype(np.float32)
    return pa.table({"task": [table.column("task")[0].as_py() // FAN_IN], "positions": [int(sizes.sum())],
                     "network": pa.array([mean.tobytes()], pa.binary())})


def train_round(documents: DataFrame, tokenizer: Tokenizer, weights: Weights, first: int) -> Weights:
    """Train from ``weights`` in every task and average, on every ``ROUNDS``-th position from ``first``."""
    schema = "positions long, network binary"

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {k: v.copy() for k, v in weights.items()}
        squares = {k: np.full_like(v, 1e-4) for k, v in weights.items()}
        seen = 0
        for batch in pieces(batches):
            tokens, around, starts, _ = tokenizer.read(batch.column("text"))
            nth = np.arange(len(tokens)) - np.repeat(starts[:-1], np.diff(starts))
            chosen = np.flatnonzero(nth % ROUNDS == first)
            np.random.default_rng(first).shuffle(chosen)
            for i in range(0, len(chosen), BATCH):
                learn(own, squares, tokens[chosen[i:i + BATCH]], around[chosen[i:i + BATCH]])
            seen += len(chosen)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([_flat(own).tobytes()], pa.binary())],
                                             ["positions", "network"])

    networks = documents.select("text").mapInArrow(train, schema).withColumn(
        "task", F.shiftright(F.monotonically_increasing_id(), 33))
    for _ in range(2):
        networks = networks.groupBy(F.floor(F.col("task") / FAN_IN)).applyInArrow(
            _mean, "task long, positions long, network binary")
    left = networks.toArrow()
    return _shaped(np.frombuffer(_mean(left).column("network")[0].as_py(), np.float32)) if left.num_rows else weights


def unused_name(name: str, columns: list[str]) -> str:
    """``name``, made longer until none of ``columns`` has it, whatever the case."""
    taken = {column.lower() for column in columns}
    while name in taken:
        name += "_"
    return name


def rare_word_logs(documents: DataFrame, known: np.ndarray, counts: DataFrame, key: str, rare_log: str) -> DataFrame:
    """``rare_log``, the summed log counts of the rare words of every text, by ``key``, a hash of the text.

    Rare are words whose hashes are not in the sorted ``known``; ``counts`` has
    them all.  A text sends each of its rare words once, with the number of
    times it has it.  Equal texts have one key.  Each marks its first rare word,
    which tells how many texts a sum over their words covers.
    """
    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = split_words(batch.column("text"))
            at = np.flatnonzero(~find(known, words.hashes)[1])
            row = np.searchsorted(words.row_starts, at, side="right") - 1
            hashes = words.hashes[at].view(np.int64)
            order = np.lexsort((hashes, row))
            row, hashes = row[order], hashes[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
            at = np.flatnonzero(new)
            times, row = np.diff(at, append=len(row)), row[at]
            first = np.diff(row, prepend=-1) > 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), pa.array(hashes[at]), pa.array(times), pa.array(first)],
                ["key", "hash", "times", "first"])

    return (documents.select("text", F.xxhash64("text").alias("key"))
            .mapInArrow(rare, "key long, hash long, times long, first boolean").join(counts, "hash")
            .groupBy(F.col("key").alias(key))
            .agg((F.sum(F.col("times") * F.log("count")) / F.count_if("first")).alias(rare_log)))


def score_documents(documents: DataFrame) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (summed) and ``mean_log_likelihood`` to every row.

    Needs ``text``.  The network learns from the same documents.  Null, empty
    and wordless texts have no tokens, a sum of 0 and a null mean.  Columns of
    these names are replaced.
    """
    folder = new_run_dir(documents.sparkSession, "pseudo-likelihood")
    word_counts(documents).write.parquet(f"{folder}/words")
    counts = documents.sparkSession.read.parquet(f"{folder}/words")
    frequent = counts.orderBy(F.desc("count"), "hash").limit(OWN_TOKENS).toArrow()
    shared = F.pmod("hash", F.lit(TOKENS - OWN_TOKENS)).cast("int")
    rare = counts.groupBy(shared.alias("token")).agg(F.sum("count").alias("count")).toArrow()
    tokenizer = Tokenizer(frequent.column("hash").to_numpy().view(np.uint64))
    token_counts = np.zeros(TOKENS)
    token_counts[:frequent.num_rows] = frequent.column("count").to_numpy()
    np.add.at(token_counts, OWN_TOKENS + rare.column("token").to_numpy(), rare.column("count").to_numpy())
    own = tokenizer.hashes % np.uint64(TOKENS - OWN_TOKENS)
    np.subtract.at(token_counts, OWN_TOKENS + own.astype(np.int64), token_counts[tokenizer.order])
    shared_logs = np.zeros(TOKENS)
    shared_logs[OWN_TOKENS:] = np.log(np.maximum(token_counts[OWN_TOKENS:], 1))
    least, listed, listed_logs = listed_counts(counts)
    weights = initial_weights(token_counts)
    for i in range(ROUNDS):
        weights = train_round(documents, tokenizer, weights, i)

    added = ["n_tokens", "log_likelihood", "mean_log_likelihood"]
    rest = [c for c in documents.columns if c not in added]
    key, rare_log, common = (unused_name(name, documents.columns) for name in ("key", "rare_log", "common"))
    keyed = documents.select(*rest, F.xxhash64("text").alias(key))
    kind = keyed.select("*").schema.add("n_tokens", "long").add(common, "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            tokens, around, starts, hashes = tokenizer.read(batch.column("text"))
            found = np.concatenate([np.zeros(1), *(log_probabilities(weights, tokens[i:i + BATCH], around[i:i + BATCH])
                                                   for i in range(0, len(tokens), BATCH))])
            found[1:] -= shared_logs[tokens]
            rare = np.flatnonzero(tokens >= OWN_TOKENS)
            at, known = find(listed, hashes[rare])
            found[1 + rare[known]] += listed_logs[at[known]]
            sums = np.diff(np.cumsum(found)[starts])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.diff(starts)), pa.array(sums)], kind.names)

    total = F.col(common) + F.coalesce(rare_log, F.lit(0.0))
    known = np.union1d(listed, tokenizer.hashes)
    unlisted = rare_word_logs(documents, known, counts.where(F.col("count") < least), key, rare_log)
    return (keyed.mapInArrow(score, kind).join(unlisted, key, "left")
            .select(*rest, "n_tokens", total.alias("log_likelihood"),
                    F.when(F.col("n_tokens") > 0, total / F.col("n_tokens")).alias("mean_log_likelihood")))


def pseudo_likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_documents(documents).drop("text")
