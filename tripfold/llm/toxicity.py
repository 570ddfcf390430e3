"""Toxicity scores from a small bidirectional recurrent network.

A text is read as words.  Each word enters the network as a vector of word
inputs (a hashed code and how strongly labelled toxic texts favour the word) and
character inputs (the same over its runs of three bytes).  Gated recurrent
units read windows of words in both directions, attention pools their states,
and a text scores as its most toxic window, so one insult in a long text counts.
Neighbouring windows overlap and together cover the whole text.

The labels belong to whole texts.  Training therefore starts from the window
with the strongest word evidence of each text and later takes the window that
the network itself scores highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.llm.labelled import held_out, training_sample
from tripfold.llm.words import Words, mix, pieces, split_words

WINDOW = 32
STRIDE = 24
HIDDEN = 8
CODE_BITS = 16
INPUTS = 2 * CODE_BITS + 4
GRAM_BUCKETS = 1 << 16
#: Labelled texts of either class that the network learns from.
TRAINING_TEXTS = 3000
#: Scores at or above this reject a document.
TOXIC_SCORE = 0.7
WINDOWS_AT_ONCE = 2048
WORDS_AT_ONCE = 16_384
TEXTS_AT_ONCE = 128
#: Bytes of text that are scored at once.
SCORED_AT_ONCE = 2 << 20

SEPARATORS = bytes(i for i in range(128) if not chr(i).isalnum())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _codes(hashes: np.ndarray) -> np.ndarray:
    """Hashed inputs: one sign per bit."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CODE_BITS // 8], axis=1)
    return bits.astype(np.float32) * 2 - 1


@dataclass
class Vocabulary:
    """Evidence of toxicity per word and per run of three bytes."""
    words: np.ndarray
    word_evidence: np.ndarray
    gram_evidence: np.ndarray

    def inputs(self, words: Words, chosen: np.ndarray) -> np.ndarray:
        """Input vectors of the chosen (distinct) words."""
        out = np.zeros((len(chosen), INPUTS), np.float32)
        for i in range(0, len(chosen), WORDS_AT_ONCE):
            self._fill(out[i:i + WORDS_AT_ONCE], words, chosen[i:i + WORDS_AT_ONCE])
        return out

    def _fill(self, out: np.ndarray, words: Words, chosen: np.ndarray) -> None:
        hashes = words.hashes[chosen]
        out[:, :CODE_BITS] = _codes(hashes)
        out[:, -4] = self.evidence(hashes)
        grams, first = word_grams(words, chosen)
        signs = np.add.reduceat(_codes(mix(grams.astype(np.uint64) + np.uint64(1))), first, axis=0)
        sizes = np.diff(np.append(first, len(grams)))
        out[:, CODE_BITS:2 * CODE_BITS] = signs / sizes[:, None]
        evidence = self.gram_evidence[grams]
        out[:, -3] = np.add.reduceat(evidence, first) / sizes
        out[:, -2] = np.minimum.reduceat(evidence, first)
        out[:, -1] = 1

    def evidence(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.word_evidence[at], np.float32(0))


def word_grams(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of three bytes of the chosen words, framed by blanks."""
    starts, sizes = words.starts[chosen], words.ends[chosen] - words.starts[chosen]
    first = np.cumsum(sizes) - sizes
    within = np.arange(sizes.sum()) - np.repeat(first, sizes)
    at = np.repeat(starts, sizes) + within
    here = words.data[at].astype(np.uint32)
    here |= np.where((here >= 65) & (here <= 90), np.uint32(32), np.uint32(0))
    before = np.where(within > 0, np.roll(here, 1), np.uint32(32))
    after = np.where(within < np.repeat(sizes, sizes) - 1, np.roll(here, -1), np.uint32(32))
    gram = (before << np.uint32(16)) | (here << np.uint32(8)) | after
    return (gram * np.uint32(2654435761)) >> np.uint32(16), first


def _log_odds(blocks: Iterator[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int) -> np.ndarray:
    """Smoothed log odds that a text holding an item is toxic, against any text.

    ``blocks`` gives texts and their items, every text in one block only.
    """
    found = np.zeros((2, size))
    for texts, items in blocks:
        pairs = np.unique(texts * size + items)
        for label in (0, 1):
            found[label] += np.bincount(pairs[labels[pairs // size] == label] % size, minlength=size)
    clean, toxic = (found[x] / max((labels == x).sum(), 1) + 1 / len(labels) for x in (0, 1))
    seen = found.sum(axis=0)
    return (np.log(toxic / clean) * seen / (seen + 5)).astype(np.float32)


def _windows(row_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end of the words to read, and row of every window."""
    counts = np.diff(row_starts)
    each = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
    rows = np.repeat(np.arange(len(counts)), each)
    nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    return row_starts[:-1][rows] + nth * STRIDE, row_starts[1:][rows], rows


def _positions(first: np.ndarray, end: np.ndarray, padding: int, of: np.ndarray) -> np.ndarray:
    """Input rows of whole windows; ``padding`` stands behind the end of a text."""
    at = first[:, None] + np.arange(WINDOW)
    return np.where(at < end[:, None], of[np.minimum(at, len(of) - 1)], padding)


class Network:
    """Gated recurrent units in two directions, attention pooling, one output."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        h = HIDDEN

        def matrix(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        self.weights = {"W": matrix(2, INPUTS, 3 * h) * 0.5, "U": matrix(2, h, 3 * h),
                        "attend": matrix(2 * h, 1) * 0.1, "out": matrix(2 * h, 1), "bias": np.zeros(1, np.float32)}
        self.scale = (1.0, 0.0)
        self._moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        self._steps = 0

    def project(self, inputs: np.ndarray) -> np.ndarray:
        """What every word adds to the gates in either direction; a last row for padding.

        Padding keeps the update gate shut, so states pass over it unchanged.
        """
        out = np.zeros((2, len(inputs) + 1, 3 * HIDDEN), np.float32)
        out[:, :-1] = inputs @ self.weights["W"]
        out[:, -1, :HIDDEN] = -30
        return out

    def forward(self, projected: np.ndarray, at: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Logits of windows given as rows ``at`` of ``projected``."""
        h, (n, length) = HIDDEN, at.shape
        states = np.zeros((length, n, 2 * h), np.float32)
        steps = []
        for way in (0, 1):
            state = np.zeros((n, h), np.float32)
            u = self.weights["U"][way]
            for t in range(length) if way == 0 else range(length - 1, -1, -1):
                x, back = projected[way][at[:, t]], state @ u
                gates = _sigmoid(x[:, :2 * h] + back[:, :2 * h])
                update, reset = gates[:, :h], gates[:, h:]
                new = np.tanh(x[:, 2 * h:] + reset * back[:, 2 * h:])
                if keep:
                    steps.append((way, t, state, update, reset, new, back[:, 2 * h:]))
                state = state + update * (new - state)
                states[t, :, way * h:(way + 1) * h] = state
        attention = (states @ self.weights["attend"])[:, :, 0]
        attention[(at == projected.shape[1] - 1).T] = -1e9
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", attention, states)
        logits = (pooled @ self.weights["out"])[:, 0] + self.weights["bias"][0]
        return logits, {"states": states, "steps": steps, "attention": attention, "pooled": pooled} if keep else {}

    def learn(self, inputs: np.ndarray, at: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of gradient descent (Adam) on the logistic loss of a batch."""
        h = HIDDEN
        logits, kept = self.forward(self.project(inputs), at, keep=True)
        wrong = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)[:, None]
        w, states, attention = self.weights, kept["states"], kept["attention"]
        gradient = {k: np.zeros_like(v) for k, v in w.items()}
        gradient["out"], gradient["bias"] = kept["pooled"].T @ wrong, wrong.sum(axis=0)
        pooled = wrong @ w["out"].T
        by_attention = np.einsum("nh,tnh->tn", pooled, states - kept["pooled"]) * attention
        gradient["attend"] = np.einsum("tn,tnh->h", by_attention, states)[:, None]
        by_state = attention[:, :, None] * pooled + by_attention[:, :, None] * w["attend"][:, 0]
        vectors = np.vstack([inputs, np.zeros((1, INPUTS), np.float32)])
        carried = {0: 0.0, 1: 0.0}
        for way, t, before, update, reset, new, back in reversed(kept["steps"]):
            into = by_state[t, :, way * h:(way + 1) * h] + carried[way]
            by_new = into * update * (1 - new * new)
            by_gates = np.hstack([into * (new - before) * update * (1 - update),
                                  by_new * back * reset * (1 - reset)])
            by_back = np.hstack([by_gates, by_new * reset])
            gradient["U"][way] += before.T @ by_back
            gradient["W"][way] += vectors[at[:, t]].T @ np.hstack([by_gates, by_new])
            carried[way] = into * (1 - update) + by_back @ w["U"][way].T
        self._steps += 1
        for k, g in gradient.items():
            mean, square = self._moments[k]
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            w[k] -= rate * (mean / (1 - 0.9**self._steps)) / (np.sqrt(square / (1 - 0.999**self._steps)) + 1e-8)


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    network: Network

    def logits(self, column: pa.Array) -> np.ndarray:
        """The highest window logit of every text; texts without words get minus infinity."""
        words = split_words(column, SEPARATORS)
        best = np.full(len(column), -np.inf, np.float32)
        distinct, where, of = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(distinct):
            projected = self.network.project(self.vocabulary.inputs(words, where))
            first, end, rows = _windows(words.row_starts)
            for i in range(0, len(first), WINDOWS_AT_ONCE):
                part = slice(i, i + WINDOWS_AT_ONCE)
                logits, _ = self.network.forward(projected, _positions(first[part], end[part], len(distinct), of))
                np.maximum.at(best, rows[part], logits)
        return best

    def scores(self, column: pa.Array) -> np.ndarray:
        slope, shift = self.network.scale
        return np.where(np.isneginf(best := self.logits(column)), 0.0, _sigmoid(slope * np.maximum(best, -1e3) + shift))


def train(texts: pa.Array, labels: np.ndarray, rounds: int = 3, epochs: int = 6) -> ToxicityModel:
    """Learn from whole texts with 0/1 labels.  Without both classes every score is 0."""
    words = split_words(texts, SEPARATORS)
    distinct, where, of = np.unique(words.hashes, return_index=True, return_inverse=True)
    counts = np.diff(words.row_starts)
    rows = np.repeat(np.arange(len(texts)), counts)
    network = Network()
    if len(np.unique(labels[counts > 0])) < 2:
        network.scale = (0.0, -30.0)
        return ToxicityModel(Vocabulary(np.zeros(1, np.uint64), np.zeros(1, np.float32),
                                        np.zeros(GRAM_BUCKETS, np.float32)), network)
    blocks = [slice(*words.row_starts[[i, min(i + TEXTS_AT_ONCE, len(texts))]])
              for i in range(0, len(texts), TEXTS_AT_ONCE)]

    def block_grams(block: slice) -> tuple[np.ndarray, np.ndarray]:
        grams, first = word_grams(words, np.arange(block.start, block.stop))
        return np.repeat(rows[block], np.diff(np.append(first, len(grams)))), grams.astype(np.int64)

    evidence = _log_odds(((rows[b], of[b]) for b in blocks), labels, len(distinct))
    gram_evidence = _log_odds(map(block_grams, blocks), labels, GRAM_BUCKETS)
    known = evidence != 0
    vocabulary = Vocabulary(distinct[known], evidence[known], gram_evidence)

    inputs = vocabulary.inputs(words, where)
    first, end, window_rows = _windows(words.row_starts)
    summed = np.append(0, np.cumsum(np.maximum(evidence[of], 0)))
    strength = summed[np.minimum(first + WINDOW, end)] - summed[first]
    draw = np.random.default_rng(2)
    for _ in range(rounds):
        order = np.lexsort((strength, window_rows))
        best = order[np.flatnonzero(np.diff(window_rows[order], append=-1))]
        clean = np.flatnonzero(labels[window_rows] == 0)
        chosen = np.concatenate([best, draw.choice(clean, min(len(best), len(clean)), replace=False)])
        for _ in range(epochs):
            draw.shuffle(chosen)
            for i in range(0, len(chosen), 256):
                part = chosen[i:i + 256]
                used, at = np.unique(_positions(first[part], end[part], len(distinct), of), return_inverse=True)
                padded = used[-1] == len(distinct)
                at = at.reshape(len(part), WINDOW)
                network.learn(inputs[used[:-1] if padded else used], at, labels[window_rows[part]], 0.01)
        projected = network.project(inputs)
        strength = np.concatenate([network.forward(projected, _positions(first[i:i + WINDOWS_AT_ONCE], end[
            i:i + WINDOWS_AT_ONCE], len(distinct), of))[0] for i in range(0, len(first), WINDOWS_AT_ONCE)])
    highest = np.full(len(texts), -np.inf)
    np.maximum.at(highest, window_rows, strength)
    network.scale = _calibrate(highest[counts > 0], labels[counts > 0])
    return ToxicityModel(vocabulary, network)


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn a text's highest window logit into a probability."""
    x = np.column_stack([logits, np.ones(len(logits))])
    fitted = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(x @ fitted)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-2])
        fitted -= np.linalg.solve(curve, x.T @ (p - labels) + 1e-2 * (fitted - [1.0, 0.0]))
    return float(fitted[0]), float(fitted[1])


def score_toxicity(documents: DataFrame, labels: DataFrame, column: str = "toxicity") -> DataFrame:
    """Add ``column`` (0 to 1) to every row of ``documents``; an equal-named column is replaced.

    Needs ``doc_id`` and ``text``, and ``labels`` with ``doc_id`` and ``toxic``.
    The network learns from up to ``TRAINING_TEXTS`` labelled texts of either
    class that aren't held out.  Null, empty and wordless texts score 0.
    """
    sample = training_sample(documents.select("doc_id", "text"), labels, "toxic", TRAINING_TEXTS).toArrow().sort_by("doc_id")
    text = sample.column("text").combine_chunks()
    model = train(text, sample.column("label").to_numpy().astype(np.int64))
    rest = [c for c in documents.columns if c != column]
    names = [*rest, column]
    kind = documents.select(*rest).schema.add(column, "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most_bytes=SCORED_AT_ONCE):
            scores = pa.array(model.scores(batch.column("text")).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names)

    return documents.select(*rest).mapInArrow(score, kind)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the held-out flag and the decision."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))
