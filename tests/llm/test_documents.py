"""Operators on document tables, over small made-up rows with odd cases."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tripfold.llm import pseudo_likelihood
from tripfold.llm.fingerprints import GRAM, WINDOW, fingerprint_documents, likeness, winnow
from tripfold.llm.mixing import BLOCK_ROWS, mix_sources, schedule
from tripfold.llm.near_duplicates import BLOCK_MEMBERS, near_duplicate_groups, split_members
from tripfold.llm.packing import best_fit_decreasing, pack_documents
from tripfold.llm.pseudo_likelihood import OWN_TOKENS, TOKENS, score_documents
from tripfold.llm.quality_rules import score_quality
from tripfold.llm.subwords import MODEL_FILE, PieceModel, decode_ids, encode_texts
from tripfold.llm.toxicity import score_toxicity
from tripfold.llm.words import split_words

SCHEMA = "doc_id long, text string, source string, ids string, decoded string, component string"


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names clash with results."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, "x", None, "y") for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdeno") for _ in range(draw.randint(1, 6))) for _ in range(count)]


def shingles(text):
    split = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    split = [w for w in split if w]
    if len(split) < 5:
        return {tuple(split)} if split else set()
    return {tuple(split[i:i + 5]) for i in range(len(split) - 4)}


def test_near_duplicate_groups_equal_all_pairs(spark):
    texts = [None, "", "  ", "one", "ONE", "two words", "two words"]
    for seed in range(12):
        base = words(seed, 40 + 30 * seed)
        for edits in range(8):
            changed = list(base)
            for at in random.Random(100 * seed + edits).sample(range(len(base)), edits):
                changed[at] = "changed" + str(edits)
            texts.append(" ".join(changed))
    texts.append(" ".join(words(99, 60_000)))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
             for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_members_of_large_buckets_meet_all_but_their_own_component(spark):
    """A bucket with one crowded component, one with many small ones, and a small bucket."""
    buckets = {1: [0] * 5000 + list(range(1, 31)), 2: [i // 2 for i in range(3000)], 3: [0, 0, 1]}
    rows = [(i, component, 0, band) for band, components in buckets.items() for i, component in enumerate(components)]
    mixed = spark.createDataFrame(rows, "doc_id long, component long, nth int, band long")
    for band, components in buckets.items():
        dealt = split_members(mixed.where(f"band = {band}")).toPandas()
        parts = -(-len(components) // BLOCK_MEMBERS) + 1
        assert len(dealt) <= (len(components) + 30 * parts if band != 2 else len(components) * parts)
        met = np.zeros((len(components), len(components)), int)
        for _, block in dealt.groupby("block"):
            ids, part = block["doc_id"].to_numpy(), block["part"].to_numpy()
            apart = part[:, None] != part if (block["part"] != block["other"]).all() else True
            met[np.ix_(ids, ids)] += np.broadcast_to(apart, (len(ids), len(ids)))
        unlinked = np.array(components)[:, None] != np.array(components)
        assert (met[unlinked] == 1).all()


def test_subword_ids_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(1)
    texts = [None, "", " ", " " * 40, "a  b", "\n é\t", "日本語 🙂", "x" * 500, "same", "same",
             *("".join(draw.choice("abe tin  \n") for _ in range(80)) for _ in range(60)), " ".join(words(3, 20_000))]
    rows = decode_ids(encode_texts(documents(spark, texts))).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [library.encode(t or "") for t in texts]
    assert [r.decoded for r in rows] == [t or "" for t in texts]
    ids, offsets = PieceModel(path).encode(pa.array(["▁ stays ▁"]))
    assert PieceModel(path).decode(ids, offsets) == ["▁ stays ▁"]


def test_long_unbroken_words_have_the_ids_of_the_library():
    """Words made up for the test: long runs, repeated patterns and random letters."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), PieceModel(path)
    draw = random.Random(3)
    texts = ["=" * 100_000, "ab" + "x" * 5001 + "tion" + "=" * 3003 + "in" * 2000, "ha" * 3000 + "aha" * 2001,
             "x" * 193 + " " + "y" * 192 + " " + "ab" * 300, "日本語" * 700, "".join(draw.choices("etaoin", k=30_001)),
             "".join(draw.choice("._-x") * draw.randint(1, 300) for _ in range(40))]
    ids, offsets = model.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [library.encode(t) for t in texts]


def test_winnowing_keeps_window_minima_and_finds_shared_passages(spark):
    text = " ".join(words(5, 300))
    hashes, positions = winnow(text)
    assert np.all(np.diff(positions) > 0) and np.diff(positions).max() <= WINDOW
    passage = text[200:200 + GRAM + WINDOW - 1]
    assert set(winnow("zzz " + passage + " yyy")[0].tolist()) & set(hashes.tolist())
    assert likeness(np.unique(hashes), np.unique(winnow(" ".join(words(6, 300)))[0])) < 0.1
    rows = fingerprint_documents(documents(spark, [None, "", "short", text, text])).orderBy("doc_id").collect()
    assert [len(r.hashes) for r in rows[:3]] == [0, 0, 1] and rows[3].hashes == rows[4].hashes


def test_mix_places_every_row_once_and_keeps_shares(spark):
    sources = ["big"] * 4000 + ["small"] * 500 + [None] * 20 + ["other"] * 7
    rows = mix_sources(documents(spark, ["t"] * len(sources), sources), {"big": 1.0, "small": 1.0}, 0.1).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(sources)))
    assert len({r.mix_position for r in rows}) == len(rows)
    assert all(r.mix_release <= r.mix_slot < r.mix_deadline for r in rows)
    early = [r.source for r in rows if r.mix_position < 40 * BLOCK_ROWS]
    assert abs(early.count("big") - early.count("small")) <= 2 * BLOCK_ROWS


def test_mix_stays_within_a_block_of_the_weights_to_its_end():
    """300 sources of unequal size and weight; most run out on the way, and the others share their part."""
    draw = random.Random(8)
    blocks = {f"s{i}": int(10 ** draw.uniform(0, 3)) for i in range(300)}
    weights = {source: draw.uniform(0.01, 5) for source in blocks}
    planned = schedule(blocks, weights)
    assert sorted(np.concatenate([times[0] for times in planned.values()])) == list(range(sum(blocks.values())))
    placed, ideal = dict.fromkeys(blocks, 0), dict.fromkeys(blocks, 0.0)
    owner = {slot: source for source, times in planned.items() for slot in times[0].tolist()}
    for slot in range(len(owner)):
        placed[owner[slot]] += 1
        left = 1.0
        while left > 1e-9 and (flowing := [s for s in blocks if ideal[s] < blocks[s] - 1e-9]):
            total = sum(weights[s] for s in flowing)
            step = min(left, *((blocks[s] - ideal[s]) * total / weights[s] for s in flowing))
            for source in flowing:
                ideal[source] += step * weights[source] / total
            left -= step
        if slot % 7 == 0:
            assert max(abs(placed[s] - ideal[s]) for s in blocks) < 1.001


def test_mix_keeps_columns_with_names_of_its_own_steps(spark):
    docs = spark.createDataFrame([(None, None, 1, "a", 2, 3, 4), (7, "x", 1, "a", 2, 3, 4)],
                                 "doc_id long, source string, row int, group string, chunk int, `order` int, kept int")
    rows = mix_sources(docs, {"x": 1.0}).collect()
    assert sorted(tuple(r)[2:7] for r in rows) == [(1, "a", 2, 3, 4)] * 2 and len({r.mix_position for r in rows}) == 2


def test_packed_sequences_hold_every_document_exactly(spark):
    texts = [None, "", "a few words", "a few words", *(" ".join(words(i, 5 * i)) for i in range(60)),
             " ".join(words(7, 9000))]
    found: dict[int, dict[int, list[int]]] = {}
    for row in pack_documents(documents(spark, texts), sequence=256).collect():
        ids, positions = (np.frombuffer(x, "<u2") for x in (row.ids, row.positions))
        assert len(ids) == len(positions) == row.segment_ends[-1] <= 256
        for doc, at, low, high in zip(row.doc_ids, row.doc_offsets, [0, *row.segment_ends], row.segment_ends):
            assert positions[low:high].tolist() == list(range(high - low))
            found.setdefault(doc, {})[at] = ids[low:high].tolist()
    joined = {doc: [i for at in sorted(parts) for i in parts[at]] for doc, parts in found.items()}
    assert set(joined) == set(range(len(texts))) and joined[0] == joined[1] and len(joined[0]) == 1
    assert joined[2] == joined[3] and all(ids[-1] == joined[0][0] for ids in joined.values())


def test_best_fit_takes_the_tightest_room():
    assert best_fit_decreasing([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    draw = random.Random(2)
    lengths = [draw.randint(1, 50) for _ in range(300)]
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 50) - n)
    packed = best_fit_decreasing(lengths, 50)
    assert sorted(50 - sum(lengths[i] for i in p) for p in packed) == sorted(rooms)


def test_classifiers_learn_from_labels_and_handle_odd_texts(spark):
    """Insults and shouting here are made up for the test."""
    texts, labels = [], []
    for i in range(900):
        text, toxic, good = words(i, 80), i % 3 == 0, i % 4 > 0
        if toxic:
            text[i % 70] = "blockhead"
            text[(7 * i) % 70] = "nitwit!"
        joined = " ".join(text)
        texts.append(joined if good else joined.upper() + "!!!" * 30)
        labels.append((i, int(toxic), int(good)))
    texts += [None, "", "...", "word " * 20_000]
    docs = documents(spark, texts)
    known = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    from tripfold.llm.labelled import held_out
    for scored, column, label in ((score_toxicity(docs, known), "toxicity", "toxic"),
                                  (score_quality(docs, known), "quality_score", "quality")):
        rows = scored.withColumn("held_out", held_out()).join(known, "doc_id", "left").collect()
        assert len(rows) == len(texts) and all(0 <= r[column] <= 1 for r in rows)
        right = [(r[column] >= 0.5) == (r[label] == 1) for r in rows if r.held_out and r[label] is not None]
        assert sum(right) > 0.95 * len(right)


def test_pseudo_likelihood_prefers_texts_like_the_corpus(spark):
    texts = ["the cat sat on the mat and the dog lay by the door " * 5] * 300 + [" ".join(words(1, 60)), None, ""]
    rows = score_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].mean_log_likelihood > rows[300].mean_log_likelihood + 1
    assert [(r.n_tokens, r.log_likelihood, r.mean_log_likelihood) for r in rows[301:]] == [(0, 0.0, None)] * 2


def test_pseudo_likelihood_keeps_columns_with_names_of_its_own_steps(spark):
    docs = spark.createDataFrame([("rare red apple rare", 1, "a", 2.0, 3)], "text string, key int, KEY_ string, common double, rare_log int")
    row = score_documents(docs).first()
    assert tuple(row)[:5] == ("rare red apple rare", 1, "a", 2.0, 3) and row.n_tokens == 4


def test_pseudo_likelihood_learns_from_words_at_all_places(spark):
    """Eight words that always stand together: their frequencies alone give each a chance of one in eight."""
    texts = ["start here red apple then it all ends"] * 40_000
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    assert score_documents(docs).first().log_likelihood > 8 * np.log(1 / 8) / 2


def test_pseudo_likelihood_tells_rare_words_apart(spark):
    """More words than have tokens of their own; two of the rare ones share a token."""
    def token(word):
        return int(split_words(pa.array([word])).hashes[0] % np.uint64(TOKENS - OWN_TOKENS))

    unseen = next(f"zq{i}" for i in range(100_000) if token(f"zq{i}") == token("seldom"))
    common = " ".join(f"w{i}" for i in range(OWN_TOKENS))
    texts = [f"w1 w2 {unseen} w3 w4", *["w1 w2 seldom w3 w4"] * 20, *[common] * 30]
    rows = score_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert rows[1].log_likelihood - rows[0].log_likelihood == pytest.approx(np.log(20), abs=1e-3)
    assert rows[1].log_likelihood == pytest.approx(5 * rows[1].mean_log_likelihood)
    assert len({round(r.log_likelihood, 6) for r in rows[1:21]}) == 1


@pytest.mark.parametrize("most", [0, 40, OWN_TOKENS + 100])
def test_pseudo_likelihood_does_not_depend_on_the_words_that_tasks_list(spark, monkeypatch, most):
    """Word counts that tasks hold and counts that are joined give the same scores."""
    texts = [" ".join(f"w{i}" for i in range(k, OWN_TOKENS + 300, k)) for k in (1, 2, 3, 5, 3)] + [None, "w1 w2"]
    want = score_documents(documents(spark, texts)).orderBy("doc_id").collect()
    monkeypatch.setattr(pseudo_likelihood, "LISTED_WORDS", most)
    least, hashes, logs = pseudo_likelihood.listed_counts(pseudo_likelihood.word_counts(documents(spark, texts)))
    assert len(hashes) == len(logs) <= most and (logs >= np.log(least)).all()
    got = score_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [r.n_tokens for r in want]
    assert [r.log_likelihood for r in got] == pytest.approx([r.log_likelihood for r in want], rel=1e-5)


@pytest.mark.parametrize("apply", [
    near_duplicate_groups, encode_texts, fingerprint_documents, pack_documents, score_documents,
    lambda d: mix_sources(d, {"a": 1.0}),
    lambda d: score_toxicity(d, d.selectExpr("doc_id", "1 AS toxic")),
    lambda d: score_quality(d, d.selectExpr("doc_id", "1 AS quality"))])
def test_empty_tables_give_empty_results(spark, apply):
    assert apply(documents(spark, ["x"]).limit(0)).count() == 0
