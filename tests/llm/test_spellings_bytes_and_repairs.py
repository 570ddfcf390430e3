"""Spelling variants, byte-pair ids and conversation repair, over small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripfold.llm import byte_pairs, spelling
from tripfold.llm.turn_repair import cheapest_edits, repair_conversations
from tripfold.llm.words import slices


def errors_of(word: str, letters: str) -> set[str]:
    """Every text that one letter inserted, deleted or replaced makes of ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def test_spellings_equal_brute_force(spark):
    """Words made up for the test: crowded short ones, and some very long ones."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(400)]
    long = "".join(draw.choices("ab", k=3000))
    words += [long, long[:10] + long[11:], long[:2000] + "c" + long[2001:], long + "a", "a" * 40, "a" * 41, "b" + "a" * 40]
    words += ["stone"] * 1200 + ["stonn"] * 110 + ["stnn"] * 11 + ["snn", "stome"]
    rows = spark.createDataFrame([(w,) for w in [*words, None, None]], "word string")
    n = Counter(words)
    letters = set("".join(n))
    near = {w: errors_of(w, letters) & set(n) if len(w) < 100 else
            {v for v in n if abs(len(v) - len(w)) < 2 and v != w and v in errors_of(w, letters)} for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    found = spelling.spelling_forms(rows, shortest=1, least=1).collect()
    assert len(found) == len(n)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == {
        w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert root("snn") == "stone"


def test_no_words_have_no_spellings(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (3, "12 .. abc"), (4, "ÄRGER Straße")],
                                      "doc_id long, text string")
    assert {tuple(r) for r in spelling.text_words(documents, 4).collect()} == {(4, "Ärger"), (4, "straße")}
    assert spelling.spelling_forms(spelling.text_words(documents.where("doc_id < 4"), 7)).count() == 0


def test_byte_pairs_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    draw = random.Random(3)
    texts = ["", "it's  two\n\n spaces ", "<|endoftext|>a<|endoftext|> b", "x" * 200_000, " " * 5000, "naïve 漢字 🙂​\x00",
             *["".join(draw.choices("ab é9'st\t\n.🙂", k=60)) for _ in range(200)], "same", "same"]
    rows = spark.createDataFrame([(i, text, "kept") for i, text in enumerate([*texts, None])],
                                 "doc_id long, text string, ids string")
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(rows.withColumnRenamed("ids", "decoded2"))).orderBy("doc_id")
    for row, text in zip(found.collect(), [*texts, ""], strict=True):
        assert row.ids == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text and row.decoded2 == "kept"
    assert byte_pairs.encode_texts(rows.limit(0)).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    model = byte_pairs._model(None)
    text = "some words,  and\n\n more 'ssss of them " * 20
    whole = byte_pairs.EncodedWords(model).encode(text).tolist()
    monkeypatch.setattr(byte_pairs, "CHARS_AT_ONCE", 7)
    assert byte_pairs.EncodedWords(model).encode(text).tolist() == whole
    assert model.decode(whole) == text


def plain_edits(symbols: str) -> tuple[int, str]:
    """Cheapest edits by trying all of them, turn by turn."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    @lru_cache(None)
    def rest(at: int, last: str, added: int) -> tuple[int, str]:
        found = [(0, "")] if at == len(symbols) and last in ("", "a") else []

        def edit(letter: str, cost: int, *state) -> None:
            more, letters = rest(*state)
            found.append((cost + more, letter + letters))

        for role in after[last].keys() - {"s"}:
            if added < 3:
                edit("I", 5, at, role, added + 1)
            if at < len(symbols) and symbols[at] != "x":
                edit("R", 6 if symbols[at].isupper() else 1, at + 1, role, 0)
        if at < len(symbols):
            edit("D", 2, at + 1, last, 0)
            if symbols[at].lower() in after[last]:
                edit("K", 5 if symbols[at].isupper() else 0, at + 1, symbols[at].lower(), 0)
        return min(found, default=(1000, ""))

    return rest(0, "", 0)


def test_edits_are_the_cheapest():
    draw = random.Random(8)
    for _ in range(1500):
        symbols = "".join(draw.choice("suaoSUAOx") * draw.choice([1, 1, 2, 5]) for _ in range(draw.randint(0, 6)))
        assert cheapest_edits(symbols)[:2] == plain_edits(symbols), symbols


def test_a_very_long_run_is_repaired():
    cost, letters, _ = cheapest_edits("u" * 300_001)
    assert cost == 150_000 + 2 and len(letters) == 300_001


def test_conversations_are_repaired(spark):
    """Turns made up for the test."""
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
             (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 7, "assistant", "Two!  "), (2, None, "assistant", None),
             (3, 0, "user", "How much is"), (3, 1, "assistant", "Ten."), (4, None, None, "\t"), (5, 1, "user", "Anyone?")]
    schema = "conv_id long, turn long, role string, text string"
    rows = spark.createDataFrame(turns, schema).withColumn("at", F.lit("clashing name"))
    found = {r.conv_id: r for r in repair_conversations(rows).collect()}
    summary = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in found.items()}
    assert summary == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 0, 1, 4, "DKDK"), 3: (0, 0, 0, 1, 0, 4, "DD"),
                       4: (0, 1, 0, 0, 0, 2, "D"), 5: (0, 0, 0, 0, 0, 2, "D")}
    assert [tuple(t) for t in found[2].repaired] == [("user", "One."), ("assistant", "Two!  ")]
    assert found[5].repaired == []
    assert repair_conversations(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("symbols, letters", [("u", "D"), ("uaua", "KKKK"), ("uauau", "KKKKD"), ("uua", "DKK"), ("ouas", "DKKD")])
def test_small_repairs(symbols, letters):
    assert cheapest_edits(symbols)[1] == letters


def test_rows_are_handled_in_slices_of_bounded_size():
    rows = pa.RecordBatch.from_pydict({"size": [4, 4, None, 4, 30, 1, 1]})
    parts = [part.column("size").to_pylist() for part in slices(iter([rows, rows.slice(0, 0)]), lambda b: b.column("size"), 10)]
    assert parts == [[4, 4, None], [4], [30, 1, 1]]
