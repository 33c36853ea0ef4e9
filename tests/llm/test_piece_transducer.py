"""Ids equal those of the sentencepiece library, and decode to the text."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seqalert.llm import piece_transducer
from seqalert.llm.piece_transducer import PieceTransducer, encoded
from seqalert.llm.storage import tokenizer_file

sentencepiece = pytest.importorskip("sentencepiece")
if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)
MODEL = tokenizer_file("piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)
TRANSDUCER = PieceTransducer(MODEL)


@settings(max_examples=600, deadline=None)
@given(st.one_of(st.text(max_size=40), st.text("abcdeinorstth .,1\n", max_size=60), st.text(" a", max_size=60)))
def test_ids_equal_the_library(text):
    ids = TRANSDUCER.encode(text)
    assert list(ids) == LIBRARY.encode(text)
    assert TRANSDUCER.decode(ids) == text.replace("▁", " ")


def test_long_words_and_prose():
    for text in ["internationalisation " * 50, "a" * 3000, "xyz" * 700, " " * 1000, "Ünïcödé — naïve café 東京 🙂"]:
        assert list(TRANSDUCER.encode(text)) == LIBRARY.encode(text)


def test_many_texts_at_once_equal_single_ones():
    texts = ["one two", None, "", " ", "two  spaces", " one", "two ", "a▁b one", "one\ntwo one", "é 東京 🙂", "one"]
    for some in (texts, texts[3:], texts[:0], texts[1:3]):
        assert [list(ids) for ids in TRANSDUCER.encode_all(pa.array(some, pa.string()))] == [LIBRARY.encode(t or "") for t in some]


def test_new_words_of_known_parts_weigh_few_arcs(monkeypatch):
    rng, weighed = random.Random(1), []
    transducer = PieceTransducer(MODEL)
    monkeypatch.setattr(transducer, "_finite", lambda *pair, known=transducer._finite: weighed.append(pair) or known(*pair))
    words = ["".join(rng.choices(["th", "in", "er", "on", "ou", "at"], k=6)) for _ in range(20_000)]
    transducer.encode(" ".join(words[:10_000]))
    weighed.clear()
    transducer.encode(" ".join(words[10_000:]))
    assert len(weighed) < 10_000


def test_states_beyond_the_limit_are_forgotten(monkeypatch):
    monkeypatch.setattr(piece_transducer, "STATES", 20)
    transducer = PieceTransducer(MODEL)
    text = "internationalisation of thermodynamics " * 3 + "x1y2z3" * 50
    assert list(transducer.encode(text)) == LIBRARY.encode(text)
    assert len(transducer.states) <= 21


def test_table_with_odd_rows(spark):
    rows = [(1, "a b", 7), (1, "a b", 7), (2, None, 7), (3, "", 7), (4, "▁", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = sorted((r.doc_id, r.ids, r.n_tokens, r.lossless) for r in encoded(docs, MODEL).collect())
    ids = LIBRARY.encode("a b")
    assert got == [(1, ids, 2, True), (1, ids, 2, True), (2, [], 0, True), (3, [], 0, True),
                   (4, LIBRARY.encode("▁"), len(LIBRARY.encode("▁")), False)]
    assert encoded(docs.limit(0), MODEL).count() == 0
