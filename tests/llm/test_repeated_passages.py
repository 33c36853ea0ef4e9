"""Removal of repeated passages against brute force. All texts are made up for the tests."""

import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqalert.llm.repeated_passages import Chunk, Probes, without_repeats
from seqalert.llm.word_codes import numbered, packed

SCHEMA = "doc_id long, text string, chunk long, words string, lang string"


def by_brute_force(rows, window):
    seen, result = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i:i + window])
            if passage in seen:
                gone.update(range(i, i + window))
            seen.add(passage)
        result[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return result


def made_up(seed, n):
    rng = random.Random(seed)
    passages = [[f"p{k}w{i}" for i in range(rng.randrange(8, 50))] for k in range(6)]
    rows = []
    for i in rng.sample(range(5 * n), n):
        words = []
        for _ in range(rng.randrange(6)):
            passage = rng.choice(passages)
            words += passage[rng.randrange(5):] if rng.random() < 0.6 else [f"w{rng.randrange(900)}" for _ in range(rng.randrange(40))]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words), 1, "x", "en"))
    rows += [(-1, None, 1, "x", "en"), (-2, "", 1, "x", "en"), (-3, " \n", 1, "x", "en"), (-4, "la " * 70, 1, "x", "en")]
    return rows + [(10_000 + i, rows[0][1], 1, "x", "en") for i in range(30)]


@pytest.mark.parametrize("chunk_bytes, range_words", [(24_000_000, 1_000_000), (3000, 200)])
def test_equal_to_brute_force(spark, chunk_bytes, range_words):
    for window, rows in ((20, made_up(1, 80)), (7, made_up(2, 40))):
        docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
        found = without_repeats(docs, window, chunk_bytes, range_words)
        gone = F.expr("aggregate(removed, 0, (n, s) -> n + s.end - s.start)")
        got = {r[0]: tuple(r[1:]) for r in found.select("doc_id", "n_words", gone, "text").collect()}
        assert got == by_brute_force(rows, window)


def test_rows_that_share_an_id_and_none(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, passage, 1, "x", "en"), (1, passage, 1, "x", "en"), (None, "a b", 1, "x", "en")], SCHEMA)
    assert sorted(r.text for r in without_repeats(docs).collect()) == ["", "a b", passage]
    assert without_repeats(docs.limit(0)).count() == 0


def test_windows_of_a_chunk_take_few_bytes_a_word():
    n = 300_000
    codes, words = numbered(" ".join(f"w{w}" for w in np.random.default_rng(1).integers(0, 5000, n)).encode())
    chunk = Chunk([1], *packed(codes, words))
    tracemalloc.start()
    try:
        assert len(Probes(chunk, 10).messages(chunk, 10, 0)) == 1
        assert tracemalloc.get_traced_memory()[1] < 70 * n
    finally:
        tracemalloc.stop()
