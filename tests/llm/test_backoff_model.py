"""The tables give the scores of a plain-Python model, whose probabilities sum to one."""

import random
from collections import Counter
from math import log10
from zlib import crc32

import pytest

from seqalert.llm.backoff_model import good_turing_discounts, scored


def plain_model(texts):
    pairs = Counter(p for t in texts for p in zip(["."] + t, t + ["."]))
    words = Counter()
    for (_, w), n in pairs.items():
        words[w] += n
    total = sum(words.values())
    kept = good_turing_discounts(Counter(pairs.values()))

    def single(w):
        return (words[w] + 1) / (total + len(words) + 1)

    def p(h, w):
        row = {b: n for (a, b), n in pairs.items() if a == h}
        if not row:
            return single(w)
        left = sum(n * (1 - kept[n - 1]) for n in row.values() if n <= 5)
        lent = 0 if left > 1e-9 else 1
        if w in row:
            return row[w] * (kept[row[w] - 1] if row[w] <= 5 else 1) / (sum(row.values()) + lent)
        return (left + lent) / (sum(row.values()) + lent) * single(w) / (1 - sum(map(single, row)))

    return words, single, p


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(40)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (n + 1) for n in range(40)], k=rng.randrange(40))) for _ in range(150)]
    rows = list(enumerate(texts + ["W1 \n new\tword", "", None])) + [(500, "w1 w2 " * 300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, word string")
    tokens = {i: (t or "").lower().split() for i, t in rows}
    held = {i: crc32(str(i).encode()) % 7 == 2 for i in tokens}
    words, single, p = plain_model([t for i, t in tokens.items() if not held[i]])
    for h in ["w0", "w5", ".", "never"]:
        assert sum(p(h, w) for w in [*words, "unknown"]) == pytest.approx(1)
    got = scored(docs).collect() + scored(docs.repartition(5), chunk_bytes=2000, range_words=100).collect()
    assert len(got) == 2 * len(rows)
    for r in got:
        t = tokens[r.doc_id] + ["."]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(t), sum(words.values()))
        assert r.n_known == sum(w in words for w in t)
        assert r.base_score == pytest.approx(sum(log10(single(w)) for w in t))
        assert r.score == pytest.approx(sum(log10(p(h, w)) for h, w in zip(["."] + t, t)))


def test_empty_table(spark):
    assert scored(spark.createDataFrame([], "doc_id long, text string")).count() == 0
