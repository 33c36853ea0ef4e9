"""Phrase counts and rankings against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from seqalert.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def by_plain_counting(rows, least, top):
    counts, totals, result = {}, Counter(), []
    for _, text, lang, *_ in rows:
        f = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            f.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                   for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return result


def made_up(seed, n):
    rng = random.Random(seed)
    words = ["Alpha", "beta", "gamma", "Delta", "été", "ÉTÉ", "of", "the", "x#y", "日本", " "]
    ends = [" ", " ", " ", " ", "\t ", ", ", ".", "\r\n", "  "]
    rows = [(i, "".join(rng.choice(words[:rng.randrange(2, 12)]) + rng.choice(ends) for _ in range(rng.randrange(60))),
             rng.choice(["en", "de", None]), "x", 1) for i in range(n)]
    return rows + [(0, None, "en", "x", 1), (0, "", None, "x", 1), (1, "the of the of " * 40, "en", "x", 1), (1, "?!", "fr", "x", 1)]


@pytest.mark.parametrize("shards", [1, 3])
def test_equal_to_plain_counting(spark, shards):
    rows = made_up(shards, 120)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    # Small batches, and so few places that many phrases share one.
    options = {"shards": shards, "batch_bytes": 2000, "places": 64 if shards > 1 else 1 << 20}
    got = sorted(map(tuple, collocations.collocations(docs, least=12, top=50, **options).collect()))
    assert got == sorted(by_plain_counting(rows, 12, 50))


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([(1, None, None, "x", 1)], SCHEMA)).count() == 0
