"""The prefix trie against a plain walk over small tables. All turns are made up for the tests."""

import random
from hashlib import sha256
from zlib import crc32

from seqalert.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, words string, part long"


def trie_by_walk(rows):
    convs = {}
    for conv_id, turn, role, text, *_ in rows:
        convs.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(v)] for c, v in convs.items()}
    members = {}
    for c in turns:
        h = crc32(str(c).encode()) % 4
        rebuilt = turns.get(c - c % 20, [])[:h] + turns[c][h:]
        for depth in range(len(rebuilt) + 1):
            members.setdefault(tuple(rebuilt[:depth]), []).append((c, depth == len(rebuilt)))
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}

    def totals(p):
        below = [totals(q) for q in children[p]]
        own = (len(members[p]) - 1) * len(p[-1][1].split()) if p else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    return {(min(members[p])[0], len(p), min(members[p[:-1]])[0] if p else None, len(members[p]), len(children[p]), *totals(p),
             sha256(",".join(str(c) for c, end in sorted(members[p]) if end).encode()).hexdigest()) for p in members}


def made_up(seed, n_convs, longest):
    rng = random.Random(seed)
    rows = []
    for c in rng.sample(range(3 * n_convs), n_convs):
        for turn in range(rng.randrange(1, longest)):
            rows.append((c, rng.choice([turn, turn, turn, None]), rng.choice(["user", "model", None]),
                         rng.choice(["hello there", "yes", "", None, "a\tb  c"]), "x", 1))
    return rows + rows[:5]


def test_trie_equals_walk(spark, monkeypatch):
    chain = [(900, t, "user", f"turn {t}", "x", 1) for t in range(70)] + [(901, t, "user", f"turn {t}", "x", 1) for t in range(55)]
    for block, rows in ((4096, made_up(1, 60, 7)), (16, made_up(2, 25, 4) + chain)):
        monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
        monkeypatch.setattr(prefix_trie, "RANGE_IDS", block)
        docs = spark.createDataFrame(rows, SCHEMA)
        got = prefix_trie.prefix_trie(*prefix_trie.with_shared_openings(prefix_trie.numbered_turns(docs))).collect()
        assert len(got) == len(set(got))
        assert set(map(tuple, got)) == trie_by_walk(rows)


def test_no_conversations(spark):
    docs = spark.createDataFrame([(None, 1, "user", "no number", "x", 1)], SCHEMA)
    assert prefix_trie.prefix_trie(*prefix_trie.with_shared_openings(prefix_trie.numbered_turns(docs))).count() == 0
