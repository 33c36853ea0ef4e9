"""The document operators against brute force, on small tables built here.

All texts, credentials included, are made up for the tests."""

import os
import random
import re
import time
from array import array
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seqalert.llm import block_naming, packing, quality_classifier, quality_rules, secret_ledger, simhash
from seqalert.llm.storage import stored, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string"
FAKE_KEY = "AKIA" + "ABCDEFGHIJ234567"


def documents(spark, texts):
    """Documents with odd rows: nulls, empty texts and a column whose name the operators use."""
    rows = [(i, t, None if i % 5 == 0 else "en", "web" if i % 3 else None, len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n_words, vocabulary=300):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


TEXTS = [None, "", "a", "a", "A", "a ", prose(1, 400), prose(1, 400), prose(1, 400) + " more", prose(2, 3000), " \n\t"]


def test_exact_duplicates(spark):
    docs = documents(spark, TEXTS)
    # Tiny blocks and a two-bit bucket force deep pairing and crowded buckets.
    for options in ({}, {"block_bytes": 64, "bucket_bits": 2}):
        got = {r.doc_id: r for r in block_naming.exact_duplicates(docs, **options).collect()}
        assert len(got) == len(TEXTS)
        for i, text in enumerate(TEXTS):
            same = [j for j, other in enumerate(TEXTS) if (other or "") == (text or "")]
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
            assert got[i].text_sha256 == sha256((text or "").encode()).hexdigest()
    assert block_naming.exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    texts = TEXTS + [prose(3, 500)[:-n or None] for n in range(0, 40, 4)] + [prose(n, 9) for n in range(20)]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [simhash.text_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    assert [(f"{p:016x}", r) for p, r in zip(prints, root)] == [
        (got[i].fingerprint, got[i].component_id) for i in range(len(texts))]
    assert simhash.near_duplicates(documents(spark, []).limit(0)).count() == 0


def test_tiles_lose_no_pair(spark):
    rng = np.random.default_rng(3)
    bits = np.unique(np.concatenate([rng.integers(-2**63, 2**63, 5), (1 << rng.integers(0, 62, (300, 3))).sum(axis=1)]))
    want = {(int(a), int(b)) for a in bits for b in bits if a < b and (int(a) ^ int(b)) & (2**64 - 1)
            and ((int(a) ^ int(b)) & (2**64 - 1)).bit_count() <= 2}
    nodes = spark.createDataFrame([(int(b),) for b in bits], "bits long")
    for tile in (7, 2048):
        assert {tuple(r) for r in simhash.close_pairs(nodes, 2, tile).collect()} == want


def test_quality_rules_judge_by_what_is_usual(spark):
    texts = [prose(n, 60) for n in range(300)] + ["#| " * 3 + prose(9, 10), prose(5, 60).replace(" ", " #$# "),
                                                  (prose(6, 9) + " ") * 9, "x", None, ""]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in quality_rules.adaptive_verdicts(docs).collect()}
    assert all(got[n].kept for n in range(300)) and not any(got[n].kept for n in range(300, 306))
    assert got[301].n_symbols == 59 * 3 and not got[301].base_failed
    assert got[302].n_repeat_words == got[302].n_words == 81 and got[302].base_failed
    assert quality_rules.adaptive_verdicts(docs.limit(0)).count() == 0


def test_small_sources_are_judged_by_their_own_texts(spark):
    tables = [" ".join(f"w{n}x{k}" + " |" * (k % 10 < 4) for k in range(60)) for n in range(99)]
    docs = documents(spark, [prose(n, 60) for n in range(400)] + tables) \
        .withColumns({"lang": F.lit("en"), "source": F.when(F.col("doc_id") < 400, "prose").otherwise("tables")})
    assert all(r.kept for r in quality_rules.adaptive_verdicts(docs).collect())


def test_text_measures_equal_plain_loops(spark):
    rng = random.Random(4)
    pieces = ["a", "b", "ü", "x|", "#", "<c>", "\u00a0", " ", " ", "\t", "\n", "\n", "\r\n", "\x1c", "\v"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([3, 40, 400]))) for _ in range(120)] + [None, "", " \n "]
    rows = quality_rules.adaptive_verdicts(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_sources_of_different_habits_have_different_limits(spark):
    """Words of nine characters are usual in one source and far outside of the other."""
    def words(seed, low, high):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(low, high))) for _ in range(50))

    texts = [words(n, 3, 5) for n in range(150)] + [words(n, 3, 15) for n in range(150)] + [words(1, 9, 9), words(2, 9, 9)]
    docs = documents(spark, texts).withColumns({"lang": F.lit("en"), "source": F.when(
        (F.col("doc_id") < 150) | (F.col("doc_id") == 300), "short").otherwise("mixed")})
    kept = {r.doc_id: r.kept for r in quality_rules.adaptive_verdicts(docs).collect()}
    assert [n for n, stays in kept.items() if not stays] == [300]


def test_dropping_copies_judges_each_text_of_a_shared_id(spark):
    rows = [(1, "same"), (2, "same"), (1, "other"), (3, None), (4, ""), (2, "same")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("group_size", F.lit("a column of its own"))
    kept = block_naming.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "other"), (2, "same"), (2, "same"), (4, "")]


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["good", "fine", "the", "of"] if n % 2 else ["junk", "buy", "the", "of"], k=30))
             for n in range(400)] + [None, ""]
    labels = spark.createDataFrame([(n, n % 2, 0) for n in range(400)], "doc_id long, quality int, toxic int")
    rows = quality_classifier.scored(documents(spark, texts), labels).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert held and all(crc32(str(r.doc_id).encode()) % 5 == 0 for r in held)
    assert sum(r.predicted == r.doc_id % 2 for r in held) >= 0.95 * len(held)
    unlabelled = quality_classifier.scored(documents(spark, texts), labels.limit(0)).collect()
    assert {r.score for r in unlabelled} == {0.5}


def test_secret_ledger_scans_each_text_once(spark, tmp_path):
    text = f"é password = hunter22 {FAKE_KEY} " + "ab12" * 6
    docs, ledger = documents(spark, [text, text, "nothing", None, ""]), str(tmp_path / "ledger")
    first = {r.doc_id: r for r in secret_ledger.secret_report(docs, ledger).collect()}
    assert first[0].spans == first[1].spans == "assign:2:21,access:22:42,hex:43:67"
    assert first[0].base_sha256 == sha256(first[0].spans.encode()).hexdigest()
    assert [first[n].spans for n in (2, 3, 4)] == ["", "", ""]
    scanned = spark.read.parquet(ledger).count()
    assert scanned == 3
    again = secret_ledger.secret_report(docs.union(documents(spark, ["new"])), ledger).count()
    assert again == 6 and spark.read.parquet(ledger).count() == scanned + 1
    clean = {r.doc_id: r for r in secret_ledger.without_secrets(docs, ledger).collect()}
    assert clean[0].text == "é [secret] [secret] [secret]" and clean[0].n_chars == len(clean[0].text)
    assert clean[2].text == "nothing" and clean[3].text is None


def test_each_version_of_a_document_is_masked_by_its_own_findings(spark, tmp_path):
    texts = [f"first {FAKE_KEY}", f"a later version {FAKE_KEY} end", "nothing to hide in this version at all", None]
    versions = documents(spark, texts).withColumn("doc_id", F.lit(7).cast("long"))
    clean = secret_ledger.without_secrets(versions, str(tmp_path / "ledger"))
    assert {(r.text, r.n_chars) for r in clean.collect()} == {
        (t, len(t or "")) for t in ["first [secret]", "a later version [secret] end", texts[2], None]}
    assert clean.count() == 4


def test_cutting_stock_uses_every_item_once():
    rng = random.Random(2)
    # Items up to a third of a sequence can fill sequences almost without padding.
    demand = {rng.randrange(1, 22): rng.randrange(1, 500) for _ in range(40)}
    used = dict.fromkeys(demand, 0)
    sequences = 0
    for copies, pattern in packing.cutting_stock(demand, 64):
        assert sum(size * n for size, n in pattern.items()) <= 64
        sequences += copies
        for size, n in pattern.items():
            used[size] += copies * n
    assert used == demand
    assert sequences <= 1.02 * sum(s * n for s, n in demand.items()) / 64 + len(demand)


needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_tokenizer
def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    docs = documents(spark, TEXTS + ["  double  spaces and\nlines ", "x<|endoftext|>y"])
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = packing.packed_documents(docs).collect()
    for i, text in enumerate(r.text for r in docs.orderBy("doc_id").collect()):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        pieces = sorted((r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows if r.doc_id == i)
        assert [p[0] for p in pieces] == list(np.cumsum([0] + [p[1] for p in pieces])[:-1])
        assert all(p == (p[0], p[1], crc32(ids[p[0]:p[0] + p[1]].tobytes()), len(ids)) for p in pieces)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    assert packing.packed_documents(docs.limit(0)).count() == 0


@needs_tokenizer
def test_words_in_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 60)
    encoder = packing.WordwiseEncoder(tokenizer_file("byte_bpe_50k.json"))
    sent, tokenizer = [], encoder.tokenizer

    class Counting:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

        def encode(self, text, **options):
            return tokenizer.encode(text, **options)

    encoder.tokenizer = Counting()
    for call in range(8):
        texts = ["common words stay\n" + " ".join(f"w{call}x{n}" for n in range(40)), "it's\tcommon\nstay end\n", "a\u00a0b c"]
        for text, ids in zip(texts, encoder(pa.array(texts))):
            assert list(array("I", ids)) == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(text.count(" words") for text in sent) == 1
    assert len(sent) < 8 * 40 / 4


@needs_tokenizer
def test_pipeline_keeps_one_document_of_each_group(spark, tmp_path):
    good = [prose(n, 80) for n in range(60)]
    documents(spark, good + [good[0], good[1] + "!", None]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, 1, 0) for n in range(60)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 60 in kept and 0 not in kept and set(range(2, 60)) <= kept


@needs_tokenizer
def test_pipeline_result_makes_padded_training_rows(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = [prose(n, 80 * n) for n in range(1, 12)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, 1, 0) for n in range(11)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    rows = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    assert rows and all(len(ids) == 2048 for ids in rows.values())
    found = {}
    for r in packed.orderBy("doc_id", "start").collect():
        found.setdefault(r.doc_id, []).extend(rows[r.sequence_id][r.offset:r.offset + r.length].tolist())
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert found == {n: tokenizer.encode(t, add_special_tokens=False).ids + [1] for n, t in enumerate(texts)}


@needs_tokenizer
def test_token_ids_are_kept_compressed_until_they_are_placed(spark, monkeypatch):
    from tokenizers import Tokenizer

    kept = []
    monkeypatch.setattr(packing, "stored", lambda df, name: kept.append((name, stored(df, name))) or kept[-1][1])
    texts = [None, "", *(prose(n, 700 * n) for n in range(1, 9))]
    rows = packing.packed_pieces(documents(spark, texts)).collect()
    tokenizer, found = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert len(r.ids) == 4 * r.length
        found.setdefault(r.doc_id, []).extend(array("I", bytes(r.ids)))
    assert found == {n: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for n, t in enumerate(texts)}
    size = dict(kept)["token-pieces"].agg(F.sum(F.octet_length("ids"))).first()[0]
    assert size < 2 * sum(r.length for r in rows)


def test_few_rows_to_drop_or_mask_shuffle_no_texts(spark, tmp_path):
    texts = [prose(n, 50) for n in range(30)]
    docs = stored(documents(spark, [*texts, texts[0], f"key {FAKE_KEY}"]), "texts")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for kept, n in ((block_naming.without_duplicates(docs), 31), (simhash.without_near_duplicates(docs), 31),
                        (secret_ledger.without_secrets(docs, str(tmp_path / "ledger")), 32)):
            plan = kept._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
            assert kept.count() == n
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_sequences_are_padded_except_at_a_power_of_two(spark):
    rows = [(n, 0, n, array("I", range(1, n + 1)).tobytes()) for n in range(1, 9)]
    packed = spark.createDataFrame(rows, "sequence_id long, offset long, length long, ids binary")
    assert {r.n_tokens: list(array("I", bytes(r.ids))) for r in packing.sequences(packed, 8).collect()} == {
        n: [*range(1, n + 1)] + [0] * (8 - n if n not in (1, 2, 4, 8) else 0) for n in range(1, 9)}


def test_short_texts_leave_little_padding(spark):
    pieces = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit(0).alias("start"), F.lit(9).alias("length"),
                                      F.lit("x").alias("rank"), F.lit("y").alias("kind"))
    packed = packing.pack(pieces)
    assert packed.select("rank", "kind").distinct().collect() == [("x", "y")]
    packed = packed.agg(F.countDistinct("sequence_id"), F.sum("length")).first()
    assert packed[1] == 45_000 and packed[0] * 2048 * 0.95 < 45_000


@needs_tokenizer
def test_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    encode, tokenizer = packing.WordwiseEncoder(path), Tokenizer.from_file(path)
    texts = ["One, two. Two, one!? one.", "a été. Été; x1, 3. '. it's. dots... ...", "a <|endoftext|>. b<|endoftext|>, c",
             "tab\t. a \n, b", "日本。 日本, ﬁ. \u0378.", "a  b . , !", "", None, " ", "a", " a", "a ", "\n b c", "a\n b"]
    for _ in range(2):
        got = [list(array("I", ids)) for ids in encode(pa.array(texts))]
        assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert encode(pa.array([], pa.string())) == []


@needs_tokenizer
def test_encoder_encodes_words_at_line_breaks_together():
    encode = packing.WordwiseEncoder(tokenizer_file("byte_bpe_50k.json"))
    tokenizer, single = encode.tokenizer, []

    class Watched:
        encode_batch_fast = staticmethod(tokenizer.encode_batch_fast)

        def encode(self, text, **options):
            single.append(text)
            return tokenizer.encode(text, **options)

    texts = [f"one{'x' * n}.\nTwo three,\n\nfour\r\nfive\n" for n in range(50)]
    encode.tokenizer = Watched()
    assert encode(pa.array(texts)) == [array("I", tokenizer.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
    assert not single
    texts = ["a\n\n<|endoftext|>b c", "a\n <|endoftext|>"]
    assert encode(pa.array(texts)) == [array("I", tokenizer.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]


@needs_tokenizer
def test_encoder_remembers_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 100)
    encode = packing.WordwiseEncoder(tokenizer_file("byte_bpe_50k.json"))
    for n in range(5):
        text = " ".join(f"w{i}x common" for i in range(60 * n, 60 * n + 90))
        assert encode(pa.array([text])) == [array("I", encode.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()]
        assert len(encode.words) <= 100 + 91 and len(encode.ends) == len(encode.words) + 1


def test_a_million_characters_are_scanned_in_seconds():
    began = time.monotonic()
    token = "eyJ" + "a" * 30 + ".b.c"  # made up
    text = "eyJ" * 400_000 + " " + token
    assert ("json_web_token", 1_200_001, 1_200_001 + len(token)) in secret_ledger.find_secrets(text)
    assert time.monotonic() - began < 10
