"""Secret scanning with a ledger of what has been scanned.

Every version of every document is addressed by the SHA-256 of its text. The
ledger, a Parquet table, holds one row for each text and rule version already
scanned. A run scans only the pairs that are missing, appends them, and joins
the findings back to all documents with that text: copies are scanned once,
and a later run over a grown table reads only what is new.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqalert.llm.storage import stored, table
from seqalert.runtime import broadcast_if_small, new_work_dir, path_exists

# kind: pattern, group whose length counts, least length, case ignored. The
# order breaks ties between findings that start at the same character.
RULES = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, False),
    "hex": (r"[0-9a-f]+", 0, 24, False),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 40, False),
    "github": (r"gh[pousr]_[A-Za-z0-9]+", 0, 40, False),
    "slack": (r"xox[abprs]-[A-Za-z0-9-]+", 0, 20, False),
    # Starting only where a word does, it reads every word once.
    "json_web_token": (r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30, False),
}
BASE_KINDS = ["assign", "access", "hex"]
SPANS = "array<struct<kind: string, start: int, end: int>>"
MASK = "[secret]"
TEXTS_AT_ONCE = 1000


def rules_version(rules: dict = RULES) -> str:
    """A name that changes whenever a rule does."""
    return sha256(repr(list(rules.items())).encode()).hexdigest()[:16]


def find_secrets(text: str | None, rules: dict = RULES) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each finding by start, then by order of rules.

    Positions count characters. Matches of a kind are taken from left to right
    without overlap, and those shorter than the rule's least length dropped.
    """
    found = []
    for order, (kind, (pattern, group, least, any_case)) in enumerate(rules.items()):
        for m in re.finditer(pattern, text or "", re.ASCII | (re.IGNORECASE if any_case else 0)):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan_history(docs: DataFrame, ledger_path: str) -> DataFrame:
    """``doc_id``, ``blob`` and ``spans`` of every row, scanning only new texts.

    ``ledger_path`` is a folder on storage that all executors share; it is
    created by the first run. Null texts count as empty and have no findings.
    """
    spark, version = docs.sparkSession, rules_version()
    blobs = stored(docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob")), "blobs")
    unseen = blobs.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    known = path_exists(spark, ledger_path)
    if known:
        seen = spark.read.parquet(ledger_path).filter(F.col("rules") == version)
        unseen = unseen.join(seen, "blob", "left_anti")

    kinds = pa.schema([("blob", pa.string()), ("rules", pa.string()), ("spans", pa.list_(pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(
                (batch["blob"].to_pylist(), [version] * len(spans), spans), kinds)], schema=kinds)
        pa.default_memory_pool().release_unused()

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # One document stands for each unseen text. The second condition keeps rows
    # apart that share an id but not a text.
    new = (texts.join(stored(unseen, "unseen-blobs"), "doc_id").filter(F.sha2("text", 256) == F.col("blob"))
           .select("blob", "text").mapInArrow(scan, f"blob string, rules string, spans {SPANS}"))
    new.write.mode("append").parquet(ledger_path)
    ledger = spark.read.schema(new.schema).parquet(ledger_path).filter(F.col("rules") == version)
    # Most texts have no findings. Written first, so that Spark may split a text that many documents share.
    found = stored(ledger.filter(F.size("spans") > 0).dropDuplicates(["blob"]), "found-spans")
    return blobs.join(found, "blob", "left") \
        .select("doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def span_list(spans: str | Column) -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, ledger_path: str) -> DataFrame:
    """Findings per document: counts of the base kinds, their digest, all spans."""
    found = scan_history(docs, ledger_path)

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(span_list(of(*BASE_KINDS)), 256).alias("base_sha256"),
                        span_list("spans").alias("spans"))


@F.pandas_udf(T.StringType())
def masked(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Texts with every span replaced by a mask; overlapping spans by one."""
    def mask(text: str, spans: list[tuple[int, int]]) -> str:
        parts, at = [], 0
        for start, end in spans:
            if start >= at:
                parts += [text[at:start], MASK]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    return pd.Series([t if a is None or not len(a) else mask(t, list(zip(a, b)))
                      for t, a, b in zip(texts, starts, ends)], dtype=object)


def without_secrets(docs: DataFrame, ledger_path: str) -> DataFrame:
    """``docs`` with found secrets masked and ``n_chars`` brought up to date.

    Rows that share an id are versions of a document, each with its own findings.
    """
    found = stored(scan_history(docs, ledger_path).filter(F.size("spans") > 0)
                   .select(F.col("doc_id").alias("secret_id"), F.col("blob").alias("secret_blob"),
                           F.col("spans")["start"].alias("secret_starts"), F.col("spans")["end"].alias("secret_ends"))
                   .dropDuplicates(["secret_id", "secret_blob"]), "secrets")
    same_text = F.sha2(F.coalesce(docs["text"], F.lit("")), 256) == found["secret_blob"]
    # Few texts hold secrets, as a rule; sent to every executor, they spare a shuffle of all texts.
    clean = docs.join(broadcast_if_small(found), (docs["doc_id"] == found["secret_id"]) & same_text, "left").withColumn(
        "text", masked("text", "secret_starts", "secret_ends"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("secret_starts").isNull(), F.col("n_chars"))
                                 .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def documents_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, scanned with a ledger of their own."""
    return secret_report(table(spark, data_dir, "documents"), new_work_dir(spark, "secret-ledger"))
