"""Text quality scores from a hashed n-gram logistic regression.

Words, runs of punctuation and neighbouring pairs of both are hashed into a
fixed number of weights. Follow-the-regularised-leader updates fit them on a
bounded number of labelled documents in one task; scoring is a sparse dot
product of a document's n-gram shares with the weights, broadcast as one small
array. Only the text is an input of a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqalert.llm.storage import fold, table

FEATURES = 1 << 18
# The model is fitted on at most this many labelled documents.
MAX_EXAMPLES = 12_000
EPOCHS = 3
THRESHOLD = 0.3
HELD_OUT_FOLDS = 5
# Step size, its damping, and the strengths of both penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.002, 0.001
# Shares are small numbers; this brings a typical document's inputs near one.
SCALE = 10.0
TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")


def ngram_indices(text: str | None) -> np.ndarray:
    """Weight indices of all unigrams and bigrams of a text, repeats included.

    A word followed by itself is the same bigram for every word. The last index is a constant input, so that an empty text has a score too.
    """
    tokens = TOKEN.findall((text or "").encode())
    words = np.fromiter(map(crc32, tokens), np.int64, len(tokens))
    pairs = np.where(words[:-1] == words[1:], 1, words[:-1] * 1_000_003 + words[1:])
    return np.concatenate([words, pairs ^ (pairs >> 20), [FEATURES - 1]]) & (FEATURES - 1)


def _margin(weights: np.ndarray, indices: np.ndarray) -> float:
    return SCALE * float(weights[indices[:-1]].sum()) / max(1, len(indices) - 1) + float(weights[-1])


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Fit weights to ``(indices, values, label)`` examples, taken in turn."""
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)

    def leader(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(epochs):
        for indices, values, label in examples:
            weights = leader(indices)
            gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
            squares = n[indices] + gradient ** 2
            z[indices] += gradient - (np.sqrt(squares) - np.sqrt(n[indices])) / ALPHA * weights
            n[indices] = squares
    return leader(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> np.ndarray:
    """Weights learned from the labelled documents outside the held-out fold.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor; null is no
    label). Without any label all weights are zero and every score is 0.5.
    """
    chosen = (labels.select("doc_id", "quality").filter(F.col("quality").isNotNull() & (fold("doc_id", HELD_OUT_FOLDS) != 0))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["quality"]):
                indices = ngram_indices(text)
                found, times = np.unique(indices[:-1], return_counts=True)
                found = found[found != FEATURES - 1]
                rows.append((found, times[:len(found)] * (SCALE / max(1, len(indices) - 1)), label))
            yield pd.DataFrame({"indices": [r[0] for r in rows], "values": [r[1] for r in rows],
                                "label": [int(r[2]) for r in rows], "doc_id": batch["doc_id"]})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = [(np.append(i, FEATURES - 1), np.append(v, 1.0), y)
                    for b in batches for i, v, y in zip(b["indices"], b["values"], b["label"])]
        weights = follow_the_leader(examples)
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"index": used, "weight": weights[used]})

    # The chosen labels are few by the bound above, so they may be broadcast.
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .mapInPandas(count, "indices array<int>, values array<float>, label int, doc_id long")
    rows = (examples.repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "doc_id")
            .mapInPandas(fit, "index int, weight float").collect())
    weights = np.zeros(FEATURES, np.float32)
    weights[[r["index"] for r in rows]] = [r["weight"] for r in rows]
    return weights


def quality_score(spark: SparkSession, weights: np.ndarray, text: str | Column = "text") -> Column:
    """The likelihood, from 0 to 1, that a text is good."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        margins = np.array([_margin(shared.value, ngram_indices(t)) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    return score(text)


def scored(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row.

    Null and empty texts get the score of a text without n-grams.
    """
    weights = train(docs, labels, max_examples)
    return docs.select("doc_id", (fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"),
                       quality_score(docs.sparkSession, weights).alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def of_good_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier does not reject."""
    score = quality_score(docs.sparkSession, train(docs, labels))
    return docs.filter(score >= THRESHOLD)


def documents_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the table ``labels``."""
    return scored(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
