"""Quality rules whose thresholds follow the data.

Each document is measured once. Mergeable quantile sketches of the measures,
kept per language and source and merged per language, then say what is usual
there, and documents far outside of it fail. The fewer documents a group has,
the more its language counts as well. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqalert.llm.storage import stored, table

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# The language's limits weigh as much as those of a group with so many documents.
LANGUAGE_WEIGHT = 10
# How many interquartile ranges beyond the quartiles a measure may lie.
REACH = 5.0
# measure: the least distance from the quartiles that can fail a document, so
# that groups of nearly equal documents do not reject harmless differences.
MEASURES = {"symbols_per_word": 0.1, "chars_per_word": 1.0, "duplicate_line_share": 0.2}


def measured(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every text, one row per input row.

    A null text has no words. ``n_repeat_words`` counts the words that lie in
    an eight-word window found twice or more in the text; windows are compared
    by a 64-bit hash.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.regexp_replace(x, SPACE, "")) > 0)
    rows = docs.select("doc_id", "lang", "source", text.alias("text"),
                       F.array_remove(F.split(text, SPACE), "").alias("words"), lines.alias("lines"))
    rows = rows.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    rows = rows.withColumn("windows", F.when(F.size("hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice(F.col("hashes"), i, WINDOW))))).drop("hashes")
    # Only texts with a repeated window are sorted.
    rows = rows.withColumn("ordered", F.when(
        F.size("windows") > F.size(F.array_distinct("windows")),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))).drop("windows")

    def repeated(x: Column, i: Column) -> Column:
        before, after = (F.get(F.col("ordered"), i + step)["hash"] for step in (-1, 1))
        return F.when((x["hash"] == before) | (x["hash"] == after), x["at"])

    rows = rows.withColumn("starts", F.when(F.size("ordered") > 0, F.sort_array(F.array_compact(
        F.transform("ordered", repeated))))).drop("ordered")
    covered = F.transform("starts", lambda x, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get(F.col("starts"), i + 1) - x, F.lit(WINDOW))))
    return rows.withColumn("n_repeat_words", F.when(
        F.size("starts") > 0, F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)).otherwise(0)) \
        .drop("starts")


def _fences(sketch: str, slack: float) -> list[Column]:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    reach = F.greatest(REACH * (high - low), F.lit(slack))
    return [low - reach, high + reach]


def adaptive_verdicts(docs: DataFrame) -> DataFrame:
    """Judge every document by fixed base rules and by what is usual around it.

    ``base_failed`` holds for fewer than twenty words or when over 30 % of the
    words are repeated windows. ``kept`` is false for those and for documents
    whose symbols per word, characters per word or share of repeated lines lie
    outside the fences of their language and source, which lean towards those of
    the language in small groups. A null language or source
    is a group of its own.
    """
    words = F.greatest("n_words", F.lit(1))
    rows = measured(docs).withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "symbols_per_word": F.col("n_symbols") / words,
        "chars_per_word": F.col("word_chars") / words,
        # One repeated line says nothing about a short text.
        "duplicate_line_share": F.greatest(F.col("n_dup_lines") - 1, F.lit(0)) / F.greatest("n_lines", F.lit(1))})
    rows = stored(rows, "text-measures")
    # Sketches grow with the logarithm of a group at most, never with its rows.
    own = rows.filter(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    own = stored(own, "group-sketches")
    lang = own.withColumnRenamed("lang", "same_lang").groupBy("same_lang").agg(*[F.kll_merge_agg_double(m).alias(f"{m}_lang") for m in MEASURES])
    share = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    fences = own.join(lang, F.col("lang").eqNullSafe(F.col("same_lang"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        *[F.array(*[share * a + (1 - share) * b for a, b in zip(
            _fences(m, slack), _fences(f"{m}_lang", slack))]).alias(f"{m}_fence") for m, slack in MEASURES.items()])
    joined = rows.join(stored(fences, "fences"), F.col("lang").eqNullSafe(F.col("of_lang"))
                       & F.col("source").eqNullSafe(F.col("of_source")), "left")
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & F.coalesce(F.col(m).between(F.col(f"{m}_fence")[0], F.col(f"{m}_fence")[1]), F.lit(True))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & usual).alias("kept"))


def documents_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts for all documents."""
    return adaptive_verdicts(table(spark, data_dir, "documents"))
