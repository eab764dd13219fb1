"""Quality rules: how much a document's words look like trusted text.

Two multinomials over hashed word n-grams (single words and pairs) are
counted: one over trusted documents, one over the whole corpus. A document's
score is the mean log-likelihood ratio of its n-grams. Documents below a fixed
threshold, or failing the base rules, are not kept. Everything runs in
DataFrame expressions.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8
BUCKETS = 1 << 14
#: Trusted documents that the target distribution is fitted on, at most.
TRUSTED_DOCUMENTS = 20_000
PRIOR_COUNT = 5
#: Least mean log-likelihood ratio of a kept document.
MIN_SCORE = -0.1


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _hashes(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def _ngrams(hashes: Column) -> Column:
    """Buckets of the single words and of the neighbouring pairs."""
    return _let(
        hashes,
        lambda h: F.concat(
            F.transform(h, lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int")),
            F.transform(
                F.slice(h, F.lit(2), F.greatest(F.size(h) - 1, F.lit(0))),
                lambda x, i: F.pmod(F.xxhash64(F.get(h, i), x), F.lit(BUCKETS)).cast("int"),
            ),
        ),
    )


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of 8 words which the text holds twice or more."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("window"), i.alias("at"))))
        repeated = _let(
            ordered,
            lambda s: F.filter(
                s,
                lambda x, i: (F.get(s, i + 1)["window"] == x["window"])
                | ((i > 0) & (F.get(s, F.greatest(i - 1, F.lit(0)))["window"] == x["window"])),
            ),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"].cast("long")))
        zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))
        return F.aggregate(
            starts,
            zero,
            lambda a, at: F.struct(
                (at + WINDOW_WORDS).alias("end"),
                (a["words"] + at + WINDOW_WORDS - F.greatest(a["end"], at)).alias("words"),
            ),
            lambda a: a["words"],
        )

    windows = _let(
        hashes,
        lambda h: F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW_WORDS - 1), F.lit(0))),
            lambda _, i: F.xxhash64(F.slice(h, i + 1, F.lit(WINDOW_WORDS))),
        ),
    )
    return _let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)),
    )


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def ngram_ratios(documents: DataFrame, trusted: DataFrame, most_trusted: int = TRUSTED_DOCUMENTS) -> np.ndarray:
    """Log-ratio of trusted to corpus frequency for each n-gram bucket.

    ``documents`` needs ``doc_id`` and ``text``; ``trusted`` holds the
    ``doc_id`` of trusted documents, of which at most ``most_trusted``
    (the first by hash) are used. The corpus side counts every document.
    Counts are compared with those expected at corpus frequency, both raised by
    ``PRIOR_COUNT``, so rare n-grams say little. Without trusted documents
    all ratios are 0.
    """
    chosen = (
        trusted.select(F.col("doc_id").alias("trusted_id"))
        .where("trusted_id is not null")
        .distinct()
        .orderBy(F.xxhash64("trusted_id"), "trusted_id")
        .limit(most_trusted)
    )
    counts = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("trusted_id"), "left")
        .select(F.col("trusted_id").isNotNull().cast("long").alias("is_trusted"), F.explode(_ngrams(_hashes(F.col("text")))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("corpus"), F.sum("is_trusted").alias("target"))
        .collect()  # one row per bucket
    )
    corpus, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row in counts:
        corpus[row["bucket"]], target[row["bucket"]] = row["corpus"], row["target"]
    expected = target.sum() * corpus / max(1, corpus.sum())
    return np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT))


def _judged(rows: DataFrame, ratios: np.ndarray, min_score: float) -> DataFrame:
    """``rows`` (a column ``text`` besides others) with counts, score and verdict."""
    table = F.from_json(F.lit(json.dumps([round(x, 5) for x in ratios.tolist()])), "array<double>")
    total = F.aggregate(_ngrams(F.col("hashes")), F.lit(0.0), lambda a, bucket: a + F.get(table, bucket))
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    return (
        rows.withColumn("words", words)
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(SYMBOL)).cast("long"))
        .withColumn("n_dup_lines", _repeated_lines(F.coalesce("text", F.lit(""))).cast("long"))
        .withColumn("n_repeat_words", _repeated_words(F.col("hashes")))
        .withColumn("score", F.when(F.col("n_words") > 0, total / (2 * F.col("n_words") - 1)).otherwise(0.0))
        .drop("words", "hashes")
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
    )


def judge_documents(documents: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE, most_trusted: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """One row per document: word, symbol and repetition counts, score and verdict.

    A null or empty text has no words, score 0, and fails the base rules.
    Repeated rows get equal results; other columns of ``documents`` are ignored.
    Up to ``most_trusted`` of the ``trusted`` documents shape the score.
    """
    ratios = ngram_ratios(documents, trusted, most_trusted)
    return _judged(documents.select("doc_id", "text"), ratios, min_score).drop("text")


def keep_good_documents(documents: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE, most_trusted: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """The rows of ``documents`` that :func:`judge_documents` keeps, with all their columns."""
    ratios = ngram_ratios(documents, trusted, most_trusted)
    rows = documents.select(F.struct("*").alias("document"), "text")
    return _judged(rows, ratios, min_score).where("kept").select("document.*")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents that reviewers found good and harmless."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document, with reviewed documents as the trusted text."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), trusted_documents(labels))
