"""Language identification that allows for texts in several languages.

Each language is a distribution over hashed letter trigrams. A text is a mixture:
expectation-maximisation estimates how much of it each language wrote, word by
word, and a penalised likelihood decides how many languages that takes. The
largest part names the text's language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.staging import map_batches

UNDETERMINED = "und"
GRAMS = 1 << 15
#: Log-likelihood that each further language must gain, times the log of the number of words.
PENALTY = 3.0
_STEPS = 12
#: Words of a text weighed at a time, to bound the memory that long texts take.
_SLICE_WORDS = 50_000


@functools.cache
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the letter trigrams of ``text`` in lower case, and where each word's trigrams begin.

    A word is a run of letters; its trigrams include the gaps around it.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]]).astype(np.uint32)
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)
    inner = codes[1:-1] > 0  # the middle letter's word owns the trigram
    grams = (mixed >> np.uint32(17))[inner].astype(np.int64)
    starts = np.flatnonzero((codes[:-2] == 0)[inner])
    return grams, starts


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, gram, n) over all rows of ``labelled`` (text, lang)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                grams, _ = _trigrams(text.as_py())
                np.add.at(counts.setdefault(lang, np.zeros(GRAMS, np.int64)), grams, 1)
        for lang, n in counts.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(n[at])], ["lang", "gram", "n"])

    usable = labelled.select("text", "lang").where("text is not null and lang is not null")
    return map_batches(usable, run, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Names of the languages and their log-probability of each trigram bucket."""
    rows = trigram_counts(labelled).toPandas()  # languages times buckets at most
    names = sorted(rows["lang"].unique().tolist())
    counts = np.full((len(names), GRAMS), 0.5)
    if names:
        np.add.at(counts, (np.searchsorted(names, rows["lang"].to_numpy(str)), rows["gram"].to_numpy()), rows["n"].to_numpy())
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _mixture(words: list[np.ndarray]) -> tuple[np.ndarray, float]:
    """Proportions of the columns and the log-likelihood of the mixture, by expectation-maximisation."""
    share = np.full(words[0].shape[1], 1 / words[0].shape[1])
    n = sum(map(len, words))
    for _ in range(_STEPS):
        share = share * sum(part.T @ (1 / (part @ share)) for part in words) / n
    return share, float(sum(np.log(part @ share).sum() for part in words))


def _word_likelihoods(grams: np.ndarray, starts: np.ndarray, model: np.ndarray) -> list[np.ndarray]:
    """How likely each language makes each word, relative to the best, for a bounded number of words at a time."""
    parts = []
    for at in range(0, len(starts), _SLICE_WORDS):
        first = starts[at : at + _SLICE_WORDS + 1]
        end = first[-1] if len(first) > _SLICE_WORDS else len(grams)
        first = first[:_SLICE_WORDS]
        words = np.add.reduceat(model[:, grams[first[0] : end]], first - first[0], axis=1).T.astype(np.float64)
        # One bad word must not decide: no language is more than e^12 times less likely than the best.
        words = np.exp(np.maximum(words - words.max(axis=1, keepdims=True), -12))
        parts.append(words if len(starts) <= _SLICE_WORDS else words.astype(np.float32))
    return parts


def language_shares(text: str | None, model: np.ndarray) -> dict[int, float]:
    """Share of each language (by its row in ``model``) that ``text`` is found to hold; empty without letters."""
    grams, starts = _trigrams(text or "")
    if not len(starts) or not len(model):
        return {}
    words = _word_likelihoods(grams, starts, model)
    share, _ = _mixture(words)
    order = np.argsort(-share, kind="stable")
    best, score = {int(order[0]): 1.0}, float(sum(np.log(part[:, order[0]]).sum(dtype=float) for part in words))
    for n in range(2, len(order) + 1):
        if share[order[n - 1]] < 0.01:
            break
        chosen = order[:n]
        parts, likelihood = _mixture([part[:, chosen] for part in words])
        likelihood -= PENALTY * (n - 1) * np.log(len(starts) + 1)
        if likelihood <= score:
            break
        best, score = dict(zip(chosen.tolist(), parts.tolist())), likelihood
    return best


def identify_languages(rows: DataFrame, names: list[str], model: np.ndarray) -> DataFrame:
    """``rows`` (doc_id, text) as doc_id, lang_pred, score and the share of each language found."""
    known = rows.sparkSession.sparkContext.broadcast((names, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, model = known.value
        for batch in batches:
            found = [language_shares(text.as_py(), model) for text in batch.column(1)]
            best = [max(x.items(), key=lambda s: s[1], default=(None, 0.0)) for x in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([UNDETERMINED if lang is None else names[lang] for lang, _ in best], pa.string()),
                    pa.array([min(1.0, float(share)) for _, share in best], pa.float64()),
                    pa.array([[(names[k], float(v)) for k, v in x.items()] for x in found], pa.map_(pa.string(), pa.float64())),
                ],
                ["doc_id", "lang_pred", "score", "shares"],
            )

    return map_batches(rows.select("doc_id", "text"), run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, shares map<string,double>")


def _held_out():
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def predict_languages(documents: DataFrame) -> DataFrame:
    """One row per document: language, its share of the text, all shares, and whether the row was held out.

    The languages are learnt from the given ``lang`` of four fifths of the
    documents; the others (``held_out``) measure accuracy. Predictions look at
    the text alone. Texts that are null or hold no letters are ``und`` with
    score 0, and so is every text where no document names its language.
    """
    names, model = learn_languages(documents.where(~_held_out()))
    return identify_languages(documents, names, model).withColumn("held_out", _held_out())


def keep_identified(documents: DataFrame, min_share: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that are mainly in one known language, with that language where ``lang`` was null.

    Texts that are null or hold no letters go. If no document names its
    language, nothing can be told apart and all rows stay, as ``und``. Repeated
    rows are judged alike; no rows give none.
    """
    names, model = learn_languages(documents.where(~_held_out()))
    if not names:
        return documents.withColumn("lang", F.coalesce("lang", F.lit(UNDETERMINED)))
    known = documents.sparkSession.sparkContext.broadcast((names, model))
    fields = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, model = known.value
        text_at, lang_at = fields.index("text"), fields.index("lang")
        for batch in batches:
            found = [language_shares(text.as_py(), model) for text in batch.column(text_at)]
            best = [max(x.items(), key=lambda s: s[1], default=(None, 0.0)) for x in found]
            given = batch.column(lang_at).to_pylist()
            lang = [old if old is not None or new is None else names[new] for old, (new, _) in zip(given, best)]
            columns = [pa.array(lang, pa.string()) if i == lang_at else c for i, c in enumerate(batch.columns)]
            keep = pa.array([share >= min_share for _, share in best], pa.bool_())
            yield pa.RecordBatch.from_arrays(columns, fields).filter(keep)

    return map_batches(documents, run, documents.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return predict_languages(spark.read.parquet(f"{data_dir}/documents.parquet"))
