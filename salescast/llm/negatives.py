"""Hard negatives by exact scores from residues.

Scores are inner products of whole-number vectors. They are computed modulo several
small primes as float32 matrix products, which are exact there and fast, and put
together by the Chinese remainder theorem. Anchors come in stored blocks; every task
scores the blocks against its own rows, first to find each anchor's nearest rows of
its label, then rows of other labels within a window below those scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.parts import store_blocks, store_parts, with_blocks
from salescast.llm.staging import staged
from salescast.llm.vectors import is_finite, number_matrix, whole_numbers

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: Percent of the positive's score between which a negative's score lies.
WINDOW = (50, 95)
ANCHOR_BLOCK = 4096
#: Scores held at a time.
_TILE = 1 << 21
_LEAST = np.iinfo(np.int64).min
#: Primes whose balanced residues are at most 125, so that 1024 products of two stay exact in float32.
_PRIMES = [p for p in range(251, 2, -1) if all(p % q for q in range(2, 16))]
_EXACT_TERMS = 1024


def _residues(numbers: np.ndarray, prime: int) -> np.ndarray:
    """Balanced residues, between -prime/2 and prime/2."""
    return ((numbers + prime // 2) % prime - prime // 2).astype(np.float32)


def _balanced(values: np.ndarray, prime: int) -> np.ndarray:
    quotient = np.rint(values * np.float32(1 / prime))
    quotient *= np.float32(prime)
    return np.subtract(values, quotient, out=quotient)


class ResidueMatrix:
    """Whole-number rows, ready for exact products: residues are made once for each prime."""

    def __init__(self, rows: np.ndarray):
        self.rows, self._made = rows, {}
        self.reach = float(np.sqrt((rows.astype(float) ** 2).sum(axis=1).max(initial=0)))

    def modulo(self, prime: int) -> np.ndarray:
        if prime not in self._made:
            self._made[prime] = _residues(self.rows, prime)
        return self._made[prime]


def exact_products(a: ResidueMatrix, b: ResidueMatrix, rows: slice = slice(None)) -> np.ndarray:
    """Inner products of ``a``'s chosen rows with all rows of ``b``; beyond 64 bits, the nearest long.

    Shorter vectors count as filled up with zeros.
    """
    needed, primes = 2 * a.reach * b.reach * (1 + 1e-9) + 3, []
    while prod(primes) < needed:
        if len(primes) == len(_PRIMES):
            raise ValueError("components are too large for exact scores")
        primes.append(_PRIMES[len(primes)])
    whole = prod(primes)
    number = float if whole * len(primes) < 2**53 else object
    width = min(a.rows.shape[1], b.rows.shape[1])
    total = np.zeros((len(a.rows[rows]), len(b.rows)), number)
    for prime in primes:
        left, right = a.modulo(prime)[rows, :width], b.modulo(prime)[:, :width]
        residue = np.float32(0)
        for at in range(0, width, _EXACT_TERMS):
            residue = _balanced(residue + left[:, at : at + _EXACT_TERMS] @ right[:, at : at + _EXACT_TERMS].T, prime)
        share = whole // prime
        # The inverse makes the term equal the product modulo this prime; share makes it 0 modulo the others.
        residue = _balanced(residue * np.float32(pow(share, -1, prime)), prime)
        total = total + (residue.astype(float) * share if number is float else residue.astype(np.int64).astype(object) * share)
    if number is object:
        total = (total + whole // 2) % whole - whole // 2
        return np.clip(total, _LEAST + 1, np.iinfo(np.int64).max).astype(np.int64)
    return (total - whole * np.rint(total / whole)).astype(np.int64)


def highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest allowed scores of each row, ties to the earlier column."""
    if scores.shape[1] > k:
        least = np.partition(np.where(allowed, scores, _LEAST), -k, axis=1)[:, -k, None]
        allowed = allowed & (scores >= least)
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, ~scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


class _Chunk:
    """Rows (vec_id, label, v) by rising id."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("vec_id")
        self.ids, self.labels = np.asarray(table["vec_id"]), np.asarray(table["label"])
        self.vectors = ResidueMatrix(number_matrix(table["v"]))


def _tiles(chunk: _Chunk, block: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For a few anchors at a time: which, their scores with the chunk, and where ids differ and labels agree."""
    anchors = ResidueMatrix(number_matrix(block["v"]))
    ids, labels = np.asarray(block["vec_id"]), np.asarray(block["label"])
    step = max(1, _TILE // len(chunk.ids))
    for at in range(0, len(ids), step):
        rows = slice(at, at + step)
        yield rows, exact_products(anchors, chunk.vectors, rows), chunk.ids != ids[rows, None], chunk.labels == labels[rows, None]


def _positives(chunk: _Chunk, number: int, block: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    for rows, scores, other, alike in _tiles(chunk, block):
        row, column = highest(scores, other & alike, k)
        of = block.slice(rows.start).take(pa.array(row))
        yield pa.record_batch(
            {"part": pa.array(np.full(len(row), number, np.int32)), "query": of["query"].combine_chunks(), "positive_id": pa.array(chunk.ids[column]), "positive_score": pa.array(scores[row, column])}
        )


def _bounds(scores: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` of each score as a whole number, rounded up or down."""
    exact = [-(-s * percent // 100) if up else s * percent // 100 for s in scores.tolist()]
    return np.array([min(max(x, _LEAST + 1), np.iinfo(np.int64).max) for x in exact], np.int64)


def hard_negatives(embeddings: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its ``positives`` the ``negatives`` highest rows of other labels within the window.

    Both tables hold ``vec_id``, ``embedding`` and ``label``; a component x
    counts as floor(scale * x). Positives are the anchor's highest scores among
    rows of its label; a negative scores between ``window`` percent of the
    positive's score, which leaves none for a negative score. Ties go to the
    smaller id. Rows without id or label, or with a null or non-finite
    component, take no part; neither do rows with the anchor's own id. Repeated
    rows of ``embeddings`` count each, those of ``anchors`` once.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("embedding"))
        return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole_numbers("embedding", scale).alias("v"))

    data = usable(embeddings)
    queries, blocks = store_blocks(usable(anchors), ANCHOR_BLOCK, "anchors")
    near = with_blocks(data, blocks, _Chunk, lambda *pair: _positives(*pair, positives), "part int, query long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("positive_score"), "positive_id"))
    near = staged(near.withColumn("positive_rank", place).where(F.col("positive_rank") <= positives), "positives")
    wanted = store_parts(near, "positives-by-block")

    def mine(chunk: _Chunk, number: int, block: pa.Table) -> Iterator[pa.RecordBatch]:
        given = wanted.part(number)
        if given is None:
            return
        at = np.asarray(pc.index_in(given["query"], value_set=block["query"].combine_chunks()))
        ranks, goal = np.asarray(given["positive_rank"]), np.asarray(given["positive_score"])
        low, high = _bounds(goal, window[0], True), _bounds(goal, window[1], False)
        for rows, scores, other, alike in _tiles(chunk, block):
            other &= ~alike
            for rank in range(1, positives + 1):
                here = np.flatnonzero((ranks == rank) & (at >= rows.start) & (at < rows.stop) & (low <= high))
                score = scores[at[here] - rows.start]
                inside = other[at[here] - rows.start] & (score >= low[here, None]) & (score <= high[here, None])
                row, column = highest(score, inside, negatives)
                of = given.take(pa.array(here[row])).select(["query", "positive_rank"]).combine_chunks()
                yield pa.record_batch(
                    {**{name: of[name].combine_chunks() for name in of.column_names}, "negative_id": pa.array(chunk.ids[column]), "negative_score": pa.array(score[row, column])}
                )

    found = with_blocks(data, blocks, _Chunk, mine, "query long, positive_rank int, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("query", "positive_rank").orderBy(F.desc("negative_score"), "negative_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return (
        found.join(near, ["query", "positive_rank"])
        .join(queries.select("query", F.col("vec_id").alias("anchor_id")), "query")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score", "positive_rank")
    )
