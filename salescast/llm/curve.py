"""Packing documents in the order of a space-filling curve.

Each document is a vector of hashed tokens, projected by random signs to a few
dimensions. A Hilbert curve through that space orders the documents so that
neighbours are alike. They are joined in this order and cut every 2048 tokens, so
sequences hold related texts and only the last one needs padding. The curve orders
narrow rows; the token ids stay where they were stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.packing import SEQUENCE_TOKENS, tokenizer_file
from salescast.llm.parts import facts_of, numbered, store_facts
from salescast.llm.staging import map_batches, staged
from salescast.llm.tokens import read_tokenizer, word_tokenizer

END_ID = 1
DIMENSIONS = 4
#: Bits of each coordinate on the curve's grid.
GRID_BITS = 12
#: The grid covers this many standard deviations on either side of the mean.
GRID_REACH = 3.0
_BUCKETS = 1 << 16
#: Where each hashed token last stood in the text at hand, to tell distinct ones without sorting.
_LAST = np.zeros(_BUCKETS, np.int64)
_BATCH_PIECES = 2000
_PIECE = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


@lru_cache(maxsize=1)
def _signs(dimensions: int) -> np.ndarray:
    """Random signs of each hashed token in each dimension, the same in every task."""
    return np.random.default_rng(1).choice(np.array([-1, 1], np.float32), (_BUCKETS, dimensions))


def project(ids: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """A text's place in few dimensions by the distinct tokens that it holds."""
    hashed, place = ids.astype(np.int64) % _BUCKETS, np.arange(len(ids))
    _LAST[hashed] = place
    distinct = hashed[_LAST[hashed] == place]
    return _signs(dimensions)[distinct].sum(axis=0) / np.sqrt(max(1, len(distinct)))


def hilbert_keys(cells: np.ndarray, bits: int = GRID_BITS) -> np.ndarray:
    """Places on the Hilbert curve of grid cells (one row of coordinates below ``2**bits`` each).

    From the coarsest bit down, the axes of the current sub-cube are mirrored or
    swapped so that its part of the curve starts where the last one ended; the
    coordinates' bits, read as a Gray code, then number the sub-cubes.
    """
    axes = [column.copy() for column in cells.T.astype(np.int64)]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axis ^= swap
            axes[0] ^= np.where(upper, low, swap)
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ flip) >> bit & 1
    return key


def _tokenized(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """(doc_id, ids, tokens, point) of every document, ended by ``end_id``."""
    spec = read_tokenizer(tokenizer_path)
    end = int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(spec)
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH_PIECES):
                rows = batch.slice(at, _BATCH_PIECES)
                ids = [tokenizer.encode(text.as_py()) + end for text in rows.column(1)]
                points = np.array([project(np.frombuffer(x, "<u4")[:-1]) for x in ids], np.float64)
                columns = [rows.column(0), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids]), pa.FixedSizeListArray.from_arrays(points.ravel(), DIMENSIONS).cast(pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "tokens", "point"])

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), encode, "doc_id long, ids binary, tokens long, point array<double>")


def curve_order(points: DataFrame) -> DataFrame:
    """``points`` (row, tokens, point) sorted along the curve: row, stretch, tokens before it in its stretch, tokens.

    Stretches follow each other along the curve and are numbered so. Points
    are measured against the mean and spread of all; equal ones go by row
    number, so a text with very many copies spreads over several stretches.
    """
    spread = [f(F.col("point")[i]) for i in range(DIMENSIONS) for f in (F.avg, F.stddev_pop)]
    figures = np.array([x or 0 for x in points.agg(*spread).first()], float).reshape(-1, 2)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.asarray(batch.column(2).flatten()).reshape(-1, DIMENSIONS)
            scaled = (place - figures[:, 0]) / np.maximum(figures[:, 1], 1e-9) / GRID_REACH
            cells = np.clip((scaled + 1) / 2 * (1 << GRID_BITS), 0, (1 << GRID_BITS) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(hilbert_keys(cells))], ["row", "tokens", "key"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, stretch = 0, TaskContext.get().partitionId()
        for batch in batches:
            tokens = np.asarray(batch.column(1))
            ends = before + np.cumsum(tokens)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.full(len(tokens), stretch, np.int32)), pa.array(ends - tokens), batch.column(1)], ["row", "stretch", "before", "tokens"])
            before = int(ends[-1]) if len(ends) else before

    keys = staged(map_batches(points.select("row", "tokens", "point"), keyed, "row long, tokens long, key long"), "curve-keys")
    ordered = keys.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    return staged(map_batches(ordered, summed, "row long, stretch int, before long, tokens long"), "curve-order")


def pack_along_curve(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Every document's pieces with token ids, sequence and offset there, similar documents next to each other.

    All sequences but the last hold exactly ``capacity`` tokens; a document that
    reaches over a sequence's end goes on in the next. ``start`` counts the
    document's tokens before the piece, ``doc_tokens`` all of them with the end
    id; ``ids`` are little-endian unsigned 32-bit integers. A null or empty text
    is its end id alone. Repeated rows are packed each; other columns are ignored.
    """
    rows = numbered(_tokenized(documents, tokenizer_path, end_id), "tokenized-documents")
    order = curve_order(rows.select("row", "tokens", "point"))
    totals = dict(order.groupBy("stretch").agg(F.sum("tokens")).collect())  # one row per task
    starts, at = {}, 0
    for stretch in sorted(totals):
        starts[stretch], at = at, at + totals[stretch]
    facts = store_facts(order.select("row", "stretch", "before"), "curve-places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = []

        def made() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*pieces), _PIECE)], schema=_PIECE)

        for batch in batches:
            found = facts_of(batch.column(0), facts)
            places = [starts[s] + before for s, before in zip(found["stretch"].to_pylist(), found["before"].to_pylist())] if found else []
            for doc_id, ids, tokens, place in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3).to_pylist(), places):
                ids, start = ids.as_py(), 0
                while start < tokens:
                    sequence, offset = divmod(place + start, capacity)
                    length = min(tokens - start, capacity - offset)
                    pieces.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], tokens, sequence, offset))
                    start += length
                    if len(pieces) == _BATCH_PIECES:
                        yield made()
                        pieces = []
        if pieces:
            yield made()

    return map_batches(rows.select("row", "doc_id", "ids", "tokens"), cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def related_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed along the curve, with a checksum of each piece's token ids."""
    packed = pack_along_curve(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
