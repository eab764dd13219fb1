"""Packing tokenised documents into training sequences, best two fit.

Documents are cut only where they exceed a sequence. Only the number of pieces
of each length decides the packing, so it is planned on that histogram (at
most one entry per possible length, at any corpus size): a sequence is filled
greedily with the longest pieces that fit, then its smallest piece gives way to
two pieces that fill the widened gap more tightly. The plan says how many
sequences are filled alike; numbering the pieces of each length then gives
every piece its place. Pieces carry their token ids throughout.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.llm.parts import store_parts
from salescast.llm.staging import map_batches, staged
from salescast.llm.tokens import read_tokenizer, word_tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces handed on at a time, to bound the memory that their ids take.
_BATCH_PIECES = 500
_PIECE = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("task", pa.int32()), ("task_rank", pa.int64())]
)
_PIECE_DDL = "doc_id long, piece int, start long, length long, ids binary, task int, task_rank long"


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, each document ended by ``end_id``.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit integers.
    ``task_rank`` numbers the pieces of one length within the task that made them.
    """
    spec = read_tokenizer(tokenizer_path)
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen, task = word_tokenizer(spec), Counter(), TaskContext.get().partitionId()
        rows = []

        def made() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECE)], schema=_PIECE)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, part, task, seen[length]))
                    seen[length] += 1
                    if len(rows) == _BATCH_PIECES:
                        yield made()
                        rows = []
        if rows:
            yield made()

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), cut, _PIECE_DDL)


def _fullest_pair(left: np.ndarray, space: int) -> tuple[int, int]:
    """The two available lengths with the largest sum up to ``space`` ((0, 0): none)."""
    lengths = np.flatnonzero(left)
    lengths = lengths[lengths < space]
    if not len(lengths):
        return 0, 0
    at = np.searchsorted(lengths, space - lengths, side="right") - 1
    partner = np.where(at >= 0, lengths[at], 0)
    single = (partner == lengths) & (left[lengths] < 2)
    partner = np.where(single, np.where(at > 0, lengths[np.maximum(at - 1, 0)], 0), partner)
    total = np.where(partner > 0, lengths + partner, 0)
    best = int(total.argmax())
    return (int(lengths[best]), int(partner[best])) if total[best] else (0, 0)


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """(lengths in a sequence, number of sequences filled so) for pieces counted by length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = []
    while left.any():
        content, room, free = [], capacity, left.copy()
        while room and (fitting := np.flatnonzero(free[: room + 1])).size:
            longest = int(fitting[-1])
            times = min(int(free[longest]), room // longest)
            content += [longest] * times
            free[longest] -= times
            room -= longest * times
        if room and len(content) > 1:
            smallest = content[-1]
            pair = _fullest_pair(free, room + smallest)
            if sum(pair) > smallest:
                content[-1:] = pair
        need = Counter(content)
        times = min(int(left[length]) // n for length, n in need.items())
        for length, n in need.items():
            left[length] -= n * times
        plan.append((content, times))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, runs of places: first rank, first sequence, places per sequence, offset."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: Counter = Counter()
    sequence = 0
    for content, times in plan:
        offset = 0
        for length, n in sorted(Counter(content).items(), reverse=True):
            runs.setdefault(length, []).append((taken[length], sequence, n, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    return {length: tuple(np.array(x, np.int64) for x in zip(*rows)) for length, rows in runs.items()}


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Every piece of every document with its token ids, its sequence and its offset there.

    The pieces of a ``sequence_id`` in order of ``offset`` are the sequence;
    ``ids`` holds little-endian unsigned 32-bit integers.
    A null or empty text is one piece that holds only the end id. Repeated
    rows are packed each for itself; other columns are ignored; no documents
    give no rows.
    """
    pieces = staged(tokenized_pieces(documents, tokenizer_path, capacity, end_id), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    counts = staged(counts.select(F.col("task").alias("part"), "length", "n", before.alias("before")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row per length
    places = documents.sparkSession.sparkContext.broadcast(_places(plan_sequences(histogram, capacity)))
    # What a stored piece needs to know is read beside it, so token ids are never moved.
    ahead = store_parts(counts.select("part", "length", "before"), "pieces-before")

    def ranked(batch: pa.RecordBatch) -> np.ndarray:
        tasks, lengths, ranks = (np.asarray(batch.column(name)) for name in ("task", "length", "task_rank"))
        before = np.zeros(capacity + 1, np.int64)
        for task in np.unique(tasks).tolist():
            table = ahead.part(task)
            before[np.asarray(table["length"])] = np.asarray(table["before"])
            ranks = np.where(tasks == task, ranks + before[lengths], ranks)
        return ranks

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = np.asarray(batch.column(3)), ranked(batch)
            sequence, offset = np.zeros_like(ranks), np.zeros_like(ranks)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                first, start, each, at = places.value[length]
                run = np.searchsorted(first, ranks[rows], side="right") - 1
                ahead = ranks[rows] - first[run]
                sequence[rows] = start[run] + ahead // each[run]
                offset[rows] = at[run] + ahead % each[run] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:5], "sequence_id", "offset"])

    return map_batches(pieces, place, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum of each piece's token ids."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
