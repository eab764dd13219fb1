"""Documents in flat token files, found by scanning for the end-of-document id.

The files hold nothing but token ids. They are scanned in blocks, so a document
may run over many of them: each block lists the ends that it holds, and a prefix
scan over the blocks' last ends and counts tells where the first document of each
block began and which number it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.llm.files import open_input
from salescast.llm.staging import map_batches, spread_rows, staged

BLOCK_TOKENS = 1 << 21
_ENDS_DDL = "path string, block long, k int, start long, end long"


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length in bytes) of the files in ``folder``; their content is not read."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def count_tokens(files: DataFrame, end_id: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(path, document, start, n_tokens) of every document in ``files`` (path, length).

    Ids are little-endian unsigned integers of ``token_bytes`` bytes. Documents
    are numbered from 0 in each file; counts leave out the end id. Tokens after
    the last end id are a document too. Empty files have none, and two end ids
    in a row hold an empty one. Bytes that do not fill a token are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, tokens, block in zip(*(c.to_pylist() for c in batch.columns)):
                first = block * block_tokens
                with open_input(path) as file:
                    file.seek(first * token_bytes)
                    ids = np.frombuffer(file.read(min(block_tokens, tokens - first) * token_bytes), f"<u{token_bytes}")
                ends = np.flatnonzero(ids == end_id) + first
                if first + len(ids) == tokens and ids[-1] != end_id:
                    ends = np.append(ends, tokens)
                starts = pa.array(np.concatenate([[0], ends[:-1] + 1])[: len(ends)], mask=np.arange(len(ends)) == 0)
                yield pa.record_batch(
                    [pa.array([path] * len(ends), pa.string()), pa.array(np.full(len(ends), block)), pa.array(np.arange(len(ends), dtype=np.int32)), starts, pa.array(ends)],
                    names=["path", "block", "k", "start", "end"],
                )

    tokens = F.floor(F.col("length") / token_bytes)
    blocks = files.select("path", tokens.alias("tokens")).where("tokens > 0")
    blocks = blocks.select("path", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("tokens") - 1) / block_tokens))).alias("block"))
    ends = staged(map_batches(spread_rows(blocks), scan, _ENDS_DDL), "document-ends")
    in_order = Window.partitionBy("path").orderBy("block")
    scanned = (
        ends.groupBy("path", "block")
        .agg(F.count("*").alias("n"), F.max("end").alias("last_end"))
        .select(
            "path", "block",
            (F.sum("n").over(in_order) - F.col("n")).alias("before"),
            (F.coalesce(F.lag("last_end").over(in_order), F.lit(-1)) + 1).alias("first_start"),
        )
    )
    start = F.coalesce("start", "first_start")
    return ends.join(scanned, ["path", "block"]).select("path", (F.col("before") + F.col("k")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
