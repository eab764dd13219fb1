"""Small tables kept in one file per part, which tasks read as they meet the part.

Two uses: rows of a large stored table get a few facts without being moved, and
blocks of queries reach every task without passing through the driver.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from salescast.llm.files import read_table
from salescast.llm.staging import map_batches, staged, table_folder

#: Rows of a stored table whose facts share a file, as a power of two.
_PART_BITS = 18


@functools.lru_cache(maxsize=4)
def _read(folder: str) -> pa.Table | None:
    return read_table(folder)


@dataclass(frozen=True)
class PartTable:
    """A table stored by its whole-number column ``part``."""

    folder: str

    def part(self, part: int) -> pa.Table | None:
        """The rows of one part; null if it has none."""
        return _read(f"{self.folder}/part={part}")


def store_parts(rows: DataFrame, purpose: str) -> PartTable:
    """Stores ``rows`` by their column ``part``, whose rows must fit one task together."""
    folder = table_folder(rows.sparkSession, purpose)
    rows.repartition("part").write.partitionBy("part").parquet(folder)
    return PartTable(folder)


def numbered(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """``rows`` stored with a number of their own each in a new first column ``row``."""
    return staged(rows.select(F.monotonically_increasing_id().alias("row"), "*"), purpose, **options)


def store_facts(facts: DataFrame, purpose: str) -> PartTable:
    """Stores ``facts`` about numbered rows, at most one for each ``row``."""
    return store_parts(facts.withColumn("part", F.shiftright("row", _PART_BITS)), purpose)


def facts_of(rows: pa.Array, facts: PartTable) -> pa.Table | None:
    """The facts of the given rows, in their order and null where there are none; null if no row has any."""
    parts = np.unique(np.asarray(rows) >> _PART_BITS).tolist()
    found = [table for part in parts if (table := facts.part(part)) is not None]
    if not found:
        return None
    table = pa.concat_tables(found)
    return table.take(pc.index_in(rows, value_set=table["row"].combine_chunks()))


def keep_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The :func:`numbered` ``rows`` whose number is in ``kept`` (row), without it. They stay in their tasks."""
    facts = store_facts(kept.select("row"), "kept-rows")
    schema = rows.drop("row").schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = facts_of(batch.column(0), facts)
            if found is not None:
                chosen = batch.filter(found["row"].combine_chunks().is_valid())
                yield pa.RecordBatch.from_arrays(chosen.columns[1:], names)

    return map_batches(rows, run, schema)


def with_facts(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """The :func:`numbered` ``rows`` with the columns of ``facts`` (row, ...), null where there are none. They stay in their tasks."""
    stored = store_facts(facts, "facts")
    added = facts.drop("row").schema
    types = {field.name: to_arrow_type(field.dataType) for field in added}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = facts_of(batch.column(0), stored)
            columns = [pa.nulls(batch.num_rows, t) if found is None else found[name].combine_chunks() for name, t in types.items()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *types])

    return map_batches(rows, run, StructType([*rows.schema, *added]))


@dataclass(frozen=True)
class Blocks:
    """Queries stored in ``count`` blocks, numbered from 0."""

    table: PartTable
    count: int

    def __iter__(self) -> Iterator[tuple[int, pa.Table]]:
        for block in range(self.count):
            table = self.table.part(block)
            if table is not None:
                yield block, table


def store_blocks(queries: DataFrame, per_block: int, purpose: str) -> tuple[DataFrame, Blocks]:
    """Distinct ``queries`` with their ``query`` number and block ``part``, and the same stored in blocks of about ``per_block``."""
    rows = numbered(queries.distinct(), purpose).withColumnRenamed("row", "query")
    count = max(1, -(-rows.count() // per_block))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("query"), F.lit(count)).cast("int"))
    return rows, Blocks(store_parts(rows, f"{purpose}-blocks"), count)


def with_blocks(
    data: DataFrame, blocks: Blocks, prepare: Callable[[pa.Table], Any], meet: Callable[[Any, int, pa.Table], Iterator[pa.RecordBatch]], schema: str, chunk_bytes: int = 32 << 20
) -> DataFrame:
    """What ``meet(prepared chunk, block number, block)`` yields for all chunks of ``data`` and all blocks.

    ``data`` is read once. Each task holds about ``chunk_bytes`` of its rows at a
    time and reads the stored blocks in turn.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush() -> Iterator[pa.RecordBatch]:
            chunk = prepare(pa.Table.from_batches(held))
            for number, block in blocks:
                yield from meet(chunk, number, block)

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.nbytes for b in held) >= chunk_bytes:
                yield from flush()
                held = []
        if held:
            yield from flush()

    return map_batches(data, run, schema)
