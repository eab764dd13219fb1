"""Stored intermediate tables, joins with small tables and Arrow stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.plans.runtime import ensure_package_on_workers
from salescast.sources.sinks import fresh_run_dir

#: Rows up to which a table of counters or thresholds is broadcast.
BROADCAST_ROWS = 200_000


#: Folders of the intermediate tables that this process made and has not removed.
_MADE: list[str] = []


def table_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for an intermediate table in the shared checkpoint folder."""
    _MADE.append(fresh_run_dir(spark, purpose))
    return _MADE[-1]


def tables_made() -> int:
    """Marks a moment for :func:`keep_latest_table`."""
    return len(_MADE)


def keep_latest_table(spark: SparkSession, since: int) -> None:
    """Removes all intermediate tables stored ``since`` a moment but the latest, which must not build on them any more."""
    for folder in _MADE[since:-1]:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    del _MADE[since:-1]


def staged(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read back.

    Later steps then start from stored rows, also after an executor is lost.
    """
    path = table_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (a stored table of narrow rows) marked for broadcast if it has at most ``rows`` rows.

    A larger table is returned as it is and joined by a shuffle.
    """
    return F.broadcast(df) if df.count() <= rows else df


def spread_rows(df: DataFrame, most: int = 20_000) -> DataFrame:
    """``df`` with a task for each row, up to ``most`` tasks.

    For short tables that name much work, such as files to read: by their size
    alone Spark would give all rows to one task.
    """
    return df.repartition(max(1, min(most, df.count())))


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand on the workers."""
    ensure_package_on_workers(df.sparkSession)
    return df.mapInArrow(run, schema)
