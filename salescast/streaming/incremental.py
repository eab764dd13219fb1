"""Incremental preparation on Structured Streaming.

Raw sales lines arrive as Parquet files in load-time order. Three jobs
keep derived tables current:

* ``run_clean_sales``      -- appends clean lines to the clean table and
  rejected lines, with their reason, to the quarantine.
* ``run_monthly_demand``   -- keeps units per year, month and item, revising
  months already written when late lines arrive.
* ``run_sales_audit``      -- keeps the data quality counts of the batch
  audit up to date.

Exactly once. Every micro-batch writes its rows into a partition of its own
with dynamic partition overwrite, so a batch that is replayed after a failure
replaces its own earlier output instead of adding to it. Source offsets and
aggregation state live in the query's checkpoint, so a restart resumes where
the last committed batch ended. Running totals are kept in Spark's state
store (no watermark: a line counts however late it arrives); each batch
writes only the keys it changed.

Tables of running totals stay compact. The changes of the last batches lie
beside two copies of the whole table, written in turn every few batches, and each
new partition takes the place of the oldest. Readers take the latest version of
each key, so their work does not grow with the number of batches.

The menu is joined to per-item aggregates inside each batch, never to raw
lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescast.functions.columns import parse_iso_date, round_units
from salescast.operators import prepare
from salescast.sources.tables import stream_sales

BATCH_COLUMN = "batch_id"
PART_COLUMN = "part"
#: Batches after which a table of running totals is written as a whole.
COMPACT_EVERY = 10


def _overwrite_part(rows: DataFrame, path: str, column: str, part: int | str) -> None:
    """Writes ``rows`` as the partition ``part`` of the table at ``path``, in place of its earlier content."""
    (
        rows.withColumn(column, F.lit(part))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def _write_batch(path: str) -> Callable[[DataFrame, int], None]:
    return lambda batch, batch_id: _overwrite_part(batch, path, BATCH_COLUMN, int(batch_id))


def _write_versions(path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """Writes the changed keys of each batch, and every few batches the latest version of all keys.

    A copy of the whole table covers all batches before it, and changes are kept
    until two later copies exist. If writing one copy fails, the other and
    the changes since still hold every key.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_part(batch.withColumn(BATCH_COLUMN, F.lit(int(batch_id))), path, PART_COLUMN, f"changes-{batch_id % (2 * COMPACT_EVERY)}")
        copies, rest = divmod(batch_id + 1, COMPACT_EVERY)
        if rest == 0:
            copy = f"all-{copies % 2}"
            columns = [f"{f.name} {f.dataType.simpleString()}" for f in batch.schema.fields]
            others = _versions(batch.sparkSession, path, ", ".join(columns)).where(F.col(PART_COLUMN) != copy)
            _overwrite_part(_latest(others, keys), path, PART_COLUMN, copy)

    return write


def _versions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint, {PART_COLUMN} string").parquet(path)


def _latest(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The version of each key that the latest batch wrote."""
    values = [c for c in versions.columns if c not in (*keys, BATCH_COLUMN, PART_COLUMN)]
    latest = versions.groupBy(*keys).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN), F.max_by(F.struct(*values), BATCH_COLUMN).alias("_v"))
    return latest.select(*keys, "_v.*", BATCH_COLUMN)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Starts the query; waits for its end if it only handles what is there now."""
    query = writer.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    handle = query.start()
    if available_now:
        handle.awaitTermination()
        if handle.exception() is not None:
            raise handle.exception()
    return handle


def current_table(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The current table of running totals at ``path``: one row per key."""
    return _latest(_versions(spark, path, schema), keys).drop(BATCH_COLUMN)


# -- Clean sales -------------------------------------------------------------


def run_clean_sales(
    spark: SparkSession,
    source: str,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream raw lines into the clean table and the quarantine."""
    stream = stream_sales(spark, source, max_files_per_trigger)
    write_clean = _write_batch(clean_path)
    write_rejected = _write_batch(quarantine_path)

    def split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_clean(prepare.clean_sales(batch), batch_id)
            write_rejected(prepare.sales_quarantine(batch), batch_id)
        finally:
            batch.unpersist()

    return _run(stream.writeStream.foreachBatch(split), checkpoint, available_now)


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a per-batch table without the batch column."""
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(path).drop(BATCH_COLUMN)


CLEAN_SCHEMA = "date date, item_id bigint, price decimal(10,2), item_count int, loaded_at timestamp"
QUARANTINE_SCHEMA = "date string, item_id bigint, price double, item_count double, loaded_at timestamp, reason string"


# -- Monthly demand ------------------------------------------------------------


MONTHLY_KEYS = ["year", "month", "item_id"]
MONTHLY_SCHEMA = "year int, month int, item_id bigint, store_id bigint, monthly_units_sold bigint"


def run_monthly_demand(
    spark: SparkSession,
    source: str,
    menu: DataFrame,
    sink_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep monthly units per item current as lines stream in.

    Running sums per (year, month, item) live in the state store; each batch
    writes the months it changed, with the item's store, to the sink.
    """
    lines = prepare.counted_units(stream_sales(spark, source, max_files_per_trigger))
    running = lines.groupBy(
        F.year("ds").cast("int").alias("year"),
        F.month("ds").cast("int").alias("month"),
        "item_id",
    ).agg(F.sum("units").cast("long").alias("monthly_units_sold"))
    keys = prepare.menu_keys(menu)
    write = _write_versions(sink_path, MONTHLY_KEYS)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        attached = changed.join(keys, "item_id", "inner")
        write(attached.select("year", "month", "item_id", "store_id", "monthly_units_sold"), batch_id)

    return _run(running.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, available_now)


def current_monthly_demand(spark: SparkSession, sink_path: str) -> DataFrame:
    return current_table(spark, sink_path, MONTHLY_KEYS, MONTHLY_SCHEMA)


# -- Audit --------------------------------------------------------------------


AUDIT_PARTS_SCHEMA = (
    "item_id bigint, lines bigint, null_dates bigint, min_date date, max_date date, "
    "invalid_item_count bigint, clean_rows bigint"
)


def run_sales_audit(
    spark: SparkSession,
    source: str,
    sink_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-item line counts of the audit current as lines stream in."""
    raw = stream_sales(spark, source, max_files_per_trigger)
    date = parse_iso_date(F.col("date"))
    units = round_units(F.col("item_count"), "bigint")
    valid_count = units.isNotNull() & (units >= 0)
    running = raw.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(date.isNull()).alias("null_dates"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
        F.count_if(~valid_count).alias("invalid_item_count"),
        F.count_if(date.isNotNull() & F.col("item_id").isNotNull() & valid_count).alias("clean_rows"),
    )
    return _run(running.writeStream.outputMode("update").foreachBatch(_write_versions(sink_path, ["item_id"])), checkpoint, available_now)


def current_sales_audit(spark: SparkSession, sink_path: str, menu: DataFrame) -> DataFrame:
    """The audit row from the latest per-item counts and the current menu."""
    per_item = current_table(spark, sink_path, ["item_id"], AUDIT_PARTS_SCHEMA)
    ids = menu.select(F.col("id").alias("menu_id")).distinct()
    flagged = per_item.join(ids, per_item["item_id"] == ids["menu_id"], "left")
    return flagged.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("total_sales"),
        F.coalesce(F.sum("null_dates"), F.lit(0)).cast("long").alias("null_dates"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.coalesce(F.sum(F.when(F.col("menu_id").isNull(), F.col("lines"))), F.lit(0)).cast("long").alias("invalid_item_id"),
        F.coalesce(F.sum("invalid_item_count"), F.lit(0)).cast("long").alias("invalid_item_count"),
        F.coalesce(F.sum("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"),
    )
