"""Declared schemas and readers for the three input tables.

Inputs are always read with an explicit ``StructType``: nothing is
inferred, and a file whose columns drift fails loudly instead of silently
changing types. Raw tables are never modified; typing happens in a
projection (see ``salescast.operators.prepare``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES_TRAIN = "sales_train"
MENU_ITEMS = "menu_items"
RESTAURANTS = "restaurants"

# Raw sales lines as they arrive from the tills: text dates, fractional counts.
RAW_SALES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("item_count", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_MENU_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("kcal", T.IntegerType()),
        T.StructField("cost", T.DoubleType()),
    ]
)

RESTAURANTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

TYPED_SALES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("item_count", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    SALES_TRAIN: RAW_SALES_SCHEMA,
    MENU_ITEMS: RAW_MENU_SCHEMA,
    RESTAURANTS: RESTAURANTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALES_TRAIN)


def read_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MENU_ITEMS)


def read_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RESTAURANTS)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with a declared schema.

    Lines end in LF or CRLF, the last one also in neither. Values with
    commas, quotes or line breaks are quoted, quotes within them doubled. Text is
    kept as written, blanks included; missing text is empty text, while other
    missing values are null. A value that does not fit its type fails the read.
    """
    *_, last = schema.fields
    # Records are split at LF, so a CRLF leaves its CR on the last value; line breaks within quotes stay as they are.
    as_text = T.StructType([*schema.fields[:-1], T.StructField(last.name, T.StringType())])
    rows = (
        spark.read.schema(as_text)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .csv(path)
        .withColumn(last.name, F.regexp_replace(last.name, r"\r\z", ""))
    )
    text = isinstance(last.dataType, T.StringType)
    rows = rows if text else rows.withColumn(last.name, F.nullif(last.name, F.lit("")).cast(last.dataType))
    return rows.fillna("", [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)])


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table from a relational database over JDBC.

    With a numeric ``partition_column`` and its bounds the read is split
    into ``num_partitions`` parallel range queries, one per task, instead
    of a single connection pulling the whole table. Bounds only set the
    split points; rows outside them are still read.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs bounds and a partition count")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def stream_sales(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw sales lines as a stream of Parquet files.

    ``path`` is a landing folder that receives new files, or one Parquet
    file (read through a one-file pattern, since the file source lists
    folders). New files are picked up in order of arrival.
    """
    reader = spark.readStream.schema(RAW_SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_listable(spark, path))


def _as_listable(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"
