"""Streaming jobs run to completion over a folder of input tables.

Each job streams ``sales_train`` (stored in load-time order) through the
incremental pipeline until every available file is processed, then
returns the current state of its sink. Every call uses fresh sink and
checkpoint folders, so a call never sees an earlier call's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.sources import fresh_run_dir, read_menu, table_path
from salescast.sources.tables import SALES_TRAIN
from salescast.streaming import incremental as inc


def incremental_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly item demand kept current while sales lines stream in."""
    run = fresh_run_dir(spark, "incremental-monthly-demand")
    inc.run_monthly_demand(
        spark, table_path(data_dir, SALES_TRAIN), read_menu(spark, data_dir), f"{run}/sink", f"{run}/checkpoint"
    )
    return inc.current_monthly_demand(spark, f"{run}/sink")


def streaming_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean sales table built from the stream; rejected lines go apart."""
    run = fresh_run_dir(spark, "streaming-clean-sales")
    inc.run_clean_sales(
        spark, table_path(data_dir, SALES_TRAIN), f"{run}/clean", f"{run}/quarantine", f"{run}/checkpoint"
    )
    return inc.read_partitioned(spark, f"{run}/clean", inc.CLEAN_SCHEMA)


def streaming_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality audit kept current over the sales stream."""
    run = fresh_run_dir(spark, "streaming-sales-audit")
    inc.run_sales_audit(spark, table_path(data_dir, SALES_TRAIN), f"{run}/sink", f"{run}/checkpoint")
    return inc.current_sales_audit(spark, f"{run}/sink", read_menu(spark, data_dir))
