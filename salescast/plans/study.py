"""Settings of the demand study and the shared preparation steps of its jobs.

The study forecasts monthly units per menu item (and per restaurant). It
trains on months through September 2021, holds out the three months after
it and builds series through December 2021, the last whole month of sales.
Every job takes the folder holding the input tables as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import prepare, series
from salescast.sources import read_menu, read_sales

# Study calendar: last training month, last series month and the first
# month of the restaurant-level calendar.
CUTOFF = "2021-09"
END_MONTH = "2021-12"
STORE_START = "2018-01"
HORIZON = 3
SEASON = 12

ITEM_KEYS = ["item_id"]
STORE_KEYS = ["store_id"]


def item_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean units per menu item and month: item_id, store_id, ds, units, lines."""
    return prepare.item_month_units(read_sales(spark, data_dir), read_menu(spark, data_dir))


def packed_item_series(spark: SparkSession, data_dir: str, item_filter: list[int] | None = None, end: str = END_MONTH) -> DataFrame:
    """Regular item series from first sale to month ``end``, packed."""
    months = item_months(spark, data_dir).select("item_id", "ds", "units")
    if item_filter is not None:
        months = months.where(F.col("item_id").isin(item_filter))
    return series.pack_series(months, ITEM_KEYS, end=end)


def packed_store_series(spark: SparkSession, data_dir: str, end: str = END_MONTH) -> DataFrame:
    """Regular restaurant series over the study's whole calendar, packed."""
    stores = prepare.store_month_units(read_sales(spark, data_dir), read_menu(spark, data_dir))
    return series.pack_series(stores, STORE_KEYS, end=end, start=STORE_START)
