"""Typing, cleaning and monthly aggregation of raw sales lines.

The cleaning rules follow the project's preparation job:

* ``date`` must be a real YYYY-MM-DD calendar date,
* ``item_id`` must be present,
* ``item_count``, rounded half away from zero, must be present and at
  least 0 (zero sales are valid, returns are not).

Lines naming unknown items, repeated lines and lines without a price pass
cleaning; unknown items drop out only when sales meet the menu.

Scale notes. The sales table is the only large input. Monthly aggregates
pre-aggregate it to one row per item and month *before* joining the menu,
so the fact table is never joined line by line and the shuffle carries at
most (partitions x item-months) rows, whatever the skew of a hot item.
The menu join is left to the planner: adaptive execution broadcasts the
menu when its measured size is under the broadcast threshold and uses a
sort-merge join otherwise, so nothing is broadcast without a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.columns import (
    is_iso_date,
    month_start_of,
    parse_iso_date,
    round_money,
    round_units,
    valid_units,
)

TYPED_COLUMNS = ["date", "item_id", "price", "item_count", "loaded_at"]

#: Counts above it, and those that are not a number, do not fit a ``bigint``.
LARGEST_UNITS = float(2**63 - 1)

REASON_NULL_DATE = "null_date"
REASON_NULL_ITEM = "null_item"
REASON_INVALID_COUNT = "invalid_count"


def type_sales(raw: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Typed copy of raw sales lines; every line is kept.

    date becomes a ``DateType`` (null when not a YYYY-MM-DD calendar date),
    price a two-decimal money value and item_count a whole number, both
    rounded half away from zero. ``item_id`` and ``loaded_at`` are unchanged.
    """
    return raw.select(
        parse_iso_date(F.col("date"), strict=strict_dates).alias("date"),
        F.col("item_id"),
        round_money(F.col("price")).alias("price"),
        round_units(F.col("item_count")).alias("item_count"),
        F.col("loaded_at"),
    )


def is_clean(typed: DataFrame) -> Column:
    """Cleaning predicate over typed columns."""
    return (
        F.col("date").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("item_count").isNotNull()
        & (F.col("item_count") >= 0)
    )


def raw_clean_filter() -> Column:
    """Filters on raw columns that the clean predicate implies.

    They are exact consequences of the typed rules, so adding them changes
    no result; written on raw columns they reach the Parquet scan as pushed
    filters and let it skip data early.
    """
    return F.col("date").isNotNull() & F.col("item_id").isNotNull() & valid_units(F.col("item_count"))


def clean_sales(raw: DataFrame) -> DataFrame:
    """Typed lines that pass cleaning, with all columns (the clean table).

    The table holds counts as ``int``, so a line of more than 2,147,483,647 units
    is quarantined here. Demand and the audits read the raw counts and include it.
    """
    typed = type_sales(raw.filter(raw_clean_filter()))
    return typed.filter(is_clean(typed))


def quarantine_reason() -> Column:
    """First cleaning rule a raw line breaks, or null when it passes."""
    date_ok = parse_iso_date(F.col("date")).isNotNull()
    units = round_units(F.col("item_count"))
    return (
        F.when(~date_ok | F.col("date").isNull(), F.lit(REASON_NULL_DATE))
        .when(F.col("item_id").isNull(), F.lit(REASON_NULL_ITEM))
        .when(units.isNull() | (units < 0), F.lit(REASON_INVALID_COUNT))
    )


def sales_quarantine(raw: DataFrame) -> DataFrame:
    """Raw lines rejected by cleaning, unchanged, with the first rule broken."""
    return raw.select(*[F.col(c) for c in TYPED_COLUMNS], quarantine_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def counted_units(raw: DataFrame, *carry: str) -> DataFrame:
    """Clean lines reduced to what the monthly aggregates read.

    Columns: ``item_id``, ``ds`` (first day of the sale month), ``units`` and
    those named in ``carry``. Only these raw columns are read from storage.
    """
    clean = raw_clean_filter() & is_iso_date("date") & (F.col("item_count") <= LARGEST_UNITS)
    # The filter has checked dates and counts, so typing need not check them a second time.
    return raw.select("date", "item_id", "item_count", *carry).filter(clean).select(
        "item_id",
        month_start_of(F.col("date").try_cast("date")).alias("ds"),
        round_units("item_count", "bigint").alias("units"),
        *carry,
    )


def type_menu(raw_menu: DataFrame) -> DataFrame:
    """Typed menu: cost as two-decimal money, everything else unchanged."""
    return raw_menu.select(
        "id",
        "store_id",
        "name",
        "kcal",
        round_money(F.col("cost")).alias("cost"),
    )


def menu_keys(menu: DataFrame) -> DataFrame:
    """The menu reduced to its join keys: item ``id`` and ``store_id``."""
    return menu.select(F.col("id").alias("item_id"), "store_id")


def item_month_units(raw_sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Units per menu item and month: ``item_id, store_id, ds, units, lines``.

    Pre-aggregates clean lines per item and month (partial aggregation runs
    before the shuffle), then keeps items found in the menu and attaches
    their store.
    """
    return _units_per_item_month(counted_units(raw_sales), menu)


def _units_per_item_month(lines: DataFrame, menu: DataFrame) -> DataFrame:
    per_item = lines.groupBy("item_id", "ds").agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    return per_item.join(menu_keys(menu), "item_id", "inner").select(
        "item_id", "store_id", "ds", "units", "lines"
    )


def monthly_demand(raw_sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Units sold per item and calendar month, with the item's restaurant.

    One row per year, month and item with at least one clean line of a menu
    item; months without lines have no row.
    """
    return item_month_units(raw_sales, menu).select(
        F.year("ds").alias("year"),
        F.month("ds").alias("month"),
        "item_id",
        "store_id",
        F.col("units").cast("long").alias("monthly_units_sold"),
    )


def store_month_units(raw_sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Units per restaurant and month: ``store_id, ds, units``.

    Sums the item-month aggregate, so the second aggregation reads at most
    one row per item and month.
    """
    return (
        item_month_units(raw_sales, menu)
        .groupBy("store_id", "ds")
        .agg(F.sum("units").cast("long").alias("units"))
    )
