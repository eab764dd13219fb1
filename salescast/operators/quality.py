"""Data quality checks over raw sales and the menu.

Each check is an aggregate expression, and checks that read the same table
share one scan. Checks that need the menu (orphan lines) first reduce the
sales lines to one row per ``item_id`` -- partial aggregation runs before
the shuffle -- and only that per-id table meets the menu, so no check joins
the fact table line by line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions.columns import month_start_of, parse_iso_date, round_units, utc_date
from salescast.operators.prepare import menu_keys


def _menu_ids(menu: DataFrame) -> DataFrame:
    return menu.select(F.col("id").alias("menu_id")).distinct()


def per_item_line_stats(raw_sales: DataFrame) -> DataFrame:
    """Per ``item_id`` (null included): line counts the audits need."""
    date = parse_iso_date(F.col("date"))
    units = round_units(F.col("item_count"), "bigint")
    valid_count = units.isNotNull() & (units >= 0)
    clean = date.isNotNull() & F.col("item_id").isNotNull() & valid_count
    return raw_sales.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(date.isNull()).alias("null_dates"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
        F.count_if(~valid_count).alias("invalid_item_count"),
        F.count_if(clean).alias("clean_rows"),
    )


def _with_menu_flag(per_item: DataFrame, menu: DataFrame) -> DataFrame:
    ids = _menu_ids(menu)
    return per_item.join(ids, per_item["item_id"] == ids["menu_id"], "left").withColumn(
        "in_menu", F.col("menu_id").isNotNull()
    )


def sales_audit(raw_sales: DataFrame, menu: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One-row audit of raw sales, the menu and the restaurants.

    Columns: total_sales, total_items, total_restaurants, null_dates,
    min_date, max_date, invalid_item_id, invalid_item_count, clean_rows.
    """
    return audit_from_counts(per_item_line_stats(raw_sales), menu, restaurants)


def audit_from_counts(per_item: DataFrame, menu: DataFrame, restaurants: DataFrame) -> DataFrame:
    """:func:`sales_audit` from the counts of :func:`per_item_line_stats`."""
    flagged = _with_menu_flag(per_item, menu)
    sales = flagged.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("total_sales"),
        F.coalesce(F.sum("null_dates"), F.lit(0)).cast("long").alias("null_dates"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.coalesce(F.sum(F.when(~F.col("in_menu"), F.col("lines"))), F.lit(0)).cast("long").alias("invalid_item_id"),
        F.coalesce(F.sum("invalid_item_count"), F.lit(0)).cast("long").alias("invalid_item_count"),
        F.coalesce(F.sum("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"),
    )
    items = menu.agg(F.count(F.lit(1)).alias("total_items"))
    stores = restaurants.agg(F.count(F.lit(1)).alias("total_restaurants"))
    # Three one-row results stacked and folded into one row.
    stacked = sales.unionByName(items, allowMissingColumns=True).unionByName(stores, allowMissingColumns=True)
    return stacked.agg(
        F.max("total_sales").alias("total_sales"),
        F.max("total_items").alias("total_items"),
        F.max("total_restaurants").alias("total_restaurants"),
        F.max("null_dates").alias("null_dates"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.max("invalid_item_id").alias("invalid_item_id"),
        F.max("invalid_item_count").alias("invalid_item_count"),
        F.max("clean_rows").alias("clean_rows"),
    )


def orphan_item_ids(raw_sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Item ids on sales lines that are not in the menu, with their line counts.

    A null ``item_id`` forms one row of its own.
    """
    per_item = raw_sales.groupBy("item_id").agg(F.count(F.lit(1)).alias("lines"))
    ids = _menu_ids(menu)
    return per_item.join(ids, per_item["item_id"] == ids["menu_id"], "left_anti").select("item_id", "lines")


def orphan_sales_count(raw_sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Number of sales lines whose item is null or missing from the menu."""
    return orphan_item_ids(raw_sales, menu).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("invalid_item_id")
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table: ``table_name, row_count``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def distinct_sample(df: DataFrame, column: str, n: int = 5) -> DataFrame:
    """The ``n`` smallest distinct non-null values of ``column``.

    Strings compare as UTF-8 bytes. Distinct values are deduplicated by a
    partial aggregate before the shuffle, and only the top ``n`` reach the
    driver's final merge.
    """
    return (
        df.select(column)
        .where(F.col(column).isNotNull())
        .distinct()
        .orderBy(column)
        .limit(n)
    )


def clean_reconciliation(raw_sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Lines before cleaning, after cleaning and after the menu join.

    Columns: original_rows, clean_rows, joined_rows, dropped_invalid,
    lost_in_join.
    """
    return reconciliation_from_counts(per_item_line_stats(raw_sales), menu)


def reconciliation_from_counts(per_item: DataFrame, menu: DataFrame) -> DataFrame:
    """:func:`clean_reconciliation` from the counts of :func:`per_item_line_stats`."""
    flagged = _with_menu_flag(per_item, menu)
    totals = flagged.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("original_rows"),
        F.coalesce(F.sum("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"),
        F.coalesce(F.sum(F.when(F.col("in_menu"), F.col("clean_rows"))), F.lit(0)).cast("long").alias("joined_rows"),
    )
    return totals.select(
        "original_rows",
        "clean_rows",
        "joined_rows",
        (F.col("original_rows") - F.col("clean_rows")).alias("dropped_invalid"),
        (F.col("clean_rows") - F.col("joined_rows")).alias("lost_in_join"),
    )


def months_observed(item_months: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Months with at least one clean line per series, most first."""
    keys = keys or ["item_id"]
    return (
        item_months.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("months_observed"))
        .orderBy(F.col("months_observed").desc(), *keys)
    )


def series_gaps(item_months: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """First and last observed month, span and months missing inside it."""
    keys = keys or ["item_id"]
    g = item_months.groupBy(*keys).agg(
        F.min("ds").alias("first_month"),
        F.max("ds").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("observed_months"),
    )
    span = (
        (F.year("last_month") - F.year("first_month")) * 12 + F.month("last_month") - F.month("first_month") + 1
    ).cast("int")
    return g.select(
        *keys,
        "first_month",
        "last_month",
        span.alias("span_months"),
        "observed_months",
        (span - F.col("observed_months")).cast("int").alias("missing_months"),
    )


def late_arrivals(raw_sales: DataFrame) -> DataFrame:
    """Per sale month: lines, lines loaded after the month closed, longest delay.

    Reads every line with a valid date, whatever its item or count. Load
    dates are taken in UTC.
    """
    date = parse_iso_date(F.col("date"))
    dated = raw_sales.select(date.alias("date"), utc_date(F.col("loaded_at")).alias("load_date")).where(
        F.col("date").isNotNull()
    )
    return dated.groupBy(month_start_of(F.col("date")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("load_date") > F.last_day(F.col("date"))).alias("late_lines"),
        F.max(F.datediff(F.col("load_date"), F.col("date"))).cast("int").alias("max_delay_days"),
    )


def demand_revisions(raw_sales: DataFrame, menu: DataFrame, grace_days: int = 1) -> DataFrame:
    """Per sale month: menu-item units known at close, final units and the revision.

    A clean line of a menu item is known at close when it was loaded (UTC
    date) no later than ``grace_days`` after the month's last day. Lines are
    pre-aggregated per item and month before they meet the menu.
    """
    date = parse_iso_date(F.col("date"))
    units = round_units(F.col("item_count"), "bigint")
    lines = raw_sales.select(
        "item_id", date.alias("date"), units.alias("units"), utc_date(F.col("loaded_at")).alias("load_date")
    ).where(F.col("date").isNotNull() & F.col("item_id").isNotNull() & (F.col("units") >= 0))
    on_time = F.col("load_date") <= F.date_add(F.last_day(F.col("date")), grace_days)
    per_item = lines.groupBy("item_id", month_start_of(F.col("date")).alias("ds")).agg(
        F.sum(F.when(on_time, F.col("units")).otherwise(F.lit(0))).alias("at_close"),
        F.sum("units").alias("final"),
    )
    ids = menu.select(F.col("id").alias("item_id"))
    kept = per_item.join(ids, "item_id", "left_semi")
    monthly = kept.groupBy("ds").agg(
        F.sum("at_close").cast("long").alias("units_at_close"), F.sum("final").cast("long").alias("units_final")
    )
    return monthly.select(
        "ds",
        "units_at_close",
        "units_final",
        (F.col("units_final") - F.col("units_at_close")).alias("late_units"),
        F.when(
            F.col("units_at_close") > 0,
            F.lit(100.0) * (F.col("units_final") - F.col("units_at_close")) / F.col("units_at_close"),
        ).alias("revision_pct"),
    )
