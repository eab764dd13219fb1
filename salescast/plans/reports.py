"""Planning reports: demand patterns, the value of sales, and repeated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.columns import month_start_of, parse_iso_date, round_money, round_units
from salescast.operators.prepare import raw_clean_filter
from salescast.plans.preparation import CLEAN_SALES_SQL, REGULAR_ITEM_SERIES_SQL
from salescast.plans.study import END_MONTH, packed_item_series
from salescast.sources import read_menu, read_restaurants, read_sales

# Syntetos, Boylan and Croston (2005): limits of the mean interval between months
# with sales and of the squared coefficient of variation of their units.
INTERVAL_LIMIT = 1.32
VARIATION_LIMIT = 0.49

DEMAND_PATTERN_SQL = f"""
WITH p AS (
  SELECT item_id, count(*) AS months, count(*) FILTER (WHERE y > 0) AS active,
         var_pop(y) FILTER (WHERE y > 0) / pow(avg(y) FILTER (WHERE y > 0), 2) AS cv2
  FROM ({REGULAR_ITEM_SERIES_SQL}) s GROUP BY item_id
)
SELECT item_id, CAST(months AS INTEGER) AS months, CAST(active AS INTEGER) AS active_months,
       CASE WHEN active > 0 THEN months / active END AS demand_interval, cv2,
       CASE WHEN active = 0 THEN NULL
            WHEN months / active < {INTERVAL_LIMIT} THEN CASE WHEN cv2 < {VARIATION_LIMIT} THEN 'smooth' ELSE 'erratic' END
            WHEN cv2 < {VARIATION_LIMIT} THEN 'intermittent' ELSE 'lumpy' END AS pattern
FROM p
"""

RESTAURANT_SALES_VALUE_SQL = f"""
WITH v AS (
  SELECT i.store_id, CAST(date_trunc('month', s.date) AS DATE) AS ds, s.item_count AS n, s.price,
         CAST(round(CAST(CAST(i.cost AS VARCHAR) AS DECIMAL(20, 6)), 2) AS DECIMAL(10, 2)) AS cost
  FROM ({CLEAN_SALES_SQL}) s JOIN menu_items i ON s.item_id = i.id
), m AS (
  SELECT store_id, ds, CAST(sum(n) AS BIGINT) AS units,
         CAST(coalesce(sum(n) FILTER (WHERE price IS NULL), 0) AS BIGINT) AS unpriced_units,
         CAST(coalesce(sum(price * n), 0) AS DECIMAL(20, 2)) AS revenue,
         CAST(coalesce(sum(cost * n) FILTER (WHERE price IS NOT NULL), 0) AS DECIMAL(20, 2)) AS cost
  FROM v GROUP BY 1, 2
)
SELECT m.store_id, m.ds, r.name AS store_name, units, unpriced_units, revenue, cost,
       CAST(revenue - cost AS DECIMAL(20, 2)) AS margin
FROM m LEFT JOIN restaurants r ON r.id = m.store_id
"""

REPEATED_SALES_REPORT_SQL = f"""
WITH g AS (
  SELECT date, item_id, item_count, count(*) AS n, round(item_count) AS units
  FROM sales_train GROUP BY date, item_id, price, item_count, loaded_at
), c AS (
  SELECT CAST(date_trunc('month', CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS DATE) AS ds, n, units
  FROM g JOIN menu_items i ON i.id = g.item_id
  WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND units >= 0
)
SELECT ds, CAST(sum(n) AS BIGINT) AS lines, CAST(sum(n - 1) AS BIGINT) AS repeated_lines,
       CAST(sum(n * units) AS BIGINT) AS units, CAST(sum((n - 1) * units) AS BIGINT) AS repeated_units
FROM c WHERE ds IS NOT NULL GROUP BY ds
"""


def demand_pattern(spark: SparkSession, data_dir: str, end: str = END_MONTH) -> DataFrame:
    """Class of each item's demand: smooth, erratic, intermittent or lumpy.

    Tells for which items a smoothing forecast can be trusted. Items without any
    month of sales above zero have no class.
    """
    return classify_demand(packed_item_series(spark, data_dir, end=end))


def classify_demand(packed: DataFrame) -> DataFrame:
    """:func:`demand_pattern` of packed item series."""
    series = packed.select("item_id", F.col("n").cast("int").alias("months"), F.filter("y", lambda y: y > 0).alias("active"))
    total = lambda power: F.aggregate("active", F.lit(0.0), lambda acc, y: acc + F.pow(y, F.lit(power)))
    sums = series.select("item_id", "months", F.size("active").alias("active_months"), total(1).alias("s1"), total(2).alias("s2"))
    any_active = F.col("active_months") > 0
    measured = sums.select(
        "item_id",
        "months",
        "active_months",
        F.when(any_active, F.col("months") / F.col("active_months")).alias("demand_interval"),
        F.when(any_active, F.greatest(F.col("active_months") * F.col("s2") / (F.col("s1") * F.col("s1")) - 1, F.lit(0.0))).alias("cv2"),
    )
    steady = F.col("cv2") < VARIATION_LIMIT
    often = F.when(steady, "smooth").otherwise("erratic")
    seldom = F.when(steady, "intermittent").otherwise("lumpy")
    return measured.withColumn("pattern", F.when(F.col("demand_interval") < INTERVAL_LIMIT, often).when(any_active, seldom))


def restaurant_sales_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, item cost and margin per restaurant and month.

    Lines without a price count as units but not as money. Lines are summed per
    item and month before they meet the menu.
    """
    lines = read_sales(spark, data_dir).filter(raw_clean_filter()).select(
        "item_id",
        month_start_of(parse_iso_date(F.col("date"))).alias("ds"),
        round_units(F.col("item_count"), "bigint").alias("n"),
        round_money(F.col("price")).alias("price"),
    )
    no_price = F.col("price").isNull()
    per_item = lines.where("ds is not null and n >= 0").groupBy("item_id", "ds").agg(
        F.sum("n").alias("units"),
        F.sum(F.when(no_price, F.col("n")).otherwise(0)).alias("unpriced_units"),
        F.sum(F.col("price") * F.col("n").cast("decimal(18,0)")).alias("revenue"),
    )
    menu = read_menu(spark, data_dir).select(F.col("id").alias("item_id"), "store_id", round_money(F.col("cost")).alias("item_cost"))
    priced = (F.col("units") - F.col("unpriced_units")).cast("decimal(18,0)")
    money = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)")
    stores = per_item.join(menu, "item_id").groupBy("store_id", "ds").agg(
        F.sum("units").alias("units"),
        F.sum("unpriced_units").alias("unpriced_units"),
        money(F.col("revenue")).alias("revenue"),
        money(F.col("item_cost") * priced).alias("cost"),
    )
    names = read_restaurants(spark, data_dir).select(F.col("id").alias("store_id"), F.col("name").alias("store_name"))
    return stores.join(names, "store_id", "left").select(
        "store_id", "ds", "store_name", "units", "unpriced_units", "revenue", "cost", (F.col("revenue") - F.col("cost")).cast("decimal(20,2)").alias("margin")
    )


def repeated_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines that arrived more than once, and the units they add, per sale month.

    Lines are repeats if all their columns are equal. They are grouped by the whole
    line, so a hot item is spread over all tasks.
    """
    columns = ["date", "item_id", "price", "item_count", "loaded_at"]
    groups = read_sales(spark, data_dir).filter(raw_clean_filter()).groupBy(*columns).agg(F.count("*").alias("n"))
    per_item = (
        groups.select("item_id", month_start_of(parse_iso_date(F.col("date"))).alias("ds"), round_units(F.col("item_count"), "bigint").alias("u"), "n")
        .where("ds is not null and u >= 0")
        .groupBy("item_id", "ds")
        .agg(F.sum("n").alias("lines"), F.sum(F.expr("n - 1")).alias("repeated_lines"), F.sum(F.expr("n * u")).alias("units"), F.sum(F.expr("(n - 1) * u")).alias("repeated_units"))
    )
    menu = read_menu(spark, data_dir).select(F.col("id").alias("item_id"))
    totals = ["lines", "repeated_lines", "units", "repeated_units"]
    return per_item.join(menu, "item_id", "left_semi").groupBy("ds").agg(*[F.sum(c).alias(c) for c in totals])
