"""Preparation and audit jobs over a folder of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that the
project stores as tables (the clean sales, the quarantine, monthly demand)
write them under the session's output root, replacing earlier versions,
and return the stored table.

The ``*_SQL`` constants state the same results in plain SQL over tables
named ``sales_train``, ``menu_items`` and ``restaurants``; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import approx, prepare, quality, series
from salescast.plans.study import CUTOFF, END_MONTH, ITEM_KEYS, STORE_KEYS, STORE_START, item_months
from salescast.sources import (
    RAW_MENU_SCHEMA,
    RESTAURANTS_SCHEMA,
    csv_scan,
    output_path,
    read_menu,
    read_restaurants,
    read_sales,
    reliable_checkpoint,
    replace_table,
)

# -- SQL statements of the results, for tests ------------------------------

# Typed sales lines: the shared first step of the SQL statements below.
TYPED_SALES_SQL = """
SELECT
  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
  item_id,
  CAST(round(CAST(CAST(price AS VARCHAR) AS DECIMAL(20, 6)), 2) AS DECIMAL(10, 2)) AS price,
  CAST(round(item_count) AS INTEGER) AS item_count,
  loaded_at
FROM sales_train
"""

CLEAN_SALES_SQL = f"""
SELECT * FROM ({TYPED_SALES_SQL}) t
WHERE date IS NOT NULL AND item_id IS NOT NULL AND item_count IS NOT NULL AND item_count >= 0
"""

MONTHLY_DEMAND_SQL = f"""
SELECT CAST(year(s.date) AS INTEGER) AS year, CAST(month(s.date) AS INTEGER) AS month,
       s.item_id, i.store_id, CAST(sum(s.item_count) AS BIGINT) AS monthly_units_sold
FROM ({CLEAN_SALES_SQL}) s JOIN menu_items i ON s.item_id = i.id
GROUP BY 1, 2, 3, 4
"""

# Units per menu item and month with the month's first day as ds.
ITEM_MONTHS_SQL = f"""
SELECT s.item_id, i.store_id, CAST(date_trunc('month', s.date) AS DATE) AS ds,
       CAST(sum(s.item_count) AS BIGINT) AS units
FROM ({CLEAN_SALES_SQL}) s JOIN menu_items i ON s.item_id = i.id
GROUP BY 1, 2, 3
"""

TYPED_SALES_LOAD_SQL = TYPED_SALES_SQL

MENU_LOAD_SQL = """
SELECT id, store_id, name, kcal,
       CAST(round(CAST(CAST(cost AS VARCHAR) AS DECIMAL(20, 6)), 2) AS DECIMAL(10, 2)) AS cost
FROM menu_items
"""

RESTAURANTS_LOAD_SQL = "SELECT id, name FROM restaurants"

SALES_QUARANTINE_SQL = f"""
SELECT r.date, r.item_id, r.price, r.item_count, r.loaded_at,
  CASE WHEN t.date IS NULL THEN 'null_date'
       WHEN r.item_id IS NULL THEN 'null_item'
       ELSE 'invalid_count' END AS reason
FROM sales_train r, LATERAL (
  SELECT CASE WHEN regexp_full_match(r.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) END AS date,
         CAST(round(r.item_count) AS INTEGER) AS cnt) t
WHERE t.date IS NULL OR r.item_id IS NULL OR t.cnt IS NULL OR t.cnt < 0
"""

ORPHAN_SALES_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS invalid_item_id
FROM sales_train s LEFT JOIN menu_items i ON s.item_id = i.id
WHERE i.id IS NULL
"""

ORPHAN_ITEM_IDS_SQL = """
SELECT s.item_id, CAST(count(*) AS BIGINT) AS lines
FROM sales_train s LEFT JOIN menu_items i ON s.item_id = i.id
WHERE i.id IS NULL
GROUP BY 1
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'sales_train' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sales_train
UNION ALL SELECT 'menu_items', CAST(count(*) AS BIGINT) FROM menu_items
UNION ALL SELECT 'restaurants', CAST(count(*) AS BIGINT) FROM restaurants
"""

DATE_FORMAT_SAMPLE_SQL = """
SELECT DISTINCT date FROM sales_train WHERE date IS NOT NULL ORDER BY date LIMIT 5
"""

CLEAN_RECONCILIATION_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_SALES_SQL}) x)
SELECT o.n AS original_rows, k.n AS clean_rows, j.n AS joined_rows,
       o.n - k.n AS dropped_invalid, k.n - j.n AS lost_in_join
FROM (SELECT CAST(count(*) AS BIGINT) n FROM sales_train) o,
     (SELECT CAST(count(*) AS BIGINT) n FROM c) k,
     (SELECT CAST(count(*) AS BIGINT) n FROM c JOIN menu_items i ON c.item_id = i.id) j
"""

SALES_AUDIT_SQL = f"""
WITH t AS (SELECT * FROM ({TYPED_SALES_SQL}) x)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM t) AS total_sales,
  (SELECT CAST(count(*) AS BIGINT) FROM menu_items) AS total_items,
  (SELECT CAST(count(*) AS BIGINT) FROM restaurants) AS total_restaurants,
  (SELECT CAST(count(*) AS BIGINT) FROM t WHERE date IS NULL) AS null_dates,
  (SELECT min(date) FROM t) AS min_date,
  (SELECT max(date) FROM t) AS max_date,
  (SELECT CAST(count(*) AS BIGINT) FROM t LEFT JOIN menu_items i ON t.item_id = i.id WHERE i.id IS NULL)
    AS invalid_item_id,
  (SELECT CAST(count(*) AS BIGINT) FROM t WHERE item_count IS NULL OR item_count < 0) AS invalid_item_count,
  (SELECT CAST(count(*) AS BIGINT) FROM t
    WHERE date IS NOT NULL AND item_id IS NOT NULL AND item_count IS NOT NULL AND item_count >= 0)
    AS clean_rows
"""

STREAMING_SALES_AUDIT_SQL = f"""
SELECT total_sales, null_dates, min_date, max_date, invalid_item_id, invalid_item_count, clean_rows
FROM ({SALES_AUDIT_SQL}) a
"""

MONTHS_OBSERVED_SQL = f"""
SELECT item_id, CAST(count(*) AS BIGINT) AS months_observed
FROM ({ITEM_MONTHS_SQL}) m GROUP BY item_id
"""

SERIES_GAP_REPORT_SQL = f"""
SELECT item_id, min(ds) AS first_month, max(ds) AS last_month,
  CAST(date_diff('month', min(ds), max(ds)) + 1 AS INTEGER) AS span_months,
  CAST(count(*) AS INTEGER) AS observed_months,
  CAST(date_diff('month', min(ds), max(ds)) + 1 - count(*) AS INTEGER) AS missing_months
FROM ({ITEM_MONTHS_SQL}) m GROUP BY item_id
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH t AS (SELECT date, CAST(timezone('UTC', loaded_at) AS DATE) AS load_date
           FROM ({TYPED_SALES_SQL}) x WHERE date IS NOT NULL)
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE load_date > last_day(date)) AS BIGINT) AS late_lines,
       CAST(max(date_diff('day', date, load_date)) AS INTEGER) AS max_delay_days
FROM t GROUP BY 1
"""

SELECT_ITEM_SERIES_SQL = f"""
SELECT item_id, CAST(year(ds) AS INTEGER) AS year, CAST(month(ds) AS INTEGER) AS month, ds,
       store_id, units AS monthly_units_sold
FROM ({ITEM_MONTHS_SQL}) m WHERE item_id IN (25)
"""

SERIES_POSITIONS_SQL = f"""
SELECT item_id, ds, CAST(row_number() OVER (PARTITION BY item_id ORDER BY ds) AS INTEGER) AS t, units
FROM ({ITEM_MONTHS_SQL}) m
"""

SERIES_HEAD_SQL = f"SELECT * FROM ({SERIES_POSITIONS_SQL}) p WHERE t <= 6"

# Item series: every month from the first sale to 2021-12, 0 where none.
REGULAR_ITEM_SERIES_SQL = f"""
WITH m AS (SELECT item_id, ds, units FROM ({ITEM_MONTHS_SQL}) x),
     f AS (SELECT item_id, min(ds) AS first_ds FROM m GROUP BY item_id),
     cal AS (SELECT f.item_id, CAST(g.generate_series AS DATE) AS ds
             FROM f, generate_series(f.first_ds, DATE '2021-12-01', INTERVAL 1 MONTH) g)
SELECT cal.item_id, cal.ds, CAST(coalesce(m.units, 0) AS DOUBLE) AS y, m.units IS NULL AS is_filled
FROM cal LEFT JOIN m ON cal.item_id = m.item_id AND cal.ds = m.ds
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT item_id, ds, y, CASE WHEN ds <= DATE '2021-09-01' THEN 'train' ELSE 'test' END AS split
FROM ({REGULAR_ITEM_SERIES_SQL}) s
"""

SPLIT_LENGTHS_SQL = f"""
SELECT item_id, CAST(count(*) AS INTEGER) AS n_total,
  CAST(count(*) FILTER (WHERE ds <= DATE '2021-09-01') AS INTEGER) AS n_train,
  CAST(count(*) FILTER (WHERE ds > DATE '2021-09-01') AS INTEGER) AS n_test
FROM ({REGULAR_ITEM_SERIES_SQL}) s GROUP BY item_id
"""

CENTRED_MOVING_AVERAGE_SQL = f"""
SELECT item_id, ds, y,
  CASE WHEN count(*) OVER w = 3 THEN avg(y) OVER w END AS ma
FROM ({REGULAR_ITEM_SERIES_SQL}) s
WINDOW w AS (PARTITION BY item_id ORDER BY ds ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
"""

STORE_MONTHLY_DEMAND_SQL = f"""
SELECT store_id, ds, CAST(sum(units) AS BIGINT) AS units FROM ({ITEM_MONTHS_SQL}) m GROUP BY 1, 2
"""

STORE_REGULAR_SERIES_SQL = f"""
WITH m AS ({STORE_MONTHLY_DEMAND_SQL}),
     s AS (SELECT DISTINCT store_id FROM m),
     cal AS (SELECT s.store_id, CAST(g.generate_series AS DATE) AS ds
             FROM s, generate_series(DATE '2018-01-01', DATE '2021-12-01', INTERVAL 1 MONTH) g)
SELECT cal.store_id, cal.ds, CAST(coalesce(m.units, 0) AS DOUBLE) AS y, m.units IS NULL AS is_filled
FROM cal LEFT JOIN m ON cal.store_id = m.store_id AND cal.ds = m.ds
"""

MONTHLY_DEMAND_AS_OF_SQL = MONTHLY_DEMAND_SQL.replace(
    "FROM sales_train", "FROM sales_train WHERE loaded_at < TIMESTAMPTZ '2021-10-01 00:00:00+00'"
)

MONTHLY_DEMAND_REVISIONS_SQL = f"""
WITH c AS (
  SELECT s.date, s.item_count, CAST(timezone('UTC', s.loaded_at) AS DATE) AS load_date
  FROM ({CLEAN_SALES_SQL}) s JOIN menu_items i ON s.item_id = i.id
)
SELECT CAST(date_trunc('month', date) AS DATE) AS ds,
       CAST(sum(CASE WHEN load_date <= last_day(date) + INTERVAL 1 DAY THEN item_count ELSE 0 END) AS BIGINT)
         AS units_at_close,
       CAST(sum(item_count) AS BIGINT) AS units_final,
       CAST(sum(item_count) - sum(CASE WHEN load_date <= last_day(date) + INTERVAL 1 DAY THEN item_count ELSE 0 END)
         AS BIGINT) AS late_units,
       CASE WHEN sum(CASE WHEN load_date <= last_day(date) + INTERVAL 1 DAY THEN item_count ELSE 0 END) > 0
            THEN 100.0 * (sum(item_count) - sum(CASE WHEN load_date <= last_day(date) + INTERVAL 1 DAY
                                                     THEN item_count ELSE 0 END))
                 / sum(CASE WHEN load_date <= last_day(date) + INTERVAL 1 DAY THEN item_count ELSE 0 END)
       END AS revision_pct
FROM c GROUP BY 1
"""

MONTHLY_DEMAND_SUMMARY_SQL = f"""
WITH m AS ({MONTHLY_DEMAND_SQL}),
     v AS (SELECT 'year' AS column_name, CAST(year AS DOUBLE) AS x FROM m
           UNION ALL SELECT 'month', CAST(month AS DOUBLE) FROM m
           UNION ALL SELECT 'item_id', CAST(item_id AS DOUBLE) FROM m
           UNION ALL SELECT 'store_id', CAST(store_id AS DOUBLE) FROM m
           UNION ALL SELECT 'monthly_units_sold', CAST(monthly_units_sold AS DOUBLE) FROM m)
SELECT column_name, min(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, avg(x) AS mean, max(x) AS max,
       CAST(count(*) - count(x) AS BIGINT) AS nulls
FROM v GROUP BY column_name
"""


# -- Loads ---------------------------------------------------------------


def typed_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sales line, typed: date, whole-unit count, two-decimal price."""
    return prepare.type_sales(read_sales(spark, data_dir))


def menu_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The menu, typed: cost as two-decimal money."""
    return prepare.type_menu(read_menu(spark, data_dir))


def restaurants_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restaurants, read with a declared schema and left unchanged."""
    return read_restaurants(spark, data_dir)


def import_menu_files(spark: SparkSession, menu_path: str, restaurants_path: str) -> DataFrame:
    """Loads the menu and the restaurants from CSV files into typed tables; returns the menu."""
    replace_table(csv_scan(spark, restaurants_path, RESTAURANTS_SCHEMA), output_path(spark, "restaurants"))
    menu = prepare.type_menu(csv_scan(spark, menu_path, RAW_MENU_SCHEMA))
    return replace_table(menu, output_path(spark, "menu_items"))


# -- Cleaning ------------------------------------------------------------


def clean_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean sales table (replacing the previous one) and return it."""
    clean = prepare.clean_sales(read_sales(spark, data_dir))
    return replace_table(clean, output_path(spark, "sales_clean"))


def sales_quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected raw lines with their reason apart and return them."""
    rejected = prepare.sales_quarantine(read_sales(spark, data_dir))
    return replace_table(rejected, output_path(spark, "sales_quarantine"))


# -- Audits --------------------------------------------------------------


def orphan_sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_sales_count(read_sales(spark, data_dir), read_menu(spark, data_dir))


def orphan_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_item_ids(read_sales(spark, data_dir), read_menu(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_row_counts(
        {
            "sales_train": read_sales(spark, data_dir),
            "menu_items": read_menu(spark, data_dir),
            "restaurants": read_restaurants(spark, data_dir),
        }
    )


def date_format_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_sample(read_sales(spark, data_dir), "date", 5)


def clean_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_reconciliation(read_sales(spark, data_dir), read_menu(spark, data_dir))


def sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sales_audit(
        read_sales(spark, data_dir), read_menu(spark, data_dir), read_restaurants(spark, data_dir)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(read_sales(spark, data_dir))


# -- Monthly demand -------------------------------------------------------


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per item and calendar month with the item's restaurant."""
    return prepare.monthly_demand(read_sales(spark, data_dir), read_menu(spark, data_dir))


def monthly_demand_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Monthly demand from the lines loaded before ``as_of`` (UTC).

    The default is the first instant of October 2021. The load-time filter
    reaches the Parquet scan, so later files and row groups are skipped.
    """
    as_of = as_of or dt.datetime(2021, 10, 1, tzinfo=dt.timezone.utc)
    sales = read_sales(spark, data_dir).where(F.col("loaded_at") < F.lit(as_of))
    return prepare.monthly_demand(sales, read_menu(spark, data_dir))


def monthly_demand_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preparation job end to end, writing its tables and reports.

    Writes, each replacing its previous version: ``sales_typed`` (every line
    typed), ``sales_audit``, ``sales_clean``, ``clean_reconciliation``,
    ``monthly_demand`` and ``months_observed``. Returns ``monthly_demand``
    as stored. Reports and monthly demand read the raw counts, since counts
    above the int range are null in the typed copy. Both reports come from one
    count of the lines per item.
    """
    raw = read_sales(spark, data_dir)
    menu = read_menu(spark, data_dir)
    restaurants = read_restaurants(spark, data_dir)

    typed = replace_table(prepare.type_sales(raw), output_path(spark, "sales_typed"))
    replace_table(typed.filter(prepare.is_clean(typed)), output_path(spark, "sales_clean"))
    per_item = reliable_checkpoint(quality.per_item_line_stats(raw))
    replace_table(quality.audit_from_counts(per_item, menu, restaurants), output_path(spark, "sales_audit"))
    replace_table(quality.reconciliation_from_counts(per_item, menu), output_path(spark, "clean_reconciliation"))

    monthly = replace_table(prepare.monthly_demand(raw, menu), output_path(spark, "monthly_demand"))
    observed = monthly.select("item_id").groupBy("item_id").agg(F.count(F.lit(1)).alias("months_observed"))
    replace_table(observed, output_path(spark, "months_observed"))
    return monthly


def months_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.months_observed(item_months(spark, data_dir), ITEM_KEYS)


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.series_gaps(item_months(spark, data_dir), ITEM_KEYS)


def monthly_demand_revisions(spark: SparkSession, data_dir: str, grace_days: int = 1) -> DataFrame:
    """How much each month's menu-item demand grew after the month closed.

    Late lines revise months that planners have already seen; this reports,
    per sale month, the units known at close, the final units and the
    revision in percent.
    """
    return quality.demand_revisions(read_sales(spark, data_dir), read_menu(spark, data_dir), grace_days)


def monthly_demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact column profile of monthly demand (quartiles interpolate)."""
    monthly = monthly_demand(spark, data_dir)
    return approx.column_summary(monthly, ["year", "month", "item_id", "store_id", "monthly_units_sold"])


def store_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    stores = prepare.store_month_units(read_sales(spark, data_dir), read_menu(spark, data_dir))
    return stores.select("store_id", "ds", "units")


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.monthly_unit_quantiles(item_months(spark, data_dir))


def approx_active_items_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.active_items_per_month(read_sales(spark, data_dir), read_menu(spark, data_dir))


# -- Series --------------------------------------------------------------


def select_item_series(spark: SparkSession, data_dir: str, item_ids: list[int] | None = None) -> DataFrame:
    """Monthly demand rows of the chosen items in time order (default item 25).

    The item filter is pushed through the aggregate into the sales scan.
    """
    item_ids = [25] if item_ids is None else item_ids
    months = item_months(spark, data_dir).where(F.col("item_id").isin(item_ids))
    return months.select(
        "item_id",
        F.year("ds").alias("year"),
        F.month("ds").alias("month"),
        "ds",
        "store_id",
        F.col("units").cast("long").alias("monthly_units_sold"),
    ).orderBy("item_id", "ds")


def series_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_positions(item_months(spark, data_dir), ITEM_KEYS)


def series_head(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    return series.series_head(item_months(spark, data_dir), ITEM_KEYS, n)


def _packed_items(spark: SparkSession, data_dir: str, end: str = END_MONTH) -> DataFrame:
    months = item_months(spark, data_dir).select("item_id", "ds", "units")
    return series.pack_series(months, ITEM_KEYS, end=end)


def regular_item_series(spark: SparkSession, data_dir: str, end: str = END_MONTH) -> DataFrame:
    """Every month of each item from its first sale to ``end``, months without sales as 0."""
    return series.unpack_series(_packed_items(spark, data_dir, end), ITEM_KEYS)


def train_test_split(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    return series.train_test_split(_packed_items(spark, data_dir, end), ITEM_KEYS, cutoff)


def split_lengths(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    return series.split_lengths(_packed_items(spark, data_dir, end), ITEM_KEYS, cutoff)


def centred_moving_average(spark: SparkSession, data_dir: str, order: int = 3, end: str = END_MONTH) -> DataFrame:
    return series.moving_average(_packed_items(spark, data_dir, end), ITEM_KEYS, order)


def store_regular_series(spark: SparkSession, data_dir: str, end: str = END_MONTH) -> DataFrame:
    stores = prepare.store_month_units(read_sales(spark, data_dir), read_menu(spark, data_dir))
    packed = series.pack_series(stores, STORE_KEYS, end=end, start=STORE_START)
    return series.unpack_series(packed, STORE_KEYS)
