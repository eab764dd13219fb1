"""Planning jobs: seldom sold items, level shifts, prices, agreeing plans and how past plans did."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescast.functions.columns import month_start_of, parse_iso_date, round_money, round_units
from salescast.operators import prepare, seasonal, series, smoothing
from salescast.operators.intermittent import intermittent_forecast
from salescast.operators.shifts import add_runs
from salescast.plans.decomposition import decomposed_items
from salescast.plans.forecasting import ESTIMATED, refitted_forecasts, select_models, split_items
from salescast.plans.preparation import CLEAN_SALES_SQL
from salescast.plans.reports import classify_demand
from salescast.plans.study import CUTOFF, END_MONTH, HORIZON, ITEM_KEYS, SEASON, STORE_KEYS, packed_store_series
from salescast.sources import output_path, read_menu, read_sales, reliable_checkpoint, replace_table

PRICE_RESPONSE_SQL = f"""
WITH lines AS (
  SELECT s.item_id, CAST(date_trunc('month', s.date) AS DATE) AS ds, s.item_count AS n, s.price
  FROM ({CLEAN_SALES_SQL}) s JOIN menu_items i ON i.id = s.item_id WHERE s.date <= DATE '2021-12-31'
), months AS (
  SELECT item_id, ds, sum(n) AS units, sum(CAST(price AS DOUBLE) * n) / nullif(sum(n), 0) AS price
  FROM lines WHERE price IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT a.item_id, ln(b.price) - ln(a.price) AS dx, ln(b.units) - ln(a.units) AS dy
  FROM (SELECT * FROM months WHERE units > 0 AND price > 0) a JOIN (SELECT * FROM months WHERE units > 0 AND price > 0) b
    ON a.item_id = b.item_id AND b.ds = a.ds + INTERVAL 1 MONTH
), sums AS (
  SELECT item_id, count(*) AS pairs, max(dx) - min(dx) AS reach, regr_sxx(dy, dx) AS sxx, regr_sxy(dy, dx) AS sxy, regr_syy(dy, dx) AS syy
  FROM changes GROUP BY item_id
)
SELECT i.item_id, CAST(coalesce(pairs, 0) AS INTEGER) AS pairs,
       CASE WHEN pairs >= 3 AND reach > 1e-9 THEN sxy / sxx END AS elasticity,
       CASE WHEN pairs >= 3 AND reach > 1e-9 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (pairs - 2) / sxx) END AS std_error
FROM (SELECT DISTINCT item_id FROM lines) i LEFT JOIN sums USING (item_id)
"""


def intermittent_demand_forecast(
    spark: SparkSession, data_dir: str, alpha: float = 0.1, beta: float = 0.2, cutoff: str = CUTOFF, end: str = END_MONTH
) -> DataFrame:
    """Monthly units to expect from items that sell only in some months.

    For these, smoothing can't be trusted. ``test_yhat`` is the forecast from the
    training months and ``test_mae`` its mean absolute error on the test months;
    ``yhat`` is the forecast from all months.
    """
    split = split_items(spark, data_dir, cutoff, end=end)
    patterns = classify_demand(split).where(F.col("pattern").isin("intermittent", "lumpy")).select("item_id", "pattern")
    rows = split.join(patterns, "item_id").withColumn("test_yhat", intermittent_forecast(F.col("y_train"), alpha, beta))
    missed = F.aggregate(F.transform("y_test", lambda y: F.abs(y - F.col("test_yhat"))), F.lit(0.0), lambda acc, e: acc + e)
    return rows.select(
        "item_id",
        "pattern",
        "test_yhat",
        F.when(F.size("y_test") > 0, missed / F.size("y_test")).alias("test_mae"),
        intermittent_forecast(F.col("y"), alpha, beta).alias("yhat"),
    )


def demand_level_shifts(spark: SparkSession, data_dir: str, end: str = END_MONTH) -> DataFrame:
    """Runs of months in which an item's demand, without its season, stayed around one level.

    One row per run with its level and the change from the run before, so that
    planners don't forecast from a past that no longer holds.
    """
    parts = decomposed_items(spark, data_dir, end)
    level = F.zip_with("y", "seasonal", lambda y, s: F.round(y - s, 6))
    runs = add_runs(parts.select("item_id", "start", "n", level.alias("x")), "x")
    ends = F.concat(F.slice("runs", F.lit(2), F.size("runs")), F.array(F.col("n")))
    bounds = F.posexplode(F.zip_with("runs", ends, lambda a, b: F.struct(a.alias("first"), b.alias("end")))).alias("k", "b")
    rows = runs.select("item_id", "start", "x", bounds)
    months = F.slice("x", F.col("b.first") + 1, F.col("b.end") - F.col("b.first"))
    mean = F.aggregate(months, F.lit(0.0), lambda acc, v: acc + v) / F.size(months)
    before = F.lag("level").over(Window.partitionBy("item_id").orderBy("run"))
    return rows.select(
        "item_id",
        (F.col("k") + 1).cast("int").alias("run"),
        F.add_months("start", F.col("b.first")).alias("first_month"),
        F.add_months("start", F.col("b.end") - 1).alias("last_month"),
        mean.alias("level"),
    ).withColumn("change", F.col("level") - before)


def price_response(spark: SparkSession, data_dir: str, end: str = END_MONTH) -> DataFrame:
    """How an item's units respond to its price, from changes between successive months.

    ``elasticity`` is the slope of the change in log units on the change in log
    price: at -2, 1% more price goes with about 2% fewer units. Lines are summed
    per item and month before they meet the menu.
    """
    lines = read_sales(spark, data_dir).filter(prepare.raw_clean_filter()).select(
        "item_id",
        month_start_of(parse_iso_date(F.col("date"))).alias("ds"),
        round_units(F.col("item_count"), "bigint").alias("n"),
        round_money(F.col("price")).cast("double").alias("price"),
    )
    priced = F.col("price").isNotNull()
    per_item = lines.where((F.col("ds") <= F.to_date(F.lit(f"{end}-01"))) & (F.col("n") >= 0)).groupBy("item_id", "ds").agg(
        F.sum(F.when(priced, F.col("n"))).alias("units"), F.sum(F.col("price") * F.col("n")).alias("revenue")
    )
    months = per_item.join(read_menu(spark, data_dir).select(F.col("id").alias("item_id")), "item_id", "left_semi")
    sold = (F.col("units") > 0) & (F.col("revenue") > 0)
    months = months.select("item_id", "ds", F.when(sold, F.ln(F.col("revenue") / F.col("units"))).alias("x"), F.when(sold, F.ln("units")).alias("y"))
    order = Window.partitionBy("item_id").orderBy("ds")
    follows = F.add_months(F.lag("ds").over(order), 1) == F.col("ds")
    changes = months.select("item_id", *[F.when(follows, F.col(c) - F.lag(c).over(order)).alias(f"d{c}") for c in ("x", "y")])
    pair = F.col("dx").isNotNull() & F.col("dy").isNotNull()
    sums = changes.groupBy("item_id").agg(
        F.count_if(pair).cast("int").alias("pairs"),
        (F.max(F.when(pair, F.col("dx"))) - F.min(F.when(pair, F.col("dx")))).alias("reach"),
        *[f("dy", "dx").alias(name) for name, f in (("sxx", F.regr_sxx), ("sxy", F.regr_sxy), ("syy", F.regr_syy))],
    )
    fits = (F.col("pairs") >= 3) & (F.col("reach") > 1e-9)
    left = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    return sums.select(
        "item_id",
        "pairs",
        F.when(fits, F.col("sxy") / F.col("sxx")).alias("elasticity"),
        F.when(fits, F.sqrt(left / (F.col("pairs") - 2) / F.col("sxx"))).alias("std_error"),
    )


def quarterly_plan_review(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Each quarter of a year planned again from the sales known when it began, beside the final units.

    Only lines loaded before the quarter's second day (UTC) count for a plan,
    which is three months of each item's flat SES forecast. ``abs_error`` sums the
    items' misses, so that they can't cancel out within a restaurant.
    """
    quarters = [dt.date(year, month, 1) for month in (1, 4, 7, 10)]
    lines = prepare.counted_units(read_sales(spark, data_dir), "loaded_at")
    known = {q: F.col("loaded_at") < F.lit(dt.datetime(q.year, q.month, 2, tzinfo=dt.timezone.utc)) for q in quarters}
    sums = [F.sum(F.when(known[q], F.col("units"))).alias(f"known_{q.month}") for q in quarters]
    per_item = lines.groupBy("item_id", "ds").agg(F.sum("units").alias("units"), *sums)
    months = reliable_checkpoint(per_item.join(prepare.menu_keys(read_menu(spark, data_dir)), "item_id"))

    def packed(q: dt.date) -> DataFrame:
        before = months.where((F.col("ds") < F.lit(q)) & F.col(f"known_{q.month}").isNotNull()).select("item_id", "ds", F.col(f"known_{q.month}").alias("units"))
        return series.pack_series(before, ITEM_KEYS, end=q - dt.timedelta(days=1)).select("item_id", F.lit(q).alias("quarter"), "n", "y")

    history = reduce(DataFrame.unionByName, map(packed, quarters)).where(F.col("n") >= smoothing.SES_MIN_LENGTH)
    plans = smoothing.add_ses_search(reliable_checkpoint(series.spread(history, ITEM_KEYS)), "y").select("item_id", "quarter", (3 * F.col("ses.level")).alias("plan"))
    actual = months.where(F.year("ds") == year).groupBy("item_id", F.trunc("ds", "quarter").alias("quarter")).agg(F.sum("units").alias("actual"))
    items = plans.join(actual, ["item_id", "quarter"], "full").join(prepare.menu_keys(read_menu(spark, data_dir)), "item_id")
    planned, units = F.col("plan").isNotNull(), F.coalesce("actual", F.lit(0))
    whole = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast("long")
    return items.groupBy("quarter", "store_id").agg(
        F.coalesce(F.sum("plan"), F.lit(0.0)).alias("planned_units"),
        whole(F.when(planned, units)).alias("actual_units"),
        F.coalesce(F.sum(F.abs(F.col("plan") - units)), F.lit(0.0)).alias("abs_error"),
        whole(F.when(~planned, units)).alias("unplanned_units"),
    )


def reconcile(items: DataFrame, stores: DataFrame) -> DataFrame:
    """Plans of items and restaurants adjusted so that each restaurant equals the sum of its items.

    ``items`` (item_id, ds, store_id, base_units, variance) and ``stores``
    (store_id, ds, store_base_units, store_variance) move from their bases in
    proportion to their variances, which is the least squares solution. A variance
    of 0 keeps the base; if all are 0 the items keep theirs.
    """
    sums = items.groupBy("store_id", "ds").agg(F.sum("base_units").alias("sum_base"), F.sum("variance").alias("sum_variance"))
    freedom = F.col("sum_variance") + F.col("store_variance")
    gap = F.col("sum_base") - F.col("store_base_units")
    moved = F.when(freedom > 0, F.col("store_base_units") + gap * F.col("store_variance") / freedom).otherwise(F.col("sum_base"))
    shares = stores.join(sums, ["store_id", "ds"]).select(
        *stores.columns, moved.alias("store_planned_units"), F.when(freedom > 0, gap / freedom).otherwise(0.0).alias("pull")
    )
    planned = F.col("base_units") - F.col("pull") * F.col("variance")
    return items.join(shares, ["store_id", "ds"]).select(
        "item_id", "ds", "store_id", "base_units", "variance", planned.alias("planned_units"), "store_base_units", "store_variance", "store_planned_units"
    )


def coherent_demand_plan(spark: SparkSession, data_dir: str, tolerance: float = 0.05, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """The next quarter planned for items and restaurants so that both levels agree.

    Items are forecast by their chosen model, or by their mean if they are too
    new for one; restaurants by Holt-Winters. Replaces the tables
    ``coherent_item_plan`` and ``coherent_store_plan``.
    """
    split = split_items(spark, data_dir, cutoff, end=end)
    chosen = split.join(select_models(split, tolerance).select("item_id", "model"), "item_id")
    forecasts = refitted_forecasts(chosen).select("item_id", "ds", "units", "variance")
    mean = F.aggregate("y", F.lit(0.0), lambda acc, y: acc + y) / F.size("y")
    spread = F.aggregate("y", F.lit(0.0), lambda acc, y: acc + (y - F.col("mean")) * (y - F.col("mean"))) / F.size("y")
    months = F.explode(F.array(*[F.expr(f"add_months(date'{end}-01', {h})") for h in range(1, HORIZON + 1)])).alias("ds")
    sold = split.withColumn("mean", mean).withColumn("spread", spread).select("item_id", "mean", "spread", months)
    settled = lambda variance: F.when(variance < 1e-6, 0.0).otherwise(variance)
    items = (
        sold.join(forecasts, ["item_id", "ds"], "left")
        .join(prepare.menu_keys(read_menu(spark, data_dir)), "item_id")
        .select("item_id", "ds", "store_id", F.coalesce("units", "mean").alias("base_units"), settled(F.coalesce("variance", "spread")).alias("variance"))
    )
    packed = reliable_checkpoint(series.spread(packed_store_series(spark, data_dir, end).select("store_id", "start", "n", "y"), STORE_KEYS))
    fits = reliable_checkpoint(seasonal.fit_holt_winters(packed, STORE_KEYS, "y", SEASON, carry=["start", "n"]))
    rows = smoothing.forecast_rows(fits, STORE_KEYS, "hw", HORIZON, F.add_months("start", F.col("n") - 1), carry=["n"])
    variance = F.col("hw.sse") / (F.col("n") - ESTIMATED["holt_winters"])
    stores = rows.select("store_id", "ds", F.col("yhat").alias("store_base_units"), settled(variance).alias("store_variance"))
    plan = replace_table(reconcile(reliable_checkpoint(items), stores), output_path(spark, "coherent_item_plan"))
    replace_table(plan.select("store_id", "ds", "store_base_units", "store_variance", "store_planned_units").distinct(), output_path(spark, "coherent_store_plan"))
    return plan
