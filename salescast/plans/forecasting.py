"""Forecasting jobs: smoothing fits, forecasts, intervals, scores and choices.

All jobs start from the packed item series (one row per item, series from
its first sale to the study's last month) and split it at the study's
cutoff. Fitting, forecasting and scoring are projections of those rows;
only the final long outputs explode them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.stats import Z80, Z95
from salescast.operators import evaluate, seasonal, smoothing
from salescast.operators.approx import exact_quantiles
from salescast.operators.decompose import stl_decompose
from salescast.operators.prepare import menu_keys
from salescast.operators.series import spread, train_length, unpack_series
from salescast.plans.preparation import REGULAR_ITEM_SERIES_SQL
from salescast.sources import output_path, read_menu, reliable_checkpoint, replace_table
from salescast.plans.study import (
    CUTOFF,
    END_MONTH,
    HORIZON,
    ITEM_KEYS,
    SEASON,
    STORE_KEYS,
    packed_item_series,
    packed_store_series,
)


def split_items(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF,
    horizon: int = HORIZON,
    item_filter: list[int] | None = None,
    end: str = END_MONTH,
) -> DataFrame:
    """Packed item series with n_train, y_train and the test actuals y_test.

    The result is checkpointed: every model of a job reads these rows, and
    the fits then start from stored arrays instead of recomputing the
    series from raw sales (also after a lost executor). ``item_filter``
    keeps only the given items; the filter reaches the sales scan.
    """
    packed = packed_item_series(spark, data_dir, item_filter, end)
    n_train = train_length(cutoff)
    split = packed.select(
        "item_id",
        "start",
        "n",
        "y",
        n_train.alias("n_train"),
    ).select(
        "*",
        F.when(F.col("n_train") > 0, F.slice("y", F.lit(1), F.col("n_train"))).alias("y_train"),
        F.slice("y", F.col("n_train") + 1, F.lit(horizon)).alias("y_test"),
    )
    return reliable_checkpoint(spread(split, ITEM_KEYS))


# SES with alpha 0.5 and the least-squares initial level, as SQL: a recursive
# pass from level y_1 carries the unit response w_t = (1 - alpha)^(t-1) of the
# initial level; the best start and the minimum SSE then follow in closed form.
SES_FIXED_FORECAST_SQL = f"""
WITH RECURSIVE s AS (
  SELECT item_id, ds, y FROM ({REGULAR_ITEM_SERIES_SQL}) r WHERE ds <= DATE '2021-09-01'
), numbered AS (
  SELECT item_id, y, row_number() OVER (PARTITION BY item_id ORDER BY ds) AS t,
         count(*) OVER (PARTITION BY item_id) AS n
  FROM s
), pass(item_id, t, n, l, w, see, sew, sww) AS (
  SELECT item_id, 0, n, y, 1.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE FROM numbered WHERE t = 1
  UNION ALL
  SELECT p.item_id, p.t + 1, p.n, p.l + 0.5 * (x.y - p.l), p.w * 0.5,
         p.see + (x.y - p.l) * (x.y - p.l), p.sew + (x.y - p.l) * p.w, p.sww + p.w * p.w
  FROM pass p JOIN numbered x ON x.item_id = p.item_id AND x.t = p.t + 1
), fit AS (
  SELECT item_id, see - sew * sew / sww AS sse, l + w * sew / sww AS level
  FROM pass WHERE t = n AND n >= 7
)
SELECT f.item_id, CAST(DATE '2021-09-01' + INTERVAL (h) MONTH AS DATE) AS ds, CAST(h AS INTEGER) AS h,
       f.level AS yhat, greatest(f.sse, 0.0) AS sse
FROM fit f, range(1, 4) AS hs(h)
"""


# Holt with alpha 0.5 and beta 0.1 and least-squares initial level and trend,
# as SQL: the pass from level y_1 and trend 0 carries the responses (ul, ub)
# and (vl, vb) to a unit initial level and trend, and the 2 x 2 normal
# equations give the best start.
HOLT_FIXED_FORECAST_SQL = f"""
WITH RECURSIVE s AS (
  SELECT item_id, ds, y FROM ({REGULAR_ITEM_SERIES_SQL}) r WHERE ds <= DATE '2021-09-01'
), numbered AS (
  SELECT item_id, y, row_number() OVER (PARTITION BY item_id ORDER BY ds) AS t,
         count(*) OVER (PARTITION BY item_id) AS n
  FROM s
), pass(item_id, t, n, l, b, ul, ub, vl, vb, see, seu, sev, suu, suv, svv) AS (
  SELECT item_id, 0, n, y, 0.0::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 1.0::DOUBLE,
         0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
  FROM numbered WHERE t = 1
  UNION ALL
  SELECT p.item_id, p.t + 1, p.n,
         p.l + p.b + 0.5 * (x.y - p.l - p.b),
         p.b + 0.1 * (x.y - p.l - p.b),
         0.5 * (p.ul + p.ub), p.ub - 0.1 * (p.ul + p.ub),
         0.5 * (p.vl + p.vb), p.vb - 0.1 * (p.vl + p.vb),
         p.see + (x.y - p.l - p.b) * (x.y - p.l - p.b),
         p.seu + (x.y - p.l - p.b) * (p.ul + p.ub),
         p.sev + (x.y - p.l - p.b) * (p.vl + p.vb),
         p.suu + (p.ul + p.ub) * (p.ul + p.ub),
         p.suv + (p.ul + p.ub) * (p.vl + p.vb),
         p.svv + (p.vl + p.vb) * (p.vl + p.vb)
  FROM pass p JOIN numbered x ON x.item_id = p.item_id AND x.t = p.t + 1
), solved AS (
  SELECT item_id, see, seu, sev, l, b, ul, ub, vl, vb,
         (seu * svv - sev * suv) / (suu * svv - suv * suv) AS c1,
         (sev * suu - seu * suv) / (suu * svv - suv * suv) AS c2
  FROM pass WHERE t = n AND n >= 9
)
SELECT item_id, CAST(DATE '2021-09-01' + INTERVAL (h) MONTH AS DATE) AS ds, CAST(h AS INTEGER) AS h,
       (l + c1 * ul + c2 * vl) + h * (b + c1 * ub + c2 * vb) AS yhat,
       greatest(see - c1 * seu - c2 * sev, 0.0) AS sse
FROM solved, range(1, 4) AS hs(h)
"""


def _origin() -> Column:
    return F.add_months(F.col("start"), F.col("n_train") - 1)


def _fit_both(split: DataFrame, beta_min: float = smoothing.ALPHA_MIN) -> DataFrame:
    """SES on items with >= 7 training months, Holt (null below 9) on the same rows.

    Fit frames hold one row per series and are checkpointed, so each fit
    runs once however many outputs read it.
    """
    return reliable_checkpoint(smoothing.fit_ses_and_holt(split, beta_min=beta_min))


def _fit_ses(split: DataFrame, alpha: float | None = None) -> DataFrame:
    """SES fits, stored: later steps read fitted values instead of refitting."""
    return reliable_checkpoint(smoothing.fit_ses(split, alpha=alpha))


def _fit_holt(split: DataFrame, alpha: float | None = None, beta: float | None = None) -> DataFrame:
    return reliable_checkpoint(smoothing.fit_holt(split, alpha=alpha, beta=beta))


# -- Fixed-parameter smoothing ----------------------------------------------


def ses_fixed_forecast(spark: SparkSession, data_dir: str, alpha: float = 0.5, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """SES with the given alpha and least-squares initial level."""
    fitted = _fit_ses(split_items(spark, data_dir, cutoff, end=end), alpha=alpha)
    rows = smoothing.forecast_rows(fitted, ITEM_KEYS, "ses", HORIZON, _origin())
    return rows.select("item_id", "ds", "h", "yhat", F.col("ses")["sse"].alias("sse"))


def holt_fixed_forecast(spark: SparkSession, data_dir: str, alpha: float = 0.5, beta: float = 0.1, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """Holt with the given alpha and beta and least-squares initial states."""
    fitted = _fit_holt(split_items(spark, data_dir, cutoff, end=end), alpha=alpha, beta=beta)
    rows = smoothing.forecast_rows(fitted, ITEM_KEYS, "holt", HORIZON, _origin())
    return rows.select("item_id", "ds", "h", "yhat", F.col("holt")["sse"].alias("sse"))


# -- Estimated smoothing ----------------------------------------------------


def ses_forecast(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """SES estimated per item on its training months; flat three-month forecast."""
    fitted = _fit_ses(split_items(spark, data_dir, cutoff, end=end))
    rows = smoothing.forecast_rows(fitted, ITEM_KEYS, "ses", HORIZON, _origin())
    return rows.select(
        "item_id", "ds", "h", F.col("ses")["alpha"].alias("alpha"), "yhat", F.col("ses")["sse"].alias("sse")
    )


def holt_forecast(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """Holt's linear trend estimated per item on its training months."""
    fitted = _fit_holt(split_items(spark, data_dir, cutoff, end=end))
    rows = smoothing.forecast_rows(fitted, ITEM_KEYS, "holt", HORIZON, _origin())
    return rows.select(
        "item_id",
        "ds",
        "h",
        F.col("holt")["alpha"].alias("alpha"),
        F.col("holt")["beta"].alias("beta"),
        "yhat",
        F.col("holt")["sse"].alias("sse"),
    )


def ses_residuals(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """One-step fitted values and residuals of each item's SES fit."""
    fitted = _fit_ses(split_items(spark, data_dir, cutoff, end=end)).withColumn(
        "fitted", smoothing.ses_fitted(F.col("y_train"), F.col("ses"))
    )
    long = unpack_series(fitted, ITEM_KEYS, {"y": "y_train", "fitted": "fitted"})
    return long.select("item_id", "ds", "y", "fitted", (F.col("y") - F.col("fitted")).alias("residual"))


def _with_residuals(fitted: DataFrame) -> DataFrame:
    fit = smoothing.ses_fitted(F.col("y_train"), F.col("ses"))
    return fitted.withColumn("resid", evaluate.errors(F.col("y_train"), fit))


def train_accuracy(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """Training accuracy of each item's SES fit from its one-step residuals."""
    fitted = _with_residuals(_fit_ses(split_items(spark, data_dir, cutoff, end=end)))
    fit = F.zip_with(F.col("y_train"), F.col("resid"), lambda y, e: y - e)
    acc = evaluate.accuracy(F.col("y_train"), fit, F.col("y_train"), SEASON, with_theil=False)
    return fitted.select("item_id", acc.alias("a")).select("item_id", "a.*")


def ljung_box_test(spark: SparkSession, data_dir: str, lag: int = 1, fitdf: int = 0, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """Ljung-Box test of each item's SES residuals."""
    fitted = _with_residuals(_fit_ses(split_items(spark, data_dir, cutoff, end=end)))
    return fitted.select("item_id", evaluate.ljung_box(F.col("resid"), lag, fitdf).alias("t")).select("item_id", "t.*")


# -- Intervals and holdout scores -------------------------------------------


def _interval_rows(fitted: DataFrame, model: str, k: int) -> DataFrame:
    """Forecast rows with 80% and 95% bounds for one smoothing model."""
    m = F.col(model)
    sigma2 = m["sse"] / (F.col("n_train") - F.lit(k)).cast("double")
    with_var = fitted.where(m.isNotNull()).withColumn("_sigma2", sigma2)
    rows = smoothing.forecast_rows(with_var, ITEM_KEYS, model, HORIZON, _origin(), carry=["_sigma2"])
    h = F.col("h").cast("double")
    if model == "ses":
        # sum_{j=1}^{h-1} alpha^2
        extra = (h - 1) * F.pow(m["alpha"], 2)
    else:
        a, b = m["alpha"], m["beta"]
        # sum_{j=1}^{h-1} (a + b j)^2 = (h-1) a^2 + a b h (h-1) + b^2 (h-1) h (2h-1) / 6
        extra = (h - 1) * a * a + a * b * h * (h - 1) + b * b * (h - 1) * h * (2 * h - 1) / 6
    sd = F.sqrt(F.col("_sigma2") * (1 + extra))
    return rows.select(
        "item_id",
        F.lit(model).alias("model"),
        "ds",
        "h",
        "yhat",
        (F.col("yhat") - F.lit(Z80) * sd).alias("lo80"),
        (F.col("yhat") + F.lit(Z80) * sd).alias("hi80"),
        (F.col("yhat") - F.lit(Z95) * sd).alias("lo95"),
        (F.col("yhat") + F.lit(Z95) * sd).alias("hi95"),
    )


def prediction_intervals(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """80% and 95% intervals around the SES and Holt test-month forecasts."""
    fitted = _fit_both(split_items(spark, data_dir, cutoff, end=end))
    return _interval_rows(fitted, "ses", 2).unionByName(_interval_rows(fitted, "holt", 4))


def _scored(fitted: DataFrame) -> DataFrame:
    """Per item: accuracy structs of SES and Holt on the test months."""
    out = fitted
    for model in ("ses", "holt"):
        yhat = smoothing.forecast_arrays(model, HORIZON)
        test_f = F.slice(yhat, F.lit(1), F.size("y_test"))
        out = out.withColumn(
            f"acc_{model}",
            F.when(F.col(model).isNotNull(), evaluate.accuracy(F.col("y_test"), test_f, F.col("y_train"), SEASON)),
        )
    return out


def holdout_accuracy(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """Eight accuracy measures of each item's SES and Holt test forecasts."""
    scored = _scored(_fit_both(split_items(spark, data_dir, cutoff, end=end)))
    parts = [
        scored.where(F.col(f"acc_{m}").isNotNull()).select("item_id", F.lit(m).alias("model"), f"acc_{m}.*")
        for m in ("ses", "holt")
    ]
    return parts[0].unionByName(parts[1])


def forecast_comparison_table(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """History, test actuals and each model's test forecasts, one long table."""
    split = split_items(spark, data_dir, cutoff, end=end)
    fitted = _fit_both(split)
    history = unpack_series(split.where(F.col("n_train") > 0), ITEM_KEYS, {"value": "y_train"}).withColumn(
        "series", F.lit("history")
    )
    test_start = split.withColumn("start", F.add_months("start", F.col("n_train")))
    actual = unpack_series(test_start, ITEM_KEYS, {"value": "y_test"}).withColumn("series", F.lit("actual"))
    forecasts = []
    for m in ("ses", "holt"):
        rows = smoothing.forecast_rows(fitted.where(F.col(m).isNotNull()), ITEM_KEYS, m, HORIZON, _origin())
        forecasts.append(rows.select("item_id", "ds", F.lit(m).alias("series"), F.col("yhat").alias("value")))
    cols = ["item_id", "ds", "series", "value"]
    return reduce(DataFrame.unionByName, [history.select(*cols), actual.select(*cols)] + [f.select(*cols) for f in forecasts])


def accuracy_leaderboard(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """SES against Holt across items: items scored, mean and median RMSE, wins."""
    scored = _scored(_fit_both(split_items(spark, data_dir, cutoff, end=end))).select(
        "item_id",
        F.col("acc_ses")["rmse"].alias("rmse_ses"),
        F.col("acc_holt")["rmse"].alias("rmse_holt"),
    )
    scored = reliable_checkpoint(scored)
    both = F.col("rmse_ses").isNotNull() & F.col("rmse_holt").isNotNull()
    totals = scored.agg(
        F.count("rmse_ses").alias("items_ses"),
        F.avg("rmse_ses").alias("mean_ses"),
        F.count_if(both & (F.col("rmse_ses") <= F.col("rmse_holt"))).alias("wins_ses"),
        F.count("rmse_holt").alias("items_holt"),
        F.avg("rmse_holt").alias("mean_holt"),
        F.count_if(both & (F.col("rmse_holt") < F.col("rmse_ses"))).alias("wins_holt"),
    ).first()
    medians = exact_quantiles(
        scored,
        ["rmse_ses", "rmse_holt"],
        [0.5],
        {"rmse_ses": totals["items_ses"], "rmse_holt": totals["items_holt"]},
    )
    rows = [
        ("ses", totals["items_ses"], totals["mean_ses"], medians["rmse_ses"][0], totals["wins_ses"]),
        ("holt", totals["items_holt"], totals["mean_holt"], medians["rmse_holt"][0], totals["wins_holt"]),
    ]
    return spark.createDataFrame(rows, "model string, items bigint, mean_rmse double, median_rmse double, wins bigint")


# -- Choice and planning baseline -------------------------------------------


def ses_holt_baseline_forecast(spark: SparkSession, data_dir: str, tolerance: float = 0.05, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """Choose SES or Holt per item on the holdout, refit on all months, forecast.

    SES is kept unless its test RMSE exceeds (1 + tolerance) times Holt's.
    The refit uses every month of the series and forecasts the three months
    after its last one.
    """
    split = split_items(spark, data_dir, cutoff, end=end).where(F.col("n_train") >= smoothing.HOLT_MIN_LENGTH)
    scored = _scored(_fit_both(split, beta_min=0.0))
    chosen = scored.select(
        "item_id",
        "start",
        "n",
        "y",
        F.when(
            F.col("acc_ses")["rmse"] > F.lit(1.0 + tolerance) * F.col("acc_holt")["rmse"], F.lit("holt")
        ).otherwise(F.lit("ses")).alias("model"),
    )
    full = reliable_checkpoint(spread(chosen, ITEM_KEYS))
    ses_part = reliable_checkpoint(
        smoothing.add_ses_search(full.where(F.col("model") == "ses"), "y")
    )
    holt_part = reliable_checkpoint(
        smoothing.add_holt_search(full.where(F.col("model") == "holt"), "y", beta_min=0.0)
    )
    origin = F.add_months(F.col("start"), F.col("n") - 1)
    parts = []
    for m, part in (("ses", ses_part), ("holt", holt_part)):
        rows = smoothing.forecast_rows(part, ITEM_KEYS, m, HORIZON, origin)
        parts.append(rows.select("item_id", "ds", "h", F.lit(m).alias("model"), "yhat"))
    return parts[0].unionByName(parts[1])


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, first_origin: str = "2021-04", origins: int = 6, horizon: int = HORIZON, end: str = END_MONTH
) -> DataFrame:
    """SES refitted at several monthly cutoffs and scored on the next months.

    Each item row is repeated once per cutoff (a generator, not a join);
    every copy is fitted and scored in place.
    """
    packed = split_items(spark, data_dir, end=end).select("item_id", "start", "n", "y")
    first = F.to_date(F.lit(first_origin + "-01"))
    per_origin = packed.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(origins - 1))).alias("k")
    ).withColumn("origin", F.add_months(first, F.col("k")))
    months = (F.year("origin") - F.year("start")) * 12 + F.month("origin") - F.month("start") + 1
    cut = per_origin.withColumn("n_train", F.least(F.greatest(months, F.lit(0)), F.col("n")).cast("int"))
    cut = cut.where(F.col("n_train") >= smoothing.SES_MIN_LENGTH).withColumn(
        "y_train", F.slice("y", F.lit(1), F.col("n_train"))
    ).withColumn("y_next", F.slice("y", F.col("n_train") + 1, F.lit(horizon)))
    stored = reliable_checkpoint(spread(cut, ITEM_KEYS))
    fitted = reliable_checkpoint(smoothing.add_ses_search(stored, "y_train"))
    n_scored = F.size("y_next")
    e = evaluate.errors(F.col("y_next"), F.array_repeat(F.col("ses")["level"], n_scored))
    return fitted.where(n_scored > 0).select(
        "item_id",
        "origin",
        n_scored.cast("int").alias("n_scored"),
        F.sqrt(F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x * x) / n_scored).alias("rmse"),
        (F.aggregate(F.col("y_next"), F.lit(0.0), lambda acc, x: acc + x) / n_scored).alias("mean_actual"),
    )


def kpss_differencing_order(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """Ordinary differences each item's training series needs, by KPSS at 5%."""
    split = split_items(spark, data_dir, cutoff, end=end).where(F.col("n_train") >= smoothing.SES_MIN_LENGTH)
    return split.select("item_id", evaluate.kpss_order(F.col("y_train")).alias("k")).select("item_id", "k.d", "k.kpss_stat")


# -- Holt-Winters -----------------------------------------------------------

SPLIT_COLUMNS = ["start", "n", "n_train", "y_train", "y_test"]


def _fit_hw(split: DataFrame, keys: list[str], params: tuple[float, float, float] | None = None) -> DataFrame:
    """Holt-Winters fits of the split rows, stored (one row per series)."""
    fitted = seasonal.fit_holt_winters(split, keys, "y_train", SEASON, params=params, carry=SPLIT_COLUMNS)
    return reliable_checkpoint(fitted)


def _hw_rows(fitted: DataFrame, keys: list[str]) -> DataFrame:
    rows = smoothing.forecast_rows(fitted, keys, "hw", HORIZON, _origin())
    return rows.select(*keys, "ds", "h", "yhat", F.col("hw")["sse"].alias("sse"))


def holt_winters_fixed_forecast(
    spark: SparkSession, data_dir: str, alpha: float = 0.5, beta: float = 0.1, gamma: float = 0.1, cutoff: str = CUTOFF, end: str = END_MONTH
) -> DataFrame:
    """Additive Holt-Winters with given parameters and least-squares initial states."""
    return _hw_rows(_fit_hw(split_items(spark, data_dir, cutoff, end=end), ITEM_KEYS, (alpha, beta, gamma)), ITEM_KEYS)


def holt_winters_forecast(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """Additive Holt-Winters estimated per item on its training months."""
    return _hw_rows(_fit_hw(split_items(spark, data_dir, cutoff, end=end), ITEM_KEYS), ITEM_KEYS)


def split_stores(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, horizon: int = HORIZON, end: str = END_MONTH) -> DataFrame:
    """Packed restaurant series split at the cutoff, spread and stored."""
    packed = packed_store_series(spark, data_dir, end)
    n_train = train_length(cutoff)
    split = packed.select("store_id", "start", "n", "y", n_train.alias("n_train")).select(
        "*",
        F.when(F.col("n_train") > 0, F.slice("y", F.lit(1), F.col("n_train"))).alias("y_train"),
        F.slice("y", F.col("n_train") + 1, F.lit(horizon)).alias("y_test"),
    )
    return reliable_checkpoint(spread(split, STORE_KEYS))


def store_holt_winters_forecast(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """Additive Holt-Winters per restaurant over 2018-01 to 2021-09."""
    return _hw_rows(_fit_hw(split_stores(spark, data_dir, cutoff, end=end), STORE_KEYS), STORE_KEYS)


MODEL_ORDER = ["ses", "holt", "holt_winters"]


def model_selection(spark: SparkSession, data_dir: str, tolerance: float = 0.05, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """Per item, the simplest of SES, Holt and Holt-Winters within 5% of the best RMSE."""
    return select_models(split_items(spark, data_dir, cutoff, end=end), tolerance)


def select_models(split: DataFrame, tolerance: float) -> DataFrame:
    """Model, its RMSE and the best RMSE of every item that some model covers.

    All three fits read the same stored split; their test RMSEs are joined
    on the item key (one row per item on each side) and compared in place.
    """
    both = _scored(_fit_both(split)).select(
        "item_id",
        F.col("acc_ses")["rmse"].alias("rmse_ses"),
        F.col("acc_holt")["rmse"].alias("rmse_holt"),
    )
    hw = _fit_hw(split, ITEM_KEYS)
    hw_test = F.slice(smoothing.forecast_arrays("hw", HORIZON), F.lit(1), F.size("y_test"))
    hw_rmse = hw.select(
        "item_id", evaluate.accuracy(F.col("y_test"), hw_test, F.col("y_train"), SEASON)["rmse"].alias("rmse_holt_winters")
    )
    scores = both.join(hw_rmse, "item_id", "left")
    model, rmse, best = _simplest({m: F.col(f"rmse_{m}") for m in MODEL_ORDER}, tolerance)
    return scores.select("item_id", model.alias("model"), rmse.alias("rmse"), best.alias("best_rmse")).where(
        F.col("model").isNotNull()
    )


def _simplest(rmses: dict[str, Column], tolerance: float) -> tuple[Column, Column, Column]:
    """First model within ``tolerance`` of the best RMSE, its RMSE and the best; null ones are passed over."""
    best = F.least(*rmses.values())
    ok = {m: r.isNotNull() & (r <= best * F.lit(1.0 + tolerance)) for m, r in rmses.items()}
    model = F.coalesce(*[F.when(ok[m], F.lit(m)) for m in rmses])
    return model, F.coalesce(*[F.when(ok[m], r) for m, r in rmses.items()]), best


# -- Studies over several models --------------------------------------------

FIT_COLUMNS = {"ses": "ses", "holt": "holt", "holt_winters": "hw"}
MIN_LENGTHS = {"ses": smoothing.SES_MIN_LENGTH, "holt": smoothing.HOLT_MIN_LENGTH, "holt_winters": seasonal.HW_MIN_LENGTH}


def _fit_all(split: DataFrame, keys: list[str]) -> DataFrame:
    """The split rows with 7 or more training months and their SES, Holt and Holt-Winters fits, each made once."""
    return reliable_checkpoint(_fit_both(split).join(_fit_hw(split, keys).select(*keys, "hw"), keys, "left"))


def _test_scores(fitted: DataFrame, keys: list[str]) -> DataFrame:
    """One row per series and fitted model: accuracy on the test months."""
    scores = []
    for model, column in FIT_COLUMNS.items():
        yhat = F.slice(smoothing.forecast_arrays(column, HORIZON), F.lit(1), F.size("y_test"))
        acc = evaluate.accuracy(F.col("y_test"), yhat, F.col("y_train"), SEASON)
        rows = fitted.where(F.col(column).isNotNull() & (F.size("y_test") > 0))
        scores.append(rows.select(*keys, F.lit(model).alias("model"), acc.alias("a")).select(*keys, "model", "a.*"))
    return reduce(DataFrame.unionByName, scores)


def store_smoothing_evaluation(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """Test-month accuracy of SES, Holt and Holt-Winters for every restaurant."""
    return _test_scores(_fit_all(split_stores(spark, data_dir, cutoff, end=end), STORE_KEYS), STORE_KEYS)


def item_forecast_report(spark: SparkSession, data_dir: str, item_id: int = 25, tolerance: float = 0.05, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """The forecasting study of one item as a report: section, ds, name, value.

    Sections: series (units by month, named train or test), decomposition,
    forecast, residual_test (Ljung-Box on the SES residuals), accuracy and choice
    (the simplest adequate model and its RMSE). Only the item's sales are read.
    """
    split = split_items(spark, data_dir, cutoff, item_filter=[item_id], end=end)
    fitted = _fit_all(split, ITEM_KEYS)
    none = F.lit(None)

    def section(name: str, rows: DataFrame, value: Column, label: Column, ds: Column = none) -> DataFrame:
        return rows.select(
            "item_id", F.lit(name).alias("section"), ds.cast("date").alias("ds"), label.cast("string").alias("name"), value.cast("double").alias("value")
        )

    def listed(rows: DataFrame, columns: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns])
        return rows.withColumn("pair", F.explode(pairs))

    months = unpack_series(split, ITEM_KEYS, {"y": "y"}).join(split.select("item_id", _origin().alias("last")), "item_id")
    parts = stl_decompose(split, ITEM_KEYS, "y", SEASON, carry=["start", "n"]).select("item_id", "start", "n", "y", "stl.seasonal", "stl.trend")
    parts = unpack_series(parts, ITEM_KEYS, {"y": "y", "seasonal": "seasonal", "trend": "trend"})
    parts = listed(parts.withColumn("remainder", F.col("y") - F.col("trend") - F.col("seasonal")), ["trend", "seasonal", "remainder"])
    forecasts = [
        section("forecast", smoothing.forecast_rows(fitted.where(F.col(c).isNotNull()), ITEM_KEYS, c, HORIZON, _origin()), F.col("yhat"), F.lit(m), F.col("ds"))
        for m, c in FIT_COLUMNS.items()
    ]
    test = _with_residuals(fitted).select("item_id", evaluate.ljung_box(F.col("resid")).alias("t")).select("item_id", "t.*")
    scores = _test_scores(fitted, ITEM_KEYS)
    measures = listed(scores, [c for c in scores.columns if c not in ("item_id", "model")])
    rmses = scores.groupBy("item_id").pivot("model", MODEL_ORDER).agg(F.first("rmse"))
    model, rmse, _ = _simplest({m: F.col(m) for m in MODEL_ORDER}, tolerance)
    sections = [
        section("series", months, F.col("y"), F.when(F.col("ds") <= F.col("last"), "train").otherwise("test"), F.col("ds")),
        section("decomposition", parts, F.col("pair.value"), F.col("pair.name"), F.col("ds")),
        *forecasts,
        section("residual_test", listed(test, ["n", "q", "p_value"]), F.col("pair.value"), F.col("pair.name")),
        section("accuracy", measures, F.col("pair.value"), F.concat_ws(":", "model", "pair.name")),
        section("choice", rmses, rmse, model),
    ]
    return reduce(DataFrame.unionByName, sections)


def forecast_fit_status(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """For every menu item and model, whether it is fitted and if not, why.

    ``no_sales``: no clean sales line; ``too_short``: fewer training months than
    the model needs; ``failed``: the fit gave no finite error.
    """
    split = split_items(spark, data_dir, cutoff, end=end)
    errors = _fit_all(split, ITEM_KEYS).select("item_id", *[F.col(c)["sse"].alias(m) for m, c in FIT_COLUMNS.items()])
    items = read_menu(spark, data_dir).select(F.col("id").alias("item_id"))
    rows = items.join(split.select("item_id", "n_train"), "item_id", "left").join(errors, "item_id", "left")

    def status(model: str) -> Column:
        sse = F.col(model)
        return (
            F.when(F.col("n_train").isNull(), "no_sales")
            .when(F.col("n_train") < MIN_LENGTHS[model], "too_short")
            .when(sse.isNull() | F.isnan(sse), "failed")
            .otherwise("fitted")
        )

    models = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), status(m).alias("status")) for m in FIT_COLUMNS]))
    months = F.greatest(F.coalesce("n_train", F.lit(0)), F.lit(0)).cast("int")
    return rows.select("item_id", months.alias("n_train"), models.alias("m")).select("item_id", "m.model", "n_train", "m.status")


# -- Planning run -----------------------------------------------------------


#: Parameters that each model estimates, initial states included.
ESTIMATED = {"ses": 2, "holt": 4, "holt_winters": 16}


def error_variance(model: str) -> Column:
    """Variance of a fit's one-step errors over the ``n`` months it used."""
    return F.col(FIT_COLUMNS[model])["sse"] / (F.col("n") - ESTIMATED[model])


def refitted_forecasts(chosen: DataFrame) -> DataFrame:
    """(item_id, ds, model, units, variance) for the three months after each series.

    ``chosen`` holds packed series (item_id, start, n, y) and the ``model`` to fit
    on all their months. ``variance`` is that of the fit's one-step errors.
    """
    series = reliable_checkpoint(spread(chosen.select("item_id", "start", "n", "y", "model"), ITEM_KEYS))
    of = {m: series.where(F.col("model") == m) for m in MODEL_ORDER}
    fits = {
        "ses": smoothing.add_ses_search(of["ses"], "y"),
        "holt": smoothing.add_holt_search(of["holt"], "y"),
        "holt_winters": seasonal.fit_holt_winters(of["holt_winters"], ITEM_KEYS, "y", SEASON, carry=["start", "n"]),
    }
    last = F.add_months(F.col("start"), F.col("n") - 1)
    rows = [
        smoothing.forecast_rows(reliable_checkpoint(fits[m]), ITEM_KEYS, FIT_COLUMNS[m], HORIZON, last, carry=["n"]).select(
            "item_id", "ds", F.lit(m).alias("model"), F.col("yhat").alias("units"), error_variance(m).alias("variance")
        )
        for m in MODEL_ORDER
    ]
    return reduce(DataFrame.unionByName, rows)


def store_plan(series: DataFrame, forecasts: DataFrame, menu: DataFrame, end: str = END_MONTH) -> DataFrame:
    """Forecast units per restaurant and month beside the units of a year before.

    ``series`` holds the packed series (item_id, n, y) of all items sold, up to
    month ``end``; items without a forecast count as unplanned.
    """
    ahead = F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("h")
    year_before = F.coalesce(F.get("y", F.col("n") - SEASON + F.col("h") - 1), F.lit(0.0))
    months = (
        series.join(menu_keys(menu), "item_id")
        .select("item_id", "store_id", "n", "y", ahead)
        .select("item_id", "store_id", F.expr(f"add_months(date'{end}-01', h)").alias("ds"), year_before.alias("last_year"))
    )
    return (
        months.join(forecasts.select("item_id", "ds", "units"), ["item_id", "ds"], "left")
        .groupBy("store_id", "ds")
        .agg(
            F.sum("units").alias("planned_units"),
            F.count("units").alias("items_planned"),
            F.count_if(F.col("units").isNull()).alias("items_unplanned"),
            F.sum("last_year").cast("long").alias("last_year_units"),
        )
    )


def demand_plan_build(spark: SparkSession, data_dir: str, tolerance: float = 0.05, cutoff: str = CUTOFF, end: str = END_MONTH) -> DataFrame:
    """The quarterly plan: each item's chosen model refitted on all months, summed per restaurant.

    The item forecasts replace the table ``demand_plan``.
    """
    split = split_items(spark, data_dir, cutoff, end=end)
    chosen = split.join(select_models(split, tolerance).select("item_id", "model"), "item_id")
    forecasts = replace_table(refitted_forecasts(chosen), output_path(spark, "demand_plan"))
    return store_plan(split, forecasts, read_menu(spark, data_dir), end)
