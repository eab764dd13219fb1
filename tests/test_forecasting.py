"""Smoothing fits, scores and tests: known answers and brute-force checks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.operators import evaluate, series, smoothing
from salescast.plans import forecasting as FC

SHORT = [10.0, 12.0, 14.0, 13.0, 15.0, 18.0, 17.0, 19.0]


def _one(spark, **arrays):
    cols = ", ".join(f"{k} array<double>" for k in arrays)
    return spark.createDataFrame([tuple(arrays.values())], cols)


def test_ses_fixed_alpha_best_level(spark):
    r = _one(spark, y=SHORT).select(smoothing.ses_pass(F.col("y"), F.lit(0.5)).alias("f")).first().f
    assert r.l0 == pytest.approx(11.588830, abs=1e-6)
    assert r.sse == pytest.approx(39.498466, abs=1e-6)


def test_ses_fitted_values_from_given_level(spark):
    fit = F.struct(F.lit(0.5).alias("alpha"), F.lit(10.0).alias("l0"))
    fitted = _one(spark, y=SHORT).select(smoothing.ses_fitted(F.col("y"), fit).alias("f")).first().f
    assert fitted == pytest.approx([10, 10, 11, 12.5, 12.75, 13.875, 15.9375, 16.46875])
    assert sum((a - b) ** 2 for a, b in zip(SHORT, fitted)) == pytest.approx(42.864258, abs=1e-6)


def test_holt_fitted_from_given_states(spark):
    fit = F.struct(F.lit(8.0).alias("l0"), F.lit(2.0).alias("b0"), F.lit(0.5).alias("alpha"), F.lit(0.1).alias("beta"))
    fitted = _one(spark, y=SHORT).select(smoothing.holt_fitted(F.col("y"), fit).alias("f")).first().f
    assert sum((a - b) ** 2 for a, b in zip(SHORT, fitted)) == pytest.approx(16.500648, abs=1e-6)


def test_ljung_box_known_answer(spark):
    fitted = [10, 10, 11, 12.5, 12.75, 13.875, 15.9375, 16.46875]
    resid = [a - b for a, b in zip(SHORT, fitted)]
    r = _one(spark, e=resid).select(evaluate.ljung_box(F.col("e")).alias("t")).first().t
    assert r.q == pytest.approx(0.971139, rel=1e-5)
    assert r.p_value == pytest.approx(0.324396, rel=1e-5)
    assert r.white_noise is True


def test_accuracy_known_answer(spark):
    df = _one(spark, a=[20.0, 22.0, 18.0], f=[19.0, 19.0, 19.0], y=SHORT)
    r = df.select(evaluate.accuracy(F.col("a"), F.col("f"), F.col("y"), period=1).alias("m")).first().m
    assert r.me == pytest.approx(1.0)
    assert r.rmse == pytest.approx(1.914854, rel=1e-6)
    assert r.mae == pytest.approx(1.666667, rel=1e-6)
    assert r.mpe == pytest.approx(4.360269, rel=1e-6)
    assert r.mape == pytest.approx(8.063973, rel=1e-6)
    assert r.mase == pytest.approx(0.897436, rel=1e-6)
    assert r.acf1 == pytest.approx(-0.5, rel=1e-6)
    assert r.theil_u == pytest.approx(0.755339, rel=1e-6)


def test_zero_actual_nulls_percentage_errors_only(spark):
    df = _one(spark, a=[20.0, 0.0, 18.0], f=[19.0, 19.0, 19.0], y=SHORT)
    r = df.select(evaluate.accuracy(F.col("a"), F.col("f"), F.col("y"), period=1).alias("m")).first().m
    assert r.mpe is None and r.mape is None and r.theil_u is None
    assert r.rmse is not None


def test_constant_series_has_null_tests(spark):
    df = _one(spark, e=[7.0] * 36)
    lb = df.select(evaluate.ljung_box(F.col("e")).alias("t")).first().t
    assert lb.q is None and lb.p_value is None
    k = df.select(evaluate.kpss_order(F.col("e")).alias("k")).first().k
    assert k.d == 0 and k.kpss_stat is None
    fit = smoothing.add_ses_search(df, "e").first().ses
    assert fit.level == pytest.approx(7.0) and fit.sse == pytest.approx(0.0, abs=1e-9)


def test_centred_average_known_answer(spark):
    df = _one(spark, y=SHORT).withColumn("n", F.size("y"))
    ma = df.select(series.centred_average(F.col("y"), F.col("n"), 3).alias("m")).first().m
    want = [None, 12, 13, 14, 15.333333, 16.666667, 18, None]
    for g, w in zip(ma, want):
        assert (g is None and w is None) or g == pytest.approx(w, rel=1e-6)
    ma4 = df.select(series.centred_average(F.col("y"), F.col("n"), 4).alias("m")).first().m
    assert ma4[:2] == [None, None] and ma4[-2:] == [None, None]
    assert ma4[2] == pytest.approx((10 / 2 + 12 + 14 + 13 + 15 / 2) / 4)


# -- brute force ---------------------------------------------------------


def _ses_sse(y, alphas):
    y = np.asarray(y)
    a = np.asarray(alphas)
    level = np.full(a.shape, y[0])
    w = np.ones(a.shape)
    see = np.zeros(a.shape)
    sew = np.zeros(a.shape)
    sww = np.zeros(a.shape)
    for x in y:
        e = x - level
        see += e * e
        sew += e * w
        sww += w * w
        level = level + a * e
        w = w * (1 - a)
    return see - sew * sew / sww


def _holt_sse(y, a, b):
    a = np.asarray(a)
    b = np.asarray(b)
    level = np.full(a.shape, y[0])
    trend = np.zeros(a.shape)
    ul, ub, vl, vb = np.ones(a.shape), np.zeros(a.shape), np.zeros(a.shape), np.ones(a.shape)
    sums = {k: np.zeros(a.shape) for k in ("ee", "eu", "ev", "uu", "uv", "vv")}
    for x in y:
        e = x - level - trend
        u, v = ul + ub, vl + vb
        level, trend = level + trend + a * e, trend + b * e
        ul, ub, vl, vb = (1 - a) * u, ub - b * u, (1 - a) * v, vb - b * v
        for k, val in (("ee", e * e), ("eu", e * u), ("ev", e * v), ("uu", u * u), ("uv", u * v), ("vv", v * v)):
            sums[k] += val
    det = sums["uu"] * sums["vv"] - sums["uv"] ** 2
    c1 = (sums["eu"] * sums["vv"] - sums["ev"] * sums["uv"]) / det
    c2 = (sums["ev"] * sums["uu"] - sums["eu"] * sums["uv"]) / det
    return sums["ee"] - c1 * sums["eu"] - c2 * sums["ev"]


def test_ses_forecast_reaches_minimum(spark, sf_dir):
    rows = FC.ses_forecast(spark, sf_dir).where("h = 1").collect()
    split = {r.item_id: r.y_train for r in FC.split_items(spark, sf_dir).collect()}
    grid = np.concatenate([[0.0001], np.linspace(0.0005, 0.9995, 4000), [0.9999]])
    assert rows
    for r in rows:
        best = _ses_sse(split[r.item_id], grid).min()
        assert r.sse <= best * 1.001 + 1e-9
        assert _ses_sse(split[r.item_id], [r.alpha])[0] == pytest.approx(r.sse, rel=1e-6, abs=1e-6)


def test_holt_forecast_reaches_minimum(spark, sf_dir):
    rows = FC.holt_forecast(spark, sf_dir).where("h = 1").collect()
    split = {r.item_id: r.y_train for r in FC.split_items(spark, sf_dir).collect()}
    g = np.concatenate([[0.0001], np.linspace(0.0025, 0.9975, 200), [0.9999]])
    a, b = np.meshgrid(g, g, indexing="ij")
    keep = b <= a
    a, b = a[keep], b[keep]
    assert rows
    for r in rows:
        best = _holt_sse(split[r.item_id], a, b).min()
        assert r.sse <= best * 1.001 + 1e-9
        assert 0.0001 <= r.beta <= r.alpha <= 0.9999


def test_items_below_minimum_length_get_no_rows(spark, sf_dir):
    lengths = {r.item_id: r.n_train for r in FC.split_items(spark, sf_dir).collect()}
    ses_items = {r.item_id for r in FC.ses_forecast(spark, sf_dir).collect()}
    holt_items = {r.item_id for r in FC.holt_forecast(spark, sf_dir).collect()}
    assert ses_items == {i for i, n in lengths.items() if n >= 7}
    assert holt_items == {i for i, n in lengths.items() if n >= 9}


def test_intervals_nest(spark, sf_dir):
    bad = FC.prediction_intervals(spark, sf_dir).where(
        "NOT (lo95 <= lo80 AND lo80 <= yhat AND yhat <= hi80 AND hi80 <= hi95)"
    )
    assert bad.count() == 0


def test_ses_interval_width_formula(spark, sf_dir):
    pi = {(r.item_id, r.h): r for r in FC.prediction_intervals(spark, sf_dir).where("model = 'ses'").collect()}
    fits = {r.item_id: r for r in FC.ses_forecast(spark, sf_dir).where("h = 1").collect()}
    n_train = {r.item_id: r.n_train for r in FC.split_items(spark, sf_dir).collect()}
    for (item, h), r in pi.items():
        f = fits[item]
        var = f.sse / (n_train[item] - 2) * (1 + (h - 1) * f.alpha**2)
        assert r.hi95 - r.yhat == pytest.approx(1.959964 * math.sqrt(var), rel=1e-6, abs=1e-9)


def test_kpss_matches_numpy(spark, sf_dir):
    def stat(x):
        x = np.asarray(x, dtype=float)
        n = len(x)
        e = x - x.mean()
        if np.allclose(e, 0):
            return None
        lags = int(math.floor(3 * math.sqrt(n) / 13))
        s2 = (e @ e) / n + 2 / n * sum((1 - l / (lags + 1)) * (e[l:] @ e[:-l]) for l in range(1, lags + 1))
        return float((np.cumsum(e) ** 2).sum() / (n * n * s2))

    split = {r.item_id: r.y_train for r in FC.split_items(spark, sf_dir).collect()}
    for r in FC.kpss_differencing_order(spark, sf_dir).collect():
        x = np.asarray(split[r.item_id])
        s0 = stat(x)
        assert (s0 is None and r.kpss_stat is None) or r.kpss_stat == pytest.approx(s0, rel=1e-6)
        d = 0
        cur, s = x, s0
        while s is not None and s > 0.463 and d < 2:
            cur = np.diff(cur)
            d += 1
            s = stat(cur)
        assert r.d == d


def test_leaderboard_matches_holdout_scores(spark, sf_dir):
    acc = FC.holdout_accuracy(spark, sf_dir).toPandas()
    board = {r.model: r for r in FC.accuracy_leaderboard(spark, sf_dir).collect()}
    wide = acc.pivot(index="item_id", columns="model", values="rmse")
    for m in ("ses", "holt"):
        vals = wide[m].dropna()
        assert board[m].items == len(vals)
        assert board[m].mean_rmse == pytest.approx(vals.mean(), rel=1e-9)
        assert board[m].median_rmse == pytest.approx(float(np.median(vals)), rel=1e-9)
    both = wide.dropna()
    assert board["ses"].wins == int((both["ses"] <= both["holt"]).sum())
    assert board["holt"].wins == int((both["holt"] < both["ses"]).sum())


def test_rolling_origin_scores_three_months(spark, sf_dir):
    out = FC.rolling_origin_backtest(spark, sf_dir)
    origins = sorted({r.origin.isoformat() for r in out.select("origin").distinct().collect()})
    assert origins == [f"2021-{m:02d}-01" for m in range(4, 10)]
    assert {r.n_scored for r in out.select("n_scored").distinct().collect()} == {3}


def test_baseline_forecasts_next_quarter(spark, sf_dir):
    out = FC.ses_holt_baseline_forecast(spark, sf_dir).collect()
    assert out
    assert {r.ds.isoformat() for r in out} == {"2022-01-01", "2022-02-01", "2022-03-01"}
    assert {r.model for r in out} <= {"ses", "holt"}


def test_comparison_table_series_kinds(spark, sf_dir):
    rows = FC.forecast_comparison_table(spark, sf_dir)
    kinds = {r.series for r in rows.select("series").distinct().collect()}
    assert kinds == {"history", "actual", "ses", "holt"}
    dup = rows.groupBy("item_id", "ds", "series").count().where("count > 1").count()
    assert dup == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_ses_fixed_forecast_matches_sql(spark, sf_dir, odd_dir, which):
    from conftest import assert_same_rows, duck_for

    data_dir = sf_dir if which == "sf" else odd_dir
    rel = duck_for(data_dir).sql(FC.SES_FIXED_FORECAST_SQL)
    result = FC.ses_fixed_forecast(spark, data_dir)
    assert result.columns == rel.columns
    assert_same_rows(result, rel.fetchall(), rel.columns, rel=1e-7, abs_tol=1e-6)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_holt_fixed_forecast_matches_sql(spark, sf_dir, odd_dir, which):
    from conftest import assert_same_rows, duck_for

    data_dir = sf_dir if which == "sf" else odd_dir
    rel = duck_for(data_dir).sql(FC.HOLT_FIXED_FORECAST_SQL)
    result = FC.holt_fixed_forecast(spark, data_dir)
    assert result.columns == rel.columns
    assert_same_rows(result, rel.fetchall(), rel.columns, rel=1e-6, abs_tol=1e-5)
