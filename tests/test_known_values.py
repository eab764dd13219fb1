"""Decomposition, backtests and baselines against plain versions written out step by step."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.operators import decompose, smoothing
from salescast.plans import decomposition, forecasting, preparation


def loess(y, x, span, degree, first, last):
    """Local fit at place ``x`` (from 1) to the values numbered ``first`` to ``last``."""
    n = len(y)
    reach = max(x - first, last - x) + (max(span - n, 0) // 2)
    places = np.arange(first, last + 1)
    apart = np.abs(places - x)
    weights = np.where(apart <= 0.001 * reach, 1.0, np.where(apart <= 0.999 * reach, (1 - (apart / reach) ** 3) ** 3, 0.0))
    weights /= weights.sum()
    if degree:
        centre = (weights * places).sum()
        spread = (weights * (places - centre) ** 2).sum()
        if np.sqrt(spread) > 0.001 * (n - 1):
            weights = weights * (1 + (x - centre) / spread * (places - centre))
    return float((weights * y[first - 1 : last]).sum())


def smooth(y, span, degree, jump):
    """Local fits at every ``jump``-th place and the last one, joined by straight lines."""
    n, half = len(y), (span + 1) // 2
    places = list(range(1, n + 1, min(jump, n - 1)))
    places += [n] if places[-1] != n else []
    fits = []
    for x in places:
        first = 1 if span >= n or x < half else min(x - half + 1, n - span + 1)
        fits.append(loess(y, x, span, degree, first, min(n, first + span - 1)))
    return np.interp(np.arange(1, n + 1), places, fits)


def plain_stl(y, period=12):
    """Seasonal and trend parts after two rounds, with a fixed season (Cleveland and others, 1990)."""
    n, span = len(y), 10 * len(y) + 1
    trend = np.zeros(n)
    for _ in range(2):
        cycles = np.zeros(n + 2 * period)
        for month in range(period):
            values = (y - trend)[month::period]
            k = len(values)
            ends = [loess(values, x, span, 0, 1, k) for x in (0, k + 1)]
            cycles[month::period] = [ends[0], *smooth(values, span, 0, -(-span // 10)), ends[1]]
        low = cycles
        for width in (period, period, 3):
            low = np.convolve(low, np.ones(width) / width, "valid")
        season = cycles[period:-period] - smooth(low, 13, 1, 2)
        trend = smooth(y - season, 19, 1, 2)
    return np.array([season[i % period :: period].mean() for i in range(n)]), trend


@pytest.mark.parametrize("n", [25, 36, 45, 48])
def test_stl_parts(n):
    rng = np.random.default_rng(n)
    y = 50 + np.arange(n) + 10 * np.sin(np.arange(n) * np.pi / 6) + rng.normal(size=n)
    season, trend = plain_stl(y)
    got_season, got_trend = decompose.stl_one(y)
    assert got_season == pytest.approx(season, abs=1e-8) and got_trend == pytest.approx(trend, abs=1e-8)


def test_seasonal_strength_follows_from_the_parts(spark, sf_dir):
    parts = {}
    for r in decomposition.stl_decomposition(spark, sf_dir).orderBy("item_id", "ds").collect():
        parts.setdefault(r.item_id, []).append((r.remainder, r.seasonal))
    for r in decomposition.seasonal_strength(spark, sf_dir).collect():
        rest, season = np.array(parts[r.item_id]).T
        assert r.strength == pytest.approx(max(0, 1 - rest.var() / (rest + season).var()), abs=1e-9)
        assert r.seasonal_diff == (r.strength > 0.64)


def best_ses(y):
    """Level and error of the best SES fit among 10,000 values of alpha."""
    y = np.array(y, float)
    alphas = np.linspace(0.0001, 0.9999, 9999)
    level, weight, ee, ew, ww = np.full(9999, y[0]), np.ones(9999), 0, 0, 0
    for v in y:
        e = v - level
        ee, ew, ww = ee + e * e, ew + e * weight, ww + weight * weight
        level, weight = level + alphas * e, weight * (1 - alphas)
    best = np.argmin(ee - ew * ew / ww)
    return (level + weight * ew / ww)[best]


def test_backtest_refits_at_every_origin(spark, sf_dir):
    series = {r.item_id: r for r in forecasting.split_items(spark, sf_dir).collect()}
    rows = forecasting.rolling_origin_backtest(spark, sf_dir).collect()
    assert len(rows) > 100
    for r in rows:
        s = series[r.item_id]
        n = (r.origin.year - s.start.year) * 12 + r.origin.month - s.start.month + 1
        actual = np.array(s.y[n : n + 3])
        assert r.n_scored == len(actual) and r.mean_actual == pytest.approx(actual.mean())
        assert r.rmse == pytest.approx(np.sqrt(np.mean((actual - best_ses(s.y[:n])) ** 2)), rel=2e-3, abs=1e-2)


def test_baseline_keeps_the_adequate_simple_model(spark, sf_dir):
    scores = {}
    for r in forecasting.holdout_accuracy(spark, sf_dir).collect():
        scores.setdefault(r.item_id, {})[r.model] = r.rmse
    rows = forecasting.ses_holt_baseline_forecast(spark, sf_dir).orderBy("item_id", "h").collect()
    series = {r.item_id: r.y for r in forecasting.split_items(spark, sf_dir).where("n_train >= 9").collect()}
    assert {r.item_id for r in rows} == set(series) and len(rows) == 3 * len(series)
    differing = 0
    for r in rows:
        ses, holt = scores[r.item_id]["ses"], scores[r.item_id]["holt"]
        # The baseline lets the trend stay fixed (beta 0), so near the limit its choice may differ.
        if abs(ses / (1.05 * holt) - 1) > 0.02:
            assert r.model == ("holt" if ses > 1.05 * holt else "ses")
        else:
            differing += 1
        fit = smoothing.holt_search(np.array([series[r.item_id]]), 0.0)
        want = best_ses(series[r.item_id]) if r.model == "ses" else fit["level"][0] + r.h * fit["trend"][0]
        assert r.yhat == pytest.approx(want, rel=2e-3, abs=1e-2)
    assert differing < 0.2 * len(rows)


def test_model_choice_follows_from_the_scores(spark, sf_dir):
    """Against RMSEs worked out from each model's forecasts and the test months."""
    series = {r.item_id: r for r in forecasting.split_items(spark, sf_dir).collect()}
    jobs = {"ses": forecasting.ses_forecast, "holt": forecasting.holt_forecast, "holt_winters": forecasting.holt_winters_forecast}
    errors: dict[int, dict[str, float]] = {}
    for model, job in jobs.items():
        squares: dict[int, list[float]] = {}
        for r in job(spark, sf_dir).collect():
            squares.setdefault(r.item_id, []).append((series[r.item_id].y_test[r.h - 1] - r.yhat) ** 2)
        for item, e in squares.items():
            errors.setdefault(item, {})[model] = np.sqrt(np.mean(e))
    rows = forecasting.model_selection(spark, sf_dir).collect()
    assert {r.item_id for r in rows} == set(errors)
    for r in rows:
        best = min(errors[r.item_id].values())
        assert r.model == next(m for m in jobs if errors[r.item_id].get(m, np.inf) <= 1.05 * best)
        assert (r.rmse, r.best_rmse) == (pytest.approx(errors[r.item_id][r.model]), pytest.approx(best))


def test_approximate_quantiles_lie_near_the_exact_ranks(spark, sf_dir):
    units = {}
    for r in preparation.monthly_demand(spark, sf_dir).select(F.make_date("year", "month", F.lit(1)).alias("ds"), "monthly_units_sold").collect():
        units.setdefault(r.ds, []).append(r.monthly_units_sold)
    rows = preparation.approx_demand_quantiles(spark, sf_dir).collect()
    assert {r.ds for r in rows} == set(units)
    for r in rows:
        values = np.sort(units[r.ds])
        for share, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = (np.searchsorted(values, got, side) / len(values) for side in ("left", "right"))
            assert low - 0.02 <= share <= high + 0.02
