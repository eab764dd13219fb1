"""Holt-Winters, Holt and STL: known answers, laws and brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.operators import decompose, seasonal
from salescast.plans import decomposition as DC
from salescast.plans import forecasting as FC

SEASON = [-10, -8, -4, 0, 4, 8, 12, 10, 4, -2, -6, -8]
TREND_SEASON = np.array([100 + 2 * t + SEASON[(t - 1) % 12] for t in range(1, 37)], dtype=float)


def test_holt_winters_continues_trend_and_season():
    fit = seasonal.hw_search(TREND_SEASON[None, :33], 12)
    yhat = [fit["level"][0] + h * fit["trend"][0] + fit["season"][0][h - 1] for h in (1, 2, 3)]
    assert yhat == pytest.approx([166, 164, 164], abs=1e-4)
    assert fit["sse"][0] == pytest.approx(0.0, abs=1e-3)


def test_holt_winters_fixed_initial_states_are_least_squares():
    rng = np.random.default_rng(7)
    y = TREND_SEASON[:33] + rng.normal(0, 2, 33)
    fit = seasonal.hw_fixed(y[None, :], 0.5, 0.1, 0.1, 12)
    init = fit["init"][0]
    assert init[2:].sum() == pytest.approx(0.0, abs=1e-8)

    def sse_from(x):
        level, trend, ring = x[0], x[1], list(x[2:])
        total = 0.0
        for t, v in enumerate(y):
            e = v - level - trend - ring[t % 12]
            total += e * e
            level, trend = level + trend + 0.5 * e, trend + 0.1 * e
            ring[t % 12] += 0.1 * e
        return total

    base = sse_from(init)
    # The solve carries a 1e-10 relative ridge, hence the tolerance.
    assert base == pytest.approx(fit["sse"][0], rel=1e-6)
    for i in range(2, 13):
        moved = init.copy()
        moved[i] += 0.5
        moved[13] -= 0.5
        assert sse_from(moved) >= base


def test_holt_winters_search_reaches_grid_minimum(spark, sf_dir):
    split = FC.split_items(spark, sf_dir).where("n_train >= 21").limit(6).collect()
    assert split
    y = np.stack([np.asarray(r.y_train) for r in split if len(r.y_train) == len(split[0].y_train)])
    fit = seasonal.hw_search(y, 12)
    g = np.linspace(0.0001, 0.9999, 21)
    grid = np.array([(a, b, c) for a, b, c in itertools.product(g, g, g) if b <= a and c <= 1 - a])
    for i in range(len(y)):
        dense = seasonal.hw_least_squares(
            y[i : i + 1], grid[None, :, 0], grid[None, :, 1], grid[None, :, 2], 12
        )["sse"][0].min()
        assert fit["sse"][i] <= dense * 1.001 + 1e-9


def test_stl_parts_sum_and_linearity(spark, sf_dir):
    rows = DC.stl_decomposition(spark, sf_dir)
    bad = rows.where(F.abs(F.col("y") - F.col("seasonal") - F.col("trend") - F.col("remainder")) > 1e-9)
    assert bad.count() == 0
    counts = {r.item_id: r["count"] for r in rows.groupBy("item_id").count().collect()}
    assert counts and min(counts.values()) >= 25
    y = TREND_SEASON
    s1, t1 = decompose.stl_one(y)
    s2, t2 = decompose.stl_one(3 * y + 5)
    assert np.allclose(s2, 3 * s1, atol=1e-8)
    assert np.allclose(t2, 3 * t1 + 5, atol=1e-8)
    assert np.allclose(s1[:12], s1[12:24])


def test_short_series_get_no_decomposition(spark, sf_dir):
    lengths = {r.item_id: r.n for r in FC.split_items(spark, sf_dir).collect()}
    got = {r.item_id for r in DC.seasonal_strength(spark, sf_dir).collect()}
    assert got == {i for i, n in lengths.items() if n >= 25}
