"""Fits stay exact while their time and memory are kept low."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salescast.functions.columns import parse_iso_date, round_units
from salescast.operators import prepare, seasonal, smoothing
from salescast.operators.moving_errors import least_squared_error
from salescast.operators.search import least_error
from salescast.plans import forecasting


@pytest.mark.parametrize("months", [21, 45, 90])
def test_errors_without_states_equal_those_with_states(months):
    rng = np.random.default_rng(months)
    y = 40 + 10 * np.sin(np.arange(months) * np.pi / 6) + rng.normal(size=(5, months)).cumsum(axis=1)
    points = np.concatenate([rng.random((5, 20, 3)), rng.integers(0, 2, (5, 10, 3))], axis=1)
    a, b, g = seasonal._parameters(points)
    w = np.diff(y[:, 12:] - y[:, :-12], axis=1)
    found = least_squared_error(w, seasonal._error_weights(a, b, g, 12))
    # Solving for the states adds a small ridge, which shows where they are hard to tell apart.
    assert found == pytest.approx(seasonal.hw_least_squares(y, a, b, g, 12)["sse"], rel=1e-4)


def test_seasonal_search_works_out_the_states_of_the_best_candidate_only(monkeypatch):
    states, candidates = seasonal.hw_least_squares, []

    def counted(y, a, *rest):
        candidates.append(a.size)
        return states(y, a, *rest)

    monkeypatch.setattr(seasonal, "hw_least_squares", counted)
    seasonal.hw_search(np.random.default_rng(1).random((3, 30)), 12)
    assert sum(candidates) == 3


def test_series_fitted_together_are_bounded(spark):
    rows = spark.range(1000, numPartitions=1).selectExpr("id", "array_repeat(double(id), 9) AS y")
    sizes = smoothing._add_search(rows, "y", "fit", ["size"], 9, lambda y: {"size": np.full(len(y), float(len(y)))})
    found = [r.size for r in sizes.select("fit.size").collect()]
    assert len(found) == 1000 and max(found) <= 256


def test_series_of_any_length_are_searched_together(monkeypatch):
    rng = np.random.default_rng(3)
    series = [rng.poisson(20, n).astype(float) for n in range(21, 46)]
    searches, search = [], smoothing.least_error
    for module in (smoothing, seasonal):
        monkeypatch.setattr(module, "least_error", lambda errors, grid, count, *more: searches.append(count) or search(errors, grid, count, *more))
    holt = smoothing.Search("holt", ["alpha", "beta", "sse"], 9, lambda y, n: smoothing.holt_search(y, lengths=n))
    seasons = smoothing.Search("hw", ["sse", "season"], 21, lambda y, n: seasonal.hw_search(y, 12, n), ("season",))
    together = [smoothing._fits(pa.array([None, [1.0], *series[::-1]]), s).to_pylist() for s in (holt, seasons)]
    assert searches == [25, 25] and all(fits[:2] == [None, None] for fits in together)
    for y, trend, season in zip(series[::-1], together[0][2:], together[1][2:]):
        alone = smoothing.holt_search(y[None])
        assert trend == pytest.approx({k: alone[k][0] for k in trend})
        alone = seasonal.hw_search(y[None], 12)
        assert season["sse"] == pytest.approx(alone["sse"][0]) and season["season"] == pytest.approx(alone["season"][0])


def test_series_searched_together_are_bounded_for_any_lengths():
    series = pa.array([[1.0] * (9 + i % 7) for i in range(5000)])
    search = smoothing.Search("fit", ["size"], 9, lambda y, lengths: {"size": np.full(len(y), float(len(y)))})
    sizes = [fit["size"] for fit in smoothing._fits(series, search).to_pylist()]
    assert len(sizes) == 5000 and max(sizes) <= 2048


def test_search_tries_each_candidate_once_where_moves_meet_a_bound():
    def errors(rows, x):
        points = x.reshape(-1, 3)
        assert len(np.unique(points, axis=0)) == len(points)
        return 1 + x.sum(axis=2)

    grid = np.array(list(itertools.product([0.0, 0.5, 1.0], repeat=3)))
    assert least_error(errors, grid, series=1, starts=1).tolist() == [[0.0, 0.0, 0.0]]


def test_dates_are_cast_as_a_parse_by_pattern_would_read_them(spark):
    days = [f"{y:04}-{m:02}-{d:02}" for y in (0, 1, 4, 1582, 1900, 2000, 2021, 9999) for m in range(14) for d in range(33)]
    odd = [None, "", "2021-1-1", "2021-01-1T", " 2021-01-1", "2021-01-1 ", "2021-01-01\n", "2021-01-01T", "+021-01-01"]
    texts = spark.createDataFrame([(t,) for t in days + odd], "t string")
    shaped = F.when(F.col("t").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("t", "yyyy-MM-dd"))
    assert texts.where(~parse_iso_date("t").eqNullSafe(shaped)).count() == 0
    read = texts.select(parse_iso_date("t"))
    assert "gettimestamp" not in read._jdf.queryExecution().toString().lower()


def test_blanks_signs_and_other_digits_make_no_date(spark):
    # All made up for the test; each has ten characters.
    odd = ["2021-01-1T", "2021-01- 1", "2021- 1-01", " 021-01-01", "-021-01-01", "2021-01-0\u0661", "2021-0\u0661-01", "\u0662021-01-01", "2021-+1-01", "20211-1-01", "2021-1--01"]
    texts = spark.createDataFrame([(t,) for t in [*odd, "2021-01-01"]], "t string")
    assert [r.t for r in texts.where(parse_iso_date("t").isNotNull()).collect()] == ["2021-01-01"]


@pytest.mark.parametrize("kind", ["int", "bigint"])
def test_units_are_rounded_as_decimal_rounding_would(spark, kind):
    halves = [k + d for k in (-3, -1, 0, 1, 2, 41, 2**31 - 1, -(2**31), 2**50) for d in (-0.5, -0.4, 0.0, 0.25, 0.49, 0.5)]
    odd = [None, float("nan"), float("inf"), -float("inf"), 0.49999999999999994, 2.0**52 - 0.5, 2.0**52 + 1, 2.0**53 + 2, 2.0**63, 9.3e18, -9.3e18]
    counts = spark.createDataFrame([(c,) for c in halves + odd], "c double")
    assert counts.where(~round_units("c", kind).eqNullSafe(F.round("c", 0).try_cast(kind))).count() == 0


def test_sales_lines_are_counted_without_patterns_and_decimals(spark):
    lines = [("2021-02-28", 1, 2.5), ("2021-02-30", 1, 1.0), (None, 1, 1.0), ("2021-02-1 ", 1, 1.0), ("2021-03-01", None, 1.0)]
    lines += [("2021-03-31", 2, c) for c in (-0.4, -0.5, None, float("nan"), float("inf"), 3e9)]
    counted = prepare.counted_units(spark.createDataFrame(lines, "date string, item_id bigint, item_count double"))
    assert sorted((r.item_id, str(r.ds), r.units) for r in counted.collect()) == [(1, "2021-02-01", 3), (2, "2021-03-01", 0), (2, "2021-03-01", 3_000_000_000)]
    plan = counted._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "rlike" not in plan and "round(" not in plan


def test_both_smoothing_models_are_fitted_by_one_python_worker(spark, monkeypatch):
    monkeypatch.setattr(forecasting, "reliable_checkpoint", lambda frame: frame)
    split = spark.range(3).selectExpr("id AS item_id", "int(6 + 2 * id) AS n_train", "transform(sequence(1, int(6 + 2 * id)), t -> double(t * t)) AS y_train")
    fitted = forecasting._fit_both(split)
    assert fitted._jdf.queryExecution().optimizedPlan().toString().lower().count("mapinarrow") == 1
    assert [(r.item_id, r.ses is None, r.holt is None) for r in fitted.orderBy("item_id").collect()] == [(1, False, True), (2, False, False)]
