"""Planning jobs against SQL, plain versions and the laws they must keep."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from conftest import assert_same_rows, duck_for
from pyspark.sql import functions as F

from salescast.operators import shifts, smoothing
from salescast.plans import forecasting, planning, preparation, reports
from salescast.sources import output_path, stored_table


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_price_response_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    result = planning.price_response(spark, folder)
    assert_same_rows(result, duck_for(folder).execute(planning.PRICE_RESPONSE_SQL).fetchall(), result.columns, rel=1e-5)


def test_price_response_of_a_known_elasticity(spark, tmp_path):
    """Made-up sales where 1% more price always goes with 2% fewer units; delivering each line twice changes nothing."""
    prices = [10.0, 8.0, 12.5, 10.0, 5.0]
    sales = [(f"2020-{m:02}-03", 1, p, round(1e6 / p**2), dt.datetime(2021, 1, 1)) for m, p in enumerate(prices, 1)]
    sales += [("2020-08-01", 1, None, 3.0, dt.datetime(2021, 1, 1)), ("2020-09-01", 2, 1.0, 3.0, dt.datetime(2021, 1, 1))]
    spark.createDataFrame([(i, 1, "x", 1, 1.0) for i in (1, 2)], "id long, store_id long, name string, kcal int, cost double").write.parquet(f"{tmp_path}/menu_items.parquet")
    for times in (1, 2):
        rows = [(d, i, p, float(n), t) for d, i, p, n, t in sales * times]
        spark.createDataFrame(rows, "date string, item_id long, price double, item_count double, loaded_at timestamp").write.mode("overwrite").parquet(f"{tmp_path}/sales_train.parquet")
        known, empty = planning.price_response(spark, str(tmp_path)).orderBy("item_id").collect()
        assert (known.pairs, known.elasticity, known.std_error) == (4, pytest.approx(-2), pytest.approx(0, abs=1e-4))
        assert tuple(empty) == (2, 0, None, None)


def plain_intermittent(y, alpha=0.1, beta=0.2):
    active = [v for v in y if v > 0]
    if not active:
        return 0.0
    z, p = sum(active) / len(active), len(active) / len(y)
    for v in y:
        p += beta * ((v > 0) - p)
        z += alpha * (v - z) if v > 0 else 0
    return p * z


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_intermittent_forecasts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = {r.item_id: r for r in planning.intermittent_demand_forecast(spark, folder).collect()}
    patterns = {r.item_id: r.pattern for r in reports.demand_pattern(spark, folder).collect()}
    assert {i: r.pattern for i, r in got.items()} == {i: p for i, p in patterns.items() if p in ("intermittent", "lumpy")}
    for r in forecasting.split_items(spark, folder).collect():
        if r.item_id in got:
            row = got[r.item_id]
            assert row.yhat == pytest.approx(plain_intermittent(r.y))
            if r.n_train:
                want = plain_intermittent(r.y_train)
                assert row.test_yhat == pytest.approx(want)
                assert row.test_mae == pytest.approx(np.mean([abs(v - want) for v in r.y_test]))
            else:
                assert row.test_yhat is None and row.test_mae is None


def test_intermittent_forecasts_fade(spark):
    rows = spark.createDataFrame([([0.0, 6.0, 0.0, 4.0] + [0.0] * n,) for n in (0, 5, 20)] + [([0.0, 0.0],), ([],), (None,)], "y array<double>")
    first, later, last, never, empty, null = [r[0] for r in rows.select(planning.intermittent_forecast(F.col("y"))).collect()]
    assert first > later > last > 0 and never == 0 and empty is None and null is None


def plain_division(x, least=3, price=3.0):
    """Cost of the best division, by trying all."""
    n, v = len(x), np.mean(np.diff(x) ** 2) / 2
    costs = []
    for k in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), k):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= least:
                costs.append((sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + k * price * v * np.log(n), edges[:-1]))
    return min(costs, key=lambda c: (round(c[0], 6), len(c[1])))


def test_runs_are_the_cheapest_division():
    rng = np.random.default_rng(1)
    x = np.repeat(rng.normal(scale=6, size=(60, 4)), 4, axis=1)[:, :14] + rng.normal(size=(60, 14))
    x[0], x[1] = 5.0, [1.0] * 7 + [9.0] * 7
    found = shifts.best_runs(x)
    assert found == [plain_division(row)[1] for row in x]
    assert found[0] == [0] and found[1] == [0, 7] and max(map(len, found)) > 2
    assert shifts.best_runs(x + 1000) == found
    assert shifts.best_runs(np.array([[4.0, 9.0]])) == [[0]]


def test_level_shifts_cover_each_series_once(spark, sf_dir):
    rows = planning.demand_level_shifts(spark, sf_dir).orderBy("item_id", "run").collect()
    lengths = {r.item_id: r.n for r in forecasting.split_items(spark, sf_dir).collect()}
    assert {r.item_id for r in rows} == {i for i, n in lengths.items() if n >= 25}
    for item, runs in itertools.groupby(rows, key=lambda r: r.item_id):
        runs = list(runs)
        months = [(r.last_month.year - r.first_month.year) * 12 + r.last_month.month - r.first_month.month + 1 for r in runs]
        assert sum(months) == lengths[item] and min(months) >= 3 and str(runs[-1].last_month) == "2021-12-01"
        assert [r.run for r in runs] == list(range(1, len(runs) + 1)) and runs[0].change is None
        for a, b in zip(runs, runs[1:]):
            assert b.change == pytest.approx(b.level - a.level) and (b.first_month - a.last_month).days < 32


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_quarterly_plans_use_what_was_known(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = {(r.quarter, r.store_id): r for r in planning.quarterly_plan_review(spark, folder).collect()}
    stores = preparation.store_monthly_demand(spark, folder).where("year(ds) = 2021").groupBy(F.trunc("ds", "quarter").alias("q"), "store_id").agg(F.sum("units").alias("u"))
    final = {(r.q, r.store_id): r.u for r in stores.collect()}
    assert {k: r.actual_units + r.unplanned_units for k, r in got.items() if k in final or r.actual_units} == final
    quarter = dt.date(2021, 7, 1)
    known = preparation.monthly_demand_as_of(spark, folder, dt.datetime(2021, 7, 2, tzinfo=dt.timezone.utc)).where("year < 2021 or month < 7").collect()
    series, store = {}, {}
    for r in known:
        series.setdefault(r.item_id, {})[r.year * 12 + r.month] = r.monthly_units_sold
        store[r.item_id] = r.store_id
    plans = {}
    for item, units in series.items():
        y = [units.get(m, 0) for m in range(min(units), 2021 * 12 + 7)]
        if len(y) >= 7:
            plans[store[item]] = plans.get(store[item], 0) + 3 * smoothing.ses_search(np.array([y], float))["level"][0]
    assert {s: r.planned_units for (q, s), r in got.items() if q == quarter and r.planned_units} == pytest.approx({s: p for s, p in plans.items() if p})


def test_reconciled_plans_are_least_squares(spark):
    items = [(1, "d", 7, 10.0, 4.0), (2, "d", 7, 20.0, 1.0), (3, "d", 7, 5.0, 0.0), (4, "d", 8, 3.0, 0.0), (5, "d", 9, 6.0, 2.0)]
    stores = [(7, "d", 50.0, 5.0), (8, "d", 9.0, 0.0), (9, "d", 4.0, 0.0)]
    table = planning.reconcile(
        spark.createDataFrame(items, "item_id long, ds string, store_id long, base_units double, variance double"),
        spark.createDataFrame(stores, "store_id long, ds string, store_base_units double, store_variance double"),
    )
    got = {r.item_id: (r.planned_units, r.store_planned_units) for r in table.collect()}
    # Restaurant 7: free items a, b with 5 fixed; weighted least squares for a - 10, b - 20 and a + b + 5 - 50.
    design, goal, weight = np.array([[1, 0], [0, 1], [1, 1]]), np.array([10, 20, 45]), np.sqrt(1 / np.array([4, 1, 5]))
    a, b = np.linalg.lstsq(design * weight[:, None], goal * weight, rcond=None)[0]
    assert got == {1: pytest.approx((a, a + b + 5)), 2: pytest.approx((b, a + b + 5)), 3: pytest.approx((5, a + b + 5)), 4: (3, 3), 5: pytest.approx((4, 4))}


def test_coherent_plan_agrees_at_both_levels(spark, sf_dir):
    plan = planning.coherent_demand_plan(spark, sf_dir).collect()
    assert len(plan) == 3 * forecasting.split_items(spark, sf_dir).count()
    sums = {}
    for r in plan:
        sums[r.store_id, r.ds] = sums.get((r.store_id, r.ds), 0) + r.planned_units
    assert {(r.store_id, r.ds): r.store_planned_units for r in plan} == pytest.approx(sums)
    stores = stored_table(spark, output_path(spark, "coherent_store_plan")).collect()
    assert {(r.store_id, r.ds): r.store_planned_units for r in stores} == pytest.approx(sums) and len(stores) == len(sums)
    forecasting.demand_plan_build(spark, sf_dir)
    chosen = {(r.item_id, r.ds): r.units for r in stored_table(spark, output_path(spark, "demand_plan")).collect()}
    assert {k: v for k, v in ((((r.item_id, r.ds), r.base_units)) for r in plan) if k in chosen} == pytest.approx(chosen)
