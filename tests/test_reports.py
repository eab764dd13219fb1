"""Planning reports and studies against SQL, and fits against a finer search."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from conftest import assert_same_rows, duck_for
from pyspark.sql import functions as F

from salescast.operators import evaluate, prepare, seasonal, smoothing
from salescast.operators.approx import active_items_per_month
from salescast.plans import forecasting, preparation, reports
from salescast.sources import output_path, stored_table

JOBS = [
    (reports.demand_pattern, reports.DEMAND_PATTERN_SQL),
    (reports.restaurant_sales_value, reports.RESTAURANT_SALES_VALUE_SQL),
    (reports.repeated_sales_report, reports.REPEATED_SALES_REPORT_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_reports_match_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    result = job(spark, folder)
    assert_same_rows(result, duck_for(folder).execute(sql).fetchall(), result.columns)


def _sales(spark, rows):
    return spark.createDataFrame(rows, "date string, item_id long, price double, item_count double, loaded_at timestamp")


def test_large_counts_reach_monthly_demand(spark):
    menu = spark.createDataFrame([(1, 9, "a", 1, 1.0)], "id long, store_id long, name string, kcal int, cost double")
    sales = _sales(spark, [("2021-01-05", 1, 1.0, 3e9, None), ("2021-01-06", 1, 1.0, 2.0, None)])
    assert prepare.monthly_demand(sales, menu).first().monthly_units_sold == 3_000_000_002


def test_active_items_join_one_row_per_item_and_month(spark, sf_dir):
    got = {r.ds: r.active_items for r in preparation.approx_active_items_per_month(spark, sf_dir).collect()}
    exact = preparation.item_months(spark, sf_dir).groupBy("ds").agg(F.countDistinct("item_id").alias("n"))
    for r in exact.collect():
        assert abs(got.pop(r.ds) - r.n) <= 0.05 * r.n + 1
    assert not got
    menu = spark.createDataFrame([(1,)], "id long")
    sales = _sales(spark, [("2021-01-05", 1, 1.0, 1.0, None)] * 3)
    assert active_items_per_month(sales, menu).first().active_items == 1


def test_series_end_is_a_parameter(spark, sf_dir):
    last = preparation.regular_item_series(spark, sf_dir, end="2022-02").agg(F.max("ds")).first()[0]
    assert str(last) == "2022-02-01"


def plain_kpss(x):
    n, e = len(x), np.asarray(x) - np.mean(x)
    lags = int(3 * np.sqrt(n) / 13)
    s2 = (e @ e + 2 * sum((1 - k / (lags + 1)) * (e[k:] @ e[:-k]) for k in range(1, lags + 1))) / n
    return (np.cumsum(e) ** 2).sum() / (n * n * s2)


@pytest.mark.parametrize("n", [9, 45, 2000])
def test_kpss_uses_all_lags(spark, n):
    x = np.cumsum(np.random.default_rng(n).normal(size=n))
    rows = spark.createDataFrame([(x.tolist(),)], "x array<double>").select(evaluate.kpss_order(F.col("x")).alias("k")).first().k
    assert rows.kpss_stat == pytest.approx(plain_kpss(x))
    stats = [plain_kpss(x), plain_kpss(np.diff(x))]
    assert rows.d == next((d for d, s in enumerate(stats) if s <= 0.463), 2)


def _by_length(split, least):
    rows = [np.array(r.y_train) for r in split.where(f"n_train >= {least}").select("y_train").collect()]
    for n in {len(y) for y in rows}:
        yield np.stack([y for y in rows if len(y) == n])


def test_smoothing_fits_reach_the_minimum(spark, sf_dir):
    """Against a fine grid that follows the bounds, where many best fits lie."""
    split = forecasting.split_items(spark, sf_dir)
    shares = np.linspace(0, 1, 41)
    a, r = (x.ravel()[None] for x in np.meshgrid(np.clip(shares, 1e-4, 0.9999), shares))
    for y in _by_length(split, smoothing.HOLT_MIN_LENGTH):
        fine = smoothing.holt_least_squares(y, np.repeat(a, len(y), 0), np.repeat(np.clip(a * r, 1e-4, a), len(y), 0))["sse"].min(axis=1)
        assert (smoothing.holt_search(y)["sse"] <= 1.001 * fine + 1e-6).all()
    x = np.array(list(itertools.product([0.02, *np.linspace(0, 1, 13)], np.linspace(0, 1, 13), np.linspace(0, 1, 13))))
    for y in itertools.islice(_by_length(split, seasonal.HW_MIN_LENGTH), 4):
        fine = np.concatenate([seasonal.hw_least_squares(y[i : i + 1], *(p[None] for p in seasonal._parameters(x)), 12)["sse"].min(axis=1) for i in range(len(y))])
        assert (seasonal.hw_search(y, 12)["sse"] <= 1.001 * fine + 1e-6).all()


# Series whose best fit lies in a narrow valley beside a wide one.
NARROW_HOLT = [584, 678, 793, 866, 1275, 1957, 1999]
NARROW_ITEMS = [141, 866, 1191, 1205, 1217, 1272, 1347]
NARROW_STORES = [47, 193]


def test_fits_find_narrow_valleys(spark, larger_dir):
    def fits(rows, name):
        return {tuple(r.y_train): r.sse for r in rows.select("y_train", f"{name}.sse").collect()}

    items = forecasting.split_items(spark, larger_dir, item_filter=NARROW_HOLT + NARROW_ITEMS)
    stores = forecasting.split_stores(spark, larger_dir).where(F.col("store_id").isin(NARROW_STORES))
    shares = np.linspace(0, 1, 201)
    a, r = (x.ravel()[None] for x in np.meshgrid(np.clip(shares, 1e-4, 0.9999), [0, 0.25, 0.5, 0.75, 1]))
    for y, sse in fits(smoothing.fit_holt(items.where(F.col("item_id").isin(NARROW_HOLT))), "holt").items():
        assert sse <= 1.001 * smoothing.holt_least_squares(np.array([y]), a, np.clip(a * r, 1e-4, a))["sse"].min()
    x = np.array(list(itertools.product(np.linspace(0, 1, 101), [0, 0.5, 1], [0, 0.25, 0.5, 1])))
    seasonal_items = seasonal.fit_holt_winters(items.where(F.col("item_id").isin(NARROW_ITEMS)), ["item_id"], carry=["y_train"])
    for y, sse in {**fits(seasonal_items, "hw"), **fits(seasonal.fit_holt_winters(stores, ["store_id"], carry=["y_train"]), "hw")}.items():
        assert sse <= 1.001 * seasonal.hw_least_squares(np.array([y]), *(p[None] for p in seasonal._parameters(x)), 12)["sse"].min()


def test_fit_status_agrees_with_the_forecasts(spark, sf_dir):
    rows = forecasting.forecast_fit_status(spark, sf_dir).collect()
    assert len(rows) == 3 * preparation.menu_load(spark, sf_dir).count()
    for model, job in (("ses", forecasting.ses_forecast), ("holt", forecasting.holt_forecast), ("holt_winters", forecasting.holt_winters_forecast)):
        forecast = {r.item_id for r in job(spark, sf_dir).select("item_id").distinct().collect()}
        assert {r.item_id for r in rows if r.model == model and r.status == "fitted"} == forecast
    assert {r.status for r in rows} <= {"fitted", "too_short", "no_sales"}


def test_item_report_agrees_with_the_single_jobs(spark, sf_dir):
    item = forecasting.model_selection(spark, sf_dir).orderBy("item_id").first()
    report = forecasting.item_forecast_report(spark, sf_dir, item.item_id).collect()
    (choice,) = [r for r in report if r.section == "choice"]
    assert choice.name == item.model and choice.value == pytest.approx(item.rmse)
    ses = {r.ds: r.yhat for r in forecasting.ses_forecast(spark, sf_dir).where(F.col("item_id") == item.item_id).collect()}
    assert {r.ds: r.value for r in report if r.section == "forecast" and r.name == "ses"} == pytest.approx(ses)
    assert {r.name for r in report if r.section == "series"} == {"train", "test"}


def test_store_scores(spark, sf_dir):
    rows = forecasting.store_smoothing_evaluation(spark, sf_dir).collect()
    assert {r.model for r in rows} == {"ses", "holt", "holt_winters"}
    hw = {(r.store_id, r.ds): r.yhat for r in forecasting.store_holt_winters_forecast(spark, sf_dir).collect()}
    actual = {(r.store_id, r.ds): r.y for r in preparation.store_regular_series(spark, sf_dir).collect()}
    for r in rows:
        if r.model == "holt_winters":
            errors = [actual[k] - f for k, f in hw.items() if k[0] == r.store_id]
            assert r.rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))))


# Made up for the test: blanks, quotes, commas, line breaks and a cost without decimals.
CSV_NAMES = [" Jo's ", "a, b", 'the "best"', "two\nlines", "two\r\nlines", "", "cr\u00eape\\"]


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
@pytest.mark.parametrize("final", [True, False])
def test_menu_files_keep_their_text(spark, tmp_path, line_end, final):
    quoted = ['"' + n.replace('"', '""') + '"' if set(n) & set(',"\n') else n for n in CSV_NAMES]
    menu = ["id,store_id,name,kcal,cost", *[f"{i},7,{n},{i or ''},14" for i, n in enumerate(quoted)]]
    stores = ["id,name", *[f"{i},{n}" for i, n in enumerate(quoted)]]
    for name, lines in (("menu.csv", menu), ("stores.csv", stores)):
        (tmp_path / name).write_bytes((line_end.join(lines) + line_end * final).encode())
    got = preparation.import_menu_files(spark, str(tmp_path / "menu.csv"), str(tmp_path / "stores.csv")).orderBy("id").collect()
    assert [r.name for r in got] == CSV_NAMES
    assert [r.kcal for r in got] == [None, *range(1, len(CSV_NAMES))] and {str(r.cost) for r in got} == {"14.00"}
    stored = stored_table(spark, output_path(spark, "restaurants")).orderBy("id").collect()
    assert [r.name for r in stored] == CSV_NAMES


def test_store_plan_sums_items_beside_last_year(spark):
    series = spark.createDataFrame([(1, 13, [float(i) for i in range(13)]), (2, 2, [5.0, 6.0]), (3, 1, [1.0])], "item_id long, n int, y array<double>")
    months = ["2022-01-01", "2022-02-01", "2022-03-01"]
    forecasts = spark.createDataFrame([(i, m, 10.0 * i) for i in (1, 2) for m in months], "item_id long, ds string, units double").withColumn("ds", F.to_date("ds"))
    menu = spark.createDataFrame([(1, 8), (2, 8), (3, 8), (4, 9)], "id long, store_id long")
    got = forecasting.store_plan(series, forecasts, menu).orderBy("ds").collect()
    assert [(str(r.ds), r.store_id, r.planned_units, r.items_planned, r.items_unplanned, r.last_year_units) for r in got] == [
        (months[0], 8, 30.0, 2, 1, 1), (months[1], 8, 30.0, 2, 1, 2), (months[2], 8, 30.0, 2, 1, 3)
    ]


def test_demand_plan_uses_the_chosen_models(spark, sf_dir):
    plan = forecasting.demand_plan_build(spark, sf_dir)
    chosen = {r.item_id: r.model for r in forecasting.model_selection(spark, sf_dir).collect()}
    items = stored_table(spark, output_path(spark, "demand_plan"))
    assert {r.item_id: r.model for r in items.collect()} == chosen and items.count() == 3 * len(chosen)
    last_year = "SELECT store_id, year + 1, month, sum(monthly_units_sold) FROM ({}) WHERE year = 2021 AND month <= 3 GROUP BY ALL"
    want = {(s, y, m): u for s, y, m, u in duck_for(sf_dir).execute(last_year.format(preparation.MONTHLY_DEMAND_SQL)).fetchall()}
    rows = plan.collect()
    assert {(r.store_id, r.ds.year, r.ds.month): r.last_year_units for r in rows if r.last_year_units} == {k: v for k, v in want.items() if v}
    total = items.agg(F.sum("units")).first()[0]
    assert sum(r.planned_units or 0 for r in rows) == pytest.approx(total)
