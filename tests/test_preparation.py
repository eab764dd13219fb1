"""Preparation and audit jobs against their SQL statements, run in DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_for
from pyspark.sql import functions as F

from salescast.plans import forecasting, reports, streaming_jobs
from salescast.plans import preparation as P
from salescast.sources import output_path, replace_table, stored_table

CASES = [
    (P.typed_sales_load, P.TYPED_SALES_LOAD_SQL),
    (P.menu_load, P.MENU_LOAD_SQL),
    (P.restaurants_load, P.RESTAURANTS_LOAD_SQL),
    (P.clean_sales_table, P.CLEAN_SALES_SQL),
    (P.sales_quarantine_table, P.SALES_QUARANTINE_SQL),
    (P.orphan_sales_count, P.ORPHAN_SALES_COUNT_SQL),
    (P.orphan_item_ids, P.ORPHAN_ITEM_IDS_SQL),
    (P.table_row_counts, P.TABLE_ROW_COUNTS_SQL),
    (P.date_format_sample, P.DATE_FORMAT_SAMPLE_SQL),
    (P.clean_reconciliation, P.CLEAN_RECONCILIATION_SQL),
    (P.sales_audit, P.SALES_AUDIT_SQL),
    (P.late_arrival_report, P.LATE_ARRIVAL_REPORT_SQL),
    (P.monthly_demand, P.MONTHLY_DEMAND_SQL),
    (P.monthly_demand_as_of, P.MONTHLY_DEMAND_AS_OF_SQL),
    (P.monthly_demand_build, P.MONTHLY_DEMAND_SQL),
    (P.months_observed, P.MONTHS_OBSERVED_SQL),
    (P.series_gap_report, P.SERIES_GAP_REPORT_SQL),
    (P.monthly_demand_summary, P.MONTHLY_DEMAND_SUMMARY_SQL),
    (P.store_monthly_demand, P.STORE_MONTHLY_DEMAND_SQL),
    (P.select_item_series, P.SELECT_ITEM_SERIES_SQL),
    (P.series_positions, P.SERIES_POSITIONS_SQL),
    (P.series_head, P.SERIES_HEAD_SQL),
    (P.regular_item_series, P.REGULAR_ITEM_SERIES_SQL),
    (P.train_test_split, P.TRAIN_TEST_SPLIT_SQL),
    (P.split_lengths, P.SPLIT_LENGTHS_SQL),
    (P.centred_moving_average, P.CENTRED_MOVING_AVERAGE_SQL),
    (P.store_regular_series, P.STORE_REGULAR_SERIES_SQL),
    (P.monthly_demand_revisions, P.MONTHLY_DEMAND_REVISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    result = job(spark, data_dir)
    con = duck_for(data_dir)
    rel = con.sql(sql)
    assert_same_rows(result, rel.fetchall(), rel.columns)
    assert result.columns == rel.columns


def test_monthly_demand_law_total_units(spark, odd_dir):
    """Units summed over item-months equal the rounded counts of joined lines."""
    monthly = P.monthly_demand(spark, odd_dir)
    total = monthly.agg(F.sum("monthly_units_sold")).first()[0]
    con = duck_for(odd_dir)
    want = con.sql(f"SELECT sum(item_count) FROM ({P.CLEAN_SALES_SQL}) s JOIN menu_items i ON s.item_id = i.id").fetchall()[0][0]
    assert total == want


def test_quarantine_and_clean_partition_all_lines(spark, odd_dir):
    clean = P.clean_sales_table(spark, odd_dir).count()
    rejected = P.sales_quarantine_table(spark, odd_dir).count()
    total = P.typed_sales_load(spark, odd_dir).count()
    assert clean + rejected == total


def test_store_series_has_every_month(spark, sf_dir):
    per_store = P.store_regular_series(spark, sf_dir).groupBy("store_id").agg(F.count("*").alias("n"))
    assert {r["n"] for r in per_store.collect()} == {48}


def test_monthly_demand_rerun_is_idempotent(spark, sf_dir):
    first = sorted(P.monthly_demand_build(spark, sf_dir).collect())
    second = sorted(P.monthly_demand_build(spark, sf_dir).collect())
    assert first == second


@pytest.fixture
def large_and_late(spark, tmp_path):
    """Made-up sales: a line of 3,000,000,000 units and one in 2022."""
    tables = {
        "sales_train": "values ('2021-01-05', 1L, 2.0D, 3000000000D, timestamp'2021-01-06 00:00:00'), ('2021-01-07', 1L, 2.0D, 4D, timestamp'2021-01-08 00:00:00'),"
        " ('2022-02-01', 1L, 2.0D, 5D, timestamp'2022-02-02 00:00:00') as t(date, item_id, price, item_count, loaded_at)",
        "menu_items": "values (1L, 7L, 'soup', 100, 1.0D) as t(id, store_id, name, kcal, cost)",
        "restaurants": "values (7L, 'corner') as t(id, name)",
    }
    for name, rows in tables.items():
        spark.sql(f"select * from {rows}").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_counts_above_the_int_range_reach_every_report(spark, large_and_late):
    built = P.monthly_demand_build(spark, large_and_late).orderBy("year").collect()
    assert [tuple(r) for r in built] == [(2021, 1, 1, 7, 3_000_000_004), (2022, 2, 1, 7, 5)]
    assert built == P.monthly_demand(spark, large_and_late).orderBy("year").collect()
    for audit in (P.sales_audit(spark, large_and_late), stored_table(spark, output_path(spark, "sales_audit")), streaming_jobs.streaming_sales_audit(spark, large_and_late)):
        row = audit.first()
        assert (row.invalid_item_count, row.clean_rows) == (0, 3)
    for lines in (P.clean_reconciliation(spark, large_and_late), stored_table(spark, output_path(spark, "clean_reconciliation"))):
        assert lines.first().dropped_invalid == 0
    assert P.monthly_demand_revisions(spark, large_and_late).orderBy("ds").first().units_final == 3_000_000_004


def test_series_jobs_reach_the_chosen_month(spark, large_and_late):
    for job in (P.regular_item_series, P.store_regular_series, P.train_test_split, P.centred_moving_average):
        rows = job(spark, large_and_late, end="2022-02").orderBy(F.desc("ds")).limit(1).collect()
        assert (str(rows[0].ds), rows[0].y) == ("2022-02-01", 5.0), job.__name__
    assert P.split_lengths(spark, large_and_late, end="2022-02").first().n_test == 5
    assert reports.demand_pattern(spark, large_and_late, end="2022-02").first().active_months == 2
    forecast = forecasting.ses_forecast(spark, large_and_late, cutoff="2022-02", end="2022-02")
    assert str(forecast.agg(F.min("ds")).first()[0]) == "2022-03-01"
    table = forecasting.forecast_comparison_table(spark, large_and_late, end="2022-02").where("series = 'actual'")
    assert table.count() == 3
    plan = forecasting.demand_plan_build(spark, large_and_late, end="2022-02").agg(F.min("ds"), F.max("ds")).first()
    assert [str(d) for d in plan] == ["2022-03-01", "2022-05-01"]


def test_a_failed_write_keeps_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        stored_table(spark, path)
    for n in (3, 5, 4):
        assert replace_table(spark.range(n), path).count() == n == stored_table(spark, path).count()
    broken = spark.range(1000).repartition(8).select(F.when(F.col("id") == 777, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        replace_table(broken, path)
    assert stored_table(spark, path).count() == 4
    assert replace_table(stored_table(spark, path).where("id > 0"), path).count() == 3
