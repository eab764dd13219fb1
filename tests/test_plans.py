"""Physical plans: relational jobs stay in the JVM, windows are partitioned, scans are pruned."""

from __future__ import annotations

import re

import pytest

from salescast.plans import preparation as P

RELATIONAL = [
    P.monthly_demand,
    P.sales_audit,
    P.clean_reconciliation,
    P.orphan_item_ids,
    P.late_arrival_report,
    P.regular_item_series,
    P.series_positions,
    P.series_head,
    P.centred_moving_average,
    P.store_regular_series,
    P.approx_demand_quantiles,
    P.approx_active_items_per_month,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_python_stage_and_partitioned_windows(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "MapInPandas" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if "Window" in plan:
        # A window without partition keys would gather all rows in one task.
        assert "SinglePartition" not in plan


def test_flagship_scan_is_pruned_and_filtered(spark, sf_dir):
    plan = _plan(P.monthly_demand(spark, sf_dir))
    assert "ReadSchema: struct<date:string,item_id:bigint,item_count:double>" in plan
    assert "GreaterThan(item_count,-0.5)" in plan
    assert "IsNotNull(item_id)" in plan


def test_item_filter_reaches_the_sales_scan(spark, sf_dir):
    tree = P.select_item_series(spark, sf_dir, [25])._jdf.queryExecution().executedPlan().treeString()
    lines = tree.splitlines()
    scan = next(i for i, line in enumerate(lines) if "sales_train.parquet" in line)
    assert re.search(r"item_id#\d+L = 25", lines[scan - 1])
