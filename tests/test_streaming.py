"""Streaming jobs: equal to the batch jobs, and restartable without loss or repeats."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from conftest import assert_same_rows
from salescast.plans import preparation as P
from salescast.sources import read_menu, read_sales
from salescast.streaming import incremental as inc


@pytest.fixture()
def landing(spark, sf_dir):
    """Sales lines of the test tables split into four files by load time."""
    root = tempfile.mkdtemp(prefix="salescast-landing-")
    sales = read_sales(spark, sf_dir)
    ordered = sales.withColumn("_q", F.ntile(4).over(Window.orderBy("loaded_at")))
    files = []
    for q in range(1, 5):
        part = os.path.join(root, f"part{q}")
        ordered.where(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(part)
        files.append(part)
    return root, files


def _move_in(files, folder, which):
    os.makedirs(folder, exist_ok=True)
    for i in which:
        src = files[i]
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(folder, f"batch{i}-{name}"))


def test_monthly_demand_resumes_after_stop(spark, sf_dir, landing):
    _root, files = landing
    work = tempfile.mkdtemp(prefix="salescast-stream-")
    source = os.path.join(work, "in")
    menu = read_menu(spark, sf_dir)
    _move_in(files, source, [0, 1])
    inc.run_monthly_demand(spark, source, menu, f"{work}/sink", f"{work}/ck", max_files_per_trigger=1)
    _move_in(files, source, [2, 3])
    inc.run_monthly_demand(spark, source, menu, f"{work}/sink", f"{work}/ck", max_files_per_trigger=1)
    got = inc.current_monthly_demand(spark, f"{work}/sink")
    want = P.monthly_demand(spark, sf_dir)
    cols = ["year", "month", "item_id", "store_id", "monthly_units_sold"]
    assert_same_rows(got, [tuple(r) for r in want.select(*cols).collect()], cols)


def test_clean_sales_resumes_after_stop(spark, sf_dir, landing):
    _root, files = landing
    work = tempfile.mkdtemp(prefix="salescast-stream-")
    source = os.path.join(work, "in")
    _move_in(files, source, [0])
    inc.run_clean_sales(spark, source, f"{work}/clean", f"{work}/q", f"{work}/ck", max_files_per_trigger=1)
    _move_in(files, source, [1, 2, 3])
    inc.run_clean_sales(spark, source, f"{work}/clean", f"{work}/q", f"{work}/ck", max_files_per_trigger=1)
    clean = inc.read_partitioned(spark, f"{work}/clean", inc.CLEAN_SCHEMA)
    rejected = inc.read_partitioned(spark, f"{work}/q", inc.QUARANTINE_SCHEMA)
    total = read_sales(spark, sf_dir).count()
    assert clean.count() + rejected.count() == total
    want = P.clean_sales_table(spark, sf_dir)
    assert_same_rows(clean, [tuple(r) for r in want.collect()], want.columns)


def test_audit_resumes_after_stop(spark, sf_dir, landing):
    _root, files = landing
    work = tempfile.mkdtemp(prefix="salescast-stream-")
    source = os.path.join(work, "in")
    _move_in(files, source, [0, 1, 2])
    inc.run_sales_audit(spark, source, f"{work}/sink", f"{work}/ck", max_files_per_trigger=2)
    _move_in(files, source, [3])
    inc.run_sales_audit(spark, source, f"{work}/sink", f"{work}/ck", max_files_per_trigger=2)
    got = inc.current_sales_audit(spark, f"{work}/sink", read_menu(spark, sf_dir))
    want = P.sales_audit(spark, sf_dir).drop("total_items", "total_restaurants")
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.select(*got.columns).collect()]


def test_replayed_batch_replaces_its_output(spark):
    out = tempfile.mkdtemp(prefix="salescast-replay-") + "/t"
    write = inc._write_batch(out)
    df = spark.range(5).withColumnRenamed("id", "x")
    write(df, 7)
    write(df, 7)
    write(df, 8)
    assert spark.read.parquet(out).count() == 10


def test_running_totals_stay_compact(spark, monkeypatch):
    monkeypatch.setattr(inc, "COMPACT_EVERY", 2)
    path = tempfile.mkdtemp(prefix="salescast-totals-") + "/t"
    write = inc._write_versions(path, ["k"])
    want = {}
    for batch_id in range(11):
        changed = {batch_id % 3: batch_id, 100 + batch_id: batch_id}
        want |= changed
        batch = spark.createDataFrame(list(changed.items()), "k long, v long")
        write(batch, batch_id)
        if batch_id in (5, 8):  # a batch that is run again
            write(batch, batch_id)
        current = inc.current_table(spark, path, ["k"], "k long, v long")
        assert sorted(map(tuple, current.collect())) == sorted(want.items())
    assert len([name for name in os.listdir(path) if name.startswith("part=")]) == 6


def test_a_lost_copy_costs_no_keys(spark, monkeypatch):
    monkeypatch.setattr(inc, "COMPACT_EVERY", 2)
    path = tempfile.mkdtemp(prefix="salescast-totals-") + "/t"
    write = inc._write_versions(path, ["k"])
    for batch_id in range(8):
        write(spark.createDataFrame([(batch_id, 1)], "k long, v long"), batch_id)
    newest = spark.read.parquet(path).where("part like 'all-%'").groupBy("part").agg(F.max("batch_id").alias("b")).orderBy(F.desc("b")).first().part
    rest = spark.read.schema("k long, v long, batch_id long, part string").parquet(path).where(F.col("part") != newest)
    assert inc._latest(rest, ["k"]).count() == 8
