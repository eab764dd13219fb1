"""Column profiles, exact quantiles and sketch-based monthly summaries.

``exact_quantiles`` never gathers a column into one task. It brackets each
target order statistic with Spark's mergeable quantile sketch
(``percentile_approx``, whose rank error is bounded by n / accuracy), then
counts exactly how many values fall below the bracket and tallies the few
distinct values inside it. The running sum of those tallies gives the exact
value; only one value per order statistic reaches the driver.
If a bracket ever misses (the sketch bound is approximate after merges),
it is widened and recounted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescast.sources.sinks import reliable_checkpoint

QUANTILE_SKETCH_ACCURACY = 100_000


def _positions(n: int, probs: list[float]) -> list[tuple[int, int, float]]:
    """Lower rank, upper rank and weight of each interpolated quantile."""
    out = []
    for p in probs:
        pos = 1 + p * (n - 1)
        lo = int(math.floor(pos))
        hi = int(math.ceil(pos))
        out.append((lo, hi, pos - lo))
    return out


def exact_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], counts: dict[str, int] | None = None
) -> dict[str, list[float | None]]:
    """Exact linearly interpolated quantiles (position 1 + p(n-1)) per column.

    Returns ``{column: [q for p in probs]}``; None for a column without
    non-null values. ``counts`` (non-null values per column) saves a pass
    when the caller already has them.
    """
    if counts is None:
        counts = df.agg(*[F.count(F.col(c)).alias(c) for c in columns]).first().asDict()
    ranks: dict[str, list[int]] = {}
    for c in columns:
        n = counts[c]
        ranks[c] = sorted({r for lo, hi, _ in _positions(n, probs) for r in (lo, hi)}) if n else []
    found: dict[tuple[str, int], float] = {}
    margin_factor = 4.0
    pending = {(c, r) for c in columns for r in ranks[c]}
    while pending:
        brackets = _brackets(df, counts, pending, margin_factor)
        found.update(_resolve(df, brackets))
        pending = {key for key in pending if key not in found}
        margin_factor *= 8.0
    result: dict[str, list[float | None]] = {}
    for c in columns:
        n = counts[c]
        if not n:
            result[c] = [None for _ in probs]
            continue
        vals = []
        for lo, hi, w in _positions(n, probs):
            a, b = found[(c, lo)], found[(c, hi)]
            vals.append(a + w * (b - a))
        result[c] = vals
    return result


def _brackets(
    df: DataFrame, counts: dict[str, int], pending: set[tuple[str, int]], margin_factor: float
) -> dict[tuple[str, int], tuple[float | None, float | None]]:
    """Sketch-based value bounds [a, b] expected to hold each target rank."""
    exprs = []
    plan: list[tuple[str, int, float, float]] = []
    for c, r in sorted(pending):
        n = counts[c]
        margin = margin_factor * n / QUANTILE_SKETCH_ACCURACY + 1
        p_lo = max(0.0, (r - 1 - margin) / n)
        p_hi = min(1.0, (r + margin) / n)
        plan.append((c, r, p_lo, p_hi))
    for i, (c, _r, p_lo, p_hi) in enumerate(plan):
        exprs.append(
            F.percentile_approx(F.col(c).cast("double"), [p_lo, p_hi], QUANTILE_SKETCH_ACCURACY).alias(f"b{i}")
        )
    row = df.agg(*exprs).first()
    out = {}
    for i, (c, r, p_lo, p_hi) in enumerate(plan):
        a, b = row[f"b{i}"]
        # The outermost brackets open up to the column's ends.
        out[(c, r)] = (None if p_lo <= 0.0 else a, None if p_hi >= 1.0 else b)
    return out


def _resolve(
    df: DataFrame, brackets: dict[tuple[str, int], tuple[float | None, float | None]]
) -> dict[tuple[str, int], float]:
    """Exact values for the ranks whose bracket holds them."""
    keys = sorted(brackets)
    below = []
    for i, (c, _r) in enumerate(keys):
        a, _b = brackets[(c, _r)]
        x = F.col(c).cast("double")
        below.append((F.count_if(x < F.lit(a)) if a is not None else F.lit(0)).alias(f"below{i}"))
    below_row = df.agg(*below).first()

    # Distinct values inside each bracket, with their multiplicities.
    entries = []
    for i, (c, r) in enumerate(keys):
        a, b = brackets[(c, r)]
        x = F.col(c).cast("double")
        cond = x.isNotNull()
        if a is not None:
            cond = cond & (x >= F.lit(a))
        if b is not None:
            cond = cond & (x <= F.lit(b))
        entries.append(F.when(cond, F.struct(F.lit(i).alias("k"), x.alias("x"))))
    tagged = df.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).select("e.k", "e.x")
    needed = {i: key[1] - below_row[f"below{i}"] for i, key in enumerate(keys)}
    need = F.array(*[F.lit(needed[i]) for i in range(len(keys))])
    running = F.sum("count").over(Window.partitionBy("k").orderBy("x"))
    tallies = tagged.groupBy("k", "x").count().withColumn("running", running)
    reached = tallies.where(F.col("running") >= F.get(need, F.col("k"))).groupBy("k").agg(F.min("x").alias("x"))
    return {keys[row["k"]]: row["x"] for row in reached.collect() if needed[row["k"]] >= 1}


def column_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Profile per column: min, q1, median, q3, mean, max, nulls.

    Quartiles are exact and interpolate linearly between order statistics.
    The input is checkpointed once, since the quartiles take a few passes.
    """
    df = reliable_checkpoint(df.select(*columns))
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.min(x).alias(f"{c}__min"),
            F.avg(x).alias(f"{c}__mean"),
            F.max(x).alias(f"{c}__max"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
        ]
    basic = df.agg(*aggs).first().asDict()
    counts = {c: basic[f"{c}__count"] for c in columns}
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75], counts)
    rows = [
        (
            c,
            basic[f"{c}__min"],
            quartiles[c][0],
            quartiles[c][1],
            quartiles[c][2],
            basic[f"{c}__mean"],
            basic[f"{c}__max"],
            int(basic[f"{c}__nulls"]),
        )
        for c in columns
    ]
    schema = (
        "column_name string, min double, q1 double, median double, q3 double, "
        "mean double, max double, nulls bigint"
    )
    return df.sparkSession.createDataFrame(rows, schema)


def monthly_unit_quantiles(item_months: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of item units per month.

    ``percentile_approx`` keeps a mergeable sketch per month (rank error at
    most 1/accuracy of the month's items), combined map-side before the
    shuffle. ``items`` is the exact number of item-months.
    """
    q = F.percentile_approx(F.col("units"), [0.5, 0.9, 0.99], accuracy)
    g = item_months.groupBy("ds").agg(F.count(F.lit(1)).alias("items"), q.alias("q"))
    return g.select(
        "ds",
        "items",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def active_items_per_month(raw_sales: DataFrame, menu: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct menu items sold per month (HyperLogLog++).

    Lines are first reduced to one row per item and month, which partial
    aggregation does before the shuffle, so a hot item costs no more than others.
    """
    from salescast.operators.prepare import counted_units

    sold = counted_units(raw_sales).select("item_id", "ds").distinct()
    ids = menu.select(F.col("id").alias("item_id"))
    return sold.join(ids, "item_id", "left_semi").groupBy("ds").agg(F.approx_count_distinct("item_id", rsd).alias("active_items"))
