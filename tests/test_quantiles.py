"""Exact quantiles of a column whose values are all distinct."""

from __future__ import annotations

import numpy as np

from salescast.operators.approx import exact_quantiles


def test_quantiles_of_distinct_values(spark):
    df = spark.range(300_000).selectExpr("(id * 7919) % 300007 + 0.5D as x", "if(id % 3 = 0, null, id % 5) as y")
    got = exact_quantiles(df, ["x", "y"], [0.0, 0.25, 0.5, 0.9, 1.0])
    rows = df.toPandas()
    for c in ("x", "y"):
        assert np.allclose(got[c], np.quantile(rows[c].dropna(), [0.0, 0.25, 0.5, 0.9, 1.0]))
