"""Decomposition jobs: STL parts per item month and the strength of the season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.decompose import stl_decompose
from salescast.operators.series import spread, unpack_series
from salescast.plans.study import END_MONTH, ITEM_KEYS, SEASON, packed_item_series
from salescast.sources.sinks import reliable_checkpoint


def decomposed_items(spark: SparkSession, data_dir: str, end: str) -> DataFrame:
    """Whole item series (first sale to the last month), STL parts, stored."""
    packed = reliable_checkpoint(spread(packed_item_series(spark, data_dir, end=end), ITEM_KEYS))
    parts = stl_decompose(packed, ITEM_KEYS, "y", SEASON, carry=["start", "n"])
    return reliable_checkpoint(
        parts.select(
            *ITEM_KEYS,
            "start",
            "n",
            "y",
            F.col("stl")["seasonal"].alias("seasonal"),
            F.col("stl")["trend"].alias("trend"),
        )
    )


def stl_decomposition(spark: SparkSession, data_dir: str, end: str = END_MONTH) -> DataFrame:
    """Trend, seasonal and remainder of every item series with 25+ months."""
    parts = decomposed_items(spark, data_dir, end)
    long = unpack_series(parts, ITEM_KEYS, {"y": "y", "seasonal": "seasonal", "trend": "trend"})
    return long.select(
        "item_id", "ds", "y", "seasonal", "trend", (F.col("y") - F.col("trend") - F.col("seasonal")).alias("remainder")
    )


def _variance(x: Column) -> Column:
    n = F.size(x).cast("double")
    total = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v)
    squares = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v)
    return F.greatest((squares - total * total / n) / (n - 1), F.lit(0.0))


def seasonal_strength(spark: SparkSession, data_dir: str, threshold: float = 0.64, end: str = END_MONTH) -> DataFrame:
    """Strength of the yearly season, 1 - var(remainder) / var(remainder + season).

    A strength above 0.64 calls for seasonal differencing.
    """
    parts = decomposed_items(spark, data_dir, end)
    remainder = F.zip_with(
        F.zip_with(F.col("y"), F.col("trend"), lambda a, b: a - b), F.col("seasonal"), lambda a, b: a - b
    )
    detrended = F.zip_with(F.col("y"), F.col("trend"), lambda a, b: a - b)
    var_r = _variance(remainder)
    var_rs = _variance(detrended)
    scale = F.aggregate(F.col("y"), F.lit(0.0), lambda acc, v: acc + v * v)
    strength = F.when(
        var_rs > F.lit(1e-12) * F.greatest(F.lit(1.0), scale), F.greatest(F.lit(0.0), F.lit(1.0) - var_r / var_rs)
    )
    return parts.select(
        "item_id",
        F.col("n").alias("n"),
        strength.alias("strength"),
        (strength > F.lit(threshold)).alias("seasonal_diff"),
    )
