"""Additive STL decomposition with a periodic season (Cleveland et al., 1990).

Settings for monthly data (period 12): the seasonal smoother has span
10n + 1 and degree 0 (a "periodic" season), the trend smoother span 19 and
the low-pass smoother span 13, both of degree 1; each smoother is
evaluated every ceil(span / 10) points and linearly interpolated between
them; two inner passes and no robustness passes. The seasonal part is
finally averaged per position in the cycle, and remainder = y - trend -
seasonal.

Without robustness weights every step is linear in y, so for a series
length n the whole decomposition is a pair of n x n matrices. Each Python
worker builds them once per length it meets (by decomposing the unit
vectors) and then decomposes a whole Arrow batch with two matrix products.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _next_odd(x: int) -> int:
    return x if x % 2 == 1 else x + 1


def stl_settings(n: int, period: int) -> dict[str, int]:
    seasonal_span = 10 * n + 1
    trend_span = _next_odd(math.ceil(1.5 * period / (1 - 1.5 / seasonal_span)))
    lowpass_span = _next_odd(period)
    return {
        "ns": seasonal_span,
        "nt": trend_span,
        "nl": lowpass_span,
        "sdeg": 0,
        "tdeg": 1,
        "ldeg": 1,
        "sjump": math.ceil(seasonal_span / 10),
        "tjump": math.ceil(trend_span / 10),
        "ljump": math.ceil(lowpass_span / 10),
    }


def _estimate(y: np.ndarray, span: int, degree: int, xs: float, left: int, right: int) -> float | None:
    """Local fit at position xs (1-based) from points left..right (1-based)."""
    n = len(y)
    h = max(xs - left, right - xs)
    if span > n:
        h += (span - n) // 2
    j = np.arange(left, right + 1, dtype=float)
    r = np.abs(j - xs)
    w = np.zeros_like(r)
    inside = r <= 0.999 * h
    near = r <= 0.001 * h
    w[inside] = (1 - (r[inside] / h) ** 3) ** 3 if h > 0 else 1.0
    w[near] = 1.0
    total = w.sum()
    if total <= 0:
        return None
    w = w / total
    if h > 0 and degree > 0:
        centre = (w * j).sum()
        spread = (w * (j - centre) ** 2).sum()
        if math.sqrt(spread) > 0.001 * (n - 1):
            slope = (xs - centre) / spread
            w = w * (slope * (j - centre) + 1)
    return float((w * y[left - 1 : right]).sum())


def _smooth(y: np.ndarray, span: int, degree: int, jump: int) -> np.ndarray:
    """Loess smooth of y evaluated every ``jump`` points, interpolated between."""
    n = len(y)
    out = np.zeros(n)
    if n < 2:
        out[:] = y
        return out
    step = min(jump, n - 1)
    half = (span + 1) // 2

    def window(i: int) -> tuple[int, int]:
        if span >= n:
            return 1, n
        if i < half:
            return 1, span
        if i >= n - half + 1:
            return n - span + 1, n
        return i - half + 1, span + i - half

    points = list(range(1, n + 1, step))
    for i in points:
        left, right = window(i)
        v = _estimate(y, span, degree, i, left, right)
        out[i - 1] = y[i - 1] if v is None else v
    if step > 1:
        for a, b in zip(points[:-1], points[1:]):
            out[a : b - 1] = out[a - 1] + (out[b - 1] - out[a - 1]) * (np.arange(a + 1, b) - a) / (b - a)
        last = points[-1]
        if last != n:
            left, right = window(n)
            v = _estimate(y, span, degree, n, left, right)
            out[n - 1] = y[n - 1] if v is None else v
            if last != n - 1:
                out[last : n - 1] = out[last - 1] + (out[n - 1] - out[last - 1]) * (np.arange(last + 1, n) - last) / (n - last)
    return out


def _cycle_smooth(y: np.ndarray, period: int, cfg: dict[str, int]) -> np.ndarray:
    """Smooth each cycle-subseries and extend it one cycle at both ends."""
    n = len(y)
    out = np.zeros(n + 2 * period)
    for j in range(period):
        sub = y[j::period]
        k = len(sub)
        inner = _smooth(sub, cfg["ns"], cfg["sdeg"], cfg["sjump"])
        first = _estimate(sub, cfg["ns"], cfg["sdeg"], 0, 1, min(cfg["ns"], k))
        last = _estimate(sub, cfg["ns"], cfg["sdeg"], k + 1, max(1, k - cfg["ns"] + 1), k)
        ext = np.concatenate([[inner[0] if first is None else first], inner, [inner[-1] if last is None else last]])
        out[j :: period][: k + 2] = ext
    return out


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([[0.0], x]))
    return (c[length:] - c[:-length]) / length


def stl_one(y: np.ndarray, period: int = 12, inner: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Seasonal and trend parts of one series (periodic STL)."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    cfg = stl_settings(n, period)
    trend = np.zeros(n)
    season = np.zeros(n)
    for _ in range(inner):
        cycle = _cycle_smooth(y - trend, period, cfg)
        low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
        low = _smooth(low, cfg["nl"], cfg["ldeg"], cfg["ljump"])
        season = cycle[period : period + n] - low
        trend = _smooth(y - season, cfg["nt"], cfg["tdeg"], cfg["tjump"])
    # Periodic season: average each position of the cycle.
    pos = np.arange(n) % period
    means = np.array([season[pos == k].mean() for k in range(period)])
    return means[pos], trend


@lru_cache(maxsize=64)
def stl_matrices(n: int, period: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Matrices Ms, Mt with seasonal = y @ Ms and trend = y @ Mt for length n."""
    ms = np.zeros((n, n))
    mt = np.zeros((n, n))
    for i in range(n):
        unit = np.zeros(n)
        unit[i] = 1.0
        s, t = stl_one(unit, period)
        ms[i] = s
        mt[i] = t
    return ms, mt


STL_MIN_LENGTH = 25

STL_PARTS_TYPE = T.StructType(
    [
        T.StructField("seasonal", T.ArrayType(T.DoubleType())),
        T.StructField("trend", T.ArrayType(T.DoubleType())),
    ]
)


def stl_decompose(packed: DataFrame, keys: list[str], y: str = "y", period: int = 12, carry: list[str] | None = None) -> DataFrame:
    """Add struct ``stl`` (seasonal and trend arrays) to series of 25+ months.

    ``carry`` columns pass through unchanged. Shorter series are dropped.
    """
    from salescast.plans.runtime import ensure_package_on_workers

    ensure_package_on_workers(packed.sparkSession)
    carry = carry or []
    passed = keys + carry + [y]
    fields = [packed.schema[c] for c in passed]
    schema = T.StructType(fields + [T.StructField("stl", STL_PARTS_TYPE)])
    source = packed.select(*passed).where(f"size({y}) >= {max(STL_MIN_LENGTH, 2 * period + 1)}")

    def run(batches):
        for pdf in batches:
            yield _decompose_frame(pdf, y, period)

    return source.mapInPandas(run, schema)


def _decompose_frame(pdf: pd.DataFrame, y: str, period: int) -> pd.DataFrame:
    parts: list[dict | None] = [None] * len(pdf)
    if len(pdf):
        lengths = pdf[y].map(len).to_numpy()
        for n in np.unique(lengths):
            where = np.flatnonzero(lengths == n)
            Y = np.stack([np.asarray(pdf[y].iat[i], dtype=float) for i in where])
            ms, mt = stl_matrices(int(n), period)
            S = Y @ ms
            Tr = Y @ mt
            for j, i in enumerate(where):
                parts[i] = {"seasonal": S[j].tolist(), "trend": Tr[j].tolist()}
    out = pdf.copy()
    out["stl"] = parts
    return out
