"""Simple exponential smoothing and Holt's linear trend.

With given parameters a fit is an expression over the packed series row
(``aggregate``). Searches for the parameters run in NumPy over Arrow batches,
many series together. Neither shuffles, and the cost grows
linearly with the number of series.

Least-squares initial states. For fixed smoothing parameters the one-step
errors are affine in the initial states. One pass over the series runs the
recursion from a base start (level ``y[1]``, trend 0) together with the
responses to a unit change of each initial state, and accumulates the
normal equations; the best initial states and the minimum sum of squared
errors (SSE) then follow in closed form. Only the smoothing parameters need
a search: a coarse grid over the admissible region, then ever smaller steps
around its best points.

Model (additive errors, m-free):

* SES:  e_t = y_t - l_(t-1);  l_t = l_(t-1) + alpha e_t;  forecast l_n.
* Holt: e_t = y_t - l_(t-1) - b_(t-1);  l_t = l_(t-1) + b_(t-1) + alpha e_t;
  b_t = b_(t-1) + beta e_t;  forecast l_n + h b_n.

Bounds: 0.0001 <= alpha <= 0.9999 and beta_min <= beta <= alpha.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators.moving_errors import least_squared_error
from salescast.operators.search import fit_alike, least_error
from salescast.plans.runtime import ensure_package_on_workers

ALPHA_MIN = 0.0001
ALPHA_MAX = 0.9999

# Coarse SES grid: both bounds and every hundredth in between.
SES_GRID = [ALPHA_MIN] + [round(0.01 * i, 2) for i in range(1, 100)] + [ALPHA_MAX]
# Refinement rounds for SES: (half-width in steps, step).
SES_ZOOM = [(10, 0.001), (10, 0.0001), (10, 0.00001)]

# Coarse grid of alpha and beta / alpha, fine where alpha is low: valleys are narrow there.
HOLT_ALPHAS = [0.0, 0.005, 0.01, 0.015, 0.02, 0.025, 0.03, 0.04, 0.05, 0.07, 0.1, 0.15, 0.2, 0.3, 0.45, 0.6, 0.8, 1.0]
HOLT_GRID = np.array(list(itertools.product(HOLT_ALPHAS, [0.0, 0.02, 0.1, 0.3, 0.6, 0.8, 1.0])))
HOLT_STARTS = 8

#: Series searched together at most, so that a worker's memory doesn't grow with their number. Late steps of a
#: search move few points but take almost as long as others, so smaller groups cost more time.
_TOGETHER = 2048


def _clip(c: Column, lo: Column | float, hi: Column | float) -> Column:
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.least(F.greatest(c, lo_c), hi_c)


# -- SES -----------------------------------------------------------------


def ses_pass(y: Column, alpha: Column) -> Column:
    """One SES pass with the least-squares initial level.

    Returns a struct ``alpha, l0, sse, level`` (``level`` is l_n).
    """
    one = F.lit(1.0)
    zero = F.lit(0.0)
    init = F.struct(
        F.element_at(y, 1).alias("l"),
        one.alias("w"),
        zero.alias("see"),
        zero.alias("sew"),
        zero.alias("sww"),
    )

    def step(acc, x):
        e = x - acc["l"]
        return F.struct(
            (acc["l"] + alpha * e).alias("l"),
            (acc["w"] * (one - alpha)).alias("w"),
            (acc["see"] + e * e).alias("see"),
            (acc["sew"] + e * acc["w"]).alias("sew"),
            (acc["sww"] + acc["w"] * acc["w"]).alias("sww"),
        )

    def finish(acc):
        c = acc["sew"] / acc["sww"]
        return F.struct(
            alpha.alias("alpha"),
            (F.element_at(y, 1) + c).alias("l0"),
            F.greatest(acc["see"] - acc["sew"] * c, zero).alias("sse"),
            (acc["l"] + acc["w"] * c).alias("level"),
        )

    return F.aggregate(y, init, step, finish)


def ses_least_squares(y: np.ndarray, a: np.ndarray) -> dict[str, np.ndarray]:
    """``ses_pass`` for series ``y`` (S, n) and candidates ``a`` (S, K) at once."""
    level, w = np.repeat(y[:, :1], a.shape[1], axis=1), np.ones(a.shape)
    see, sew, sww = np.zeros((3, *a.shape))
    for t in range(y.shape[1]):
        e = y[:, t, None] - level
        see, sew, sww = see + e * e, sew + e * w, sww + w * w
        level, w = level + a * e, w * (1 - a)
    c = sew / sww
    return {"l0": y[:, :1] + c, "sse": np.maximum(see - sew * c, 0.0), "level": level + w * c}


def ses_search(y: np.ndarray) -> dict[str, np.ndarray]:
    """Least-squares SES fit of each series in ``y`` (S, n): the coarse grid, then ever finer steps around the best."""
    near = np.repeat(np.array([SES_GRID]), len(y), axis=0)
    for half, step in [*SES_ZOOM, (0, 0.0)]:
        best = np.take_along_axis(near, ses_least_squares(y, near)["sse"].argmin(axis=1)[:, None], axis=1)
        # The best so far comes first, so that it wins ties.
        near = np.clip(np.append(best, best + step * np.arange(-half, half + 1), axis=1), ALPHA_MIN, ALPHA_MAX)
    return {"alpha": best[:, 0]} | {k: v[:, 0] for k, v in ses_least_squares(y, best).items()}


def ses_fitted(y: Column, fit: Column) -> Column:
    """One-step fitted values l_(t-1) of SES fit struct ``fit``, as an array."""
    init = F.struct(
        fit["l0"].alias("l"),
        fit["alpha"].alias("a"),
        F.array().cast("array<double>").alias("f"),
    )
    return F.aggregate(
        y,
        init,
        lambda acc, x: F.struct(
            (acc["l"] + acc["a"] * (x - acc["l"])).alias("l"),
            acc["a"].alias("a"),
            F.concat(acc["f"], F.array(acc["l"])).alias("f"),
        ),
        lambda acc: acc["f"],
    )


# -- Holt ----------------------------------------------------------------


def holt_pass(y: Column, alpha: Column, beta: Column) -> Column:
    """One Holt pass with least-squares initial level and trend.

    Returns a struct ``alpha, beta, l0, b0, sse, level, trend``.
    """
    one = F.lit(1.0)
    zero = F.lit(0.0)
    y1 = F.element_at(y, 1)
    init = F.struct(
        y1.alias("l"),
        zero.alias("b"),
        one.alias("ul"),
        zero.alias("ub"),
        zero.alias("vl"),
        one.alias("vb"),
        zero.alias("see"),
        zero.alias("seu"),
        zero.alias("sev"),
        zero.alias("suu"),
        zero.alias("suv"),
        zero.alias("svv"),
    )

    def step(acc, x):
        e = x - acc["l"] - acc["b"]
        u = acc["ul"] + acc["ub"]
        v = acc["vl"] + acc["vb"]
        return F.struct(
            (acc["l"] + acc["b"] + alpha * e).alias("l"),
            (acc["b"] + beta * e).alias("b"),
            ((one - alpha) * u).alias("ul"),
            (acc["ub"] - beta * u).alias("ub"),
            ((one - alpha) * v).alias("vl"),
            (acc["vb"] - beta * v).alias("vb"),
            (acc["see"] + e * e).alias("see"),
            (acc["seu"] + e * u).alias("seu"),
            (acc["sev"] + e * v).alias("sev"),
            (acc["suu"] + u * u).alias("suu"),
            (acc["suv"] + u * v).alias("suv"),
            (acc["svv"] + v * v).alias("svv"),
        )

    def finish(acc):
        det = acc["suu"] * acc["svv"] - acc["suv"] * acc["suv"]
        regular = det > F.lit(1e-12) * acc["suu"] * acc["svv"]
        c1 = F.when(regular, (acc["seu"] * acc["svv"] - acc["sev"] * acc["suv"]) / det).otherwise(
            acc["seu"] / acc["suu"]
        )
        c2 = F.when(regular, (acc["sev"] * acc["suu"] - acc["seu"] * acc["suv"]) / det).otherwise(zero)
        sse = acc["see"] - c1 * acc["seu"] - c2 * acc["sev"]
        return F.struct(
            alpha.alias("alpha"),
            beta.alias("beta"),
            (y1 + c1).alias("l0"),
            c2.alias("b0"),
            F.greatest(sse, zero).alias("sse"),
            (acc["l"] + c1 * acc["ul"] + c2 * acc["vl"]).alias("level"),
            (acc["b"] + c1 * acc["ub"] + c2 * acc["vb"]).alias("trend"),
        )

    return F.aggregate(y, init, step, finish)


def holt_least_squares(y: np.ndarray, a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
    """``holt_pass`` for series ``y`` (S, n) and candidates ``a``, ``b`` (S, K) at once."""
    # Column 0 runs from level y_1 and trend 0; the others are the responses to a unit level and trend.
    level, trend = np.zeros((3, *a.shape)), np.zeros((3, *a.shape))
    level[0], level[1], trend[2] = y[:, :1], 1.0, 1.0
    products = np.zeros((3, 3, *a.shape))
    for t in range(y.shape[1]):
        e = -(level + trend)
        e[0] += y[:, t, None]
        products += e[:, None] * e[None]
        level, trend = level + trend + a * e, trend + b * e
    (see, seu, sev), (_, suu, suv), (_, _, svv) = products
    det = suu * svv - suv * suv
    regular = det > 1e-12 * suu * svv
    safe = np.where(regular, det, 1.0)
    c1 = np.where(regular, (sev * suv - seu * svv) / safe, -seu / suu)
    c2 = np.where(regular, (seu * suv - sev * suu) / safe, 0.0)
    return {
        "l0": y[:, :1] + c1,
        "b0": c2,
        "sse": np.maximum(see + c1 * seu + c2 * sev, 0.0),
        "level": level[0] + c1 * level[1] + c2 * level[2],
        "trend": trend[0] + c1 * trend[1] + c2 * trend[2],
    }


def holt_search(y: np.ndarray, beta_min: float = ALPHA_MIN, lengths: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Least-squares Holt fit of each series in ``y`` (S, n) over alpha and beta_min <= beta <= alpha.

    Series may have different ``lengths`` (S,), filled up at the end.
    """
    lengths = np.full(len(y), y.shape[1]) if lengths is None else lengths

    def parameters(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a = np.clip(x[..., 0], ALPHA_MIN, ALPHA_MAX)
        return a, np.clip(x[..., 1] * a, beta_min, a)

    def errors(rows: np.ndarray, x: np.ndarray) -> np.ndarray:
        a, b = parameters(x)
        return least_squared_error(w[rows], np.stack([np.ones_like(a), a + b - 2, 1 - a]), lengths[rows] - 2)

    w = np.diff(y, 2, axis=1)
    best = least_error(errors, HOLT_GRID, len(y), HOLT_STARTS)
    a, b = parameters(best)
    fit = fit_alike(lambda rows, part: holt_least_squares(part, a[rows, None], b[rows, None]), y, lengths)
    return {"alpha": a, "beta": b} | {k: v[:, 0] for k, v in fit.items()}


def holt_fitted(y: Column, fit: Column) -> Column:
    """One-step fitted values l_(t-1) + b_(t-1) of Holt fit struct ``fit``."""
    init = F.struct(
        fit["l0"].alias("l"),
        fit["b0"].alias("b"),
        fit["alpha"].alias("a"),
        fit["beta"].alias("g"),
        F.array().cast("array<double>").alias("f"),
    )

    def step(acc, x):
        f = acc["l"] + acc["b"]
        return F.struct(
            (f + acc["a"] * (x - f)).alias("l"),
            (acc["b"] + acc["g"] * (x - f)).alias("b"),
            acc["a"].alias("a"),
            acc["g"].alias("g"),
            F.concat(acc["f"], F.array(f)).alias("f"),
        )

    return F.aggregate(y, init, step, lambda acc: acc["f"])


# -- Fit and forecast frames ---------------------------------------------

SES_MIN_LENGTH = 7
HOLT_MIN_LENGTH = 9


def fit_ses(packed: DataFrame, y: str = "y_train", n: str = "n_train", alpha: float | None = None) -> DataFrame:
    """Add struct ``ses`` (alpha, l0, sse, level) to rows with enough months.

    With ``alpha`` given only the initial level is estimated.
    """
    enough = packed.where(F.col(n) >= SES_MIN_LENGTH)
    return add_ses_search(enough, y) if alpha is None else enough.withColumn("ses", ses_pass(F.col(y), F.lit(float(alpha))))


class Search(NamedTuple):
    """How a model's parameters are found for many series at once."""

    name: str
    #: Numbers of the fit, or arrays of numbers, by name.
    fields: list[str]
    #: Months a series needs.
    least: int
    #: Fits of series (S, N), filled up at the end, of given lengths (S,).
    find: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]
    arrays: tuple[str, ...] = ()


def _column(values: np.ndarray) -> pa.Array:
    """Numbers (S,), or arrays of numbers (S, N), as a column."""
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _fits(series: pa.Array, search: Search) -> pa.StructArray:
    """The fit of each of the ``series``, null if it is too short."""
    lengths = np.asarray(pc.fill_null(pc.list_value_length(series), 0))
    # Neighbours of like length waste no work on months that only the longer one has.
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] >= search.least]
    fits = {field: np.empty((len(series), 0) if field in search.arrays else len(series)) for field in search.fields}
    for first in range(0, len(order), _TOGETHER):
        rows = order[first : first + _TOGETHER]
        months = lengths[rows]
        y = np.zeros((len(rows), months.max()))
        y[np.arange(y.shape[1]) < months[:, None]] = series.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        for field, values in search.find(y, months).items():
            if not first:
                fits[field] = np.empty((len(series), *values.shape[1:]))
            fits[field][rows] = values
    return pa.StructArray.from_arrays([_column(fits[field]) for field in search.fields], search.fields, mask=pa.array(lengths < search.least))


def add_searches(packed: DataFrame, y: str, searches: list[Search]) -> DataFrame:
    """``packed`` with the fit that each search finds for array ``y`` as a struct of its name, null for short series.

    All models are fitted in one pass, so a task needs one Python worker. The
    other columns pass through as they are.
    """
    ensure_package_on_workers(packed.sparkSession)
    at = packed.columns.index(y)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = [_fits(batch.column(at), search) for search in searches]
            yield pa.RecordBatch.from_arrays([*batch.columns, *fits], [*batch.schema.names, *[search.name for search in searches]])

    def fit_type(search: Search) -> T.StructType:
        return T.StructType([T.StructField(f, T.ArrayType(T.DoubleType()) if f in search.arrays else T.DoubleType()) for f in search.fields])

    return packed.mapInArrow(run, T.StructType([*packed.schema.fields, *[T.StructField(s.name, fit_type(s)) for s in searches]]))


def _alike(search: Callable[[np.ndarray], dict[str, np.ndarray]]) -> Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]:
    """``search`` for series of equal length, a few hundred at a time, made to take series of any lengths."""
    return lambda y, lengths: fit_alike(lambda _, part: search(part), y, lengths)


def _add_search(packed: DataFrame, y: str, name: str, fields: list[str], least: int, search: Callable[[np.ndarray], dict[str, np.ndarray]]) -> DataFrame:
    """``packed`` with the fit that ``search`` finds for array ``y`` as struct ``name``, null below ``least`` months."""
    return add_searches(packed, y, [Search(name, fields, least, _alike(search))])


def _holt(beta_min: float) -> Search:
    fields = ["alpha", "beta", "l0", "b0", "sse", "level", "trend"]
    return Search("holt", fields, HOLT_MIN_LENGTH, lambda series, lengths: holt_search(series, beta_min, lengths))


SES_FIELDS = ["alpha", "l0", "sse", "level"]


def add_ses_search(packed: DataFrame, y: str) -> DataFrame:
    """``packed`` with the estimated SES fit of array ``y`` as struct ``ses``, null below 7 months."""
    return _add_search(packed, y, "ses", SES_FIELDS, SES_MIN_LENGTH, ses_search)


def add_holt_search(packed: DataFrame, y: str, beta_min: float = ALPHA_MIN) -> DataFrame:
    """``packed`` with the estimated Holt fit of array ``y`` as struct ``holt``, null below 9 months."""
    return add_searches(packed, y, [_holt(beta_min)])


def fit_ses_and_holt(packed: DataFrame, y: str = "y_train", n: str = "n_train", beta_min: float = ALPHA_MIN) -> DataFrame:
    """Add structs ``ses`` and ``holt`` (null below 9 months) to rows with enough months for SES."""
    ses = Search("ses", SES_FIELDS, SES_MIN_LENGTH, _alike(ses_search))
    return add_searches(packed.where(F.col(n) >= SES_MIN_LENGTH), y, [ses, _holt(beta_min)])


def fit_holt(
    packed: DataFrame,
    y: str = "y_train",
    n: str = "n_train",
    alpha: float | None = None,
    beta: float | None = None,
    beta_min: float = ALPHA_MIN,
    keep_short: bool = False,
) -> DataFrame:
    """Add struct ``holt`` (alpha, beta, l0, b0, sse, level, trend).

    Rows with fewer than 9 months are dropped, or kept with a null fit when
    ``keep_short`` is set.
    """
    long_enough = F.col(n) >= HOLT_MIN_LENGTH
    rows = packed if keep_short else packed.where(long_enough)
    if alpha is None:
        return add_holt_search(rows, y, beta_min)
    return rows.withColumn("holt", F.when(long_enough, holt_pass(F.col(y), F.lit(float(alpha)), F.lit(float(beta)))))


def forecast_arrays(model: str, horizon: int) -> Column:
    """Point forecasts for h = 1..horizon of a fitted model column.

    Written without a lambda, so the fit struct is read, never recomputed,
    per horizon.
    """
    if model == "ses":
        return F.array_repeat(F.col("ses")["level"], horizon)
    if model == "holt":
        fit = F.col("holt")
        return F.array(*[fit["level"] + F.lit(float(h)) * fit["trend"] for h in range(1, horizon + 1)])
    if model == "hw":
        fit = F.col("hw")
        return F.array(
            *[fit["level"] + F.lit(float(h)) * fit["trend"] + F.element_at(fit["season"], h) for h in range(1, horizon + 1)]
        )
    raise ValueError(f"unknown model {model}")


def forecast_rows(
    fitted: DataFrame,
    keys: list[str],
    model: str,
    horizon: int,
    origin: Column,
    carry: list[str] | None = None,
) -> DataFrame:
    """Long forecast rows: ``keys..., ds, h, yhat``, the model's struct and ``carry``.

    ``origin`` is the last fitted month; ds = origin + h months.
    """
    carry = carry or []
    with_f = fitted.withColumn("_yhat", forecast_arrays(model, horizon)).withColumn("_origin", origin)
    rows = with_f.select(*keys, "_origin", F.col(model), *carry, F.posexplode("_yhat").alias("_pos", "yhat"))
    return rows.select(
        *keys,
        F.add_months(F.col("_origin"), F.col("_pos") + 1).alias("ds"),
        (F.col("_pos") + 1).cast("int").alias("h"),
        "yhat",
        F.col(model),
        *carry,
    )
