"""Forecast accuracy, residual tests and stationarity tests on packed arrays.

All measures are column expressions over a series' arrays (actuals,
forecasts, residuals), evaluated inside the row that already holds the
series, so scoring needs neither a join nor a shuffle. A measure is null
when any of its denominators is zero or undefined; nothing produces NaN
or infinity.

Every measure is written as sums over whole arrays or array slices
(lagged products come from zipping two slices), with centring done
algebraically on those sums. No lambda refers to a derived array or
statistic, so each input array is evaluated once per sum rather than once
per element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescast.functions.stats import chi2_upper_tail


def _sum(arr: Column, f=None) -> Column:
    f = f or (lambda x: x)
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + f(x))


def _slice(arr: Column, start: int | Column, length: Column) -> Column:
    start_c = start if isinstance(start, Column) else F.lit(start)
    return F.slice(arr, start_c, F.greatest(length, F.lit(0)))


def _lag_products(x: Column, n: Column, k: int) -> Column:
    """sum_{t>k} x_t x_(t-k)."""
    return F.aggregate(
        F.zip_with(_slice(x, k + 1, n - k), _slice(x, 1, n - k), lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def _centred_autocov(x: Column, n: Column, mean: Column, total: Column, k: int) -> Column:
    """sum_{t>k} (x_t - mean)(x_(t-k) - mean), from raw sums."""
    head = _sum(_slice(x, 1, n - k))
    tail = total - _sum(_slice(x, 1, F.least(n, F.lit(k))))
    return _lag_products(x, n, k) - mean * (head + tail) + (n - k).cast("double") * mean * mean


def errors(actual: Column, forecast: Column) -> Column:
    """Element-wise actual minus forecast."""
    return F.zip_with(actual, forecast, lambda a, f: a - f)


def seasonal_scale(train: Column, period: int) -> Column:
    """Training mean of |y_t - y_(t-period)|; null when undefined or 0."""
    n = F.size(train)
    diffs = F.zip_with(_slice(train, period + 1, n - period), _slice(train, 1, n - period), lambda a, b: F.abs(a - b))
    scale = F.when(n > period, _sum(diffs) / (n - period).cast("double"))
    return F.when(scale > 0, scale)


def acf1(e: Column) -> Column:
    """Lag-1 autocorrelation about the mean; null when undefined."""
    n = F.size(e)
    total = _sum(e)
    mean = total / n.cast("double")
    den = _sum(e, lambda x: x * x) - total * mean
    num = _centred_autocov(e, n, mean, total, 1)
    return F.when((n >= 2) & (den > F.lit(1e-12) * F.greatest(F.lit(1.0), _sum(e, lambda x: x * x))), num / den)


def theil_u(actual: Column, forecast: Column) -> Column:
    """Theil's U over the months after the first; null when undefined."""
    n = F.size(actual)
    prev = _slice(actual, 1, n - 1)
    cur = _slice(actual, 2, n - 1)
    fut = _slice(forecast, 2, n - 1)
    has_zero_prev = F.exists(prev, lambda p: p == 0)
    num = _sum(F.zip_with(F.zip_with(fut, cur, lambda f, a: f - a), prev, lambda d, p: F.try_divide(d, p)), lambda v: v * v)
    den = _sum(F.zip_with(F.zip_with(cur, prev, lambda a, p: a - p), prev, lambda d, p: F.try_divide(d, p)), lambda v: v * v)
    return F.when((n >= 2) & ~has_zero_prev & (den > 0), F.sqrt(num / den))


def accuracy(actual: Column, forecast: Column, train: Column, period: int = 12, with_theil: bool = True) -> Column:
    """Struct of accuracy measures: me, rmse, mae, mpe, mape, mase, acf1[, theil_u].

    ``actual`` and ``forecast`` are aligned arrays (forecast months only);
    ``train`` is the training series that scales MASE.
    """
    e = errors(actual, forecast)
    k = F.size(actual).cast("double")
    has_zero = F.exists(actual, lambda a: a == 0)
    pct = F.zip_with(e, actual, lambda x, a: F.try_divide(F.lit(100.0) * x, a))
    mae = _sum(e, F.abs) / k
    fields = [
        (_sum(e) / k).alias("me"),
        F.sqrt(_sum(e, lambda x: x * x) / k).alias("rmse"),
        mae.alias("mae"),
        F.when(~has_zero, _sum(pct) / k).alias("mpe"),
        F.when(~has_zero, _sum(pct, F.abs) / k).alias("mape"),
        F.try_divide(mae, seasonal_scale(train, period)).alias("mase"),
        acf1(e).alias("acf1"),
    ]
    if with_theil:
        fields.append(theil_u(actual, forecast).alias("theil_u"))
    return F.when(F.size(actual) > 0, F.struct(*fields))


def ljung_box(e: Column, lag: int = 1, fitdf: int = 0) -> Column:
    """Struct ``n, q, p_value, white_noise`` of the Ljung-Box test.

    r_k is the mean-centred autocorrelation; q = n(n+2) sum r_k^2/(n-k);
    p is the chi-square upper tail with lag - fitdf degrees of freedom.
    All null when the residuals are constant.
    """
    if lag - fitdf < 1:
        raise ValueError("lag - fitdf must be at least 1")
    n = F.size(e)
    nd = n.cast("double")
    total = _sum(e)
    mean = total / nd
    squares = _sum(e, lambda x: x * x)
    den = squares - total * mean
    q_sum = F.lit(0.0)
    for k in range(1, lag + 1):
        r_k = _centred_autocov(e, n, mean, total, k) / den
        q_sum = q_sum + r_k * r_k / (nd - F.lit(float(k)))
    ok = (n > lag) & (den > F.lit(1e-12) * F.greatest(F.lit(1.0), squares))
    q = F.when(ok, nd * (nd + 2) * q_sum)
    p = chi2_upper_tail(q, lag - fitdf)
    return F.struct(
        n.cast("int").alias("n"),
        q.alias("q"),
        p.alias("p_value"),
        F.when(ok, p > F.lit(0.05)).alias("white_noise"),
    )


def diff(x: Column) -> Column:
    """First differences of an array."""
    n = F.size(x)
    return F.zip_with(_slice(x, 2, n - 1), _slice(x, 1, n - 1), lambda a, b: a - b)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def kpss_level_stat(x: Column) -> Column:
    """KPSS level-stationarity statistic with trunc(3 sqrt(n)/13) lags.

    Null for a constant series (no variance to test).
    """

    def statistic(c: Column) -> Column:
        """From the deviations ``c`` from the mean."""
        n = F.size(c)
        nd = n.cast("double")
        lags = F.floor(F.lit(3.0) * F.sqrt(nd) / F.lit(13.0)).cast("int")
        # No lag at all gives an empty list of lags.
        each_lag = F.slice(F.sequence(F.lit(0), lags), F.lit(2), lags)
        weighted = F.aggregate(
            each_lag,
            F.lit(0.0),
            lambda acc, k: acc + (F.lit(1.0) - k / (lags + 1)) * _sum(F.zip_with(F.slice(c, k + 1, n), F.slice(c, F.lit(1), n - k), lambda a, b: a * b)),
        )
        s2 = (_sum(c, lambda v: v * v) + F.lit(2.0) * weighted) / nd
        zero = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("squares"))
        partial = F.aggregate(
            c,
            zero,
            lambda acc, v: F.struct((acc["sum"] + v).alias("sum"), (acc["squares"] + (acc["sum"] + v) * (acc["sum"] + v)).alias("squares")),
            lambda acc: acc["squares"],
        )
        return _let(s2, lambda v: F.when(v > 0, partial / (nd * nd * v)))

    def tested(v: Column) -> Column:
        squares = F.greatest(F.lit(1.0), _sum(v, lambda a: a * a))
        centred = _let(_sum(v) / F.size(v), lambda mean: F.transform(v, lambda a: a - mean))
        return _let(centred, lambda c: F.when((F.size(c) >= 2) & (_sum(c, lambda a: a * a) > F.lit(1e-12) * squares), statistic(c)))

    return _let(x, tested)


def kpss_order(x: Column, critical: float = 0.463, max_d: int = 2) -> Column:
    """Differences needed by repeated KPSS level tests at 5% (at most max_d)."""
    levels = F.array(x)
    for _ in range(max_d):
        levels = _let(levels, lambda done: F.concat(done, F.array(diff(F.element_at(done, -1)))))
    return _let(F.transform(levels, kpss_level_stat), lambda stats: _first_stationary(stats, critical, max_d))


def _first_stationary(found: Column, critical: float, max_d: int) -> Column:
    stats = [found[k] for k in range(max_d)]
    crit = F.lit(critical)
    d = F.lit(max_d)
    for k in range(max_d - 1, -1, -1):
        d = F.when(stats[k].isNull() | (stats[k] <= crit), F.lit(k)).otherwise(d)
    return F.struct(d.cast("int").alias("d"), stats[0].alias("kpss_stat"))
