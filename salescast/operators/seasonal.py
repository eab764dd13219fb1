"""Additive Holt-Winters fitted per series.

Model, period m (12 for months)::

    e_t = y_t - l_(t-1) - b_(t-1) - s_(t-m)
    l_t = l_(t-1) + b_(t-1) + alpha e_t
    b_t = b_(t-1) + beta e_t
    s_t = s_(t-m) + gamma e_t
    yhat_(n+h) = l_n + h b_n + s_(n+h-m)            (h <= m)

with 0.0001 <= alpha <= 0.9999, 0.0001 <= beta <= alpha and
0.0001 <= gamma <= 1 - alpha. The m + 2 initial states (the seasonal ones
summing to zero) are chosen by least squares: for fixed parameters the
one-step errors are affine in them, so one pass that carries the responses
to each initial state yields the normal equations. The parameters are
searched as shares of their bounds, since the best fit often lies on one: a
coarse grid, then pattern searches from its best points. The search needs only
the errors of its candidates, which ``moving_errors`` finds without the states.

Why Python here: with 13 free initial states the closed-form step is a
13 x 13 linear solve per series and candidate, which Spark's expressions
cannot state. Each Arrow batch of packed series is fitted with NumPy,
vectorised across many series and all candidates at once;
Spark supplies the partitioning (see ``series.spread``), the retries and
the storage of the results.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators.moving_errors import least_squared_error
from salescast.operators.search import fit_alike, least_error
from salescast.operators.smoothing import Search, add_searches

PARAM_MIN = 0.0001
PARAM_MAX = 0.9999
HW_MIN_LENGTH = 21

# Coarse grid of alpha, beta / alpha and gamma / (1 - alpha).
COARSE_GRID = np.array(
    list(itertools.product([0.0, 0.02, 0.04, 0.08, 0.15, 0.3, 0.5, 0.75, 1.0], [0.0, 0.03, 0.2, 0.6, 1.0], [0.0, 0.1, 0.3, 0.6, 1.0]))
)


def _parameters(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """alpha, beta and gamma of points in the unit cube, whose edges are the bounds."""
    a = np.clip(x[..., 0], PARAM_MIN, PARAM_MAX)
    return a, np.clip(x[..., 1] * a, PARAM_MIN, a), np.clip(x[..., 2] * (1 - a), PARAM_MIN, np.maximum(1 - a, PARAM_MIN))


def hw_least_squares(y: np.ndarray, a: np.ndarray, b: np.ndarray, g: np.ndarray, m: int) -> dict[str, np.ndarray]:
    """Least-squares initial states for every series and candidate.

    ``y`` has shape (S, n); ``a``, ``b``, ``g`` have shape (S, K). Returns
    ``sse`` (S, K) and the fitted end states ``level``, ``trend`` (S, K)
    and ``season`` (S, K, m), where ``season[..., j]`` is s_(n-m+1+j), plus
    the initial states ``init`` (S, K, m + 2).
    """
    S, n = y.shape
    K = a.shape[1]
    p = m + 2
    # Column 0 is the recursion from zero states driven by y; column 1 + i
    # is the response to a unit i-th initial state with y = 0.
    C = p + 1
    level = np.zeros((S, K, C))
    trend = np.zeros((S, K, C))
    season = np.zeros((S, K, C, m))  # season[..., k] holds s_(t-m+k) before step t
    level[:, :, 1] = 1.0
    trend[:, :, 2] = 1.0
    for k in range(m):
        season[:, :, 3 + k, k] = 1.0
    errors = np.empty((S, K, n, C))
    aa = a[:, :, None]
    bb = b[:, :, None]
    gg = g[:, :, None]
    for t in range(n):
        pos = t % m
        f = level + trend + season[:, :, :, pos]
        e = -f
        e[:, :, 0] += y[:, t][:, None]
        errors[:, :, t] = e
        level = level + trend + aa * e
        trend = trend + bb * e
        season[:, :, :, pos] = season[:, :, :, pos] + gg * e
    products = np.swapaxes(errors, 2, 3) @ errors
    sq, cross, gram = products[:, :, 0, 0], products[:, :, 0, 1:], products[:, :, 1:, 1:]
    # Initial states x = T z with the seasonal ones summing to zero.
    Tm = np.zeros((p, p - 1))
    Tm[: p - 1, : p - 1] = np.eye(p - 1)
    Tm[p - 1, 2:] = -1.0
    gz = np.einsum("ip,skpq,qj->skij", Tm.T, gram, Tm, optimize=True)
    cz = np.einsum("ip,skp->ski", Tm.T, cross, optimize=True)
    scale = np.maximum(np.einsum("skii->sk", gz) / (p - 1), 1e-12)
    ridge = 1e-10 * scale[:, :, None, None] * np.eye(p - 1)
    z = -np.linalg.solve(gz + ridge, cz[..., None])[..., 0]
    sse = np.maximum(sq + np.einsum("ski,ski->sk", cz, z), 0.0)
    x = np.einsum("pi,ski->skp", Tm, z)
    coef = np.concatenate([np.ones((S, K, 1)), x], axis=2)
    end_level = np.einsum("skc,skc->sk", level, coef)
    end_trend = np.einsum("skc,skc->sk", trend, coef)
    end_season_ring = np.einsum("skcm,skc->skm", season, coef)
    # Ring slot (t % m) holds s_(t) after step t; reorder to s_(n-m+1..n).
    order = [(n + j) % m for j in range(m)]
    return {
        "sse": sse,
        "level": end_level,
        "trend": end_trend,
        "season": end_season_ring[:, :, order],
        "init": x,
    }


def _error_weights(a: np.ndarray, b: np.ndarray, g: np.ndarray, m: int) -> np.ndarray:
    """Weights of the past errors in y_t - y_(t-1) - y_(t-m) + y_(t-m-1), from lag 0 to m + 1."""
    weights = np.zeros((m + 2, *a.shape))
    weights[1 : m + 1] = b
    weights[0] = 1.0
    weights[1] += a - 1
    weights[m] += g - 1
    weights[m + 1] = 1 - a - g
    return weights


def hw_search(y: np.ndarray, m: int, lengths: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Best (alpha, beta, gamma) and fit for each series in ``y`` (S, n).

    Series may have different ``lengths`` (S,), filled up at the end.
    """
    lengths = np.full(len(y), y.shape[1]) if lengths is None else lengths
    w = np.diff(y[:, m:] - y[:, :-m], axis=1)

    def errors(rows: np.ndarray, x: np.ndarray) -> np.ndarray:
        return least_squared_error(w[rows], _error_weights(*_parameters(x), m), lengths[rows] - m - 1)

    params = np.stack(_parameters(least_error(errors, COARSE_GRID, len(y))), axis=1)
    final = fit_alike(lambda rows, part: hw_least_squares(part, *(params[rows, i : i + 1] for i in range(3)), m), y, lengths)
    return {k: v[:, 0] for k, v in final.items()} | {"params": params}


def hw_fixed(y: np.ndarray, alpha: float, beta: float, gamma: float, m: int) -> dict[str, np.ndarray]:
    S = y.shape[0]
    a = np.full((S, 1), alpha)
    b = np.full((S, 1), beta)
    g = np.full((S, 1), gamma)
    fit = hw_least_squares(y, a, b, g, m)
    out = {k: v[:, 0] for k, v in fit.items()}
    out["params"] = np.concatenate([a, b, g], axis=1)
    return out


HW_FIELDS = ["alpha", "beta", "gamma", "sse", "level", "trend", "season", "init"]


def fit_holt_winters(
    packed: DataFrame,
    keys: list[str],
    y: str = "y_train",
    period: int = 12,
    params: tuple[float, float, float] | None = None,
    min_length: int = HW_MIN_LENGTH,
    carry: list[str] | None = None,
) -> DataFrame:
    """Fit additive Holt-Winters to each packed series with enough months.

    Returns ``keys..., hw`` where ``hw`` is a struct of the parameters,
    ``sse``, the end states (``level``, ``trend`` and the last ``period``
    seasonal states in time order) and the initial states. With ``params``
    = (alpha, beta, gamma) only the initial states are estimated. ``carry``
    columns pass through unchanged, so callers need no join back.
    """
    passed = [*keys, *(carry or [])]
    source = packed.select(*dict.fromkeys([*passed, y])).where(F.size(y) >= min_length)

    def find(series: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
        if params is None:
            fit = hw_search(series, period, lengths)
        else:
            fit = fit_alike(lambda _, part: hw_fixed(part, *params, period), series, lengths)
        return dict(zip(("alpha", "beta", "gamma"), fit.pop("params").T)) | fit

    return add_searches(source, y, [Search("hw", HW_FIELDS, min_length, find, ("season", "init"))]).select(*passed, "hw")
