"""Least squared errors of exponential smoothing over all initial states, in few steps.

A smoothing model ties its errors to the series only through its differences::

    w_t = e_t + theta_1 e_(t-1) + ... + theta_q e_(t-q)

where ``w`` is the series differenced until the states drop out and the weights
``theta`` follow from the smoothing parameters. Free initial states are the same as
free first ``q`` errors, so the least sum of squared errors is w' C^-1 w, C being the
covariance of such a moving average. C is banded and equal along its diagonals;
Schur's method factors it in time and memory proportional to the band.
"""

from __future__ import annotations

import numpy as np

#: Errors worked out together, so that the arrays stay in the processor's cache.
_AT_ONCE = 4096


def _block(w: np.ndarray, theta: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``least_squared_error`` of one block: ``w`` (N, S, 1), ``theta`` (q + 1, S or 1, K) and ``lengths`` (S,)."""
    q, months = len(theta) - 1, len(w)
    u = np.stack([(theta[: q + 1 - lag] * theta[lag:]).sum(axis=0) for lag in range(q + 1)])
    # Both are worked on in place, from month to month one row further down.
    v = np.zeros((months + q, *u.shape[1:]))
    v[:q] = u[1:]
    shape = np.broadcast_shapes(w.shape[1:], theta.shape[1:])
    left = np.zeros((months + q, *shape))
    left[:months] = w
    shortest = lengths.min()
    total, taken, turned, moved = np.zeros(shape), np.empty((q, *shape)), np.empty_like(u[1:]), np.empty_like(u[1:])
    for t in range(months):
        share = left[t] / u[0]
        # Months are worked off in order, so a shorter series has its whole error once it ends.
        total += left[t] * share if t < shortest else np.where((t < lengths)[:, None], left[t] * share, 0.0)
        if t + 1 < months:
            left[t + 1 : t + q + 1] -= np.multiply(u[1:], share, out=taken)
            turn = v[t] / u[0]
            np.multiply(v[t : t + q], turn, out=turned)
            v[t + 1 : t + q + 1] -= np.multiply(u[1:], turn, out=moved)
            u[:-1] -= turned
    return total


def least_squared_error(w: np.ndarray, theta: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
    """Least sums of squared errors (S, K) of series with differences ``w`` (S, N).

    ``theta`` (q + 1, S, K) holds the weights of each series' candidates, from
    theta_0 = 1; with (q + 1, 1, K) all series share them. With ``lengths`` (S,) only
    so many differences of each series count; series of like length should be neighbours.
    """
    lengths = np.full(len(w), w.shape[1]) if lengths is None else lengths
    rows = max(1, _AT_ONCE // theta.shape[2])
    found = np.empty((len(w), theta.shape[2]))
    for first in range(0, len(w), rows):
        part = slice(first, first + rows)
        months = w[part, : lengths[part].max()].T[:, :, None]
        found[part] = _block(months, theta if theta.shape[1] == 1 else theta[:, part], lengths[part])
    return found
