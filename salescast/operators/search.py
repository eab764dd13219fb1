"""Pattern search for smoothing parameters, many series at a time."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np

FIRST_STEP = 0.1
LAST_STEP = 4e-4
#: Once its step is below ``SETTLED_STEP`` a valley is left if its error is still ``HOPELESS`` times that of the series' best.
SETTLED_STEP = 0.02
HOPELESS = 1.05
#: A move counts only if it lowers the error by this share, so every search ends.
LEAST_GAIN = 1e-7

#: Candidates worked out together while points are refined, so that memory doesn't grow with the number of series.
_AT_ONCE = 4096

#: Errors of candidates (rows, K, D) for the series numbered by the first argument; with (1, K, D) they share them.
Errors = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _polls(dimensions: int) -> list[np.ndarray]:
    """Moves along one axis, and moves along several at once."""
    moves = np.array(list(itertools.product((-1.0, 0.0, 1.0), repeat=dimensions)))
    axes = np.abs(moves).sum(axis=1)
    return [moves[axes == 1], moves[axes > 1]]


def _valleys(coarse: np.ndarray, shape: tuple[int, ...], most: int) -> np.ndarray:
    """(series, most) numbers of starting points on the grid; -1 fills up.

    For each value of the second coordinate, these are the lowest points as the
    first one rises; the best of them count.
    """
    values = coarse.reshape(len(coarse), *shape[:2], -1)
    low = values.min(axis=3)
    valley = np.ones(low.shape, bool)
    valley[:, 1:] &= low[:, 1:] < low[:, :-1]
    valley[:, :-1] &= low[:, :-1] <= low[:, 1:]
    ranked = np.where(valley, low, np.inf).reshape(len(coarse), -1)
    best = np.argsort(ranked, axis=1, kind="stable")[:, :most]
    inner = np.take_along_axis(values.argmin(axis=3).reshape(len(coarse), -1), best, axis=1)
    return np.where(np.isfinite(np.take_along_axis(ranked, best, axis=1)), best * values.shape[3] + inner, -1)


def _errors_of(errors: Errors, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Errors (P,) of one point (P, D) for each of the series ``rows``, some at a time."""
    found = np.empty(len(rows))
    for first in range(0, len(rows), _AT_ONCE):
        part = slice(first, first + _AT_ONCE)
        found[part] = errors(rows[part], points[part, None])[:, 0]
    return found


def least_error(errors: Errors, grid: np.ndarray, series: int, starts: int = 6) -> np.ndarray:
    """The best point of the unit cube for each of ``series`` series.

    ``grid`` (K, D) is the product of rising values for each coordinate. Errors
    often have several valleys, many of them narrow and along the bounds, so
    up to ``starts`` of them are refined, each for itself: a point moves to its best neighbour until none
    is better, then the step shrinks. The best refined point wins.
    """
    coarse = errors(np.arange(series), grid[None])
    best = _valleys(np.where(np.isnan(coarse), np.inf, coarse), tuple(len(np.unique(column)) for column in grid.T), starts)
    best[:, 0] = np.maximum(best[:, 0], 0)
    owner, place = np.nonzero(best >= 0)
    at = best[owner, place]
    point, error = grid[at].copy(), coarse[owner, at]
    step = np.full(len(owner), FIRST_STEP)
    polls = _polls(grid.shape[1])
    while (active := np.flatnonzero(step >= LAST_STEP)).size:
        lowest = np.full(series, np.inf)
        np.minimum.at(lowest, owner, error)
        hopeless = (step < SETTLED_STEP) & (error > HOPELESS * lowest[owner])
        step[hopeless] = 0.0
        stuck = active[~hopeless[active]]
        for moves in polls:
            near = np.clip(point[stuck, None] + step[stuck, None, None] * moves, 0.0, 1.0)
            # Moves against a bound end where shorter ones do, so they are left out.
            row, move = np.nonzero(((near != point[stuck, None]) | (moves == 0)).all(axis=2))
            found = np.full(near.shape[:2], np.inf)
            found[row, move] = _errors_of(errors, owner[stuck[row]], near[row, move])
            k = np.argmin(found, axis=1)
            least = found[np.arange(len(stuck)), k]
            better = least < error[stuck] * (1 - LEAST_GAIN)
            point[stuck[better]], error[stuck[better]] = near[better, k[better]], least[better]
            stuck = stuck[~better]
            if not stuck.size:
                break
        step[stuck] /= 3
    refined = np.full(best.shape, np.inf)
    refined[owner, place] = error
    winner = np.zeros((*best.shape, grid.shape[1]))
    winner[owner, place] = point
    return winner[np.arange(series), np.argmin(refined, axis=1)]


def fit_alike(fit: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]], y: np.ndarray, lengths: np.ndarray, most: int = 256) -> dict[str, np.ndarray]:
    """Results of ``fit(rows, series)`` for series of equal length, at most ``most`` at a time, put together.

    ``y`` (S, N) holds series of ``lengths`` (S,) months, filled up at the end.
    """
    found: dict[str, np.ndarray] = {}
    for n in np.unique(lengths):
        alike = np.flatnonzero(lengths == n)
        for first in range(0, len(alike), most):
            rows = alike[first : first + most]
            for name, values in fit(rows, y[rows, :n]).items():
                found.setdefault(name, np.empty((len(y), *values.shape[1:])))[rows] = values
    return found
