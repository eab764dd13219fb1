"""Months in which a series moved to a new level, by dynamic programming.

A series is divided into runs of months around one level each. The best division
has the least squared deviation from the levels plus a price for every further run;
it is built up month by month from the best divisions of the months before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from salescast.plans.runtime import ensure_package_on_workers

LEAST_RUN = 3
#: Price of a further run in units of the noise's variance times the log of the number of months.
RUN_PRICE = 3.0


def best_runs(x: np.ndarray, least: int = LEAST_RUN, price: float = RUN_PRICE) -> list[list[int]]:
    """First months (from 0) of the runs of each series in ``x`` (S, n), of at least ``least`` months each.

    The noise's variance is half the mean squared change between months. Of
    equally cheap divisions the one with fewer runs is taken.
    """
    series, n = x.shape
    centred = x - x.mean(axis=1, keepdims=True)
    sums, squares = (np.pad(np.cumsum(v, axis=1), [(0, 0), (1, 0)]) for v in (centred, centred * centred))
    noise = (np.diff(x, axis=1) ** 2).mean(axis=1) / 2 if n > 1 else np.zeros(series)
    # The small addition decides ties, also where there is no noise.
    each = price * noise * np.log(n) + 1e-9 * squares[:, -1] + 1e-12
    cost = np.full((series, n + 1), np.inf)
    cost[:, 0] = -each
    origin = np.zeros((series, n + 1), int)
    for end in range(min(least, n), n + 1):
        begin = np.arange(0, max(end - least, 0) + 1)
        inside = squares[:, end, None] - squares[:, begin] - (sums[:, end, None] - sums[:, begin]) ** 2 / (end - begin)
        total = cost[:, begin] + np.maximum(inside, 0) + each[:, None]
        origin[:, end] = begin[total.argmin(axis=1)]
        cost[:, end] = total.min(axis=1)
    runs = []
    for row in origin:
        starts, end = [], n
        while end:
            end = int(row[end])
            starts.insert(0, end)
        runs.append(starts)
    return runs


def add_runs(packed: DataFrame, x: str) -> DataFrame:
    """``packed`` with the first months (from 0) of the runs of array ``x`` as array ``runs``.

    Series of equal length are divided together; empty ones have no runs.
    """
    ensure_package_on_workers(packed.sparkSession)
    at = packed.columns.index(x)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series = batch.column(at)
            lengths = np.array([len(v) if v.is_valid else 0 for v in series], int)
            runs: list[list[int]] = [[] for _ in lengths]
            for n in np.unique(lengths[lengths > 0]):
                rows = np.flatnonzero(lengths == n)
                for i, found in zip(rows, best_runs(np.array(series.take(pa.array(rows)).flatten(), float).reshape(-1, n))):
                    runs[i] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(runs, pa.list_(pa.int32()))], [*batch.schema.names, "runs"])

    return packed.mapInArrow(run, T.StructType([*packed.schema.fields, T.StructField("runs", T.ArrayType(T.IntegerType()))]))
