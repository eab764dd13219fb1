"""Monthly series: regular calendars, splits, positions and moving averages.

Series are short (months), while their number grows with the data. The
package therefore keeps a *packed* frame with one row per series::

    keys..., start date, n int, y array<double>, filled array<boolean>

built by one ``groupBy(keys)`` over the item-month aggregate (at most one
row per series and month reaches that shuffle). Everything downstream --
splits, moving averages and all model fits -- is a projection of packed
rows, so it runs without another shuffle and scales with the number of
series. ``unpack`` turns a packed frame back into the long frame
``keys..., ds, y, is_filled``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescast.functions.columns import months_between_starts


def _date_lit(d: str | dt.date | None) -> Column | None:
    if d is None:
        return None
    if isinstance(d, str):
        d = dt.date.fromisoformat(d if len(d) > 7 else d + "-01")
    return F.lit(d.replace(day=1))


def pack_series(
    monthly: DataFrame,
    keys: list[str],
    end: str | dt.date | None = None,
    start: str | dt.date | None = None,
    value: str = "units",
) -> DataFrame:
    """Regular monthly series, one packed row per series.

    ``monthly`` holds ``keys..., ds, <value>`` with at most one row per
    series and month. A series runs from its first month (or ``start`` when
    given, for a common calendar) to ``end`` (default: the last month
    present in ``monthly``). Months without a row get 0 and a true
    ``filled`` flag. Months outside the span are ignored.
    """
    end_col = _date_lit(end)
    if end_col is None:
        end_value = monthly.agg(F.max("ds")).first()[0]
        end_col = F.lit(end_value)
    cells = monthly.select(*keys, "ds", F.col(value).cast("double").alias("v"))
    if start is not None:
        cells = cells.where(F.col("ds") >= _date_lit(start))
    cells = cells.where(F.col("ds") <= end_col)
    grouped = cells.groupBy(*keys).agg(
        (F.min("ds") if start is None else _date_lit(start)).alias("start"),
        F.map_from_entries(F.collect_list(F.struct("ds", "v"))).alias("cells"),
    )
    n = months_between_starts(end_col, F.col("start")) + 1
    idx = F.sequence(F.lit(0), n - 1)

    def month_at(i: Column) -> Column:
        return F.add_months(F.col("start"), i)

    return grouped.select(
        *keys,
        "start",
        n.cast("int").alias("n"),
        F.transform(idx, lambda i: F.coalesce(F.try_element_at(F.col("cells"), month_at(i)), F.lit(0.0))).alias("y"),
        F.transform(idx, lambda i: F.try_element_at(F.col("cells"), month_at(i)).isNull()).alias("filled"),
    ).where(F.col("n") > 0)


def spread(packed: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition packed series by key ahead of model fitting.

    Packed rows are small in bytes but costly to fit, so adaptive execution
    would merge them into very few tasks. An explicit partition count keeps
    every core busy: by default twice the cluster's default parallelism.
    """
    if partitions is None:
        partitions = max(2 * packed.sparkSession.sparkContext.defaultParallelism, 2)
    return packed.repartition(partitions, *keys)


def unpack_series(packed: DataFrame, keys: list[str], arrays: dict[str, str] | None = None) -> DataFrame:
    """Long frame from packed rows: ``keys..., ds, <arrays>``.

    ``arrays`` maps output column names to packed array columns of length
    ``n``; by default ``y`` and ``filled`` (as ``is_filled``).
    """
    arrays = arrays or {"y": "y", "is_filled": "filled"}
    names = list(arrays)
    zipped = F.arrays_zip(*[F.col(arrays[k]).alias(k) for k in names])
    exploded = packed.select(*keys, "start", F.posexplode(zipped).alias("pos", "cell"))
    return exploded.select(
        *keys,
        F.add_months(F.col("start"), F.col("pos")).alias("ds"),
        *[F.col("cell")[k].alias(k) for k in names],
    )


def train_length(cutoff: str | dt.date) -> Column:
    """Training months of a packed row: months from ``start`` to ``cutoff``."""
    months = months_between_starts(_date_lit(cutoff), F.col("start")) + 1
    return F.least(F.greatest(months, F.lit(0)), F.col("n")).cast("int")


def with_split(packed: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Add ``n_train`` and the training array ``y_train`` to packed rows."""
    n_train = train_length(cutoff)
    return packed.withColumn("n_train", n_train).withColumn(
        "y_train",
        F.when(F.col("n_train") > 0, F.slice(F.col("y"), F.lit(1), F.col("n_train"))).otherwise(
            F.array().cast("array<double>")
        ),
    )


def train_test_split(packed: DataFrame, keys: list[str], cutoff: str | dt.date = "2021-09") -> DataFrame:
    """Long series labelled 'train' on or before the cutoff month, else 'test'."""
    labelled = packed.withColumn("n_train", train_length(cutoff)).withColumn(
        "split",
        F.transform(
            F.sequence(F.lit(1), F.col("n")),
            lambda t: F.when(t <= F.col("n_train"), F.lit("train")).otherwise(F.lit("test")),
        ),
    )
    return unpack_series(labelled, keys, {"y": "y", "split": "split"})


def split_lengths(packed: DataFrame, keys: list[str], cutoff: str | dt.date = "2021-09") -> DataFrame:
    """Total, training and test length per series."""
    n_train = train_length(cutoff)
    return packed.select(
        *keys,
        F.col("n").alias("n_total"),
        n_train.alias("n_train"),
        (F.col("n") - n_train).cast("int").alias("n_test"),
    )


def centred_average(y: Column, n: Column, order: int) -> Column:
    """Centred moving average of order ``order`` over a packed array.

    Odd orders average ``order`` values centred on each month; even orders
    average ``order + 1`` values with half weight on both ends (a 2 x order
    average). Positions whose window reaches outside the series are null.
    """
    if order < 1:
        raise ValueError("order must be positive")
    half = order // 2
    if order % 2 == 1:
        weights = [1.0 / order] * order
    else:
        weights = [0.5 / order] + [1.0 / order] * (order - 1) + [0.5 / order]
    offsets = list(range(-half, half + 1))

    def at(t: Column) -> Column:
        total = F.lit(0.0)
        for off, w in zip(offsets, weights):
            total = total + F.lit(w) * F.try_element_at(y, t + F.lit(off))
        return F.when((t - F.lit(half) >= 1) & (t + F.lit(half) <= n), total)

    return F.transform(F.sequence(F.lit(1), n), at)


def moving_average(packed: DataFrame, keys: list[str], order: int = 3) -> DataFrame:
    """Long series with its centred moving average: ``keys..., ds, y, ma``."""
    with_ma = packed.withColumn("ma", centred_average(F.col("y"), F.col("n"), order))
    return unpack_series(with_ma, keys, {"y": "y", "ma": "ma"})


def series_positions(item_months: DataFrame, keys: list[str], value: str = "units") -> DataFrame:
    """Observed months of each series numbered in time order from 1.

    The window is partitioned by the series keys; one partition holds one
    short series, so no window runs over the whole table.
    """
    order = Window.partitionBy(*keys).orderBy("ds")
    return item_months.select(
        *keys,
        "ds",
        F.row_number().over(order).cast("int").alias("t"),
        F.col(value).cast("long").alias("units"),
    )


def series_head(item_months: DataFrame, keys: list[str], n: int = 6, value: str = "units") -> DataFrame:
    """First ``n`` observed months of each series (all if fewer)."""
    return series_positions(item_months, keys, value).where(F.col("t") <= n)
