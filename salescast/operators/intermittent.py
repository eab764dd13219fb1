"""Forecasts for demand that comes only in some months.

Method of Teunter, Syntetos and Babai (2011): the size of a month with sales and
the probability of one are smoothed apart. The probability moves in every month,
so the forecast fades once an item stops selling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def intermittent_forecast(y: Column, alpha: float = 0.1, beta: float = 0.2) -> Column:
    """Units per month to expect after the series ``y``; 0 without a month above zero, null for an empty series.

    ``alpha`` moves the size, ``beta`` the probability. Both start as the mean
    of the months with sales and their share of all months.
    """
    active = F.filter(y, lambda v: v > 0)
    total = F.aggregate(active, F.lit(0.0), lambda acc, v: acc + v)
    start = F.struct((total / F.size(active)).alias("z"), (F.size(active) / F.size(y)).alias("p"))

    def step(acc: Column, v: Column) -> Column:
        sold = v > 0
        return F.struct(
            F.when(sold, acc["z"] + alpha * (v - acc["z"])).otherwise(acc["z"]).alias("z"),
            (acc["p"] + beta * (sold.cast("double") - acc["p"])).alias("p"),
        )

    return F.when(F.size(active) > 0, F.aggregate(y, start, step, lambda acc: acc["p"] * acc["z"])).when(F.size(y) > 0, 0.0)
