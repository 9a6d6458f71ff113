"""Levels of a product's demand over the year, and when it moved from one to the next."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitmart.functions.dates import Calendar

#: Days of the shortest level.
LEAST_DAYS = 28
#: What a cut costs, in daily variances.
CUT_PRICE = 12
#: Costs that differ by less than this share are equal.
SAME = 1e-9


def best_cuts(units: np.ndarray) -> list[int]:
    """Days on which a new level starts, for the division into levels that costs least.

    A level costs the squared differences of its days from its mean. Found from
    the end: the best division from a day on takes the best first level, given
    the best division of the days after it. Of equal costs fewer cuts win, then
    earlier ones.
    """
    n = len(units)
    x = (units - units.sum() // n).astype(float)
    sums, squares = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x**2)]
    price = CUT_PRICE * (squares[n] - sums[n] ** 2 / n) / n
    cost, cuts, following = np.zeros(n + 1), np.full(n + 1, -1), np.zeros(n + 1, int)
    for start in range(n - min(LEAST_DAYS, n), -1, -1):
        ends = np.r_[start + LEAST_DAYS : n - LEAST_DAYS + 1, n]
        level = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = level + cost[ends] + price * (ends < n)
        equal = np.flatnonzero(total <= total.min() * (1 + SAME) + SAME)
        chosen = equal[np.argmin(cuts[ends[equal]])]
        cost[start], cuts[start], following[start] = total[chosen], cuts[ends[chosen]] + 1, ends[chosen]
    out, day = [], following[0]
    while day < n:
        out.append(int(day))
        day = following[day]
    return out


def product_demand_levels(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """One row per product and level: its first and last day and its mean units per day.

    Sales are summed per product and day first, so a task holds one number per
    day of the calendar for each of its products.
    """
    days = calendar.days

    @F.arrow_udf("array<struct<first: int, last: int, mean: double>>")
    def levels(sold: pa.Array) -> pa.Array:
        out = []
        for product in sold.to_pylist():
            units = np.zeros(days, np.int64)
            for day in product:
                units[day["day"]] = day["units"]
            edges = [0, *best_cuts(units), days]
            out.append([
                {"first": a, "last": b - 1, "mean": float(units[a:b].sum() / (b - a))} for a, b in zip(edges, edges[1:])
            ])
        return pa.array(out, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("mean", pa.float64())])))

    daily = (
        sales.where(F.col("Brand").isNotNull() & calendar.contains(F.col("SalesDate")))
        .groupBy("Brand", calendar.date_id(F.col("SalesDate")).alias("day"))
        .agg(F.coalesce(F.sum(F.col("SalesQuantity").cast("bigint")), F.lit(0)).alias("units"))
    )
    found = daily.groupBy("Brand").agg(F.collect_list(F.struct("day", "units")).alias("sold"))
    return found.select("Brand", F.explode(levels("sold")).alias("level")).select(
        "Brand",
        calendar.date_of_id(F.col("level.first")).alias("from_date"),
        calendar.date_of_id(F.col("level.last")).alias("to_date"),
        F.col("level.mean").alias("units_per_day"),
    )
