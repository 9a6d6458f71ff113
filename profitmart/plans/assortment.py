"""Distinct items sold in any scope, from stored daily sketches.

Each batch of arriving sale lines leaves one Theta sketch of its items per store
and sale day. A question about any stores and dates merges the sketches that it
covers and reads no sale lines. Merging a sketch twice changes nothing, so late
and repeated lines need no special care, and no batch rewrites an earlier one.

Lines without a store, date or item are left out. A count is exact while a scope
has fewer items than a sketch has entries; beyond, its relative standard error
is about ``1 / sqrt(entries)``, 1.1 % by default.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitmart.functions.text import trim_ws
from profitmart.plans.arrivals import ArrivalBatches

#: Entries of a sketch, as a power of two; a full one takes 64 KB.
LG_ENTRIES = 13


def daily_sketches(sales: DataFrame, lg_entries: int = LG_ENTRIES) -> DataFrame:
    """One sketch of the (trimmed) items sold per store and day."""
    sold = sales.select(F.col("Store").alias("store"), F.col("SalesDate").alias("day"), trim_ws("InventoryId").alias("item"))
    return sold.dropna().groupBy("store", "day").agg(F.theta_sketch_agg("item", lg_entries).alias("sketch"))


def merged_items(lg_entries: int = LG_ENTRIES) -> Column:
    """The estimated number of distinct items over a group's sketches."""
    return F.theta_sketch_estimate(F.theta_union_agg("sketch", lg_entries)).alias("distinct_items")


class DailyAssortment(ArrivalBatches):
    """Keeps the daily sketches current under ``root`` as sale lines arrive."""

    def __init__(self, spark: SparkSession, sales: DataFrame, root: str):
        super().__init__(spark, root, buckets=1)
        self.sales = sales

    def arriving(self) -> list[DataFrame]:
        return [self.sales]

    def apply(self, batch: int, new: Column) -> list[int]:
        self.store(daily_sketches(self.sales.where(new)), "sketches", batch, "store")
        return [0]

    def sketches(self) -> DataFrame:
        """The sketches of all recorded batches; a day with late lines has several."""
        stored = self.spark.read.schema("store int, day date, sketch binary, batch int").parquet(f"{self.root}/sketches")
        return stored.where(F.col("batch") <= len(self.committed())).drop("batch")

    def distinct_items(
        self, stores: Collection[int] | None = None, dates: tuple[dt.date, dt.date] | None = None
    ) -> DataFrame:
        """One row with the distinct items that the given stores sold on the given days, both ends included."""
        chosen = self.sketches()
        if stores is not None:
            chosen = chosen.where(F.col("store").isin(list(stores)))
        if dates is not None:
            chosen = chosen.where(F.col("day").between(*dates))
        return chosen.agg(F.coalesce(merged_items(), F.lit(0)).alias("distinct_items"))

    def by_store_and_month(self) -> DataFrame:
        """Distinct items per store and month, per store, per month and in all; NULL stands for all."""
        months = self.sketches().withColumn("month", F.trunc("day", "month"))
        return months.cube("store", "month").agg(merged_items())
