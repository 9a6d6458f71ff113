"""Bursts of returns per store, found in the arriving sale lines.

Returns are few among the lines, so all different ones are stored as they
arrive, the late ones too. A burst is a run of a store's returns in which no
day is missing. It can no longer grow once a return of the day after it would
be late, and is then written once for those who act on it. The report reads the
stored returns, so it does not depend on how the stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitmart.functions.dates import day_start_micros
from profitmart.functions.money import money_sum
from profitmart.session import path_exists
from profitmart.sources.schemas import TABLE_DDL
from profitmart.streaming import sales_stream as ss

MIN_RETURNS = 3


def returns(lines: DataFrame) -> DataFrame:
    """Sale lines that are returns and have a store and a date."""
    return lines.where((F.col("SalesQuantity") < 0) & F.col("Store").isNotNull() & F.col("SalesDate").isNotNull())


def bursts(returned: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """One row per run of returns without a missing day; returns that came too late don't count.

    They are summed per store and day before any window.
    """
    days = returned.where(~ss.is_late()).groupBy("Store", "SalesDate").agg(
        F.count("*").alias("lines"),
        F.sum(-F.col("SalesQuantity").cast("bigint")).alias("units"),
        money_sum(-F.col("SalesDollars")).alias("value"),
    )
    by_day = Window.partitionBy("Store").orderBy("SalesDate")
    # In an unbroken run the date and the row number grow alike.
    run = F.date_sub("SalesDate", F.row_number().over(by_day))
    runs = days.withColumn("run", run).groupBy("Store", "run").agg(
        F.min("SalesDate").alias("burst_start"),
        F.max("SalesDate").alias("burst_end"),
        F.sum("lines").alias("return_lines"),
        F.sum("units").alias("units_returned"),
        money_sum("value").alias("value_returned"),
    )
    return runs.where(F.col("return_lines") >= min_returns).drop("run")


def late_returns(returned: DataFrame) -> DataFrame:
    """How many returns of each store came too late to count."""
    return returned.where(ss.is_late()).groupBy("Store").agg(F.count("*").alias("late_returns"))


def stored_returns(spark: SparkSession, out: str, schema) -> DataFrame:
    """All different returns that have arrived."""
    if not path_exists(spark, f"{out}/table"):
        return spark.createDataFrame([], schema)
    return ss.stored_lines(spark, f"{out}/table", schema).select(*schema.names)


def run_return_bursts(
    spark: SparkSession, sales_path: str, out: str, max_files: int | None = None, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Take in what has arrived, write the bursts that are over since to ``final``, and report all bursts.

    A return that a file brings out of order, after its burst was written,
    still counts in the report.
    """
    lines = ss.read_stream(spark, sales_path, TABLE_DDL["store_sales"], max_files)
    ss.append_new_lines(returns(lines), out, f"{out}/checkpoint")
    stored = stored_returns(spark, out, lines.schema)
    found = bursts(stored, min_returns)
    latest = stored.agg(F.max(F.unix_micros("ArrivedAt"))).first()[0]
    if latest is not None:
        # A return dated the day after the burst would come too late from now on.
        over = day_start_micros(F.col("burst_end"), ss.LATE_AFTER_DAYS + 1) <= latest
        same = (
            (F.col("Store") == F.col("known_Store"))
            & (F.col("burst_start") <= F.col("known_burst_end"))
            & (F.col("burst_end") >= F.col("known_burst_start"))
        )
        ss.write_final(found.where(over), f"{out}/final", latest, same)
    return found
