"""Profit at the unit cost that was known at a point in time.

An item's cost on a day is the average of what it had received by then. Its
receipts are summed per day first, and only the days that are asked for join
them, so the running sums are over at most a row per item and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitmart.functions.dates import Calendar, utc_date
from profitmart.functions.money import micros_sum, money_sum
from profitmart.functions.text import trim_ws
from profitmart.operators import costing
from profitmart.sources.tables import SourceTables

#: A day after all others, for costs that take every receipt.
LAST_DAY = dt.date(9999, 12, 31)


def receipts_by_day(purchases: DataFrame, day: Column) -> DataFrame:
    """Money spent (in millionths) and units received per item and day, over lines with Quantity > 0."""
    lines = purchases.where(F.col("Quantity") > 0).select(
        trim_ws("InventoryId").alias("InventoryId"), day.alias("day"), "Quantity", "PurchasePrice"
    )
    return lines.dropna(subset=["InventoryId", "day"]).groupBy("InventoryId", "day").agg(
        micros_sum(F.col("PurchasePrice") * F.col("Quantity")).alias("spent"),
        F.sum(F.col("Quantity").cast("bigint")).alias("units"),
    )


def cost_as_of(receipts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Average purchase cost of each wanted item up to and including its day; NULL without receipts by then."""
    asked = wanted.dropna().distinct().select(
        "InventoryId",
        "day",
        F.lit(None).cast(receipts.schema["spent"].dataType).alias("spent"),
        F.lit(None).cast("bigint").alias("units"),
        F.lit(True).alias("asked"),
    )
    days = receipts.withColumn("asked", F.lit(False)).unionByName(asked).groupBy("InventoryId", "day").agg(
        F.sum("spent").alias("spent"), F.sum("units").alias("units"), F.max("asked").alias("asked")
    )
    so_far = Window.partitionBy("InventoryId").orderBy("day")
    cost = costing.purchase_cost(F.sum("spent").over(so_far), F.sum("units").over(so_far))
    return days.select("InventoryId", "day", cost.alias("purchase_cost"), "asked").where("asked").drop("asked")


def profit_at_daily_cost(src: SourceTables) -> DataFrame:
    """Net profit of every sale line at the average cost of its item's receipts up to the day of sale.

    Without such a receipt the product's mean list cost counts. A line without
    an item has neither cost nor source.
    """
    item = F.col("InventoryId")
    lines = src.store_sales.select(
        trim_ws("InventoryId").alias("InventoryId"), "Store", "Brand", "SalesDate", "SalesQuantity", "SalesDollars", "ExciseTax"
    )
    costs = cost_as_of(
        receipts_by_day(src.purchase_lines, F.col("ReceivingDate")), lines.select("InventoryId", F.col("SalesDate").alias("day"))
    ).withColumnRenamed("day", "SalesDate")
    known = lines.join(costs, ["InventoryId", "SalesDate"], "left").join(
        costing.catalog_cost(src.price_catalog), "Brand", "left"
    )
    origin = F.coalesce(*(F.when(F.col(cost).isNotNull(), name) for name, cost in costing.COSTS), F.lit(costing.COST_MISSING))
    costed = known.withColumns({
        "cost_unit": F.when(item.isNotNull(), F.coalesce(*(cost for _, cost in costing.COSTS))),
        "cost_source": F.when(item.isNotNull(), origin),
        "revenue_net": F.col("SalesDollars") - F.col("ExciseTax"),
    })
    return costed.select(
        "InventoryId",
        "Store",
        "Brand",
        "SalesDate",
        "SalesQuantity",
        "cost_unit",
        "cost_source",
        "revenue_net",
        (F.col("revenue_net") - F.col("cost_unit") * F.col("SalesQuantity")).alias("profit_net"),
    )


def month_close_restatement(src: SourceTables, calendar: Calendar) -> DataFrame:
    """Revenue and profit of each month as known when it was closed, and as known now.

    A month is closed when the next one begins (UTC). Lines that arrived later
    are missing from its report, and so are purchases, which moves unit costs.
    Lines are summed per item and month before any cost is joined, so an item
    that sells a lot needs no task of its own.
    """
    always = F.lit(LAST_DAY)
    month = F.last_day("SalesDate")
    revenue = F.col("SalesDollars") - F.col("ExciseTax")
    lines = src.store_sales.where(calendar.contains(F.col("SalesDate"))).select(
        trim_ws("InventoryId").alias("InventoryId"),
        month.alias("month_end"),
        (utc_date(F.col("ArrivedAt")) > month).alias("late"),
        "SalesQuantity",
        revenue.alias("revenue"),
        costing.zero_price_flag().alias("zero_price"),
    )
    both_known = F.col("revenue").isNotNull() & F.col("SalesQuantity").isNotNull()
    sums = lines.where(~F.col("zero_price") & F.col("InventoryId").isNotNull()).groupBy("InventoryId", "month_end", "late").agg(
        money_sum("revenue").alias("revenue"),
        money_sum(F.when(both_known, F.col("revenue"))).alias("costed_revenue"),
        F.sum(F.when(both_known, F.col("SalesQuantity").cast("bigint"))).alias("costed_units"),
    )
    at_close = sums.where(~F.col("late")).withColumn("day", F.col("month_end"))
    asked = at_close.select("InventoryId", "day").union(sums.select("InventoryId", always))
    products = src.store_sales.groupBy(trim_ws("InventoryId").alias("InventoryId"), "Brand").agg(
        utc_date(F.min("ArrivedAt")).alias("first_sold")
    )
    costs = (
        cost_as_of(receipts_by_day(src.purchase_lines, utc_date(F.col("ArrivedAt"))), asked)
        .join(products, "InventoryId")
        .where(F.col("first_sold") <= F.col("day"))
        .join(costing.catalog_cost(src.price_catalog), "Brand", "left")
        .select("InventoryId", "day", F.coalesce(*(cost for _, cost in costing.COSTS)).alias("cost_unit"))
        .where(F.col("cost_unit").isNotNull())
    )
    stated = at_close.unionByName(sums.withColumn("day", always)).join(costs, ["InventoryId", "day"])
    now, late = F.col("day") == always, F.col("late")
    profit = F.col("costed_revenue") - F.col("cost_unit") * F.col("costed_units")
    totals = stated.groupBy("month_end").agg(
        money_sum(F.when(~now, F.col("revenue"))).alias("revenue_reported"),
        money_sum(F.when(now, F.col("revenue"))).alias("revenue_current"),
        money_sum(F.when(~now, profit)).alias("profit_reported"),
        money_sum(F.when(now, profit)).alias("profit_current"),
        money_sum(F.when(now & late, profit)).alias("profit_late"),
    )
    counts = lines.groupBy("month_end").agg(F.count_if("late").alias("late_lines"))
    months = src.spark.range(1).select(
        F.explode(F.sequence(F.lit(calendar.start), F.lit(calendar.end), F.expr("INTERVAL 1 MONTH"))).alias("first_day")
    )
    out = months.withColumn("month_end", F.last_day("first_day")).join(counts, "month_end", "left").join(totals, "month_end", "left")
    return out.select(
        F.year("month_end").alias("year"),
        F.month("month_end").cast("tinyint").alias("month"),
        F.coalesce("late_lines", F.lit(0)).alias("late_lines"),
        *(F.coalesce(name, F.lit(0.0)).alias(name) for name in totals.columns[1:]),
    )
