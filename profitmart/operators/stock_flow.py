"""Stock over time: days out of stock, and profit with the oldest units sold first.

Movements are summed per item and day before any window, so a window holds at
most a year of days (or the prices paid on them) of one item.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitmart.functions.dates import Calendar
from profitmart.functions.money import money_sum
from profitmart.functions.text import trim_ws
from profitmart.operators import costing
from profitmart.sources.tables import SourceTables


def stock_runs(src: SourceTables, calendar: Calendar) -> DataFrame:
    """Each item's days, cut after every unbroken run of days with stock at or below zero.

    ``days`` counts all days of a part and ``out_days`` those without stock, which
    end it; the first of them is ``first_out_date``. ``units`` is the change in stock.
    """
    item = trim_ws("InventoryId").alias("InventoryId")
    first_day = F.lit(calendar.start)
    opening = src.opening_stock.select(item, first_day.alias("day"), F.coalesce("onHand", F.lit(0)).alias("units"))
    received = src.purchase_lines.where((F.col("Quantity") > 0) & calendar.contains(F.col("ReceivingDate")))
    sold = src.store_sales.where(F.col("SalesQuantity").isNotNull() & calendar.contains(F.col("SalesDate")))
    moves = opening.union(received.select(item, "ReceivingDate", "Quantity")).union(
        sold.select(item, "SalesDate", F.negative("SalesQuantity"))
    )
    daily = moves.where(F.col("InventoryId").isNotNull()).groupBy("InventoryId", "day").agg(
        F.sum(F.col("units").cast("bigint")).alias("units")
    )
    by_day = Window.partitionBy("InventoryId").orderBy("day")
    until = F.coalesce(F.lead("day").over(by_day), F.lit(calendar.end + dt.timedelta(days=1)))
    # The stock stays the same until the next day with a movement.
    spans = daily.select(
        "InventoryId",
        "day",
        "units",
        F.sum("units").over(by_day).alias("stock"),
        F.datediff(until, F.col("day")).alias("days"),
    )
    out = F.col("stock") <= 0
    # Spans without stock belong to the last span before them that had some.
    return spans.withColumn("run", F.count_if(~out).over(by_day)).groupBy("InventoryId", "run").agg(
        F.sum("days").alias("days"),
        F.coalesce(F.sum(F.when(out, F.col("days"))), F.lit(0)).alias("out_days"),
        F.min(F.when(out, F.col("day"))).alias("first_out_date"),
        F.sum("units").alias("units"),
    )


def stockout_days_by_item(src: SourceTables, calendar: Calendar) -> DataFrame:
    """Days with stock at or below zero per item, from opening stock, receipts and sales."""
    return stock_runs(src, calendar).groupBy("InventoryId").agg(
        F.sum("days").cast("int").alias("days_tracked"),
        F.sum("out_days").cast("int").alias("out_days"),
        F.max("out_days").cast("int").alias("longest_out_days"),
        F.min("first_out_date").alias("first_out_date"),
        F.sum("units").alias("end_stock"),
    )


def in_blocks(rows: DataFrame, start: str, end: str, calendar: Calendar) -> DataFrame:
    """Repeat each interval of days for every four-week ``block`` that it touches; ``first_block`` is the earliest."""
    first, last = (F.floor(F.datediff(F.col(day), F.lit(calendar.start)) / 28) for day in (start, end))
    return rows.withColumn("first_block", first).withColumn("block", F.explode(F.sequence("first_block", last)))


def stockouts_during_orders(src: SourceTables, calendar: Calendar) -> DataFrame:
    """Each stock-out with each order of the item that was under way on some of its days.

    An order is under way from its date to the day before its first receipt, or
    without end. Both sides are cut into blocks of four weeks, so that only
    intervals close to each other meet; a pair counts in the first block that
    both touch.
    """
    item = trim_ws("InventoryId").alias("InventoryId")
    outs = stock_runs(src, calendar).where("out_days > 0").select(
        "InventoryId",
        F.col("first_out_date").alias("out_from"),
        F.date_add("first_out_date", (F.col("out_days") - 1).cast("int")).alias("out_to"),
    )
    keys = ["InventoryId", "PONumber"]
    ordered = src.table("order_lines").where(F.col("OrderedQuantity") > 0).select(item, "PONumber", "PODate").dropna()
    received = src.purchase_lines.where(F.col("Quantity") > 0).select(item, "PONumber", "ReceivingDate").dropna()
    orders = ordered.groupBy(*keys).agg(F.min("PODate").alias("ordered_on")).join(
        received.groupBy(*keys).agg(F.min("ReceivingDate").alias("received_on")), keys, "left"
    )
    first, last = F.lit(calendar.start), F.lit(calendar.end)
    orders = orders.withColumns({
        "since": F.greatest("ordered_on", first),
        "until": F.least(F.coalesce(F.date_sub("received_on", 1), last), last),
    }).where("since <= until")
    met = in_blocks(outs, "out_from", "out_to", calendar).withColumnRenamed("first_block", "out_block").join(
        in_blocks(orders, "since", "until", calendar), ["InventoryId", "block"]
    )
    days = F.datediff(F.least("out_to", "until"), F.greatest("out_from", "since")) + 1
    return met.where(F.col("block") == F.greatest("out_block", "first_block")).withColumn("overlap_days", days).select(
        "InventoryId", "out_from", "out_to", "PONumber", "ordered_on", "received_on", "overlap_days"
    ).where("overlap_days > 0")


def fifo_profit_by_item(src: SourceTables, calendar: Calendar) -> DataFrame:
    """Net profit per sold item when its units are costed from the oldest supply on.

    Opening stock comes first, at its product's mean list cost, then receipts by
    day; within each, the cheaper units. Units without a cost are no supply.
    """
    item = trim_ws("InventoryId").alias("InventoryId")
    lines = src.store_sales.where(calendar.contains(F.col("SalesDate")) & ~costing.zero_price_flag())
    sold = lines.select(item, "SalesQuantity", "SalesDollars", "ExciseTax").where(F.col("InventoryId").isNotNull())
    sold = sold.groupBy("InventoryId").agg(
        F.coalesce(F.sum(F.col("SalesQuantity").cast("bigint")), F.lit(0)).alias("units_sold"),
        F.coalesce(money_sum(F.col("SalesDollars") - F.col("ExciseTax")), F.lit(0.0)).alias("revenue_net"),
    )
    opening = (
        src.opening_stock.where(F.col("onHand") > 0)
        .join(costing.catalog_cost(src.price_catalog), "Brand")
        .select(item, F.lit(None).cast("date").alias("day"), F.col("list_cost").alias("cost"), F.col("onHand").alias("units"))
    )
    received = src.purchase_lines.where((F.col("Quantity") > 0) & calendar.contains(F.col("ReceivingDate")))
    supply = (
        opening.union(received.select(item, "ReceivingDate", "PurchasePrice", "Quantity"))
        .where(F.col("cost").isNotNull())
        .groupBy("InventoryId", "day", "cost")
        .agg(F.sum(F.col("units").cast("bigint")).alias("units"))
    )
    oldest_first = Window.partitionBy("InventoryId").orderBy(F.col("day").asc_nulls_first(), "cost")
    before = F.sum("units").over(oldest_first) - F.col("units")
    used = F.greatest(F.least(F.col("units_sold") - F.col("before"), F.col("units")), F.lit(0))
    costs = (
        supply.withColumn("before", before)
        .join(sold.select("InventoryId", "units_sold"), "InventoryId")
        .groupBy("InventoryId")
        .agg(money_sum(used * F.col("cost")).alias("fifo_cost"), F.sum("units").alias("supplied"))
    )
    missing = F.greatest(F.col("units_sold") - F.coalesce("supplied", F.lit(0)), F.lit(0))
    out = sold.join(costs, "InventoryId", "left").select(
        "InventoryId",
        "units_sold",
        "revenue_net",
        F.coalesce("fifo_cost", F.lit(0.0)).alias("fifo_cost"),
        missing.alias("uncosted_units"),
    )
    profit = F.when(F.col("uncosted_units") == 0, F.col("revenue_net") - F.col("fifo_cost"))
    return out.withColumn("profit_fifo", profit)
