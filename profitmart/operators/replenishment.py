"""What to move between stores and what to order, from stock and recent sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitmart.functions.dates import Calendar
from profitmart.operators import costing
from profitmart.operators.purchasing import vendor_lead_times
from profitmart.sources.tables import SourceTables

RECENT_DAYS = 28


def recent(day: Column, calendar: Calendar) -> Column:
    """Whether a day is among the calendar's last four weeks."""
    return day.between(F.lit(calendar.end - dt.timedelta(days=RECENT_DAYS - 1)), F.lit(calendar.end))


def units(column: str) -> Column:
    return F.coalesce(F.sum(F.col(column).cast("bigint")), F.lit(0))


def stock_and_sales(src: SourceTables, calendar: Calendar) -> DataFrame:
    """Closing stock (``on_hand``) and the last four weeks' sales (``sold``) per store and product.

    Only stores with closing stock appear. Both sides are summed before they meet.
    """
    keys = ["Store", "Brand"]
    stock = src.closing_stock.dropna(subset=keys).groupBy(*keys).agg(units("onHand").alias("on_hand"))
    stores = src.closing_stock.select("Store").dropna().distinct()
    sales = src.store_sales.where(recent(F.col("SalesDate"), calendar)).dropna(subset=keys).groupBy(*keys)
    sold = sales.agg(units("SalesQuantity").alias("sold")).join(stores, "Store", "left_semi")
    return stock.join(sold, keys, "full_outer").fillna(0, ["on_hand", "sold"])


def stock_transfer_plan(src: SourceTables, calendar: Calendar) -> DataFrame:
    """Units of each product to send from stores with more than they need to stores with less.

    A store needs what it sold in the last four weeks. Surplus units are laid
    end to end, largest surplus first, and missing units likewise. Every end of
    a store's run on either line starts a new transfer, so sorting the ends
    gives the plan without pairing stores.
    """
    stock, need = (F.greatest(F.col(name), F.lit(0)) for name in ("on_hand", "sold"))
    left = stock_and_sales(src, calendar).select("Brand", "Store", (stock - need).alias("left")).where("left != 0")
    amount, gives = F.abs("left"), F.col("left") > 0
    in_line = Window.partitionBy("Brand", gives).orderBy(amount.desc(), "Store").rowsBetween(Window.unboundedPreceding, 0)
    ends = left.select(
        "Brand",
        F.sum(amount).over(in_line).alias("end"),
        F.when(gives, F.col("Store")).alias("giver"),
        F.when(~gives, F.col("Store")).alias("taker"),
    )
    by_end = Window.partitionBy("Brand").orderBy("end", F.col("giver").isNull())
    onwards = by_end.rowsBetween(0, Window.unboundedFollowing)
    moves = ends.select(
        "Brand",
        F.first("giver", ignorenulls=True).over(onwards).alias("from_store"),
        F.first("taker", ignorenulls=True).over(onwards).alias("to_store"),
        (F.col("end") - F.lag("end", 1, 0).over(by_end)).alias("units"),
    )
    return moves.where("units > 0").dropna()


def open_orders(src: SourceTables, calendar: Calendar) -> DataFrame:
    """Units ordered in the last four weeks and not received by the calendar's end, per store and product."""
    keys = ["PONumber", "Store", "Brand"]
    ordered = src.table("order_lines").distinct().where(recent(F.col("PODate"), calendar)).dropna(subset=keys)
    received = src.purchase_lines.distinct().where((F.col("Quantity") > 0) & (F.col("ReceivingDate") <= F.lit(calendar.end)))
    by_order = ordered.groupBy(*keys).agg(units("OrderedQuantity").alias("ordered")).join(
        received.groupBy(*keys).agg(units("Quantity").alias("received")), keys, "left"
    )
    due = F.greatest(F.col("ordered") - F.coalesce("received", F.lit(0)), F.lit(0))
    return by_order.groupBy("Store", "Brand").agg(F.sum(due).alias("on_order"))


def purchase_plan(src: SourceTables, calendar: Calendar) -> DataFrame:
    """What each store should order of each product at the calendar's end.

    Sales go on as in the last four weeks. An order must cover four weeks and
    the vendor's usual time to deliver, less what is in stock or on its way.
    """
    lead = vendor_lead_times(src.purchase_lines).select(
        "VendorNumber", F.greatest(F.ceil("avg_lead_days"), F.lit(0)).cast("int").alias("lead_days")
    )
    catalog = src.price_catalog.groupBy("Brand").agg(F.min("VendorNumber").alias("VendorNumber"))
    products = catalog.join(lead, "VendorNumber", "left").join(costing.catalog_cost(src.price_catalog), "Brand", "left")
    known = (
        stock_and_sales(src, calendar)
        .join(open_orders(src, calendar), ["Store", "Brand"], "left")
        .join(products, "Brand", "left")
        .fillna(0, ["on_order", "lead_days"])
    )
    # In 28ths of a unit, so that the need is exact before it is rounded up.
    missing = F.col("sold") * (F.col("lead_days") + RECENT_DAYS) - RECENT_DAYS * (F.col("on_hand") + F.col("on_order"))
    order = known.withColumn("missing", missing).where("missing > 0")
    order = order.withColumn("order_units", F.expr(f"(missing + {RECENT_DAYS - 1}) div {RECENT_DAYS}"))
    return order.select(
        "Store",
        "Brand",
        "VendorNumber",
        F.col("sold").alias("recent_units"),
        "on_hand",
        "on_order",
        "lead_days",
        "order_units",
        (F.col("order_units") * F.col("list_cost")).alias("order_cost"),
    )
