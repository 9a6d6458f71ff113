"""Stock reports: reconciliation, turnover, days of supply, unsold and unstocked items.

Each report unions the per-item (or per-store) contributions of the stock
snapshots, purchases and sales into one narrow frame and aggregates it once:
one shuffle, no join between the large tables, and skewed items are reduced
map-side before they move.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitmart.functions.dates import Calendar
from profitmart.functions.money import money_sum, sql_money_sum
from profitmart.functions.text import sql_trim, trim_ws
from profitmart.sources.tables import SourceTables



def _null(kind: str):
    return F.lit(None).cast(kind)



def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def stock_reconciliation(src: SourceTables, calendar: Calendar) -> DataFrame:
    """Per item: opening + received - sold against closing stock (shrink)."""
    item = trim_ws("InventoryId").alias("item")

    def in_year(c: str):
        return F.col(c).between(F.lit(calendar.start), F.lit(calendar.end))

    cols = ["item", "o", "c", "r", "s"]
    parts = [
        src.opening_stock.select(item, F.col("onHand").cast("bigint").alias("o"), _null("bigint").alias("c"),
                                 _null("bigint").alias("r"), _null("bigint").alias("s")),
        src.closing_stock.select(item, _null("bigint").alias("o"), F.col("onHand").cast("bigint").alias("c"),
                                 _null("bigint").alias("r"), _null("bigint").alias("s")),
        src.purchase_lines.select(item, _null("bigint").alias("o"), _null("bigint").alias("c"),
                                  F.when((F.col("Quantity") > 0) & in_year("ReceivingDate"),
                                         F.col("Quantity").cast("bigint")).alias("r"),
                                  _null("bigint").alias("s")),
        src.store_sales.select(item, _null("bigint").alias("o"), _null("bigint").alias("c"), _null("bigint").alias("r"),
                               F.when(in_year("SalesDate"), F.col("SalesQuantity").cast("bigint")).alias("s")),
    ]
    per = (
        _union([p.select(*cols) for p in parts])
        .where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(
            F.sum("o").alias("opening_on_hand"),
            F.coalesce(F.sum("r"), F.lit(0).cast("bigint")).alias("received"),
            F.coalesce(F.sum("s"), F.lit(0).cast("bigint")).alias("sold"),
            F.sum("c").alias("closing_on_hand"),
        )
    )
    expected = F.coalesce(F.col("opening_on_hand"), F.lit(0).cast("bigint")) + F.col("received") - F.col("sold")
    return per.select(
        F.col("item").alias("InventoryId"),
        "opening_on_hand",
        "received",
        "sold",
        expected.alias("expected_closing"),
        "closing_on_hand",
        (expected - F.col("closing_on_hand")).alias("shrink"),
    )


def inventory_turnover_by_store(src: SourceTables, calendar: Calendar) -> DataFrame:
    """Units sold in the year over average units on hand, per stocked store."""
    in_year = F.col("SalesDate").between(F.lit(calendar.start), F.lit(calendar.end))
    parts = [
        src.opening_stock.select("Store", F.col("onHand").cast("bigint").alias("o"), _null("bigint").alias("c"),
                                 _null("bigint").alias("s"), F.lit(True).alias("stocked")),
        src.closing_stock.select("Store", _null("bigint").alias("o"), F.col("onHand").cast("bigint").alias("c"),
                                 _null("bigint").alias("s"), F.lit(True).alias("stocked")),
        src.store_sales.select("Store", _null("bigint").alias("o"), _null("bigint").alias("c"),
                               F.when(in_year, F.col("SalesQuantity").cast("bigint")).alias("s"),
                               F.lit(False).alias("stocked")),
    ]
    zero = F.lit(0).cast("bigint")
    per = (
        _union(parts)
        .where(F.col("Store").isNotNull())
        .groupBy("Store")
        .agg(
            F.max("stocked").alias("stocked"),
            F.coalesce(F.sum("o"), zero).alias("opening_units"),
            F.coalesce(F.sum("c"), zero).alias("closing_units"),
            F.coalesce(F.sum("s"), zero).alias("units_sold"),
        )
        .where(F.col("stocked"))
    )
    avg_units = (F.col("opening_units") + F.col("closing_units")) / 2.0
    return per.select(
        "Store",
        "opening_units",
        "closing_units",
        "units_sold",
        avg_units.alias("avg_units"),
        F.when(avg_units > 0, F.col("units_sold") / avg_units).alias("turnover"),
    )


def days_of_supply(src: SourceTables, calendar: Calendar, window_days: int = 28) -> DataFrame:
    """Days each closing-stock item lasts at the rate of the calendar's last four weeks."""
    first = calendar.end - dt.timedelta(days=window_days - 1)
    item = trim_ws("InventoryId").alias("item")
    recent = F.col("SalesDate").between(F.lit(first), F.lit(calendar.end))
    parts = [
        src.closing_stock.select(item, F.col("onHand").cast("bigint").alias("h"), _null("bigint").alias("u"),
                                 F.lit(True).alias("stocked")),
        src.store_sales.where(recent).select(item, _null("bigint").alias("h"), F.col("SalesQuantity").cast("bigint").alias("u"),
                                             F.lit(False).alias("stocked")),
    ]
    per = (
        _union(parts)
        .where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(
            F.max("stocked").alias("stocked"),
            F.sum("h").alias("on_hand"),
            F.coalesce(F.sum("u"), F.lit(0).cast("bigint")).alias("recent_units"),
        )
        .where(F.col("stocked") & (F.col("on_hand") > 0))
    )
    rate = F.col("recent_units") / float(window_days)
    return per.select(
        F.col("item").alias("InventoryId"),
        "on_hand",
        "recent_units",
        rate.alias("daily_rate"),
        F.when(rate > 0, F.col("on_hand") / rate).alias("days_of_supply"),
    )


def unsold_stock_items(src: SourceTables, calendar: Calendar) -> DataFrame:
    """Closing-stock items with stock but no sale in the calendar, and their shelf value."""
    item = trim_ws("InventoryId").alias("item")
    sold = (F.col("SalesQuantity") > 0) & F.col("SalesDate").between(F.lit(calendar.start), F.lit(calendar.end))
    value = F.when(F.col("onHand").isNotNull() & F.col("Price").isNotNull(), F.col("onHand") * F.col("Price"))
    parts = [
        src.closing_stock.select(item, "Store", "Brand", F.col("onHand").cast("bigint").alias("h"), value.alias("v"),
                                 F.lit(False).alias("sold")),
        src.store_sales.where(sold).select(item, F.lit(None).cast("int").alias("Store"),
                                           F.lit(None).cast("int").alias("Brand"), _null("bigint").alias("h"),
                                           _null("double").alias("v"), F.lit(True).alias("sold")),
    ]
    per = (
        _union(parts)
        .where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(
            F.max("sold").alias("sold"),
            F.min("Store").alias("Store"),
            F.min("Brand").alias("Brand"),
            F.sum("h").alias("on_hand"),
            money_sum("v").alias("stock_value"),
        )
    )
    return per.where(~F.col("sold") & (F.col("on_hand") > 0)).select(
        F.col("item").alias("InventoryId"), "Store", "Brand", "on_hand", "stock_value"
    )


def sold_but_unstocked_items(src: SourceTables) -> DataFrame:
    """Items sold but found in neither stock snapshot."""
    item = trim_ws("InventoryId").alias("item")
    stock = [
        t.select(item, F.lit(True).alias("stocked"), _null("bigint").alias("q"), _null("double").alias("rev"),
                 F.lit(0).alias("line"))
        for t in (src.opening_stock, src.closing_stock)
    ]
    sales = src.store_sales.select(
        item, F.lit(False).alias("stocked"), F.col("SalesQuantity").cast("bigint").alias("q"),
        (F.col("SalesDollars") - F.col("ExciseTax")).alias("rev"), F.lit(1).alias("line"),
    )
    per = (
        _union([sales, *stock])
        .where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(
            F.max("stocked").alias("stocked"),
            F.sum("line").cast("bigint").alias("lines"),
            F.sum("q").alias("units"),
            money_sum("rev").alias("revenue_net"),
        )
    )
    return per.where(~F.col("stocked")).select(F.col("item").alias("InventoryId"), "lines", "units", "revenue_net")


def store_openings_closings(src: SourceTables) -> DataFrame:
    """Whether each stocked store traded all year, opened or closed, with its sale dates."""
    parts = [
        src.opening_stock.select("Store", F.lit(True).alias("o"), F.lit(False).alias("c"),
                                 F.lit(None).cast("date").alias("d"), F.lit(0).alias("line")),
        src.closing_stock.select("Store", F.lit(False).alias("o"), F.lit(True).alias("c"),
                                 F.lit(None).cast("date").alias("d"), F.lit(0).alias("line")),
        src.store_sales.select("Store", F.lit(False).alias("o"), F.lit(False).alias("c"),
                               F.col("SalesDate").alias("d"), F.lit(1).alias("line")),
    ]
    per = (
        _union(parts)
        .where(F.col("Store").isNotNull())
        .groupBy("Store")
        .agg(
            F.max("o").alias("o"),
            F.max("c").alias("c"),
            F.min("d").alias("first_sale"),
            F.max("d").alias("last_sale"),
            F.sum("line").cast("bigint").alias("sale_lines"),
        )
        .where(F.col("o") | F.col("c"))
    )
    status = F.when(F.col("o") & F.col("c"), "all_year").when(F.col("c"), "opened").otherwise("closed")
    return per.select("Store", status.alias("status"), "first_sale", "last_sale", "sale_lines")


# --- SQL references (DuckDB) --------------------------------------------------

_T = sql_trim("InventoryId")

STOCK_RECONCILIATION_SQL = f"""
WITH items AS (
  SELECT {_T} AS i FROM opening_stock UNION SELECT {_T} FROM closing_stock
  UNION SELECT {_T} FROM purchase_lines UNION SELECT {_T} FROM store_sales),
o AS (SELECT {_T} AS i, SUM(onHand) AS v FROM opening_stock GROUP BY 1),
c AS (SELECT {_T} AS i, SUM(onHand) AS v FROM closing_stock GROUP BY 1),
r AS (SELECT {_T} AS i, SUM(Quantity) AS v FROM purchase_lines
      WHERE Quantity > 0 AND ReceivingDate BETWEEN DATE '2016-01-01' AND DATE '2016-12-31' GROUP BY 1),
s AS (SELECT {_T} AS i, SUM(SalesQuantity) AS v FROM store_sales
      WHERE SalesDate BETWEEN DATE '2016-01-01' AND DATE '2016-12-31' GROUP BY 1)
SELECT items.i AS InventoryId, CAST(o.v AS BIGINT) AS opening_on_hand, CAST(COALESCE(r.v, 0) AS BIGINT) AS received,
       CAST(COALESCE(s.v, 0) AS BIGINT) AS sold,
       CAST(COALESCE(o.v, 0) + COALESCE(r.v, 0) - COALESCE(s.v, 0) AS BIGINT) AS expected_closing,
       CAST(c.v AS BIGINT) AS closing_on_hand,
       CAST(COALESCE(o.v, 0) + COALESCE(r.v, 0) - COALESCE(s.v, 0) - c.v AS BIGINT) AS shrink
FROM items LEFT JOIN o ON items.i = o.i LEFT JOIN c ON items.i = c.i LEFT JOIN r ON items.i = r.i
LEFT JOIN s ON items.i = s.i WHERE items.i IS NOT NULL"""

INVENTORY_TURNOVER_BY_STORE_SQL = """
WITH stores AS (SELECT Store FROM opening_stock UNION SELECT Store FROM closing_stock),
o AS (SELECT Store, SUM(onHand) AS v FROM opening_stock GROUP BY 1),
c AS (SELECT Store, SUM(onHand) AS v FROM closing_stock GROUP BY 1),
s AS (SELECT Store, SUM(SalesQuantity) AS v FROM store_sales WHERE SalesDate BETWEEN DATE '2016-01-01' AND DATE '2016-12-31' GROUP BY 1),
t AS (SELECT stores.Store, CAST(COALESCE(o.v, 0) AS BIGINT) AS opening_units, CAST(COALESCE(c.v, 0) AS BIGINT) AS closing_units,
             CAST(COALESCE(s.v, 0) AS BIGINT) AS units_sold
      FROM stores LEFT JOIN o USING (Store) LEFT JOIN c USING (Store) LEFT JOIN s USING (Store) WHERE stores.Store IS NOT NULL)
SELECT *, (opening_units + closing_units) / 2.0 AS avg_units,
       CASE WHEN (opening_units + closing_units) / 2.0 > 0 THEN units_sold / ((opening_units + closing_units) / 2.0) END AS turnover
FROM t"""

DAYS_OF_SUPPLY_SQL = f"""
WITH c AS (SELECT {_T} AS i, SUM(onHand) AS on_hand FROM closing_stock WHERE InventoryId IS NOT NULL GROUP BY 1),
s AS (SELECT {_T} AS i, SUM(SalesQuantity) AS u FROM store_sales
      WHERE SalesDate BETWEEN DATE '2016-12-04' AND DATE '2016-12-31' GROUP BY 1)
SELECT c.i AS InventoryId, CAST(c.on_hand AS BIGINT) AS on_hand, CAST(COALESCE(s.u, 0) AS BIGINT) AS recent_units,
       COALESCE(s.u, 0) / 28.0 AS daily_rate,
       CASE WHEN COALESCE(s.u, 0) / 28.0 > 0 THEN c.on_hand / (COALESCE(s.u, 0) / 28.0) END AS days_of_supply
FROM c LEFT JOIN s ON c.i = s.i WHERE c.on_hand > 0"""

UNSOLD_STOCK_ITEMS_SQL = f"""
WITH c AS (SELECT {_T} AS i, MIN(Store) AS Store, MIN(Brand) AS Brand, SUM(onHand) AS on_hand,
                  {sql_money_sum('onHand * Price')} AS stock_value
           FROM closing_stock WHERE InventoryId IS NOT NULL GROUP BY 1),
s AS (SELECT DISTINCT {_T} AS i FROM store_sales
      WHERE SalesQuantity > 0 AND SalesDate BETWEEN DATE '2016-01-01' AND DATE '2016-12-31')
SELECT c.i AS InventoryId, c.Store, c.Brand, CAST(c.on_hand AS BIGINT) AS on_hand, c.stock_value
FROM c WHERE c.on_hand > 0 AND c.i NOT IN (SELECT i FROM s WHERE i IS NOT NULL)"""

SOLD_BUT_UNSTOCKED_ITEMS_SQL = f"""
WITH st AS (SELECT {_T} AS i FROM opening_stock UNION SELECT {_T} FROM closing_stock)
SELECT {_T} AS InventoryId, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(SalesQuantity) AS BIGINT) AS units,
       {sql_money_sum('SalesDollars - ExciseTax')} AS revenue_net
FROM store_sales WHERE InventoryId IS NOT NULL AND {_T} NOT IN (SELECT i FROM st WHERE i IS NOT NULL)
GROUP BY 1"""

STORE_OPENINGS_CLOSINGS_SQL = """
WITH o AS (SELECT DISTINCT Store FROM opening_stock WHERE Store IS NOT NULL),
c AS (SELECT DISTINCT Store FROM closing_stock WHERE Store IS NOT NULL),
s AS (SELECT Store, MIN(SalesDate) AS first_sale, MAX(SalesDate) AS last_sale, COUNT(*) AS n FROM store_sales GROUP BY Store)
SELECT COALESCE(o.Store, c.Store) AS Store,
       CASE WHEN o.Store IS NOT NULL AND c.Store IS NOT NULL THEN 'all_year' WHEN c.Store IS NOT NULL THEN 'opened' ELSE 'closed' END AS status,
       s.first_sale, s.last_sale, CAST(COALESCE(s.n, 0) AS BIGINT) AS sale_lines
FROM o FULL OUTER JOIN c ON o.Store = c.Store LEFT JOIN s ON s.Store = COALESCE(o.Store, c.Store)"""
