"""Price and tax checks on sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitmart.functions.dates import Calendar
from profitmart.functions.money import MICROS, micros_sum, money_sum, sql_money_sum
from profitmart.functions.text import sql_trim, trim_ws
from profitmart.operators.costing import zero_price_flag


def _priced_lines(sales: DataFrame) -> DataFrame:
    return sales.where((F.col("SalesQuantity") > 0) & (F.col("SalesPrice") > 0))


def sales_price_vs_catalog(sales: DataFrame, price_catalog: DataFrame) -> DataFrame:
    """Realised shelf price per product against its catalog retail price."""
    catalog = price_catalog.where(F.col("Price").isNotNull()).groupBy("Brand").agg(F.max("Price").alias("catalog_price"))
    per_price = _priced_lines(sales).groupBy("Brand", "SalesPrice").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_price.join(catalog, "Brand", "inner")
    below = F.when(F.col("SalesPrice") < F.col("catalog_price"), F.col("_n")).otherwise(0)
    per = joined.groupBy("Brand", "catalog_price").agg(
        F.sum("_n").alias("lines"),
        money_sum(F.col("SalesPrice") * F.col("_n")).alias("_price_total"),
        F.sum(below).cast("bigint").alias("below_catalog_lines"),
    )
    avg_price = F.col("_price_total") / F.col("lines")
    return per.select(
        "Brand",
        "catalog_price",
        "lines",
        avg_price.alias("avg_sales_price"),
        "below_catalog_lines",
        F.when(
            F.col("catalog_price") != 0, F.lit(100.0) * (F.col("catalog_price") - avg_price) / F.col("catalog_price")
        ).alias("discount_pct"),
    )


def excise_tax_rate_check(sales: DataFrame) -> DataFrame:
    """Excise tax per liter by classification and size."""
    volume = trim_ws("Volume")
    ml = F.when(volume.rlike(r"^[0-9]+$"), volume.try_cast("double"))
    lines = (
        sales.where(
            (F.col("SalesQuantity") > 0)
            & F.col("ExciseTax").isNotNull()
            & F.col("Classification").isNotNull()
            & F.col("Size").isNotNull()
        )
        .withColumn("_ml", ml)
        .where(F.col("_ml") > 0)
    )
    per = lines.groupBy("Classification", trim_ws("Size").alias("Size")).agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum(F.col("_ml") * F.col("SalesQuantity")) / 1000.0).alias("liters"),
        money_sum("ExciseTax").alias("tax"),
        F.sum(F.when(F.col("ExciseTax") == 0, 1).otherwise(0)).cast("bigint").alias("zero_tax_lines"),
    )
    return per.select("Classification", "Size", "lines", "liters", "tax",
                      (F.col("tax") / F.col("liters")).alias("tax_per_liter"), "zero_tax_lines")


def price_change_impact(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Units and revenue per month before and after each change of a product's shelf price.

    The shelf price of a day is the price of most of its lines, the higher one on
    a tie. Lines are summed per product and day first; a product's changes then
    cut its days into spans, and each span is the time after one change and
    before the next.
    """
    lines = sales.where(F.col("Brand").isNotNull() & calendar.contains(F.col("SalesDate")) & ~zero_price_flag())
    shelf = F.when((F.col("SalesPrice") > 0) & (F.col("SalesQuantity") > 0), F.col("SalesPrice"))
    per_price = lines.groupBy("Brand", F.col("SalesDate").alias("day"), shelf.alias("price")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("SalesQuantity").cast("bigint")).alias("units"),
        micros_sum(F.col("SalesDollars") - F.col("ExciseTax")).alias("revenue"),
    )
    most = F.max(F.when(F.col("price").isNotNull(), F.struct("lines", "price")))["price"]
    daily = per_price.groupBy("Brand", "day").agg(
        most.alias("price"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    by_day = Window.partitionBy("Brand").orderBy("day")
    old = F.last("price", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = daily.withColumn("old_price", old)
    changed = F.coalesce(F.col("price") != F.col("old_price"), F.lit(False))
    days = days.withColumns({"changed": changed, "span": F.count_if(changed).over(by_day)})
    months = days.groupBy("Brand", "span", F.year("day").alias("year"), F.month("day").cast("tinyint").alias("month")).agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("revenue").cast("double") / MICROS, F.lit(0.0)).alias("revenue"),
    )
    after = months.withColumn("before", F.lit(False))
    before = months.withColumns({"before": F.lit(True), "span": F.col("span") + 1})

    # Each side has one row for a span and month; units may be negative, so the other side must not hide them.
    sides = after.union(before).groupBy("Brand", "span", "year", "month").agg(
        *(
            F.coalesce(F.max(F.when(F.col("before") == is_before, F.col(name))), F.lit(0)).alias(f"{name}_{side}")
            for side, is_before in (("before", True), ("after", False))
            for name in ("units", "revenue")
        )
    )
    changes = days.where("changed").select("Brand", "span", F.col("day").alias("change_date"), "old_price", F.col("price").alias("new_price"))
    return changes.join(sides, ["Brand", "span"]).select(
        "Brand", "change_date", "year", "month", "old_price", "new_price",
        "units_before", "revenue_before", "units_after", "revenue_after",
    )


def _lower_median(hist: DataFrame, key: str, value: str, count: str) -> DataFrame:
    """Lower median per key from a (key, value, count) histogram.

    The value at position ceil(m / 2) in ascending order of the key's m
    lines. Works on the histogram, whose size is bounded by distinct values.
    """
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(count).over(Window.partitionBy(key))
    with_pos = hist.select(key, value, F.sum(count).over(w).alias("_cum"), total.alias("_m"))
    return with_pos.where(F.col("_cum") >= F.ceil(F.col("_m") / 2)).groupBy(key).agg(F.min(value).alias(value))


def price_outlier_lines(sales: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Sale lines priced more than ``threshold`` median absolute deviations from
    their product's lower median price."""
    lines = _priced_lines(sales).where(F.col("Brand").isNotNull())
    hist = lines.groupBy("Brand", "SalesPrice").agg(F.count(F.lit(1)).alias("_n"))
    median = _lower_median(hist, "Brand", "SalesPrice", "_n").withColumnRenamed("SalesPrice", "median")
    dev_hist = (
        hist.join(median, "Brand")
        .groupBy("Brand", F.abs(F.col("SalesPrice") - F.col("median")).alias("_dev"))
        .agg(F.sum("_n").alias("_n"))
    )
    mad = _lower_median(dev_hist, "Brand", "_dev", "_n").withColumnRenamed("_dev", "mad")
    stats = median.join(mad, "Brand").where(F.col("mad") > 0)
    out = lines.join(stats, "Brand", "inner").where(
        F.abs(F.col("SalesPrice") - F.col("median")) > F.lit(threshold) * F.col("mad")
    )
    return out.select(
        "Brand", "median", "mad", trim_ws("InventoryId").alias("InventoryId"), "Store", "SalesDate", "SalesPrice",
        "ArrivedAt",
    )


# --- SQL references (DuckDB) --------------------------------------------------

SALES_PRICE_VS_CATALOG_SQL = f"""
WITH c AS (SELECT Brand, MAX(Price) AS catalog_price FROM price_catalog WHERE Price IS NOT NULL GROUP BY Brand),
p AS (SELECT Brand, SalesPrice, COUNT(*) AS n FROM store_sales WHERE SalesQuantity > 0 AND SalesPrice > 0 GROUP BY 1, 2),
a AS (SELECT p.Brand, c.catalog_price, CAST(SUM(n) AS BIGINT) AS lines,
             {sql_money_sum('SalesPrice * n')} / SUM(n) AS avg_sales_price,
             CAST(SUM(CASE WHEN SalesPrice < c.catalog_price THEN n ELSE 0 END) AS BIGINT) AS below_catalog_lines
      FROM p JOIN c ON p.Brand = c.Brand GROUP BY p.Brand, c.catalog_price)
SELECT Brand, catalog_price, lines, avg_sales_price, below_catalog_lines,
       100.0 * (catalog_price - avg_sales_price) / catalog_price AS discount_pct FROM a"""

EXCISE_TAX_RATE_CHECK_SQL = f"""
WITH l AS (SELECT Classification, {sql_trim('Size')} AS Size, ExciseTax, SalesQuantity,
                  CASE WHEN regexp_full_match({sql_trim('Volume')}, '[0-9]{{1,18}}') THEN CAST({sql_trim('Volume')} AS BIGINT) END AS ml
           FROM store_sales WHERE SalesQuantity > 0 AND ExciseTax IS NOT NULL AND Classification IS NOT NULL AND Size IS NOT NULL)
SELECT Classification, Size, CAST(COUNT(*) AS BIGINT) AS lines, {sql_money_sum('ml * SalesQuantity / 1000.0')} AS liters,
       {sql_money_sum('ExciseTax')} AS tax, {sql_money_sum('ExciseTax')} / {sql_money_sum('ml * SalesQuantity / 1000.0')} AS tax_per_liter,
       CAST(SUM(CASE WHEN ExciseTax = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_tax_lines
FROM l WHERE ml > 0 GROUP BY Classification, Size"""

PRICE_OUTLIER_LINES_SQL = f"""
WITH l AS (SELECT * FROM store_sales WHERE Brand IS NOT NULL AND SalesQuantity > 0 AND SalesPrice > 0),
med AS (SELECT Brand, quantile_disc(SalesPrice, 0.5) AS median FROM l GROUP BY Brand),
mad AS (SELECT l.Brand, quantile_disc(abs(l.SalesPrice - med.median), 0.5) AS mad FROM l JOIN med USING (Brand) GROUP BY l.Brand)
SELECT l.Brand, med.median, mad.mad, {sql_trim('l.InventoryId')} AS InventoryId, l.Store, l.SalesDate, l.SalesPrice, l.ArrivedAt
FROM l JOIN med USING (Brand) JOIN mad USING (Brand)
WHERE mad.mad > 0 AND abs(l.SalesPrice - med.median) > 5 * mad.mad"""
