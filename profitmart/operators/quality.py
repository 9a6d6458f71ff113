"""Data-quality audits of the sources and of the star.

Each audit is one aggregate pass (or a union of a few) that reports counts;
none of them fails a job. They find the problems the profit reports have to
live with: orphan keys, duplicated lines, items sold under two products,
vendor name spellings, dates outside the calendar and bad purchase lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitmart.functions.dates import Calendar
from profitmart.functions.money import money_sum, sql_money_sum
from profitmart.functions.text import sql_trim, trim_ws
from profitmart.operators.star import CALENDAR_END_SQL, CALENDAR_START_SQL, STAR_WITH_SQL, Star, is_active
from profitmart.session import shared_dir
from profitmart.sources.schemas import SALES_COLUMNS
from profitmart.sources.tables import SourceTables

#: Up to so many hashes of repeated lines are sent to all workers; more are joined by a shuffle.
BROADCAST_LINES = 1_000_000

FOREIGN_KEYS = (
    ("product_fk", "dim_product", "brand"),
    ("vendor_fk", "dim_vendor", "vendor_no"),
    ("store_fk", "dim_store", "store_id"),
    ("date_fk", "dim_date", "date_id"),
)


def audit_orphans(star: Star) -> DataFrame:
    """Fact rows per foreign key whose key is NULL or absent from its dimension.

    The fact is read once: a grouping-sets aggregate counts rows per value of
    each key, and its checkpointed result meets the dimensions key by key.
    """
    shared_dir(star.spark)  # names the folder for checkpoints
    keys = [fk for fk, _, _ in FOREIGN_KEYS]
    counts = (
        star.fact_sales.groupingSets([[k] for k in keys], *keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_gid"))
        .checkpoint()
    )
    parts = []
    for i, (fk, dim_name, key) in enumerate(FOREIGN_KEYS):
        gid = (1 << len(keys)) - 1 - (1 << (len(keys) - 1 - i))
        per_key = counts.where(F.col("_gid") == gid).select(F.col(fk).alias("_k"), "rows")
        dim_keys = getattr(star, dim_name).select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        orphans = per_key.join(dim_keys, "_k", "left_anti").agg(F.sum("rows").alias("orphans"))
        parts.append(
            orphans.select(F.lit(fk).alias("foreign_key"), F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"))
        )
    return reduce(DataFrame.unionByName, parts)


def audit_star(star: Star) -> DataFrame:
    """Ten health checks: tables non-empty, dimension keys unique, fact rows = sale lines."""
    tables = star.tables()
    dims = {"dim_product": "brand", "dim_vendor": "vendor_no", "dim_store": "store_id", "dim_date": "date_id"}
    parts = []
    for name in ("fact_sales", "dim_product", "dim_vendor", "dim_store", "dim_date"):
        n = tables[name].agg(F.count(F.lit(1)).alias("detail"))
        parts.append(n.select(F.lit(f"{name}_not_empty").alias("check"), (F.col("detail") > 0).alias("passed"), "detail"))
    for name, key in dims.items():
        dup = (
            tables[name].groupBy(key).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("detail"))
        )
        parts.append(dup.select(F.lit(f"{name}_key_unique").alias("check"), (F.col("detail") == 0).alias("passed"), "detail"))
    fact_n = star.fact_sales.agg(F.count(F.lit(1)).alias("f"))
    sales_n = star.sources.store_sales.agg(F.count(F.lit(1)).alias("s"))
    diff = fact_n.unionByName(sales_n.select(F.negative("s").alias("f"))).agg(F.sum("f").alias("detail"))
    parts.append(diff.select(F.lit("fact_rows_equal_sales_rows").alias("check"), (F.col("detail") == 0).alias("passed"), "detail"))
    return reduce(DataFrame.unionByName, parts).select("check", "passed", F.col("detail").cast("bigint"))


def audit_profit(fact: DataFrame) -> DataFrame:
    """Active rows whose gross profit is below net profit, split by ``is_return``."""
    active = is_active()
    bad = F.col("profit_gross") < F.col("profit_net") - F.lit(1e-6)
    return (
        fact.where(active)
        .groupBy("is_return")
        .agg(
            F.count(F.lit(1)).alias("active_rows"),
            F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias("violations"),
        )
    )


def item_brand_conflicts(sales: DataFrame) -> DataFrame:
    """Items sold under two or more products (their lines double in the fact)."""
    item = trim_ws("InventoryId").alias("InventoryId")
    per_pair = sales.groupBy(item, "Brand").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_pair.where(F.col("InventoryId").isNotNull())
        .groupBy("InventoryId")
        .agg(
            F.count("Brand").alias("brands"),
            F.min("Brand").alias("min_brand"),
            F.max("Brand").alias("max_brand"),
            F.sum("_n").alias("lines"),
        )
        .where(F.col("brands") >= 2)
    )


def vendor_name_variants(sources: SourceTables) -> DataFrame:
    """Vendor numbers spelled with two or more trimmed names across all sources."""
    pairs = [
        sources.store_sales.select(F.col("VendorNo").alias("vendor_no"), trim_ws("VendorName").alias("name")),
        sources.purchase_lines.select(F.col("VendorNumber").alias("vendor_no"), trim_ws("VendorName").alias("name")),
        sources.price_catalog.select(F.col("VendorNumber").alias("vendor_no"), trim_ws("VendorName").alias("name")),
        sources.vendor_invoices.select(F.col("VendorNumber").alias("vendor_no"), trim_ws("VendorName").alias("name")),
    ]
    distinct_names = (
        reduce(DataFrame.unionByName, pairs)
        .where(F.col("vendor_no").isNotNull() & F.col("name").isNotNull())
        .distinct()
    )
    return (
        distinct_names.groupBy("vendor_no")
        .agg(F.count(F.lit(1)).alias("name_count"), F.sort_array(F.collect_list("name")).alias("names"))
        .where(F.col("name_count") >= 2)
    )


def duplicate_sale_lines(sales: DataFrame) -> DataFrame:
    """Groups of sale lines equal in all 15 columns (NULL equals NULL), with copies.

    Whole lines are grouped only if their hash occurs twice, so the tasks that
    read all lines hold a number for each instead of its texts.
    """
    shared_dir(sales.sparkSession)  # names the folder for checkpoints
    hashed = sales.select(*SALES_COLUMNS, F.xxhash64(*SALES_COLUMNS).alias("_line"))
    repeated = hashed.groupBy("_line").count().where("count >= 2").select("_line").checkpoint()
    suspects = hashed.join(F.broadcast(repeated) if repeated.count() <= BROADCAST_LINES else repeated, "_line")
    return suspects.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def out_of_calendar_sales(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Sale lines per date that is NULL or outside the calendar."""
    outside = F.col("SalesDate").isNull() | ~calendar.contains(F.col("SalesDate"))
    return (
        sales.where(outside)
        .groupBy("SalesDate")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money_sum(F.col("SalesDollars") - F.col("ExciseTax")).alias("revenue_net"),
        )
    )


def catalog_duplicate_products(price_catalog: DataFrame) -> DataFrame:
    """Products listed more than once in the catalog, with the spread of list costs."""
    priced = F.count("PurchasePrice")
    return (
        price_catalog.where(F.col("Brand").isNotNull())
        .groupBy("Brand")
        .agg(
            F.count(F.lit(1)).alias("catalog_rows"),
            F.countDistinct(trim_ws("Description")).alias("descriptions"),
            F.min("PurchasePrice").alias("min_cost"),
            F.max("PurchasePrice").alias("max_cost"),
            F.when(priced > 0, money_sum("PurchasePrice") / priced).alias("mean_cost"),
        )
        .where(F.col("catalog_rows") >= 2)
    )


PURCHASE_EXCEPTIONS = ("quantity_not_positive", "price_null", "received_before_ordered", "product_not_in_catalog")


def purchase_line_exceptions(purchases: DataFrame, price_catalog: DataFrame) -> DataFrame:
    """Four counts of purchase lines that cannot feed cost or look wrong."""
    catalog_brands = (
        price_catalog.where(F.col("Brand").isNotNull()).select(F.col("Brand").alias("_cb")).distinct()
    )
    lines = purchases.join(catalog_brands, purchases["Brand"] == catalog_brands["_cb"], "left")

    def count(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    wide = lines.agg(
        count(F.col("Quantity") <= 0).alias("quantity_not_positive"),
        count(F.col("PurchasePrice").isNull()).alias("price_null"),
        count(F.col("ReceivingDate") < F.col("PODate")).alias("received_before_ordered"),
        count(F.col("Brand").isNotNull() & F.col("_cb").isNull()).alias("product_not_in_catalog"),
    )
    stacked = ", ".join(f"'{name}', coalesce({name}, 0L)" for name in PURCHASE_EXCEPTIONS)
    return wide.selectExpr(f"stack({len(PURCHASE_EXCEPTIONS)}, {stacked}) AS (exception, lines)")


# --- SQL references (DuckDB) --------------------------------------------------

AUDIT_ORPHANS_SQL = f"""{STAR_WITH_SQL}
SELECT 'product_fk' AS foreign_key, CAST(COUNT(*) AS BIGINT) AS orphans FROM fact_sales f
  WHERE f.product_fk IS NULL OR f.product_fk NOT IN (SELECT brand FROM dim_product WHERE brand IS NOT NULL)
UNION ALL SELECT 'vendor_fk', CAST(COUNT(*) AS BIGINT) FROM fact_sales f
  WHERE f.vendor_fk IS NULL OR f.vendor_fk NOT IN (SELECT vendor_no FROM dim_vendor WHERE vendor_no IS NOT NULL)
UNION ALL SELECT 'store_fk', CAST(COUNT(*) AS BIGINT) FROM fact_sales f
  WHERE f.store_fk IS NULL OR f.store_fk NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)
UNION ALL SELECT 'date_fk', CAST(COUNT(*) AS BIGINT) FROM fact_sales f
  WHERE f.date_fk IS NULL OR f.date_fk NOT IN (SELECT date_id FROM dim_date)"""

AUDIT_STAR_SQL = f"""{STAR_WITH_SQL},
counts AS (
  SELECT 'fact_sales_not_empty' AS "check", (SELECT COUNT(*) FROM fact_sales) AS detail
  UNION ALL SELECT 'dim_product_not_empty', (SELECT COUNT(*) FROM dim_product)
  UNION ALL SELECT 'dim_vendor_not_empty', (SELECT COUNT(*) FROM dim_vendor)
  UNION ALL SELECT 'dim_store_not_empty', (SELECT COUNT(*) FROM dim_store)
  UNION ALL SELECT 'dim_date_not_empty', (SELECT COUNT(*) FROM dim_date)),
dups AS (
  SELECT 'dim_product_key_unique' AS "check", (SELECT COUNT(*) FROM (SELECT brand FROM dim_product GROUP BY brand HAVING COUNT(*) > 1)) AS detail
  UNION ALL SELECT 'dim_vendor_key_unique', (SELECT COUNT(*) FROM (SELECT vendor_no FROM dim_vendor GROUP BY vendor_no HAVING COUNT(*) > 1))
  UNION ALL SELECT 'dim_store_key_unique', (SELECT COUNT(*) FROM (SELECT store_id FROM dim_store GROUP BY store_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'dim_date_key_unique', (SELECT COUNT(*) FROM (SELECT date_id FROM dim_date GROUP BY date_id HAVING COUNT(*) > 1)))
SELECT "check", detail > 0 AS passed, CAST(detail AS BIGINT) AS detail FROM counts
UNION ALL SELECT "check", detail = 0, CAST(detail AS BIGINT) FROM dups
UNION ALL SELECT 'fact_rows_equal_sales_rows', d = 0, CAST(d AS BIGINT)
  FROM (SELECT (SELECT COUNT(*) FROM fact_sales) - (SELECT COUNT(*) FROM store_sales) AS d)"""

AUDIT_PROFIT_SQL = f"""{STAR_WITH_SQL}
SELECT is_return, CAST(COUNT(*) AS BIGINT) AS active_rows,
       CAST(SUM(CASE WHEN profit_gross < profit_net - 0.000001 THEN 1 ELSE 0 END) AS BIGINT) AS violations
FROM fact_sales WHERE NOT is_anomalous_zero_price AND NOT is_cost_missing GROUP BY is_return"""

ITEM_BRAND_CONFLICTS_SQL = f"""
SELECT {sql_trim('InventoryId')} AS InventoryId, CAST(COUNT(DISTINCT Brand) AS BIGINT) AS brands,
       MIN(Brand) AS min_brand, MAX(Brand) AS max_brand, CAST(COUNT(*) AS BIGINT) AS lines
FROM store_sales WHERE InventoryId IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT Brand) >= 2"""

VENDOR_NAME_VARIANTS_SQL = f"""
WITH pairs AS (
  SELECT VendorNo AS vendor_no, {sql_trim('VendorName')} AS name FROM store_sales
  UNION ALL SELECT VendorNumber, {sql_trim('VendorName')} FROM purchase_lines
  UNION ALL SELECT VendorNumber, {sql_trim('VendorName')} FROM price_catalog
  UNION ALL SELECT VendorNumber, {sql_trim('VendorName')} FROM vendor_invoices),
d AS (SELECT DISTINCT vendor_no, name FROM pairs WHERE vendor_no IS NOT NULL AND name IS NOT NULL)
SELECT vendor_no, CAST(COUNT(*) AS BIGINT) AS name_count, list_sort(list(name)) AS names
FROM d GROUP BY vendor_no HAVING COUNT(*) >= 2"""

DUPLICATE_SALE_LINES_SQL = """
SELECT InventoryId, Store, Brand, Description, Size, SalesQuantity, SalesDollars, SalesPrice, SalesDate, Volume,
       Classification, ExciseTax, VendorNo, VendorName, ArrivedAt, CAST(COUNT(*) AS BIGINT) AS copies
FROM store_sales GROUP BY ALL HAVING COUNT(*) >= 2"""

OUT_OF_CALENDAR_SALES_SQL = f"""
SELECT SalesDate, CAST(COUNT(*) AS BIGINT) AS lines, {sql_money_sum('SalesDollars - ExciseTax')} AS revenue_net
FROM store_sales WHERE SalesDate IS NULL OR SalesDate NOT BETWEEN {CALENDAR_START_SQL} AND {CALENDAR_END_SQL}
GROUP BY SalesDate"""

CATALOG_DUPLICATE_PRODUCTS_SQL = f"""
SELECT Brand, CAST(COUNT(*) AS BIGINT) AS catalog_rows, CAST(COUNT(DISTINCT {sql_trim('Description')}) AS BIGINT) AS descriptions,
       MIN(PurchasePrice) AS min_cost, MAX(PurchasePrice) AS max_cost,
       CASE WHEN COUNT(PurchasePrice) > 0 THEN {sql_money_sum('PurchasePrice')} / COUNT(PurchasePrice) END AS mean_cost
FROM price_catalog WHERE Brand IS NOT NULL GROUP BY Brand HAVING COUNT(*) >= 2"""

PURCHASE_LINE_EXCEPTIONS_SQL = """
SELECT 'quantity_not_positive' AS exception, CAST(COUNT(*) FILTER (WHERE Quantity <= 0) AS BIGINT) AS lines FROM purchase_lines
UNION ALL SELECT 'price_null', CAST(COUNT(*) FILTER (WHERE PurchasePrice IS NULL) AS BIGINT) FROM purchase_lines
UNION ALL SELECT 'received_before_ordered', CAST(COUNT(*) FILTER (WHERE ReceivingDate < PODate) AS BIGINT) FROM purchase_lines
UNION ALL SELECT 'product_not_in_catalog', CAST(COUNT(*) FILTER (WHERE Brand IS NOT NULL AND Brand NOT IN
  (SELECT Brand FROM price_catalog WHERE Brand IS NOT NULL)) AS BIGINT) FROM purchase_lines"""
