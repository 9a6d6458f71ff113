"""Gold stage: the star schema (``fact_sales`` plus four dimensions).

The fact keeps one row per enriched sale line. Its date key is computed from
the calendar by arithmetic (``date_id`` is the day offset from the calendar
start), so no line ever joins the calendar table. Dimensions are aggregates
with one row per key; they partially aggregate before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitmart.functions.dates import Calendar
from profitmart.functions.text import sql_trim, trim_ws
from profitmart.operators import costing
from profitmart.sources.tables import SourceTables

FACT_COLUMNS = [
    "inventory_fk",
    "product_fk",
    "vendor_fk",
    "store_fk",
    "date_fk",
    "sales_quantity",
    "revenue_gross",
    "revenue_net",
    "excise_tax",
    "total_cost",
    "profit_gross",
    "profit_net",
    "is_return",
    "is_anomalous_zero_price",
    "is_cost_missing",
    "cost_source",
]


def is_active() -> Column:
    """A row counts in profit totals: neither a zero-price anomaly nor missing its
    cost (a NULL flag is not active)."""
    return (F.col("is_anomalous_zero_price") == F.lit(False)) & (F.col("is_cost_missing") == F.lit(False))


def _first_nulls_last(*cols: Column) -> Column:
    """Sort key for ``min``: each value preceded by its NULL flag, so NULLs sort last."""
    parts = []
    for i, c in enumerate(cols):
        parts += [c.isNull().alias(f"null{i}"), c.alias(f"value{i}")]
    return F.struct(*parts)


def dim_product(price_catalog: DataFrame) -> DataFrame:
    """One row per catalog ``Brand``; among several rows the first by
    (description, size, volume, classification), NULLs last."""
    key = _first_nulls_last(
        trim_ws("Description"), trim_ws("Size"), trim_ws("Volume"), F.col("Classification")
    )
    picked = price_catalog.groupBy(F.col("Brand").alias("brand")).agg(F.min(key).alias("_k"))
    return picked.select(
        "brand",
        F.col("_k.value0").alias("description"),
        F.col("_k.value1").alias("size"),
        F.col("_k.value2").alias("volume"),
        F.col("_k.value3").cast("tinyint").alias("classification"),
    )


def dim_vendor(sales: DataFrame) -> DataFrame:
    """Vendors that appear on sale lines; the smallest trimmed name wins.

    The lines are first reduced to the few spellings of each vendor, by hash. A
    plain minimum of texts would sort all lines instead: Spark drops a distinct
    step below it, which it keeps below a list.
    """
    spellings = sales.where(F.col("VendorNo").isNotNull()).select("VendorNo", "VendorName").distinct()
    names = F.collect_list(trim_ws("VendorName"))
    return spellings.groupBy(F.col("VendorNo").alias("vendor_no")).agg(F.array_min(names).alias("vendor_name"))


def dim_store(opening_stock: DataFrame, closing_stock: DataFrame) -> DataFrame:
    """Stores of both stock snapshots (covers stores opened or closed in the year)."""
    both = opening_stock.select("Store", "City").unionByName(closing_stock.select("Store", "City"))
    return both.groupBy(F.col("Store").alias("store_id")).agg(F.min(trim_ws("City")).alias("city"))


def dim_date(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """One row per calendar day with a 0-based contiguous ``date_id``."""
    day = F.date_add(F.lit(calendar.start), F.col("id").cast("int"))
    return spark.range(calendar.days, numPartitions=1).select(
        F.col("id").alias("date_id"),
        day.alias("date"),
        F.year(day).alias("year"),
        F.month(day).cast("tinyint").alias("month"),
        F.quarter(day).cast("tinyint").alias("quarter"),
    )


def fact_sales(enriched: DataFrame, calendar: Calendar) -> DataFrame:
    """Line-grain fact: foreign keys, measures and flags; no deduplication."""
    return enriched.select(
        F.col("InventoryId").alias("inventory_fk"),
        F.col("Brand").alias("product_fk"),
        F.col("VendorNo").alias("vendor_fk"),
        F.col("Store").alias("store_fk"),
        calendar.date_id(F.col("SalesDate")).alias("date_fk"),
        F.col("SalesQuantity").alias("sales_quantity"),
        "revenue_gross",
        "revenue_net",
        F.col("ExciseTax").alias("excise_tax"),
        "total_cost",
        "profit_gross",
        "profit_net",
        "is_return",
        "is_anomalous_zero_price",
        "is_cost_missing",
        "cost_source",
    )


@dataclass(frozen=True)
class Scope:
    """Which fact rows a report covers.

    ``stores`` empty means every store (unknown ids match nothing); ``dates``
    is an inclusive (lo, hi) pair or None for the whole calendar;
    ``active_only`` keeps rows that are neither zero-price anomalies nor
    missing a cost. Rows outside the calendar are never in a scope.
    """

    stores: tuple[int, ...] = ()
    dates: tuple[dt.date, dt.date] | None = None
    active_only: bool = True

    def everything(self) -> "Scope":
        return Scope(self.stores, self.dates, active_only=False)

    def fact_filter(self, calendar: Calendar) -> Column:
        """Predicate on fact columns (for a published fact)."""
        cond = F.col("date_fk").isNotNull()
        if self.stores:
            cond = cond & F.col("store_fk").isin(list(self.stores))
        if self.dates is not None:
            lo, hi = self.dates
            cond = cond & F.col("date_fk").between(calendar.id_of(lo), calendar.id_of(hi))
        if self.active_only:
            cond = cond & is_active()
        return cond

    def line_filter(self, calendar: Calendar) -> Column:
        """The same scope on raw sale-line columns, so it reaches the Parquet scan."""
        lo, hi = calendar.start, calendar.end
        if self.dates is not None:
            lo, hi = max(lo, self.dates[0]), min(hi, self.dates[1])
        cond = F.col("SalesDate").between(F.lit(lo), F.lit(hi))
        if self.stores:
            cond = cond & F.col("Store").isin(list(self.stores))
        if self.active_only:
            cond = cond & (costing.zero_price_flag() == F.lit(False))
        return cond


@dataclass
class Star:
    """The star schema derived lazily from the source tables.

    Nothing is computed until an action runs; each property is a DataFrame
    plan. ``fact(scope)`` applies a scope to the sale lines before the cost
    join so that date and store predicates are pushed into the sales scan.
    """

    sources: SourceTables
    calendar: Calendar = field(default_factory=Calendar)

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    @cached_property
    def flagged(self) -> DataFrame:
        return costing.flag_sales(self.sources.store_sales)

    @cached_property
    def cost_basis(self) -> DataFrame:
        return costing.cost_basis(
            self.flagged, self.sources.purchase_lines, self.sources.price_catalog
        )

    @cached_property
    def enriched(self) -> DataFrame:
        return costing.enrich_sales(self.flagged, self.cost_basis)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return fact_sales(self.enriched, self.calendar)

    def fact(self, scope: Scope | None = None) -> DataFrame:
        """Fact rows of a scope (all fact rows, calendar or not, when None)."""
        if scope is None:
            return self.fact_sales
        lines = self.flagged.where(scope.line_filter(self.calendar))
        rows = fact_sales(costing.enrich_sales(lines, self.cost_basis), self.calendar)
        return rows.where(scope.fact_filter(self.calendar))

    @cached_property
    def dim_product(self) -> DataFrame:
        return dim_product(self.sources.price_catalog)

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return dim_vendor(self.sources.store_sales)

    @cached_property
    def dim_store(self) -> DataFrame:
        return dim_store(self.sources.opening_stock, self.sources.closing_stock)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.spark, self.calendar)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_sales": self.fact_sales,
            "dim_product": self.dim_product,
            "dim_vendor": self.dim_vendor,
            "dim_store": self.dim_store,
            "dim_date": self.dim_date,
        }


# --- SQL references (DuckDB) over the source tables -------------------------

CALENDAR_START_SQL = "DATE '2016-01-01'"
CALENDAR_END_SQL = "DATE '2016-12-31'"

FACT_CTE_SQL = f"""
fact_sales AS (
  SELECT InventoryId AS inventory_fk, Brand AS product_fk, VendorNo AS vendor_fk, Store AS store_fk,
         CASE WHEN SalesDate BETWEEN {CALENDAR_START_SQL} AND {CALENDAR_END_SQL}
              THEN CAST(SalesDate - {CALENDAR_START_SQL} AS BIGINT) END AS date_fk,
         SalesQuantity AS sales_quantity, revenue_gross, revenue_net, ExciseTax AS excise_tax,
         total_cost, profit_gross, profit_net, is_return, is_anomalous_zero_price,
         is_cost_missing, cost_source
  FROM enriched
)"""

DIMENSIONS_CTE_SQL = f"""
dim_product AS (
  SELECT brand, description, size, volume, classification FROM (
    SELECT Brand AS brand, {sql_trim('Description')} AS description, {sql_trim('Size')} AS size,
           {sql_trim('Volume')} AS volume, Classification AS classification,
           ROW_NUMBER() OVER (PARTITION BY Brand ORDER BY description ASC NULLS LAST, size ASC NULLS LAST,
                              volume ASC NULLS LAST, classification ASC NULLS LAST) AS rn
    FROM price_catalog) WHERE rn = 1
),
dim_vendor AS (
  SELECT VendorNo AS vendor_no, MIN({sql_trim('VendorName')}) AS vendor_name
  FROM store_sales WHERE VendorNo IS NOT NULL GROUP BY VendorNo
),
dim_store AS (
  SELECT Store AS store_id, MIN({sql_trim('City')}) AS city
  FROM (SELECT Store, City FROM opening_stock UNION ALL SELECT Store, City FROM closing_stock)
  GROUP BY Store
),
dim_date AS (
  SELECT CAST(i AS BIGINT) AS date_id, CAST({CALENDAR_START_SQL} + CAST(i AS INTEGER) AS DATE) AS date,
         CAST(year({CALENDAR_START_SQL} + CAST(i AS INTEGER)) AS INTEGER) AS year,
         CAST(month({CALENDAR_START_SQL} + CAST(i AS INTEGER)) AS TINYINT) AS month,
         CAST(quarter({CALENDAR_START_SQL} + CAST(i AS INTEGER)) AS TINYINT) AS quarter
  FROM range(CAST({CALENDAR_END_SQL} - {CALENDAR_START_SQL} + 1 AS BIGINT)) t(i)
)"""

STAR_CTES_SQL = ",".join([costing.SILVER_CTES_SQL, FACT_CTE_SQL, DIMENSIONS_CTE_SQL])

# Active rows in the calendar: the rows every profit report covers.
ACTIVE_CALENDAR_CTE_SQL = """
active AS (
  SELECT f.*, d.date, d.year, d.month FROM fact_sales f JOIN dim_date d ON f.date_fk = d.date_id
  WHERE NOT f.is_anomalous_zero_price AND NOT f.is_cost_missing
),
in_calendar AS (
  SELECT f.*, d.date, d.year, d.month FROM fact_sales f JOIN dim_date d ON f.date_fk = d.date_id
)"""

STAR_WITH_SQL = "WITH " + STAR_CTES_SQL + "," + ACTIVE_CALENDAR_CTE_SQL

FACT_SALES_SQL = STAR_WITH_SQL + " SELECT * FROM fact_sales"
DIM_PRODUCT_SQL = STAR_WITH_SQL + " SELECT * FROM dim_product"
DIM_VENDOR_SQL = STAR_WITH_SQL + " SELECT * FROM dim_vendor"
DIM_STORE_SQL = STAR_WITH_SQL + " SELECT * FROM dim_store"
