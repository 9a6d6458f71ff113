"""Edge cases of flags, cost fallbacks, dimensions, calendar and partitioning."""

from __future__ import annotations

import datetime as dt

import pytest

from profitmart.functions.dates import Calendar
from profitmart.operators import  quality
from profitmart.operators.star import Star
from profitmart.sources.schemas import SALES_COLUMNS, TABLE_DDL
from profitmart.sources.tables import SourceTables
from test_fixtures import CATALOG_DDL, PURCHASE_DDL, SALES_DDL, STOCK_DDL, purchase, sale


def make_star(spark, sales, purchases=(), catalog=(), partitions=None):
    frames = {
        "store_sales": spark.createDataFrame(list(sales), SALES_DDL),
        "purchase_lines": spark.createDataFrame(list(purchases), PURCHASE_DDL),
        "price_catalog": spark.createDataFrame(list(catalog), CATALOG_DDL),
        "opening_stock": spark.createDataFrame([], STOCK_DDL.format(d="startDate")),
        "closing_stock": spark.createDataFrame([], STOCK_DDL.format(d="endDate")),
    }
    if partitions:
        frames["store_sales"] = frames["store_sales"].repartition(partitions)
    return Star(SourceTables.from_frames(spark, **frames), Calendar())


def catalog_row(brand, cost, description="Vodka A", vendor_name="VEN A"):
    return (brand, description, 10.0, "750mL", "750", 1, cost, 10, vendor_name)


def test_null_price_gives_unknown_flag(spark):
    row = list(sale("1_TOWNA_100", 10, 1, 10.0, 10.0, 0.5))
    row[7] = None  # SalesPrice
    zero_null_qty = list(sale("1_TOWNA_100", 10, 1, 0.0, 0.0, 0.0))
    zero_null_qty[5] = None  # SalesQuantity
    star = make_star(spark, [tuple(row), tuple(zero_null_qty)], catalog=[catalog_row(100, 5.0)])
    flags = {(r.is_return, r.is_anomalous_zero_price) for r in star.flagged.collect()}
    assert flags == {(False, None), (None, None)}


def test_purchase_cost_rules(spark):
    null_price = list(purchase("1_TOWNA_100", 0.0, 5))
    null_price[12] = None
    only_null = list(purchase("2_TOWNB_200", 0.0, 4))
    only_null[12] = None
    star = make_star(
        spark,
        [sale("1_TOWNA_100", 10, 1, 10.0, 10.0, 0.0), sale("2_TOWNB_200", 20, 1, 10.0, 10.0, 0.0),
         sale("3_TOWNC_300", 30, 1, 5.0, 5.0, 0.0)],
        purchases=[purchase("1_TOWNA_100", 6.0, 10), tuple(null_price), tuple(only_null), purchase("3_TOWNC_300", 9.0, 0),
                   purchase("3_TOWNC_300", 9.0, -1)],
        catalog=[catalog_row(100, 1.0), catalog_row(200, 1.0), catalog_row(300, 4.0), catalog_row(300, 6.0)],
    )
    cost = {r.InventoryId: (r.cost_unit, r.cost_source) for r in star.cost_basis.collect()}
    assert cost["1_TOWNA_100"] == (4.0, "purchases_avg")
    assert cost["2_TOWNB_200"] == (0.0, "purchases_avg")
    assert cost["3_TOWNC_300"] == (5.0, "catalog_brand")
    products = star.dim_product.where("brand = 300").collect()
    assert len(products) == 1


def test_item_under_two_products_doubles_its_lines(spark):
    star = make_star(
        spark,
        [sale("1_TOWNA_100", 10, 1, 10.0, 10.0, 0.0), sale("1_TOWNA_100", 10, 2, 20.0, 10.0, 0.0),
         tuple([*sale("1_TOWNA_100", 10, 1, 10.0, 10.0, 0.0)[:2], 200, *sale("1_TOWNA_100", 10, 1, 10.0, 10.0, 0.0)[3:]])],
        catalog=[catalog_row(100, 5.0), catalog_row(200, 7.0, "Whisky B")],
    )
    assert star.fact_sales.count() == 6
    checks = {r.check: (r.passed, r.detail) for r in quality.audit_star(star).collect()}
    assert checks["fact_rows_equal_sales_rows"] == (False, 3)
    conflicts = quality.item_brand_conflicts(star.sources.store_sales).collect()
    assert [(r.InventoryId, r.brands, r.min_brand, r.max_brand, r.lines) for r in conflicts] == [("1_TOWNA_100", 2, 100, 200, 3)]


def test_vendor_names_and_padding(spark):
    a = list(sale("1_TOWNA_100", 10, 1, 10.0, 10.0, 0.0))
    a[13] = "  ZETA CO\t"
    b = list(sale("1_TOWNA_100", 10, 1, 10.0, 10.0, 0.0))
    b[13] = "ALPHA CO"
    star = make_star(spark, [tuple(a), tuple(b)], catalog=[catalog_row(100, 5.0)])
    assert [(r.vendor_no, r.vendor_name) for r in star.dim_vendor.collect()] == [(10, "ALPHA CO")]


def test_only_repeated_lines_are_grouped_whole(spark):
    """The first two lines differ only in the column that holds their text, so their hashes are equal."""
    def line(**values):
        return tuple(values.get(name) for name in SALES_COLUMNS)

    lines = [line(Description="a"), line(Size="a"), *[line(Store=1, SalesDollars=2.5)] * 3, line(Store=2)]
    sales = spark.createDataFrame(lines, TABLE_DDL["store_sales"])
    found = quality.duplicate_sale_lines(sales)
    assert [(row.Store, row.SalesDollars, row.copies) for row in found.collect()] == [(1, 2.5, 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join")  # lines that occur once are left out before
