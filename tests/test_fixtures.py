"""Small hand-built stores: costing, star, rankings, KPIs and audits, with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from profitmart.functions.dates import Calendar
from profitmart.operators import  quality
from profitmart.operators.star import Star
from profitmart.sources.tables import SourceTables

SALES_DDL = (
    "InventoryId string, Store int, Brand int, Description string, Size string, SalesQuantity int, "
    "SalesDollars double, SalesPrice double, SalesDate date, Volume string, Classification tinyint, "
    "ExciseTax double, VendorNo int, VendorName string, ArrivedAt timestamp"
)
PURCHASE_DDL = (
    "InventoryId string, Store int, Brand int, Description string, Size string, VendorNumber int, "
    "VendorName string, PONumber bigint, PODate date, ReceivingDate date, InvoiceDate date, PayDate date, "
    "PurchasePrice double, Quantity int, Dollars double, Classification tinyint, ArrivedAt timestamp"
)
CATALOG_DDL = (
    "Brand int, Description string, Price double, Size string, Volume string, Classification tinyint, "
    "PurchasePrice double, VendorNumber int, VendorName string"
)
STOCK_DDL = "InventoryId string, Store int, City string, Brand int, Description string, Size string, onHand int, Price double, {d} date"

DAY = dt.date(2016, 1, 15)
AT = dt.datetime(2016, 1, 20, 12, 0)
NAMES = {100: "Vodka A", 200: "Whisky B", 300: "Gin C", 400: "Rum D", 500: "Free E"}


def sale(item, vendor, qty, dollars, price, tax, day=DAY):
    brand = int(item.split("_")[-1])
    store = int(item.split("_")[0])
    return (item, store, brand, NAMES[brand], "750mL", qty, dollars, price, day, "750", 1, tax, vendor,
            f"VEN {chr(64 + vendor // 10)}", AT)


def purchase(item, price, qty):
    brand = int(item.split("_")[-1])
    return (item, int(item.split("_")[0]), brand, NAMES[brand], "750mL", 10, "VEN A", 1001, DAY, DAY, DAY, DAY,
            price, qty, price * qty, 1, AT)


@pytest.fixture(scope="module")
def unit_star(spark):
    # Fixture A of the unit tests: seven sale lines covering every cost path.
    sales = [
        sale("1_TOWNA_100", 10, 2, 20.0, 10.0, 1.0),
        sale("1_TOWNA_100", 10, 1, 10.0, 10.0, 0.5),
        sale("2_TOWNB_200", 20, 5, 150.0, 30.0, 7.5),
        sale("3_TOWNC_300", 30, 1, 5.0, 5.0, 0.25),
        sale("1_TOWNA_400", 40, -1, -10.0, 10.0, -0.5),
        sale("1_TOWNA_400", 40, 2, 0.0, 0.0, 0.0),
        sale("4_TOWND_500", 50, 1, 5.0, 5.0, 0.0),
    ]
    purchases = [
        purchase("1_TOWNA_100", 6.0, 10),
        purchase("1_TOWNA_100", 8.0, 5),
        purchase("2_TOWNB_200", 20.0, 3),
        purchase("1_TOWNA_400", 7.0, 5),
    ]
    catalog = [(b, NAMES[b], 10.0, "750mL", "750", 1, c, 10, "VEN A") for b, c in [(100, 7.0), (200, 22.0), (300, 3.0), (400, 7.5)]]
    opening = [(f"{s}_TOWN{chr(64 + s)}_100", s, f"TOWN{chr(64 + s)}", 100, "x", "750mL", 1, 1.0, dt.date(2016, 1, 1)) for s in (1, 2, 3)]
    closing = [(f"{s}_TOWN{chr(64 + s)}_100", s, f"TOWN{chr(64 + s)}", 100, "x", "750mL", 1, 1.0, dt.date(2016, 12, 31)) for s in (1, 2, 3, 4)]
    src = SourceTables.from_frames(
        spark,
        store_sales=spark.createDataFrame(sales, SALES_DDL),
        purchase_lines=spark.createDataFrame(purchases, PURCHASE_DDL),
        price_catalog=spark.createDataFrame(catalog, CATALOG_DDL),
        opening_stock=spark.createDataFrame(opening, STOCK_DDL.format(d="startDate")),
        closing_stock=spark.createDataFrame(closing, STOCK_DDL.format(d="endDate")),
    )
    return Star(src, Calendar())


def test_flags(unit_star):
    rows = unit_star.flagged.collect()
    assert sum(r.is_return for r in rows) == 1
    assert [r.SalesQuantity for r in rows if r.is_anomalous_zero_price] == [2]


def test_fact_rows_and_keys(unit_star):
    fact = unit_star.fact_sales.collect()
    assert len(fact) == 7 and {r.date_fk for r in fact} == {14}
    first = [r for r in fact if r.inventory_fk == "1_TOWNA_100" and r.sales_quantity == 2][0]
    assert first.total_cost == pytest.approx(13.3333, abs=1e-4)
    assert first.revenue_net == 19.0 and first.profit_net == pytest.approx(5.6667, abs=1e-4)


def test_dimensions(unit_star):
    assert sorted(r.store_id for r in unit_star.dim_store.collect()) == [1, 2, 3, 4]
    dates = unit_star.dim_date.orderBy("date_id").collect()
    assert dates[0].date_id == 0 and dates[0].date == dt.date(2016, 1, 1) and len(dates) == 366


def test_audits(unit_star):
    orphans = {r.foreign_key: r.orphans for r in quality.audit_orphans(unit_star).collect()}
    assert orphans["product_fk"] == 1 and orphans["date_fk"] == 0
    profit = {r.is_return: r.violations for r in quality.audit_profit(unit_star.fact_sales).collect()}
    assert profit[True] == 1 and profit.get(False, 0) == 0


@pytest.fixture(scope="module")
def prebuilt(spark):
    # Fixture C: a star given directly; the two flagged rows carry profit on purpose.
    fact_ddl = (
        "inventory_fk string, product_fk int, vendor_fk int, store_fk int, date_fk bigint, sales_quantity int, "
        "revenue_gross double, revenue_net double, excise_tax double, total_cost double, profit_gross double, "
        "profit_net double, is_return boolean, is_anomalous_zero_price boolean, is_cost_missing boolean, cost_source string"
    )
    rows = [
        ("1_A_100", 100, 10, 1, 0, 10, 100.0, 95.0, 5.0, 50.0, 50.0, 45.0, False, False, False, "purchases_avg"),
        ("1_A_200", 200, 10, 1, 0, 5, 100.0, 95.0, 5.0, 80.0, 20.0, 15.0, False, False, False, "purchases_avg"),
        ("2_B_300", 300, 20, 2, 1, 1, 100.0, 95.0, 5.0, 30.0, 70.0, 65.0, False, False, False, "purchases_avg"),
        ("2_B_400", 400, 20, 2, 1, 1, 100.0, 95.0, 5.0, 90.0, 10.0, 5.0, False, False, False, "purchases_avg"),
        ("1_A_400", 400, 20, 1, 2, 1, 10.0, 9.5, 0.5, 9.0, 1.0, 0.5, False, False, False, "purchases_avg"),
        ("1_A_100", 100, 10, 1, 2, 10, 100.0, 95.0, 5.0, 50.0, 50.0, 45.0, False, False, False, "purchases_avg"),
        ("1_A_100", 100, 10, 1, 0, 1, 1000.0, 950.0, 50.0, 450.0, 550.0, 500.0, False, True, False, "purchases_avg"),
        ("2_B_300", 300, 20, 2, 1, 2, 200.0, 190.0, 10.0, 90.0, 110.0, 100.0, False, False, True, "missing"),
    ]
    fact = spark.createDataFrame(rows, fact_ddl)
    products = spark.createDataFrame([(100, "P1"), (200, "P2"), (300, "P3"), (400, "P4")], "brand int, description string")
    vendors = spark.createDataFrame([(10, "V1"), (20, "V2")], "vendor_no int, vendor_name string")
    return fact, products, vendors, Calendar(dt.date(2016, 1, 1), dt.date(2016, 1, 3))
