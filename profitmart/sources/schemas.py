"""Declared columns of the six source exports.

Each source is listed in its export's usual column order with the Spark SQL
type of every column. The parquet tables carry these columns (plus
``ArrivedAt`` for the two line tables); the raw CSV drops bind them by header
name.
"""

from __future__ import annotations

# Source name -> (column, type) in declared order.
SOURCE_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "sales": (
        ("InventoryId", "string"),
        ("Store", "int"),
        ("Brand", "int"),
        ("Description", "string"),
        ("Size", "string"),
        ("SalesQuantity", "int"),
        ("SalesDollars", "double"),
        ("SalesPrice", "double"),
        ("SalesDate", "date"),
        ("Volume", "string"),
        ("Classification", "tinyint"),
        ("ExciseTax", "double"),
        ("VendorNo", "int"),
        ("VendorName", "string"),
    ),
    "purchases": (
        ("InventoryId", "string"),
        ("Store", "int"),
        ("Brand", "int"),
        ("Description", "string"),
        ("Size", "string"),
        ("VendorNumber", "int"),
        ("VendorName", "string"),
        ("PONumber", "bigint"),
        ("PODate", "date"),
        ("ReceivingDate", "date"),
        ("InvoiceDate", "date"),
        ("PayDate", "date"),
        ("PurchasePrice", "double"),
        ("Quantity", "int"),
        ("Dollars", "double"),
        ("Classification", "tinyint"),
    ),
    "price_catalog": (
        ("Brand", "int"),
        ("Description", "string"),
        ("Price", "double"),
        ("Size", "string"),
        ("Volume", "string"),
        ("Classification", "tinyint"),
        ("PurchasePrice", "double"),
        ("VendorNumber", "int"),
        ("VendorName", "string"),
    ),
    "beg_inv": (
        ("InventoryId", "string"),
        ("Store", "int"),
        ("City", "string"),
        ("Brand", "int"),
        ("Description", "string"),
        ("Size", "string"),
        ("onHand", "int"),
        ("Price", "double"),
        ("startDate", "date"),
    ),
    "end_inv": (
        ("InventoryId", "string"),
        ("Store", "int"),
        ("City", "string"),
        ("Brand", "int"),
        ("Description", "string"),
        ("Size", "string"),
        ("onHand", "int"),
        ("Price", "double"),
        ("endDate", "date"),
    ),
    "invoices": (
        ("VendorNumber", "int"),
        ("VendorName", "string"),
        ("InvoiceDate", "date"),
        ("PONumber", "bigint"),
        ("PODate", "date"),
        ("PayDate", "date"),
        ("Quantity", "int"),
        ("Dollars", "double"),
        ("Freight", "double"),
        ("Approval", "string"),
    ),
}

# Source name -> name of its typed table.
SOURCE_TABLE = {
    "sales": "store_sales",
    "purchases": "purchase_lines",
    "price_catalog": "price_catalog",
    "beg_inv": "opening_stock",
    "end_inv": "closing_stock",
    "invoices": "vendor_invoices",
}

SALES_COLUMNS = [name for name, _ in SOURCE_COLUMNS["sales"]] + ["ArrivedAt"]
SALES_TEXT_COLUMNS = ("InventoryId", "Description", "Size", "Volume", "VendorName")


def ddl(source: str) -> str:
    """Spark DDL string of a source's declared columns."""
    return ", ".join(f"{name} {typ}" for name, typ in SOURCE_COLUMNS[source])


def _table_ddl(source: str, extra: str = "") -> str:
    return ddl(source) + extra


# Spark DDL of each typed source table (the two line tables carry ``ArrivedAt``).
TABLE_DDL = {
    "store_sales": _table_ddl("sales", ", ArrivedAt timestamp"),
    "purchase_lines": _table_ddl("purchases", ", ArrivedAt timestamp"),
    "price_catalog": _table_ddl("price_catalog"),
    "opening_stock": _table_ddl("beg_inv"),
    "closing_stock": _table_ddl("end_inv"),
    "vendor_invoices": _table_ddl("invoices"),
    "order_lines": (
        "OrderLineId bigint, PONumber bigint, PODate date, VendorNumber int, InventoryId string, Store int, "
        "Brand int, OrderedQuantity int"
    ),
    "csv_drops": "file_name string, line_no int, source string, line string",
}
