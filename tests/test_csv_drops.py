"""CSV drop ingestion against a brute-force reading with Python's csv module."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from csv_reference import reference
from profitmart import jobs

INGEST_JOBS = [
    ("sales", "ingest_sales_csv"),
    ("purchases", "ingest_purchases_csv"),
    ("price_catalog", "ingest_price_catalog_csv"),
    ("beg_inv", "ingest_opening_stock_csv"),
    ("end_inv", "ingest_closing_stock_csv"),
    ("invoices", "ingest_invoices_csv"),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, reference(path)


def test_file_validation(spark, folder):
    path, (report, _, _) = folder
    got = {tuple(r) for r in jobs.csv_file_validation(spark, path).collect()}
    assert got == set(report.values())


def test_bad_lines(spark, folder):
    path, (_, _, bad) = folder
    got = {tuple(r) for r in jobs.csv_bad_lines(spark, path).collect()}
    assert got == set(bad)


@pytest.mark.parametrize("source,job", INGEST_JOBS)
def test_ingest(spark, folder, source, job):
    path, (_, typed, _) = folder
    rows = [tuple(r) for r in getattr(jobs, job)(spark, path).collect()]
    assert sorted(rows, key=str) == sorted(typed[source], key=str)


def test_ingest_all_counts(spark, folder):
    path, (report, typed, _) = folder
    got = {r.source: (r.files, r.accepted_files, r.row_count) for r in jobs.ingest_all_counts(spark, path).collect()}
    assert len(got) == 6
    for source, (files, accepted, rows) in got.items():
        mine = [r for r in report.values() if r[1] == source]
        assert files == len(mine)
        assert accepted == sum(1 for r in mine if r[6])
        assert rows == len(typed[source])


def test_tricky_lines(spark):
    from profitmart.sources import csv_drops

    # made-up drop exercising quoting, NULL tokens, padding and a bad value
    lines = [
        ("f1.csv", 1, "invoices", ' Approval ,PONumber,InvoiceDate,VendorNumber,Quantity,Freight,VendorName,PODate,Dollars,PayDate,Extra'),
        ("f1.csv", 2, "invoices", ' None ,7,2016-01-02,5,3,1.5,"ACME, ""Best""",2016-01-01,""," 2016-01-09 ",x'),
        ("f1.csv", 3, "invoices", 'None,\t8 ,2016-02-30,5,3,1.5,V,2016-01-01,2.0,2016-01-09,y'),
    ]
    drops = spark.createDataFrame(lines, "file_name string, line_no int, source string, line string")
    headers = csv_drops.headers(drops)
    lines = csv_drops.checked_lines(drops, headers)
    bad = csv_drops.bad_lines(lines).collect()
    assert [(b.line_no, b.reason, b.column, b.raw_value) for b in bad] == [(3, "bad_value", "InvoiceDate", "2016-02-30")]
    report = csv_drops.file_report(lines, headers).collect()[0]
    assert (report.data_lines, report.bad_lines, report.missing_columns, report.extra_columns, report.accepted) == (2, 1, 0, 1, False)
    checked = lines.where("line_no = 2")
    row = csv_drops.typed_rows(checked, "invoices").collect()[0]
    assert row.Approval == "None" and row.VendorName == 'ACME, "Best"' and row.Dollars is None
    assert str(row.PayDate) == "2016-01-09" and row.PONumber == 7


def test_bad_value_keeps_its_doubled_quotes(spark):
    from profitmart.sources import csv_drops

    # made-up drop with a quote inside a number
    lines = [("f.csv", 1, "invoices", "PONumber,Quantity"), ("f.csv", 2, "invoices", '7,"1""2"')]
    drops = spark.createDataFrame(lines, "file_name string, line_no int, source string, line string")
    bad = csv_drops.bad_lines(csv_drops.checked_lines(drops, csv_drops.headers(drops))).collect()
    assert [(b.column, b.raw_value) for b in bad] == [("Quantity", '1""2')]


def test_long_quoted_fields_and_text_after_a_quote(spark):
    from profitmart.sources.csv_drops import split_fields, unquote

    # made-up lines: a quoted field of 300,000 characters, and text that goes on after the closing quote
    long = 'x,"" ' * 60_000
    lines = [(1, f'1,"{long}",2'), (2, '"abc"def,"g",h"i'), (3, '"a,b"",c",')]
    frame = spark.createDataFrame(lines, "n int, line string").orderBy("n")
    fields = [row[0] for row in frame.select(F.transform(split_fields(F.col("line")), unquote)).collect()]
    assert fields == [["1", long.replace('""', '"'), "2"], ['"abc"def', "g", 'h"i'], ['a,b",c', ""]]
