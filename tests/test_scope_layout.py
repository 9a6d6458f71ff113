"""The layout of the fact for store and product filters, compared with the files' own footers."""

from __future__ import annotations

import glob
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from profitmart.plans.scope_layout import files_per_value, lay_out, with_range

COLUMNS = ("store_fk", "product_fk")


@pytest.fixture
def fact(spark, tmp_path):
    """Every third line is of one product, and some lines have no store or product."""
    number = F.col("id")
    frame = spark.range(40_000).select(
        F.when(number % 97 != 0, F.pmod(F.hash(number), F.lit(80))).alias("store_fk"),
        F.when(number % 3 == 0, 500).when(number % 89 != 0, F.pmod(F.xxhash64(number), F.lit(1000)).cast("int")).alias("product_fk"),
        F.pmod(F.hash(number, F.lit(1)), F.lit(366)).cast("long").alias("date_fk"),
        number.alias("line"),
    )
    frame.write.parquet(f"{tmp_path}/fact")
    return spark.read.parquet(f"{tmp_path}/fact")


def test_same_rows_and_few_files_for_each_filter(fact, tmp_path):
    laid_out = lay_out(fact, f"{tmp_path}/laid_out")
    assert laid_out.schema == fact.schema
    assert laid_out.exceptAll(fact).count() == 0 and laid_out.count() == fact.count()
    footers = [pq.read_metadata(path) for path in glob.glob(f"{tmp_path}/laid_out/*.parquet")]
    footers = [footer for footer in footers if footer.num_rows]
    lines = {name: Counter(row[0] for row in fact.select(name).collect()) for name in COLUMNS}
    got = files_per_value(laid_out).collect()
    assert len(got) == sum(len(own.keys() - {None}) for own in lines.values())
    shares = {name: [] for name in COLUMNS}
    for row in got:
        spans = []
        for footer in footers:
            groups = [footer.row_group(i).column(COLUMNS.index(row.column)).statistics for i in range(footer.num_row_groups)]
            if groups := [own for own in groups if own.has_min_max]:
                spans.append((min(own.min for own in groups), max(own.max for own in groups)))
        assert row.files == len(spans)
        assert row.files_read == sum(low <= row.value <= high for low, high in spans)
        assert row.lines == lines[row.column][row.value]
        shares[row.column].append(row.files_read / row.files)
    for name in COLUMNS:
        assert sum(shares[name]) / len(shares[name]) < 0.3


def test_no_lines(fact, tmp_path):
    empty = lay_out(fact.limit(0), f"{tmp_path}/empty")
    assert empty.count() == 0 and files_per_value(empty).count() == 0


def test_ranges_count_the_cuts_in_code_that_the_jvm_compiles(spark, capsys):
    cuts = sorted([*range(0, 180, 3), 60, 60, 60])
    values = [None, -5, 0, 1, 59, 60, 61, 177, 500]
    frame = with_range(spark.createDataFrame([(value,) for value in values], "value int"), "value", cuts, "position")
    assert {row.value: row.position for row in frame.collect()} == {
        value: 0 if value is None else sum(value >= cut for cut in cuts) for value in values
    }
    frame.explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
