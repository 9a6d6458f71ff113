"""Distinct items from stored daily sketches, against exact counts."""

import datetime as dt
import random
import tempfile

import pytest

from profitmart.functions.text import trim_ws
from profitmart.plans.assortment import DailyAssortment
from profitmart.sources.tables import SourceTables


def exact(sales, *conditions):
    lines = sales.select("Store", "SalesDate", trim_ws("InventoryId").alias("item")).dropna()
    for condition in conditions:
        lines = lines.where(condition)
    return lines


def test_scopes_without_lines_have_no_items(spark, small_dir):
    job = DailyAssortment(spark, SourceTables(spark, small_dir).store_sales, tempfile.mkdtemp(prefix="assortment-"))
    job.run()
    assert job.distinct_items(stores=[-1]).first()[0] == 0
    assert job.distinct_items(stores=[]).first()[0] == 0
    assert "store_sales" not in job.distinct_items()._jdf.queryExecution().toString()
