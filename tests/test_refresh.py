"""Publishing, full refresh and incremental refresh."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from profitmart.operators.star import FACT_SALES_SQL, Star
from profitmart.plans import incremental, publish, refresh
from profitmart.plans.publish import STAR_TABLES, publish_star
from profitmart.sources.tables import SourceTables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_with_restart_equals_full_fact(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    root = tempfile.mkdtemp(prefix="incremental-")
    incremental.IncrementalFact(spark, SourceTables(spark, path), root).run(incremental.QUARTERS[:2])
    resumed = incremental.IncrementalFact(spark, SourceTables(spark, path), root)
    resumed.run(incremental.QUARTERS)
    resumed.run()
    assert [p.batch for p in resumed.committed()] == [1, 2, 3, 4]
    assert_same_rows(resumed.fact(), FACT_SALES_SQL, path, rel=1e-12)
    resumed.run()  # nothing left to apply
    assert len(resumed.committed()) == 4


def test_incremental_takes_lines_added_after_a_finished_run(spark, small_dir):
    root = tempfile.mkdtemp(prefix="incremental-")
    whole = SourceTables(spark, small_dir)
    early = F.col("ArrivedAt") < F.lit(dt.datetime(2016, 9, 1))
    part = SourceTables(
        spark,
        small_dir,
        {"store_sales": whole.store_sales.where(early), "purchase_lines": whole.purchase_lines.where(early)},
    )
    incremental.IncrementalFact(spark, part, root).run()
    later = incremental.IncrementalFact(spark, whole, root)
    later.run()
    assert_same_rows(later.fact(), FACT_SALES_SQL, small_dir, rel=1e-12)


def test_incremental_resumes_after_a_stop_in_the_first_progress_write(spark, small_dir):
    root = tempfile.mkdtemp(prefix="incremental-")
    os.makedirs(f"{root}/progress/record=1/_temporary/0")
    job = incremental.IncrementalFact(spark, SourceTables(spark, small_dir), root)
    assert job.committed() == []
    job.run()
    assert_same_rows(job.fact(), FACT_SALES_SQL, small_dir, rel=1e-12)


def test_full_refresh_is_repeatable(spark, small_dir):
    root = tempfile.mkdtemp(prefix="refresh-")
    first = {r.table_name: r.row_count for r in refresh.full_refresh(spark, SourceTables(spark, small_dir), root).counts.collect()}
    second = refresh.full_refresh(spark, SourceTables(spark, small_dir), root)
    assert {r.table_name: r.row_count for r in second.counts.collect()} == first
    assert len(first) == 12 and first["silver_sales"] == first["fact_sales"]
    assert_same_rows(second.star.fact_sales, FACT_SALES_SQL, small_dir, rel=1e-12)


def test_publish_replaces_and_keeps_types(spark, small_dir):
    root = tempfile.mkdtemp(prefix="publish-")
    star = Star(SourceTables(spark, small_dir))
    published = publish_star(star.tables(), root, spark)
    for name in STAR_TABLES:
        assert [f.name for f in published.table(name).schema] == [f.name for f in star.tables()[name].schema]
        assert [f.dataType for f in published.table(name).schema] == [f.dataType for f in star.tables()[name].schema]
    smaller = {name: frame.limit(1) for name, frame in star.tables().items()}
    again = publish_star(smaller, root, spark)
    assert {r.table_name: r.row_count for r in again.row_counts().collect()} == {name: 1 for name in STAR_TABLES}


def test_no_task_sorts_more_of_the_fact_than_a_file_holds(spark, monkeypatch):
    monkeypatch.setattr(publish, "ROWS_PER_FILE", 100)
    root = tempfile.mkdtemp(prefix="publish-")
    fact = spark.range(2000).selectExpr("id % 7 AS date_fk", "1 AS store_fk", "IF(id < 1500, 'much sold', 'other') AS inventory_fk", "id AS sales_quantity")
    publish.publish_tables({"fact_sales": fact}, root, lines=2000)
    written = spark.read.parquet(f"{root}/fact_sales")
    assert sorted(written.collect()) == sorted(fact.collect())
    assert max(r["count"] for r in written.groupBy(F.input_file_name()).count().collect()) < 200


def test_incremental_with_an_empty_batch(spark, small_dir):
    root = tempfile.mkdtemp(prefix="incremental-")
    utc = dt.timezone.utc
    cuts = [
        dt.datetime(2016, 6, 1, tzinfo=utc),
        dt.datetime(2016, 6, 1, 0, 0, 0, 1, tzinfo=utc),  # one microsecond: nothing arrives in it
        dt.datetime(2100, 1, 1, tzinfo=utc),
    ]
    job = incremental.IncrementalFact(spark, SourceTables(spark, small_dir), root)
    job.run(cuts)
    assert_same_rows(job.fact(), FACT_SALES_SQL, small_dir, rel=1e-12)


def test_csv_files_become_a_star(spark, data_root):
    """The published fact equals the one built from the typed rows of accepted files."""
    from csv_reference import reference

    for folder in ("sf0.001", "odd"):
        path = f"{data_root}/{folder}"
        root = tempfile.mkdtemp(prefix="from-csv-")
        drops = SourceTables(spark, path).csv_drops
        published = refresh.csv_to_star(spark, drops, root)
        again = refresh.csv_to_star(spark, drops, root)
        _, typed, _ = reference(path)
        assert published.fact_sales.count() == again.fact_sales.count() >= len(typed["sales"]) > 0
        assert published.dim_product.count() == len({row[2] for row in typed["price_catalog"]})


def test_published_star_keeps_its_calendar(spark, small_dir):
    from profitmart.functions.dates import Calendar
    from profitmart.plans.publish import PublishedStar

    root = tempfile.mkdtemp(prefix="publish-")
    calendar = Calendar(dt.date(2016, 3, 1), dt.date(2016, 5, 31))
    publish_star(Star(SourceTables(spark, small_dir), calendar).tables(), root, spark)
    assert PublishedStar(spark, root).calendar == calendar


def test_inputs_with_similar_paths_get_different_folders(spark):
    from profitmart.session import output_root

    assert output_root(spark, "/data/sf0.1") != output_root(spark, "/data/sf0_1")
    assert output_root(spark, "/data/sf0.1/") == output_root(spark, "/data/sf0.1")


def test_incremental_rewrites_only_items_whose_cost_moved(spark, small_dir):
    whole = SourceTables(spark, small_dir)
    cut = dt.datetime(2016, 7, 1, tzinfo=dt.timezone.utc)
    few = F.pmod(F.xxhash64(F.trim("InventoryId")), F.lit(8)) == 0
    arriving = (F.col("ArrivedAt") < F.lit(cut)) | few
    part = SourceTables(
        spark,
        small_dir,
        {"store_sales": whole.store_sales.where(arriving), "purchase_lines": whole.purchase_lines.where(arriving)},
    )
    root = tempfile.mkdtemp(prefix="incremental-")
    job = incremental.IncrementalFact(spark, part, root)
    job.run([cut, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)])
    star = Star(part)
    assert sorted(map(repr, job.fact().select(star.fact_sales.columns).collect())) == sorted(map(repr, star.fact_sales.collect()))
    assert sorted(map(repr, job.cost_table().collect())) == sorted(map(repr, star.cost_basis.collect()))
    written = spark.read.parquet(f"{root}/fact_rows/batch=2")
    named = F.pmod(F.xxhash64("inventory_fk"), F.lit(8)) == 0
    assert 0 < written.count() == written.where(named).count() < 0.5 * job.fact().count()
