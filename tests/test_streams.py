"""Streaming jobs: several micro-batches, a stop and a restart, same final tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from profitmart.streaming import return_bursts, runs
from profitmart.streaming import sales_stream as ss


def _split(source: str, folder: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` files in arrival order (one file per future batch)."""
    table = pq.read_table(source)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def arrivals(small_dir):
    staging = tempfile.mkdtemp(prefix="stream-staging-")
    os.makedirs(os.path.join(staging, "all_sales"))
    os.makedirs(os.path.join(staging, "all_purchases"))
    sales = _split(os.path.join(small_dir, "store_sales.parquet"), os.path.join(staging, "all_sales"), 4)
    purchases = _split(os.path.join(small_dir, "purchase_lines.parquet"), os.path.join(staging, "all_purchases"), 3)
    return sales, purchases


def _feed(paths: list[str], count: int, inbox: str) -> None:
    os.makedirs(inbox, exist_ok=True)
    for path in paths[:count]:
        target = os.path.join(inbox, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


CASES = [
    ("sales", runs.run_sales_to_bronze, ss.STREAM_SALES_TO_BRONZE_SQL),
    ("sales", runs.run_distinct_sale_lines, ss.STREAM_DISTINCT_SALE_LINES_SQL),
    ("sales", runs.run_flag_alerts, ss.STREAM_FLAG_ALERTS_SQL),
    ("sales", runs.run_late_line_counts, ss.STREAM_LATE_LINE_COUNTS_SQL),
    ("sales", runs.run_daily_store_revenue, ss.STREAM_DAILY_STORE_REVENUE_SQL),
    ("purchases", runs.run_purchase_cost_updates, ss.STREAM_PURCHASE_COST_UPDATES_SQL),
]


@pytest.mark.parametrize("kind,run,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_restart_gives_full_result(spark, small_dir, arrivals, kind, run, sql):
    sales, purchases = arrivals
    files = sales if kind == "sales" else purchases
    work = tempfile.mkdtemp(prefix="stream-run-")
    inbox, out = os.path.join(work, "inbox"), os.path.join(work, "out")
    _feed(files, 2, inbox)
    run(spark, inbox, out, max_files=1)  # first run, then the job stops
    _feed(files, len(files), inbox)
    result = run(spark, inbox, out, max_files=1)  # restart picks up the new files only
    result_again = run(spark, inbox, out, max_files=1)  # nothing new: same table
    n = assert_same_rows(result, sql, small_dir, rel=1e-12)
    assert result_again.count() == n


@pytest.mark.parametrize("kind,run,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_files_in_reverse_order_give_full_result(spark, small_dir, arrivals, kind, run, sql):
    files = arrivals[0] if kind == "sales" else arrivals[1]
    work = tempfile.mkdtemp(prefix="stream-reverse-")
    inbox, out = os.path.join(work, "inbox"), os.path.join(work, "out")
    for k, path in enumerate(reversed(files)):
        _feed([path], 1, inbox)
        os.utime(os.path.join(inbox, os.path.basename(path)), (1_000_000 + k, 1_000_000 + k))
        result = run(spark, inbox, out, max_files=1)
    assert_same_rows(result, sql, small_dir, rel=1e-12)


def test_days_close_when_the_latest_arrival_passes_their_limit(spark, arrivals, small_dir):
    days = ss.daily_store_revenue(spark.read.parquet(os.path.join(small_dir, "store_sales.parquet")))
    last = days.agg({"last_arrival": "max"}).first()[0]
    closed = {(r.Store, r.SalesDate) for r in ss.closed_days(days).collect()}
    due = {(r.Store, r.SalesDate) for r in days.collect() if r.SalesDate + dt.timedelta(days=8) <= last.date()}
    assert closed == due and closed


def test_changes_are_merged_at_intervals(spark, small_dir, arrivals, monkeypatch):
    monkeypatch.setattr(ss, "MERGE_EVERY", 2)
    work = tempfile.mkdtemp(prefix="stream-merge-")
    inbox, out = os.path.join(work, "inbox"), os.path.join(work, "out")
    _feed(arrivals[1], len(arrivals[1]), inbox)
    result = runs.run_purchase_cost_updates(spark, inbox, out, max_files=1)
    assert os.path.exists(os.path.join(out, "table", "upto=1"))
    assert_same_rows(result, ss.STREAM_PURCHASE_COST_UPDATES_SQL, small_dir, rel=1e-12)


@pytest.mark.parametrize("run", [runs.run_flag_alerts, runs.run_distinct_sale_lines, runs.run_daily_store_revenue])
def test_empty_inbox_gives_empty_tables(spark, run):
    work = tempfile.mkdtemp(prefix="stream-empty-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    assert run(spark, inbox, os.path.join(work, "out")).count() == 0


def test_lines_without_an_arrival_time_are_kept_once(spark, small_dir, arrivals):
    """Made-up case: the same lines, without an arrival time, come in two batches."""
    work = tempfile.mkdtemp(prefix="stream-null-")
    lines = spark.read.parquet(arrivals[0][0]).limit(5).distinct().withColumn("ArrivedAt", F.lit(None).cast("timestamp"))
    for _ in range(2):
        lines.coalesce(1).write.mode("append").parquet(f"{work}/inbox")
        result = runs.run_distinct_sale_lines(spark, f"{work}/inbox", f"{work}/out", max_files=1)
    assert result.count() == lines.count() > 0


def test_days_are_final_once(spark, small_dir, arrivals):
    work = tempfile.mkdtemp(prefix="stream-final-")
    inbox, out = f"{work}/inbox", f"{work}/out"
    for count in (1, 2, 4):
        _feed(arrivals[0], count, inbox)
        result = runs.run_daily_store_revenue(spark, inbox, out)
        runs.run_daily_store_revenue(spark, inbox, out)  # nothing new
    final = [tuple(r)[:5] for r in spark.read.parquet(f"{out}/final").collect()]
    assert len(final) == len(set(final)) > 0 and len({r[:2] for r in final}) == len(final)
    assert set(final) <= {tuple(r) for r in result.collect()}


def expected_bursts(rows):
    """Runs of different returns in time, day by day."""
    kept = defaultdict(list)
    for row in {tuple(row) for row in rows}:
        row = dict(zip(rows[0].__fields__, row))
        if (row["SalesQuantity"] or 0) < 0 and None not in (row["Store"], row["SalesDate"]):
            if row["ArrivedAt"] < dt.datetime.combine(row["SalesDate"], dt.time()) + dt.timedelta(days=8):
                kept[row["Store"]].append((row["SalesDate"], -row["SalesQuantity"], row["SalesDollars"]))
    out = set()
    for store, found in kept.items():
        runs_ = []
        for day, units, dollars in sorted(found, key=lambda r: r[0]):
            if runs_ and (day - runs_[-1][-1][0]).days <= 1:
                runs_[-1].append((day, units, dollars))
            else:
                runs_.append([(day, units, dollars)])
        for run in runs_:
            if len(run) >= 3:
                values = [-dollars for _, _, dollars in run if dollars is not None]
                out.add((store, run[0][0], run[-1][0], len(run), sum(u for _, u, _ in run), round(sum(values), 2) if values else None))
    return out


@pytest.mark.parametrize("batches", [(4,), (1, 3, 4)])
def test_return_bursts(spark, small_dir, arrivals, batches):
    """Half of the lines are made returns, so that there are bursts; some come twice."""
    work = tempfile.mkdtemp(prefix="stream-bursts-")
    rows = []
    for count in range(1, 5):
        lines = spark.read.parquet(arrivals[0][count - 1])
        units = F.when(F.pmod(F.xxhash64(*lines.columns), F.lit(2)) == 0, -F.abs("SalesQuantity")).otherwise(F.col("SalesQuantity"))
        lines = lines.withColumn("SalesQuantity", units.cast("int"))
        lines.union(lines.limit(20)).coalesce(1).write.parquet(f"{work}/lines/{count}")
        rows += lines.collect()
    taken = 0
    for count in batches:
        for k in range(taken + 1, count + 1):
            spark.read.parquet(f"{work}/lines/{k}").coalesce(1).write.mode("append").parquet(f"{work}/inbox")
        taken = count
        got = return_bursts.run_return_bursts(spark, f"{work}/inbox", f"{work}/out", max_files=1)
    have = {(*tuple(r)[:5], None if r.value_returned is None else round(r.value_returned, 2)) for r in got.collect()}
    assert have == expected_bursts(rows) and have
    final = spark.read.parquet(f"{work}/out/final").collect()
    assert len({(r.Store, r.burst_start) for r in final}) == len(final) > 0
    late = return_bursts.late_returns(return_bursts.stored_returns(spark, f"{work}/out", lines.schema))
    assert late.agg(F.sum("late_returns")).first()[0] > 0
