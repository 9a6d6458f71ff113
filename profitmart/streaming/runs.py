"""Runnable streaming jobs: source path in, checkpointed tables out.

Each ``run_*`` function starts its query with ``availableNow`` (process what
has arrived, then stop) and returns the job's result table read back from
the sink. Calling it again later processes only the files that arrived in
between; the checkpoint guarantees no line is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitmart.session import path_exists
from profitmart.sources.schemas import TABLE_DDL
from profitmart.streaming import sales_stream as ss


def _stream(spark: SparkSession, path: str, max_files: int | None, table: str = "store_sales") -> DataFrame:
    """Stream a table with its declared schema (an empty inbox is fine)."""
    return ss.read_stream(spark, path, TABLE_DDL[table], max_files)


def _append_and_read(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Run an appending stream and read its table back (with the stream's schema,
    so a table that has received nothing yet reads as empty)."""
    ss.append_to_table(stream, f"{out}/table", f"{out}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{out}/table")


def _upsert_and_read(spark: SparkSession, stream: DataFrame, out: str, keys: list[str]) -> DataFrame:
    """Run an updating stream and read the current row of every key."""
    ss.upsert_changes(stream, out, f"{out}/checkpoint", keys)
    return ss.current_rows(spark, out, keys, stream.schema)


def run_sales_to_bronze(spark: SparkSession, sales_path: str, out: str, max_files: int | None = None) -> DataFrame:
    return _append_and_read(spark, ss.bronze_sales(_stream(spark, sales_path, max_files)), out)


def run_distinct_sale_lines(spark: SparkSession, sales_path: str, out: str, max_files: int | None = None) -> DataFrame:
    """One copy of each group of identical lines, in whatever order the files arrive."""
    stream = _stream(spark, sales_path, max_files)
    ss.append_new_lines(stream, out, f"{out}/checkpoint")
    if not path_exists(spark, f"{out}/table"):
        return spark.createDataFrame([], stream.schema)
    return ss.stored_lines(spark, f"{out}/table", stream.schema).select(*stream.columns)


def run_flag_alerts(spark: SparkSession, sales_path: str, out: str, max_files: int | None = None) -> DataFrame:
    return _append_and_read(spark, ss.flag_alerts(_stream(spark, sales_path, max_files)), out)


def run_late_line_counts(spark: SparkSession, sales_path: str, out: str, max_files: int | None = None) -> DataFrame:
    return _upsert_and_read(spark, ss.late_line_counts(_stream(spark, sales_path, max_files)), out, ["arrival_date"])


def run_purchase_cost_updates(
    spark: SparkSession, purchases_path: str, out: str, max_files: int | None = None
) -> DataFrame:
    lines = _stream(spark, purchases_path, max_files, table="purchase_lines")
    return _upsert_and_read(spark, ss.purchase_cost_updates(lines), out, ["InventoryId"])


def run_daily_store_revenue(
    spark: SparkSession, sales_path: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Every store and day with a line in time. Days that can no longer change are also written to ``final``, once."""
    days = ss.daily_store_revenue(_stream(spark, sales_path, max_files))
    current = _upsert_and_read(spark, days, out, ["Store", "SalesDate"])
    columns = ["Store", "SalesDate", "lines", "units", "revenue_net"]
    latest = current.agg(F.max(F.unix_micros("last_arrival"))).first()[0]
    if latest is not None:
        final = ss.closed_days(current).where(F.col("lines") > 0).select(*columns)
        same = (F.col("Store") == F.col("known_Store")) & (F.col("SalesDate") == F.col("known_SalesDate"))
        ss.write_final(final, f"{out}/final", latest, same)
    return current.where(F.col("lines") > 0).select(*columns)
