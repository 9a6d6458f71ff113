"""Structured Streaming jobs over arriving sale and purchase lines.

Sources are Parquet folders (or single Parquet files) read with
``readStream``; every job writes through a checkpoint, so a stopped job
restarts where it left off and neither loses nor repeats a line:

* stateless jobs (bronze load, alerts) append to a Parquet file sink, whose
  commit log makes the output exactly-once;
* keyed running totals (late-line counts, purchase costs, daily revenue) run in
  update mode and write each micro-batch's changed keys to
  ``changes/batch_id=N``; rewriting a batch's folder on retry keeps it
  idempotent. Now and then the changes are merged into a table version, so
  the current table is that version and the few changes after it;
* de-duplication compares each micro-batch with the stored lines that arrived
  on the same dates, as copies carry the same arrival time.

No job has a watermark: files may come in any order, and every line counts.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from profitmart.functions.dates import day_start_micros, utc_date
from profitmart.functions.money import MICROS, micros_sum, sql_money_sum
from profitmart.functions.text import sql_trim, trim_ws
from profitmart.operators import costing
from profitmart.operators.costing import FLAGGED_SALES_CTE_SQL
from profitmart.session import path_exists

#: Micro-batches after which changes are merged into a new table version.
MERGE_EVERY = 20
LATE_AFTER_DAYS = 8


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, or one ``.parquet`` file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not path.endswith("/"):
        # A single file: stream it as a one-file glob under its folder.
        folder = os.path.dirname(path)
        return reader.option("basePath", folder).parquet(path[:-1] + "[" + path[-1] + "]")
    return reader.parquet(path)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_table(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Append a stateless stream to a Parquet table, exactly once across restarts."""
    writer = stream.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    if available_now:
        query = writer.trigger(availableNow=True).start()
        _await(query)
        return query
    return writer.start()


def upsert_changes(stream: DataFrame, out_path: str, checkpoint: str, keys: list[str], available_now: bool = True):
    """Write each micro-batch's changed keys (update mode), and merge them into the table at intervals."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/changes/batch_id={batch_id}")
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            merged = current_rows(batch.sparkSession, out_path, keys, batch.schema)
            merged.write.mode("overwrite").parquet(f"{out_path}/table/upto={batch_id}")

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        _await(query)
        return query
    return writer.start()


def current_rows(spark: SparkSession, out_path: str, keys: list[str], schema) -> DataFrame:
    """The latest row of every key: the newest table version and the changes after it."""
    if not path_exists(spark, f"{out_path}/changes"):
        return spark.createDataFrame([], schema)
    values = [name for name in schema.names if name not in keys]
    rows = spark.read.parquet(f"{out_path}/changes")
    if path_exists(spark, f"{out_path}/table"):
        versions = spark.read.parquet(f"{out_path}/table")
        newest = versions.agg(F.max("upto")).first()[0]
        if newest is not None:
            version = versions.where(F.col("upto") == newest).withColumnRenamed("upto", "batch_id")
            rows = rows.where(F.col("batch_id") > newest).unionByName(version)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]).select(*schema.names)


def append_new_lines(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Append the lines that equal no stored one, each once, to ``table/batch_id=N/arrival_date=D``."""
    table = f"{out_path}/table"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.distinct().withColumn("arrival_date", utc_date(F.col("ArrivedAt")))
        if path_exists(batch.sparkSession, table):
            dates = [row[0] for row in new.select("arrival_date").distinct().collect()]
            arrived = F.col("arrival_date").isin([date for date in dates if date])
            if None in dates:
                arrived = F.col("arrival_date").isNull() | arrived
            known = stored_lines(batch.sparkSession, table, batch.schema).where((F.col("batch_id") < batch_id) & arrived)
            same = reduce(and_, (new[name].eqNullSafe(known[name]) for name in batch.columns))
            new = new.join(known, same, "left_anti")
        new.write.mode("overwrite").partitionBy("arrival_date").parquet(f"{table}/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        _await(query)
        return query
    return writer.start()


def write_final(rows: DataFrame, path: str, upto: int, same: Column) -> None:
    """Write final rows that were not written before, to ``upto=<arrival time>``.

    ``same`` compares a row with a written one, whose columns are named
    ``known_...``. A run that is repeated after a stop replaces its own folder.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        schema = StructType([*rows.schema.fields, StructField("upto", LongType())])
        known = spark.read.schema(schema).parquet(path).where(F.col("upto") < upto)
        rows = rows.join(known.select(*(F.col(name).alias(f"known_{name}") for name in rows.columns)), same, "left_anti")
    rows.write.mode("overwrite").parquet(f"{path}/upto={upto}")


def stored_lines(spark: SparkSession, table: str, schema) -> DataFrame:
    """The lines of :func:`append_new_lines` with their ``batch_id`` and ``arrival_date``."""
    keys = StructType([StructField("batch_id", LongType()), StructField("arrival_date", DateType())])
    return spark.read.schema(StructType([*schema.fields, *keys.fields])).parquet(table)


# --- operators on a stream (also valid on a batch DataFrame) ------------------------

def bronze_sales(stream: DataFrame) -> DataFrame:
    """All 15 columns, text trimmed; one row per arriving line."""
    return costing.trimmed_sales(stream)


def flag_alerts(stream: DataFrame) -> DataFrame:
    """An alert per zero-price anomaly or return (anomaly wins)."""
    flagged = costing.flag_sales(stream)
    alert = F.when(F.col("is_anomalous_zero_price"), F.lit("zero_price")).when(F.col("is_return"), F.lit("return"))
    return flagged.where(F.col("is_anomalous_zero_price") | F.col("is_return")).select(
        alert.alias("alert"), "Store", "InventoryId", "SalesDate", "SalesQuantity", "SalesPrice", "ArrivedAt"
    )


def is_late() -> Column:
    """Arrived at or after midnight (UTC) of sale day + 8."""
    return F.unix_micros(F.col("ArrivedAt")) >= day_start_micros(F.col("SalesDate"), LATE_AFTER_DAYS)


def late_line_counts(stream: DataFrame) -> DataFrame:
    """Per arrival day: lines, late lines, undated lines and the largest lag."""
    arrival = utc_date(F.col("ArrivedAt"))
    dated = F.col("SalesDate").isNotNull()
    return stream.groupBy(arrival.alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(dated & is_late(), 1).otherwise(0)).cast("bigint").alias("late_lines"),
        F.sum(F.when(~dated, 1).otherwise(0)).cast("bigint").alias("no_date_lines"),
        F.max(F.datediff(arrival, F.col("SalesDate"))).alias("max_lag_days"),
    )


def purchase_cost_updates(stream: DataFrame) -> DataFrame:
    """Running weighted purchase cost per item (Quantity > 0 lines)."""
    lines = stream.where(F.col("Quantity") > 0).select(
        trim_ws("InventoryId").alias("InventoryId"),
        F.col("Quantity").cast("bigint").alias("q"),
        (F.col("PurchasePrice") * F.col("Quantity")).alias("spend"),
        "ArrivedAt",
    )
    per = lines.where(F.col("InventoryId").isNotNull()).groupBy("InventoryId").agg(
        F.sum("q").alias("units"), micros_sum("spend").alias("_spend"), F.max("ArrivedAt").alias("last_arrival")
    )
    cost = costing.purchase_cost(F.col("_spend"), F.col("units"))
    return per.select("InventoryId", "units", cost.alias("cost_unit"), "last_arrival")


def daily_store_revenue(stream: DataFrame) -> DataFrame:
    """Totals per store and sale day over lines that are not late, the late ones counted apart.

    ``last_arrival`` is the latest arrival among all lines of the store and day.
    """
    on_time = ~is_late()
    dated = stream.where(F.col("Store").isNotNull() & F.col("SalesDate").isNotNull())
    return dated.groupBy("Store", "SalesDate").agg(
        F.count_if(on_time).alias("lines"),
        F.sum(F.when(on_time, F.col("SalesQuantity").cast("bigint"))).alias("units"),
        (micros_sum(F.when(on_time, F.col("SalesDollars") - F.col("ExciseTax"))).cast("double") / MICROS).alias("revenue_net"),
        F.count_if(~on_time).alias("late_lines"),
        F.max("ArrivedAt").alias("last_arrival"),
    )


def closed_days(days: DataFrame) -> DataFrame:
    """The days that lines arriving from now on are too late for, as the latest arrival of all tells.

    A file that is delivered out of order can still correct such a day.
    """
    latest = days.agg(F.max("last_arrival").alias("_latest"))
    over = F.unix_micros("_latest") >= day_start_micros(F.col("SalesDate"), LATE_AFTER_DAYS)
    return days.join(F.broadcast(latest), over).drop("_latest")


# --- SQL references (DuckDB) for the final result of each stream --------------------

_LATE_SQL = "ArrivedAt >= CAST(SalesDate + INTERVAL 8 DAY AS TIMESTAMPTZ)"

STREAM_SALES_TO_BRONZE_SQL = f"""WITH {FLAGGED_SALES_CTE_SQL}
SELECT InventoryId, Store, Brand, Description, Size, SalesQuantity, SalesDollars, SalesPrice, SalesDate, Volume,
       Classification, ExciseTax, VendorNo, VendorName, ArrivedAt FROM flagged"""

STREAM_DISTINCT_SALE_LINES_SQL = "SELECT DISTINCT * FROM store_sales"

STREAM_FLAG_ALERTS_SQL = f"""WITH {FLAGGED_SALES_CTE_SQL}
SELECT CASE WHEN is_anomalous_zero_price THEN 'zero_price' ELSE 'return' END AS alert, Store, InventoryId, SalesDate,
       SalesQuantity, SalesPrice, ArrivedAt
FROM flagged WHERE is_anomalous_zero_price OR is_return"""

STREAM_LATE_LINE_COUNTS_SQL = f"""
SELECT CAST(ArrivedAt AS DATE) AS arrival_date, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(CASE WHEN SalesDate IS NOT NULL AND {_LATE_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS late_lines,
       CAST(SUM(CASE WHEN SalesDate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_date_lines,
       CAST(MAX(CAST(ArrivedAt AS DATE) - SalesDate) AS INTEGER) AS max_lag_days
FROM store_sales GROUP BY 1"""

STREAM_DAILY_STORE_REVENUE_SQL = f"""
SELECT Store, SalesDate, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(SalesQuantity) AS BIGINT) AS units,
       {sql_money_sum('SalesDollars - ExciseTax')} AS revenue_net
FROM store_sales WHERE Store IS NOT NULL AND SalesDate IS NOT NULL AND NOT ({_LATE_SQL})
GROUP BY Store, SalesDate"""

STREAM_PURCHASE_COST_UPDATES_SQL = f"""
SELECT {sql_trim('InventoryId')} AS InventoryId, CAST(SUM(Quantity) AS BIGINT) AS units,
       COALESCE({sql_money_sum('PurchasePrice * Quantity')}, 0) / SUM(Quantity) AS cost_unit, MAX(ArrivedAt) AS last_arrival
FROM purchase_lines WHERE Quantity > 0 AND InventoryId IS NOT NULL GROUP BY 1"""
