"""Read raw CSV export files into the line table the CSV jobs validate.

Files are laid out as ``<folder>/<source>/<file>.csv`` (``sales``,
``purchases``, ``price_catalog``, ``beg_inv``, ``end_inv``, ``invoices``).
Each physical line becomes one row ``file_name, line_no, source, line``,
where ``file_name`` is ``<source>/<file>.csv`` and ``line_no`` counts from 1.

Large files are read in parallel blocks. A line's number is its position in
its block plus the number of lines in the file's earlier blocks; the block
counts are a small aggregate (one row per block), so no file is ever read by
a single task or gathered into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_csv_drops(spark: SparkSession, folder: str, pattern: str = "*/*.csv") -> DataFrame:
    """One row per physical line of every CSV file under ``folder``."""
    text = spark.read.text(f"{folder.rstrip('/')}/{pattern}")
    lines = text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    # Within a task, the lines of one block are read in order with consecutive ids.
    blocks = lines.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = lines.join(blocks, ["_path", "_block"], "inner")
    relative = F.regexp_extract(F.col("_path"), r"([^/]+/[^/]+)$", 1)
    return numbered.select(
        relative.alias("file_name"),
        (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1).cast("int").alias("line_no"),
        F.regexp_extract(relative, r"^([^/]+)/", 1).alias("source"),
        "line",
    )
