"""Full, repeatable refresh: sources -> bronze -> silver -> published star.

Every stage is written as Parquet and the next stage reads the written
files, which cuts lineage (a lost executor recomputes from the last written
stage, not from the sources) and lets the whole refresh be rerun after a
stop at any point: each output is overwritten with the same contents, and no
stage writes a table that it reads.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from profitmart.functions.dates import Calendar
from profitmart.functions.text import trim_ws
from profitmart.operators import costing
from profitmart.operators.star import Star, fact_sales
from profitmart.plans.ingest import ingest
from profitmart.plans.publish import STAR_TABLES, PublishedStar
from profitmart.sources.schemas import SOURCE_TABLE
from profitmart.sources.tables import SourceTables

log = logging.getLogger(__name__)

# Bronze table name -> source table it copies.
BRONZE_TABLES = {
    "bronze_sales": "store_sales",
    "bronze_purchases": "purchase_lines",
    "bronze_price_catalog": "price_catalog",
    "bronze_beg_inv": "opening_stock",
    "bronze_end_inv": "closing_stock",
    "bronze_invoices": "vendor_invoices",
}


def bronze_copy(frame: DataFrame) -> DataFrame:
    """The source with every text column trimmed at both ends (case kept)."""
    return frame.select(
        *[
            trim_ws(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in frame.schema.fields
        ]
    )

#: Tables with a row per sale or purchase line.
LARGE_TABLES = ("store_sales", "purchase_lines")


@dataclass
class RefreshResult:
    root: str
    star: PublishedStar
    counts: DataFrame
    cost_source_counts: dict[str, int] = field(default_factory=dict)


def _write_counted(frame: DataFrame, path: str, name: str) -> Observation:
    """Write ``frame`` (replacing ``path``) and count its rows during the write."""
    seen = Observation(name)
    frame.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return seen


def _side_by_side(writes: dict[str, Callable[[], Observation]]) -> dict[str, Observation]:
    """Run writes that don't depend on each other at the same time, so that small ones fill the cores a large one leaves."""
    with ThreadPoolExecutor(len(writes)) as pool:
        started = {name: pool.submit(write) for name, write in writes.items()}
        return {name: write.result() for name, write in started.items()}


def _spread(frame: DataFrame) -> DataFrame:
    """Deal out rows that come from fewer files than there are cores; larger inputs stay as they are read."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(cores) if frame.rdd.getNumPartitions() < cores else frame


def full_refresh(
    spark: SparkSession, sources: SourceTables, root: str, calendar: Calendar | None = None
) -> RefreshResult:
    """Rebuild bronze, silver and the star under ``root`` and report row counts.

    Row counts are observed while each table is written (no second pass);
    the items per cost source are observed on the cost basis inside the
    silver write and logged.
    """
    calendar = calendar or Calendar()
    root = root.rstrip("/")

    def bronze_write(name: str, source: str) -> Callable[[], Observation]:
        rows = sources.table(source)
        rows = _spread(rows) if source in LARGE_TABLES else rows
        return lambda: _write_counted(bronze_copy(rows), f"{root}/bronze/{name}", name)

    counts = _side_by_side({name: bronze_write(name, source) for name, source in BRONZE_TABLES.items()})
    bronze = SourceTables(
        spark, "", {source: spark.read.parquet(f"{root}/bronze/{name}") for name, source in BRONZE_TABLES.items()}
    )
    published, star_counts, by_source = build_star(bronze, root, calendar)
    counts |= star_counts
    rows = [(name, int(seen.get["rows"])) for name, seen in counts.items()]
    table = spark.createDataFrame(rows, "table_name string, row_count bigint")
    return RefreshResult(root, published, table, by_source)


def build_star(
    bronze: SourceTables, root: str, calendar: Calendar
) -> tuple[PublishedStar, dict[str, Observation], dict[str, int]]:
    """Write the silver sales table and the five star tables; also gives row counts and items per cost source.

    The text of the bronze tables is trimmed. The dimensions are written beside the silver table.
    """
    star = Star(bronze, calendar)
    by_source_seen = Observation("cost_sources")
    per_source = [
        F.sum(F.when(F.col("cost_source") == F.lit(src), 1).otherwise(0)).alias(src)
        for src in (costing.COST_PURCHASES, costing.COST_CATALOG, costing.COST_MISSING)
    ]
    flagged = costing.add_flags(bronze.store_sales)
    cost = costing.cost_basis(flagged, bronze.purchase_lines, bronze.price_catalog).observe(by_source_seen, *per_source)
    silver_path, star_root = f"{root}/silver/silver_sales", f"{root}/star"

    def star_write(name: str, frame: DataFrame) -> Callable[[], Observation]:
        return lambda: _write_counted(frame, f"{star_root}/{name}", name)

    enriched = costing.enrich_sales(flagged, cost)
    dimensions = {name: star_write(name, frame) for name, frame in star.tables().items() if name != "fact_sales"}
    counts = _side_by_side(
        {"silver_sales": lambda: _write_counted(enriched, silver_path, "silver_sales")} | dimensions
    )
    silver = bronze.spark.read.parquet(silver_path)

    by_source = {k: int(v or 0) for k, v in by_source_seen.get.items() if v}
    for source, items in sorted(by_source.items()):
        log.info("items costed from %s: %d", source, items)

    fact = fact_sales(silver, calendar).sortWithinPartitions("date_fk", "store_fk")
    counts["fact_sales"] = star_write("fact_sales", fact)()
    return PublishedStar(bronze.spark, star_root, calendar), counts, by_source


def csv_to_star(spark: SparkSession, drops: DataFrame, root: str, calendar: Calendar | None = None) -> PublishedStar:
    """Load raw CSV lines and publish the star built from them.

    Under ``root`` it writes the six typed tables, the report and quarantine of
    rejected files, the silver table and the star, each replacing earlier
    contents. Loaded lines have no arrival time.
    """
    root = root.rstrip("/")
    loaded = ingest(spark, drops, root)
    frames = {SOURCE_TABLE[source]: rows.drop("file_name", "line_no") for source, rows in loaded.rows.items()}
    for name in ("store_sales", "purchase_lines"):
        frames[name] = frames[name].withColumn("ArrivedAt", F.lit(None).cast("timestamp"))
    return build_star(SourceTables(spark, "", frames), root, calendar or Calendar())[0]


__all__ = ["BRONZE_TABLES", "RefreshResult", "STAR_TABLES", "bronze_copy", "full_refresh"]
