"""Bronze loading from raw CSV drops: one typed Parquet table per source.

Every line is parsed and checked once. The headers, one row per file, are
written first, so their size is known when the lines are joined to them and no
file's lines have to meet in one task. The checked lines are written next; the
report, the quarantine (the lines of rejected files, with the reason) and the
typed tables all read them.

Each run replaces all its outputs. Rerunning after a stop at any point writes
the same tables, because every output is a pure function of the drops.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitmart.sources import csv_drops
from profitmart.sources.csv_files import read_csv_drops
from profitmart.sources.schemas import SOURCE_COLUMNS

SOURCES = tuple(SOURCE_COLUMNS)


@dataclass
class Loaded:
    """Results of a load, read back from its folder: ``rows`` by source, the file ``report`` and checked ``lines``."""

    report: DataFrame
    lines: DataFrame
    rows: dict[str, DataFrame] = field(default_factory=dict)

    def counts(self) -> DataFrame:
        """Files, accepted files and typed rows of each loaded source, also of those without files."""
        names = self.report.sparkSession.createDataFrame([(source,) for source in self.rows], "source string")
        per_source = self.report.groupBy("source").agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if("accepted").alias("accepted_files"),
            F.sum(F.when(F.col("accepted"), F.col("data_lines"))).alias("row_count"),
        )
        return names.join(per_source, "source", "left").na.fill(0)


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def validate(spark: SparkSession, drops: DataFrame, out_root: str) -> Loaded:
    """Check every line, report on every file, and put the lines of rejected files apart."""
    headers = _written(csv_drops.headers(drops), f"{out_root}/headers")
    lines = _written(csv_drops.checked_lines(drops, headers), f"{out_root}/checked")
    report = _written(csv_drops.file_report(lines, headers), f"{out_root}/report")
    rejected = report.where(~F.col("accepted")).select("file_name", "reason")
    quarantine = lines.select("file_name", "line_no", "source", "line").join(rejected, "file_name")
    quarantine.write.mode("overwrite").parquet(f"{out_root}/quarantine")
    return Loaded(report, lines)


def ingest(spark: SparkSession, drops: DataFrame, out_root: str, sources: tuple[str, ...] = SOURCES) -> Loaded:
    """Validate the files of the given sources and write the typed rows of accepted files, one table per source."""
    unknown = set(sources) - set(SOURCES)
    if unknown:
        raise ValueError(f"unknown sources {sorted(unknown)}")
    loaded = validate(spark, drops.where(F.col("source").isin(list(sources))), out_root)
    accepted = loaded.report.where(F.col("accepted")).select("file_name")
    for source in sources:
        own = loaded.lines.where(F.col("source") == source).join(accepted, "file_name", "left_semi")
        loaded.rows[source] = _written(csv_drops.typed_rows(own, source), f"{out_root}/bronze/{source}")
    return loaded


def ingest_folder(spark: SparkSession, folder: str, out_root: str) -> Loaded:
    """Load raw export files laid out as ``<folder>/<source>/<file>.csv``."""
    return ingest(spark, read_csv_drops(spark, folder), out_root)
