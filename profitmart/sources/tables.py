"""Access to the typed source tables.

The six sources are Parquet tables named ``store_sales``, ``purchase_lines``,
``price_catalog``, ``opening_stock``, ``closing_stock`` and
``vendor_invoices`` in one folder (``<folder>/<name>.parquet``), as the
bronze stage writes them. Reads are lazy; Catalyst prunes the columns and
pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from profitmart.sources.schemas import TABLE_DDL

TABLE_NAMES = (
    "store_sales",
    "purchase_lines",
    "price_catalog",
    "opening_stock",
    "closing_stock",
    "vendor_invoices",
    "csv_drops",
)


@dataclass
class SourceTables:
    """The source tables under one folder, read on first use."""

    spark: SparkSession
    folder: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """The table, read with its declared schema (no footer read at planning time)."""
        if name not in self.overrides:
            reader = self.spark.read
            if name in TABLE_DDL:
                reader = reader.schema(TABLE_DDL[name])
            self.overrides[name] = reader.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        return self.overrides[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "SourceTables":
        """Sources given directly as DataFrames (tests, streams, staged data)."""
        return cls(spark, "", dict(frames))

    @property
    def store_sales(self) -> DataFrame:
        return self.table("store_sales")

    @property
    def purchase_lines(self) -> DataFrame:
        return self.table("purchase_lines")

    @property
    def price_catalog(self) -> DataFrame:
        return self.table("price_catalog")

    @property
    def opening_stock(self) -> DataFrame:
        return self.table("opening_stock")

    @property
    def closing_stock(self) -> DataFrame:
        return self.table("closing_stock")

    @property
    def vendor_invoices(self) -> DataFrame:
        return self.table("vendor_invoices")

    @property
    def csv_drops(self) -> DataFrame:
        return self.table("csv_drops")
