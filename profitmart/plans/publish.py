"""Publish the star schema as named Parquet tables and open it again.

Each table lives in ``<root>/<table_name>``. Publishing replaces a table's
contents completely (Spark's overwrite mode); tables are replaced one at a
time, with no cross-table transaction. Column types survive the round trip
(Parquet keeps int, tinyint, bigint, double, boolean, date and string).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitmart.functions.dates import Calendar
from profitmart.operators.star import Scope

STAR_TABLES = ("fact_sales", "dim_product", "dim_vendor", "dim_store", "dim_date")
#: Fact rows that one task sorts and writes.
ROWS_PER_FILE = 1_000_000


def in_files(fact: DataFrame, lines: int) -> DataFrame:
    """Deal out a large fact so that no task has many more rows than a file should hold.

    A fact whose rows fit into a file per core stays where its joins left it.
    Rows are dealt by all their columns, so no item, day or store gathers in one task.
    """
    files = -(-lines // ROWS_PER_FILE)
    cores = fact.sparkSession.sparkContext.defaultParallelism
    return fact.repartition(files, *fact.columns) if files > cores else fact


def publish_tables(tables: dict[str, DataFrame], root: str, lines: int = 0) -> dict[str, str]:
    """Write each frame to ``<root>/<name>``, replacing earlier contents.

    The fact is sorted by date and store within each written file, so the
    Parquet row-group statistics let date- and store-scoped dashboard
    queries skip most of it. ``lines`` is the number of sale lines, if known:
    the memory of a sort then doesn't grow with it.
    """
    paths = {}
    for name, frame in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        if name == "fact_sales":
            frame = in_files(frame, lines).sortWithinPartitions("date_fk", "store_fk")
        frame.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


@dataclass
class PublishedStar:
    """The five published tables read back from a root folder.

    It offers the same reading interface as :class:`profitmart.operators.star.Star`
    (``fact(scope)``, the four dimensions and the calendar), so every report
    runs unchanged on a published star, reading only the fact's columns it
    needs and pushing scope predicates into the Parquet scan.
    """

    spark: SparkSession
    root: str
    calendar: Calendar | None = None
    _frames: dict[str, DataFrame] = field(default_factory=dict, repr=False, compare=False)

    def __post_init__(self) -> None:
        """Without a calendar given, take the one that was published."""
        if self.calendar is None:
            self.calendar = Calendar(*self.dim_date.agg(F.min("date"), F.max("date")).first())

    def table(self, name: str) -> DataFrame:
        """The published table, read once per object (its files are listed once)."""
        if name not in STAR_TABLES:
            raise KeyError(f"{name!r} is not a star table")
        if name not in self._frames:
            path = f"{self.root.rstrip('/')}/{name}"
            try:
                self._frames[name] = self.spark.read.parquet(path)
            except Exception as err:
                raise FileNotFoundError(f"star table {name} is not published under {self.root}") from err
        return self._frames[name]

    @property
    def fact_sales(self) -> DataFrame:
        return self.table("fact_sales")

    @property
    def dim_product(self) -> DataFrame:
        return self.table("dim_product")

    @property
    def dim_vendor(self) -> DataFrame:
        return self.table("dim_vendor")

    @property
    def dim_store(self) -> DataFrame:
        return self.table("dim_store")

    @property
    def dim_date(self) -> DataFrame:
        return self.table("dim_date")

    def fact(self, scope: Scope | None = None) -> DataFrame:
        if scope is None:
            return self.fact_sales
        return self.fact_sales.where(scope.fact_filter(self.calendar))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES}

    def row_counts(self) -> DataFrame:
        """One row per table: table_name, row_count (counted from the published files)."""
        parts = [
            self.table(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
            for name in STAR_TABLES
        ]
        return reduce(DataFrame.unionByName, parts)


def publish_star(tables: dict[str, DataFrame], root: str, spark: SparkSession, lines: int = 0) -> PublishedStar:
    missing = set(STAR_TABLES) - set(tables)
    if missing:
        raise ValueError(f"star is missing {sorted(missing)}")
    publish_tables({name: tables[name] for name in STAR_TABLES}, root, lines)
    return PublishedStar(spark, root)
