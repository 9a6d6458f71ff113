"""Incremental fact refresh: merge arrival batches instead of rebuilding.

1. A batch's flagged sale lines and its purchase sums per item (exact, in whole
   millionths) are stored under the batch's number, by item bucket;
2. the items that it names get their costs anew, and only costs that differ from
   the known ones are stored;
3. the batch's lines are added to the fact. Lines of earlier batches are written
   again only for items whose cost moved or that start selling under another
   product.

A fact row counts if its item's costs haven't changed in a later batch than its
own, so nothing stored is ever rewritten in place. Cut-offs and restarts are
those of :mod:`profitmart.plans.arrivals`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from profitmart.functions.dates import Calendar
from profitmart.functions.money import micros_sum
from profitmart.functions.text import trim_ws
from profitmart.operators import costing
from profitmart.operators.star import fact_sales
from profitmart.plans.arrivals import QUARTERS, ArrivalBatches, touched
from profitmart.sources.tables import SourceTables

COST_SCHEMA = StructType([
    StructField("InventoryId", StringType()),
    StructField("Brand", IntegerType()),
    StructField("cost_unit", DoubleType()),
    StructField("cost_source", StringType()),
])


def latest_costs(changes: DataFrame) -> DataFrame:
    """The cost of every item and product after the last change of each."""
    cost = F.max_by(F.struct("cost_unit", "cost_source"), "batch").alias("cost")
    return changes.groupBy("InventoryId", "Brand").agg(cost).select("InventoryId", "Brand", "cost.*")


class IncrementalFact(ArrivalBatches):
    """Keeps a published fact current batch by batch under ``root``."""

    def __init__(
        self, spark: SparkSession, sources: SourceTables, root: str, calendar: Calendar | None = None, buckets: int = 16
    ):
        super().__init__(spark, root, buckets)
        self.sources = sources
        self.calendar = calendar or Calendar()

    def arriving(self) -> list[DataFrame]:
        return [self.sources.store_sales, self.sources.purchase_lines]

    def apply(self, batch: int, new: Column) -> list[int]:
        lines = self.store(costing.flag_sales(self.sources.store_sales.where(new)), "lines", batch, "InventoryId")
        bought = (
            self.sources.purchase_lines.where(new & (F.col("Quantity") > 0))
            .groupBy(trim_ws("InventoryId").alias("InventoryId"))
            .agg(micros_sum(F.col("PurchasePrice") * F.col("Quantity")).alias("spent"), F.sum("Quantity").alias("units"))
        )
        sums = self.store(bought, "purchase_sums", batch, "InventoryId")
        buckets = touched(lines, sums, batch=batch)
        own, arrived = F.col("bucket").isin(buckets), F.col("batch") == batch
        lines, sums = lines.where(own), sums.where(own)

        known = latest_costs(self.stored("cost_changes", batch - 1, COST_SCHEMA).where(own))
        named = lines.where(arrived).select("InventoryId").union(sums.where(arrived).select("InventoryId")).distinct()
        sold = lines.where(arrived).select("InventoryId", "Brand")
        items = sold.union(known.join(named, "InventoryId", "left_semi").select("InventoryId", "Brand")).distinct()
        average = sums.join(named, "InventoryId", "left_semi").groupBy("InventoryId").agg(
            costing.purchase_cost(F.sum("spent"), F.sum("units")).alias("purchase_cost")
        )
        cost = costing.with_unit_cost(items, average, costing.catalog_cost(self.sources.price_catalog))
        changes = self.store(cost.subtract(known), "cost_changes", batch, "InventoryId").where(own)

        moved = changes.where(arrived).select("InventoryId").distinct()
        due = lines.where(arrived).union(lines.where(~arrived).join(moved, "InventoryId", "left_semi").select(lines.columns))
        fact = fact_sales(costing.enrich_sales(due, latest_costs(changes)), self.calendar)
        fact.write.mode("overwrite").parquet(f"{self.root}/fact_rows/batch={batch}")
        return buckets

    def _last(self) -> int:
        done = self.committed()
        if not done:
            raise FileNotFoundError(f"no batch has been applied under {self.root}")
        return done[-1].batch

    def fact(self) -> DataFrame:
        """The fact after the last recorded batch."""
        last = self._last()
        rows = self.spark.read.parquet(f"{self.root}/fact_rows").where(F.col("batch") <= last)
        # Most items have kept the costs of their first batch; only the others have rows that no longer count.
        rewritten = (
            self.stored("cost_changes", last, COST_SCHEMA)
            .groupBy(F.col("InventoryId").alias("inventory_fk"))
            .agg(F.min("batch").alias("first"), F.max("batch").alias("since"))
            .where("first < since")
        )
        valid = F.col("since").isNull() | (F.col("batch") >= F.col("since"))
        return rows.join(rewritten, "inventory_fk", "left").where(valid).drop("batch", "first", "since")

    def cost_table(self) -> DataFrame:
        """Unit costs after the last recorded batch."""
        return latest_costs(self.stored("cost_changes", self._last(), COST_SCHEMA))


__all__ = ["QUARTERS", "IncrementalFact"]
