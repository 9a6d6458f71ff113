"""Approximate and sampled views of the sale lines, each one pass with bounded error.

* distinct items per store: a Theta sketch per store (exact while a store has
  fewer distinct items than the sketch's nominal entries, about 0.8 % relative
  standard error beyond);
* line-value quantiles: Spark's Greenwald-Khanna ``percentile_approx`` whose
  rank error is at most 1 / accuracy;
* most-sold products: product keys are bounded by the catalog, so an exact
  partial aggregate is cheaper than a frequency sketch and has zero error;
* stratified sample: an independent draw per line from a hash of its place and the seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitmart.functions.text import trim_ws
from profitmart.sources.schemas import SALES_COLUMNS

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_items_per_store(sales: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Estimated distinct (trimmed) items sold per store."""
    items = sales.select("Store", trim_ws("InventoryId").alias("item")).where(
        F.col("Store").isNotNull() & F.col("item").isNotNull()
    )
    sketch = F.theta_sketch_agg("item", lg_nominal_entries)
    return items.groupBy("Store").agg(F.theta_sketch_estimate(sketch).cast("double").alias("distinct_items"))


def approx_line_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line value per store (rank error <= 1/accuracy)."""
    lines = sales.where(F.col("Store").isNotNull() & F.col("SalesDollars").isNotNull())
    q = F.percentile_approx("SalesDollars", list(QUANTILES), accuracy)
    per = lines.groupBy("Store").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return per.select(
        "Store", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_top_products_by_lines(sales: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most sale lines, ranked (ties by smaller Brand)."""
    counts = sales.where(F.col("Brand").isNotNull()).groupBy("Brand").agg(F.count(F.lit(1)).alias("est_lines"))
    order = [F.col("est_lines").desc(), F.col("Brand").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "Brand", "est_lines")


def stratified_sale_line_sample(sales: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each line kept independently with probability ``fraction``.

    Every store (NULL store included) is sampled at the same rate, so the
    sample is uniform within each stratum. ``sales`` is read from files: the draw
    hashes a line's place in its file with the seed, so the same input gives the
    same sample however its files are split among tasks.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be between 0 and 1")
    draw = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed))
    return sales.where(F.pmod(draw, F.lit(1 << 53)) < fraction * (1 << 53)).select(*SALES_COLUMNS)
