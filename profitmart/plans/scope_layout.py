"""A fact table laid out so that filters on store and on product both skip most files.

A table sorted by store spreads every product over all files, and the other way
round. Here each column is cut into ranges that hold about equally many lines,
and the lines follow a Z-order curve through the grid of ranges: a file covers
a small block of it, so the smallest and largest values that Parquet keeps for
each file rule out most files for either filter, and more for both.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from operator import add

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each column has 2**BITS ranges.
BITS = 6
FEWEST_FILES = 64


def curve(positions: list[Column]) -> Column:
    """The place of a grid cell on the Z-order curve: the bits of its positions in turn."""
    return reduce(add, (
        F.shiftleft(F.getbit(position, F.lit(bit)).cast("long"), bit * len(positions) + i)
        for i, position in enumerate(positions)
        for bit in range(BITS)
    ))


def with_range(frame: DataFrame, name: str, cuts: list[float], position: str) -> DataFrame:
    """Add the ``position`` of a column's range: how many cuts are not above the value, 0 for null.

    A binary search finds it. A sum over comparisons with each cut is code that
    is too long for the JVM to compile, and takes minutes for a few million lines.
    """
    ends = sorted(set(cuts))
    if not ends:
        return frame.withColumn(position, F.lit(0))
    search = Bucketizer(
        splits=[float("-inf"), *map(float, ends), float("inf")], inputCol=name, outputCol=position, handleInvalid="keep"
    )
    # A value with many lines has several equal cuts.
    below = F.array(*(F.lit(count) for count in [0, *(bisect_right(cuts, end) for end in ends)]))
    found = F.get(below, F.col(position).cast("int"))
    return search.transform(frame).withColumn(position, F.when(F.col(name).isNull(), 0).otherwise(found))


def lay_out(
    fact: DataFrame,
    path: str,
    columns: tuple[str, ...] = ("store_fk", "product_fk"),
    then: str = "date_fk",
    lines_per_file: int = 5_000_000,
) -> DataFrame:
    """Write a stored fact to ``path`` in the order of the curve over ``columns``, and read it back.

    Lines of one grid cell are ordered by ``then``, which also splits a store and
    product that hold many lines. Null counts as the smallest value. The fact is
    read three times (ranges, file bounds, writing), so pass a written table.
    """
    cuts = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    lines, *bounds = fact.agg(F.count("*"), *(F.percentile_approx(name, cuts, 10_000) for name in columns)).first()
    placed = fact
    for name, own in zip(columns, bounds):
        placed = with_range(placed, name, own or [], f"_{name}")
    placed = placed.withColumn("_place", curve([F.col(f"_{name}") for name in columns]))
    files = max(FEWEST_FILES, lines // lines_per_file)
    ordered = placed.repartitionByRange(files, "_place", then).sortWithinPartitions("_place", then)
    ordered.select(fact.columns).write.mode("overwrite").parquet(path)
    return fact.sparkSession.read.schema(fact.schema).parquet(path)


def files_per_value(table: DataFrame, columns: tuple[str, ...] = ("store_fk", "product_fk")) -> DataFrame:
    """For each value of each column: its ``lines`` and how many of all ``files`` a filter on it must read.

    A file is read if the value lies between the smallest and largest that it
    holds. These ranges are counted in one pass over the sorted values: a value
    needs the files that have begun and not yet ended. ``files`` leaves out those that hold only nulls.
    """
    events = []
    for name in columns:
        value = F.col(name).alias("value")
        held = table.where(F.col(name).isNotNull()).groupBy(F.col("_metadata.file_path").alias("file"), value).agg(
            F.count("*").alias("lines")
        )
        ranges = held.groupBy("file").agg(F.min("value").alias("low"), F.max("value").alias("high"))
        column, none = F.lit(name).alias("column"), F.lit(None).cast("long").alias("lines")
        events += [
            ranges.select(column, F.col("low").alias("value"), F.lit(0).alias("step"), F.lit(1).alias("open"), none),
            held.groupBy("value").agg(F.sum("lines").alias("lines")).select(column, "value", F.lit(1), F.lit(0), "lines"),
            ranges.select(column, F.col("high"), F.lit(2), F.lit(-1), none),
        ]
    own = Window.partitionBy("column")
    so_far = own.orderBy("value", "step").rowsBetween(Window.unboundedPreceding, 0)
    counted = reduce(DataFrame.union, events).select(
        "column",
        "value",
        "lines",
        "step",
        F.sum("open").over(so_far).alias("files_read"),
        F.count_if(F.col("step") == 0).over(own).alias("files"),
    )
    return counted.where("step = 1").drop("step")
