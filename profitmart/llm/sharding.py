"""Shards of nearly equal size by consistent hashing with bounded loads.

Shards own many places on a ring, and a row belongs to the next place
clockwise from the hash of its key. A shard takes rows until its share of all
bytes is full; what flows over moves on clockwise to the next shard with room.
Sizes are therefore nearly equal, and most rows stay where their hash puts
them when shards come or go.

The ring is cut into a fixed number of cells. Only the cells' sizes reach the
driver, which decides where each cell goes, or parts of it by byte offset.
"""

from __future__ import annotations

import random
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitmart.session import shared_dir

CELL_BITS = 16


def ring(shards: int, places: int, cells: int) -> list[tuple[int, int]]:
    """Cell and shard of every place, clockwise. A shard's places don't depend on how many shards there are."""
    taken: dict[int, int] = {}
    for shard in range(shards):
        draw = random.Random(shard)
        for _ in range(places):
            taken.setdefault(draw.randrange(cells), shard)
    return sorted(taken.items())


def fill(cells: dict[int, tuple[int, int]], places: list[tuple[int, int]], shards: int, load: float) -> list[tuple[int, int, int]]:
    """Cell, byte offset and shard for every part of a cell: from that offset on, rows go to that shard.

    ``cells`` has the bytes of each cell and of its largest row. A cell moves as
    a whole unless it would fill much of a shard. Large parts are placed first,
    so that small ones even out the rest.
    """
    room = [load * sum(size for size, _ in cells.values()) / shards] * shards
    parts = []
    for cell, (size, largest) in cells.items():
        step = int(max(room[0] / 64, largest)) + 1
        parts.extend((min(step, size - start), cell, start) for start in range(0, max(size, 1), step))
    placed = []
    for size, cell, start in sorted(parts, key=lambda part: (-part[0], part)):
        at = bisect_left(places, (cell, 0))
        way = (places[(at + i) % len(places)][1] for i in range(len(places)))
        shard = next((shard for shard in way if room[shard] >= size), None)
        if shard is None:
            shard = room.index(max(room))
        room[shard] -= size
        placed.append((cell, start, shard))
    return placed


def assign_shards(
    rows: DataFrame, key: list[str], size: Column, shards: int = 16, load: float = 1.0005, places: int = 256
) -> DataFrame:
    """Add ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (numbered from 0 in each shard) to all rows.

    A shard takes ``load`` times the mean size, and more only where no shard has
    room for a row. ``key`` should tell rows apart, as rows of equal key lie in one
    cell; null is a key value like others, a null size counts as 0, and an empty
    table gives an empty table. Columns of the added names are replaced.
    """
    spark = rows.sparkSession
    shared_dir(spark)  # names the folder for checkpoints
    cells = 1 << CELL_BITS
    place = F.xxhash64(*key)
    placed = rows.withColumn("size", F.coalesce(size.cast("long"), F.lit(0))).withColumns(
        {"_place": place, "_cell": F.shiftrightunsigned(place, 64 - CELL_BITS).cast("int")}
    ).checkpoint()
    totals = placed.groupBy("_cell").agg(F.sum("size"), F.max("size"))  # one row for each cell at most
    parts = fill({cell: (size, largest) for cell, size, largest in totals.collect()}, ring(shards, places, cells), shards, load)
    own = F.explode(F.from_json(F.lit(str([list(p) for p in parts])), "array<array<long>>")).alias("part")
    targets = (
        spark.range(1)
        .select(own)
        .select(F.col("part")[0].cast("int").alias("_cell"), F.struct(F.col("part")[1].alias("start"), F.col("part")[2].cast("int").alias("shard")).alias("part"))
        .groupBy("_cell")
        .agg(F.array_sort(F.collect_list("part")).alias("_parts"))
    )
    in_cell = Window.partitionBy("_cell").orderBy("_place", *key, "size")
    before = F.sum("size").over(in_cell.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    sharded = (
        placed.withColumns({"_before": before, "_row": F.row_number().over(in_cell)})
        .join(F.broadcast(targets), "_cell")
        .withColumn("shard", F.element_at(F.filter("_parts", lambda part: part["start"] <= F.col("_before")), -1)["shard"])
        .drop("_parts", "_before", "_place")
        .checkpoint()
    )
    runs = sharded.groupBy("_cell", "shard").agg(F.count("*").alias("n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("_cell", "shard", "_first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_offset"))
    slot = F.col("_offset") + F.col("_row") - F.col("_first")
    return sharded.join(offsets, ["_cell", "shard"]).withColumn("slot", slot).drop("_cell", "_row", "_first", "_offset")
