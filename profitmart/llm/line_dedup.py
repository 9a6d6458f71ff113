"""Removal of lines that many documents share, such as menus and notices.

Two Bloom filters keep most lines from moving. The first holds what was seen
once, the second what was seen again; they are filled by all tasks, merged
slice by slice, and the second is sent to all workers. Only lines that it
suspects are shuffled, each as a cryptographic digest of its key, and their
count decides. So even lines that all documents share move 16 bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from profitmart.llm.blocks import utf8
from profitmart.session import shared_dir

SLICE_BITS = 1 << 20


def keys_of(text: bytes) -> dict[bytes, list[int]]:
    """The line numbers of each key: a line stripped of ASCII white space, A-Z in lower case. Blank lines have none."""
    found: dict[bytes, list[int]] = {}
    for i, line in enumerate(text.split(b"\n")):
        if key := line.strip().lower():
            found.setdefault(key, []).append(i)
    return found


def bits_of(keys: list[bytes], size: int) -> np.ndarray:
    """Two filter positions for each key."""
    from xxhash import xxh3_128_digest

    halves = np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<u8").reshape(-1, 2)
    return (halves % np.uint64(size)).astype(np.int64)


def filter_size(texts: DataFrame, most_bytes: int) -> int:
    """Bits of each filter: a power of two, at least 16 for each line, as far as ``most_bytes`` allow."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = texts.agg(F.sum(F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1)).first()[0]
    return min(max(SLICE_BITS, 1 << (16 * (lines or 0)).bit_length()), 8 * most_bytes)


def seen_again(texts: DataFrame, size: int) -> np.ndarray:
    """The second filter over all keys of all documents, as packed bits."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [key for text in utf8(batch.column(0)) for key in keys_of(text)]
            if not keys:
                continue
            bits, times = np.unique(bits_of(keys, size), return_counts=True)
            edges = np.searchsorted(bits, np.arange(0, size + SLICE_BITS, SLICE_BITS))
            rows = [(i, bits[a:b] % SLICE_BITS, times[a:b] > 1) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([i for i, _, _ in rows], pa.int32()),
                    pa.array([own.astype("<u4").tobytes() for _, own, _ in rows], pa.binary()),
                    pa.array([own[again].astype("<u4").tobytes() for _, own, again in rows], pa.binary()),
                ],
                names=["slice", "seen", "again"],
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come one batch at a time, so a slice takes the same memory however many lines there are.
        once, twice = np.zeros(SLICE_BITS, bool), np.zeros(SLICE_BITS, bool)
        for batch in batches:
            own = batch["slice"][:1]
            for seen, again in zip(batch["seen"], batch["again"]):
                seen = np.frombuffer(seen.as_py(), "<u4")
                twice[seen[once[seen]]] = True
                twice[np.frombuffer(again.as_py(), "<u4")] = True
                once[seen] = True
        bits = pa.array([np.packbits(twice).tobytes()], pa.binary())
        yield pa.RecordBatch.from_arrays([own, bits], names=["slice", "bits"])

    filled = texts.mapInArrow(fill, "slice int, seen binary, again binary")
    # Stored first, as a local iterator alone would have the slices merged one partition after another.
    merged = filled.groupBy("slice").applyInArrow(merge, "slice int, bits binary").checkpoint()
    out = np.zeros((size // SLICE_BITS, SLICE_BITS // 8), np.uint8)
    for row in merged.toLocalIterator():  # at most the filter's size in all
        out[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def suspects(texts: DataFrame, size: int, again: np.ndarray) -> DataFrame:
    """One row for each document and key that the filter suspects: the key's digest and its line numbers."""
    sent = texts.sparkSession.sparkContext.broadcast(again)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = sent.value
        for batch in batches:
            owners, keys, lines = [], [], []
            for i, text in enumerate(utf8(batch.column("text"))):
                for key, at in keys_of(text).items():
                    owners.append(i)
                    keys.append(key)
                    lines.append(at)
            if not keys:
                continue
            bits = bits_of(keys, size)
            hit = np.flatnonzero(((twice[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1).all(axis=1))
            own = batch.select(["id", "digest"]).take(pa.array(np.array(owners, np.int64)[hit]))
            digests = [blake2b(keys[i], digest_size=16).digest() for i in hit]
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(digests, pa.binary()), pa.array([lines[i] for i in hit], pa.list_(pa.int32()))],
                names=["id", "digest", "key", "lines"],
            )

    schema = StructType([
        StructField("id", texts.schema["id"].dataType),
        StructField("digest", LongType()),
        StructField("key", BinaryType()),
        StructField("lines", ArrayType(IntegerType())),
    ])
    return texts.mapInArrow(look_up, schema)


def without(text: Column, lines: Column) -> Column:
    """The text without the lines of these numbers; null numbers drop none."""

    @F.arrow_udf("string")
    def remove(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        out = []
        for own, drop in zip(texts.to_pylist(), numbers.to_pylist()):
            if drop and own is not None:
                drop = set(drop)
                own = "\n".join(line for i, line in enumerate(own.split("\n")) if i not in drop)
            out.append(own)
        return pa.array(out, pa.string())

    return remove(text, lines)


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text: str = "text",
    most_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Documents without the lines whose key at least ``min_documents`` of them hold.

    Adds ``n_lines`` (before dropping) and ``n_dropped``. With ``keep_first``
    the first such line stays: that of the smallest id (null before all), and there the topmost.
    The filters grow with the input up to ``most_filter_bytes``; beyond that
    more lines are suspected, moved and counted, and the result is the same.

    Each row counts as a document of its own, but rows of equal id and text are
    treated alike. A null text stays null and counts as one blank line, and
    blank lines always stay. Other columns are kept; ``n_lines`` and
    ``n_dropped`` are replaced.
    """
    shared_dir(documents.sparkSession)  # names the folder for checkpoints
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    size = filter_size(texts, most_filter_bytes)
    again = seen_again(texts.select("text"), size)
    found = suspects(texts, size, again).checkpoint()
    place = F.struct("id", "digest", F.element_at("lines", 1).alias("line"))
    held = found.groupBy("key").agg(F.count("*").alias("held"), F.min(place).alias("first"))
    # Joined as a table of its own, so that Spark can split the rows of a line that very many documents hold.
    common = held.filter(F.col("held") >= min_documents).checkpoint()
    dropped = F.col("lines")
    if keep_first:
        is_first = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("digest") == F.col("first.digest"))
        dropped = F.when(is_first, F.slice("lines", 2, F.size("lines"))).otherwise(dropped)
    drops = (
        found.join(common, "key")
        .select("id", "digest", dropped.alias("lines"))
        .groupBy("id", "digest")
        .agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("_drop"))
        .withColumnsRenamed({"id": "_id", "digest": "_digest"})
    )
    own = F.col(id_column).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_digest"))
    joined = documents.drop("n_lines", "n_dropped").join(drops, own, "left")
    kept = joined.withColumns({
        "n_lines": F.size(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).cast("long"),
        "n_dropped": F.coalesce(F.size("_drop"), F.lit(0)).cast("long"),
    })
    return kept.withColumn(text, without(F.col(text), F.col("_drop"))).drop("_id", "_digest", "_drop")
