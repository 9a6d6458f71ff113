"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in few bits are found without comparing
all pairs: the bits are cut into blocks, and as fewer blocks can differ than
there are differing bits, a close pair agrees on all the others. Fingerprints
are therefore grouped by every choice of that many agreeing blocks, and the
Hamming distance decides inside a group. Equal fingerprints are one
fingerprint from the start, and a group gives links that connect its members,
not its pairs, so thousands of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitmart.llm.blocks import utf8
from profitmart.llm.components import connected_components
from profitmart.session import shared_dir

SEED = 42
#: Blocks that agree in every close pair. More of them mean longer keys, hence fewer chance meetings, but more rows.
AGREEING = 3


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text, as a signed 64-bit integer.

    Its features are the runs of ``shingle`` words, repeats included, in lower
    case (A-Z only) and joined by spaces; a shorter text is one feature, and a
    text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *stops.tolist()]
    runs = zip(starts, starts[shingle:]) if len(words) > shingle else [(0, starts[-1])]
    hashes = np.array([xxh64_intdigest(joined[a : b - 1], SEED) for a, b in runs], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprints of a text column; null counts as the empty text."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x, shingle) for x in utf8(texts)], pa.int64())

    return of_batch(text)


def block_masks(bits: int, agreeing: int = AGREEING) -> list[int]:
    """Masks of which every pair of fingerprints within ``bits`` bits agrees on one, as signed integers."""
    edges = [64 * i // (bits + agreeing) for i in range(bits + agreeing + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, agreeing)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def connect(members: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links that join all members within ``bits`` bits of each other, directly or through others.

    A search compares each member it reaches with those not reached yet, so a
    dense group needs few comparisons and gives fewer links than members.
    """
    left = members
    while len(left) > 1:
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached.pop()) <= bits
            found, left = left[near], left[~near]
            reached.extend(found)
            yield from ((int(first), int(x)) for x in found)


def links(distinct: DataFrame, bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fingerprint``) within ``bits`` bits."""
    own = F.col("fingerprint")
    keys = F.array(*[
        F.struct(F.lit(i).cast("long").alias("choice"), own.bitwiseAND(F.lit(mask)).alias("agreed"))
        for i, mask in enumerate(block_masks(bits))
    ])
    keyed = distinct.select("fingerprint", F.inline(keys))

    def connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups come sorted; the last one of a batch may go on in the next."""
        rows = np.empty((3, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                rows = np.concatenate([rows, [column.to_numpy() for column in batch.columns]], axis=1)
            new = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
            edges = np.r_[0, new] if batch is not None else np.r_[0, new, rows.shape[1]]
            found = [
                link
                for k in np.flatnonzero(np.diff(edges) > 1)
                for link in connect(rows[2, edges[k] : edges[k + 1]].view(np.uint64), bits)
            ]
            rows = rows[:, edges[-1] :]
            both = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    grouped = keyed.repartition("choice", "agreed").sortWithinPartitions("choice", "agreed")
    return grouped.select("choice", "agreed", "fingerprint").mapInArrow(connected, "a long, b long")


def near_duplicates(
    documents: DataFrame, shingle: int = 4, bits: int = 4, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Id, ``fingerprint`` and ``component_id`` of every document, and a ``digest`` of its text.

    Documents whose fingerprints differ in at most ``bits`` bits are linked,
    and ``component_id`` is the smallest id that links lead to, the own one
    included. Texts without words share fingerprint 0 and are linked like any
    others. Rows with a null id take part; a component of only such rows has a
    null ``component_id``. Every row is kept, repeated ones too.
    """
    shared_dir(documents.sparkSession)  # names the folder for checkpoints
    own = documents.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("digest"),
        fingerprints(F.col(text), shingle).alias("fingerprint"),
    ).checkpoint()
    first = own.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(links(first, bits))
    rooted = first.join(roots, first.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    ).checkpoint()
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return own.join(components, "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id", "digest"
    )


def keep_one(
    documents: DataFrame, shingle: int = 4, bits: int = 4, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The document with the smallest id of each component, with its own columns.

    Rows that share this id stay together, and so do rows with a null id when
    their component has no other.
    """
    found = near_duplicates(documents, shingle, bits, id_column, text)
    others = found.filter(~F.col(id_column).eqNullSafe(F.col("component_id")))
    others = others.select(F.col(id_column).alias("_id"), F.col("digest").alias("_digest")).distinct()
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_digest"))
    return documents.join(others, same, "left_anti")
