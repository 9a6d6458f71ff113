"""Passages of benchmark items inside training documents, found through a positional inverted index.

The index is stored as segments. A segment covers a run of whole documents and
holds, for every word in them, the positions where it stands, so segments are
built and searched side by side and no posting list outgrows a task. Test
items are cut into windows of words. In each segment a window starts from the
list of its rarest word; the other lists, shifted by the words' distances, are
intersected with it one by one, rarest first. Shifted positions that agree
exactly are phrases; those that agree within a few words are near matches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from profitmart.llm.blocks import blocks, number_words, utf8
from profitmart.session import shared_dir

#: Maps ASCII letters to lower case and every other ASCII character but digits to a space; the rest are letters.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Text in one segment. A longer document is a segment of its own.
SEGMENT_BYTES = 2_000_000
#: Segments in one Parquet row group, which is held in memory as a whole when it is written or read.
SEGMENTS_PER_GROUP = 4
#: Test items' text that is sent to the workers at once; larger sets are searched in blocks.
#: A worker cuts it into windows, which take about 17 times as much memory.
ITEM_BYTES = 4 << 20
#: Free positions between documents, so that no match reaches from one into the next. The slack is at most this.
GAP = 16
#: Places that are followed at once in a segment.
PLACES = 2_000_000


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def build_index(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the index of all documents in the shared folder and return it.

    Each row is a segment: the ``ids`` of its documents, their ``sizes`` (words
    and one closing position), and for all ``words`` together their ``counts``
    and positions, each as the step (``steps``) from the one before.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(1))
            for block in blocks(texts, SEGMENT_BYTES):
                numbers, sizes, known = number_words([words_of(text) for text in texts[block]], end=True)
                postings = numbers << 32 | np.arange(len(numbers)) + np.repeat(np.arange(len(sizes)) * GAP, sizes)
                postings.sort()
                places = postings[len(sizes) :] & 0xFFFFFFFF
                lists = (
                    batch.column(0)[block],
                    pa.array(sizes, pa.int32()),
                    pa.array(list(known), pa.binary()).cast(pa.string()),
                    pa.array(np.bincount(numbers, minlength=len(known) + 1)[1:], pa.int32()),
                    pa.array(np.diff(places, prepend=0), pa.int32()),
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().hex]), *(pa.ListArray.from_arrays([0, len(x)], x) for x in lists)],
                    names=schema.names,
                )

    spark = documents.sparkSession
    whole = ArrayType(IntegerType())
    schema = StructType([
        StructField("segment", StringType()),
        StructField("ids", ArrayType(documents.schema[id_column].dataType)),
        StructField("sizes", whole),
        StructField("words", ArrayType(StringType())),
        StructField("counts", whole),
        StructField("steps", whole),
    ])
    folder = f"{shared_dir(spark)}/profitmart/indexes/{uuid.uuid4().hex}"
    rows = documents.select(id_column, text).mapInArrow(segments, schema)
    rows.write.option("compression", "zstd").option("parquet.block.row.count.limit", SEGMENTS_PER_GROUP).parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def windows_of(items: list[bytes], size: int) -> tuple[list[bytes], list[tuple[np.ndarray, np.ndarray]]]:
    """The items' words, and for each window length the items and word numbers of all windows.

    An item of fewer than ``size`` words is one window.
    """
    numbers, sizes, known = number_words([words_of(item) for item in items])
    lengths, starts, out = np.minimum(sizes, size), np.cumsum(sizes) - sizes, []
    for length in np.unique(lengths[lengths > 0]):
        own = np.flatnonzero(lengths == length)
        times = sizes[own] - length + 1
        first = np.repeat(starts[own] - np.cumsum(times) + times, times) + np.arange(times.sum())
        out.append((np.repeat(own, times), numbers[first[:, None] + np.arange(length)] - 1))
    return list(known), out


def follow(postings: np.ndarray, sought: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows ``sought`` (rows of word numbers) stand: their rows and first positions.

    ``postings`` holds word number and position, sorted. Each word may stand up
    to ``slack`` positions from its place in the phrase.
    """
    begin = np.searchsorted(postings, sought << 32)
    count = np.searchsorted(postings, (sought + 1) << 32) - begin
    rarest_first = np.argsort(count, axis=1, kind="stable")
    lead = rarest_first[:, :1]
    begin, count = (np.take_along_axis(x, lead, axis=1)[:, 0] for x in (begin, count))
    rows_out, places_out = [], []
    ends = np.cumsum(count)
    cuts = np.searchsorted(ends, np.arange(PLACES, (ends[-1] if len(ends) else 0) + PLACES, PLACES), side="right")
    for a, b in zip([0, *cuts], [*cuts, len(count)]):
        rows = np.repeat(np.arange(a, b), count[a:b])
        at = np.repeat(begin[a:b] - np.cumsum(count[a:b]) + count[a:b], count[a:b]) + np.arange(len(rows))
        places = (postings[at] & 0xFFFFFFFF) - lead[rows, 0]
        for k in range(1, sought.shape[1]):
            word = rarest_first[rows, k]
            wanted = (sought[rows, word] << 32) + places + word
            found = np.searchsorted(postings, wanted - slack)
            near = postings[np.minimum(found, len(postings) - 1)]
            fits = (near >= wanted - slack) & (near <= wanted + slack) & (near >> 32 == sought[rows, word])
            rows, places = rows[fits], places[fits]
        rows_out.append(rows)
        places_out.append(places)
    return np.concatenate(rows_out), np.concatenate(places_out)


def search(index: DataFrame, items: list[tuple], item_type, window: int, slack: int | None) -> DataFrame:
    """Matches of the given items (id and text), as :func:`find_passages` returns them."""
    sent = index.sparkSession.sparkContext.broadcast(items)

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, by_length = windows_of([(text or "").encode() for _, text in sent.value], window)
        known, item_ids = pa.array(known, pa.string()), pa.array([x for x, _ in sent.value], schema_item)
        for batch in batches:
            for i in range(batch.num_rows):
                segment, ids, sizes, words, counts, steps = (column[i] for column in batch.columns)
                counts, sizes = (x.values.to_numpy() for x in (counts, sizes))
                places = np.cumsum(steps.values.to_numpy(), dtype=np.int64)
                postings = np.repeat(np.arange(len(counts), dtype=np.int64), counts) << 32 | places
                numbers = pc.fill_null(pc.index_in(known, value_set=words.values), -1).to_numpy().astype(np.int64)
                starts = np.cumsum(sizes + GAP) - sizes - GAP
                for owners, sought in by_length:
                    sought = numbers[sought]
                    here = np.flatnonzero((sought >= 0).all(axis=1))
                    if not len(here):
                        continue
                    exact = None
                    for near in (0,) if slack is None else (0, slack):
                        rows, at = follow(postings, sought[here], near)
                        key = np.unique(owners[here[rows]] << 32 | np.maximum(at, 0))
                        if near:
                            key = np.setdiff1d(key, exact)
                        exact = key
                        # Windows of an item that overlap or touch are one passage.
                        size = sought.shape[1]
                        new = np.flatnonzero(np.diff(key, prepend=-size - 2) > size)
                        first, last = key[new], key[np.r_[new[1:], len(key)] - 1] if len(new) else key
                        item, first, last = first >> 32, first & 0xFFFFFFFF, last & 0xFFFFFFFF
                        # The first word of a near match may stand after the place that the others point to.
                        doc = np.searchsorted(starts, first + near, side="right") - 1
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([segment.as_py()] * len(new), pa.string()),
                                pa.array(doc, pa.int32()),
                                ids.values.take(pa.array(doc)),
                                item_ids.take(pa.array(item)),
                                pa.array(np.maximum(first - starts[doc], 0), pa.int32()),
                                pa.array(np.minimum(last - starts[doc] + size, sizes[doc] - 1), pa.int32()),
                                pa.array(np.full(len(new), not near)),
                            ],
                            names=schema.names,
                        )

    from pyspark.sql.pandas.types import to_arrow_type

    schema_item = to_arrow_type(item_type)
    schema = StructType([
        StructField("segment", StringType()),
        StructField("place", IntegerType()),
        StructField("id", index.schema["ids"].dataType.elementType),
        StructField("item_id", item_type),
        StructField("first_word", IntegerType()),
        StructField("end_word", IntegerType()),
        StructField("exact", BooleanType()),
    ])
    return index.mapInArrow(matches, schema)


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window: int = 13,
    slack: int | None = 2,
    id_column: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Passages of the indexed documents that hold windows of the items.

    One row for each passage: the document (``id``, and its ``segment`` and
    ``place`` there, which tell rows of equal id apart), the ``item_id``, the
    words ``first_word`` to before ``end_word``, and whether the match is
    ``exact``. Near matches, whose words stand up to ``slack`` positions from
    their place, are left out with ``slack=None``. Items without words match
    nothing. Items are sent to the workers in blocks of bounded size.
    """
    if slack is not None and slack > GAP:
        raise ValueError(f"the slack is at most {GAP}")
    chosen = items.select(F.col(id_column).alias("item_id"), F.col(text).alias("text"))
    total = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // ITEM_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = None
    for i in range(parts):
        own = [tuple(row) for row in chosen.filter(block == i).collect()]
        more = search(index, own, chosen.schema["item_id"].dataType, window, slack)
        found = more if found is None else found.union(more)
    return found


def contamination(
    documents: DataFrame,
    items: DataFrame,
    window: int = 13,
    slack: int | None = 2,
    one_word_in: int = 20,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """For every document, how much of it stands in benchmark items.

    ``n_words``; ``n_hit``, the words inside exact passages; ``item_ids``, the
    items of these passages, each once; ``near_item_ids``, those of near
    matches; and ``contaminated``: some words are hit, and at least one word in
    ``one_word_in``. Null texts have no words. Repeated rows are separate
    documents; items with a null id count as hits but are not listed.
    """
    index = build_index(documents, id_column, text)
    found = find_passages(index, items, window, slack)
    span = F.when(F.col("exact"), F.struct("first_word", "end_word"))
    per_document = found.groupBy("segment", "place").agg(
        F.array_sort(F.collect_list(span)).alias("spans"),
        F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias("item_ids"),
        F.collect_set(F.when(~F.col("exact"), F.col("item_id"))).alias("near_item_ids"),
    )

    def add(total, passage):
        end = F.greatest(total["end"], passage["end_word"])
        return F.struct(end.alias("end"), (total["n"] + end - F.greatest(total["end"], passage["first_word"])).alias("n"))

    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    hit = F.aggregate("spans", none, add, lambda total: total["n"].cast("long"))
    sizes = index.select("segment", F.posexplode(F.arrays_zip("ids", "sizes")).alias("place", "own"))
    empty = F.array().cast(per_document.schema["item_ids"].dataType)
    rows = sizes.join(per_document, ["segment", "place"], "left").select(
        F.col("own.ids").alias(id_column),
        (F.col("own.sizes") - 1).cast("long").alias("n_words"),
        F.coalesce(hit, F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", empty).alias("item_ids"),
        F.coalesce("near_item_ids", empty).alias("near_item_ids"),
    )
    return rows.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_word_in >= F.col("n_words")))


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    window: int = 13,
    one_word_in: int = 20,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    row = F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("digest"))
    marked = documents.select(row.alias("row"), F.col(text).alias("text"))
    found = contamination(marked, items, window, None, one_word_in, "row")
    name = max(documents.columns, key=len) + "_"  # a name that no column has
    dirty = found.filter("contaminated").select(F.col("row").alias(name)).distinct()
    return documents.join(dirty, row.eqNullSafe(F.col(name)), "left_anti")
