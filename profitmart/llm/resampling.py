"""Choose the documents of a corpus that look most like a target text collection.

Words are hashed to buckets. A bucket that is more frequent in the target than
in the corpus raises the weight of a document, so weights are importance
weights of a bag-of-words model. Noise of a Gumbel distribution is added to
them: the highest sums are then a sample without replacement in proportion to
the weights, and the same ids give the same sample.

The highest sums are found without sorting the corpus. Scores are stored, and
jobs that count the rows above a few thresholds at a time narrow down the lowest
score drawn, then the last id drawn with that score. Only the drawn rows are
put in order, by ranges.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitmart.llm.blocks import blocks, number_words, utf8
from profitmart.session import shared_dir

BUCKETS = 10_000
#: Thresholds counted by one job.
THRESHOLDS = 31
# Letters, digits and all characters beyond ASCII belong to words; A-Z become a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_buckets(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word of the texts, and the number of words of each text."""
    words, sizes, numbers = number_words([text.translate(WORD_BYTES).split() for text in texts])
    of_number = np.zeros(len(numbers) + 1, np.int64)
    of_number[1:] = [zlib.crc32(word) % buckets for word in numbers]
    return of_number[words], sizes


def bucket_counts(documents: DataFrame, buckets: int = BUCKETS, text: str = "text") -> np.ndarray:
    """How many words of all documents fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            texts = utf8(batch.column(0))
            for block in blocks(texts):
                total += np.bincount(word_buckets(texts[block], buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "words"])

    found = documents.select(F.col(text).cast("string")).mapInArrow(counted, "bucket long, words long")
    out = np.zeros(buckets, np.int64)
    for bucket, words in found.groupBy("bucket").agg(F.sum("words")).collect():
        out[bucket] = words
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus, floored."""
    own, wanted = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([
        math.floor(1000 * math.log((float(t) + 1) * own / ((float(s) + 1) * wanted))) for s, t in zip(corpus, target)
    ], np.int64)


def weights(text: Column, gain: np.ndarray) -> Column:
    """``n_features``, the words of a text, and ``weight``, the floored mean of their gains (without words: 0)."""

    @F.arrow_udf("n_features long, weight long")
    def of_batch(texts: pa.Array) -> pa.Array:
        raw = utf8(texts)
        sizes, sums = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for block in blocks(raw):
            buckets, words = word_buckets(raw[block], len(gain))
            ends = np.cumsum(words)
            total = np.r_[0, np.cumsum(gain[buckets])]
            sizes.append(words)
            sums.append(total[ends] - total[ends - words])
        n = np.concatenate(sizes)
        mean = np.concatenate(sums) // np.maximum(n, 1)
        return pa.StructArray.from_arrays([pa.array(n), pa.array(mean)], ["n_features", "weight"])

    return of_batch(text)


def noise(id_: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share)))


def highest(rows: DataFrame, columns: list[str], wanted: int) -> Column:
    """A condition that holds for exactly ``wanted`` rows: the highest by the first column, ties by the next ones.

    The columns are integers without nulls, and together differ in all rows.
    Each job counts the rows at or above evenly spaced thresholds, so an
    interval shrinks by a factor of 32 until one value is left.
    """
    drawn, tied = F.lit(False), F.lit(True)
    for column in columns:
        value = F.col(column)
        low, high = rows.filter(tied).agg(F.min(column), F.max(column)).first()
        if not wanted or low is None:
            break
        above = 0  # rows above ``high``
        while low < high:
            steps = min(THRESHOLDS, high - low)
            cuts = [low + (high - low) * i // steps for i in range(1, steps + 1)]
            counts = rows.filter(tied).agg(*(F.count_if(value >= cut) for cut in cuts)).first()
            enough = [cut for cut, count in zip(cuts, counts) if count >= wanted]
            less = [(cut, count) for cut, count in zip(cuts, counts) if count < wanted]
            low = enough[-1] if enough else low
            if less:
                high, above = less[0][0] - 1, less[0][1]
        drawn, tied, wanted = drawn | (tied & (value > low)), tied & (value == low), wanted - above
    return drawn | tied if wanted else drawn


def ranked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Number the rows from 1 by falling columns.

    Ranges of them are sorted apart; only the ranges' sizes reach the driver.
    """
    order = [F.col(column).desc() for column in columns]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()
    before = np.cumsum([0, *(size for _, size in sizes)]).tolist()
    starts = placed.sparkSession.createDataFrame(
        [(row.part, start) for row, start in zip(sizes, before)], "_part long, _start long"
    )
    met = placed.join(F.broadcast(starts), part == F.col("_part"))
    rank = F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return met.withColumn("rank", rank).drop("_place", "_part", "_start")


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    buckets: int = BUCKETS,
    seed: int = 2024,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Id, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with ``min_words`` words at least, ``percent`` hundredths
    are drawn and numbered from 1, the highest score first and of equal scores
    the smaller id; the others have a null rank. Ids are integers. Null texts
    count as empty. Of repeated rows each is drawn by itself, and a null id
    comes after all others of its score.
    """
    shared_dir(documents.sparkSession)  # names the folder for checkpoints
    gain = gains(bucket_counts(documents, buckets, text), bucket_counts(target, buckets, text))
    own = documents.select(F.col(id_column).alias("id"), weights(F.col(text), gain).alias("w"))
    scored = own.select(
        "id",
        "w.*",
        (F.col("w.weight") + noise(F.col("id"), seed)).alias("score"),
        F.coalesce(-F.col("id"), F.lit(-(1 << 63) + 1)).alias("_order"),
        F.monotonically_increasing_id().alias("_row"),
    ).checkpoint()
    enough = scored.filter(F.col("n_features") >= min_words)
    columns = ["score", "_order", "_row"]
    chosen = (F.col("n_features") >= min_words) & highest(enough, columns, enough.count() * percent // 100)
    out = scored.filter(~chosen).withColumn("rank", F.lit(None).cast("long"))
    out = out.unionByName(ranked(scored.filter(chosen), columns))
    return out.select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
