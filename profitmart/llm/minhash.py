"""Near-duplicate documents by the share of word shingles that they have in common.

One hash per shingle serves the whole signature (one-permutation hashing): the
hash decides the bin, and each bin keeps its smallest. Empty bins borrow from a
filled one by a random order of their own, so that any bin of two documents
agrees as often as their sets do. Runs of bins are hashed to bucket keys.

A bucket gives star-shaped candidate pairs, from its most central member to all
others, and their full sets decide. Two members that are not both linked to the
centre can still be linked to each other, but then they differ from the centre
in the same way: both have a shingle that it lacks, or both lack one that it has.
Members are therefore dealt into new buckets by just these, until every bucket is
small enough to compare all of it. So large groups need few pairs, and none that
the bands brought together is missed.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitmart.llm.blocks import utf8
from profitmart.llm.components import connected_components
from profitmart.session import shared_dir

SEED = 11
BINS = 252
#: Chance that the bands miss a pair that is just similar enough.
MISS = 1e-6
#: Buckets up to this size are compared whole. Those dealt anew may be 64 times as large, as their rows tell most
#: pairs apart, and each later round allows twice as many.
SMALL = 8
#: Longs that hold the parities of a set, see :func:`parities`.
PARITY_LONGS = 8
#: Up to so many keys are sent to all workers to pick rows by; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def rows_per_band(percent: int, bins: int = BINS) -> int:
    """The longest run of bins that still brings nearly all pairs of this similarity together."""
    fits = [r for r in range(1, 17) if (1 - (percent / 100) ** r) ** (bins // r) <= MISS]
    return max(fits, default=1)


class Bands:
    """Bucket keys of sets of hashes."""

    def __init__(self, percent: int):
        random = np.random.default_rng(SEED)
        self.rows = rows_per_band(percent)
        self.order = random.permuted(np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1)
        self.factors = random.integers(0, 1 << 63, (BINS // self.rows, self.rows), np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """The smallest hash of each bin. ``hashes`` are sorted, and bins are ranges of them."""
        bins = ((hashes >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
        filled = bins[first].astype(np.int64)
        out, empty = np.empty(BINS, np.uint64), np.ones(BINS, bool)
        out[filled], empty[filled] = hashes[first], False
        out[empty] = hashes[first][self.order[empty][:, filled].argmin(axis=1)]
        return out

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        used = self.signature(hashes)[: self.factors.size].reshape(self.factors.shape)
        return (used * self.factors).sum(axis=1, dtype=np.uint64)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, in lower case (A-Z only); a shorter text is one run."""
    from xxhash import xxh64_intdigest

    split = text.lower().split()
    if not split:
        return np.empty(0, np.uint64)
    joined = b" ".join(split)
    starts = [0, *np.cumsum([len(word) + 1 for word in split]).tolist()]
    runs = zip(starts, starts[words:]) if len(split) > words else [(0, starts[-1])]
    return np.unique(np.array([xxh64_intdigest(joined[a : b - 1], SEED) for a, b in runs], np.uint64))


def parities(hashes: np.ndarray) -> np.ndarray:
    """For each of a few hundred classes of hashes, a bit that tells whether the set has an odd number of them.

    Two sets differ in at least as many hashes as they differ in bits.
    """
    odd = np.bincount((hashes & np.uint64(64 * PARITY_LONGS - 1)).astype(np.int64), minlength=64 * PARITY_LONGS) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def lists(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays of hashes as a column, which holds them as signed integers in the same order."""
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def sketched(text: Column, words: int, percent: int) -> Column:
    """``node`` (a digest of a text's shingles), their number ``size`` and the bucket ``keys``.

    Without words the node is null and there are no keys.
    """
    from xxhash import xxh64_intdigest

    @F.arrow_udf("node long, size int, keys array<long>")
    def of_batch(texts: pa.Array) -> pa.Array:
        bands = Bands(percent)
        nodes, sizes, keys = [], [], []
        for text in utf8(texts):
            found = shingles(text, words)
            nodes.append(xxh64_intdigest(found.tobytes(), SEED) - (1 << 63) if len(found) else None)
            sizes.append(len(found))
            keys.append(bands.keys(found) if len(found) else found)
        columns = [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), lists(keys)]
        return pa.StructArray.from_arrays(columns, ["node", "size", "keys"])

    return of_batch(text)


def picked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Join rows with stored keys, which are distinct. A short list of keys goes to all workers, so no row moves."""
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, keys.columns[0])


def crowded(rows: DataFrame) -> DataFrame:
    """The rows of buckets that hold two nodes not known to be connected, each once."""
    keys = rows.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.min("tied").alias("done"))
    return picked(rows, keys.filter("low < high and not done").select("key").checkpoint()).distinct().checkpoint()


def candidates(rows: DataFrame, small: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` to compare: those of a small bucket that can be similar enough, and a star (``star``) in a
    larger one.

    Two members have at most the lesser of their ``within`` and of their
    ``beyond`` in common, and differ at least in their ``parities``, if known.
    The centre of a star is the member ``near`` to the centre before, and else
    the one that meets most others over all its buckets: of a text and its many
    altered copies, the text itself.
    """
    sized = rows.join(rows.groupBy("key").agg(F.count("*").alias("members")), "key")
    few, many = sized.filter(F.col("members") <= small), sized.filter(F.col("members") > small)
    other = few.select("key", *(F.col(name).alias(f"b_{name}") for name in ("node", "size", "tied", "within", "beyond", "parities")))
    common = F.least("within", "b_within") + F.least("beyond", "b_beyond")
    both = F.col("size") + F.col("b_size")
    apart = reduce(
        Column.__add__,
        (F.bit_count(F.col("parities")[i].bitwiseXOR(F.col("b_parities")[i])) for i in range(PARITY_LONGS)),
    )
    alike = ((100 + percent) * common >= percent * both) & (
        (100 + percent) * F.coalesce(apart, F.lit(0)) <= (100 - percent) * both
    )
    every = few.join(other, "key").filter((F.col("node") < F.col("b_node")) & alike & ~(F.col("tied") & F.col("b_tied")))
    met = many.groupBy("node").agg(F.sum("members").alias("met"))
    centres = many.join(met, "node").groupBy("key").agg(F.max(F.struct("near", "met", "node"))["node"].alias("a"))
    stars = many.join(centres, "key").filter("node != a")
    pairs = every.select(F.col("node").alias("a"), F.col("b_node").alias("b"), F.lit(False).alias("star"))
    return pairs.union(stars.select("a", F.col("node").alias("b"), F.lit(True))).distinct().checkpoint()


def sets_of(pairs: DataFrame, own: DataFrame, documents: DataFrame, words: int) -> DataFrame:
    """``node``, ``shingles`` and ``parities`` of all nodes in the pairs, read from one document of each.

    Only these sets are stored, as most documents have no partner.
    """
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().checkpoint()
    digests = picked(own, nodes).groupBy("node").agg(F.min("digest").alias("digest")).select("digest", "node").checkpoint()
    texts = picked(documents.select("digest", "text"), digests).dropDuplicates(["node"])

    @F.arrow_udf("shingles array<long>, parities array<long>")
    def of_batch(batch: pa.Array) -> pa.Array:
        found = [shingles(text, words) for text in utf8(batch)]
        return pa.StructArray.from_arrays([lists(found), lists([parities(x) for x in found])], ["shingles", "parities"])

    return texts.select("node", of_batch("text").alias("s")).select("node", "s.*").checkpoint()


def compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add the sizes of both sets, the size they have in common and whether that links them.

    Members of stars keep the ``rest`` of their shingles that the centre lacks,
    as far as needed: a partner must share so many of them that one is among
    the first. A partner that shares none of them lacks nearly the same shingles
    of the centre, so one of the first ``missing`` ones too.
    """
    a, b = (sets.select(F.col("node").alias(x), *(F.col(name).alias(f"{x}_{name}") for name in sets.columns[1:])) for x in "ab")
    both = pairs.join(b, "b").join(a.drop("a_parities"), "a").select(
        "a",
        "b",
        "star",
        F.size("a_shingles").alias("a_size"),
        F.size("b_shingles").alias("b_size"),
        F.array_except("b_shingles", "a_shingles").alias("rest"),
        F.when(F.col("star"), F.array_except("a_shingles", "b_shingles")).alias("missing"),
        F.when(F.col("star"), F.col("b_parities")).alias("parities"),
    )
    common = F.col("b_size") - F.size("rest")
    needed = F.greatest(F.lit(1), F.ceil(F.col("b_size") * percent / 100) - F.col("common"))
    linked = 100 * F.col("common") >= percent * (F.col("a_size") + F.col("b_size") - F.col("common"))
    # Linked sets differ in at most this share of either.
    spare = F.floor(F.col("b_size") * (100 - percent) / percent) - F.size("rest")

    def first(name: str, number: Column) -> Column:
        return F.when(F.col("star"), F.slice(name, F.lit(1), F.greatest(F.lit(0), number).cast("int")))

    compared = both.withColumn("common", common).withColumn("linked", linked)
    return compared.withColumns({
        "lacking": F.size("rest"),
        "rest": first("rest", F.size("rest") - needed + 1),
        "missing": first("missing", spare + 1),
    }).checkpoint()


def dealt_anew(compared: DataFrame) -> DataFrame:
    """New buckets for the members of stars that have one without a link."""
    stars = compared.filter("star")
    open_ = stars.groupBy("a").agg(F.min("linked").alias("done")).filter("not done")
    keys = F.transform(
        "rest", lambda shingle, at: F.struct(F.xxhash64("a", shingle).alias("key"), (F.col("lacking") - at).alias("beyond"))
    )
    # Those who meet here first have no shingle in common that the centre lacks.
    nested = F.transform("missing", lambda shingle: F.struct(F.xxhash64("a", shingle).alias("key"), F.lit(0).alias("beyond")))
    dealt = stars.join(open_, "a").withColumn("dealt", F.explode(F.concat(keys, nested)))
    return dealt.select(
        "dealt.key",
        F.col("b").alias("node"),
        F.col("b_size").alias("size"),
        F.col("linked").alias("tied"),
        F.col("common").alias("within"),
        "dealt.beyond",
        (2 * F.col("common") - F.col("b_size")).alias("near"),
        "parities",
    )


def links(own: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Linked pairs ``a``, ``b`` of nodes that connect all nodes within the similarity."""
    banded = own.select(
        F.explode("keys").alias("key"),
        "node",
        "size",
        F.lit(False).alias("tied"),
        F.lit(0).alias("within"),
        F.col("size").alias("beyond"),
        F.lit(0).alias("near"),
        F.lit(None).cast("array<long>").alias("parities"),
    )
    small = SMALL
    pairs = candidates(crowded(banded), small, percent)
    sets = sets_of(pairs, own, documents, words)
    found = []
    while not pairs.isEmpty():
        compared = compare(pairs, sets, percent)
        found.append(compared.filter("linked").select("a", "b"))
        small *= 64 if len(found) == 1 else 2
        pairs = candidates(crowded(dealt_anew(compared)), small, percent)
    return reduce(DataFrame.union, found, pairs.select("a", "b"))


def near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 85, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Id, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked when their sets of distinct ``words``-word shingles
    have at least ``percent`` hundredths of their union in common. A text with
    fewer words is one shingle; null texts and texts without words are linked
    with nothing. ``component_id`` is the smallest id that links lead to, the
    own one included, and ``kept`` tells whether it is the own one. Rows with a
    null id take part; a component of only such rows has a null id and is kept.
    Every row gives one, repeated ones too.
    """
    shared_dir(documents.sparkSession)  # names the folder for checkpoints
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("digest"))
    own = texts.select("id", "digest", sketched(F.col("text"), words, percent).alias("s"))
    own = own.select("id", "digest", "s.*").checkpoint()
    first = own.filter("node is not null").groupBy("node").agg(F.min("id").alias("first_id"))
    roots = connected_components(links(own, texts, words, percent)).withColumnRenamed("node", "a")
    rooted = first.join(roots, first.node == roots.a, "left").select(
        "node", "first_id", F.coalesce("root", "node").alias("root")
    ).checkpoint()
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("node", "component_id")
    out = own.select("id", "node", "size").join(components, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(
        F.col("id").alias(id_column),
        F.col("size").cast("long").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
