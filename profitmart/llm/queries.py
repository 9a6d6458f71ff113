"""The training-data operators applied to the tables of one folder.

Each function takes the session and the folder that holds ``<table>.parquet``
and returns one row per document, page or conversation: figures and digests of
what the operator produced, small enough to keep and compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitmart.llm import (
    decontamination,
    licences,
    line_dedup,
    main_text,
    minhash,
    personal_data,
    repetition,
    resampling,
    sentencepiece_codec,
    sharding,
    simhash,
    whitening,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def piece_model() -> bytes:
    """The SentencePiece BPE model in the folder that TOKENIZER_DIR names."""
    return sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and of the decoded text."""
    return sentencepiece_codec.tokenize(read(spark, folder, "documents"), piece_model()).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbol and repetition figures of every document, and whether the quality rules keep it."""
    return repetition.apply_rules(read(spark, folder, "documents")).select(
        "doc_id", *repetition.FIELDS[:5], "base_failed", "kept", *repetition.FIELDS[5:]
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document id that close fingerprints lead to."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle=4, bits=4).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles of every document, and the smallest id among the documents that share most of them."""
    return minhash.near_duplicates(read(spark, folder, "documents"), words=5, percent=85)


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark texts: each document's weight, score and rank."""
    return resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), percent=10)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 components of most variance, scaled to unit variance."""
    return whitening.whiten(read(spark, folder, "embeddings"), components=16)


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the lines that ten documents or more share: line counts and a digest of each document's remaining text."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(documents, min_documents=10, keep_first=False).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its words that stand in benchmark passages and the items they come from."""
    found = decontamination.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    items = F.array_sort(F.col("item_ids").cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the spans of fixed form, and the list of all spans."""
    found = personal_data.find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("spans", lambda s: s["fixed"])
    counts = {f"n_{kind}": F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long") for kind in personal_data.BASE_KINDS}
    return found.select(
        "doc_id",
        *(count.alias(name) for name, count in counts.items()),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents over 16 shards of nearly equal bytes."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    sized = documents.select("doc_id", F.crc32(text).alias("text_crc32"), (F.octet_length(text) + 1).alias("bytes"))
    return sharding.assign_shards(sized, ["doc_id", "text_crc32"], F.col("bytes")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, folder, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that states a licence, with the licence's family."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return licences.find_licences(documents, licences.train(spark, documents))
