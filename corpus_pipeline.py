"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it left, as a table with the
columns of ``documents``, and the last one returns their tokens. :func:`run`
writes every stage's result and reads it again for the next, so a lost machine
costs no more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitmart.llm import decontamination, line_dedup, queries, repetition, sentencepiece_codec, simhash
from profitmart.session import shared_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return repetition.apply_rules(docs).filter("kept").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each line that ten documents or more share in the first of them only, so that no text is lost."""
    kept = line_dedup.drop_common_lines(docs, min_documents=10, keep_first=True)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs, shingle=4, bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    return decontamination.drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, and whether they decode to the text they came from."""
    tokens = sentencepiece_codec.tokenize(docs, queries.piece_model())
    same = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return tokens.select("doc_id", "lang", "source", "n_tokens", "token_ids", same.alias("decodes_to_text"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each run writes to a new folder under the shared one."""
    out = f"{shared_dir(spark)}/profitmart/pipeline/{uuid.uuid4().hex}"
    docs = queries.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
