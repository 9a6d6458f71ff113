"""The chain of stages from raw documents to token ids, on small invented documents."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from profitmart.llm import sentencepiece_codec

PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PIECES), reason="TOKENIZER_DIR has no SentencePiece model")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_dropped string"
NOTICE = "Subscribe to our weekly letter"


def prose(seed: int, words: int = 120) -> str:
    """Invented text without repeated passages."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(words))


def folder(spark, path, texts) -> str:
    """Documents, with a column named like one that a stage adds, and a benchmark of one item."""
    rows = [(i, text, "en", None, None if text is None else len(text), "extra") for i, text in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("item", prose(900, 30)), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_takes_effect_on_what_the_one_before_left(spark, tmp_path):
    clean = [(i, f"{prose(i)}\n{NOTICE}") for i in range(12)]
    long = (12, "\n".join(prose(1000 + i, 200) for i in range(100)))
    copies = [(20, prose(20)), (21, prose(20)), (22, prose(20))]
    rejected = [(30, None), (31, ""), (32, "too short"), (33, "again and again " * 60)]
    contaminated = (40, f"{prose(41, 50)} {prose(900, 30)} {prose(42, 50)}")
    sf_dir = folder(spark, tmp_path, [*clean, long, *copies, *rejected, contaminated])
    docs = corpus_pipeline.queries.read(spark, sf_dir, "documents")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf_dir).checkpoint()
        assert after.schema.names == docs.schema.names
        left[name] = {row.doc_id: row.text for row in after.collect()}
        docs = after
    good = {i for i, _ in [*clean, long, *copies, contaminated]}
    assert left["quality rules"].keys() == good
    assert left["line dedup"].keys() == good
    assert [i for i, text in left["line dedup"].items() if NOTICE in text] == [0]
    assert all(left["line dedup"][i] == text.removesuffix(f"\n{NOTICE}") for i, text in clean[1:])
    assert left["near duplicates"].keys() == good - {21, 22}
    assert left["benchmark decontamination"].keys() == good - {21, 22, 40}

    tokens = corpus_pipeline.run(spark, sf_dir)
    codec = sentencepiece_codec.Codec(sentencepiece_codec.read_model(PIECES))
    assert {r.doc_id: bytes(r.token_ids) for r in tokens.collect()} == {
        i: codec.encode(text) for i, text in left["benchmark decontamination"].items()
    }
    assert tokens.filter(~F.col("decodes_to_text")).count() == 0


def test_no_documents_give_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, [])).count() == 0
