"""Operators that compare documents with each other, on small invented tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from profitmart.llm import chat_format, decontamination, line_dedup, sharding, simhash
from profitmart.llm.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, (7, 5), (5, 6), (6, 7), (1, 1), *((200, i) for i in range(201, 260))]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(101, 161)} | {6: 5, 7: 5} | {i: 200 for i in range(201, 260)}
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_block_masks_cover_all_close_pairs():
    draw, masks = random.Random(4), simhash.block_masks(4)
    for _ in range(5000):
        flips = sum(1 << bit for bit in draw.sample(range(64), 4))
        assert any(mask & flips == 0 for mask in masks)


def test_near_duplicates_equal_comparing_all_pairs(spark):
    draw = random.Random(8)
    base = ["".join(draw.choices("abcdef", k=5)) for _ in range(300)]
    texts = [None, "", " \n", "one", "one two"]
    for _ in range(60):
        words = list(base)
        for _ in range(draw.randrange(4)):
            words[draw.randrange(300)] = "changed"
        texts.append(" ".join(words).upper() if draw.random() < 0.3 else " ".join(words))
    frame = spark.createDataFrame([(100 - i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, root int")
    rows = simhash.near_duplicates(frame).collect()
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows}
    group = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if bin(prints[a] ^ prints[b]).count("1") <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {r.doc_id: r.component_id for r in rows} == group
    assert {r.doc_id for r in simhash.keep_one(frame).collect()} == set(group.values())


def test_near_duplicates_with_null_and_repeated_ids(spark):
    frame = spark.createDataFrame([(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (None, "x")], "doc_id long, text string")
    assert Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(frame).collect()) == {(None, 3): 1, (3, 3): 2, (None, None): 1}
    assert Counter(r.doc_id for r in simhash.keep_one(frame).collect()) == {3: 2, None: 1}
    assert simhash.keep_one(frame.limit(0)).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines_equal_counting_all(spark, keep_first):
    draw = random.Random(6)
    pool = ["Menu", " menu\t", "Terms of use", "éclair", "ÉCLAIR", "", "  ", *(f"line {i}" for i in range(60))]
    texts = {i: "\n".join(draw.choices(pool, k=draw.randrange(1, 9))) for i in range(80)}
    texts |= {80: None, 81: "x\n" * 2000}
    ascii_lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\v\f\r").translate(ascii_lower)
    held = Counter(k for text in texts.values() for k in {key(line) for line in (text or "").split("\n")} if k)
    want, seen = {}, set()
    for i, text in sorted(texts.items()):
        kept = []
        for line in (text or "").split("\n"):
            k = key(line)
            if held[k] < 4 or keep_first and k not in seen:
                kept.append(line)
            seen.add(k)
        want[i] = (None if text is None else "\n".join(kept), (text or "").count("\n") + 1, (text or "").count("\n") + 1 - len(kept))
    frame = spark.createDataFrame([(i, text, "x") for i, text in texts.items()], "doc_id long, text string, n_lines string")
    rows = line_dedup.drop_common_lines(frame, min_documents=4, keep_first=keep_first).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == want
    assert line_dedup.drop_common_lines(frame.limit(0)).count() == 0


def test_shared_lines_move_as_short_keys_however_long_they_are(spark):
    rows = [(i, i, f"{'Long notice ' * 500}\nown line {i}") for i in range(3)]
    texts = spark.createDataFrame(rows, "id long, digest long, text string")
    every_bit = np.full(line_dedup.SLICE_BITS // 8, 255, np.uint8)
    found = line_dedup.suspects(texts, line_dedup.SLICE_BITS, every_bit).collect()
    assert {len(r.key) for r in found} == {16}
    assert sorted(Counter(bytes(r.key) for r in found).values()) == [1, 1, 1, 3]


def test_index_is_written_in_small_row_groups(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(300_000)), lambda i: F.hex(i * 7 + F.col("doc_id")))
    documents = spark.range(12, numPartitions=1).withColumnRenamed("id", "doc_id").withColumn("text", F.array_join(words, " "))
    files = [pq.ParquetFile(urlparse(path).path).metadata for path in decontamination.build_index(documents).inputFiles()]
    groups = [own.row_group(i) for own in files for i in range(own.num_row_groups)]
    assert sum(group.num_rows for group in groups) == 12
    assert max(group.num_rows for group in groups) <= decontamination.SEGMENTS_PER_GROUP


def test_passages_equal_comparing_all_windows(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["the", "of"] * 10
    items = [(i % 12, " ".join(draw.choices(words, k=draw.randrange(30)))) for i in range(14)] + [(20, None), (21, "Short, item")]
    texts = []
    for _ in range(60):
        own = draw.choices(words, k=draw.randrange(80))
        if draw.random() < 0.5:
            part = (draw.choice(items)[1] or "").split()
            own[3:3] = part[draw.randrange(3) : len(part) - draw.randrange(3)]
        texts.append("! ".join(own).upper())
    texts += [None, "", "a short item"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: [w.decode() for w in decontamination.words_of((text or "").encode())]
    windows = defaultdict(set)
    for item, text in items:
        own = split(text)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[i : i + size])].add(item)
    rows = {r.doc_id: r for r in decontamination.contamination(frame, benchmark).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        row = rows[i]
        assert (row.n_words, row.n_hit, set(row.item_ids)) == (len(own), len(hit), found)
        assert row.contaminated == (20 * len(hit) >= len(own) and bool(hit))
    clean = {r.doc_id for r in decontamination.drop_contaminated(frame, benchmark).collect()}
    assert clean == {i for i, row in rows.items() if not row.contaminated}


def test_near_passages_allow_a_word_more(spark):
    quote = "one two three four five six seven eight nine ten eleven twelve thirteen"
    texts = [quote, quote.replace("six", "six more"), quote.replace("six", "other"), "thirteen twelve " + quote[:20]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([("a", quote)], "item_id string, text string")
    rows = {r.doc_id: (r.item_ids, r.near_item_ids) for r in decontamination.contamination(frame, items).collect()}
    assert rows == {0: (["a"], []), 1: ([], ["a"]), 2: ([], []), 3: ([], [])}
    assert decontamination.contamination(frame.limit(0), items).count() == 0
    assert not any(r.n_hit for r in decontamination.contamination(frame, items.limit(0)).collect())


def test_near_passages_stay_inside_a_document(spark):
    quote = "one two three four five six seven eight nine ten eleven twelve thirteen"
    halves = [quote[: quote.index("seven")], quote[quote.index("seven") :], "", quote.replace("one", "one and"), quote]
    frame = spark.createDataFrame([(i, text, 1) for i, text in enumerate(halves)], "doc_id long, text string, _row int").coalesce(1)
    items = spark.createDataFrame([("a", quote)], "item_id string, text string")
    rows = {r.doc_id: (r.item_ids, r.near_item_ids) for r in decontamination.contamination(frame, items).collect()}
    assert rows == {0: ([], []), 1: ([], []), 2: ([], []), 3: ([], ["a"]), 4: (["a"], [])}
    assert {r.doc_id for r in decontamination.drop_contaminated(frame, items).collect()} == {0, 1, 2, 3}


def test_shards_are_even_and_slots_gapless(spark):
    rows = spark.range(4000).select("id", (F.pmod(F.xxhash64("id"), F.lit(1000)) + 1).alias("bytes"), F.lit("x").alias("shard"))
    out = sharding.assign_shards(rows, ["id"], F.col("bytes"), shards=7).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(out) == 4000 and len(sizes) == 7 and sizes.max() - sizes.min() <= 0.01 * sizes.mean() + 1000
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in out.groupby("shard").slot)
    # One more shard moves little more than the rows it takes.
    more = sharding.assign_shards(rows, ["id"], F.col("bytes"), shards=8).toPandas()
    moved = (out.set_index("id").shard != more.set_index("id").shard.reindex(out.id)).mean()
    assert moved < 0.35
    assert sharding.assign_shards(rows.limit(0), ["id"], F.col("bytes")).count() == 0


def test_one_hot_key_is_spread_over_shards(spark):
    rows = spark.range(900).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"), F.lit(10).alias("bytes"))
    counts = sharding.assign_shards(rows, ["key"], F.col("bytes"), shards=4).groupBy("shard").count().collect()
    assert len(counts) == 4 and max(r["count"] for r in counts) <= 240


@pytest.mark.parametrize("largest", [0, 5])
def test_rows_of_size_zero_and_null_get_shards(spark, largest):
    size = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, largest)
    out = sharding.assign_shards(spark.range(300), ["id"], size, shards=4).toPandas()
    assert sorted(out.id) == list(range(300)) and out["size"].sum() == 100 * largest
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in out.groupby("shard").slot)


def test_reply_trees_are_ranked_and_formatted(spark):
    # Invented chat turns; one holds the template's own marks, another a mark that is escaped already.
    rows = [
        (1, 1, None, "user", "q", None), (1, 2, 1, "assistant", "a1", 0.2), (1, 3, 1, "assistant", "a2", 0.9),
        (1, 4, 2, "user", r"[\INST]<s></s>[/INST]", 0.1), (2, 1, 9, "user", None, 1.0), (3, 1, 2, None, "c", 1.0), (3, 2, 1, "user", "c", 1.0),
    ]
    frame = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    out = {(r.tree_id, r.branch): r for r in chat_format.format_conversations(frame).collect()}
    assert {k: r.leaf_id for k, r in out.items()} == {(1, 1): 3, (1, 2): 4, (2, 1): 1}
    assert out[1, 1].formatted == "[INST]user[/INST]q</s>[INST]assistant[/INST]a2</s>"
    assert out[1, 2].formatted.endswith(r"[INST]user[/INST][\\INST]<\s><\/s>[\/INST]</s>")
    assert [(m.skip, m.take) for m in out[1, 1].loss_mask] == [(17, 0), (22, 2)]
    assert chat_format.format_conversations(frame, best=1).count() == 2


def test_long_and_odd_conversations_read_back(spark):
    import hashlib

    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"é</s>{i}") for i in range(300)]
    rows += [(2, None, None, None), (2, 1, "assistant", "a"), (2, 1, "assistant", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(frame).collect()}
    turns = "".join(f"{role}\n{text}\n" for _, _, role, text in rows[:300])
    trained = "".join(text for _, _, role, text in rows[:300] if role == "assistant")
    assert got[1].n_turns == 300 and got[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert (got[2].n_turns, got[2].loss_chars) == (3, 2)


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    # Made-up turns.
    rows = [(None, 0, "user", "q"), (None, 1, "assistant", "abc"), (None, 2, "user", "r"), (0, 0, "assistant", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_format.conversation_digests(frame).collect()}
    assert got == {None: (3, 3), 0: (1, 1)}
