"""Shingle duplicates, resampling and whitening against plain calculations over all rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import zlib

import numpy as np
import pytest

from profitmart.llm import minhash, resampling, whitening


def sets(text, words):
    split = (text or "").lower().split()
    return {tuple(split[i : i + words]) for i in range(max(len(split) - words + 1, 1))} if split else set()


@pytest.mark.parametrize("small", [2, 8])
def test_shingle_components_equal_comparing_all_pairs(spark, monkeypatch, small):
    """Altered copies of a few texts, copies of copies, shared endings and odd rows; small buckets force new rounds."""
    monkeypatch.setattr(minhash, "SMALL", small)
    draw, texts = random.Random(3), []
    for _ in range(6):
        base = [f"w{draw.randrange(500)}" for _ in range(draw.choice([6, 40, 120]))]
        family = [base]
        for _ in range(25):
            copy = list(draw.choice(family[-3:] + [base]))
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"w{draw.randrange(500)}"
            family.append(copy[: len(copy) - draw.randrange(3)] + draw.choice([[], [], ["the", "end", "of", "it"]]))
        texts += [" ".join(words) for words in family]
    texts += [None, "", " \n", "Two words", "two  WORDS", "x " * 3000, "x " * 2999, texts[0], texts[0]]
    rows = [(i, text, 7) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, node int")
    found = [sets(text, 5) for text in texts]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if found[a] and 100 * len(found[a] & found[b]) >= 85 * len(found[a] | found[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.doc_id: tuple(r)[1:] for r in minhash.near_duplicates(frame).collect()}
    assert got == {i: (len(found[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_a_large_group_of_altered_copies_needs_few_pairs(spark, monkeypatch):
    """Most copies differ too much from the text itself to be linked to it, and are not compared with all others."""
    draw, pairs = random.Random(5), []
    base = [f"w{draw.randrange(800)}" for _ in range(145)]
    texts = [" ".join(base)] * 40
    for _ in range(2500):
        copy = list(base)
        for _ in range(draw.randrange(1, 13)):
            at, kind = draw.randrange(len(copy)), draw.random()
            if kind < 0.33:
                del copy[at]
            else:
                copy[at] = draw.choice(["the", "of", "and"]) if kind < 0.66 else copy[at] + draw.choice("ab.,")
        texts.append(" ".join(copy))
    compare = minhash.compare
    monkeypatch.setattr(minhash, "compare", lambda found, *rest: pairs.append(found.count()) or compare(found, *rest))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert minhash.near_duplicates(frame).count() == len(texts)
    assert sum(pairs) < 40 * len(texts)


def test_shingle_duplicates_without_rows_and_ids(spark):
    schema = "doc_id long, text string"
    assert minhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "c d"), (3, "c d"), (None, "c d")], schema)
    got = sorted((tuple(r) for r in minhash.near_duplicates(rows).collect()), key=str)
    assert got == [(3, 1, 3, True)] * 2 + [(None, 1, 3, False)] + [(None, 1, None, True)] * 2


def test_resampling_equals_sorting_all_scores(spark):
    draw = random.Random(8)
    word = lambda: draw.choice(["alpha", "Beta", "été", "x1", "the", "of"]) + str(draw.randrange(3))
    texts = [" ".join(word() for _ in range(draw.randrange(60))) for _ in range(300)] + [None, "", "-- !", "alpha0 " * 5000]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[6]), (None, texts[6])]
    target = ["alpha0 alpha1 x12 été0", "ALPHA0", None]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, score int")
    goal = spark.createDataFrame([(text,) for text in target], "text string")
    cut = lambda text: (text or "").lower().replace("-", " ").replace("!", " ").split()
    bucket = lambda w: zlib.crc32(w.encode()) % 50
    own, wanted = ([sum(bucket(w) == b for text in side for w in cut(text)) for b in range(50)] for side in (frame_texts(rows), target))
    gain = [math.floor(1000 * math.log((t + 1) * (sum(own) + 50) / ((s + 1) * (sum(wanted) + 50)))) for s, t in zip(own, wanted)]
    scored = []
    for id_, text in rows:
        words = cut(text)
        weight = sum(gain[bucket(w)] for w in words) // len(words) if words else 0
        h = int(hashlib.sha256(f"2024:{'' if id_ is None else id_}".encode()).hexdigest()[:8], 16)
        scored.append((id_, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for percent in (0, 30, 100):
        out = resampling.resample(frame, goal, percent, buckets=50).collect()
        drawn = sorted((r for r in out if r["rank"] is not None), key=lambda r: r["rank"])
        assert [r["rank"] for r in drawn] == list(range(1, len(able) * percent // 100 + 1))
        assert [tuple(r)[:4] for r in drawn] == able[: len(drawn)]
        assert sorted((tuple(r)[:4] for r in out), key=str) == sorted(scored, key=str)
    assert resampling.resample(frame.limit(0), goal).count() == 0


def frame_texts(rows):
    return [text for _, text in rows]


def test_whitening_equals_dense_eigenvectors(spark):
    random_ = np.random.default_rng(2)
    data = random_.standard_normal((400, 40)) @ np.diag(np.linspace(3, 0.1, 40))
    vectors = [(i, row.tolist(), 1) for i, row in enumerate(data)]
    odd = [None, [], [float("nan")] * 40, [1.0] * 39 + [None], [float("inf")] * 40, [1.0, 2.0]]
    rows = [*vectors, *vectors[:50], *((1000 + i, v, 1) for i, v in enumerate(odd))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int")
    got = whitening.whiten(frame, components=5).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 450 * 5
    x = np.floor(64 * data.astype(np.float32).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    y = (n * x - sums) / n
    values, dense = np.linalg.eigh(y.T @ y / n)
    values, dense = values[::-1][:5], dense[:, ::-1][:, :5]
    once = got.drop_duplicates(["vec_id", "component"])
    assert np.allclose(np.abs(once.whitened.to_numpy().reshape(n, 5)), np.abs(y @ dense / np.sqrt(values)), atol=1e-9)
    assert (once.deviation.to_numpy().reshape(n, 5)[:, 0] == ((n * x - sums) ** 2).sum(axis=1)).all()
    assert np.allclose(once.explained[:5], values / (y**2).sum() * n) and once.identity_error.max() < 1e-9 and set(once.n) == {n}


def test_whitening_without_variance_or_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<float>")
    assert whitening.whiten(frame).count() == 0
    assert whitening.whiten(frame.limit(0)).columns == whitening.whiten(frame).columns
    line = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
