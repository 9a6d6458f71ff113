"""Operators on single documents, on small invented rows."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from profitmart.llm import licences, main_text, personal_data, repetition, sentencepiece_codec

PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(PIECES), reason="TOKENIZER_DIR has no SentencePiece model")


def documents(spark, *texts, extra="kept"):
    """Rows with ids and a column whose name clashes with one that the operators add."""
    return spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], f"doc_id long, text string, {extra} int")


@needs_model
def test_codec_equals_the_library():
    from sentencepiece import SentencePieceProcessor

    model = sentencepiece_codec.read_model(PIECES)
    own, library = sentencepiece_codec.Codec(model), SentencePieceProcessor(model_proto=model)
    draw = random.Random(1)
    alphabets = [" a", "  ab\n", "the quick", "aeéß 1", "abcdefghijklmnopqrstuvwxyz ", "🙂中文 字 \t\x00▁", "   ", "<s></s>"]
    texts = ["", " ", "<s>", "a" * 5000, " " * 300]
    texts += ["".join(draw.choices(draw.choice(alphabets), k=draw.randrange(60))) for _ in range(3000)]
    texts += ["5 km².", *(library.id_to_piece(i).replace("▁", " ") for i in range(library.vocab_size()))]
    for text in texts:
        ids = own.encode(text)
        want = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert own.decode(ids) == library.decode(want)


@needs_model
def test_tokenize_odd_rows(spark):
    model = sentencepiece_codec.read_model(PIECES)
    rows = sentencepiece_codec.tokenize(documents(spark, None, "", "two words", "two words", extra="n_tokens"), model).collect()
    assert [r.n_tokens for r in rows[:2]] == [2, 2] and rows[2][3:] == rows[3][3:]
    assert [r.decoded_text for r in rows] == ["", "", "two words", "two words"]
    assert sentencepiece_codec.tokenize(documents(spark, "x").limit(0), model).count() == 0


def repeats_by_comparison(words: list[bytes], least: int) -> tuple[int, int, int]:
    """Words in repeated three-word windows, words in repeated passages, and the longest of these."""
    windows, passages, longest = set(), set(), 0
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            same = 0
            while j + same < len(words) and words[i + same] == words[j + same]:
                same += 1
            if same >= 3:
                windows |= {i, i + 1, i + 2, j, j + 1, j + 2}
            if same >= least:
                passages |= {*range(i, i + same), *range(j, j + same)}
                longest = max(longest, same)
    return len(windows), len(passages), longest


@pytest.mark.parametrize("least", [3, 5, 8])
def test_repetition_equals_comparing_all_pairs(least):
    draw = random.Random(least)
    for _ in range(150):
        texts = []
        for _ in range(draw.randrange(1, 5)):
            words = draw.choices([b"a", b"b", b"c", b"d"], k=draw.randrange(40))
            texts.append(b" ".join(words + words[: draw.randrange(len(words) + 1)]))
        got = repetition.measure(texts, least)
        for text, column in zip(texts, got.T.tolist()):
            assert tuple(column[4:]) == repeats_by_comparison(text.split(), least)


def test_repetition_rules_on_odd_rows(spark):
    draw = random.Random(2)
    fresh = " ".join("".join(draw.choices("abcdefgh", k=7)) for _ in range(60))
    texts = [None, "", fresh, fresh + "\n" + fresh, "a line #1 <b>\n\na line #1 <b>\n  ", fresh]
    rows = repetition.apply_rules(documents(spark, *texts)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [False, False, True, False, False, True]
    assert rows[3].longest_repeat == 60 and rows[3].n_covered_words == 120 and rows[3].base_failed
    assert (rows[4].n_words, rows[4].word_chars, rows[4].n_symbols, rows[4].n_dup_lines) == (8, 20, 6, 1)


BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_fixed_forms_equal_their_plain_patterns():
    draw = random.Random(5)
    parts = ["1", "2", "25", ".", ".", "@", "a", "b-", "+", " ", "(", ")", "-", "é", "00", "4111111111111111", "1.2.3.4"]
    keep = {
        "email": lambda text: True,
        "ip": lambda text: all(int(part) < 256 for part in text.split(".")),
        "card": personal_data.is_card,
        "phone": lambda text: 8 <= len(personal_data.digits_of(text)) <= 15,
    }
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randrange(25)))
        want = [
            (kind, *m.span()) for kind, pattern in BASE_PATTERNS.items() for m in re.finditer(pattern, text) if keep[kind](m[0])
        ]
        assert personal_data.base_spans(text) == want, text


def test_span_model_on_held_out_sentences():
    """On sentences invented with another seed, at least 98 of 100 spans are found, and as many of the found are right."""
    model, draw = personal_data.train(), random.Random(99)
    right = found = wanted = 0
    for _ in range(300):
        text, spans = personal_data.labelled_sentence(draw)
        got = set(model.best(text, [m.span() for m in personal_data.TOKEN.finditer(text)]))
        right, found, wanted = right + len(got & set(spans)), found + len(got), wanted + len(spans)
    assert right >= 0.98 * found and right >= 0.98 * wanted


def test_personal_data_in_odd_rows(spark):
    # Made-up addresses and numbers; the phone and the card run together, so neither fixed form takes them.
    mixed = "écrire à jo.doe@mail.example.com, or +1 (605) 555-0105 4111111111111111 today"
    long = "x" * 200_000 + " 10.0.0.1"
    rows = personal_data.find_personal_data(documents(spark, None, "", mixed, long, extra="spans")).orderBy("doc_id").collect()
    texts = [[(s.kind, (r.text)[s.start : s.end], s.fixed) for s in r.spans] for r in rows]
    assert texts[:2] == [[], []] and texts[3] == [("ip", "10.0.0.1", True)]
    assert texts[2] == [
        ("email", "jo.doe@mail.example.com", True), ("card", "4111111111111111", False), ("phone", "+1 (605) 555-0105", False)
    ]


def test_main_text_on_held_out_pages():
    """On pages laid out with another seed, at least 99 of 100 blocks are marked right."""
    model, draw = main_text.train(), random.Random(77)
    right = total = 0
    for _ in range(300):
        html, main = main_text.labelled_page(draw)
        blocks = list(main_text.leaf_blocks(html))
        marks = model.marks(blocks)
        right += sum(mark == (block.text in main) for mark, block in zip(marks, blocks))
        total += len(blocks)
    assert right >= 0.99 * total


def test_main_text_of_odd_pages(spark):
    page = (
        '<nav><a href="/">Home</a></nav><div class="ad">Buy this now.</div><article><h1>One &amp; two</h1>'
        '<p><b>First   line.<br><p>Second &lt;b&gt; line.</article><div class="comments"><p>Nice words.</p></div><footer>&copy; us'
    )
    rows = [(1, page), (2, None), (3, ""), (4, "<p>" * 3000), (5, "<script>var a = '</p>'; x < y"), (6, page)]
    frame = spark.createDataFrame(rows, "page_id int, html string").withColumn("text", main_text.main_text("html"))
    texts = {r.page_id: r.text for r in frame.collect()}
    assert texts[1] == texts[6] == "One & two\n\nFirst line.\n\nSecond <b> line."
    assert texts[2] == texts[3] == texts[4] == texts[5] == ""


def test_unclosed_links_and_quotes_lose_no_text():
    pages = {
        '<nav><a href="/x">Home</nav><article><p>First.<p>Second.': [("Home", 4), ("First.", 0), ("Second.", 0)],
        "<p title=it's>One.</p><p title='b'>Two.": [("One.", 0), ("Two.", 0)],
        '<p title="one>One.</p><p class="b" title="a > b">Two.': [("One.", 0), ("Two.", 0)],
        '<a href="/1">One <a href="/2">two</a> and text': [("One two and text", 7)],
    }
    for page, blocks in pages.items():
        assert [(block.text, block.link_chars) for block in main_text.leaf_blocks(page)] == blocks


def test_marks_equal_trying_all_sequences():
    model, draw = main_text.train(), random.Random(6)
    for _ in range(40):
        blocks = list(main_text.leaf_blocks(main_text.labelled_page(draw)[0]))[:9]
        scores = [[sum(model.weights.get(name, (0, 0))[mark] for name in main_text.features(b)) for mark in (0, 1)] for b in blocks]

        def total(marks):
            return sum(s[m] for s, m in zip(scores, marks)) + sum(model.steps[a][b] for a, b in zip(marks, marks[1:]))

        best = max(itertools.product((0, 1), repeat=len(blocks)), key=total)
        assert total(model.marks(blocks)) == pytest.approx(total(best))


def test_long_addresses_are_found_whole():
    """Addresses made up for the test, longer than any window of characters."""
    model = personal_data.train()
    for address in (f"{'a' * 70} at example dot com", f"jo at {'b' * 62} dot com"):
        assert ("email", 6, 6 + len(address)) in personal_data.model_spans(f"write {address} today", model)


def test_areas_hold_every_candidate_with_a_trigger():
    draw, reach = random.Random(4), personal_data.MAX_TOKENS
    for _ in range(300):
        text = " ".join(draw.choices(["word", "a7", "dot", "x@y"], [20, 1, 1, 1], k=draw.randrange(80)))
        tokens = [m.span() for m in personal_data.TOKEN.finditer(text)]
        hot = [bool(personal_data.TRIGGER.search(text[a:b])) for a, b in tokens]
        near = [token for i, token in enumerate(tokens) if any(hot[max(i - reach + 1, 0) : i + reach])]
        assert [token for area in personal_data.areas(text) for token in area] == near


def test_tags_close_their_elements_at_any_depth():
    menu = '<nav class="menu">Menu' + "<font>" * 300 + "<div>" * 300 + "</nav><article>Text"
    assert [(b.text, b.tag, b.above) for b in main_text.leaf_blocks(menu)][1:] == [("Text", "article", {"<article>"})]
    lines = '<p class="ad">One' + "<b>" * 30 + "<p>Two"
    assert [b.above for b in main_text.leaf_blocks(lines)][1:] == [{"<p>"}]


def test_licences_beside_columns_of_the_same_names(spark):
    names = ("family", "probability", "features", "prediction", "rawPrediction", "terms")
    frame = documents(spark, "Some text.\nSPDX-License-Identifier: MIT", None).withColumns({name: F.lit(7) for name in names})
    rows = licences.find_licences(frame, licences.train(spark, frame)).collect()
    assert [(r.doc_id, r.paragraph, r.family, r.features, r.terms) for r in rows] == [(0, 1, "mit", 7, 7)]
    assert rows[0].probability < 1.01


def test_licences_of_odd_rows(spark):
    ordinary = ["The town lies on a river and has a market.", "All who came had a good time in the public garden."]
    stated = {
        2: ("mit", "Released under the MIT License."),
        3: ("gpl", "You can get it under the GNU General Public License, version 3."),
        4: ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    }
    texts = [*ordinary, *(f"{ordinary[0]}\n{line}" for _, line in stated.values()), None, "", "Her driving license was lost."]
    frame = documents(spark, *texts, extra="paragraph")
    found = licences.find_licences(frame, licences.train(spark, frame)).collect()
    assert {r.doc_id: (r.family, r.line) for r in found} == stated
    assert all(r.paragraph == 1 and r.probability > 0.5 and r.template_share >= 0.5 for r in found)


def test_wrapped_licence_notices_are_whole(spark):
    notices = {
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is""",
        "gpl": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.""",
    }
    texts = [f"The town lies on a river.\n\n{notice}\n\nIt has a market." for notice in notices.values()]
    apart = "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: Apache-2.0"
    frame = documents(spark, *texts, apart, *texts[:1])
    found = licences.find_licences(frame, licences.train(spark, frame)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family, r.line) for r in found) == [
        (0, 2, "mit", notices["mit"]),
        (1, 2, "gpl", notices["gpl"]),
        *((2, i, family, line) for i, (family, line) in enumerate(zip(("mit", "apache"), apart.split("\n")))),
        (3, 2, "mit", notices["mit"]),
    ]


def test_licences_of_no_family_are_unknown(spark):
    stated = [
        "Licensed under the Eclipse Public License, Version 2.0.",
        "Released under the ISC License.",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)",
        "This software is provided 'as-is', without any express or implied warranty.",
        "Licensed under the Quiet Harbour License, version 3.",  # a made-up licence
    ]
    ordinary = ["The town lies on a river and has a market.", "License", "She was under the table when the license came."]
    frame = documents(spark, *stated, *ordinary, "Released under the MIT License.")
    found = licences.find_licences(frame, licences.train(spark, frame)).collect()
    assert {r.doc_id: r.family for r in found} == {**dict.fromkeys(range(len(stated)), "unknown"), 8: "mit"}


def test_ordinary_text_is_sampled_without_copies(spark):
    frame = documents(spark, *["copied"] * 50, None, "b", "c")
    assert {r.text for r in licences.different_texts(frame, "text", 3).collect()} == {"copied", "b", "c"}
    assert licences.different_texts(frame, "text", 2).count() == 2
    assert licences.different_texts(frame.limit(0), "text", 2).count() == 0
