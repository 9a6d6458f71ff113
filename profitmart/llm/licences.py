"""Licence statements in documents.

Each paragraph is classified by sparse logistic regression over its words and
word pairs. A paragraph is a line, or several if a notice is wrapped over them.
There is one class for every licence family, one for all other licences, and one
for text that is no licence. A paragraph counts only if it is a licence with a probability that ordinary held-out paragraphs do not reach. It
belongs to the likeliest family if it has words that only this family's licences
have, and shares at least half of its word pairs with one of the family's
templates, or the template with it. What has the form of a licence statement
but belongs to no family is reported as unknown.

The model is fitted on variants of the templates and on a bounded sample of
the documents' own paragraphs. Most texts are never classified: the weights
tell without which words no family can win, and texts without them are passed.
"""

from __future__ import annotations

import math
import random
import re
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words and word pairs that can have a weight.
FEATURES = 1 << 14
#: A word that more than this share of ordinary paragraphs (and more than five) hold says nothing about licences.
COMMON_SHARE = 0.005
#: Different texts whose paragraphs stand for ordinary text in training.
BACKGROUND_DOCUMENTS = 300
VARIANTS = 30
#: Characters from which on a line may have been wrapped before a capital letter.
WRAPPED_LENGTH = 50

#: Statements and notices by which texts name their licence.
TEMPLATES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT License. See LICENSE in the project root for license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
        "SPDX-License-Identifier: MIT",
    ),
    "bsd": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work (CC0 1.0).",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) 2020 Example Company. All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ),
    # Licences of no family above.
    "unknown": (
        "Licensed under the Eclipse Public License, Version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license to use, reproduce, display, distribute, execute, and transmit the Software",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
        "This software is released under the zlib license.",
        "Licensed under the European Union Public Licence, version 1.2.",
        "This library is distributed under the terms of the Artistic License 2.0.",
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
        "This database is made available under the Open Database License.",
        "This work is licensed under the license of its publisher.",
        "SPDX-License-Identifier: EPL-2.0",
        "SPDX-License-Identifier: ISC",
    ),
}
FAMILIES = ("none", *TEMPLATES)
#: What only a family's own licences say, as lower-case words; for unknown ones, what makes a line a statement.
OWN_WORDS = {
    "apache": "apache",
    "mit": "mit|associated documentation|deal in the software",
    "bsd": r"bsd|redistribution and use|source and binary forms",
    "gpl": r"[al]?gpl(?:v?\d)?|general public",
    "mpl": r"mpl|mozilla",
    "cc-by": r"creative commons|cc by",
    "cc-by-nc": r"nc|noncommercial|non commercial",
    "public-domain": r"public domain|cc0|waived all",
    "proprietary": r"rights reserved|no part of|prior written permission|unauthorized copying|proprietary",
    "unknown": r"under|terms of|governed by|subject to|license identifier|hereby granted|permission to use|as is|implied warranty",
}
#: Ordinary sentences that use the words of licences.
LOOKALIKES = (
    "He lost his driving license last year and had to walk to work.",
    "All animals have rights, she said, and the public agreed.",
    "The version of the story that was released in the spring is under review.",
    "Permission to land was granted after an hour in the air.",
    "The general spoke to the public about the work of the foundation.",
    "You may use this door except in the evening.",
    "A copy of the letter was found under the floor.",
    "The domain of the function is the set of all real numbers.",
    "Free software meetings are held at the institute every month.",
    "The bar has a license to sell wine and all seats are reserved.",
)


def word_pairs(words: Column) -> Column:
    """Neighbouring words, joined."""
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))


def words_of(paragraph: Column) -> Column:
    return F.filter(F.split(F.lower(paragraph), "[^a-z0-9]+"), lambda word: word != "")


def terms_of(paragraph: Column, common: list[str]) -> Column:
    """A paragraph's words of two letters or more, without the common ones, and the pairs of those left."""
    left = F.filter(words_of(paragraph), lambda word: (F.length(word) > 1) & ~word.isin(common))
    return F.when(F.size(left) > 1, F.concat(left, word_pairs(left))).otherwise(left)


def variants(seed: int = 3) -> list[tuple[str, int]]:
    """Templates as texts quote them: cut short, with words missing, and with other text around them."""
    draw = random.Random(seed)
    filler = " ".join(LOOKALIKES).split()
    rows = [(text, 0) for text in LOOKALIKES for _ in range(VARIANTS)]
    for label, family in enumerate(FAMILIES[1:], 1):
        for template in TEMPLATES[family]:
            rows.append((template, label))
            words = template.split()
            for _ in range(VARIANTS):
                kept = [word for word in words if draw.random() > 0.05] or words
                around = draw.choices(filler, k=draw.choice([0, 0, 2, 6]))
                cut = draw.randint(0, len(around))
                rows.append((" ".join([*around[:cut], *kept, *around[cut:]]), label))
    return rows


@dataclass
class LicenceModel:
    """Classifier for paragraphs, the probability above which a licence counts, and words of which a licence needs one."""

    stages: PipelineModel
    common: list[str]
    least: float
    needed: list[str]


def paragraphs(documents: DataFrame, text: str, possible: str) -> DataFrame:
    """The paragraphs that match ``possible``, each with the number of its first line; the other columns are repeated.

    A line goes on in the next one if both match, it does not end a sentence, and it is long enough to have been
    wrapped or the next one begins in lower case. So a wrapped notice is one paragraph, without the text around it,
    and short statements on lines of their own stay apart.
    """
    matching = F.filter(
        F.transform(F.split(text, "\n"), lambda line, number: F.struct(number.alias("number"), line.alias("line"))),
        lambda line: line["line"].rlike(possible),
    )

    def starts(line: Column, before: Column) -> Column:
        follows = (before["number"] == line["number"] - 1) & ~before["line"].rlike(r"[.!?][^\p{L}\p{N}]*$")
        wrapped = (F.length(before["line"]) >= WRAPPED_LENGTH) | line["line"].rlike(r"^[^\p{L}\p{N}]*\p{Ll}")
        return F.when(~F.coalesce(follows & wrapped, F.lit(False)), line["number"])

    def pieces(lines: Column) -> Column:
        none = F.array(F.lit(None).cast("struct<number: int, line: string>"))
        before = F.slice(F.concat(none, lines), 1, F.size(lines))
        firsts = F.zip_with(lines, before, starts)
        places = F.filter(F.transform(firsts, lambda first, place: F.when(first.isNotNull(), place + 1)), lambda place: place.isNotNull())
        ends = F.concat(F.slice(places, 2, F.size(lines)), F.array(F.size(lines) + 1))

        def piece(start: Column, end: Column) -> Column:
            own = F.slice(lines, start, end - start)
            return F.struct(own[0]["number"].alias("paragraph"), F.array_join(own["line"], "\n").alias("line"))

        return F.zip_with(places, ends, piece)

    # An array of one, so that the lines are searched once and not for every paragraph.
    joined = F.flatten(F.transform(F.array(matching), pieces))
    return documents.select("*", F.inline(joined))


def template_share(paragraph: Column, family: Column) -> Column:
    """The largest share of words and word pairs that a paragraph and one of a family's templates have in common.

    The share is taken of the shorter one, so a notice may be cut short or stand in other text.
    Unknown licences may be worded like those of any family.
    """
    templates = []
    for name, texts in TEMPLATES.items():
        for text in texts:
            known = re.findall("[a-z0-9]+", text.lower())
            templates.append(F.struct(F.lit(name).alias("family"), F.lit(sorted({*known, *map(" ".join, pairwise(known))})).alias("terms")))

    def largest(line: Column) -> Column:
        def share(template: Column) -> Column:
            shorter = F.least(F.size(line["own"]), F.size(template["terms"]))
            return F.size(F.array_intersect(line["own"], template["terms"])) / F.greatest(shorter, F.lit(1))

        fitting = F.filter(F.array(*templates), lambda template: line["family"].isin("unknown", template["family"]))
        return F.array_max(F.transform(fitting, share))

    words = words_of(paragraph)
    own = F.array_distinct(F.when(F.size(words) > 1, F.concat(words, word_pairs(words))).otherwise(words))
    # An array of one, so that the words are split once for all templates.
    return F.transform(F.array(F.struct(own.alias("own"), family.alias("family"))), largest)[0]


def has_own_words(paragraph: Column, family: Column) -> Column:
    patterns = F.create_map(*(F.lit(x) for name, words in OWN_WORDS.items() for x in (name, rf"\b(?:{words})\b")))
    return F.rlike(F.array_join(words_of(paragraph), " "), patterns[family])


def needed_words(vocabulary: list[str], fitted: LogisticRegressionModel) -> list[str]:
    """Words of which a paragraph holds at least one if all families together are likelier than none.

    One family then has at least its even share of that. Each term counts once,
    so all terms of small weight together cannot close the gap between the
    intercepts; one of the others must occur.
    """
    weights, starts = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    needed = set()
    for family in range(1, len(FAMILIES)):
        gain, gap = weights[family] - weights[0], starts[0] - starts[family] - math.log(len(TEMPLATES))
        for term in gain.argsort():
            gap -= max(gain[term], 0)
            if gap <= 0:
                needed.add(max(vocabulary[term].split(" "), key=len))
    return sorted(needed)


def different_texts(documents: DataFrame, text: str, most: int) -> DataFrame:
    """The texts with the smallest hashes, each once and without null."""
    texts, key = documents.select(text).filter(F.col(text).isNotNull()), F.xxhash64(text)
    # Only hashes of all texts are shuffled, not the texts.
    last = texts.select(key.alias("key")).distinct().orderBy("key").limit(most).agg(F.max("key")).first()[0]
    return texts.filter(key <= F.lit(last)).distinct().orderBy(key).limit(most)


def train(spark: SparkSession, documents: DataFrame, text: str = "text", background: int = BACKGROUND_DOCUMENTS) -> LicenceModel:
    """Fit the classifier on four fifths of the labelled paragraphs and set its least probability on the rest.

    Paragraphs of ``background`` different texts stand for ordinary text.
    """
    sample = different_texts(documents, text, background)
    matches = template_share(F.col("line"), F.lit("unknown"))
    ordinary = sample.select(F.explode(F.split(text, "\n")).alias("line")).filter((F.length("line") > 0) & (matches < 0.5)).coalesce(1).cache()
    holding = ordinary.select(F.explode(F.array_distinct(words_of(F.col("line")))).alias("word")).groupBy("word").count()
    least = max(5, COMMON_SHARE * ordinary.count())
    common = [row["word"] for row in holding.filter(F.col("count") > least).collect()]
    labelled = spark.createDataFrame(variants(), "line string, label int").union(ordinary.select("line", F.lit(0).alias("label")))
    # A few thousand rows, which one task fits fastest.
    rows = labelled.select("line", "label", terms_of(F.col("line"), common).alias("terms")).coalesce(1).cache()
    counted = CountVectorizer(vocabSize=FEATURES, minDF=5, binary=True, inputCol="terms", outputCol="features").fit(rows)
    held_out = F.pmod(F.xxhash64("line"), F.lit(5)) == 0
    features = counted.transform(rows).cache()
    fitted = LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=1.0, maxIter=40).fit(features.filter(~held_out))
    licence = 1 - vector_to_array("probability")[0]
    # Ordinary paragraphs hardly ever reach the least probability, and nearly all licences do.
    ordinary_reach = F.percentile_approx(F.when(F.col("label") == 0, licence), 0.999, 10000)
    licences_reach = F.percentile_approx(F.when(F.col("label") > 0, licence), 0.01, 10000)
    least_chance = fitted.transform(features.filter(held_out)).agg(F.least(ordinary_reach, licences_reach)).first()[0]
    features.unpersist()
    rows.unpersist()
    ordinary.unpersist()
    needed = needed_words(counted.vocabulary, fitted)
    return LicenceModel(PipelineModel([counted, fitted]), common, max(0.5, least_chance or 0.0), needed)


def find_licences(documents: DataFrame, model: LicenceModel, text: str = "text") -> DataFrame:
    """Every paragraph that states a licence, with the documents' other columns.

    Adds the number of its first line as ``paragraph``, its text ``line``, the ``family``
    (``unknown`` for licences of no family in :data:`TEMPLATES`), the
    ``probability`` that it is a licence and the ``template_share`` that
    confirms it; columns of these names are replaced. Null and empty texts have
    no such paragraph; repeated rows and lines are all reported.
    """
    added = ("paragraph", "line", "family", "probability", "template_share")
    own = [name for name in documents.columns if name not in (text, *added)]
    # In one column, so that no name clashes with those that the classifier adds.
    kept = documents.select(F.struct(*(F.col(f"`{name}`") for name in own)).alias("own"), F.col(text).alias("text"))
    # The needed words as whole words; one pass over most texts is all they take.
    possible = rf"(?i)(?<![a-z0-9])(?:{'|'.join(model.needed)})(?![a-z0-9])"
    lines = paragraphs(kept.filter(F.col("text").rlike(possible)), "text", possible).drop("text")
    rated = model.stages.transform(lines.withColumn("terms", terms_of(F.col("line"), model.common)))
    chances = vector_to_array("probability")
    licences = F.slice(chances, 2, len(TEMPLATES))
    likeliest = F.element_at(F.array(*map(F.lit, TEMPLATES)), F.array_position(licences, F.array_max(licences)).cast("int"))
    found = rated.select(*(F.col(f"own.`{name}`") for name in own), "paragraph", "line", likeliest.alias("family"), (1 - chances[0]).alias("probability"))
    line, family = F.col("line"), F.col("family")

    def fits(family: Column) -> Column:
        return has_own_words(line, family) & (template_share(line, family) >= 0.5)

    settled = found.filter(F.col("probability") > model.least).withColumn("family", F.when(fits(family), family).otherwise("unknown"))
    return settled.filter(fits(family)).withColumn("template_share", template_share(line, family))
