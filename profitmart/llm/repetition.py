"""Quality rules for documents: length, symbols, and text that repeats itself.

Repetition is measured exactly with a suffix array over the words of each
document. Neighbours in the array share the longest prefixes, so the
longest-common-prefix interval around a word gives the longest passage that
starts there and occurs again. The union of these spans is the part of the
document that repeats; the rule limits its share and the longest repeat.

Many documents are sorted together: a word's class holds its document, so
suffixes of different documents never share a prefix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitmart.llm.blocks import blocks, number_words, utf8

FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_covered_words",
    "longest_repeat",
)
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of a document that is kept.

    ``min_words`` and ``max_window_share`` are the base rules: enough words,
    and at most this share of them in three-word windows that occur again.
    The repeat rules look at passages of at least ``min_repeat`` words:
    at most ``max_covered_share`` of the words may lie in repeated passages,
    and the longest of them may have at most ``max_repeat`` words.
    """

    min_words: int = 50
    max_window_share: float = 0.5
    min_repeat: int = 8
    max_covered_share: float = 0.4
    max_repeat: int = 400


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array by prefix doubling, and the ranks by the first 1, 2, 4, ... elements.

    A rank is the number of suffixes with a smaller prefix of that length, so
    equal ranks mean equal prefixes. Each round sorts only the suffixes whose
    rank is still shared. The last element must be unique.
    """
    n = len(words)
    order = np.argsort(words)
    first = np.flatnonzero(np.r_[True, np.diff(words[order]) != 0])
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(first, np.diff(np.r_[first, n]))
    ranks, length = [rank], 1
    while True:
        shared = np.bincount(rank, minlength=n)[rank] > 1
        open_ = np.flatnonzero(shared)
        if not len(open_):
            break
        # A shared prefix ends before the last element, so open_ + length stays inside.
        key = rank[open_] * n + rank[open_ + length]
        by_key = np.argsort(key)
        key, open_ = key[by_key], open_[by_key]
        new = np.flatnonzero(np.r_[True, np.diff(key) != 0])
        group = np.flatnonzero(np.r_[True, np.diff(key // n) != 0])
        start = group[np.searchsorted(group, new, side="right") - 1]
        rank = rank.copy()
        rank[open_] = np.repeat(key[new] // n + new - start, np.diff(np.r_[new, len(key)]))
        ranks.append(rank)
        length *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    return suffixes, ranks


def repeat_lengths(suffixes: np.ndarray, ranks: list[np.ndarray], least: int) -> np.ndarray:
    """For each position, the length of the longest passage of at least ``least`` elements
    that starts there and occurs elsewhere too; 0 if there is none."""
    level = least.bit_length() - 1
    longest = np.zeros(len(suffixes), np.int64)
    if level >= len(ranks):
        return longest
    a, b = suffixes[:-1], suffixes[1:]
    near = ranks[level][a] == ranks[level][b]
    a, b = a[near], b[near]
    common = np.full(len(a), 1 << level)
    for k in range(len(ranks) - 1, -1, -1):
        # A neighbour's common prefix is below twice the longest level; lengths double down.
        same = np.zeros(len(a), bool)
        inside = np.maximum(a, b) + common < len(suffixes)
        same[inside] = ranks[k][a[inside] + common[inside]] == ranks[k][b[inside] + common[inside]]
        common[same] += 1 << k
    enough = common >= least
    np.maximum.at(longest, a[enough], common[enough])
    np.maximum.at(longest, b[enough], common[enough])
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in any of the spans."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def measure(texts: list[bytes], min_repeat: int) -> np.ndarray:
    """The figures of FIELDS for each text, one row per figure."""
    split = [text.split() for text in texts]
    words, sizes, numbers = number_words(split, end=True)
    n = len(words)
    owner = np.repeat(np.arange(len(texts)), sizes)
    suffixes, ranks = sorted_suffixes(owner * (len(numbers) + 1) + words)
    out = np.zeros((len(FIELDS), len(texts)), np.int64)
    out[0] = sizes - 1
    for i, text in enumerate(texts):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        out[1, i] = len(text.translate(None, SPACES).decode())
        out[2, i] = len(text) - len(text.translate(None, SYMBOLS))
        out[3, i] = len(lines) - len(set(lines))
    if len(ranks) > 1:
        pairs = np.flatnonzero(np.bincount(ranks[1], minlength=n)[ranks[1]] > 1)
        windows = ranks[1][pairs] * n + ranks[0][pairs + 2]
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        again = pairs[times[which] > 1]
        out[4] = np.bincount(owner[covered(again, np.full(len(again), 3), n)], minlength=len(texts))
        lengths = repeat_lengths(suffixes, ranks, min_repeat)
        starts = np.flatnonzero(lengths)
        out[5] = np.bincount(owner[covered(starts, lengths[starts], n)], minlength=len(texts))
        np.maximum.at(out[6], owner[starts], lengths[starts])
    return out


def apply_rules(documents: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text") -> DataFrame:
    """Add the figures of FIELDS, ``base_failed`` and ``kept`` to documents.

    Words are runs of characters other than ASCII white space, compared
    exactly; ``n_dup_lines`` counts lines with a word that equal an earlier
    line. Null and empty texts have no words and fail the base rules. All rows
    stay; columns of the same names are replaced.
    """
    least = rules.min_repeat

    @F.arrow_udf(", ".join(f"{name} long" for name in FIELDS))
    def figures(texts: pa.Array) -> pa.Array:
        raw = utf8(texts)
        parts = [measure(raw[block], least) for block in blocks(raw)]
        table = np.concatenate(parts, axis=1) if parts else np.zeros((len(FIELDS), 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(row) for row in table], FIELDS)

    measured = documents.withColumn("_figures", figures(F.col(text)))
    measured = measured.withColumns({name: F.col(f"_figures.{name}") for name in FIELDS}).drop("_figures")
    words = F.col("n_words")
    failed = (words < rules.min_words) | (F.col("n_repeat_words") > rules.max_window_share * words)
    repetitive = (F.col("n_covered_words") > rules.max_covered_share * words) | (F.col("longest_repeat") > rules.max_repeat)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repetitive)
