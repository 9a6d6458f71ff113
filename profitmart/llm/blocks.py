"""Helpers for Arrow-batched functions that work on many texts at once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on together, which bounds a worker's memory.
BLOCK_BYTES = 4_000_000


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8, null as the empty text."""
    return [x or b"" for x in texts.cast(pa.binary()).to_pylist()]


def blocks(texts: Sequence[bytes], size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut texts into runs of about ``size`` bytes. A longer text is a run of its own: none is cut."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield slice(start, i)
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def number_words(texts: Sequence[list[bytes]], end: bool = False) -> tuple[np.ndarray, np.ndarray, dict[bytes, int]]:
    """Numbers for the words of texts, the texts' sizes, and the number of each word.

    With ``end`` each text is closed by one more element, numbered 0, which
    counts in its size.
    """
    numbers: dict[bytes, int] = defaultdict(count(1).__next__)
    sizes = np.fromiter((len(words) + end for words in texts), np.int64, len(texts))
    out = np.zeros(int(sizes.sum()), np.int64)
    at = 0
    for words in texts:
        out[at : at + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        at += len(words) + end
    return out, sizes, numbers
