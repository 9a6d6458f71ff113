"""SentencePiece BPE encoding and decoding of whole texts.

Encoding does not replay merges. For every prefix of a text, BPE's encoding of
that prefix ends in exactly one token, so a table with one last token per
prefix holds the encodings of all prefixes at once. The table is filled from
left to right: an automaton over the vocabulary lists the tokens that end at a
position, and the one that BPE picks is the one that stays apart from the last
token of the prefix before it when just these two are merged. Reading the
table backwards from the end gives the ids.

No vocabulary piece continues across the start of a word (a space after a
character that is none), nor from a letter to most signs, so words and the signs
behind them are encoded one by one, and each worker remembers those it has seen.
"""

from __future__ import annotations

import math
import re
import string
import struct
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise
from sys import getsizeof

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Spaces and the characters up to the next space: the units encoded on their own.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Token pairs that a worker remembers before it starts afresh.
REMEMBERED = 600_000
#: Memory that a worker gives to the ids of known words, and the longest word worth it.
WORD_BYTES, LONGEST_WORD = 120 << 20, 100


def cut_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Finds the places in a word where a letter meets a sign that no piece has after a letter."""
    pieces = list(pieces)
    after = {b for piece in pieces for a, b in pairwise(piece) if a.isalpha()}
    signs = "".join(map(re.escape, sorted({"\n", *string.punctuation} - after)))
    # Word characters that are no letters, such as ², may stand before a sign in a piece.
    numerals = "".join(sorted({a for piece in pieces for a in piece if a.isalnum() and not a.isalpha()}))
    return re.compile(rf"[^\W\d_{numerals}](?=[{signs}])" if signs else r"(?!)")


class Codec(dict):
    """Maps each word to its ids, packed as little-endian unsigned 32-bit integers.

    Built from a BPE model's pieces: with byte fallback for unknown
    characters, a space put before the text, and no other normalization.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        pieces = [sp.id_to_piece(i) for i in range(sp.vocab_size())]
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in range(len(pieces))]
        if any(SPACE in p.lstrip(SPACE) for p, s in zip(pieces, special) if not s) or sp.encode("   a") == sp.encode(" a"):
            raise ValueError("the model's pieces reach across words or its normalization changes texts")
        self.pieces = pieces
        self.begin, self.end = (struct.pack("<I", i) for i in (sp.bos_id(), sp.eos_id()))
        self.score = {p: sp.get_score(i) for i, (p, s) in enumerate(zip(pieces, special)) if not s}
        self.ids = {p: i for i, p in enumerate(pieces) if p in self.score}
        self.cut = cut_pattern(self.ids)
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(pieces) if sp.is_byte(i)}
        # Only pieces that BPE itself arrives at can end a prefix.
        self.tokens = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merge(piece) == [piece]:
                # Its length, itself, whether it stays apart from tokens before it, and its packed id.
                self.tokens.add_word(piece, (len(piece), piece, {}, struct.pack("<I", self.ids[piece])))
        self.tokens.make_automaton()
        self.pairs = self.held = 0
        self.bytes_of = [b"" if s else p.replace(SPACE, " ").encode() for p, s in zip(pieces, special)]
        for value, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([value])

    def merge(self, text: str) -> list[str]:
        """BPE by its definition: join the best-scored neighbours, the leftmost of equals, until none is a piece."""
        parts, score, never = list(text), self.score.get, -math.inf
        joins = [score(a + b, never) for a, b in pairwise(parts)]
        while joins and (best := max(joins)) > never:
            at = joins.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joins[at]
            if at:
                joins[at - 1] = score(parts[at - 1] + parts[at], never)
            if at < len(joins):
                joins[at] = score(parts[at] + parts[at + 1], never)
        return parts

    def __missing__(self, word: str) -> bytes:
        """Fill the prefix table of a word and read its ids backwards."""
        if self.pairs > REMEMBERED:
            self.pairs = 0
            for _, _, apart, _ in self.tokens.values():
                apart.clear()
        if cuts := [m.end() for m in self.cut.finditer(word)]:
            return self.remember(word, b"".join([self[word[a:b]] for a, b in pairwise([0, *cuts, len(word)])]))
        last: list = [None, *word]  # last[i]: last token of the first i characters; at first, its last character
        ids: list = [None] * len(last)
        for stop, (size, token, apart, packed) in self.tokens.iter(word):
            stop += 1
            if ids[stop] is None:
                if size < stop:
                    before = last[stop - size]
                    fits = apart.get(before)
                    if fits is None:
                        self.pairs += 1
                        both = before + token
                        fits = apart[before] = both not in self.tokens and self.merge(both) == [before, token]
                    if not fits:
                        continue
                last[stop], ids[stop] = token, packed
        found, at = [], len(word)
        while at:
            # A character outside the vocabulary becomes its bytes.
            found.append(ids[at] or b"".join(struct.pack("<I", self.byte_ids[b]) for b in last[at].encode()))
            at -= len(last[at])
        found.reverse()
        return self.remember(word, b"".join(found))

    def remember(self, word: str, packed: bytes) -> bytes:
        """Keep the ids of a word unless it is long. All words are forgotten when they take too much memory."""
        if len(word) <= LONGEST_WORD:
            self.held += getsizeof(word) + getsizeof(packed) + 100  # and its share of the table
            if self.held > WORD_BYTES:
                self.clear()
                self.held = 0
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """All ids of a text with the begin and end ids around them, packed."""
        words = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else ()
        return b"".join([self.begin, *map(self.__getitem__, words), self.end])

    def decode(self, packed: bytes) -> str:
        """The text of packed ids: control ids give nothing, and so does the space put before the text."""
        ids = array("I")
        ids.frombytes(packed)
        raw = b"".join(map(self.bytes_of.__getitem__, ids))
        return raw.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(model: bytes) -> Codec:
    """One codec for each worker process."""
    return Codec(model)


def read_model(path: str) -> bytes:
    """A model file's content (about half a MB), which jobs send to the workers."""
    with open(path, "rb") as file:
        return file.read()


def encoded(text: Column, model: bytes) -> Column:
    """Token ids of a text column as binary: unsigned 32-bit integers, little-endian.

    Null is encoded like the empty text: begin and end ids only.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(model)
        return pa.array([own.encode(x.as_py() or "") for x in texts], pa.binary())

    return encode(text)


def decoded(ids: Column, model: bytes) -> Column:
    """Text of a column of packed token ids; null stays null."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        own = codec(model)
        return pa.array([None if x is None else own.decode(x) for x in packed.to_pylist()], pa.string())

    return decode(ids)


def tokenize(documents: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded_text`` to documents.

    Every row is kept, repeated ones too; columns of the same names are
    replaced. An empty table gives an empty table.
    """

    @F.arrow_udf("token_ids binary, decoded_text string")
    def there_and_back(texts: pa.Array) -> pa.Array:
        own = codec(model)
        ids = [own.encode(x.as_py() or "") for x in texts]
        decoded = pa.array(map(own.decode, ids), pa.string())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["token_ids", "decoded_text"])

    # One function for both: Spark would encode once more as the first step of decoding.
    both = documents.withColumn("_codec", there_and_back(F.col(text)))
    return both.withColumns({
        "token_ids": F.col("_codec.token_ids"),
        "n_tokens": (F.octet_length("_codec.token_ids") / 4).cast("long"),
        "decoded_text": F.col("_codec.decoded_text"),
    }).drop("_codec")
