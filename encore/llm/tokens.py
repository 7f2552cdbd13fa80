"""Exact tokenisation of large text columns with a tokenizer file.

These byte-pair tokenizers never merge across a change from visible text to
white space, nor from a letter to a mark such as a comma, so a text can be cut
there and every distinct piece encoded once. Words
repeat a lot; each Python worker keeps the ids of the pieces it has seen, which
gives the same ids as encoding the whole text at a fraction of the time.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import materialize

END_ID = 1
# Unicode white space, as the tokenizers' own split patterns define it; letters
# and marks that always end a word in them. Apostrophes start contractions and
# stay with their word.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARK = ".,;:!?|%$&*#()\"+="
_PIECE = re.compile(
    f" ?[{_LETTER}]+(?=[{_SPACE}{_MARK}])|[{_MARK}]+(?=[ \n])|\n(?=[{_LETTER}])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"
)
_ONE_WORD = re.compile(f" ?[{_LETTER}]+|[{_MARK}]+")
_MAX_PIECES = 600_000
_MAX_CACHED_CHARS = 40


class PieceEncoder(dict):
    """Ids of pieces of text, as little-endian unsigned 32-bit integers; a piece
    that is looked up for the first time is encoded."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        self._packed = [struct.pack("<I", i) for i in range(self._tokenizer.get_vocab_size())]
        self._spelling = {ord(c): self._spelled(c) for c in map(chr, range(256)) if _ONE_WORD.fullmatch(c) or c == " "}

    def _spelled(self, char: str) -> str:
        """How the tokenizer's model spells one character."""
        normal = self._tokenizer.normalizer.normalize_str(char) if self._tokenizer.normalizer else char
        return "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def __missing__(self, piece: str) -> bytes:
        if _ONE_WORD.fullmatch(piece):  # nothing left to split: straight to the merges
            packed = b"".join([self._packed[token.id] for token in self._model.tokenize(piece.translate(self._spelling))])
        else:
            packed = b"".join([self._packed[i] for i in self._tokenizer.encode(piece, add_special_tokens=False).ids])
        if len(piece) <= _MAX_CACHED_CHARS:
            self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text has none."""
        if len(self) > _MAX_PIECES:  # the pieces met first are the frequent ones
            frequent = list(islice(self.items(), _MAX_PIECES // 2))
            self.clear()
            self.update(frequent)
        return b"".join(map(self.__getitem__, _PIECE.findall(text))) if text else b""


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder for each Python worker and tokenizer file."""
    return PieceEncoder(tokenizer_file)


def token_ids(text: Column, tokenizer_file: str, end_id: int = END_ID) -> Column:
    """Ids of each whole text followed by ``end_id``, as little-endian unsigned
    32-bit integers in one binary value; a null text has only the end id."""
    end = struct.pack("<I", end_id)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        known = encoder(tokenizer_file)
        return pa.array([known.encode(value.as_py()) + end for value in texts], pa.binary())

    return encoded(text)


def stored_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode ``docs`` once and keep ``doc_id``, ``n_tokens`` and ``ids`` as a table
    in the shared run folder, for jobs that need them in more than one pass."""
    tokens = docs.select("doc_id", token_ids(F.col("text"), tokenizer_file).alias("ids"))
    return materialize(tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"), "tokens")
