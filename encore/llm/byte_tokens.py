"""Byte-level tokenisation with a rank file, and decoding back to the bytes.

The tokenizer splits a text by a pattern and merges the bytes of each match alone.
Long texts are handed to it in parts, cut where the pattern splits in any case, so
its working memory doesn't grow with the text and the ids stay the same.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern that the rank files belong to.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 100_000
# No match of the pattern goes on from visible text to white space, nor from a letter
# or digit to a sign. An apostrophe can start a match with the letters behind it, so
# no part begins with one.
_SAFE_END = re.compile(r"\S(?=[ \n])|[^\W_](?=[!-&(-/:-@\[-`{-~])")


@lru_cache(maxsize=2)
def encoding(rank_file: str) -> tiktoken.Encoding:
    """One tokenizer for each Python worker and rank file (a line for each token: its
    bytes in base 64, and its id)."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def text_parts(text: str, chars: int = PART_CHARS) -> Iterator[str]:
    """Cut a text into parts of about ``chars`` characters that can be encoded one by one."""
    at = 0
    while len(text) - at > chars and (end := _SAFE_END.search(text, at + chars - 1)):
        yield text[at : end.end()]
        at = end.end()
    yield text[at:]


def byte_token_ids(text: Column, rank_file: str) -> Column:
    """Ids of each whole text as little-endian unsigned 32-bit integers in one binary
    value. Null and empty texts have none; names of special tokens are ordinary text."""

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = encoding(rank_file).encode_to_numpy
        ids = (b"".join(encode(part, disallowed_special=()).astype("<u4").tobytes() for part in text_parts(t.as_py() or "")) for t in texts)
        return pa.array(ids, pa.binary())

    return encoded(text)


def decoded_bytes(ids: Column, rank_file: str) -> Column:
    """The bytes that ids of ``byte_token_ids`` stand for, as they are: ids cut within
    a character give an incomplete one. Null ids give null."""

    @F.arrow_udf("binary")
    def decoded(values: pa.Array) -> pa.Array:
        decode = encoding(rank_file).decode_bytes
        return pa.array((v.as_py() and decode(np.frombuffer(v.as_py(), "<u4").tolist()) for v in values), pa.binary())

    return decoded(ids)
