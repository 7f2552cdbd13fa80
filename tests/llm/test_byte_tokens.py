"""Byte-level tokens against one plain call for each text. All texts are made up."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from encore.llm.byte_tokens import byte_token_ids, decoded_bytes, encoding, text_parts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SIGNS = ["a", "Be", "'s", "'", "'ll", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "1", "²", "½", ".", "!?", "-", "_", "漢", "字。", "é", "é", "ß", "🙂", "‍", "क्ष", "<|endoftext|>"]


def test_parts_give_the_ids_of_the_whole_text():
    rng = random.Random(1)
    tokenizer = encoding(RANKS)
    for _ in range(20_000):
        text = "".join(rng.choices(SIGNS, k=rng.randint(0, 30)))
        parts = list(text_parts(text, rng.randint(1, 8)))
        assert "".join(parts) == text
        assert [i for part in parts for i in tokenizer.encode_ordinary(part)] == tokenizer.encode_ordinary(text), text


def test_round_trip_of_whole_texts(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(SIGNS, k=rng.randint(1, 400))) for _ in range(50)]
    texts += [None, "", " ", texts[0], "x" * 200_000, " " * 200_000 + "end", " ".join(texts) * 40]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    coded = table.select("doc_id", byte_token_ids(F.col("text"), RANKS).alias("ids"))
    rows = coded.select("*", decoded_bytes(F.col("ids"), RANKS).alias("decoded")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == encoding(RANKS).encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_no_texts_and_null_ids(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(byte_token_ids(F.col("text"), RANKS)).count() == 0
    nothing = spark.createDataFrame([(None,)], "ids binary")
    assert nothing.select(decoded_bytes(F.col("ids"), RANKS)).first()[0] is None
