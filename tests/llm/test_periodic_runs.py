"""Periodic runs against comparing all words of all lags. All texts are made up."""

import hashlib
import random
import re

import numpy as np

from encore.llm.periodic_runs import periodic_runs
from encore.llm.queries import repetitive_documents


def all_runs(words):
    runs = []
    for lag in range(1, len(words) // 4 + 1):
        i = lag
        while i < len(words):
            start = i - lag
            while i < len(words) and words[i] == words[i - lag]:
                i += 1
            length = i - start
            if length >= max(6, 4 * lag) and not any(words[start + p : i] == words[start : i - p] for p in range(1, lag)):
                runs.append((start, length, lag))
            i += 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        words += [rng.choice("abAé") for _ in range(rng.randint(1, 14))] * rng.randint(1, 7)
        del words[len(words) - rng.randint(0, 3) :]
    return words


def test_runs_equal_comparing_all_lags():
    rng = random.Random(1)
    for _ in range(3000):
        words = repetitive_words(rng)
        hashes = np.array([hash(word) for word in words], np.int64).view(np.uint64)
        assert list(map(tuple, periodic_runs(hashes).tolist())) == all_runs(words), words


def test_documents_equal_collapsing_them_one_by_one(spark):
    rng = random.Random(2)
    texts = ["".join(w + rng.choice([" ", "\n", "\t \r", "\x0b"]) for w in repetitive_words(rng)) for _ in range(80)]
    texts += [None, "", " \n", texts[0], "no\xa0space " * 6, "a\x1cb " * 50_000, " ".join(str(i % 999) for i in range(5000))]
    want = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words) if len(words) < 9999 else [(0, len(words), 1)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        digests = ["".join(f"{a},{b},{c}\n" for a, b, c in runs), " ".join(w for k, w in enumerate(words) if k not in dropped)]
        exponent = 1000 * top[1] // top[2] if runs else None
        want.append((i, len(runs), *top, exponent, *[hashlib.sha256(d.encode()).hexdigest() for d in digests]))
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, runs string, start int")
    assert sorted(map(tuple, repetitive_documents(table.repartition(3)).collect())) == want
    assert repetitive_documents(table.limit(0)).count() == 0
