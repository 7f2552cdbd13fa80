"""Exact medians against Python's own, with sketches coarse enough to matter."""

import random
import statistics

import pytest

from encore.operators.medians import exact_medians


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_medians_of_groups(spark, accuracy):
    rng = random.Random(4)
    groups = {
        "even": [rng.random() for _ in range(3000)],
        "odd": [rng.gauss(0, 5) for _ in range(3001)],
        "frequent": [0.5] * 2000 + [rng.random() for _ in range(999)],
        "halves": [0.0] * 700 + [1.0] * 700,
        "two": [1.0, 2.0],
        "one": [7.0],
        None: [3.0, 1.0, 2.0],
    }
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]] + [("none", None)]
    rng.shuffle(rows)
    found = exact_medians(spark.createDataFrame(rows, "k string, v double").repartition(4), ["k"], "v", accuracy)
    assert {r.k: r.median for r in found.collect()} == {k: statistics.median(v) for k, v in groups.items()}
