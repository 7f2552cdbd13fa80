"""Column functions against plain-Python versions of the same rules, on
random inputs evaluated in one Spark job each."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from encore.functions.columns import (daypart, first_genre, listener_from_folder, normal_name, parse_play_time, release_day,
                                      strip_track_uri, week_start_sunday)

ALPHABET = list("abcXYZ ,;[]0123\t\n-&ßé")


def test_first_genre(spark):
    expected = {
        "Indie Rock;pop": "indie rock",
        "[12];  Jazz , blues": "jazz",
        "shoe[3]gaze": "shoegaze",
        ";, ;": None,
        "": None,
        "R&B": "r&b",
    }
    df = spark.createDataFrame([(tags,) for tags in [*expected, None]], "t STRING")
    got = {r.t: r.g for r in df.select("t", first_genre(F.col("t")).alias("g")).collect()}
    assert got == {**expected, None: None}


def test_a_time_without_a_day_is_refused(spark):
    df = spark.createDataFrame([("10:00",)], "ts STRING")
    with pytest.raises(Exception, match="unparsable play time"):
        df.select(parse_play_time(F.col("ts"))).collect()


def test_names_uris_and_listeners_match_python(spark):
    rng = random.Random(2)
    names = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 10))) for _ in range(300)]
    df = spark.createDataFrame([(n, f"spotify:track:{n}spotify:track:", f"My Export {n}") for n in names],
                               "n STRING, uri STRING, folder STRING")
    rows = df.select(normal_name(F.col("n")).alias("norm"), strip_track_uri(F.col("uri")).alias("id"),
                     listener_from_folder(F.col("folder")).alias("who")).collect()
    for n, r in zip(names, rows):
        assert r.norm == n.strip(" \t\n\r\f\v").upper()
        assert r.id == n.replace("spotify:track:", "")
        words = f"My Export {n}".split()
        assert r.who == words[-1]


def test_daypart_matches_python(spark):
    base = dt.datetime(2024, 1, 1)
    stamps = [base + dt.timedelta(minutes=37 * i) for i in range(200)]
    df = spark.createDataFrame([(s,) for s in stamps], "t TIMESTAMP")
    got = [r.d for r in df.select(daypart(F.col("t")).alias("d")).collect()]
    want = ["MORNING" if 10 <= s.hour <= 17 else "AFTERNOON" if 18 <= s.hour <= 23 else "NIGHT" for s in stamps]
    assert got == want


def test_release_weeks_match_python(spark):
    rng = random.Random(3)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 900)) for _ in range(200)]
    texts = [d.isoformat()[: rng.choice([4, 7, 10])] for d in days] + ["2025-02-30", None]

    def day_of(text):
        if text is None:
            return None
        if len(text) == 4:
            return dt.date(int(text), 1, 1) - dt.timedelta(days=1)
        if len(text) == 7:
            return dt.date(int(text[:4]), int(text[5:]), 1) - dt.timedelta(days=1)
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None

    df = spark.createDataFrame([(t,) for t in texts], "r STRING")
    rows = df.select(release_day(F.col("r")).alias("d"),
                     week_start_sunday(release_day(F.col("r"))).alias("w")).collect()
    for text, r in zip(texts, rows):
        want = day_of(text)
        assert r.d == want
        if want is not None:
            assert r.w == want - dt.timedelta(days=(want.weekday() + 1) % 7)
