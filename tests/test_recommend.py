"""A hand-worked case of ten plays by three listeners, and properties of the
recommendation steps."""

import pytest
from pyspark.sql import functions as F

from encore.operators import features, recommend
from encore.schemas import PLAYS, SONGS
from tests.conftest import rows_of, ts

LABELS = [(13, "alternative"), (0, "pop")]
MEMBERS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def golden(spark):
    # (listener, song, UTC hour, skipped)
    plays = [("a", "s1", 10, False), ("a", "s1", 17, None), ("a", "s2", 18, False), ("a", "s3", 23, False),
             ("a", "s4", 0, False), ("a", "s6", 9, True), ("b", "s1", 9, True), ("b", "s3", 12, False),
             ("b", "s3", 20, False), ("c", "s6", 3, False)]
    plays_df = spark.createDataFrame([(ts("2024-01-01", h), s, u, k) for u, s, h, k in plays], PLAYS)

    def song(sid, artist, pop, heard):
        return (sid, sid.upper(), artist, "alb", "al", 1000, False, pop, "2020-01-01", heard)

    songs = spark.createDataFrame([song("s1", 1, 80, True), song("s2", 1, 40, True), song("s3", 2, 20, True),
                                   song("s4", 3, 60, True), song("s5", 1, None, False), song("s6", 3, 10, True)], SONGS)
    artists = spark.createDataFrame([(1, "one", 13), (2, "two", 13), (3, "three", 13)],
                                    "artist_id BIGINT, artist_name STRING, genre_id INT")
    labels = spark.createDataFrame(LABELS, "genre_id INT, genre_name STRING")
    return features.build_features(songs, artists, labels, plays_df, MEMBERS)


def test_golden_features(golden):
    got = {r.song_id: r for r in golden.collect()}
    third = 1 / 3
    assert got["s1"].skipped_ratio == pytest.approx(third) and got["s1"].morning_ratio == pytest.approx(2 * third)
    assert got["s1"].night_ratio == pytest.approx(third) and got["s1"].afternoon_ratio == 0
    assert (got["s1"].score_1, got["s1"].score_2, got["s1"].score_3) == (1.0, 0.0, None)
    assert (got["s3"].score_1, got["s3"].score_2) == (0.0, 1.0)
    assert got["s4"].score_1 == pytest.approx(0.5) and (got["s4"].score_2, got["s4"].score_3) == (None, 1.0)
    assert got["s5"].skipped_ratio is None and got["s5"].score_1 == 1.0
    assert got["s6"].skipped_ratio == 0.5
    for r in got.values():
        if r.skipped_ratio is not None:
            assert r.morning_ratio + r.afternoon_ratio + r.night_ratio == pytest.approx(1.0)


def test_golden_medians_scores_and_pool(golden):
    cand = recommend.filter_candidates(golden)
    assert rows_of(cand, "song_id") == [("s1",), ("s2",), ("s3",), ("s4",)]
    med = recommend.score_medians(cand).first()
    assert (med.median_2, med.median_3) == (0.0, 1.0)
    scored = {r.song_id: r.score for r in recommend.scored_songs(golden).collect()}
    assert scored == pytest.approx({"s1": 0.533333333, "s2": 0.45, "s3": 0.45, "s4": 0.6})
    pool = recommend.candidate_pool(recommend.scored_songs(golden))
    assert [r.song_id for r in pool.orderBy("rank").collect()] == ["s4", "s1", "s2", "s3"]


def test_golden_playlists(golden):
    with_discovery = recommend.recommend_playlist(golden, seed=7)
    assert rows_of(with_discovery, "song_id") == [("s1",), ("s2",), ("s3",), ("s4",), ("s5",)]
    without = recommend.recommend_playlist(golden, discovery=False, seed=7)
    assert rows_of(without, "song_id") == [("s1",), ("s2",), ("s3",), ("s4",)]
    underground = recommend.recommend_playlist(golden, underground=True, seed=7)
    assert rows_of(underground, "song_id") == [("s2",), ("s3",), ("s5",)]
    # Rows come back unscored and unfilled.
    assert rows_of(with_discovery.where("song_id = 's4'"), "score_2") == [(None,)]
    assert recommend.export_playlist_json(with_discovery).first().song_ids_json == '["s1","s2","s3","s4","s5"]'
    assert recommend.export_playlist_json(with_discovery.limit(0)).first().song_ids_json == "[]"


def test_unknown_time_of_day_fails(golden):
    with pytest.raises(ValueError):
        recommend.scored_songs(golden, time_of_day="evening")


def test_all_null_scores_fall_back_to_zero(spark):
    df = spark.createDataFrame([(None, None, None)], "score_1 DOUBLE, score_2 DOUBLE, score_3 DOUBLE")
    assert tuple(recommend.score_medians(df).first()) == (0.0, 0.0, 0.0)


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(float(v), None, 1.0) for v in (1, 2, 3, 4)], "score_1 DOUBLE, score_2 DOUBLE, score_3 DOUBLE")
    assert tuple(recommend.score_medians(df).first()) == (2.5, 0.0, 1.0)
    approx = recommend.score_medians(df, approximate=True).first().median_1
    assert approx in (2.0, 3.0)


def test_pool_caps_artists_and_size(spark):
    rows = [(f"s{i:03d}", i % 9, 1.0 / (1 + i)) for i in range(300)]
    scored = spark.createDataFrame(rows, "song_id STRING, artist_id BIGINT, score DOUBLE")
    pool = recommend.candidate_pool(scored)
    assert pool.count() == 100  # nine artists of 15 leave more than 100 songs
    per_artist = rows_of(pool.groupBy("artist_id").count(), "count")
    assert max(c for (c,) in per_artist) <= 15
    assert [r.rank for r in pool.orderBy("rank").collect()] == list(range(1, pool.count() + 1))


def test_sample_is_exact_and_independent_of_partitioning(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in range(500)], "song_id STRING")
    a = rows_of(recommend.sample_songs(df.repartition(7), 20, seed=3))
    b = rows_of(recommend.sample_songs(df.repartition(2).orderBy(F.desc("song_id")), 20, seed=3))
    c = rows_of(recommend.sample_songs(df, 20, seed=4))
    assert a == b and len(a) == 20 and a != c
    assert recommend.sample_songs(df.limit(5), 20, seed=3).count() == 5


def test_export_escapes_ids(spark):
    import json
    # Made-up ids with characters JSON must escape.
    ids = ['b"quote', "a\\slash", "c\nline", "ü"]
    df = spark.createDataFrame([(i,) for i in ids], "song_id STRING")
    text = recommend.export_playlist_json(df).first().song_ids_json
    assert json.loads(text) == sorted(ids) and ", " not in text
