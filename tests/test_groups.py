import os

from pyspark.sql import functions as F

from encore.operators import groups
from encore.plans import recommend as recommend_plans
from encore.plans.context import Context
from tests.conftest import rows_of, ts

REQ = ("request_id STRING, group_id STRING, members ARRAY<STRING>, time_of_day STRING, genre STRING, "
       "discovery BOOLEAN, underground BOOLEAN, seed BIGINT, requested_at TIMESTAMP")


def test_validate_group_requests(spark):
    plays = spark.createDataFrame([(ts("2024-01-01", 1), "s", "ann", False), (ts("2024-01-01", 1), "s", "bob", None)],
                                  "played_at TIMESTAMP, song_id STRING, listener STRING, skipped BOOLEAN")
    labels = spark.createDataFrame([(0, "pop"), (13, "alternative")], "genre_id INT, genre_name STRING")
    when = ts("2025-01-01", 0)
    requests = spark.createDataFrame([
        ("r1", "g", ["ann", " ann ", "bob", "Bob"], " Night ", "Alternative", True, False, 1, when),
        ("r2", "g", ["ann"], "evening", "vaporwave", True, False, 1, when),
        ("r3", "g", ["ann"], None, None, True, False, 1, when),
        ("r4", "g", ["ann"], "morning", "vaporwave", True, False, 1, when),
        ("r5", "g", ["zed", None], "afternoon", None, True, False, None, when),
    ], REQ)
    got = rows_of(groups.validate_group_requests(requests, plays, labels))
    assert got == [("r1", True, None, 2), ("r2", False, "bad_time_of_day", 1), ("r3", False, "bad_time_of_day", 1),
                   ("r4", False, "unknown_genre", 1), ("r5", False, "no_known_member", 0)]


def test_recommend_for_groups_properties(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    result = recommend_plans.recommend_for_groups(spark, data)
    again = recommend_plans.recommend_for_groups(spark, data)
    assert rows_of(result) == rows_of(again)
    valid = {r.request_id for r in recommend_plans.validate_group_requests(spark, data).where("valid").collect()}
    per_request = rows_of(result.groupBy("request_id", "source").count())
    assert {r for r, _, _ in per_request} <= valid
    for _, source, n in per_request:
        assert n <= (30 if source == "pool" else 10)
    songs = Context(spark, data).songs
    fresh = result.where(F.col("source") == "discovery").join(songs, "song_id")
    assert fresh.where("is_listened_before").count() == 0
    assert result.groupBy("request_id", "song_id").count().where("count > 1").count() == 0


def test_requests_without_members(spark):
    plays = spark.createDataFrame([(ts("2024-01-01", 1), "s", "ann", False)],
                                  "played_at TIMESTAMP, song_id STRING, listener STRING, skipped BOOLEAN")
    labels = spark.createDataFrame([(0, "pop")], "genre_id INT, genre_name STRING")
    requests = spark.createDataFrame([("r1", "g", [], "night", None, True, False, 1, ts("2025-01-01", 0)),
                                      ("r2", "g", None, "night", "pop", True, False, 1, ts("2025-01-01", 0))], REQ)
    got = rows_of(groups.validate_group_requests(requests, plays, labels))
    assert got == [("r1", False, "no_known_member", 0), ("r2", False, "no_known_member", 0)]


def test_listening_overlap_of_pairs(spark):
    from encore.operators.analytics import group_listening_overlap
    requests = spark.createDataFrame(
        [("g1", [" ann ", "bob", "Bob", None]), ("g1", ["cat", "ann"]), ("g2", ["bob", "ann"])],
        "group_id STRING, members ARRAY<STRING>")
    plays = spark.createDataFrame([("ann", "s1", 3), ("ann", "s2", 1), ("bob", "s1", 2), ("cat", "s3", 5)],
                                  "listener STRING, song_id STRING, plays BIGINT")
    got = sorted(tuple(r) for r in group_listening_overlap(requests, plays).collect())
    assert got == [("g1", "ann", "bob", 1, 0.75, 1.0), ("g1", "ann", "cat", 0, 0.0, 0.0),
                   ("g1", "bob", "cat", 0, 0.0, 0.0), ("g2", "ann", "bob", 1, 0.75, 1.0)]


def test_run_folders_need_shared_storage_on_a_cluster():
    from types import SimpleNamespace

    import pytest

    from encore.session import checkpoint_root

    def session(master, warehouse):
        settings = {"spark.sql.warehouse.dir": warehouse}
        return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)),
                               sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))

    assert checkpoint_root(session("local[4]", "file:/tmp/wh")) == "file:/tmp/wh"
    assert checkpoint_root(session("yarn", "hdfs:///wh/")) == "hdfs:///wh"
    with pytest.raises(RuntimeError, match="share"):
        checkpoint_root(session("yarn", "file:/tmp/wh"))


def test_a_group_gets_each_song_once_from_its_first_request(spark):
    from encore.operators.playlists import group_publications
    picks = spark.createDataFrame([("g", "r2", "a"), ("g", "r1", "a"), ("g", "r1", "b"), ("h", "r3", "a"), ("g", "r2", "c")],
                                  "group_id STRING, request_id STRING, song_id STRING")
    requests = spark.createDataFrame([("r1", 2), ("r2", 1), ("r3", 3)], "request_id STRING, requested_at INT")
    ledger = spark.createDataFrame([("g", "c")], "group_id STRING, song_id STRING")
    assert rows_of(group_publications(picks, requests, ledger)) == [("g", "r1", "b"), ("g", "r2", "a"), ("h", "r3", "a")]


def test_outcomes_count_later_plays_of_members_only(spark):
    from encore.operators.groups import playlist_outcomes
    picks = spark.createDataFrame([("r", "a"), ("r", "b")], "request_id STRING, song_id STRING")
    members = spark.createDataFrame([("r", "ann"), ("r", "bob")], "request_id STRING, member STRING")
    catalog = spark.createDataFrame([("a", True), ("b", False)], "song_id STRING, is_listened_before BOOLEAN")
    plays = spark.createDataFrame([("ann", "a", True), ("ann", "a", None), ("bob", "a", False), ("zoe", "a", True), ("zoe", "b", True)],
                                  "listener STRING, song_id STRING, skipped BOOLEAN")
    assert rows_of(playlist_outcomes(picks, members, catalog, plays)) == [("r", "a", True, 3, 1), ("r", "b", False, 0, 0)]
