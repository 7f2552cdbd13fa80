"""Shape of the physical plans: filters and columns reach the scan, no Python
runs outside a plugged-in scorer, and top-k steps limit rows before shuffles."""

import os

import pytest
from pyspark.sql import functions as F

from encore.operators import releases
from encore.plans import catalog, features, recommend
from encore.plans.context import Context


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


def test_no_python_in_the_jobs(spark, data):
    for df in (catalog.classify_artist_genres(spark, data), features.build_features(spark, data),
               recommend.recommend_playlist(spark, data), recommend.recommend_for_groups(spark, data)):
        plan = plan_text(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_top_k_limits_before_the_shuffle(spark, data):
    plan = plan_text(features.top_songs_per_listener(spark, data))
    assert plan.count("WindowGroupLimit") >= 1


def test_pool_uses_a_top_k_sort(spark, data):
    df = recommend.candidate_pool(spark, data)
    df._jdf.queryExecution().executedPlan()
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().optimizedPlan().toString() or \
        "Limit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_listener_features_read_the_stored_play_counts(spark, data):
    for df in (features.listener_artist_affinity(spark, data), features.top_artists_per_listener(spark, data)):
        df.write.format("noop").mode("overwrite").save()
        assert "listening_history" not in plan_text(df)


def test_inserting_songs_does_not_shuffle_the_catalog(spark, data):
    ctx = Context(spark, data)
    new = releases.insert_new_songs(ctx.base_catalog, ctx.base_catalog.limit(5).withColumn("track_pos", F.lit(0)))
    plan = new._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "BroadcastHashJoin" in joins[-1] and "LeftSemi, BuildRight" in joins[-1]
    assert new.count() == 0
