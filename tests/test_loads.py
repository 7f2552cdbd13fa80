import datetime as dt
import json
import os

import pytest

from encore.operators import releases
from encore.plans.context import Context
from encore.plans.loads import full_history_load, full_history_load_from_exports, load_history, store_release_weeks
from encore.schemas import INPUTS
from encore.sources.tables import current_load, read_releases, read_table
from encore.sources.streams import read_folder_stream
from encore.streaming import releases as stream_releases
from tests.conftest import rows_of


def test_full_load_writes_every_table(spark, scratch, data_root):
    data = os.path.join(data_root, "sf0.001")
    songs = full_history_load(spark, data, f"{scratch}/wh")
    assert rows_of(songs) == rows_of(Context(spark, data).songs)
    load = current_load(spark, f"{scratch}/wh")
    for table in ("clean_plays", "plays", "heard_songs", "artist_tags", "artist_genres", "track_metadata", "artists", "genres",
                  "songs"):
        assert spark.read.parquet(f"{load}/{table}").columns
    assert read_releases(spark, f"{scratch}/wh/releases").columns
    chunks = sorted(d for d in os.listdir(f"{load}/artist_chunks") if d.startswith("chunk_id="))
    assert chunks[0] == "chunk_id=0"


def test_a_second_load_replaces_the_first_and_keeps_stored_releases(spark, scratch, data_root):
    data, warehouse = os.path.join(data_root, "sf0.001"), f"{scratch}/wh"
    rows = read_table(spark, data, "listening_history")
    load_history(spark, rows.where("ts < '2025'"), data, warehouse, weekly_runs=False)
    stored = rows_of(store_release_weeks(spark, data, warehouse))
    assert rows_of(store_release_weeks(spark, data, warehouse)) == stored  # nothing is stored twice
    for _ in range(2):
        songs = load_history(spark, rows, data, warehouse, weekly_runs=False)
        assert rows_of(songs) == rows_of(Context(spark, data).songs)
    plays = spark.read.parquet(f"{current_load(spark, warehouse)}/plays")
    assert rows_of(plays) == rows_of(Context(spark, data).plays)


def test_load_from_export_files_quarantines_bad_files(spark, scratch, data_root):
    data = os.path.join(data_root, "sf0.001")
    history = spark.read.parquet(f"{data}/listening_history.parquet").where("source_path LIKE '%/%'").limit(50).collect()
    by_file = {}
    for r in history:
        rec = r.asDict()
        by_file.setdefault(rec.pop("source_path"), []).append(rec)
    root = f"{scratch}/exports"
    for rel, records in by_file.items():
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with open(f"{root}/{rel}", "w") as f:
            json.dump(records, f)
    os.makedirs(f"{root}/Broken Export zed", exist_ok=True)
    with open(f"{root}/Broken Export zed/Streaming_Audio_0.json", "w") as f:
        f.write('[{"ts": "2024-01-01T00:00:00Z", "spotify_track_uri": ')  # deliberately truncated for the test
    full_history_load_from_exports(spark, root, data, f"{scratch}/wh")
    load = current_load(spark, f"{scratch}/wh")
    assert rows_of(spark.read.parquet(f"{load}/quarantine"), "source_path") == [
        ("Broken Export zed/Streaming_Audio_0.json",)]
    plays = spark.read.parquet(f"{load}/plays")
    assert plays.where("listener = 'zed'").count() == 0 and plays.count() > 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_release_stream_gives_the_same_rows_in_any_order(spark, scratch, data_root, seed):
    data = os.path.join(data_root, "sf0.001")
    ctx = Context(spark, data)
    folders = {name: f"{scratch}/{name}" for name in ("album_responses", "album_track_responses")}
    store, checkpoint = f"{scratch}/store", f"{scratch}/checkpoint"
    parts = {name: ctx.table(name).randomSplit([1.0] * 3, seed=seed) for name in folders}

    def run():
        events = stream_releases.response_events(*[read_folder_stream(spark, folder, INPUTS[name], 1)
                                                   for name, folder in folders.items()])
        stream_releases.stream_new_releases(events, ctx.table("followed_artists"), store, checkpoint)

    for part in range(3):  # more listings land after each stop
        for name, folder in folders.items():
            parts[name][part].coalesce(1).write.mode("append").parquet(folder)
        run()
    run()  # nothing new: nothing added
    got = stream_releases.read_inserted(spark, store, ctx.base_catalog)
    window = releases.releases_in_window(ctx.album_rows, releases.BACKFILL_SINCE, "9999-12-31")
    want = releases.insert_new_songs(ctx.base_catalog, releases.release_tracks(window, ctx.table("album_track_responses")))
    assert rows_of(got) == rows_of(want) != []


def test_release_stream_prefers_the_first_album_and_the_latest_listing(spark, scratch):
    # Made-up responses: a song is on two albums, and one album's listing is fetched twice.
    def album(key, day, *items):
        found = [{"id": i, "name": i, "release_date": date} for i, date in items]
        return ("album", key, 200, dt.datetime(2025, 6, day), json.dumps({"items": found}))

    def tracks(key, day, *ids):
        return ("album_tracks", key, 200, dt.datetime(2025, 6, day), json.dumps({"items": [{"id": i} for i in ids]}))

    events = [album("x", 1, ("late", "2025-05-02")), tracks("late", 1, "s1", "s2"), tracks("early", 3, "s3", "s1"),
              album("x", 8, ("late", "2025-05-02"), ("early", "2025-04-01")), tracks("early", 2, "s4"),
              ("album", "x", 429, dt.datetime(2025, 6, 9), "{}"), ("album_tracks", "late", 200, dt.datetime(2025, 6, 9), "{cut")]
    schema = "kind STRING, key STRING, status INT, fetched_at TIMESTAMP, body STRING"
    followed = spark.createDataFrame([("x", 7)], "external_id STRING, artist_id BIGINT")
    catalog = spark.createDataFrame([("s2",)], "song_id STRING")
    for run, order in enumerate((events, events[::-1])):
        landing = f"{scratch}/landing{run}"
        for event in order:
            spark.createDataFrame([event], schema).coalesce(1).write.mode("append").parquet(landing)
        stream_releases.stream_new_releases(read_folder_stream(spark, landing, schema, 2), followed,
                                            f"{scratch}/store{run}", f"{scratch}/checkpoint{run}")
        got = stream_releases.read_inserted(spark, f"{scratch}/store{run}", catalog)
        assert rows_of(got, "song_id", "album_id", "artist_id") == [("s1", "early", 7), ("s3", "early", 7)]


def test_jobs_read_the_stored_warehouse(spark, scratch, data_root):
    from encore.plans import features, recommend
    data = os.path.join(data_root, "sf0.001")
    full_history_load(spark, data, f"{scratch}/wh")
    stored = dict(warehouse=f"{scratch}/wh")
    assert rows_of(features.build_features(spark, data, **stored)) == rows_of(features.build_features(spark, data))
    assert rows_of(recommend.recommend_playlist(spark, data, **stored)) == rows_of(
        recommend.recommend_playlist(spark, data))
    # The stored path scans the warehouse tables, not the raw history.
    plan = recommend.scored_songs(spark, data, **stored)._jdf.queryExecution().executedPlan().toString()
    assert "listening_history" not in plan
