import datetime as dt
import json
import os

from pyspark.sql import functions as F

from encore.operators import releases
from encore.plans.context import Context
from encore.schemas import SONG_COLUMNS, SONGS
from tests.conftest import rows_of, ts

RESP = "k STRING, status INT, fetched_at TIMESTAMP, body STRING"


def _album(i, date):
    return {"album_type": "album", "id": f"al{i}", "name": f"Album {i}", "release_date": date, "total_tracks": 1}


def test_window_bounds_and_partial_dates(spark):
    rows = spark.createDataFrame([(1, ts("2025-06-01", 1), i, f"al{i}", "n", d) for i, d in enumerate(
        ["2025-05-25", "2025-06-01", "2025-06", "2025-05-31", None, "2025"])],
        "artist_id BIGINT, fetched_at TIMESTAMP, pos INT, album_id STRING, album_name STRING, release_date STRING")
    got = rows_of(releases.releases_in_window(rows, "2025-05-25", "2025-06-01"), "release_date")
    assert got == [("2025-05-25",), ("2025-05-31",), ("2025-06",)]
    weeks = {r.album_id: r.week_start for r in releases.release_week_assignment(rows, "2025-03-02").collect()}
    assert weeks == {"al0": dt.date(2025, 5, 25), "al1": dt.date(2025, 6, 1), "al2": dt.date(2025, 5, 25),
                     "al3": dt.date(2025, 5, 25)}


def test_insert_first_wins_and_replay_adds_nothing(spark):
    catalog = spark.createDataFrame([("old", "Old", 1, "a", "a0", 1, False, 5, "2020-01-01", True)], SONGS)
    incoming = spark.createDataFrame([
        ("new", "B", 1, "b", "al2", 1, False, None, "2025-04-01", False, 0),
        ("new", "A", 1, "a", "al1", 1, False, 3, "2025-04-01", False, 5),
        ("old", "Changed", 1, "a", "al1", 1, False, 3, "2025-04-01", False, 1),
    ], SONGS + ", track_pos INT")
    inserted = releases.insert_new_songs(catalog, incoming)
    assert rows_of(inserted, "song_id", "song_name", "album_id") == [("new", "A", "al1")]
    grown = catalog.unionByName(inserted)
    assert releases.insert_new_songs(grown, incoming).count() == 0


def test_backfill_equals_weekly_runs_in_order(spark, data_root):
    """The one-pass backfill against running each week after the other on a
    growing catalog (brute force) over the shared test tables."""
    ctx = Context(spark, os.path.join(data_root, "sf0.01"))
    followed, albums, tracks = ctx.table("followed_artists"), ctx.table("album_responses"), ctx.table("album_track_responses")
    one_pass = rows_of(ctx.stored_releases, *SONG_COLUMNS, "week_start")
    last_day = albums.agg(F.max(F.to_date("fetched_at"))).first()[0]
    catalog, week, looped = ctx.base_catalog, dt.date(2025, 3, 2), []
    while week + dt.timedelta(days=7) <= last_day:
        added = releases.weekly_new_releases(catalog, followed, albums, tracks, week.isoformat()).collect()
        looped += [tuple(r[c] for c in SONG_COLUMNS) + (week,) for r in added]
        if added:
            catalog = catalog.unionByName(spark.createDataFrame(added, SONGS))
        week += dt.timedelta(days=7)
    assert sorted(looped, key=repr) == one_pass


def test_artist_albums_and_tracks(spark):
    followed = spark.createDataFrame([("ext1", 1, "A", ts("2024-01-01", 0))],
                                     "external_id STRING, artist_id BIGINT, artist_name STRING, followed_at TIMESTAMP")
    listing = json.dumps({"items": [_album(1, "2025-03-05"), _album(2, "2025-03-20"), {"id": "al3", "name": "x"}]})
    albums = spark.createDataFrame([
        ("ext1", 200, ts("2025-03-09", 1), listing), ("ext1", 200, ts("2025-03-09", 1), listing),  # delivered twice
        ("ext1", 500, ts("2025-03-16", 1), '{"error": 1}'), ("ext2", 200, ts("2025-03-09", 1), listing),
    ], RESP).withColumnRenamed("k", "artist_external_id")
    rows = releases.artist_album_rows(followed, albums)
    assert rows_of(rows, "pos", "album_id", "release_date") == [(0, "al1", "2025-03-05"), (1, "al2", "2025-03-20"),
                                                                 (2, "al3", None)]
    items = [{"id": f"t{i}", "name": f"T{i}", "duration_ms": 1, "explicit": False,
              "artists": [{"id": "ext1", "name": "A"}]} for i in range(3)]
    track_resp = spark.createDataFrame([
        ("al1", 200, ts("2025-03-01", 0), json.dumps({"items": items[:1]})),
        ("al1", 200, ts("2025-03-02", 0), json.dumps({"items": items})),
        ("al1", 200, ts("2025-03-03", 0), '{"items": [tru'),
    ], RESP).withColumnRenamed("k", "album_id")
    week = releases.weekly_new_releases(spark.createDataFrame([], SONGS), followed, albums, track_resp, "2025-03-02")
    got = rows_of(week, "song_id", "album", "release_date", "popularity", "is_listened_before")
    assert got == [(f"t{i}", "Album 1", "2025-03-05", None, False) for i in range(3)]
    try:
        releases.weekly_new_releases(spark.createDataFrame([], SONGS), followed, albums, track_resp, "2025-03-09",
                                     strict=True)
    except releases.NoNewReleases:
        pass
    else:
        raise AssertionError("a strict week without tracks must fail")


def test_scheduled_weekly_job_appends_and_stores(spark, scratch, data_root):
    from encore.plans.releases import run_weekly_release_job
    data = os.path.join(data_root, "sf0.01")
    ctx = Context(spark, data)
    songs_dir, releases_dir = f"{scratch}/songs", f"{scratch}/releases"
    ctx.base_catalog.write.parquet(songs_dir)
    before = spark.read.parquet(songs_dir).count()
    stored = {r.week_start: r for r in ctx.stored_releases.select("week_start").distinct().collect()}
    week = min(stored).isoformat()
    inserted = run_weekly_release_job(spark, data, songs_dir, releases_dir, week).count()
    assert inserted > 0 and spark.read.parquet(songs_dir).count() == before + inserted
    assert run_weekly_release_job(spark, data, songs_dir, releases_dir, week, strict=False).count() == 0
    assert spark.read.parquet(f"{releases_dir}/week_start={week}").count() >= inserted
