"""Release jobs: album listings of followed artists, release windows and
weeks, release tracks, and insertion into the catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import releases
from encore.plans.context import Context
from encore.schemas import SONG_COLUMNS
from encore.session import materialize, run_folder
from encore.sources.tables import append_releases, read_releases


def artist_album_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed album of each followed artist's usable listings."""
    return Context(spark, data_dir).album_rows


def latest_complete_week(ctx: Context, since: str = releases.BACKFILL_SINCE) -> str:
    """Start of the last scheduled week that ends on or before the latest
    listing fetch day (one aggregate row reaches the driver)."""
    last_day = ctx.table("album_responses").agg(F.max(F.to_date("fetched_at")).alias("d")).first().d
    first_end = dt.date.fromisoformat(since) + dt.timedelta(days=7)
    if last_day is None or last_day < first_end:
        return since
    weeks = (last_day - first_end).days // 7
    return (first_end + dt.timedelta(days=7 * weeks - 7)).isoformat()


def releases_in_window(spark: SparkSession, data_dir: str, start: str = releases.BACKFILL_SINCE,
                       end: str = "9999-12-31") -> DataFrame:
    """Albums released in [start, end); by default every album released
    since the first weekly run."""
    return releases.releases_in_window(Context(spark, data_dir).album_rows, start, end)


def release_tracks(spark: SparkSession, data_dir: str, start: str = releases.BACKFILL_SINCE,
                   end: str = "9999-12-31") -> DataFrame:
    """Tracks of albums released in [start, end); by default every album
    released since the first weekly run."""
    ctx = Context(spark, data_dir)
    window = releases.releases_in_window(ctx.album_rows, start, end)
    return releases.release_tracks(window, ctx.table("album_track_responses"))


def insert_new_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release tracks since the first weekly run that the song catalog lacks. They
    are appended to this run's songs table and returned."""
    ctx = Context(spark, data_dir)
    window = releases.releases_in_window(ctx.album_rows, releases.BACKFILL_SINCE, "9999-12-31")
    tracks = releases.release_tracks(window, ctx.table("album_track_responses"))
    return added_songs(releases.insert_new_songs(ctx.songs, tracks), ctx.songs_folder)


def added_songs(new: DataFrame, songs_folder: str) -> DataFrame:
    """Append ``new`` rows to the songs table and return them. They are stored first:
    what they are must not depend on the table they change."""
    inserted = materialize(new, "inserted")
    inserted.select(*SONG_COLUMNS).write.mode("append").parquet(songs_folder)
    return inserted


def weekly_new_releases(spark: SparkSession, data_dir: str, week_start: str | None = None,
                        strict: bool = False) -> DataFrame:
    """One weekly run, by default of the latest week that brought new songs,
    against the catalog that the weeks before it left. Its songs are appended to this
    run's songs table, and its release rows are stored for later rebuilds."""
    ctx = Context(spark, data_dir)
    stored = ctx.stored_releases
    latest = None if week_start else stored.agg(F.max("week_start").cast("string")).first()[0]
    week = week_start or latest or latest_complete_week(ctx)
    earlier = stored.where(F.col("week_start") < F.lit(week).cast("date")).select(ctx.base_catalog.columns)
    added_songs(earlier, ctx.base_folder)
    return run_weekly_release_job(spark, data_dir, ctx.base_folder, run_folder(spark, "releases"), week, strict)


def backfill_release_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows the weekly runs since the first one insert, with their week. They are
    stored as release rows for rebuilds and appended to this run's songs table."""
    ctx = Context(spark, data_dir)
    stored = run_folder(spark, "releases")
    append_releases(added_songs(ctx.stored_releases, ctx.base_folder), stored)
    return read_releases(spark, stored)


def release_catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each weekly run added to the catalog and what it missed, to monitor the weekly job."""
    ctx = Context(spark, data_dir)
    return releases.release_catalog_growth(ctx.base_catalog, ctx.stored_releases, ctx.table("followed_artists"),
                                           ctx.table("album_responses"), ctx.table("album_track_responses"))


def release_week_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each followed artist's album with the Sunday of its release week."""
    return releases.release_week_assignment(Context(spark, data_dir).album_rows)


def weekly_release_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release week: artists with releases and albums released."""
    return releases.weekly_release_summary(releases.release_week_assignment(Context(spark, data_dir).album_rows))


def run_weekly_release_job(spark: SparkSession, data_dir: str, songs_dir: str, releases_dir: str,
                           week_start: str, strict: bool = True) -> DataFrame:
    """The scheduled weekly job: insert the week's new tracks into the songs
    table at ``songs_dir`` (append) and store the week's release rows under
    ``releases_dir`` for later rebuilds. Returns the inserted rows."""
    ctx = Context(spark, data_dir)
    catalog = spark.read.parquet(songs_dir)
    tracks = releases.weekly_release_tracks(ctx.table("followed_artists"), ctx.table("album_responses"),
                                            ctx.table("album_track_responses"), week_start)
    if strict and tracks.isEmpty():
        raise releases.NoNewReleases(f"no release tracks for the week starting {week_start}")
    firsts = releases.first_per_song(tracks, ["release_date", "album_id", "track_pos"]).select(*SONG_COLUMNS)
    found = materialize(firsts.withColumn("week_start", F.lit(week_start).cast("date")), "week_releases")
    # Rows repeated across runs are harmless: re-applying releases inserts a song id once.
    append_releases(found, releases_dir)
    return added_songs(releases.insert_new_songs(catalog, found.drop("week_start")), songs_dir)
