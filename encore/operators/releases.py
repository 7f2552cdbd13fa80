"""New releases of followed artists: album listings, release windows, album
tracks and idempotent insertion into the song catalog.

The weekly job of the catalog is a half-open window [week start, week end) on
the release date, compared as text, over the listings fetched on the day the
week ends. A backfill of many weeks runs as one pass: a song goes in with the
first week that lists it, which is what running the weeks one after another
against a growing catalog yields.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.columns import release_day, week_start_sunday
from encore.schemas import SONG_COLUMNS
from encore.session import materialize
from encore.sources.responses import field, latest, usable

ITEM_LIMIT = 50
# First Sunday of the weekly release runs.
BACKFILL_SINCE = "2025-03-02"
ALBUM_ITEMS_TYPE = "ARRAY<STRUCT<id: STRING, name: STRING, release_date: STRING>>"
TRACK_ITEMS_TYPE = ("ARRAY<STRUCT<id: STRING, name: STRING, duration_ms: BIGINT, "
                    "explicit: BOOLEAN, popularity: INT>>")


class NoNewReleases(RuntimeError):
    """A strict weekly run found no release tracks."""


def artist_album_rows(followed: DataFrame, album_responses: DataFrame, limit: int = ITEM_LIMIT) -> DataFrame:
    """One row per usable listing of a followed artist and item position below
    ``limit``: artist_id, fetched_at, pos, album_id, album_name, release_date.

    Repeated deliveries of a listing count once. They are dropped after parsing,
    so the shuffle carries a few fields of each album instead of whole bodies."""
    listings = (usable(album_responses)
                .select("artist_external_id", "fetched_at",
                        field(F.col("doc"), "$.items", ALBUM_ITEMS_TYPE).alias("items"))
                .dropDuplicates()
                .join(followed.select(F.col("external_id").alias("artist_external_id"), "artist_id"),
                      "artist_external_id")
                .select("artist_id", "fetched_at", F.posexplode("items").alias("pos", "item")))
    return (listings.where(F.col("pos") < limit)
            .select("artist_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
                    F.col("item.id").alias("album_id"), F.col("item.name").alias("album_name"),
                    F.col("item.release_date").alias("release_date")))


def releases_in_window(album_rows: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct albums with start <= release_date < end as text; a partial
    date such as '2025-06' sorts before '2025-06-01' and so falls in the window
    holding 31 May."""
    return (album_rows.where((F.col("release_date") >= F.lit(start)) & (F.col("release_date") < F.lit(end)))
            .select("artist_id", "album_id", "album_name", "release_date").distinct())


def newest_listings(listings: DataFrame) -> DataFrame:
    """Per album, its latest listing. Of rows that are the latest of their part of
    the listings, this gives the latest of all, whatever the parts and their order."""
    return latest(listings, ["album_id"], ["fetched_at", "items"], ["fetched_at", "items"])


def track_listings(album_track_responses: DataFrame) -> DataFrame:
    """Each album's latest usable track listing: album_id, fetched_at, items."""
    return newest_listings(usable(album_track_responses).select(
        "album_id", "fetched_at", field(F.col("doc"), "$.items", TRACK_ITEMS_TYPE).alias("items")))


def listed_tracks(window_albums: DataFrame, listings: DataFrame, limit: int = ITEM_LIMIT) -> DataFrame:
    """Catalog rows for the first ``limit`` tracks of windowed albums in their
    ``track_listings``, marked unheard; week_start is kept where the albums have one."""
    items = (listings.select("album_id", F.posexplode("items").alias("track_pos", "t"))
             .where(F.col("track_pos") < limit))
    week = [c for c in window_albums.columns if c == "week_start"]
    return (window_albums.join(items, "album_id")
            .select(F.col("t.id").alias("song_id"), F.col("t.name").alias("song_name"),
                    "artist_id", F.col("album_name").alias("album"), "album_id",
                    F.col("t.duration_ms").alias("duration_ms"), F.col("t.explicit").alias("explicit"),
                    F.col("t.popularity").alias("popularity"), "release_date",
                    F.lit(False).alias("is_listened_before"),
                    F.col("track_pos").cast("int").alias("track_pos"), *week))


def release_tracks(window_albums: DataFrame, album_track_responses: DataFrame,
                   limit: int = ITEM_LIMIT) -> DataFrame:
    """Catalog rows for the tracks of windowed albums."""
    return listed_tracks(window_albums, track_listings(album_track_responses), limit)


def first_per_song(incoming: DataFrame, order: list[str]) -> DataFrame:
    """One incoming row per song id: the first by ``order``. A min over a
    struct, so it combines partially before the shuffle."""
    fields = order + [c for c in incoming.columns if c not in order and c != "song_id"]
    return (incoming.where(F.col("song_id").isNotNull())
            .groupBy("song_id").agg(F.min(F.struct(*fields)).alias("first"))
            .select("song_id", *[F.col(f"first.{c}").alias(c) for c in fields]))


def insert_new_songs(catalog: DataFrame, incoming: DataFrame,
                     order: tuple[str, ...] = ("release_date", "album_id", "track_pos")) -> DataFrame:
    """Rows to insert: per absent song id, the first incoming row by
    ``order``. Existing catalog rows never change, and inserting the same rows
    again inserts nothing.

    The incoming songs are stored first. Their size is then known, and where they are
    few they are sent to the catalog's files to see which are there, so the catalog is
    scanned in place and not shuffled."""
    order_cols = [c for c in order if c in incoming.columns]
    firsts = materialize(first_per_song(incoming, order_cols), "incoming_songs")
    held = catalog.select("song_id").join(firsts.select("song_id"), "song_id", "left_semi")
    new = firsts.join(held, "song_id", "left_anti")
    extra = [c for c in new.columns if c not in SONG_COLUMNS and c not in ("track_pos",)]
    return new.select(*SONG_COLUMNS, *extra)


def week_bounds(week_start: str) -> tuple[str, str]:
    start = dt.date.fromisoformat(week_start)
    return start.isoformat(), (start + dt.timedelta(days=7)).isoformat()


def weekly_release_tracks(followed: DataFrame, album_responses: DataFrame,
                          album_track_responses: DataFrame, week_start: str) -> DataFrame:
    """Release tracks of one week: listings fetched on the day the week ends,
    albums released in [start, end)."""
    start, end = week_bounds(week_start)
    rows = artist_album_rows(followed, album_responses)
    run_rows = rows.where((F.col("fetched_at") >= F.to_timestamp(F.lit(end)))
                          & (F.col("fetched_at") < F.to_timestamp(F.date_add(F.lit(end).cast("date"), 1))))
    return release_tracks(releases_in_window(run_rows, start, end), album_track_responses)


def weekly_new_releases(catalog: DataFrame, followed: DataFrame, album_responses: DataFrame,
                        album_track_responses: DataFrame, week_start: str, strict: bool = False) -> DataFrame:
    """Inserted rows of one weekly run. In strict mode a week whose listings
    give no track rows raises ``NoNewReleases``."""
    tracks = weekly_release_tracks(followed, album_responses, album_track_responses, week_start)
    if strict and tracks.isEmpty():
        raise NoNewReleases(f"no release tracks for the week starting {week_start}")
    return insert_new_songs(catalog, tracks)


def backfill_albums(followed: DataFrame, album_responses: DataFrame, since: str = BACKFILL_SINCE) -> DataFrame:
    """Albums of every weekly run since ``since``, with week_start.

    Each listing belongs to the run whose week ends on its fetch day, when
    that day is a week end of the schedule; every such run ends on or before
    the latest fetch day, so all of them are due.
    """
    first_end = F.date_add(F.lit(since).cast("date"), 7)
    rows = (artist_album_rows(followed, album_responses)
            .withColumn("_end", F.to_date(F.col("fetched_at")))
            .where((F.col("_end") >= first_end) & (F.pmod(F.datediff(F.col("_end"), first_end), F.lit(7)) == 0))
            .withColumn("week_start", F.date_sub(F.col("_end"), 7)))
    return (rows.where((F.col("release_date") >= F.col("week_start").cast("string"))
                       & (F.col("release_date") < F.col("_end").cast("string")))
            .select("week_start", "artist_id", "album_id", "album_name", "release_date").distinct())


def backfill_release_tracks(followed: DataFrame, album_responses: DataFrame,
                            album_track_responses: DataFrame, since: str = BACKFILL_SINCE) -> DataFrame:
    """Release tracks of every weekly run since ``since``, with week_start."""
    return release_tracks(backfill_albums(followed, album_responses, since), album_track_responses)


def backfill_release_weeks(catalog: DataFrame, followed: DataFrame, album_responses: DataFrame,
                           album_track_responses: DataFrame, since: str = BACKFILL_SINCE) -> DataFrame:
    """All rows the weekly runs since ``since`` insert, oldest week first,
    each week against the catalog the earlier weeks left; with week_start."""
    tracks = backfill_release_tracks(followed, album_responses, album_track_responses, since)
    return insert_new_songs(catalog, tracks, ("week_start", "release_date", "album_id", "track_pos"))


def release_week_assignment(album_rows: DataFrame, since: str = BACKFILL_SINCE) -> DataFrame:
    """Each followed artist's album (latest listing's date) with the Sunday
    of its release week, for dates on or after ``since`` as text."""
    newest = latest(album_rows, ["artist_id", "album_id"], ["fetched_at", "release_date"], ["release_date"])
    kept = newest.where(F.col("release_date").isNotNull() & (F.col("release_date") >= F.lit(since)))
    return kept.select("artist_id", "album_id", "release_date",
                       week_start_sunday(release_day(F.col("release_date"))).alias("week_start"))


def weekly_release_summary(assigned: DataFrame) -> DataFrame:
    """Per release week: distinct artists and albums."""
    return (assigned.groupBy("week_start")
            .agg(F.countDistinct("artist_id").alias("artists"), F.count(F.lit(1)).alias("albums")))


def release_catalog_growth(catalog: DataFrame, inserted: DataFrame, followed: DataFrame, album_responses: DataFrame,
                           album_track_responses: DataFrame, since: str = BACKFILL_SINCE) -> DataFrame:
    """Per weekly run, also one that finds nothing: songs inserted, songs the catalog
    already held, albums without a usable track listing, and songs in the catalog
    afterwards. ``inserted`` are the rows of ``backfill_release_weeks`` on ``catalog``."""
    last_start = F.date_sub(F.max(F.to_date("fetched_at")), 7)
    due = F.when(last_start >= F.lit(since).cast("date"),
                 F.sequence(F.lit(since).cast("date"), last_start, F.expr("interval 7 days")))
    weeks = album_responses.agg(due.alias("weeks")).select(F.explode("weeks").alias("week_start"))
    albums = backfill_albums(followed, album_responses, since)
    found = (release_tracks(albums, album_track_responses).groupBy("week_start")
             .agg(F.countDistinct("song_id").alias("found")))
    listed = usable(album_track_responses).select("album_id").distinct()
    missing = (albums.join(listed, "album_id", "left_anti").groupBy("week_start")
               .agg(F.countDistinct("album_id").alias("albums_without_tracks")))
    added = inserted.groupBy("week_start").agg(F.count(F.lit(1)).alias("songs_inserted"))
    counts = (weeks.join(found, "week_start", "left").join(missing, "week_start", "left")
              .join(added, "week_start", "left").na.fill(0))
    at_start = catalog.agg(F.countDistinct("song_id")).first()[0]
    # One row per week: small enough for one ordered pass.
    grown = F.sum("songs_inserted").over(Window.orderBy("week_start"))
    return counts.select("week_start", "songs_inserted", (F.col("found") - F.col("songs_inserted")).alias("songs_present"),
                         "albums_without_tracks", (grown + at_start).alias("catalog_songs"))
