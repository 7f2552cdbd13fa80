"""New release tracks for the catalog, kept current as album listings land.

Album listings and album-track listings share the landed-response envelope,
so both arrive on one stream of (kind, key, status, fetched_at, body). Each
micro-batch parses its own responses and stores what they add: the albums
released in the window, and the latest track listing of each album it brings.
It reads nothing that earlier batches stored.

Both parts merge: albums as a set, listings by the latest one. The rows to
insert are worked out from the merged parts (``read_inserted``), so they are
those of one batch over all listings, however the input was split and in
whatever order it came. Listings are used whatever their fetch time, so
releases listed late still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import releases
from encore.streaming.common import BATCH, read_batches, run_stream, write_batch

ALBUMS = "artist_id BIGINT, album_id STRING, album_name STRING, release_date STRING"
LISTINGS = f"album_id STRING, fetched_at TIMESTAMP, items {releases.TRACK_ITEMS_TYPE}"


def response_events(album_responses: DataFrame, album_track_responses: DataFrame) -> DataFrame:
    """Both response streams as one stream of envelopes."""
    return (album_responses.select(F.lit("album").alias("kind"), F.col("artist_external_id").alias("key"),
                                   "status", "fetched_at", "body")
            .unionByName(album_track_responses.select(F.lit("album_tracks").alias("kind"),
                                                      F.col("album_id").alias("key"),
                                                      "status", "fetched_at", "body")))


def _split(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    listings = (events.where(F.col("kind") == "album")
                .select(F.col("key").alias("artist_external_id"), "status", "fetched_at", "body"))
    tracks = (events.where(F.col("kind") == "album_tracks")
              .select(F.col("key").alias("album_id"), "status", "fetched_at", "body"))
    return listings, tracks


def stream_new_releases(events: DataFrame, followed: DataFrame, store: str, checkpoint: str,
                        since: str = releases.BACKFILL_SINCE, available_now: bool = True):
    """Keep the albums of followed artists released on or after ``since``, and the
    track listings, of a stream of listing responses under ``store``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        listings, tracks = _split(batch)
        albums = releases.artist_album_rows(followed, listings).where(F.col("release_date") >= F.lit(since))
        write_batch(albums.select("artist_id", "album_id", "album_name", "release_date").distinct(),
                    f"{store}/albums", batch_id)
        write_batch(releases.track_listings(tracks), f"{store}/track_listings", batch_id)

    return run_stream(events, process, checkpoint, available_now=available_now)


def read_inserted(spark: SparkSession, store: str, catalog: DataFrame) -> DataFrame:
    """The songs that the listings so far add to ``catalog``."""
    albums = read_batches(spark, f"{store}/albums", ALBUMS).drop(BATCH).distinct()
    listings = releases.newest_listings(read_batches(spark, f"{store}/track_listings", LISTINGS))
    return releases.insert_new_songs(catalog, releases.listed_tracks(albums, listings))
