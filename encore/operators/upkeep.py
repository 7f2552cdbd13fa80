"""Upkeep of the catalog: songs it holds twice, and lookups still to make."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import strip_space
from encore.operators.enrich import artist_tag_strings
from encore.sources.responses import usable

# What follows the title proper: ' - Remastered 2011', ' (feat. Kalo)', ...
_VERSION_SUFFIX = r"(?s) (- |\().*$"


def song_versions(songs: DataFrame, song_plays: DataFrame) -> DataFrame:
    """Songs of one artist whose titles differ only by case or a version suffix: one row
    per (artist_id, title) with its ``song_ids``, how many were heard, and all their plays.

    ``song_plays`` holds ``plays`` by song_id, in any number of rows per song. Songs
    without an artist or a title are left out.
    """
    title = F.upper(strip_space(F.regexp_replace(strip_space(F.col("song_name")), _VERSION_SUFFIX, "")))
    titled = songs.select("song_id", "artist_id", title.alias("title"), "is_listened_before")
    titled = titled.where(F.col("artist_id").isNotNull() & (F.col("title") != F.lit("")))
    played = song_plays.groupBy("song_id").agg(F.sum("plays").alias("plays"))
    heard = F.count_if(F.col("is_listened_before")).alias("heard")
    return (titled.join(played, "song_id", "left").groupBy("artist_id", "title")
            .agg(F.array_sort(F.collect_set("song_id")).alias("song_ids"), heard,
                 F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"))
            .where(F.size("song_ids") > 1).select("artist_id", "title", "song_ids", "heard", "plays"))


def lookup_backlog(heard: DataFrame, tracks: DataFrame, assigned: DataFrame, song_plays: DataFrame,
                   track_responses: DataFrame, tag_responses: DataFrame,
                   album_track_responses: DataFrame) -> DataFrame:
    """Web lookups still to make, never tried or failed: (source, lookup_key) with the
    attempts so far and the plays that wait for the answer.

    'track' asks for heard songs without metadata (local files, whose ids hold a ':',
    can't be asked for), 'tag' for artists without tags, 'album_tracks' for new albums
    without a track listing.
    """
    played = song_plays.groupBy("song_id").agg(F.sum("plays").alias("plays"))
    waiting = heard.join(played, "song_id", "left").select("song_id", "artist", F.coalesce("plays", F.lit(0)).alias("plays"))

    def backlog(source: str, open_keys: DataFrame, responses: DataFrame, key: str) -> DataFrame:
        attempts = responses.groupBy(F.col(key).alias("lookup_key")).agg(F.count(F.lit(1)).alias("attempts"))
        return (open_keys.join(attempts, "lookup_key", "left")
                .select(F.lit(source).alias("source"), "lookup_key",
                        F.coalesce("attempts", F.lit(0)).alias("attempts"), "plays"))

    songs = (waiting.where(~F.contains("song_id", F.lit(":"))).join(tracks.select("song_id"), "song_id", "left_anti")
             .select(F.col("song_id").alias("lookup_key"), "plays"))
    tagged = artist_tag_strings(tag_responses).select(F.col("artist_name").alias("lookup_key"))
    artists = (waiting.where(F.col("artist").isNotNull()).groupBy(F.col("artist").alias("lookup_key"))
               .agg(F.sum("plays").alias("plays")).join(tagged, "lookup_key", "left_anti"))
    listed = usable(album_track_responses).select(F.col("album_id").alias("lookup_key"))
    albums = (assigned.where(F.col("album_id").isNotNull()).select(F.col("album_id").alias("lookup_key")).distinct()
              .join(listed, "lookup_key", "left_anti").withColumn("plays", F.lit(0).cast("bigint")))
    return (backlog("track", songs, track_responses, "request_key")
            .unionByName(backlog("tag", artists, tag_responses, "artist_name"))
            .unionByName(backlog("album_tracks", albums, album_track_responses, "album_id")))
