"""From streaming-history export rows to clean plays and their derivatives.

Input rows carry ``source_path`` ('<folder>/<file>' relative to the export
root) and the export record fields. A row is kept when its file lies exactly
one folder below the root, the lower-cased file name contains 'audio' and
ends in '.json', and the row has a track URI.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import (listener_from_folder, normal_name, parse_play_time,
                                      strip_track_uri)
from encore.operators.ranking import global_row_number

CHUNK_SIZE = 15


def _path_parts(path: Column):
    parts = F.split(path, "/", -1)
    return parts, F.lower(F.element_at(parts, -1))


def drop_reason(source_path: Column, track_uri: Column) -> Column:
    """First cleaning rule an export row breaks, or 'kept'."""
    parts, file_name = _path_parts(source_path)
    return (F.when(F.size(parts) != 2, F.lit("wrong_depth"))
            .when(~(file_name.contains("audio") & file_name.endswith(".json")), F.lit("not_audio_file"))
            .when(track_uri.isNull(), F.lit("no_track_uri"))
            .otherwise(F.lit("kept")))


def _kept(raw: DataFrame) -> DataFrame:
    """Export rows that pass the cleaning rules."""
    parts, file_name = _path_parts(F.col("source_path"))
    # A conjunction, so the NOT NULL test on the URI reaches the Parquet scan.
    return raw.where((F.size(parts) == 2) & file_name.contains("audio") & file_name.endswith(".json")
                     & F.col("spotify_track_uri").isNotNull())


def _listener() -> Column:
    return listener_from_folder(F.split(F.col("source_path"), "/", -1).getItem(0))


def timed_plays(raw: DataFrame) -> DataFrame:
    """Who played which song until when and for how long: listener, played_at,
    song_id, ms_played of every clean play, repeats kept."""
    return _kept(raw).select(_listener().alias("listener"), parse_play_time(F.col("ts")).alias("played_at"),
                             strip_track_uri(F.col("spotify_track_uri")).alias("song_id"), "ms_played")


def clean_history(raw: DataFrame, *also: str) -> DataFrame:
    """Clean plays: one row per kept export row, repeats kept. Columns of ``raw`` named
    in ``also`` stay as well.

    listener is the last word of the folder name, song_id the URI without
    'spotify:track:', played_at the parsed UTC time (bad text fails the job);
    names are copied unchanged and a NULL skipped stays NULL.
    """
    return _kept(raw).select(
        parse_play_time(F.col("ts")).alias("played_at"),
        strip_track_uri(F.col("spotify_track_uri")).alias("song_id"),
        F.col("master_metadata_track_name").alias("song_name"),
        F.col("master_metadata_album_artist_name").alias("artist"),
        F.col("master_metadata_album_album_name").alias("album"),
        F.col("skipped"),
        _listener().alias("listener"),
        *also,
    )


def history_quality_report(raw: DataFrame) -> DataFrame:
    """Export rows per cleaning outcome ('kept' or the first rule broken)."""
    return (raw.groupBy(drop_reason(F.col("source_path"), F.col("spotify_track_uri")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows")))


def play_facts(clean: DataFrame) -> DataFrame:
    """The play fact table: time, song, listener, skip flag; no dedup."""
    return clean.select("played_at", "song_id", "listener", "skipped")


def heard_songs(clean: DataFrame) -> DataFrame:
    """One row per song id with name, artist and album of its earliest play
    (ties: smallest (song_name, artist, album), NULLs first).

    The min over a struct combines partially on each map task, so a song that
    holds a large share of all plays does not overload one reducer.
    """
    first = F.min(F.struct("played_at", "song_name", "artist", "album")).alias("first")
    return (clean.groupBy("song_id").agg(first)
            .select("song_id", "first.song_name", "first.artist", "first.album"))


def artist_list(heard: DataFrame) -> DataFrame:
    """Distinct non-NULL artist names, compared exactly."""
    return heard.select("artist").where(F.col("artist").isNotNull()).distinct()


def artist_chunks(artists: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Artists numbered in code-point order and cut into chunks of ``size``:
    chunk_id = (rank - 1) div size."""
    ranked = global_row_number(artists.select("artist"), ["artist"], "rank")
    return ranked.select("artist", ((F.col("rank") - 1) / size).cast("int").alias("chunk_id"))


def duplicate_play_report(plays: DataFrame) -> DataFrame:
    """(listener, played_at, song_id) recorded more than once, with copies."""
    return (plays.groupBy("listener", "played_at", "song_id")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def artist_name_variants(artists: DataFrame) -> DataFrame:
    """Normal forms (trimmed, upper-cased) shared by two or more names."""
    return (artists.groupBy(normal_name(F.col("artist")).alias("normal_name"))
            .agg(F.count(F.lit(1)).cast("int").alias("variants"),
                 F.sort_array(F.collect_list("artist")).alias("names"))
            .where(F.col("variants") >= 2))
