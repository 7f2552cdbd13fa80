"""Catalog jobs: artist tags, genre labels, dimensions, track metadata, the
song catalog and lookups to fetch again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.genre_scorer import lexical_label
from encore.operators import enrich, releases, upkeep
from encore.operators.genre_vectors import label_genres_by_tags
from encore.plans.context import Context
from encore.session import materialize


def tag_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listened artist with the ';'-joined tags of its latest usable tag lookup, stored as a table."""
    return materialize(Context(spark, data_dir).artist_tags, "artist_tags")


def first_genre_of_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's tag string with its main genre."""
    return Context(spark, data_dir).first_genres


def distinct_first_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct main genres, each classified once."""
    return enrich.distinct_first_genres(Context(spark, data_dir).first_genres)


def classify_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist with the genre label predicted for its main genre, stored as a table."""
    return materialize(Context(spark, data_dir).classified, "artist_genres")


def genre_labels_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct main genre with the label that the tags of all artists suggest, how
    close the two are, and the label by spelling: to review labels before using them."""
    ctx = Context(spark, data_dir)
    genres = enrich.distinct_first_genres(ctx.first_genres)
    suggested = label_genres_by_tags(genres, ctx.artist_tags, ctx.label_names)
    return suggested.withColumn("label_by_spelling", lexical_label(F.col("main_genre"), ctx.label_names))


def build_genre_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artists dimension: one row per normalised name with id and genre id. The
    genres that it refers to are stored beside it."""
    ctx = Context(spark, data_dir)
    materialize(ctx.genre_labels, "genres")
    return ctx.artists


def enrich_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track metadata of heard songs from their latest usable lookup, stored as a table."""
    return materialize(Context(spark, data_dir).tracks, "track_metadata")


def resolve_song_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist id of each enriched song's artist."""
    return Context(spark, data_dir).resolved


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songs catalog with stored weekly releases re-applied."""
    return Context(spark, data_dir).songs


def enrichment_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys with no usable response, to fetch again."""
    ctx = Context(spark, data_dir)
    return enrich.enrichment_failures(ctx.table("track_responses"), ctx.table("tag_responses"),
                                      ctx.table("album_responses"), ctx.table("album_track_responses"))


def song_versions(spark: SparkSession, data_dir: str, *, warehouse: str | None = None) -> DataFrame:
    """Songs that the catalog holds under several track ids, such as single and remaster:
    so that a heard song isn't offered as a discovery."""
    ctx = Context(spark, data_dir, warehouse=warehouse)
    return upkeep.song_versions(ctx.songs, ctx.listener_songs)


def lookup_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web lookups still to make for songs, artists and new albums, with the plays
    that wait for each, to ask for the most played first and for nothing twice."""
    ctx = Context(spark, data_dir)
    return upkeep.lookup_backlog(ctx.heard, ctx.tracks, releases.release_week_assignment(ctx.album_rows), ctx.listener_songs,
                                 ctx.table("track_responses"), ctx.table("tag_responses"), ctx.table("album_track_responses"))
