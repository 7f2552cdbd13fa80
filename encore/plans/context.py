"""Derived tables of one data folder, built once per job.

A job asks for what it needs (clean plays, the catalog, the feature table of
a group, ...) and each derived DataFrame is defined once, so a plan that uses
the catalog twice shares one definition and Spark can reuse its exchanges.

Given a ``warehouse`` written by the history load, the layer tables (plays,
heard songs, artists, genres, releases, songs) are read from it instead of
being rebuilt from the raw inputs: a playlist request then scans the stored
catalog and plays only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.genre_scorer import Scorer
from encore.operators import enrich, features, history, releases
from encore.session import materialize, pin_job_conf, stored_folder
from encore.sources.tables import current_load, read_releases, read_table

GROUP_SIZE = 3


class Context:
    """Input tables and derived tables of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 make_scorer: Callable[[], Scorer] | None = None, store: bool = True,
                 warehouse: str | None = None, played_before: str | None = None):
        pin_job_conf(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.make_scorer = make_scorer
        self.store = store
        self.warehouse = warehouse.rstrip("/") if warehouse else None
        self.played_before = played_before  # leave out plays from this time (UTC) on
        self._features: dict[tuple[str, ...], DataFrame] = {}

    @cached_property
    def _load(self) -> str:
        return current_load(self.spark, self.warehouse)

    def _layer(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Layer table ``name``: read from the warehouse when one is given,
        otherwise built by ``build``."""
        if self.warehouse:
            return self.spark.read.parquet(f"{self._load}/{name}")
        return build()

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        """Layer tables are written once and read back (see ``materialize``)."""
        return materialize(df, name) if self.store else df

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # History -------------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        clean = history.clean_history(self.table("listening_history"))
        if self.played_before is None:
            return clean
        return clean.where(F.col("played_at") < F.lit(self.played_before).cast("timestamp"))

    @cached_property
    def timed_plays(self) -> DataFrame:
        return history.timed_plays(self.table("listening_history"))

    @cached_property
    def plays(self) -> DataFrame:
        return self._layer("plays", lambda: history.play_facts(self.clean))

    @cached_property
    def heard(self) -> DataFrame:
        return self._layer("heard_songs", lambda: self._stored(history.heard_songs(self.clean), "heard_songs"))

    @cached_property
    def artist_list(self) -> DataFrame:
        return history.artist_list(self.heard)

    # Genres and dimensions ----------------------------------------------
    @cached_property
    def artist_tags(self) -> DataFrame:
        return enrich.tag_artists(self.artist_list, self.table("tag_responses"))

    @cached_property
    def first_genres(self) -> DataFrame:
        return enrich.first_genre_of_tags(self.artist_tags)

    @cached_property
    def genre_labels(self) -> DataFrame:
        return self._layer("genres", lambda: self.table("genre_labels"))

    @cached_property
    def label_names(self) -> list[str]:
        return enrich.genre_label_names(self.genre_labels)

    @cached_property
    def classified(self) -> DataFrame:
        return enrich.classify_artist_genres(self.first_genres, self.label_names, self.make_scorer)

    @cached_property
    def artists(self) -> DataFrame:
        return self._layer("artists", lambda: self._stored(enrich.build_genre_dimensions(
            self.classified, self.table("followed_artists"), self.genre_labels), "artists"))

    # Catalog -------------------------------------------------------------
    @cached_property
    def tracks(self) -> DataFrame:
        return enrich.enrich_tracks(self.heard, self.table("track_responses"))

    @cached_property
    def resolved(self) -> DataFrame:
        return enrich.resolve_song_artists(self.tracks, self.artists)

    @cached_property
    def base_folder(self) -> str:
        """Where the rebuilt catalog of this run lies."""
        return stored_folder(enrich.build_catalog(self.tracks, self.resolved, self.heard), "base_catalog")

    @cached_property
    def base_catalog(self) -> DataFrame:
        """The rebuilt catalog before stored releases are re-applied."""
        return self._layer("songs_rebuilt", lambda: self.spark.read.parquet(self.base_folder))

    @cached_property
    def stored_releases(self) -> DataFrame:
        if self.warehouse:
            return read_releases(self.spark, f"{self.warehouse}/releases")
        return self._stored(releases.backfill_release_weeks(
            self.base_catalog, self.table("followed_artists"), self.table("album_responses"),
            self.table("album_track_responses")), "releases")

    @cached_property
    def songs_folder(self) -> str:
        """The songs table of this run: the rebuilt catalog with the stored releases.
        Jobs that insert songs append to it."""
        added = releases.insert_new_songs(self.base_catalog, self.stored_releases)
        return stored_folder(self.base_catalog.unionByName(added.select(*self.base_catalog.columns)), "songs")

    @cached_property
    def songs(self) -> DataFrame:
        return self._layer("songs", lambda: self.spark.read.parquet(self.songs_folder))

    @cached_property
    def album_rows(self) -> DataFrame:
        return releases.artist_album_rows(self.table("followed_artists"), self.table("album_responses"))

    # Features ------------------------------------------------------------
    @cached_property
    def listener_songs(self) -> DataFrame:
        """Plays reduced to (listener, song_id) counts of plays, skips and
        dayparts: the pre-aggregated fact every listener feature starts from,
        stored so the play history is scanned once."""
        return self._layer("listener_song_counts", lambda: self._stored(
            features.play_counts(self.plays, ["listener", "song_id"]), "listener_song_counts"))

    @cached_property
    def artist_plays(self) -> DataFrame:
        return features.artist_plays_from_counts(self.listener_songs, self.songs)

    @cached_property
    def affinity(self) -> DataFrame:
        return features.affinity_from_counts(self.listener_songs, self.songs)

    @cached_property
    def default_members(self) -> list[str]:
        """The default group: the three listeners with the most plays (ties by
        name). Only three names reach the driver."""
        totals = self.listener_songs.groupBy("listener").agg(F.sum("plays").alias("plays"))
        rows = totals.orderBy(F.desc("plays"), F.asc("listener")).limit(GROUP_SIZE).collect()
        return [r.listener for r in rows]

    def members(self, members: Sequence[str] | None) -> list[str]:
        chosen = list(members) if members is not None else self.default_members
        if len(chosen) != GROUP_SIZE:
            raise ValueError(f"a group has {GROUP_SIZE} listeners, got {len(chosen)}")
        return chosen

    def features(self, members: Sequence[str] | None = None) -> DataFrame:
        """The group's song_features table (stored once per group)."""
        chosen = tuple(self.members(members))
        if chosen not in self._features:
            counts = self.listener_songs.where(F.col("listener").isin(list(chosen)))
            self._features[chosen] = self._stored(features.build_features(
                self.songs, self.artists, self.genre_labels, self.plays, chosen, counts), "song_features")
        return self._features[chosen]
