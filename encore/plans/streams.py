"""Streaming jobs run over the input tables of a data folder until the input
that is there is processed; each returns its current result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators.history import play_facts
from encore.plans.context import Context
from encore.plans.releases import added_songs
from encore.session import pin_job_conf, run_folder
from encore.sources.streams import read_table_stream
from encore.streaming import features as stream_features
from encore.streaming import history as stream_history
from encore.streaming import releases as stream_releases


def stream_clean_history(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Clean plays loaded incrementally from the export rows; returns the stored table."""
    pin_job_conf(spark)
    run = run_dir or run_folder(spark, "stream_clean_history")
    rows = read_table_stream(spark, data_dir, "listening_history")
    stream_history.stream_clean_history(rows, f"{run}/clean_plays", f"{run}/checkpoint")
    return stream_history.read_clean_plays(spark, f"{run}/clean_plays")


def _play_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators.history import clean_history
    return play_facts(clean_history(read_table_stream(spark, data_dir, "listening_history")))


def stream_song_play_stats(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per-song statistics kept current by a stateful stream; returns the current table."""
    pin_job_conf(spark)
    run = run_dir or run_folder(spark, "stream_song_play_stats")
    stream_features.stream_song_play_stats(_play_stream(spark, data_dir), f"{run}/counts", f"{run}/checkpoint")
    return stream_features.read_song_play_stats(spark, f"{run}/counts")


def stream_listener_affinity(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Listener-artist affinity kept current by a stateful stream; returns the current table."""
    ctx = Context(spark, data_dir)
    run = run_dir or run_folder(spark, "stream_listener_affinity")
    stream_features.stream_listener_affinity(_play_stream(spark, data_dir), ctx.songs,
                                             f"{run}/counts", f"{run}/checkpoint")
    return stream_features.read_listener_affinity(spark, f"{run}/counts")


def stream_new_releases(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Release tracks that listings bring as they stream in. When the input that is there
    is processed, the songs that the catalog lacks are appended to it and returned."""
    ctx = Context(spark, data_dir)
    run = run_dir or run_folder(spark, "stream_new_releases")
    events = stream_releases.response_events(read_table_stream(spark, data_dir, "album_responses"),
                                             read_table_stream(spark, data_dir, "album_track_responses"))
    stream_releases.stream_new_releases(events, ctx.table("followed_artists"), f"{run}/listings", f"{run}/checkpoint")
    return added_songs(stream_releases.read_inserted(spark, f"{run}/listings", ctx.base_catalog), ctx.base_folder)
