"""History jobs: export rows to clean plays, the play facts, heard songs,
artist lists and load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import history
from encore.plans.context import Context
from encore.schemas import HEARD_SONGS
from encore.session import materialize, run_folder
from encore.sources.csv_io import read_csv, write_csv


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean plays of the export rows in ``data_dir``, stored as a table."""
    return materialize(Context(spark, data_dir).clean, "clean_plays")


def play_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored play fact table: time, song, listener and skip flag of every clean play, repeats kept."""
    return materialize(Context(spark, data_dir).plays, "plays")


def heard_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per played song with name, artist and album of its earliest play."""
    return Context(spark, data_dir).heard


def artist_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored list of distinct artist names of heard songs: the names tag lookups are made for."""
    return materialize(Context(spark, data_dir).artist_list, "artist_list")


def artist_chunks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the artist list as one folder per 15-name chunk and read it back."""
    out = out_dir or run_folder(spark, "artist_chunks")
    chunks = history.artist_chunks(Context(spark, data_dir).artist_list)
    chunks.write.partitionBy("chunk_id").parquet(out)
    return spark.read.schema("artist STRING, chunk_id INT").parquet(out)


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows per cleaning outcome, to validate an export load."""
    return history.history_quality_report(Context(spark, data_dir).table("listening_history"))


def duplicate_play_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays recorded more than once for one listener, time and song, with copies."""
    return history.duplicate_play_report(Context(spark, data_dir).plays)


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist names that differ only by case or surrounding white space."""
    return history.artist_name_variants(Context(spark, data_dir).artist_list)


def csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write heard songs as headed CSV and read them back with their schema."""
    out = out_dir or run_folder(spark, "csv_round_trip")
    write_csv(Context(spark, data_dir).heard, out)
    return read_csv(spark, out, HEARD_SONGS)
