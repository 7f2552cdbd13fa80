"""The history load and its file inputs.

A load writes its tables to a new folder of the warehouse and makes them the
current ones when all are there:

    <warehouse>/loads/<id>/  clean_plays, plays, listener_song_counts, heard_songs,
                             artist_chunks (one folder per chunk), artist_tags,
                             artist_genres, track_metadata, artists, genres,
                             songs_rebuilt, songs, and quarantine (unreadable
                             export files, for file loads)
    <warehouse>/finished_loads  the loads in order; the last one counts
    <warehouse>/releases        release rows of all weekly runs, kept across loads

Tables are written in dependency order and each later step reads the stored
table, so the raw history is scanned once and a lost executor costs at most the
step it was running.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import enrich, features, history, releases
from encore.plans.new_exports import load_new_exports, loaded_files, loaded_plays
from encore.schemas import BULK_TABLES
from encore.session import materialize, pin_job_conf, run_folder
from encore.sources.csv_io import bulk_load_csv
from encore.sources.exports import listed_files, raw_exports, read_exports, split_corrupt
from encore.sources.tables import (append_releases, current_load, finish_load, new_load_folder, read_releases,
                                   read_table, write_table)


def _store(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    path = f"{folder}/{name}"
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_history(spark: SparkSession, export_rows: DataFrame, data_dir: str, warehouse: str,
                 weekly_runs: bool = True, unreadable: DataFrame | None = None) -> DataFrame:
    """Run the load over export rows (with ``source_path``) and the landed responses
    of ``data_dir``, replacing the tables of the load before; returns the songs table.

    Without ``weekly_runs`` the landed album listings are not read: only the release
    rows that earlier runs stored are applied again.
    """
    return load_plays(spark, history.clean_history(export_rows), data_dir, warehouse, weekly_runs, unreadable)


def load_plays(spark: SparkSession, clean_plays: DataFrame, data_dir: str, warehouse: str,
               weekly_runs: bool = True, unreadable: DataFrame | None = None) -> DataFrame:
    """``load_history`` for plays that are clean already."""
    pin_job_conf(spark)
    out = new_load_folder(warehouse)

    def t(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    if unreadable is not None:
        write_table(unreadable, f"{out}/quarantine")
    clean = _store(clean_plays, out, "clean_plays")
    plays = _store(history.play_facts(clean), out, "plays")
    _store(features.play_counts(plays, ["listener", "song_id"]), out, "listener_song_counts")
    heard = _store(history.heard_songs(clean), out, "heard_songs")
    artists_list = history.artist_list(heard)
    _store(history.artist_chunks(artists_list), out, "artist_chunks", ["chunk_id"])
    tags = _store(enrich.tag_artists(artists_list, t("tag_responses")), out, "artist_tags")
    labels = _store(t("genre_labels"), out, "genres")
    classified = _store(enrich.classify_artist_genres(enrich.first_genre_of_tags(tags),
                                                      enrich.genre_label_names(labels)),
                        out, "artist_genres")
    artists = _store(enrich.build_genre_dimensions(classified, t("followed_artists"), labels), out, "artists")
    tracks = _store(enrich.enrich_tracks(heard, t("track_responses")), out, "track_metadata")
    base = enrich.build_catalog(tracks, enrich.resolve_song_artists(tracks, artists), heard)
    staged = _store(base, out, "songs_rebuilt")
    if weekly_runs:
        _store_release_weeks(staged, data_dir, warehouse)
    stored = read_releases(spark, f"{warehouse}/releases")
    added = releases.insert_new_songs(staged, stored, ("week_start", "release_date", "album_id"))
    songs = _store(staged.unionByName(added.select(*staged.columns)), out, "songs")
    finish_load(spark, warehouse, out)
    return songs


def _store_release_weeks(catalog: DataFrame, data_dir: str, warehouse: str) -> None:
    spark = catalog.sparkSession
    followed, albums, tracks = (read_table(spark, data_dir, name) for name in
                                ("followed_artists", "album_responses", "album_track_responses"))
    known = catalog.select("song_id").unionByName(read_releases(spark, f"{warehouse}/releases").select("song_id"))
    new = materialize(releases.backfill_release_weeks(known, followed, albums, tracks), "release_weeks")
    append_releases(new, f"{warehouse}/releases")


def store_release_weeks(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Run every weekly release run that is due against the current load and store the
    release rows that are not stored yet; returns all stored rows."""
    pin_job_conf(spark)
    _store_release_weeks(spark.read.parquet(f"{current_load(spark, warehouse)}/songs_rebuilt"), data_dir, warehouse)
    return read_releases(spark, f"{warehouse}/releases")


def full_history_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The load over the export rows of ``data_dir``."""
    out = warehouse or run_folder(spark, "warehouse")
    return load_history(spark, read_table(spark, data_dir, "listening_history"), data_dir, out)


def full_history_load_from_exports(spark: SparkSession, export_root: str, data_dir: str,
                                   warehouse: str) -> DataFrame:
    """The load over export files under ``export_root``; unreadable files
    are listed in the load's ``quarantine`` table and the rest load."""
    rows, bad = read_exports(spark, export_root)
    return load_history(spark, rows, data_dir, warehouse, unreadable=bad)


def history_load_from_new_exports(spark: SparkSession, export_root: str, data_dir: str, warehouse: str) -> DataFrame:
    """The load over export files under ``export_root``, of which only those that are new
    or have changed since the last such load into ``warehouse`` are opened."""
    load_new_exports(spark, export_root, warehouse)
    unreadable = loaded_files(spark, warehouse).where("error IS NOT NULL").select("source_path", "error")
    return load_plays(spark, loaded_plays(spark, warehouse).drop("source_path"), data_dir, warehouse, unreadable=unreadable)


def load_export_files(spark: SparkSession, export_root: str, out_dir: str) -> DataFrame:
    """Load the export files under ``export_root`` into ``<out_dir>/clean_plays`` and
    list unreadable ones in ``<out_dir>/quarantine``. Returns every file with its state
    ('loaded', 'ignored' by the path rules, or 'unreadable') and the plays it added."""
    pin_job_conf(spark)
    rows, bad = split_corrupt(materialize(raw_exports(spark, export_root), "export_rows"))
    write_table(history.clean_history(rows), f"{out_dir}/clean_plays")
    unreadable = _store(bad, out_dir, "quarantine")
    kept = history.drop_reason(F.col("source_path"), F.col("spotify_track_uri")) == "kept"
    plays = rows.where(kept).groupBy("source_path").agg(F.count(F.lit(1)).alias("plays"))
    ignored = history.drop_reason(F.col("source_path"), F.lit("")) != "kept"
    state = F.when(ignored, "ignored").when(F.col("error").isNotNull(), "unreadable").otherwise("loaded")
    return (listed_files(spark, export_root).join(unreadable, "source_path", "left").join(plays, "source_path", "left")
            .select("source_path", state.alias("state"), F.coalesce("plays", F.lit(0)).alias("plays")))


def bulk_load_tables(spark: SparkSession, csv_root: str, warehouse: str) -> DataFrame:
    """Append the prepared CSV datasets, one folder of ``csv_root`` each, to the
    warehouse tables of the same names. Returns the rows and distinct rows per table."""
    pin_job_conf(spark)

    def loaded(name: str, schema: str) -> DataFrame:
        bulk_load_csv(spark, f"{csv_root}/{name}", f"{warehouse}/{name}", schema)
        table = spark.read.schema(schema).parquet(f"{warehouse}/{name}")
        copies = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_copies"))
        return copies.agg(F.lit(name).alias("table_name"), F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"),
                          F.count(F.lit(1)).alias("distinct_rows"))

    return reduce(DataFrame.unionByName, [loaded(*table) for table in BULK_TABLES.items()])
