"""The feature table of a listener group, kept up to date as plays arrive.

    <folder>/loads/<id>/play_counts    the members' plays by listener and song
    <folder>/loads/<id>/song_features  the feature table
    <folder>/finished_loads            the runs in order; the last one counts

Each run adds its plays to the counts of the run before, so plays are read once, when
they are new. A run that fails changes nothing and can be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from encore.operators import features
from encore.session import pin_job_conf
from encore.sources.tables import current_load, finish_load, new_load_folder, write_table


def read_group_features(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{current_load(spark, folder)}/song_features")


def store_group_features(folder: str, songs: DataFrame, artists: DataFrame, genre_labels: DataFrame,
                         plays: DataFrame, members: Sequence[str]) -> DataFrame:
    """The first run: count the members' ``plays`` and build the table from them."""
    spark, run = plays.sparkSession, new_load_folder(folder)
    pin_job_conf(spark)
    write_table(features.group_play_counts(plays, members), f"{run}/play_counts")
    counts = spark.read.parquet(f"{run}/play_counts")
    write_table(features.build_features(songs, artists, genre_labels, plays, members, counts), f"{run}/song_features")
    finish_load(spark, folder, run)
    return read_group_features(spark, folder)


def add_group_plays(folder: str, songs: DataFrame, new_plays: DataFrame, members: Sequence[str]) -> DataFrame:
    """A later run: bring the stored table up to date with ``new_plays``. ``songs`` and
    ``members`` are those of the first run."""
    spark, before, run = new_plays.sparkSession, current_load(new_plays.sparkSession, folder), new_load_folder(folder)
    pin_job_conf(spark)
    write_table(features.group_play_counts(new_plays, members), f"{run}/new_play_counts")
    new_counts = spark.read.parquet(f"{run}/new_play_counts")
    write_table(features.merged_counts(spark.read.parquet(f"{before}/play_counts"), new_counts), f"{run}/play_counts")
    stored, counts = spark.read.parquet(f"{before}/song_features"), spark.read.parquet(f"{run}/play_counts")
    write_table(features.updated_features(stored, counts, new_counts, songs, members), f"{run}/song_features")
    finish_load(spark, folder, run)
    return read_group_features(spark, folder)
