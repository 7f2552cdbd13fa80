"""Per-song play statistics and listener-artist affinity kept current as
plays arrive.

Both are stateful aggregations in update mode: each micro-batch emits the new
running counts of the keys it touched, written to its own batch folder. The
current table is the last emitted counts per key, from which the ratios and
the per-listener scaling are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.features import (RATIO_COLUMNS, listener_artist_affinity, play_counts,
                                       with_ratios)
from encore.streaming.common import latest_rows, read_batches, run_stream, write_batch

COUNT_COLUMNS = ["plays", "skipped_plays", "morning_plays", "afternoon_plays", "night_plays"]
SONG_COUNTS = "song_id STRING, " + ", ".join(f"{c} BIGINT" for c in COUNT_COLUMNS)
LISTENER_ARTIST_COUNTS = "listener STRING, artist_id BIGINT, catalogued BOOLEAN, plays BIGINT"


def stream_song_play_stats(plays: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Maintain per-song counts of a stream of play facts."""
    counts = play_counts(plays, ["song_id"])
    return run_stream(counts, lambda batch, batch_id: write_batch(batch, sink, batch_id),
                      checkpoint, output_mode="update", available_now=available_now)


def read_song_play_stats(spark: SparkSession, sink: str) -> DataFrame:
    """Current per-song statistics, shaped like the batch job's result."""
    current = latest_rows(read_batches(spark, sink, SONG_COUNTS), ["song_id"], COUNT_COLUMNS)
    return with_ratios(current).select("song_id", "plays", *RATIO_COLUMNS)


def stream_listener_affinity(plays: DataFrame, songs: DataFrame, sink: str, checkpoint: str,
                             available_now: bool = True):
    """Maintain per-(listener, artist) play counts of a stream of play facts
    against the static catalog; uncatalogued plays are counted apart, as
    they count in a listener's total only."""
    catalog = songs.select("song_id", "artist_id", F.lit(True).alias("catalogued"))
    counts = (plays.join(catalog, "song_id", "left")
              .groupBy("listener", "artist_id", F.coalesce(F.col("catalogued"), F.lit(False)).alias("catalogued"))
              .agg(F.count(F.lit(1)).alias("plays")))
    return run_stream(counts, lambda batch, batch_id: write_batch(batch, sink, batch_id),
                      checkpoint, output_mode="update", available_now=available_now)


def read_listener_affinity(spark: SparkSession, sink: str) -> DataFrame:
    """Current listener-artist affinity, shaped like the batch job's result."""
    current = latest_rows(read_batches(spark, sink, LISTENER_ARTIST_COUNTS),
                          ["listener", "artist_id", "catalogued"], ["plays"])
    totals = current.groupBy("listener").agg(F.sum("plays").alias("plays"))
    artist_plays = current.where("catalogued").select("listener", "artist_id", "plays")
    return listener_artist_affinity(artist_plays, totals)
