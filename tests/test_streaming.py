import os

from pyspark.sql import functions as F

from encore.operators import features, history
from encore.schemas import INPUTS
from encore.sources.streams import read_folder_stream
from encore.streaming import features as stream_features
from encore.streaming import history as stream_history
from encore.streaming.common import write_batch
from tests.conftest import rows_of

HISTORY = INPUTS["listening_history"]


def _land(spark, df, folder, parts):
    """Land ``df`` as ``parts`` new Parquet files in ``folder``."""
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=11)):
        part.coalesce(1).write.mode("append").parquet(folder)


def test_clean_history_stream_resumes_without_loss_or_repeats(spark, scratch, data_root):
    source = spark.read.schema(HISTORY).parquet(os.path.join(data_root, "sf0.001", "listening_history.parquet"))
    first, second = source.randomSplit([0.6, 0.4], seed=5)
    landing, sink, cp = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/cp"
    _land(spark, first, landing, 3)
    stream_history.stream_clean_history(read_folder_stream(spark, landing, HISTORY, 1), sink, cp)
    # Stopped; more files land; the restarted stream picks up only those.
    _land(spark, second, landing, 2)
    stream_history.stream_clean_history(read_folder_stream(spark, landing, HISTORY, 1), sink, cp)
    got = rows_of(stream_history.read_clean_plays(spark, sink))
    assert got == rows_of(history.clean_history(source))


def test_replayed_batch_replaces_its_own_output(spark, scratch):
    df = spark.createDataFrame([("a",), ("b",)], "v STRING")
    write_batch(df, f"{scratch}/sink", 3)
    write_batch(df, f"{scratch}/sink", 3)
    assert spark.read.parquet(f"{scratch}/sink").count() == 2


def test_song_stats_stream_counts_late_plays(spark, scratch, data_root):
    source = spark.read.schema(HISTORY).parquet(os.path.join(data_root, "sf0.001", "listening_history.parquet"))
    plays_schema = "played_at TIMESTAMP, song_id STRING, listener STRING, skipped BOOLEAN"
    plays = history.play_facts(history.clean_history(source))
    late = plays.where(F.col("played_at") < F.lit("2024-01-01").cast("timestamp"))
    early = plays.where(F.col("played_at") >= F.lit("2024-01-01").cast("timestamp"))
    landing, sink, cp = f"{scratch}/plays", f"{scratch}/counts", f"{scratch}/cp"
    _land(spark, early, landing, 2)
    stream_features.stream_song_play_stats(read_folder_stream(spark, landing, plays_schema, 1), sink, cp)
    _land(spark, late, landing, 2)  # older plays arriving after newer ones
    stream_features.stream_song_play_stats(read_folder_stream(spark, landing, plays_schema, 1), sink, cp)
    got = stream_features.read_song_play_stats(spark, sink)
    assert rows_of(got) == rows_of(features.song_play_stats(plays))


def test_export_file_stream_quarantines_unreadable_files(spark, scratch):
    import json

    from encore.sources.streams import read_export_stream
    # Invented export folders; one file is deliberately truncated for the test.
    record = {"ts": "2024-05-01T10:00:00Z", "spotify_track_uri": "spotify:track:A",
              "master_metadata_track_name": "Song", "skipped": False}
    root = f"{scratch}/exports"
    for rel, text in [("Export ann/a_audio_0.json", json.dumps([record, record])),
                      ("Export ann/video_0.json", json.dumps([record])),
                      ("Export bob/AUDIO_1.JSON", json.dumps([record])),
                      ("Export bob/audio_2.json", json.dumps([record])[:25])]:
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with open(f"{root}/{rel}", "w") as f:
            f.write(text)
    sink, bad, cp = f"{scratch}/sink", f"{scratch}/bad", f"{scratch}/cp"
    stream_history.stream_clean_history(read_export_stream(spark, root, 1), sink, cp, quarantine=bad)
    assert rows_of(stream_history.read_clean_plays(spark, sink), "listener") == [("ann",), ("ann",), ("bob",)]
    assert rows_of(spark.read.parquet(bad), "source_path") == [("Export bob/audio_2.json",)]
