import json
import os

from pyspark.sql import functions as F

from encore.operators import history
from encore.schemas import INPUTS
from tests.conftest import rows_of

HISTORY = INPUTS["listening_history"]


def export_row(path, ts="2024-01-01T10:00:00Z", uri="spotify:track:A", track="Song", artist="Band",
               album="Album", skipped=False):
    return (path, ts, "ios", 1000, "US", track, artist, album, uri, None, None, None, "trackdone",
            "trackdone", False, skipped, False, False)


def test_clean_history_rules(spark):
    rows = [
        export_row("My Export ann/Streaming_History_Audio_1.json"),
        export_row("My Export ann/Streaming_History_Audio_1.json"),          # exact repeat stays
        export_row("My Export ann/streaming_history_audio_2.json", skipped=None),
        export_row("My Export ann/Streaming_History_Video_1.json"),          # video file
        export_row("My Export ann/backup/Streaming_History_Audio_1.json"),   # one folder too deep
        export_row("My Export ann/Streaming_History_Audio_1.json", uri=None),  # podcast
        export_row("My Export ann/Streaming_History_Audio_1.json", uri="spotify:local:x:y"),
        export_row("Other (1) bob/AUDIO.JSON", artist=" THE BAND "),
    ]
    raw = spark.createDataFrame(rows, HISTORY)
    clean = history.clean_history(raw)
    got = rows_of(clean, "listener", "song_id", "skipped", "artist")
    assert got == sorted([("ann", "A", False, "Band"), ("ann", "A", False, "Band"), ("ann", "A", None, "Band"),
                          ("ann", "spotify:local:x:y", False, "Band"), ("bob", "A", False, " THE BAND ")], key=repr)
    report = dict(rows_of(history.history_quality_report(raw)))
    assert report == {"kept": 5, "not_audio_file": 1, "wrong_depth": 1, "no_track_uri": 1}


def test_bad_play_time_fails_the_job(spark):
    raw = spark.createDataFrame([export_row("a b/audio.json", ts="not a time")], HISTORY)
    try:
        history.clean_history(raw).collect()
    except Exception as e:
        assert "unparsable play time" in str(e)
    else:
        raise AssertionError("an unparsable time must fail the job")


def test_play_hours_are_utc(spark):
    raw = spark.createDataFrame([export_row("a b/audio.json", ts="2024-03-10T23:30:00Z")], HISTORY)
    row = history.clean_history(raw).select(F.hour("played_at").alias("h")).first()
    assert row.h == 23


def test_heard_songs_take_the_earliest_play(spark):
    raw = spark.createDataFrame([
        export_row("a x/audio.json", ts="2024-01-02T00:00:00Z", track="Later"),
        export_row("a x/audio.json", ts="2024-01-01T00:00:00Z", track="Zed"),
        export_row("a x/audio.json", ts="2024-01-01T00:00:00Z", track=None),   # NULL sorts first on ties
        export_row("a x/audio.json", uri="spotify:track:a", track="lower-case id"),
    ], HISTORY)
    heard = history.heard_songs(history.clean_history(raw))
    assert rows_of(heard, "song_id", "song_name") == [("A", None), ("a", "lower-case id")]


def test_artist_chunks_of_fifteen(spark):
    artists = spark.createDataFrame([(f"artist {i:02d}",) for i in range(31)], "artist STRING")
    chunks = history.artist_chunks(artists.repartition(5))
    sizes = rows_of(chunks.groupBy("chunk_id").count(), "chunk_id", "count")
    assert sizes == [(0, 15), (1, 15), (2, 1)]
    first = rows_of(chunks.where("chunk_id = 0"), "artist")
    assert first == [(f"artist {i:02d}",) for i in range(15)]


def test_name_variants_and_duplicates(spark):
    artists = spark.createDataFrame([("The Band",), (" the band ",), ("THE BAND",), ("Solo",), ("straße",), ("STRASSE",)],
                                    "artist STRING")
    got = rows_of(history.artist_name_variants(artists), "normal_name", "variants", "names")
    assert got == [("STRASSE", 2, ["STRASSE", "straße"]), ("THE BAND", 3, [" the band ", "THE BAND", "The Band"])]
    raw = spark.createDataFrame([export_row("a x/audio.json")] * 3 + [export_row("a x/audio.json", skipped=True)], HISTORY)
    dup = history.duplicate_play_report(history.play_facts(history.clean_history(raw)))
    assert rows_of(dup, "listener", "song_id", "copies") == [("x", "A", 4)]
