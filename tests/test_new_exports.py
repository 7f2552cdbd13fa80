"""Loads of new and changed export files. All records are made up for the tests."""

import json
import os

from encore.operators.history import clean_history
from encore.plans.loads import full_history_load_from_exports, history_load_from_new_exports
from encore.sources.tables import current_load
from tests.conftest import rows_of


def _write(root, path, *songs, cut=False):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    records = [{"ts": "2024-05-01T10:00:00Z", "spotify_track_uri": s and f"spotify:track:{s}", "skipped": False} for s in songs]
    with open(f"{root}/{path}", "w") as f:
        f.write(json.dumps(records)[: -5 if cut else None])


def test_history_load_equals_a_full_one(spark, scratch, data_root):
    root, data = f"{scratch}/exports", os.path.join(data_root, "sf0.001")
    _write(root, "Export ann/audio.json", "a", "b")
    history_load_from_new_exports(spark, root, data, f"{scratch}/new")
    _write(root, "Export ann/audio.json", "a", "b", "c")
    _write(root, "Export bob/audio.json", "c", cut=True)
    songs = history_load_from_new_exports(spark, root, data, f"{scratch}/new")
    assert rows_of(songs) == rows_of(full_history_load_from_exports(spark, root, data, f"{scratch}/full"))
    for table in ("clean_plays", "listener_song_counts", "heard_songs", "quarantine"):
        new, full = (spark.read.parquet(f"{current_load(spark, f'{scratch}/{w}')}/{table}") for w in ("new", "full"))
        assert rows_of(new, *full.columns) == rows_of(full)
