"""Declared schemas of the inputs and of the tables the jobs write."""

from __future__ import annotations

# One play record of a streaming-history export file, without its path.
EXPORT_RECORD = (
    "ts STRING, platform STRING, ms_played BIGINT, conn_country STRING, "
    "master_metadata_track_name STRING, master_metadata_album_artist_name STRING, "
    "master_metadata_album_album_name STRING, spotify_track_uri STRING, "
    "episode_name STRING, episode_show_name STRING, spotify_episode_uri STRING, "
    "reason_start STRING, reason_end STRING, shuffle BOOLEAN, skipped BOOLEAN, "
    "offline BOOLEAN, incognito_mode BOOLEAN"
)

INPUTS = {
    # Export rows with the file they came from, relative to the export root.
    "listening_history": "source_path STRING, " + EXPORT_RECORD,
    "track_responses": "request_key STRING, status INT, fetched_at TIMESTAMP, body STRING",
    "tag_responses": "artist_name STRING, status INT, fetched_at TIMESTAMP, body STRING",
    "followed_artists": "external_id STRING, artist_id BIGINT, artist_name STRING, followed_at TIMESTAMP",
    "album_responses": "artist_external_id STRING, status INT, fetched_at TIMESTAMP, body STRING",
    "album_track_responses": "album_id STRING, status INT, fetched_at TIMESTAMP, body STRING",
    "playlist_queue": "playlist_id STRING, pos INT, song_id STRING",
    "playlist_ledger": "playlist_id STRING, song_id STRING",
    "playlist_pages": "playlist_id STRING, page INT, status INT, body STRING",
    "group_requests": (
        "request_id STRING, group_id STRING, members ARRAY<STRING>, time_of_day STRING, "
        "genre STRING, discovery BOOLEAN, underground BOOLEAN, seed BIGINT, requested_at TIMESTAMP"
    ),
    "genre_labels": "genre_id INT, genre_name STRING",
}

CLEAN_PLAYS = (
    "played_at TIMESTAMP, song_id STRING, song_name STRING, artist STRING, album STRING, "
    "skipped BOOLEAN, listener STRING"
)
PLAYS = "played_at TIMESTAMP, song_id STRING, listener STRING, skipped BOOLEAN"
HEARD_SONGS = "song_id STRING, song_name STRING, artist STRING, album STRING"

# Prepared datasets that can be loaded from CSV, by table name.
BULK_TABLES = {
    "artists": "artist STRING",
    "listening_records": PLAYS,
    "genres": "artist STRING, genres STRING, main_genre STRING, predicted_genre STRING",
    "songs_incomplete": HEARD_SONGS,
    "expanded_song_dataset": (
        "song_id STRING, song_name STRING, artist STRING, album STRING, album_id STRING, duration_ms BIGINT, "
        "explicit BOOLEAN, popularity INT, release_date STRING"
    ),
}

SONG_COLUMNS = [
    "song_id", "song_name", "artist_id", "album", "album_id", "duration_ms",
    "explicit", "popularity", "release_date", "is_listened_before",
]
SONGS = (
    "song_id STRING, song_name STRING, artist_id BIGINT, album STRING, album_id STRING, "
    "duration_ms BIGINT, explicit BOOLEAN, popularity INT, release_date STRING, "
    "is_listened_before BOOLEAN"
)

FEATURE_COLUMNS = [
    "song_id", "song_name", "artist_id", "genre_id", "genre_name", "popularity",
    "release_date", "is_listened_before", "skipped_ratio", "morning_ratio",
    "afternoon_ratio", "night_ratio", "score_1", "score_2", "score_3",
]
