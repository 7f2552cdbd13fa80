import json

from encore.operators import playlists
from tests.conftest import rows_of

Q = "playlist_id STRING, pos INT, song_id STRING"
L = "playlist_id STRING, song_id STRING"


def test_delta_merge_publish(spark):
    queue = spark.createDataFrame([("p", 0, "x"), ("p", 1, "y"), ("p", 2, "y"), ("new", 0, "z"), ("new", 1, "z")], Q)
    ledger = spark.createDataFrame([("p", "x"), ("p", "x"), ("gone", "w")], L)
    assert rows_of(playlists.playlist_delta(queue, ledger)) == [("p", 1, "y"), ("p", 2, "y")]
    merged = playlists.merge_ledger(queue, ledger)
    assert rows_of(merged) == [("gone", "w"), ("new", "z"), ("p", "x"), ("p", "y")]
    published = rows_of(playlists.publish_rows(queue, ledger))
    assert published == [("new", 0, "spotify:track:z"), ("new", 1, "spotify:track:z"),
                         ("p", 1, "spotify:track:y"), ("p", 2, "spotify:track:y")]
    # Publishing again against the merged ledger publishes nothing.
    assert playlists.publish_rows(queue, merged).count() == 0


def test_members_and_audit(spark):
    def page(ids):
        items = [{"added_at": "t", "track": None if i is None else {"id": i, "type": "track"}} for i in ids]
        return json.dumps({"items": items, "next": None})

    pages = spark.createDataFrame([("p", 0, 200, page(["a", "b", None])), ("p", 1, 200, page(["b", "c"])),
                                   ("p", 2, 500, "oops"), ("q", 0, 200, page(["z"]))],
                                  "playlist_id STRING, page INT, status INT, body STRING")
    members = playlists.playlist_members(pages)
    assert rows_of(members) == [("p", "a"), ("p", "b"), ("p", "c"), ("q", "z")]
    ledger = spark.createDataFrame([("p", "a"), ("p", "a"), ("p", "d"), ("r", "x")], L)
    assert rows_of(playlists.playlist_audit(ledger, members)) == [
        ("p", "b", "not_in_ledger"), ("p", "c", "not_in_ledger"), ("p", "d", "missing_from_playlist")]
