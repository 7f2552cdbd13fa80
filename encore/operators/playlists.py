"""Publishing queued songs to playlists.

A playlist's ledger holds the ids already published. A playlist without a
ledger is new: its whole queue is published and becomes its ledger. Otherwise
the queue rows whose id is not in the ledger (the delta) are published, in
queue order with repeats, and the ledger becomes ledger plus delta.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import format_track_uri
from encore.sources.responses import field, usable

PAGE_ITEMS_TYPE = "ARRAY<STRUCT<track: STRUCT<id: STRING>>>"


def _ledger_playlists(ledger: DataFrame) -> DataFrame:
    return ledger.select("playlist_id").distinct()


def playlist_delta(queue: DataFrame, ledger: DataFrame) -> DataFrame:
    """Queue rows of initialised playlists whose id is not yet published."""
    return (queue.join(_ledger_playlists(ledger), "playlist_id", "left_semi")
            .join(ledger.select("playlist_id", "song_id"), ["playlist_id", "song_id"], "left_anti")
            .select("playlist_id", "pos", "song_id"))


def merge_ledger(queue: DataFrame, ledger: DataFrame, delta: DataFrame | None = None) -> DataFrame:
    """The new ledger: distinct ids of ledger and delta for existing
    playlists, distinct queue ids for new ones."""
    if delta is None:
        delta = playlist_delta(queue, ledger)
    first_run = queue.join(_ledger_playlists(ledger), "playlist_id", "left_anti")
    return (ledger.select("playlist_id", "song_id")
            .unionByName(delta.select("playlist_id", "song_id"))
            .unionByName(first_run.select("playlist_id", "song_id"))
            .distinct())


def publish_rows(queue: DataFrame, ledger: DataFrame) -> DataFrame:
    """Track URIs to add per playlist: the whole queue on the first run, the
    delta afterwards; a playlist with an empty delta publishes nothing."""
    first_run = queue.join(_ledger_playlists(ledger), "playlist_id", "left_anti")
    published = first_run.select("playlist_id", "pos", "song_id").unionByName(playlist_delta(queue, ledger))
    return published.select("playlist_id", "pos", format_track_uri(F.col("song_id")).alias("track_uri"))


def playlist_members(pages: DataFrame) -> DataFrame:
    """Distinct track ids over all usable pages of each playlist listing."""
    page_items = field(F.col("doc"), "$.items", PAGE_ITEMS_TYPE)
    items = usable(pages).select("playlist_id", F.explode(page_items).alias("item"))
    return (items.select("playlist_id", F.col("item.track.id").alias("song_id"))
            .where(F.col("song_id").isNotNull()).distinct())


def playlist_audit(ledger: DataFrame, members: DataFrame) -> DataFrame:
    """For playlists with both a ledger and listed members: ids only in the
    ledger ('missing_from_playlist') and ids only listed ('not_in_ledger')."""
    both = _ledger_playlists(ledger).join(members.select("playlist_id").distinct(), "playlist_id")
    led = ledger.select("playlist_id", "song_id").join(both, "playlist_id", "left_semi").distinct()
    mem = members.select("playlist_id", "song_id").join(both, "playlist_id", "left_semi")
    missing = (led.join(mem, ["playlist_id", "song_id"], "left_anti")
               .withColumn("state", F.lit("missing_from_playlist")))
    extra = mem.join(led, ["playlist_id", "song_id"], "left_anti").withColumn("state", F.lit("not_in_ledger"))
    return missing.unionByName(extra)


def group_publications(picks: DataFrame, requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Songs each group's playlist still needs: (group_id, request_id, song_id), each
    song with the first request that picked it by (requested_at, request_id). ``ledger``
    holds the (group_id, song_id) already published."""
    first = F.min(F.struct("requested_at", "request_id")).alias("first")
    return (picks.select("group_id", "request_id", "song_id")
            .join(requests.select("request_id", "requested_at"), "request_id")
            .groupBy("group_id", "song_id").agg(first)
            .join(ledger, ["group_id", "song_id"], "left_anti")
            .select("group_id", F.col("first.request_id").alias("request_id"), "song_id"))
