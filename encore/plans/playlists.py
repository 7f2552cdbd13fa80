"""Playlist publishing jobs over queues, ledgers and landed playlist pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.functions.columns import format_track_uri
from encore.operators import playlists
from encore.plans.context import Context
from encore.plans.recommend import recommend_for_groups
from encore.session import materialize, run_folder
from encore.sources.tables import read_or_empty


def playlist_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued songs of initialised playlists not yet published."""
    ctx = Context(spark, data_dir)
    return playlists.playlist_delta(ctx.table("playlist_queue"), ctx.table("playlist_ledger"))


def merge_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged ledger, written to a fresh location and read back."""
    ctx = Context(spark, data_dir)
    merged = playlists.merge_ledger(ctx.table("playlist_queue"), ctx.table("playlist_ledger"))
    out = out_dir or run_folder(spark, "ledger")
    merged.write.parquet(out)
    return spark.read.parquet(out)


def publish_playlist(spark: SparkSession, data_dir: str, ledger_out: str | None = None) -> DataFrame:
    """Track URIs to publish per playlist; the merged ledger is written to a
    fresh location (``ledger_out``) alongside."""
    ctx = Context(spark, data_dir)
    queue, ledger = ctx.table("playlist_queue"), ctx.table("playlist_ledger")
    out = ledger_out or run_folder(spark, "ledger")
    playlists.merge_ledger(queue, ledger).write.parquet(out)
    return playlists.publish_rows(queue, ledger)


def playlist_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct track ids currently listed in each playlist."""
    return playlists.playlist_members(Context(spark, data_dir).table("playlist_pages"))


def playlist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger ids missing from each playlist, and listed ids never recorded."""
    ctx = Context(spark, data_dir)
    return playlists.playlist_audit(ctx.table("playlist_ledger"),
                                    playlists.playlist_members(ctx.table("playlist_pages")))


def publish_group_playlists(spark: SparkSession, data_dir: str, ledger_dir: str | None = None, *,
                            warehouse: str | None = None) -> DataFrame:
    """Recommend songs for every valid group request and publish those the group's
    playlist lacks: track URIs with the request that added them. They are appended to
    the ledger at ``ledger_dir``, so publishing the same picks again adds nothing."""
    ledger_dir = ledger_dir or run_folder(spark, "group_ledger")
    picks = recommend_for_groups(spark, data_dir, warehouse=warehouse)
    ledger = read_or_empty(spark, ledger_dir, "group_id STRING, song_id STRING")
    requests = Context(spark, data_dir).table("group_requests")
    new = materialize(playlists.group_publications(picks, requests, ledger), "group_publications")
    new.select("group_id", "song_id").write.mode("append").parquet(ledger_dir)
    return new.select("group_id", "request_id", format_track_uri(new["song_id"]).alias("track_uri"))
