"""Feature and report jobs over plays and the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from encore.operators import analytics, features
from encore.plans.context import Context


def song_play_stats(spark: SparkSession, data_dir: str,
                    *, warehouse: str | None = None) -> DataFrame:
    """Per song: plays, skipped share and daypart shares over all listeners."""
    return features.song_play_stats(Context(spark, data_dir, warehouse=warehouse).plays)


def listener_artist_plays(spark: SparkSession, data_dir: str,
                          *, warehouse: str | None = None) -> DataFrame:
    """Plays per listener and catalog artist."""
    return Context(spark, data_dir, warehouse=warehouse).artist_plays


def listener_play_totals(spark: SparkSession, data_dir: str,
                         *, warehouse: str | None = None) -> DataFrame:
    """All plays per listener, uncatalogued songs included."""
    return features.listener_play_totals(Context(spark, data_dir, warehouse=warehouse).plays)


def listener_artist_affinity(spark: SparkSession, data_dir: str,
                             *, warehouse: str | None = None) -> DataFrame:
    """Each listener's min-max scaled play share per artist."""
    return Context(spark, data_dir, warehouse=warehouse).affinity


def group_affinity_wide(spark: SparkSession, data_dir: str, members: Sequence[str] | None = None,
                        *, warehouse: str | None = None) -> DataFrame:
    """Per artist, the affinity of each of three listeners (default: the three with most plays)."""
    ctx = Context(spark, data_dir, warehouse=warehouse)
    return features.group_affinity_wide(ctx.affinity, ctx.members(members))


def build_features(spark: SparkSession, data_dir: str, members: Sequence[str] | None = None,
                   *, warehouse: str | None = None) -> DataFrame:
    """The per-song feature table of a group of three listeners, stored once per group."""
    return Context(spark, data_dir, warehouse=warehouse).features(members)


def listener_daypart_profile(spark: SparkSession, data_dir: str,
                             *, warehouse: str | None = None) -> DataFrame:
    """Per listener: plays, daypart shares and skipped share."""
    return features.listener_daypart_profile(Context(spark, data_dir, warehouse=warehouse).plays)


def top_songs_per_listener(spark: SparkSession, data_dir: str, k: int = 10,
                           *, warehouse: str | None = None) -> DataFrame:
    """Each listener's k most played songs."""
    return analytics.top_songs_per_listener(Context(spark, data_dir, warehouse=warehouse).plays, k)


def top_artists_per_listener(spark: SparkSession, data_dir: str, k: int = 10,
                             *, warehouse: str | None = None) -> DataFrame:
    """Each listener's k most played catalog artists."""
    return analytics.top_artists_per_listener(Context(spark, data_dir, warehouse=warehouse).artist_plays, k)


def genre_play_share(spark: SparkSession, data_dir: str,
                     *, warehouse: str | None = None) -> DataFrame:
    """Share of each listener's catalogued plays per predicted genre."""
    ctx = Context(spark, data_dir, warehouse=warehouse)
    return analytics.genre_play_share(ctx.plays, ctx.songs, ctx.artists, ctx.genre_labels)


def monthly_listening(spark: SparkSession, data_dir: str,
                      *, warehouse: str | None = None) -> DataFrame:
    """Plays and skipped plays per listener and UTC month."""
    return analytics.monthly_listening(Context(spark, data_dir, warehouse=warehouse).plays)


def group_shared_artists(spark: SparkSession, data_dir: str, members: Sequence[str] | None = None,
                         *, warehouse: str | None = None) -> DataFrame:
    """Artists all three group members played, with each member's plays."""
    ctx = Context(spark, data_dir, warehouse=warehouse)
    return analytics.group_shared_artists(ctx.artist_plays, ctx.members(members))


def group_listening_overlap(spark: SparkSession, data_dir: str,
                            *, warehouse: str | None = None) -> DataFrame:
    """Per pair of members of each requesting group, how much of their listening
    they share: how far one playlist can please both."""
    ctx = Context(spark, data_dir, warehouse=warehouse)
    return analytics.group_listening_overlap(ctx.table("group_requests"), ctx.listener_songs)


def heard_unheard_by_artist(spark: SparkSession, data_dir: str,
                            *, warehouse: str | None = None) -> DataFrame:
    """Per catalog artist: heard and unheard songs, the supply for discovery."""
    return analytics.heard_unheard_by_artist(Context(spark, data_dir, warehouse=warehouse).songs)


def genre_catalog_summary(spark: SparkSession, data_dir: str,
                          *, warehouse: str | None = None) -> DataFrame:
    ctx = Context(spark, data_dir, warehouse=warehouse)
    return analytics.genre_catalog_summary(ctx.songs, ctx.artists, ctx.genre_labels)


def listener_session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: listening sessions (split at pauses over 30 minutes) and their median length."""
    return analytics.listener_session_lengths(Context(spark, data_dir).timed_plays)


def listener_year_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's year in review: time, songs, discoveries and the song of the year."""
    return analytics.listener_year_review(Context(spark, data_dir).timed_plays)
