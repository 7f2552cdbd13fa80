"""Per-song behaviour and per-listener artist affinity, and the per-song
feature table of a listener group.

Plays are first reduced to (listener, song) counts: one song can hold a tenth
of all plays and one listener most of them, and the counts are tiny next to
the plays, so every later join and per-listener step runs on the reduced rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import daypart
from encore.schemas import FEATURE_COLUMNS

COUNT_COLUMNS = ["plays", "skipped_plays", "morning_plays", "afternoon_plays", "night_plays"]
RATIO_COLUMNS = ["skipped_ratio", "morning_ratio", "afternoon_ratio", "night_ratio"]


def play_counts(plays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: plays, skipped plays (NULL counts as not skipped) and
    plays in each daypart. Partial aggregation combines hot keys map-side."""
    part = daypart(F.col("played_at"))
    return plays.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("skipped")).alias("skipped_plays"),
        F.count_if(part == "MORNING").alias("morning_plays"),
        F.count_if(part == "AFTERNOON").alias("afternoon_plays"),
        F.count_if(part == "NIGHT").alias("night_plays"),
    )


def _ratio(part: str, total: str = "plays") -> Column:
    return (F.col(part) / F.col(total)).cast("double")


def with_ratios(counts: DataFrame) -> DataFrame:
    return counts.select(
        *[c for c in counts.columns if not c.endswith("_plays")],
        _ratio("skipped_plays").alias("skipped_ratio"),
        _ratio("morning_plays").alias("morning_ratio"),
        _ratio("afternoon_plays").alias("afternoon_ratio"),
        _ratio("night_plays").alias("night_ratio"),
    )


def song_play_stats(plays: DataFrame) -> DataFrame:
    """Per song: plays, skipped share and daypart shares over all listeners."""
    return with_ratios(play_counts(plays, ["song_id"])).select(
        "song_id", "plays", *RATIO_COLUMNS)


def listener_daypart_profile(plays: DataFrame) -> DataFrame:
    """Per listener: plays, daypart shares and skipped share."""
    return with_ratios(play_counts(plays, ["listener"])).select(
        "listener", "plays", "morning_ratio", "afternoon_ratio", "night_ratio", "skipped_ratio")


def listener_song_plays(plays: DataFrame) -> DataFrame:
    """Plays per (listener, song_id)."""
    return plays.groupBy("listener", "song_id").agg(F.count(F.lit(1)).alias("plays"))


def listener_artist_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays per listener and catalog artist; uncatalogued plays drop out and
    a NULL artist id is its own group."""
    return artist_plays_from_counts(listener_song_plays(plays), songs)


def artist_plays_from_counts(counts: DataFrame, songs: DataFrame) -> DataFrame:
    """Per-(listener, artist) plays from (listener, song_id, plays) counts."""
    return (counts.select("listener", "song_id", "plays")
            .join(songs.select("song_id", "artist_id"), "song_id")
            .groupBy("listener", "artist_id").agg(F.sum("plays").alias("plays")))


def listener_play_totals(plays: DataFrame) -> DataFrame:
    """All plays per listener, uncatalogued songs included."""
    return plays.groupBy("listener").agg(F.count(F.lit(1)).alias("plays"))


def affinity_from_counts(counts: DataFrame, songs: DataFrame) -> DataFrame:
    """Listener-artist affinity from stored (listener, song_id, plays)
    counts: per-artist plays and per-listener totals both derive from them,
    so the plays themselves are not scanned again."""
    totals = counts.groupBy("listener").agg(F.sum("plays").alias("plays"))
    return listener_artist_affinity(artist_plays_from_counts(counts, songs), totals)


def listener_artist_affinity(artist_plays: DataFrame, totals: DataFrame) -> DataFrame:
    """Share of a listener's plays per artist, min-max scaled over that
    listener's artists (1 when all shares are equal).

    The per-listener min and max come from a grouped aggregate joined back,
    not from a window, so a listener with many artists never needs all of its
    rows in one task.
    """
    shares = (artist_plays.join(totals.withColumnRenamed("plays", "total"), "listener")
              .select("listener", "artist_id", (F.col("plays") / F.col("total")).cast("double").alias("share")))
    bounds = shares.groupBy("listener").agg(F.min("share").alias("lo"), F.max("share").alias("hi"))
    scaled = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(
        F.coalesce(F.try_divide(F.col("share") - F.col("lo"), F.col("hi") - F.col("lo")), F.lit(0.0)))
    return (shares.join(bounds, "listener")
            .select("listener", "artist_id", "share", scaled.cast("double").alias("affinity")))


def member_plays(plays: DataFrame, members: Sequence[str]) -> DataFrame:
    """Plays of the given listeners only; the filter reaches the scan."""
    return plays.where(F.col("listener").isin(list(members)))


def pivot_members(long: DataFrame, members: Sequence[str], value: str, prefix: str) -> DataFrame:
    """One row per artist_id with ``prefix_k`` = the k-th member's value."""
    return long.groupBy("artist_id").agg(*[
        F.max(F.when(F.col("listener") == F.lit(m), F.col(value))).alias(f"{prefix}_{k}")
        for k, m in enumerate(members, start=1)])


def group_affinity_wide(affinity: DataFrame, members: Sequence[str]) -> DataFrame:
    """Per artist any member has a row for, each member's affinity."""
    return pivot_members(affinity.where(F.col("listener").isin(list(members))), members, "affinity", "score")


def group_play_counts(plays: DataFrame, members: Sequence[str]) -> DataFrame:
    """The members' plays reduced to (listener, song_id) counts."""
    return play_counts(member_plays(plays, members), ["listener", "song_id"])


def merged_counts(*counts: DataFrame) -> DataFrame:
    """Play counts of several lots of plays as those of all of them."""
    sums = [F.sum(c).alias(c) for c in COUNT_COLUMNS]
    return reduce(DataFrame.unionByName, counts).groupBy("listener", "song_id").agg(*sums)


def _song_ratios(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("song_id").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    return with_ratios(totals).select("song_id", *RATIO_COLUMNS)


def updated_features(stored: DataFrame, counts: DataFrame, new_counts: DataFrame, songs: DataFrame,
                     members: Sequence[str]) -> DataFrame:
    """The feature table ``stored`` brought up to date after new plays, with the members'
    ``new_plays`` of each song.

    ``counts`` are the members' play counts with the new plays in them, ``new_counts``
    those of the new plays alone. Ratios are worked out again for the songs among them,
    and scores for the listeners among them; everything else is copied.
    """
    new_plays = new_counts.groupBy("song_id").agg(F.sum("plays").alias("new_plays"))
    played = (_song_ratios(counts.join(new_plays, "song_id", "left_semi")).join(new_plays, "song_id")
              .withColumnsRenamed({c: f"new_{c}" for c in RATIO_COLUMNS}))
    listeners = {row.listener for row in new_counts.select("listener").distinct().collect()}  # members only
    affinity = affinity_from_counts(counts.where(F.col("listener").isin(list(listeners))), songs)
    scores = {f"score_{k}": f"new_score_{k}" for k in range(1, len(members) + 1)}
    wide = (group_affinity_wide(affinity, members).where(F.col("artist_id").isNotNull())
            .withColumnsRenamed(scores))
    ratios = [F.when(F.col("new_plays").isNotNull(), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in RATIO_COLUMNS]
    scored = [F.col(new if member in listeners else old).alias(old) for member, (old, new) in zip(members, scores.items())]
    same = [c for c in FEATURE_COLUMNS if c not in RATIO_COLUMNS and c not in scores]
    return (stored.select(*FEATURE_COLUMNS).join(played, "song_id", "left").join(wide, "artist_id", "left")
            .select(*same, *ratios, *scored, F.coalesce("new_plays", F.lit(0)).alias("new_plays")))


def build_features(songs: DataFrame, artists: DataFrame, genre_labels: DataFrame,
                   plays: DataFrame, members: Sequence[str], counts: DataFrame | None = None) -> DataFrame:
    """The per-song feature table of a group: every catalog song with genre,
    skip and daypart ratios over the members' plays and each member's
    affinity for its artist.

    The members' plays are reduced once to (listener, song) counts; song
    ratios, per-artist plays and per-listener totals all derive from them.
    Pass ``counts`` (``group_play_counts``, stored) so the plays are scanned
    once rather than once per use.
    """
    if counts is None:
        counts = group_play_counts(plays, members)
    stats = _song_ratios(counts)
    artist_plays = (counts.join(songs.select("song_id", "artist_id"), "song_id")
                    .groupBy("listener", "artist_id").agg(F.sum("plays").alias("plays")))
    totals = counts.groupBy("listener").agg(F.sum("plays").alias("plays"))
    affinity = listener_artist_affinity(artist_plays, totals)
    wide = group_affinity_wide(affinity, members).where(F.col("artist_id").isNotNull())
    # The genre label table is fixed at a handful of rows.
    labels = F.broadcast(genre_labels.select("genre_id", "genre_name"))
    return (songs.join(artists.select("artist_id", "genre_id"), "artist_id", "left")
            .join(labels, "genre_id", "left")
            .join(stats, "song_id", "left")
            .join(wide, "artist_id", "left")
            .select(*FEATURE_COLUMNS))
