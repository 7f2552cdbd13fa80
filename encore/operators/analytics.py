"""Listening reports over plays and the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from encore.operators.features import listener_song_plays, pivot_members


def top_per_listener(counts: DataFrame, item: str, k: int) -> DataFrame:
    """Per listener the k items with most plays (ties: smaller item first),
    ranked 1..k. The rank filter becomes a per-partition group limit ahead
    of the shuffle, so only k rows per listener and map task move."""
    w = Window.partitionBy("listener").orderBy(F.desc("plays"), F.asc(item))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("listener", F.col("rank").cast("int").alias("rank"), item, "plays"))


def top_songs_per_listener(plays: DataFrame, k: int = 10) -> DataFrame:
    return top_per_listener(listener_song_plays(plays), "song_id", k)


def top_artists_per_listener(artist_plays: DataFrame, k: int = 10) -> DataFrame:
    return top_per_listener(artist_plays.where(F.col("artist_id").isNotNull()), "artist_id", k)


def genre_play_share(plays: DataFrame, songs: DataFrame, artists: DataFrame,
                     genre_labels: DataFrame) -> DataFrame:
    """Per listener and genre name (NULL when unknown): catalogued plays and
    their share of the listener's catalogued plays."""
    labels = F.broadcast(genre_labels.select("genre_id", "genre_name"))
    per_genre = (listener_song_plays(plays)
                 .join(songs.select("song_id", "artist_id"), "song_id")
                 .join(artists.select("artist_id", "genre_id"), "artist_id", "left")
                 .join(labels, "genre_id", "left")
                 .groupBy("listener", "genre_name").agg(F.sum("plays").alias("plays")))
    totals = per_genre.groupBy("listener").agg(F.sum("plays").alias("total"))
    return (per_genre.join(totals, "listener")
            .select("listener", "genre_name", "plays",
                    (F.col("plays") / F.col("total")).cast("double").alias("share")))


def monthly_listening(plays: DataFrame) -> DataFrame:
    """Plays and skipped plays per listener and UTC calendar month."""
    month = F.to_date(F.date_trunc("month", F.col("played_at")))
    return (plays.groupBy("listener", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_if(F.col("skipped")).alias("skipped_plays")))


def group_shared_artists(artist_plays: DataFrame, members: Sequence[str]) -> DataFrame:
    """Artists all members played, with each member's plays."""
    wide = pivot_members(artist_plays.where(F.col("listener").isin(list(members))
                                            & F.col("artist_id").isNotNull()),
                         members, "plays", "plays")
    cond = None
    for k in range(1, len(members) + 1):
        c = F.col(f"plays_{k}").isNotNull()
        cond = c if cond is None else cond & c
    return wide.where(cond)


def heard_unheard_by_artist(songs: DataFrame) -> DataFrame:
    """Per catalog artist (NULL is one group): heard and unheard songs."""
    heard = F.coalesce(F.col("is_listened_before"), F.lit(False))
    return songs.groupBy("artist_id").agg(F.count_if(heard).alias("heard_songs"),
                                          F.count_if(~heard).alias("unheard_songs"))


def genre_catalog_summary(songs: DataFrame, artists: DataFrame, genre_labels: DataFrame) -> DataFrame:
    """Per genre name (NULL when the artist has none): catalog artists,
    songs, heard and unheard songs - the supply behind each genre choice."""
    labels = F.broadcast(genre_labels.select("genre_id", "genre_name"))
    heard = F.coalesce(F.col("is_listened_before"), F.lit(False))
    return (songs.join(artists.select("artist_id", "genre_id"), "artist_id", "left")
            .join(labels, "genre_id", "left")
            .groupBy("genre_name")
            .agg(F.countDistinct("artist_id").alias("artists"), F.count(F.lit(1)).alias("songs"),
                 F.count_if(heard).alias("heard_songs"), F.count_if(~heard).alias("unheard_songs")))


def group_listening_overlap(requests: DataFrame, listener_songs: DataFrame) -> DataFrame:
    """Per group and pair of its members: songs both played, and the share of
    each one's plays on them.

    Takes the play counts per (listener, song_id). Each pair is worked out once,
    however many groups and requests it appears in; a pair without shared songs
    has zeros. Names that no listener has are left out."""
    totals = listener_songs.groupBy("listener").agg(F.sum("plays").alias("total"))
    names = requests.select("group_id", F.explode("members").alias("name"))
    trimmed = F.regexp_replace("name", r"(?U)^\s+|\s+$", "").alias("listener")
    members = names.select("group_id", trimmed).distinct().join(totals, "listener")
    a = members.select("group_id", F.col("listener").alias("listener_a"), F.col("total").alias("total_a"))
    b = members.select("group_id", F.col("listener").alias("listener_b"), F.col("total").alias("total_b"))
    pairs = a.join(b, "group_id").where("listener_a < listener_b")
    played = listener_songs.select("listener", "song_id", "plays")
    shared = (pairs.select("listener_a", "listener_b").distinct()
              .join(played.toDF("listener_a", "song_id", "plays_a"), "listener_a")
              .join(played.toDF("listener_b", "song_id", "plays_b"), ["listener_b", "song_id"])
              .groupBy("listener_a", "listener_b")
              .agg(F.count("*").alias("songs"), F.sum("plays_a").alias("on_a"), F.sum("plays_b").alias("on_b")))
    none = F.lit(0)
    return pairs.join(shared, ["listener_a", "listener_b"], "left").select(
        "group_id", "listener_a", "listener_b", F.coalesce("songs", none).alias("shared_songs"),
        (F.coalesce("on_a", none) / F.col("total_a")).alias("share_a"),
        (F.coalesce("on_b", none) / F.col("total_b")).alias("share_b"))


# A longer pause between two plays starts a new listening session.
SESSION_GAP_MINUTES = 30


def listener_session_lengths(timed: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of each listener and their median length in minutes, from
    (listener, played_at, ms_played) rows.

    Plays are cut into sessions month by month, so a listener who holds most of
    the history is spread over tasks. Only the first and last session of each
    month can continue in another one, and only those are compared across months.
    """
    gap = gap_minutes * 60_000_000
    plays = (timed.select("listener", F.unix_micros("played_at").alias("end"), F.trunc("played_at", "month").alias("month"),
                          (F.unix_micros("played_at") - 1000 * F.coalesce("ms_played", F.lit(0))).alias("begin"))
             .groupBy("listener", "month", "end").agg(F.min("begin").alias("begin")))
    in_month = Window.partitionBy("listener", "month")
    parts = (_numbered_sessions(plays, in_month, "end", "end", gap)
             .groupBy("listener", "month", "session")
             .agg(F.min("begin").alias("begin"), F.min("end").alias("first_end"), F.max("end").alias("last_end"))
             .withColumn("last_session", F.max("session").over(in_month)))
    at_edge = (F.col("session") == 1) | (F.col("session") == F.col("last_session"))
    edges = parts.where(at_edge).select("listener", "begin", "first_end", "last_end")
    merged = (_numbered_sessions(edges, Window.partitionBy("listener"), "first_end", "last_end", gap)
              .groupBy("listener", "session").agg(F.min("begin").alias("begin"), F.max("last_end").alias("last_end")))
    whole = (parts.where(~at_edge).select("listener", "begin", "last_end")
             .unionByName(merged.select("listener", "begin", "last_end")))
    minutes = F.median(F.col("last_end") - F.col("begin")) / 60_000_000
    return whole.groupBy("listener").agg(F.count(F.lit(1)).alias("sessions"), minutes.alias("median_minutes"))


def _numbered_sessions(rows: DataFrame, group: WindowSpec, first: str, last: str, gap: int) -> DataFrame:
    """Number the sessions of each group from 1: one starts where ``first`` lies more
    than ``gap`` after ``last`` of the row before."""
    in_order = group.orderBy(first)
    starts = F.coalesce(F.col(first) - F.lag(last).over(in_order) > gap, F.lit(True))
    return (rows.withColumn("starts", starts.cast("int"))
            .withColumn("session", F.sum("starts").over(in_order)).drop("starts"))


def listener_year_review(timed: DataFrame) -> DataFrame:
    """Per listener and UTC year: plays, minutes, songs, songs first played that
    year and the most played song (ties: smallest id). Rows equal in listener, time
    and song are one play, as long as the longest of them."""
    once = timed.groupBy("listener", "played_at", "song_id").agg(F.max("ms_played").alias("ms"))
    per_song = (once.groupBy("listener", "song_id", F.year("played_at").alias("year"))
                .agg(F.count(F.lit(1)).alias("plays"), F.sum("ms").alias("ms")))
    first_year = F.min("year").over(Window.partitionBy("listener", "song_id"))
    top = F.min(F.struct(-F.col("plays"), "song_id"))
    return (per_song.withColumn("is_new", (F.col("year") == first_year).cast("int"))
            .groupBy("listener", "year")
            .agg(F.sum("plays").alias("plays"), (F.coalesce(F.sum("ms"), F.lit(0)) / 60_000).alias("minutes"),
                 F.count(F.lit(1)).alias("songs"), F.sum("is_new").alias("new_songs"), top["song_id"].alias("top_song_id")))
