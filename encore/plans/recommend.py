"""Recommendation jobs for a group of three listeners (by default the three
with the most plays) and the group-request jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import groups, recommend
from encore.operators.recommend import DEFAULT_GENRE, DEFAULT_SEED, DEFAULT_TIME_OF_DAY
from encore.plans.context import Context
from encore.session import materialize, run_folder


def filter_candidates(spark: SparkSession, data_dir: str, members: Sequence[str] | None = None,
                      genre: str | None = DEFAULT_GENRE, *, warehouse: str | None = None) -> DataFrame:
    """Rarely skipped feature rows of the genre."""
    return recommend.filter_candidates(Context(spark, data_dir, warehouse=warehouse).features(members), genre)


def score_medians(spark: SparkSession, data_dir: str, members: Sequence[str] | None = None,
                  genre: str | None = DEFAULT_GENRE, *, warehouse: str | None = None) -> DataFrame:
    """Exact medians of the three listener scores over the candidates."""
    return recommend.score_medians(filter_candidates(spark, data_dir, members, genre, warehouse=warehouse))


def score_medians_approx(spark: SparkSession, data_dir: str, members: Sequence[str] | None = None,
                         genre: str | None = DEFAULT_GENRE, *, warehouse: str | None = None) -> DataFrame:
    """Approximate medians (rank error under 1%) of the listener scores."""
    candidates = filter_candidates(spark, data_dir, members, genre, warehouse=warehouse)
    return recommend.score_medians(candidates, approximate=True)


def underground_candidates(spark: SparkSession, data_dir: str, members: Sequence[str] | None = None,
                           genre: str | None = DEFAULT_GENRE, *, warehouse: str | None = None) -> DataFrame:
    """Filled candidates less popular than their mean popularity."""
    filled = recommend.fill_scores(filter_candidates(spark, data_dir, members, genre, warehouse=warehouse))
    return recommend.underground_candidates(filled)


def scored_songs(spark: SparkSession, data_dir: str, members: Sequence[str] | None = None,
                 time_of_day: str = DEFAULT_TIME_OF_DAY, genre: str | None = DEFAULT_GENRE,
                 underground: bool = False, *, warehouse: str | None = None) -> DataFrame:
    """Heard candidates scored for a time of day."""
    feats = Context(spark, data_dir, warehouse=warehouse).features(members)
    return recommend.scored_songs(feats, time_of_day, genre, underground)


def candidate_pool(spark: SparkSession, data_dir: str, members: Sequence[str] | None = None,
                   time_of_day: str = DEFAULT_TIME_OF_DAY, genre: str | None = DEFAULT_GENRE,
                   underground: bool = False, *, warehouse: str | None = None) -> DataFrame:
    """The 100 best-scored songs with at most 15 per artist."""
    scored = scored_songs(spark, data_dir, members, time_of_day, genre, underground, warehouse=warehouse)
    return recommend.candidate_pool(scored)


def discovery_candidates(spark: SparkSession, data_dir: str, members: Sequence[str] | None = None,
                         time_of_day: str = DEFAULT_TIME_OF_DAY, genre: str | None = DEFAULT_GENRE,
                         underground: bool = False, seed=DEFAULT_SEED, *, warehouse: str | None = None) -> DataFrame:
    """Up to 1,000 unheard songs by the pool's artists, chosen by seed."""
    feats = Context(spark, data_dir, warehouse=warehouse).features(members)
    pool = recommend.candidate_pool(recommend.scored_songs(feats, time_of_day, genre, underground))
    return recommend.discovery_candidates(pool, feats, seed)


def sample_songs(spark: SparkSession, data_dir: str, n: int = 20, seed=DEFAULT_SEED,
                 members: Sequence[str] | None = None, *, warehouse: str | None = None) -> DataFrame:
    """A seeded sample of ``n`` songs of the candidate pool."""
    pool = candidate_pool(spark, data_dir, members, warehouse=warehouse)
    return recommend.sample_songs(pool, n, seed).select("song_id")


def recommend_playlist(spark: SparkSession, data_dir: str, members: Sequence[str] | None = None,
                       time_of_day: str = DEFAULT_TIME_OF_DAY, genre: str | None = DEFAULT_GENRE,
                       discovery: bool = True, underground: bool = False, seed=DEFAULT_SEED,
                       out_dir: str | None = None, *, warehouse: str | None = None) -> DataFrame:
    """The group's playlist, written as the final recommendations table and
    read back."""
    feats = Context(spark, data_dir, warehouse=warehouse).features(members)
    playlist = recommend.recommend_playlist(feats, time_of_day, genre, discovery, underground, seed)
    out = out_dir or run_folder(spark, "recommendations")
    playlist.write.parquet(out)
    return spark.read.parquet(out)


def export_playlist_json(spark: SparkSession, data_dir: str, members: Sequence[str] | None = None,
                         seed=DEFAULT_SEED, *, warehouse: str | None = None) -> DataFrame:
    """The default playlist's song ids as one compact, sorted JSON array."""
    feats = Context(spark, data_dir, warehouse=warehouse).features(members)
    playlist = recommend.recommend_playlist(feats, seed=seed)
    return recommend.export_playlist_json(playlist)


def validate_group_requests(spark: SparkSession, data_dir: str, *, warehouse: str | None = None) -> DataFrame:
    """Each group request marked valid or with its first rejection reason."""
    ctx = Context(spark, data_dir, warehouse=warehouse)
    return groups.validate_group_requests(ctx.table("group_requests"), ctx.listener_songs, ctx.genre_labels)


def recommend_for_groups(spark: SparkSession, data_dir: str, *, warehouse: str | None = None) -> DataFrame:
    """The playlists of all valid group requests in one job."""
    ctx = Context(spark, data_dir, warehouse=warehouse)
    return groups.recommend_for_groups(ctx.table("group_requests"), ctx.listener_songs, ctx.songs, ctx.artists,
                                       ctx.genre_labels)


def playlist_backtest(spark: SparkSession, data_dir: str, cut_off: str = "2025-01-01") -> DataFrame:
    """Pick every group's playlist from the plays before ``cut_off`` (UTC), then count how
    often its members played and skipped those songs from then on."""
    past = Context(spark, data_dir, played_before=cut_off)
    requests = past.table("group_requests")
    picks = materialize(groups.recommend_for_groups(requests, past.listener_songs, past.songs, past.artists,
                                                    past.genre_labels), "backtest_picks")
    later = Context(spark, data_dir).plays.where(F.col("played_at") >= F.lit(cut_off).cast("timestamp"))
    return groups.playlist_outcomes(picks, groups.known_members(requests, past.listener_songs), past.songs, later)
