"""Group playlist recommendation over the feature table.

Steps: keep rarely skipped songs of the genre, fill missing listener scores
with their medians, optionally keep below-average popularity, score heard
songs for a time of day, cap each artist at 15 songs, take the 100 best,
then sample 20 of them plus 10 unheard songs by the same artists (or 30 of
them). Scalars (medians, mean popularity) stay in the plan as scalar
subqueries; nothing is collected to the driver. Samples order rows by a
seeded MD5 key, so a seed gives the same playlist under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.columns import sample_key
from encore.operators.medians import exact_medians
from encore.schemas import FEATURE_COLUMNS

SCORE_COLUMNS = ["score_1", "score_2", "score_3"]
DEFAULT_GENRE = "alternative"
DEFAULT_TIME_OF_DAY = "night"
DEFAULT_SEED = 42
MAX_SKIP_RATIO = 0.5
PER_ARTIST = 15
POOL_SIZE = 100
DISCOVERY_LIMIT = 1000
# Playlist make-up: pool songs and discoveries with discovery on, pool songs without.
FAMILIAR_SONGS = 20
FRESH_SONGS = 10
PLAYLIST_SONGS = 30
# Weights of the score: the chosen daypart's ratio, each other daypart's
# ratio, and each listener's affinity score.
CHOSEN_DAYPART_WEIGHT = 0.3
OTHER_DAYPART_WEIGHT = 0.05
LISTENER_WEIGHT = 0.2
TIMES_OF_DAY = ("morning", "afternoon", "night")


def filter_candidates(features: DataFrame, genre: str | None = DEFAULT_GENRE,
                      max_skip_ratio: float = MAX_SKIP_RATIO) -> DataFrame:
    """Rows with skipped_ratio < max (NULL: never played, dropped) and, unless
    ``genre`` is None, genre_name equal to it exactly."""
    kept = features.where(F.col("skipped_ratio") < F.lit(max_skip_ratio))
    if genre is not None:
        kept = kept.where(F.col("genre_name") == F.lit(genre))
    return kept


def score_medians(candidates: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """One row: the median of each score column over its non-NULL values
    (exact, or within 1/accuracy rank error); 0 for an all-NULL column."""
    if approximate:
        found = {c: F.percentile_approx(c, 0.5, accuracy) for c in SCORE_COLUMNS}
    else:
        scores = [F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in SCORE_COLUMNS]
        candidates = exact_medians(candidates.select(F.inline(F.array(*scores))), ["name"], "value")
        found = {c: F.max(F.when(F.col("name") == c, F.col("median"))) for c in SCORE_COLUMNS}
    return candidates.agg(*[F.coalesce(m.cast("double"), F.lit(0.0)).alias(c.replace("score", "median"))
                            for c, m in found.items()])


def fill_scores(candidates: DataFrame, approximate: bool = False) -> DataFrame:
    """Replace NULL scores by the column medians (one scalar subquery)."""
    medians = score_medians(candidates, approximate)
    packed = medians.select(F.struct(*medians.columns).alias("m")).scalar()
    return candidates.select(*[
        F.coalesce(F.col(c), packed.getField(c.replace("score", "median"))).alias(c) if c in SCORE_COLUMNS
        else F.col(c) for c in candidates.columns])


def underground_candidates(filled: DataFrame) -> DataFrame:
    """Rows with popularity strictly below the mean popularity of ``filled``."""
    mean = filled.agg(F.avg("popularity")).scalar()
    return filled.where(F.col("popularity") < mean)


def score_songs(df: DataFrame, time_of_day: str = DEFAULT_TIME_OF_DAY) -> DataFrame:
    """Add score for a time of day; an unknown time of day is an error."""
    if time_of_day not in TIMES_OF_DAY:
        raise ValueError(f"time_of_day must be one of {TIMES_OF_DAY}, not {time_of_day!r}")
    score = None
    for part in TIMES_OF_DAY:
        w = CHOSEN_DAYPART_WEIGHT if part == time_of_day else OTHER_DAYPART_WEIGHT
        term = F.lit(w) * F.col(f"{part}_ratio")
        score = term if score is None else score + term
    for c in SCORE_COLUMNS:
        score = score + F.lit(LISTENER_WEIGHT) * F.col(c)
    return df.withColumn("score", score.cast("double"))


def scored_songs(features: DataFrame, time_of_day: str = DEFAULT_TIME_OF_DAY,
                 genre: str | None = DEFAULT_GENRE, underground: bool = False,
                 approximate_medians: bool = False) -> DataFrame:
    """Heard candidates with filled scores (and the popularity filter in
    underground mode), scored for ``time_of_day``."""
    if time_of_day not in TIMES_OF_DAY:
        raise ValueError(f"time_of_day must be one of {TIMES_OF_DAY}, not {time_of_day!r}")
    rows = fill_scores(filter_candidates(features, genre), approximate_medians)
    if underground:
        rows = underground_candidates(rows)
    return score_songs(rows.where(F.col("is_listened_before") == F.lit(True)), time_of_day)


def candidate_pool(scored: DataFrame, per_artist: int = PER_ARTIST, size: int = POOL_SIZE) -> DataFrame:
    """The ``size`` best songs after keeping each artist's ``per_artist``
    best; order: score rounded to 9 places descending, then song_id."""
    order = [F.desc(F.round("score", 9)), F.asc("song_id")]
    capped = (scored.withColumn("_n", F.row_number().over(Window.partitionBy("artist_id").orderBy(*order)))
              .where(F.col("_n") <= per_artist))
    top = capped.orderBy(*order).limit(size)
    # At most ``size`` rows remain, so one task can number them.
    return top.select("song_id", "artist_id", "score",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def discovery_candidates(pool: DataFrame, features: DataFrame, seed=DEFAULT_SEED,
                         limit: int = DISCOVERY_LIMIT) -> DataFrame:
    """Unheard songs by the pool's artists, from all feature rows; beyond
    ``limit`` eligible rows, a seeded choice of exactly ``limit``."""
    # The pool holds at most POOL_SIZE rows, so its artists are a bounded broadcast.
    artists = F.broadcast(pool.select("artist_id").where(F.col("artist_id").isNotNull()).distinct())
    eligible = (features.where(F.col("is_listened_before") == F.lit(False))
                .join(artists, "artist_id", "left_semi"))
    return sample_songs(eligible, limit, seed).select(*FEATURE_COLUMNS)


def sample_songs(df: DataFrame, n: int, seed=DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, rows) rows: the first n by the seeded key of song_id.
    A top-n sort merges per-partition top-n lists, never a full sort."""
    return df.orderBy(sample_key(seed, F.col("song_id")), F.col("song_id")).limit(n)


def recommend_playlist(features: DataFrame, time_of_day: str = DEFAULT_TIME_OF_DAY,
                       genre: str | None = DEFAULT_GENRE, discovery: bool = True,
                       underground: bool = False, seed=DEFAULT_SEED,
                       familiar: int = FAMILIAR_SONGS, fresh: int = FRESH_SONGS,
                       total: int = PLAYLIST_SONGS) -> DataFrame:
    """The playlist as feature rows: ``familiar`` pool songs plus ``fresh``
    discoveries, or ``total`` pool songs without discovery; a shortfall on
    one side is not made up from the other."""
    pool = candidate_pool(scored_songs(features, time_of_day, genre, underground))
    if discovery:
        picks = (sample_songs(pool, familiar, seed).select("song_id")
                 .unionByName(sample_songs(discovery_candidates(pool, features, seed), fresh, seed)
                              .select("song_id")))
    else:
        picks = sample_songs(pool, total, seed).select("song_id")
    # At most familiar + fresh (or total) ids: a bounded broadcast.
    return features.join(F.broadcast(picks), "song_id", "left_semi").select(*FEATURE_COLUMNS)


def export_playlist_json(playlist: DataFrame) -> DataFrame:
    """One row: the playlist's song ids as a sorted, compact JSON array."""
    return playlist.agg(F.to_json(F.sort_array(F.collect_list("song_id"))).alias("song_ids_json"))
