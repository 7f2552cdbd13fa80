"""Group playlist requests: validation, and every valid request's playlist
in one distributed job.

Requests name any number of members. A request's features are built from
per-(listener, song) and per-(listener, artist) aggregates joined to its
members, so the plays are scanned and aggregated once for all requests.
Each member's affinity weighs 0.6 / members, which is 0.2 for three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.columns import sample_key, strip_space
from encore.operators.features import affinity_from_counts
from encore.operators.medians import exact_medians
from encore.operators.recommend import (CHOSEN_DAYPART_WEIGHT, DISCOVERY_LIMIT, FAMILIAR_SONGS, FRESH_SONGS,
                                        MAX_SKIP_RATIO, OTHER_DAYPART_WEIGHT, PER_ARTIST, PLAYLIST_SONGS,
                                        POOL_SIZE, TIMES_OF_DAY)
from encore.session import materialize

# Total weight of the members' affinity in a song's score.
MEMBERS_WEIGHT = 0.6


def request_members(requests: DataFrame) -> DataFrame:
    """Distinct (request_id, member) after trimming, case kept."""
    return (requests.select("request_id", F.explode_outer("members").alias("m"))
            .select("request_id", strip_space(F.col("m")).alias("member"))
            .where(F.col("member").isNotNull()).distinct())


def known_members(requests: DataFrame, plays: DataFrame) -> DataFrame:
    """Distinct (request_id, member) of members with plays."""
    return request_members(requests).join(plays.select(F.col("listener").alias("member")).distinct(), "member", "left_semi")


def validate_group_requests(requests: DataFrame, plays: DataFrame, genre_labels: DataFrame) -> DataFrame:
    """valid, the first rejection reason ('bad_time_of_day', 'unknown_genre',
    'no_known_member') and the number of distinct known members."""
    known = (known_members(requests, plays).groupBy("request_id").agg(F.count(F.lit(1)).alias("known")))
    labels = F.broadcast(genre_labels.select(F.col("genre_name").alias("_genre"), F.lit(True).alias("_label")))
    tod = F.lower(strip_space(F.col("time_of_day")))
    genre = F.lower(strip_space(F.col("genre")))
    n_known = F.coalesce(F.col("known"), F.lit(0)).cast("int")
    reason = (F.when(~F.coalesce(tod.isin(*TIMES_OF_DAY), F.lit(False)), F.lit("bad_time_of_day"))
              .when(F.col("genre").isNotNull() & F.col("_label").isNull(), F.lit("unknown_genre"))
              .when(n_known == 0, F.lit("no_known_member")))
    return (requests.withColumn("_genre", genre)
            .join(labels, "_genre", "left")
            .join(known, "request_id", "left")
            .select("request_id", reason.isNull().alias("valid"), reason.alias("reason"),
                    n_known.alias("known_members")))


def _with_candidate_sets(valid: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``set_id``, the same for requests with the same known members and genre: they
    choose from the same candidates. A request has few members, so its list is short."""
    chosen = members.groupBy("request_id").agg(F.sort_array(F.collect_list("member")).alias("known"))
    return valid.join(chosen, "request_id").withColumn("set_id", F.md5(F.to_json(F.struct("known", "genre"))))


def recommend_for_groups(requests: DataFrame, counts: DataFrame, songs: DataFrame, artists: DataFrame,
                         genre_labels: DataFrame) -> DataFrame:
    """Playlist rows of every valid request: request_id, group_id, song_id,
    artist_id, genre_name, score (NULL for discoveries), source ('pool' or
    'discovery'). A request without a seed uses its request id as seed.

    ``counts`` are the stored (listener, song_id) play counts
    (``features.play_counts``). Candidates and their filled scores are worked out once
    for all requests with the same members and genre."""
    valid = (validate_group_requests(requests, counts, genre_labels).where("valid").select("request_id")
             .join(requests, "request_id")
             .select("request_id", "group_id", F.lower(strip_space(F.col("time_of_day"))).alias("tod"),
                     F.lower(strip_space(F.col("genre"))).alias("genre"), "discovery", "underground",
                     F.coalesce(F.col("seed").cast("string"), F.col("request_id")).alias("seed"), "members"))
    valid = materialize(_with_candidate_sets(valid, known_members(valid, counts)), "group_requests")
    sets = valid.select("set_id", "genre", "known").distinct()
    members = sets.select("set_id", F.explode("known").alias("member"))

    per_listener_song = counts.select(
        "listener", "song_id", "plays", F.col("skipped_plays").alias("skips"),
        F.col("morning_plays").alias("mo"), F.col("afternoon_plays").alias("af"),
        F.col("night_plays").alias("ni"))
    song_stats = (members.join(per_listener_song.withColumnRenamed("listener", "member"), "member")
                  .groupBy("set_id", "song_id")
                  .agg(*[F.sum(c).alias(c) for c in ["plays", "skips", "mo", "af", "ni"]]))
    labels = F.broadcast(genre_labels.select("genre_id", "genre_name"))
    catalog = (songs.select("song_id", "artist_id", "popularity", "is_listened_before")
               .join(artists.select("artist_id", "genre_id"), "artist_id", "left")
               .join(labels, "genre_id", "left"))
    cand = (song_stats.join(catalog, "song_id")
            .join(sets.select("set_id", "genre", F.size("known").alias("n")), "set_id")
            .where((F.col("skips") / F.col("plays") < MAX_SKIP_RATIO)
                   & (F.col("genre").isNull() | (F.col("genre_name") == F.col("genre")))))

    affinity = affinity_from_counts(counts, songs)
    member_aff = members.join(affinity.withColumnRenamed("listener", "member"), "member")
    cand_member = (cand.select("set_id", "song_id", "artist_id").join(members, "set_id")
                   .join(member_aff, ["set_id", "member", "artist_id"], "left"))
    medians = exact_medians(cand_member, ["set_id", "member"], "affinity")
    filled = (cand_member.join(medians, ["set_id", "member"], "left")
              .groupBy("set_id", "song_id")
              .agg(F.sum(F.coalesce("affinity", "median", F.lit(0.0))).alias("aff_sum")))
    mean_pop = cand.groupBy("set_id").agg(F.avg("popularity").alias("mean_pop"))
    cand = (cand.drop("genre").join(filled, ["set_id", "song_id"]).join(mean_pop, "set_id")
            .join(valid.select("set_id", "request_id", "tod", "underground", "discovery", "seed"), "set_id")
            .where(~F.col("underground") | (F.col("popularity") < F.col("mean_pop"))))
    ratio = {p: F.col(c) / F.col("plays") for p, c in zip(TIMES_OF_DAY, ["mo", "af", "ni"])}
    daypart_score = None
    for p in TIMES_OF_DAY:
        weight = F.when(F.col("tod") == p, F.lit(CHOSEN_DAYPART_WEIGHT)).otherwise(F.lit(OTHER_DAYPART_WEIGHT))
        daypart_score = weight * ratio[p] if daypart_score is None else daypart_score + weight * ratio[p]
    member_score = F.lit(MEMBERS_WEIGHT) / F.col("n") * F.col("aff_sum")
    scored = (cand.where(F.col("is_listened_before") == F.lit(True))
              .withColumn("score", (daypart_score + member_score).cast("double")))

    # Per request: at most PER_ARTIST songs per artist, then the POOL_SIZE best.
    order = [F.desc(F.round("score", 9)), F.asc("song_id")]
    per_artist = Window.partitionBy("request_id", "artist_id").orderBy(*order)
    capped = scored.withColumn("_a", F.row_number().over(per_artist)).where(F.col("_a") <= PER_ARTIST)
    best = Window.partitionBy("request_id").orderBy(*order)
    pool = capped.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= POOL_SIZE)

    # Seeded samples: the first n songs of each request by md5(seed:song_id).
    shuffle = Window.partitionBy("request_id").orderBy(sample_key(F.col("seed"), F.col("song_id")), "song_id")
    familiar_n = F.when(F.col("discovery"), F.lit(FAMILIAR_SONGS)).otherwise(F.lit(PLAYLIST_SONGS))
    familiar = (pool.withColumn("_s", F.row_number().over(shuffle)).where(F.col("_s") <= familiar_n)
                .select("request_id", "song_id", "artist_id", "genre_name", "score", F.lit("pool").alias("source")))
    pool_artists = (pool.where(F.col("discovery") & F.col("artist_id").isNotNull())
                    .select("request_id", "artist_id", "seed").distinct())
    unheard = catalog.where(F.col("is_listened_before") == F.lit(False)).select("song_id", "artist_id", "genre_name")
    fresh = (pool_artists.join(unheard, "artist_id")
             .withColumn("_d", F.row_number().over(shuffle)).where(F.col("_d") <= DISCOVERY_LIMIT)
             .withColumn("_s", F.row_number().over(shuffle)).where(F.col("_s") <= FRESH_SONGS)
             .select("request_id", "song_id", "artist_id", "genre_name", F.lit(None).cast("double").alias("score"),
                     F.lit("discovery").alias("source")))
    return (familiar.unionByName(fresh).join(valid.select("request_id", "group_id"), "request_id")
            .select("request_id", "group_id", "song_id", "artist_id", "genre_name", "score", "source"))


def playlist_outcomes(picks: DataFrame, members: DataFrame, catalog: DataFrame, later_plays: DataFrame) -> DataFrame:
    """How each request's ``members`` played its picked songs afterwards: plays and
    skips per (request_id, song_id), 0 for songs nobody played, and whether
    the ``catalog`` of the pick knew the song as heard."""
    skips = F.sum(F.coalesce(F.col("skipped"), F.lit(False)).cast("int"))
    counts = (later_plays.groupBy(F.col("listener").alias("member"), "song_id")
              .agg(F.count(F.lit(1)).alias("plays"), skips.alias("skips")))
    played = (picks.select("request_id", "song_id").join(members, "request_id").join(counts, ["member", "song_id"])
              .groupBy("request_id", "song_id").agg(F.sum("plays").alias("plays"), F.sum("skips").alias("skips")))
    heard = catalog.select("song_id", F.col("is_listened_before").alias("heard_before"))
    return (picks.select("request_id", "song_id").join(heard, "song_id").join(played, ["request_id", "song_id"], "left")
            .select("request_id", "song_id", "heard_before", F.coalesce("plays", F.lit(0)).alias("later_plays"),
                    F.coalesce("skips", F.lit(0)).alias("later_skips")))
