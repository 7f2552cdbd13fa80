"""Genre labels from the tags that artists carry together.

A tag is described by the tags found beside it on the same artists, each weighted by how
much more often they meet than chance would have it. Labels are tags themselves, so both
lie in one space: "techno" is close to "electronic" because the same artists, and artists
with the same other tags, carry them, although the words have nothing in common.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import clean_genres
from encore.functions.genre_scorer import lexical_label, word_form


def tag_vectors(artist_tags: DataFrame) -> DataFrame:
    """``tag``, ``beside`` and ``weight`` for tags met on the same artists, also each tag
    beside itself; the weights of a tag form a vector of length 1.

    ``artist_tags`` has ``artist`` and ``genres`` (see ``tag_artists``). An artist has few
    tags (a lookup returns at most 100), so it adds few pairs, and they are counted where
    they arise before anything is shuffled."""
    tags = F.array_distinct(clean_genres(F.col("genres")))
    carried = artist_tags.select(tags.alias("tags")).where(F.size("tags") > 0)
    pairs = (carried.select(F.explode("tags").alias("tag"), "tags")
             .select("tag", F.explode("tags").alias("beside")).groupBy("tag", "beside").agg(F.count(F.lit(1)).alias("n")))
    alone = pairs.where("tag = beside").select("tag", F.col("n").alias("n_tag"))
    artists = carried.agg(F.count(F.lit(1)).alias("artists"))
    # Pairs seen once or twice say little: their weight shrinks.
    surplus = F.log(F.col("n") * F.col("artists") / (F.col("n_tag") * F.col("n_beside"))) * F.col("n") / (F.col("n") + 1)
    weighed = (pairs.join(alone, "tag").join(alone.toDF("beside", "n_beside"), "beside").crossJoin(artists)
               .select("tag", "beside", surplus.alias("weight")).where("weight > 0"))
    lengths = weighed.groupBy("tag").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return weighed.join(lengths, "tag").select("tag", "beside", (F.col("weight") / F.col("length")).alias("weight"))


def label_similarities(vectors: DataFrame, labels: Sequence[str]) -> DataFrame:
    """``tag``, ``label`` and ``similarity`` (above 0, up to 1) of tags and labels that have
    company in common. Spellings of a label, such as "hip-hop", stand for it together."""
    spelled = vectors.withColumn("label", word_form(F.col("tag"))).where(F.col("label").isin(list(labels)))
    summed = spelled.groupBy("label", "beside").agg(F.sum("weight").alias("label_weight"))
    lengths = summed.groupBy("label").agg(F.sqrt(F.sum(F.col("label_weight") ** 2)).alias("length"))
    shared = vectors.join(summed, "beside").groupBy("tag", "label").agg(F.sum(F.col("weight") * F.col("label_weight")).alias("product"))
    return shared.join(F.broadcast(lengths), "label").select("tag", "label", (F.col("product") / F.col("length")).alias("similarity"))


def label_genres_by_tags(genres: DataFrame, artist_tags: DataFrame, labels: Sequence[str]) -> DataFrame:
    """``main_genre``, ``predicted_genre`` and ``similarity`` for distinct genre values.

    A genre that names labels as whole words ("indie folk") gets the closest of these,
    any other the closest of all. A genre without company in common with a label is
    labelled by its spelling, without a similarity. Ties go by list position."""
    named = F.array(*[F.when(F.instr(F.concat(F.lit(" "), word_form(F.col("main_genre")), F.lit(" ")), f" {label} ") > 0, label)
                      for label in labels])
    near = label_similarities(tag_vectors(artist_tags), labels).withColumnRenamed("tag", "main_genre")
    rank = F.struct(F.array_contains(F.array_compact(named), F.col("label")).alias("named"), F.round("similarity", 9).alias("similarity"),
                    (-F.array_position(F.array(*map(F.lit, labels)), F.col("label"))).alias("place"), "label")
    best = near.groupBy("main_genre").agg(F.max(rank).alias("best"))
    by_spelling = lexical_label(F.col("main_genre"), labels)
    return (genres.join(best, "main_genre", "left")
            .select("main_genre", F.coalesce("best.label", by_spelling).alias("predicted_genre"), "best.similarity"))
