"""Connected components of a graph that is kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import materialize


def _to_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them."""
    if only_larger:
        near = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = near.join(smallest, "a").where(F.col("b") > F.col("a") if only_larger else F.lit(True))
    moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not only_larger:
        moved = moved.unionAll(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of
    ``links`` (``a``, ``b``) that isn't itself the smallest of its component.

    Alternates between linking larger neighbours and smaller neighbours to the
    smallest one until every component is a star. Links stay in tables; each step
    is stored in the shared run folder. Links with a null end are left out.
    """
    now = materialize(links.select("a", "b").where("a != b").distinct(), "links")
    state = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        now = materialize(_to_smallest(_to_smallest(now, True), False), "links")
