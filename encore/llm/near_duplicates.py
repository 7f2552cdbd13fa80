"""Near-duplicate documents by Jaccard similarity of their word shingles.

Fast similarity sketching fills the coordinates of a sketch in rounds: each round
throws every shingle into a random coordinate, later rounds only count where
earlier ones left gaps, and the last rounds visit every coordinate in turn, so a
sketch is always full. Documents that agree in a whole band of coordinates share a
bucket and are compared; links are confirmed on the full shingle sets.

Documents with the same set are one class and are sketched once. Each document is
first compared with the head of its buckets, which joins most copies. Then only
documents of a bucket that are still apart are compared with each other, in blocks
of bounded size, and only where their similarities with the head allow a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from encore.llm.arrays import mix, shingle_sets, text_slices
from encore.llm.components import connected_components
from encore.session import materialize

# 56 bands of 9 coordinates: documents with a similarity of 0.8 share a band with a
# probability of 0.9997, those with 0.5 with 0.1, and those with 0.33 with 0.003.
COORDINATES = 512
BAND = 9
BANDS = COORDINATES // BAND
BLOCK_ROWS = 256
_EMPTY = np.uint64(2**64 - 1)


def similarity_sketches(shingles: np.ndarray, counts: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """One row of ``size`` coordinates for each set; two sets agree in a coordinate
    with a probability equal to their Jaccard similarity. ``size`` is a power of two."""
    sketches = np.full((len(counts), size), _EMPTY)
    flat = sketches.reshape(-1)
    row = np.repeat(np.arange(len(counts)), counts)
    gaps = np.flatnonzero(counts)
    for turn in range(2 * size):
        if not len(row):
            break
        drawn = mix(shingles ^ mix(np.full(1, turn + 1, np.uint64)))
        value = (drawn >> np.uint64(16)) | (np.uint64(turn) << np.uint64(48))
        at = (drawn & np.uint64(size - 1)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(flat, row * size + at, value)
        gaps = gaps[(sketches[gaps] == _EMPTY).any(axis=1)]
        keep = np.isin(np.arange(len(counts)), gaps)[row]
        row, shingles = row[keep], shingles[keep]
    return sketches


def _described(shingle_size: int):
    """Arrow function: the set size, set key and band keys of each text."""

    @F.arrow_udf("n_shingles long, set_key binary, bands array<long>")
    def described(texts: pa.Array) -> pa.Array:
        sizes, keys, bands = [], [], []
        for part in text_slices(texts):
            shingles, counts = shingle_sets(part, shingle_size)
            sketches = similarity_sketches(shingles, counts)
            key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(counts), BANDS))
            for i in range(BAND):
                key = mix(key + sketches[:, i : BANDS * BAND : BAND])
            ends = np.cumsum(counts).tolist()
            for n, end, row in zip(counts.tolist(), ends, key.view(np.int64)):
                sizes.append(n)
                keys.append(hashlib.md5(shingles[end - n : end].tobytes()).digest() if n else None)
                bands.append(row if n else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["n_shingles", "set_key", "bands"],
        )

    return described


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Positions in ``left`` and ``right`` of sets with a Jaccard similarity of at
    least ``percent``. Shared shingles are counted as products of 0/1 matrices."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    shingles, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    cut = int(sizes[0].sum())
    common = np.isin(np.arange(len(shingles)), column[:cut]) & np.isin(np.arange(len(shingles)), column[cut:])
    column = np.where(common, np.cumsum(common) - 1, -1)[column]
    rows = [np.repeat(np.arange(len(n)), n) for n in sizes]
    shared = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(common.sum()), 4096):
        sides = []
        for row, own, n in zip(rows, (column[:cut], column[cut:]), map(len, sizes)):
            here = (own >= first) & (own < first + 4096)
            matrix = np.zeros((n, 4096), np.float32)
            matrix[row[here], own[here] - first] = 1
            sides.append(matrix)
        shared += sides[0] @ sides[1].T
    shared = np.rint(shared).astype(np.int64)
    union = sizes[0][:, None] + sizes[1][None, :] - shared
    yield from zip(*(x.tolist() for x in np.nonzero(100 * shared >= percent * union)))


def _spanning(links: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """The links that join two parts not joined by earlier ones."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    kept = []
    for a, b in links:
        if (x := root(a)) != (y := root(b)):
            parent[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def _full_sets(nodes: DataFrame, docs: DataFrame, shingle_size: int) -> DataFrame:
    """``node`` and its sorted ``shingles``, for the documents in ``nodes``."""

    @F.arrow_udf("binary")
    def full_set(texts: pa.Array) -> pa.Array:
        sets = []
        for part in text_slices(texts):
            shingles, counts = shingle_sets(part, shingle_size)
            ends = np.cumsum(counts).tolist()
            sets += [shingles[end - n : end].tobytes() for n, end in zip(counts.tolist(), ends)]
        return pa.array(sets, pa.binary())

    texts = docs.select(F.col("doc_id").alias("node"), "text")
    # Nodes grow with the corpus: both sides are always shuffled, neither is broadcast.
    return nodes.hint("merge").join(texts, "node").select("node", full_set("text").alias("shingles")).distinct()


@F.arrow_udf(LongType())
def _n_shared(left: pa.Array, right: pa.Array) -> pa.Array:
    """The number of shingles that two sets have in common."""
    shared = []
    for a, b in zip(left, right):
        both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)])
        both.sort(kind="stable")
        shared.append(np.count_nonzero(both[1:] == both[:-1]))
    return pa.array(shared, pa.int64())


def _compared_with_heads(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For each ``head`` and ``node`` that share a bucket, whether they are ``linked``,
    and their similarity. Documents with several texts have a ``least`` and a ``most``."""
    pairs = buckets.select("head", "node").distinct()
    # A head may have any number of partners: they are dealt to several copies of it.
    copies = pairs.groupBy("head").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("copies"))
    dealt = pairs.join(copies, "head").withColumn("copy", F.pmod(F.xxhash64("node"), "copies").cast("int"))
    heads = copies.hint("merge").join(sets.select(F.col("node").alias("head"), F.col("shingles").alias("own")), "head")
    heads = heads.select("head", "own", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    both = dealt.hint("merge").join(sets, "node").hint("merge").join(heads, ["head", "copy"])
    size = (F.octet_length("own") + F.octet_length("shingles")) / 8
    counted = both.select("head", "node", size.alias("size"), _n_shared("own", "shingles").alias("shared"))
    union = F.col("size") - F.col("shared")
    share = F.col("shared") / union
    return counted.groupBy("head", "node").agg(
        F.max(100 * F.col("shared") >= percent * union).alias("linked"),
        F.min(share).alias("least"),
        F.max(share).alias("most"),
    )


def _still_apart(buckets: DataFrame, stars: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The documents to compare within buckets: rows of ``bucket`` and ``node`` with a
    ``block`` that meets another (``low``, ``high``).

    The largest part of a bucket is connected already, so it only meets the others. By
    the triangle inequality of Jaccard distances, two documents can be linked only if
    their similarities with the head differ by no more than the distance allowed.
    """
    members = buckets.join(stars.select("head", "node", "least", "most"), ["head", "node"]).join(parts, "node", "left")
    members = members.withColumn("part", F.coalesce("component", "node"))
    by_part = members.groupBy("band", "part").agg(
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("node")).alias("nodes"),
        F.min("least").alias("from"),
        F.max("most").alias("to"),
    )
    by_part = materialize(by_part, "bucket_parts")
    whole = by_part.groupBy("band").agg(
        F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("size"), F.bit_xor("nodes").alias("nodes"), F.count("*").alias("parts")
    )
    # Buckets of the same documents are compared once.
    whole = whole.where("parts > 1").groupBy("size", "nodes").agg(F.min(F.struct("band", "main")).alias("b")).select("size", "b.*")
    others = by_part.join(whole, "band").where("part != main.part").groupBy("band", "size", "main")
    others = others.agg(F.min("from").alias("from"), F.max("to").alias("to"))
    small = F.col("size") <= BLOCK_ROWS
    rest = F.when(small, 1).otherwise(F.ceil((F.col("size") - F.col("main.n")) / BLOCK_ROWS)).cast("int")
    main = F.when(small, 0).otherwise(F.ceil(F.col("main.n") / BLOCK_ROWS)).cast("int")
    plan = others.select("band", F.col("main.part").alias("main"), "from", "to", rest.alias("rest"), main.alias("blocks"))
    reach = 1.000001 - percent / 100
    in_main = F.col("part") == F.col("main")
    near = (F.col("most") >= F.col("from") - reach) & (F.col("least") <= F.col("to") + reach)
    apart = members.join(plan, "band").where(~in_main | near)
    own_blocks = in_main & (F.col("blocks") > 0)
    place = F.xxhash64("node")
    block = F.when(own_blocks, F.col("rest") + F.pmod(place, "blocks")).otherwise(F.pmod(place, "rest")).cast("int")
    partners = F.when(own_blocks, F.col("rest")).otherwise(F.col("rest") + F.col("blocks"))
    met = apart.select("band", "node", block.alias("block"), F.explode(F.sequence(F.lit(0), partners - 1)).alias("other"))
    return met.select(
        F.col("band").alias("bucket"), "node", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )


def _links_within(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar documents of blocks that meet."""
    met = materialize(met, "met")
    groups = 1 + met.count() // BLOCK_ROWS

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, low, high), bucket in rows.groupby(["bucket", "low", "high"], sort=False):
            nodes = bucket["node"].tolist()
            sets = [np.frombuffer(s, np.uint64) for s in bucket["shingles"]]
            sides = [np.flatnonzero(bucket["block"] == side).tolist() for side in (low, high)]
            if all(sides):
                pairs = similar_pairs(*[[sets[i] for i in side] for side in sides], percent)
                found += _spanning((nodes[sides[0][i]], nodes[sides[1][j]]) for i, j in pairs)
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    group = F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(groups)).alias("group")
    return met.select("*", group).hint("merge").join(sets, "node").groupBy("group").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked when the Jaccard similarity of their sets of distinct
    ``shingle_size``-word shingles is at least ``percent``; ``component_id`` is the
    smallest ``doc_id`` reachable over links and ``kept`` marks that document.
    Texts without words (also null) are linked with nothing. Rows that share a
    ``doc_id`` are one document and stand or fall together. A row without
    ``doc_id`` can't be named, so it is linked with nothing and kept, with a null
    component. Other columns are ignored; an empty table gives an empty result.
    """
    described = docs.select("doc_id", _described(shingle_size)("text").alias("d")).select("doc_id", "d.*")
    sketched = materialize(described, "sketches")
    named = sketched.where("doc_id is not null and set_key is not null")
    classes = named.groupBy("set_key").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    classes = materialize(classes.select("set_key", "first.*"), "classes")
    buckets = classes.select(F.col("doc_id").alias("node"), F.explode("bands").alias("band"))
    # With the same filter on both sides of the join below, they share one shuffle.
    buckets = buckets.where("node is not null and band is not null").repartition("band")
    heads = buckets.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head != last")
    buckets = materialize(buckets.join(heads.drop("last"), "band").where("node != head"), "buckets")
    nodes = buckets.select("node").unionAll(buckets.select("head")).distinct()
    sets = materialize(_full_sets(nodes, docs, shingle_size), "shingle_sets")
    stars = materialize(_compared_with_heads(buckets, sets, percent), "stars")
    parts = connected_components(stars.where("linked").select(F.col("head").alias("a"), F.col("node").alias("b")))
    links = _links_within(_still_apart(buckets, stars, parts, percent), sets, percent)
    # Copies follow the first document of their class; several texts of one document join their classes.
    firsts = named.select("doc_id", "set_key").join(classes.select("set_key", F.col("doc_id").alias("first")), "set_key")
    firsts = materialize(firsts.groupBy("doc_id").agg(F.min("first").alias("first"), F.collect_set("first").alias("all")), "firsts")
    links = links.unionAll(parts.select("component", "node"))
    links = links.unionAll(firsts.where(F.size("all") > 1).select("first", F.explode("all")))
    joined = connected_components(links)
    placed = firsts.join(joined, F.col("first") == F.col("node"), "left")
    placed = placed.select(F.col("doc_id").alias("id"), F.coalesce("component", "first").alias("component"))
    result = sketched.select("doc_id", "n_shingles").join(placed, F.col("doc_id") == F.col("id"), "left")
    component = F.coalesce("component", "doc_id")
    return result.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
