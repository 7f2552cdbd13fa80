"""Packing of tokenised documents into training sequences of fixed capacity.

Minimum bin slack: for each sequence, a bitset subset-sum over the lengths still
to be placed finds the multiset that fills the window closest to capacity, and
the counts are traced back from the bitsets. Only the histogram of lengths enters
the search (at most ``capacity`` numbers, whatever the size of the corpus), and a
filling found once is repeated as often as its lengths last. Spark then ranks the
pieces of each length and looks their places up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAPACITY = 2048
PIECES_PER_BUCKET = 50_000


def closest_filling(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose sum is largest without exceeding
    ``room``; among equals, the one with the longest lengths."""
    sums, window, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= sums << (length * times) & window
            left, times = left - times, 2 * times
        if sums >> room & 1:
            break
    total, filling = sums.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            filling[length] = filling.get(length, 0) + times
            total -= length * times
    return filling


def sequence_plan(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Places for all pieces, as runs of ranks within a length.

    Each row says: pieces of ``length`` from rank ``first`` on lie ``each`` to a
    sequence, in the sequences from ``sequence`` on, from ``offset`` on.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        longest = max(left)
        filling = closest_filling(left | {longest: left[longest] - 1}, capacity - longest)
        filling[longest] = filling.get(longest, 0) + 1
        repeats, offset = min(left[length] // n for length, n in filling.items()), 0
        for length, n in sorted(filling.items(), reverse=True):
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n * repeats
            left[length] -= n * repeats
            offset += length * n
            if not left[length]:
                del left[length]
        sequence += repeats
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"]).sort_values(["length", "first"])


def cut_pieces(tokens: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids into pieces of at most ``capacity``.

    Takes ``doc_id``, ``n_tokens`` and ``ids`` (4 bytes each) and returns ``doc_id``,
    ``start``, ``length``, ``ids`` and ``doc_tokens``.
    """
    starts = tokens.where("n_tokens > 0").withColumn("start", F.explode(F.expr(f"sequence(0L, n_tokens - 1, {capacity}L)")))
    return starts.select(
        "doc_id",
        "start",
        F.least(F.lit(capacity), F.col("n_tokens") - F.col("start")).cast("long").alias("length"),
        F.expr(f"substring(ids, cast(4 * start + 1 as int), {4 * capacity})").alias("ids"),
        F.col("n_tokens").alias("doc_tokens"),
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``capacity``); all other
    columns are carried along, so pass the ids themselves or only digests of them.
    Sequences are filled without gaps from offset 0. Pieces are ranked within
    their length in buckets of bounded size, so a length that very many pieces
    share is spread over tasks. Repeated rows are packed once each; a null
    ``doc_id`` is an ordinary value; an empty table gives an empty result.
    """
    buckets = 1 + pieces.count() // PIECES_PER_BUCKET
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    sizes = keyed.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    histogram = {row.length: row.n for row in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = sequence_plan(histogram, capacity)
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranks_before = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    in_bucket = Window.partitionBy("length", "_bucket").orderBy("doc_id", "start")
    ranked = (
        keyed.withColumn("_rank", F.row_number().over(in_bucket) - 1)
        .join(ranks_before, ["length", "_bucket"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    runs = (plan["length"].to_numpy(np.int64) << 48) + plan["first"].to_numpy(np.int64)
    first, each, sequence, offset = (plan[c].to_numpy(np.int64) for c in ("first", "each", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        run = np.searchsorted(runs, (length << 48) + rank, side="right") - 1
        nth, at = np.divmod(rank - first[run], each[run])
        return pd.DataFrame({"sequence_id": sequence[run] + nth, "offset": offset[run] + at * length})

    placed = ranked.withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
