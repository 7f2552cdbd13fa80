"""Uniform shuffle of a table into shards of exact size.

How many rows each source block sends to each target block is drawn first, as a
hypergeometric communication matrix. Every block then permutes its rows, hands
them out by those counts, and every target block permutes what it received. All
arrangements of the rows are equally likely, and sizes are exact by construction.

The matrix is never built: the counts of a block are found by halving the list of
source blocks, with a random stream for each half. Any task, first run or repeat,
draws the same numbers from the seed alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import materialize

SOURCE_ROWS = 65_536
TARGET_ROWS = 8_192
_LARGE = 900_000_000


def _large_draw(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """One hypergeometric draw from a population of any size: the chances around the
    likeliest count follow from each other, and beyond 40 deviations there are none."""
    share = good / (good + bad)
    reach = 40 + 40 * int(np.sqrt(taken * share * (1 - share)) + 1)
    likeliest = int(taken * share)
    counts = np.arange(max(0, taken - bad, likeliest - reach), min(good, taken, likeliest + reach) + 1, dtype=float)
    now, then = counts[:-1], counts[1:]
    steps = np.log(good - now) + np.log(taken - now) - np.log(then) - np.log(bad - taken + then)
    chances = np.concatenate([[0.0], np.cumsum(steps)])
    total = np.cumsum(np.exp(chances - chances.max()))
    return int(counts[np.searchsorted(total, rng.random() * total[-1], side="right")])


def _drawn(rng: np.random.Generator, good: np.ndarray, bad: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Hypergeometric draws; numpy's own go up to populations of a billion."""
    large = good + bad >= _LARGE
    drawn = rng.hypergeometric(np.where(large, 0, good), np.where(large, 0, bad), np.where(large, 0, taken))
    for i in np.flatnonzero(large):
        drawn[i] = _large_draw(rng, int(good[i]), int(bad[i]), int(taken[i]))
    return drawn


def spread(rng: np.random.Generator, room: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` rows fall into each target, when ``room`` places are open
    in each: one draw from the multivariate hypergeometric distribution, made by
    halving the list of targets."""
    width = 1 << max(0, int(len(room) - 1).bit_length())
    sums = [np.pad(room, (0, width - len(room)))]
    while len(sums[-1]) > 1:
        sums.append(sums[-1].reshape(-1, 2).sum(axis=1))
    counts = np.array([rows])
    for level in reversed(sums[:-1]):
        left, right = level[0::2], level[1::2]
        first = _drawn(rng, left, right, counts)
        counts = np.stack([first, counts - first], axis=1).reshape(-1)
    return counts[: len(room)]


def block_counts(seed: int, sizes: np.ndarray, room: np.ndarray, block: int) -> np.ndarray:
    """Row ``block`` of the communication matrix between source blocks of ``sizes``
    rows and targets with ``room`` places."""
    before = np.concatenate([[0], np.cumsum(sizes)])
    low, high = 0, len(sizes)
    while high - low > 1:
        middle = (low + high) // 2
        first = spread(np.random.default_rng([seed, low, high]), room, int(before[middle] - before[low]))
        if block < middle:
            high, room = middle, first
        else:
            low, room = middle, room - first
    return room


def _numbered(docs: DataFrame) -> tuple[DataFrame, list]:
    """``docs`` with the file (as a hash) and position of each row, and the rows of
    each file. A table that isn't read from files, or only in part, is stored first."""
    for stored in (False, True):
        docs = materialize(docs, "sharding") if stored else docs
        try:
            rows = docs.withColumns({"_file": F.xxhash64("_metadata.file_path"), "_at": F.col("_metadata.row_index")})
            files = rows.groupBy("_file").agg(F.count("*").alias("n"), F.max("_at").alias("last")).orderBy("_file").collect()
        except AnalysisException:
            continue
        if all(file.n == file.last + 1 for file in files):
            return rows, files
    raise ValueError("rows of the stored table can't be numbered")


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most. Rows are dealt as they are: nulls, empty
    and repeated rows count as one row each, and an empty table stays empty. A
    column of ``docs`` named ``shard`` or ``slot`` is replaced.
    """
    docs = docs.drop("shard", "slot")
    rows, files = _numbered(docs)
    total = sum(file.n for file in files)
    per_shard = total // shards + (np.arange(shards) < total % shards)
    parts = max(1, -(-int(per_shard[0]) // TARGET_ROWS))
    room = (per_shard[:, None] // parts + (np.arange(parts) < per_shard[:, None] % parts)).reshape(-1)
    before = (np.cumsum(room) - room) - np.repeat(np.cumsum(per_shard) - per_shard, parts)
    blocks = [-(-file.n // SOURCE_ROWS) for file in files]
    first_block = dict(zip([file._file for file in files], np.cumsum([0, *blocks])[:-1].tolist()))
    sizes = np.array([min(SOURCE_ROWS, file.n - at) for file in files for at in range(0, file.n, SOURCE_ROWS)], np.int64)

    @F.arrow_udf("_target int, _turn long, _start long")
    def deal(file: pa.Array, at: pa.Array) -> pa.Array:
        at = at.to_numpy().astype(np.int64)
        block = np.array([first_block[f] for f in file.to_pylist()], np.int64) + at // SOURCE_ROWS
        target, turn = np.empty(len(at), np.int32), np.empty(len(at), np.int64)
        for b in np.unique(block).tolist():
            rng = np.random.default_rng([seed, len(sizes), b, 1])
            dealt = rng.permutation(np.repeat(np.arange(len(room), dtype=np.int32), block_counts(seed, sizes, room, b)))
            turns = rng.integers(0, np.iinfo(np.int64).max, len(dealt))
            own = block == b
            target[own], turn[own] = dealt[at[own] % SOURCE_ROWS], turns[at[own] % SOURCE_ROWS]
        columns = [pa.array(target), pa.array(turn), pa.array(before[target])]
        return pa.StructArray.from_arrays(columns, ["_target", "_turn", "_start"])

    dealt = rows.withColumn("_to", deal("_file", "_at")).select(*docs.columns, "_file", "_at", "_to.*")
    place = F.row_number().over(Window.partitionBy("_target").orderBy("_turn", "_file", "_at")) - 1
    return dealt.select(
        *docs.columns,
        (F.col("_target") / parts).cast("int").alias("shard"),
        (F.col("_start") + place).cast("long").alias("slot"),
    )
