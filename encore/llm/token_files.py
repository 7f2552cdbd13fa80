"""Token files: the ids of a corpus in document order, Huffman-coded.

One canonical code of limited length is built from the counts of all ids. Each
document's bits are cut into blocks of ``BLOCK`` ids whose bit offsets are stored
as checkpoints, so blocks decode independently: a table gives id and code length
for the next bits, and all blocks of a batch advance together.

A token file folder holds ``code`` (the code length of every id) and ``parts``
(documents in ascending ``doc_id``, part by part). Both are Parquet, so they are
committed as a whole and lie in any store that Spark can write.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tokens import encoder

BLOCK = 256
LONGEST_CODE = 18
TOKENS_PER_PART = 16_000_000


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits (package-merge); ids that
    never occur get 0."""
    ids = np.flatnonzero(counts)
    longest = max(longest, int(len(ids)).bit_length())
    lengths = np.zeros(len(counts), np.uint8)
    if len(ids) < 2:
        lengths[ids] = 1
        return lengths
    order = ids[np.argsort(counts[ids], kind="stable")]
    leaves = merged = counts[order].astype(np.float64)
    levels = [np.ones(len(order), bool)]
    for _ in range(longest - 1):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        levels.append(rank < len(leaves))
    taken = 2 * len(order) - 2
    for is_leaf in reversed(levels):
        single = int(is_leaf[:taken].sum())
        lengths[order[:single]] += 1
        taken = 2 * (taken - single)
    return lengths


@lru_cache(maxsize=2)
def _canonical(lengths: bytes) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """Codes by id (in the highest of 64 bits), code lengths by id, the longest
    length, and for every value of that many bits the id it starts with, times 64,
    plus how many bits that id takes."""
    size = np.frombuffer(lengths, np.uint8).astype(np.int64)
    longest = int(size.max(initial=1))
    order = np.lexsort((np.arange(len(size)), size))
    order = order[size[order] > 0]
    spans = 1 << (longest - size[order])
    codes = np.zeros(len(size), np.uint64)
    codes[order] = (np.cumsum(spans) - spans).astype(np.uint64) << np.uint64(64 - longest)
    table = np.zeros(1 << longest, np.int64)
    table[: int(spans.sum())] = np.repeat(64 * order + size[order], spans)
    return codes, size, longest, table


def encode_documents(documents: list[bytes], lengths: bytes) -> list[tuple[bytes, bytes]]:
    """Bits (as 8-byte words) and checkpoints of each document's ids."""
    codes, size, *_ = _canonical(lengths)
    ids = np.frombuffer(b"".join(documents), "<u4")
    counts = np.array([len(d) // 4 for d in documents], np.int64)
    last = np.cumsum(counts)
    taken = size[ids]
    ends = np.concatenate([[0], np.cumsum(taken)])
    words = (ends[last] - ends[last - counts] + 63) // 64
    word_last = np.cumsum(words)
    at = ends[:-1] + np.repeat(64 * (word_last - words) - ends[last - counts], counts)
    packed = np.zeros(int(word_last[-1]) + 1, np.uint64)
    if len(ids):
        word, skip = at >> 6, at & 63
        code = codes[ids]
        begins = np.flatnonzero(np.diff(word, prepend=-1))
        packed[word[begins]] = np.bitwise_or.reduceat(code >> skip.view(np.uint64), begins)
        over = np.flatnonzero(skip + taken > 64)
        packed[word[over] + 1] |= code[over] << (64 - skip[over]).view(np.uint64)
    stream = packed.astype(">u8").tobytes()
    out = []
    for n, end, w, w_end in zip(counts.tolist(), last.tolist(), words.tolist(), word_last.tolist()):
        checkpoints = at[end - n : end : BLOCK] - 64 * (w_end - w)
        out.append((stream[8 * (w_end - w) : 8 * w_end], checkpoints.astype("<u4").tobytes()))
    return out


def decode_documents(bits: list[bytes], checkpoints: list[bytes], counts: np.ndarray, lengths: bytes) -> list[bytes]:
    """The ids of each document, from its bits, checkpoints and number of ids."""
    _, _, longest, table = _canonical(lengths)
    halves = np.frombuffer(b"".join([*bits, bytes(12)]), ">u4").astype(np.uint64)
    ahead = ((halves[:-1] << np.uint64(32)) | halves[1:]).view(np.int64)  # 64 bits from every fourth byte on
    blocks = np.array([len(c) // 4 for c in checkpoints], np.int64)
    start = 8 * np.cumsum([0, *map(len, bits)])[:-1]
    at = np.frombuffer(b"".join(checkpoints), "<u4").astype(np.int64) + np.repeat(start, blocks)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    sizes = np.minimum(BLOCK, np.repeat(counts, blocks) - BLOCK * nth)
    order = np.argsort(-sizes, kind="stable")
    at, ordered = at[order], -sizes[order]
    found = np.zeros((int(sizes.max(initial=0)), len(at)), np.uint32)
    for step, row in enumerate(found):  # one id of every block that has as many
        at = at[: np.searchsorted(ordered, -step)]
        value = (ahead[at >> 5] << (at & 31)).view(np.uint64) >> np.uint64(64 - longest)
        entry = table[value.view(np.int64)]
        row[: len(at)] = entry >> 6
        at = at + (entry & 63)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    ids = found.T[place][np.arange(len(found)) < sizes[:, None]].astype("<u4").tobytes()
    ends = (4 * np.cumsum(counts)).tolist()
    return [ids[end - 4 * n : end] for n, end in zip(counts.tolist(), ends)]


def _runs(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that together hold about ``most``."""
    first = total = 0
    for i, n in enumerate(sizes):
        total += n
        if total >= most:
            yield first, i + 1
            first, total = i + 1, 0
    if first < len(sizes):
        yield first, len(sizes)


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in the ``ids`` of a token table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            column = batch.column("ids")
            offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset)
            ids = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].view("<u4")
            for first in range(0, len(ids), 1 << 20):
                part = np.bincount(ids[first : first + (1 << 20)])
                if len(part) > len(total):
                    total = np.pad(total, (0, len(part) - len(total)))
                total[: len(part)] += part
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write a token table (``doc_id``, ``n_tokens``, ``ids``) as token files.

    Documents lie in ascending ``doc_id``, those without one first and equal ids
    in the order of their content. Parts are cut at quantiles of ``doc_id``.
    """
    spark = tokens.sparkSession
    lengths = code_lengths(id_counts(tokens)).tobytes()
    spark.createDataFrame([(bytearray(lengths),)], "lengths binary").write.parquet(f"{path}/code")
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    parts = 1 + total // TOKENS_PER_PART
    shares = [i / parts for i in range(1, parts)]
    cuts = sorted(set(tokens.agg(F.percentile_approx("doc_id", shares, max(10_000, 20 * parts))).first()[0] or [])) if shares else []

    @F.arrow_udf("bits binary, checkpoints binary")
    def encoded(ids: pa.Array) -> pa.Array:
        encoder.cache_clear()  # workers are reused: free the pieces of the step before
        documents = ids.to_pylist()
        out = [x for a, b in _runs([len(d) for d in documents], 4 << 20) for x in encode_documents(documents[a:b], lengths)]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in out], pa.binary()) for i in (0, 1)], ["bits", "checkpoints"])

    @F.arrow_udf("int")
    def part_of(doc_id: pa.Array) -> pa.Array:
        found = np.searchsorted(np.array(cuts, np.int64), pa.compute.fill_null(doc_id, np.iinfo(np.int64).min).to_numpy(), side="left")
        return pa.array(found, pa.int32())

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add how many ids of the same part come before each document."""
        part, total = None, 0
        for batch in batches:
            starts = []
            for p, n in zip(batch.column("part").to_pylist(), batch.column("n_tokens").to_pylist()):
                total = total if p == part else 0
                part = p
                starts.append(total)
                total += n
            yield batch.append_column("start_in_part", pa.array(starts, pa.int64()))

    coded = tokens.select(part_of(F.col("doc_id").cast("long")).alias("part"), "doc_id", "n_tokens", encoded("ids").alias("coded"))
    rows = coded.select("part", "doc_id", "n_tokens", "coded.bits", "coded.checkpoints")
    ordered = rows.repartition(parts, "part").sortWithinPartitions("part", "doc_id", "n_tokens", "bits")
    schema = f"part int, doc_id {dict(rows.dtypes)['doc_id']}, n_tokens long, bits binary, checkpoints binary, start_in_part long"
    ordered.mapInArrow(numbered, schema).write.partitionBy("part").parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``."""
    lengths = bytes(spark.read.parquet(f"{path}/code").first()[0])
    schema = "part int, doc_id long, n_tokens long, bits binary, checkpoints binary, start_in_part long"
    parts = spark.read.schema(schema).parquet(f"{path}/parts")
    sizes = {row.part: row.n for row in parts.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]

    @F.arrow_udf("long")
    def tokens_before(part: pa.Array) -> pa.Array:
        return pa.array([before[p] for p in part.to_pylist()], pa.int64())

    @F.arrow_udf("binary")
    def decoded(bits: pa.Array, checkpoints: pa.Array, n_tokens: pa.Array) -> pa.Array:
        bits, checkpoints, counts = bits.to_pylist(), checkpoints.to_pylist(), n_tokens.to_numpy().astype(np.int64)
        runs = _runs(counts.tolist(), 1 << 20)
        return pa.array([x for a, b in runs for x in decode_documents(bits[a:b], checkpoints[a:b], counts[a:b], lengths)], pa.binary())

    return parts.select(
        "doc_id",
        (F.col("start_in_part") + tokens_before("part")).alias("start"),
        "n_tokens",
        decoded("bits", "checkpoints", "n_tokens").alias("ids"),
    )
