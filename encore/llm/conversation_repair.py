"""Cheapest repair of damaged chat conversations.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn, or no turns at all. Turns are kept, get another role or are deleted,
and missing ones are inserted, at least total cost.

Two passes read the turns of a conversation in order. The first sees one mark for
each turn (who speaks, and what is wrong) and finds the edits by dynamic programming:
the costs of what is still to come are worked out from the last turn back, but kept
only at every sqrt(n)-th turn; the walk forward then works out one block at a time
again. The second pass applies the edits to the texts as they stream by. So a task
holds one byte a turn of a conversation and never its texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
# Costs of the edits, and of a truncated turn that isn't deleted.
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_NEVER = 1 << 60
BATCH_ROWS = 1000

# Where a conversation stands: 0 at its start, 1 after a system turn, 2 after a user
# turn, 3 after an assistant turn. It may end at 0 and 3.
_NEXT_ROLE = ("user", "user", "assistant", "user")
_AFTER_NEXT = (2, 2, 3, 2)
_AFTER_KEEP = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_MARKED = tuple[str, int, bool]  # initial of the role, cost of leaving the turn in, whether it has to go


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs at a place, given those without insertions there."""
    user = min(costs[2], INSERT_COST + costs[3])
    return (
        min(costs[0], INSERT_COST + user),
        min(costs[1], INSERT_COST + user),
        user,
        min(costs[3], INSERT_COST + costs[2]),
    )


def _edits(at: int, mark: _MARKED, later: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """Edits of one turn in ASCII order: letter, where the conversation stands after it,
    and the cost from there on with its own."""
    initial, left_in, must_go = mark
    edits = [(DELETE, at, DELETE_COST + later[at])]
    if not must_go:
        if (kept := _AFTER_KEEP.get((at, initial))) is not None:
            edits.append((KEEP, kept, left_in + later[kept]))
        edits.append((REROLE, _AFTER_NEXT[at], REROLE_COST + left_in + later[_AFTER_NEXT[at]]))
    return edits


def _costs(mark: _MARKED, later: tuple[int, ...]) -> tuple[int, ...]:
    return _with_inserts([min(cost for *_, cost in _edits(at, mark, later)) for at in range(4)])


def cheapest_edits(marks: bytes) -> tuple[str, int]:
    """The cheapest edits of a conversation, one letter each, and their cost. Of equally
    cheap ones, the first in ASCII order.

    ``marks`` are the initials of the roles (``o``: no known role), in upper case for
    truncated turns, and ``x`` for turns that have to go.
    """
    known = {code: (chr(code).lower(), TRUNCATED_COST * chr(code).isupper(), chr(code) == "x") for code in set(marks)}
    block = isqrt(len(marks)) + 1
    costs = _with_inserts([0, _NEVER, _NEVER, 0])
    checkpoints = {}  # costs behind the last turn of each block
    for i in range(len(marks) - 1, -1, -1):
        if (i + 1) % block == 0 or i + 1 == len(marks):
            checkpoints[i // block] = costs
        costs = _costs(known[marks[i]], costs)
    total, at, edits = costs[0], 0, []
    for number, behind in sorted(checkpoints.items()):
        part = marks[number * block : (number + 1) * block]
        ahead = [behind]
        for code in reversed(part):
            ahead.append(_costs(known[code], ahead[-1]))
        for code in part:
            here, letter = ahead.pop(), INSERT
            while letter == INSERT:
                delete, *others = _edits(at, known[code], ahead[-1])
                insert = (INSERT, _AFTER_NEXT[at], INSERT_COST + here[_AFTER_NEXT[at]])
                letter, at, _ = next(edit for edit in (delete, insert, *others) if edit[2] == here[at])
                edits.append(letter)
    while at in (1, 2):
        edits.append(INSERT)
        at = _AFTER_NEXT[at]
    return "".join(edits), total


@dataclass
class _Conversation:
    """What is known of a conversation while its turns stream by."""

    marks: bytearray = field(default_factory=bytearray)
    faults: Counter = field(default_factory=Counter)
    first: int | None = None
    last: int | None = None
    distinct: int = 0
    before: str = ""
    illegal: int = 0

    def add(self, turn: int | None, initial: str, fault: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        self.illegal += bool(self.marks) and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        self.faults[fault] += 1
        self.marks += {"": initial, "truncated": initial.upper()}.get(fault, "x").encode()

    def plan(self) -> tuple:
        audit, cost = cheapest_edits(bytes(self.marks))
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return gaps, *[self.faults[f] for f in ("blank", "duplicate", "truncated")], self.illegal, cost, audit


def _streamed(ordered: DataFrame, step: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """Run ``step`` over the rows of each partition of ``ordered`` as they stream by. The
    result has ``conv_id`` and ``columns``; it is handed on in small batches."""
    schema = StructType([StructField("conv_id", ordered.schema["conv_id"].dataType), *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = step(row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        while some := list(islice(found, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)

    return ordered.mapInArrow(run, schema)


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """The rows of each conversation in one partition, by turn; equal turn numbers by
    role and text."""
    return rows.sortWithinPartitions(*[F.asc_nulls_first(c) for c in ("conv_id", *first, "turn", "role", "content")])


def _present(turns: DataFrame) -> DataFrame:
    """The columns used, with a text and role for each turn; null where there is no turn."""
    no_turn = F.col("role").isNull() & F.col("text").isNull()
    filled = [F.when(~no_turn, F.coalesce(c, F.lit(""))).alias(c) for c in ("role", "text")]
    return turns.select("conv_id", F.when(~no_turn, F.col("turn")).alias("turn"), *filled)


def repair_plans(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. The result has ``conv_id``, ``gaps`` (turn numbers missing between the first
    and the last), the turns that are ``blank``, ``duplicate`` (role and text occurred
    before) or ``truncated`` (no full stop, exclamation or question mark at the end),
    ``illegal`` (pairs of neighbours whose roles can't follow each other), ``cost`` and
    ``audit``: the letters K, R, D and I for turns kept, given another role, deleted and
    inserted. Blank and duplicate turns are always deleted.

    Turns without a number come first. A null text is blank and a null role is no known
    role. A row with neither is no turn: it only makes its conversation appear, with
    zeros and an empty ``audit`` if it has no others. Rows with a null ``conv_id`` are one
    conversation; an empty table gives an empty result.
    """
    visible = F.rtrim("text", F.lit(_WHITE_SPACE))
    marks = _present(turns).select(
        "conv_id",
        "turn",
        "role",
        F.md5("text").alias("content"),
        (visible == "").alias("blank"),
        (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    before = Window.partitionBy("conv_id", "role", "content").orderBy(F.asc_nulls_first("turn"))
    again = marks.repartition("conv_id").withColumn("again", F.row_number().over(before) > 1)
    initial = F.substring("role", 1, 1)
    fault = F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(F.col("truncated"), "truncated")
    ordered = _in_order(again).select(
        "conv_id", "turn", F.when(initial.isin("s", "u", "a"), initial).when(F.col("role").isNotNull(), "o"), F.coalesce(fault, F.lit(""))
    )

    def plans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            conversation = _Conversation()
            for _, turn, initial, fault in own:
                if initial is not None:
                    conversation.add(turn, initial, fault)
            yield conv_id, *conversation.plan()

    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return _streamed(ordered, plans, f"{counts}, audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Apply the ``plans`` made of these ``turns``: ``conv_id``, ``turn`` (numbered anew,
    from 0), ``role`` and ``text`` of each turn that is left or new. New turns have an
    empty text. The rows of a conversation lie in one partition, in order."""
    rows = _present(turns).where("role is not null").withColumns({"is_turn": F.lit(True), "content": F.md5("text")})
    heads = plans.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    together = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            at = number = 0
            for edit in next(own)[2]:
                _, role, text = (conv_id, None, "") if edit == INSERT else next(own)
                if edit != DELETE:
                    role = role if edit == KEEP else _NEXT_ROLE[at]
                    at = _AFTER_KEEP[at, role[0]]
                    yield conv_id, number, role, text
                    number += 1

    return _streamed(_in_order(together, "is_turn").select("conv_id", "role", "text"), repaired, "turn long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the ``role:text`` lines of each conversation, for the
    rows of ``repaired_turns`` as they come: a digest needs them in order, one by one."""

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            digest, line_end = hashlib.sha256(), ""
            for _, _, role, text in own:
                digest.update(f"{line_end}{role}:{text}".encode())
                line_end = "\n"
            yield conv_id, digest.hexdigest()

    return _streamed(repaired, digests, "sha256 string")
