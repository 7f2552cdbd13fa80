"""Conversation repair against trying all edits. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import pytest

from encore.llm.conversation_repair import cheapest_edits, repair_plans, repaired_turns
from encore.llm.queries import repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, head string, content string, audit string"


def tried_edits(marks):
    """The cheapest and then first edits, found by trying all that may be worth it."""
    best = (10**9, "")
    limit = 2 * len(marks)  # deleting all turns costs this much

    def try_from(i, roles, cost, edits):
        nonlocal best
        if cost > min(limit, best[0]):
            return
        if i == len(marks):
            pairs = roles[1:] if roles[:1] == "s" else roles
            if pairs == "ua" * (len(pairs) // 2) and roles != "s":
                best = min(best, (cost, edits))
        else:
            mark = marks[i]
            try_from(i + 1, roles, cost + 2, edits + "D")
            if mark != "x":
                left_in = 5 * mark.isupper()
                try_from(i + 1, roles + mark.lower(), cost + left_in, edits + "K")
                for role in "ua":
                    try_from(i + 1, roles + role, cost + left_in + 1, edits + "R")
        for role in "ua":
            try_from(i, roles + role, cost + 5, edits + "I")

    try_from(0, "", 0, "")
    return best[1], best[0]


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(1)
    for _ in range(300):
        marks = "".join(rng.choices("suaoxSUA", [2, 6, 6, 1, 1, 1, 1, 1], k=rng.randint(0, 6)))
        assert cheapest_edits(marks.encode()) == tried_edits(marks), marks


def test_long_conversations_are_repaired():
    assert cheapest_edits(b"ua" * 50_000) == ("K" * 100_000, 0)
    assert cheapest_edits(b"s" + b"ua" * 500 + b"u" + b"ua" * 500) == ("K" * 1001 + "D" + "K" * 1000, 2)


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(2)
    texts = ["Hi there.", "What is it?", "An answer!", "cut off", "cut, too \n", "", " \t", None, "«Ça va ?»", "Ja, gut. "]
    rows = [
        (conv, turn if rng.random() > 0.05 else None, rng.choice(["user", "assistant", "system", "tool", None, ""]), rng.choice(texts), "x", "y", "z")
        for conv in [*range(60), None]
        for turn in rng.sample(range(9), rng.randint(1, 6))
    ]
    return [*rows, *rows[:9], (700, 4, None, None, "x", "y", "z")]


def expected(turns):
    """The report of ``repaired_conversations``, one conversation at a time."""
    conversations = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        conversations[conv] += [] if role is None and text is None else [(turn, role or "", text or "")]
    for conv, rows in conversations.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
        marks, seen, faults = "", set(), {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, role, text in rows:
            mark = role[:1] if role[:1] in ("s", "u", "a") else "o"
            visible = text.strip(" \t\n\v\f\r")
            fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
            seen.add((role, text))
            if fault:
                faults[fault] += 1
                mark = mark.upper() if fault == "truncated" else "x"
            marks += mark
        audit, cost = tried_edits(marks)
        left, edits = [], iter(rows)
        for edit in audit:
            _, role, text = (None, "", "") if edit == "I" else next(edits)
            if edit in "RI":
                role = "assistant" if left and left[-1].startswith("user") else "user"
            left += [] if edit == "D" else [f"{role}:{text}"]
        numbers = {r[0] for r in rows} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        yield conv, gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest()


def test_conversations_equal_repairing_them_one_by_one(spark, turns):
    table = spark.createDataFrame(turns, SCHEMA).repartition(5)
    got = repaired_conversations(table)
    assert got.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected(turns), key=repr)


def test_repaired_turns_are_sound(spark, turns):
    table = spark.createDataFrame(turns, SCHEMA)
    rows = sorted(map(tuple, repaired_turns(table, repair_plans(table)).collect()), key=lambda r: (r[0] or -1, r[1]))
    for _, own in groupby(rows, lambda r: r[0]):
        own = list(own)
        roles = "".join(r[2][0] for r in own).removeprefix("s")
        assert roles == "ua" * (len(own) // 2) and [r[1] for r in own] == list(range(len(own)))


def test_no_conversations(spark):
    assert repaired_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
