"""Removal of benchmark passages from a corpus.

Every run of ``WINDOW`` benchmark words is a window. The longest word of a window
is its anchor: words of a document are looked up among the anchors, which rules
out nearly all of them, and the words around each find are compared with the
window itself.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
WINDOWS_AT_ONCE = 1_000_000
# Runs of ASCII letters and digits and of all characters beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))


def _lowered(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def benchmark_windows(items: DataFrame) -> DataFrame:
    """All windows of ``items`` (``item_id``, ``text``): the ``window`` text, its
    ``length`` in words, its ``anchor`` word and the anchor's position in it."""
    words = items.select(F.col("item_id").cast("string").alias("item"), _words(_lowered(F.col("text"))).alias("words"))
    last = F.greatest(F.size("words") - (WINDOW - 1), F.lit(1))
    runs = words.where(F.size("words") > 0).select("item", F.explode(F.transform(F.sequence(F.lit(1), last), lambda i: F.slice("words", i, WINDOW))).alias("run"))
    longest = F.array_max(F.transform("run", lambda word, i: F.struct(F.length(word).alias("n"), (-i).alias("i"), word.alias("word"))))
    return runs.withColumn("longest", longest).select(
        "item",
        F.array_join("run", " ").alias("window"),
        F.size("run").alias("length"),
        F.lower("longest.word").alias("anchor"),
        (-F.col("longest.i")).alias("anchor_at"),
    )


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without ``text`` but with ``n_words``, ``spans`` (start and length in
    words of every benchmark window found, sorted) and ``items`` (their ids as
    sorted strings).

    A null or empty text has no words and no hits; an item without words is never
    found, and one without an id is found but not listed. Repeated rows are
    searched one by one, and columns named like the new ones are replaced. Windows are looked up in broadcast sets of at most
    ``WINDOWS_AT_ONCE``; a larger benchmark is searched for set by set.
    """
    windows = benchmark_windows(items)
    sets = 1 + windows.count() // WINDOWS_AT_ONCE
    others = [c for c in docs.columns if c not in ("text", "n_words", "spans", "items")]
    rows = docs.select(F.struct(*others, F.monotonically_increasing_id().alias("_row")).alias("_doc"), _words(F.col("text")).alias("_words"))
    each_word = rows.select("_doc", "_words", F.posexplode_outer("_words").alias("_at", "_word"))
    found = None
    for i in range(sets):
        part = F.broadcast(windows.where(F.pmod(F.xxhash64("window"), F.lit(sets)) == i))
        near = each_word.join(part, F.lower("_word") == F.col("anchor"), "left").where("_at is null or _at = 0 or anchor is not null")
        start = F.col("_at") - F.col("anchor_at")
        same = _lowered(F.array_join(F.slice("_words", F.greatest(start, F.lit(0)) + 1, F.col("length")), " ")) == F.col("window")
        hit = F.when((start >= 0) & same, F.struct(start.alias("start"), F.col("length")))
        checked = near.select("_doc", F.size("_words").alias("n_words"), "_at", "item", hit.alias("hit"))
        checked = checked.where("_at is null or _at = 0 or hit is not null")
        found = checked if found is None else found.unionAll(checked)
    return (
        found.groupBy("_doc._row")
        .agg(
            F.first("_doc").alias("_doc"),
            F.first("n_words").cast("long").alias("n_words"),
            F.sort_array(F.collect_set("hit")).alias("spans"),
            F.sort_array(F.collect_set(F.when(F.col("hit").isNotNull(), F.col("item")))).alias("items"),
        )
        .select(*[F.col("_doc")[c].alias(c) for c in others], "n_words", "spans", "items")
    )


def words_in_spans(spans: Column) -> Column:
    """How many words lie in sorted spans, those in several counted once."""
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(total: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(end - F.greatest(total["end"], span["start"]), F.lit(0))
        return F.struct(F.greatest(total["end"], end).alias("end"), (total["n"] + new).alias("n"))

    return F.aggregate(spans, nothing, add, lambda total: total["n"]).cast("long")
