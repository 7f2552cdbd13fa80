"""Rule-based quality filter whose limits follow the corpus.

A few fixed rules catch texts that are junk anywhere. All other limits are fences
around the median of a measure among documents of the same language and source,
read from quantile sketches. The upper fence follows the spread below the median and
the lower one the spread above it, so junk on one side cannot widen its own limit
unless it is half of a source. Sketches merge, so a source with few documents takes
the limits of its language, and a rare language those of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import materialize

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEAST_DOCUMENTS = 200
FENCE = 5.0
# Measures with the deviation from the quartiles that is never held against a text.
TOLERANCE = {"symbol_share": 0.05, "word_length": 1.0, "duplicate_line_share": 0.5}
_BLANK = r"\x20\x09-\x0D"


def _hash_next(column: str, distance: int) -> Column:
    """Hashes of each array element together with the one ``distance`` after it."""
    rest = F.slice(column, F.lit(distance + 1), F.size(column))
    return F.zip_with(column, rest, lambda a, b: F.xxhash64(a, b))


def _repeated_words(rows: DataFrame) -> tuple[DataFrame, Column]:
    """How many of ``_words`` lie in windows found twice or more in the text."""
    rows = rows.withColumn("_h", F.transform("_words", lambda word: F.xxhash64(word)))
    for distance in (1, 2, 4):  # windows of 2, 4 and 8 words
        rows = rows.withColumn("_h", _hash_next("_h", distance))
    rows = rows.withColumn("_h", F.slice("_h", F.lit(1), F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))))
    # Only texts in which some window repeats go on: equal windows lie side by side once sorted.
    by_hash = F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_s", F.when(F.size(F.array_distinct("_h")) < F.size("_h"), by_hash))

    def repeats(x: Column, i: Column) -> Column:
        return F.coalesce(F.get("_s", i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get("_s", i + 1)["h"] == x["h"], F.lit(False))

    rows = rows.withColumn("_at", F.sort_array(F.transform(F.filter("_s", repeats), lambda x: x["i"])))
    rest = F.slice("_at", F.lit(2), F.size("_at"))
    gaps = F.zip_with("_at", rest, lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return rows, F.coalesce(F.aggregate(gaps, F.lit(0), lambda total, n: total + n), F.lit(0))


def measured(docs: DataFrame, repeats: bool = True) -> DataFrame:
    """``docs`` with a struct ``_measures`` of counts over each whole text, without
    ``n_repeat_words``, the costliest, if ``repeats`` is false."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("*", F.regexp_extract_all(text, F.lit(f"[^{_BLANK}]+"), F.lit(0)).alias("_words"))
    rows = rows.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_BLANK}]")))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.char_length(F.regexp_replace(text, f"[{_BLANK}]+", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
    }
    if repeats:
        rows, counts["n_repeat_words"] = _repeated_words(rows)
    measures = F.struct(*[value.cast("long").alias(name) for name, value in counts.items()])
    # As a generated column the counts are computed once, not again in each condition on them.
    return rows.select(*docs.columns, F.explode(F.array(measures)).alias("_measures"))


def _rates() -> dict[str, Column]:
    m = F.col("_measures")
    return {
        "symbol_share": F.try_divide(m["n_symbols"], m["word_chars"]),
        "word_length": F.try_divide(m["word_chars"], m["n_words"]),
        "duplicate_line_share": F.try_divide(m["n_dup_lines"], m["n_lines"]),
    }


def adaptive_limits(docs: DataFrame) -> DataFrame:
    """``lang``, ``source`` and a struct ``limits`` with the lowest and highest
    accepted value of each measure."""
    rates = measured(docs, repeats=False).where("_measures.n_words > 0").select("lang", "source", *[v.alias(k) for k, v in _rates().items()])
    sketch = [F.kll_sketch_agg_double(name).alias(name) for name in TOLERANCE]
    merge = [F.kll_merge_agg_double(name).alias(name) for name in TOLERANCE]
    by_source = materialize(rates.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketch), "quantiles")
    by_lang = by_source.groupBy("lang").agg(F.sum("n").alias("n"), *merge)
    overall = by_source.agg(F.sum("n").alias("n"), *merge)

    def level(table: DataFrame, name: str) -> DataFrame:
        return table.select(*[c for c in ("lang", "source") if c in table.columns], F.struct("n", *TOLERANCE).alias(name))

    joined = level(by_source, "_own").alias("s").join(level(by_lang, "_lang").alias("l"), F.expr("s.lang <=> l.lang"))
    joined = joined.select("s.*", "_lang").crossJoin(F.broadcast(level(overall, "_all")))  # one row
    enough = lambda name: F.col(f"{name}.n") >= LEAST_DOCUMENTS
    chosen = F.when(enough("_own"), F.col("_own")).when(enough("_lang"), F.col("_lang")).otherwise(F.col("_all"))
    limits = []
    for name, tolerance in TOLERANCE.items():
        low, middle, high = (F.kll_sketch_get_quantile_double(F.col("_chosen")[name], F.lit(q)) for q in (0.25, 0.5, 0.75))

        def reach(spread: Column) -> Column:  # from the median over its quartile to the fence
            return spread + F.greatest(2 * FENCE * spread, F.lit(tolerance))

        limits += [(middle - reach(high - middle)).alias(f"least_{name}"), (middle + reach(middle - low)).alias(f"most_{name}")]
    return joined.select("lang", "source", chosen.alias("_chosen")).select("lang", "source", F.struct(*limits).alias("limits"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``quality``: the counts of ``measured``, ``base_failed``
    and ``kept``.

    ``base_failed`` holds for texts of fewer than 20 words (so for null and empty
    ones) and where more than 30 % of the words lie in repeated windows. ``kept``
    also needs every measure within the limits of the text's language and source.
    Null languages and sources are groups of their own; rows are judged one by
    one, so repeated rows get equal verdicts. A column named ``quality`` is
    replaced; others pass through.
    """
    docs = docs.drop("quality")
    limits = materialize(adaptive_limits(docs), "limits").select(F.struct("lang", "source").alias("_of"), F.col("limits").alias("_limits"))
    rows = measured(docs).join(limits, F.struct("lang", "source").eqNullSafe(F.col("_of")), "left")
    m = F.col("_measures")
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])
    within = F.lit(True)
    for name, rate in _rates().items():
        within &= rate.between(F.col("_limits")[f"least_{name}"], F.col("_limits")[f"most_{name}"])
    verdict = F.struct("_measures.*", failed.alias("base_failed"), (~failed & F.coalesce(within, F.lit(False))).alias("kept"))
    return rows.select(*docs.columns, verdict.alias("quality"))
