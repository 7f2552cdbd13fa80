"""Toxicity scores: boosted trees over a few dense features of each text.

The features are densities of lexicon words, of lexicon words near a second person
pronoun, of capitals, punctuation and obfuscated words. The lexicon itself is
learned: words and word beginnings that are far more frequent in toxic documents.
Lexicon, trees and the isotonic calibration of their scores are fitted on separate
parts of a bounded sample of labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import materialize

SAMPLE_ROWS = 20_000
LEXICON_TERMS = 3_000
LEAST_RATIO = 4.0
STRONG = math.log(20)
TREES = 20
DEPTH = 4
NEAR = 5
BEGINNINGS = (4, 5, 6)
_WORD = re.compile(r"[^\W\d_]+")
_OBFUSCATED = re.compile(r"[^\W\d_][\d@$*#]+[^\W\d_]")
# Second person pronouns in English, German, French and Spanish.
_YOU = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti usted ustedes vosotros".split())


def toxic_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Words, and word beginnings marked with ``*``, with the logarithm of how much
    more frequent they are in toxic documents (``text``, ``toxic``)."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]+"), F.lit(0)))
    starts = [F.transform(words, lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in BEGINNINGS]
    terms = labelled.select("toxic", F.explode(F.array_distinct(F.concat(words, *starts))).alias("term"))
    toxic, other = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    all_toxic, all_other = labelled.agg(F.coalesce(toxic, F.lit(0)), F.coalesce(other, F.lit(0))).first()
    ratio = ((F.col("toxic") + 0.5) / (all_toxic + 1)) / ((F.col("other") + 0.5) / (all_other + 1))
    found = terms.groupBy("term").agg(toxic.alias("toxic"), other.alias("other")).where(F.col("toxic") >= max(3, all_toxic / 200))
    found = found.withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
    best = found.orderBy(F.desc(F.col("toxic") * F.log("ratio")), "term").limit(LEXICON_TERMS)
    return {row.term: math.log(row.ratio) for row in best.collect()}


def _features(text: str, weights: dict[str, float], lexicon: dict[str, float]) -> list[float]:
    words = _WORD.findall(text.lower())
    hits, strong, near, total, found = [], 0, 0, 0.0, set()
    for i, word in enumerate(words):
        weight = weights.get(word)
        if weight is None:
            weight = max([lexicon.get(word, 0.0), *(lexicon.get(word[:n] + "*", 0.0) for n in BEGINNINGS)])
            if len(weights) < 500_000:
                weights[word] = weight
        if weight:
            hits.append(i)
            total += weight
            if weight >= STRONG:
                strong += 1
                found.add(word)
    for i in hits:
        near += not _YOU.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1])
    n, chars = len(words) or 1, len(text) or 1
    capitals = sum(map(str.isupper, words_as_written := text.split()))
    marks = Counter(text)
    return [
        total / n,
        strong / n,
        len(hits) / n,
        math.log1p(strong),
        math.log1p(len(found)),
        near / n,
        capitals / (len(words_as_written) or 1),
        (marks["!"] + marks["?"]) / chars,
        sum(marks[c] for c in ".,;:-\"'()") / chars,
        len(_OBFUSCATED.findall(text)) / n,
        math.log1p(len(words)),
    ]


def toxicity_features(text: Column, lexicon: dict[str, float]) -> Column:
    """The dense features of each whole text, as a vector; of an empty one for null."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        weights: dict[str, float] = {}
        return pa.array([_features(value.as_py() or "", weights, lexicon) for value in texts], pa.list_(pa.float64()))

    return array_to_vector(features(text))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without ``text`` but with ``score``, the probability that a document
    is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored); at most
    ``SAMPLE_ROWS`` of them, chosen by a hash of the id, are used. Only the text
    enters a score: null and empty texts get that of a text without words, and
    repeated rows equal scores. Without labels of both kinds every score is the
    share of toxic labels, or 0. A column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    chosen = known.orderBy(order, "doc_id").limit(SAMPLE_ROWS).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(8)))
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    others = [c for c in docs.columns if c != "text"]
    kinds = {(row.part > 5, row.toxic) for row in sample.select("part", "toxic").distinct().collect() if row.part > 2}
    if len(kinds) < 4:
        share = sample.agg(F.avg("toxic")).first()[0] or 0.0
        return docs.select(*others, F.lit(float(share)).alias("score"))
    lexicon = toxic_lexicon(sample.where("part <= 2"))
    fitted = materialize(sample.select("part", "toxic", toxicity_features(F.col("text"), lexicon).alias("_features")), "features")
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, seed=1)
    trees = trees.setProbabilityCol("_probability").setRawPredictionCol("_raw").setPredictionCol("_predicted")
    model = trees.fit(fitted.where("part between 3 and 5").coalesce(4))
    raw = vector_to_array("_probability")[1].alias("_p")
    curve = IsotonicRegression(featuresCol="_p", labelCol="toxic", predictionCol="score")
    calibrated = curve.fit(model.transform(fitted.where("part > 5")).select(raw, F.col("toxic").cast("double").alias("toxic")))
    scored = model.transform(docs.select(F.struct(*others).alias("_doc"), toxicity_features(F.col("text"), lexicon).alias("_features")))
    return calibrated.transform(scored.select("_doc", raw)).select(*[F.col("_doc")[c].alias(c) for c in others], "score")
