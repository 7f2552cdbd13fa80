"""Document quality by co-training of two classifiers.

One classifier sees only the words of a document, the other only what is known
about the page: language, source, length, lines and punctuation. Starting from a few
labelled documents, each round lets either classifier score all documents and hand
some of those it is surest of, good and poor, to the other one with its labels. They are
drawn from the surest half of either kind: the very surest are odd documents that teach
little. The calibrated votes of both together score all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.arrays import text_slices, word_hashes
from encore.session import materialize

LABELLED_ROWS = 10_000  # of more labels, about so many are learned from
ROUNDS = 3
PER_ROUND = 300  # documents that a classifier hands over in a round
SUREST = 0.5  # share of the documents taken for good, and for poor, that these are drawn from
WORD_BINS = 128
VALUE_BINS = 16
KEEP_FROM = 0.2


def word_view(texts: pa.Array) -> np.ndarray:
    """Word frequencies in hashed bins and measures of repetition and spelling."""
    out = []
    for part in text_slices(texts):
        words, counts = word_hashes(part)
        row = np.repeat(np.arange(len(counts)), counts)
        n = np.maximum(counts, 1)
        bins = np.zeros((len(counts), WORD_BINS))
        np.add.at(bins.reshape(-1), row * WORD_BINS + (words % np.uint64(WORD_BINS)).astype(np.int64), 1.0)
        again = np.bincount(row[1:][(words[1:] == words[:-1]) & (row[1:] == row[:-1])], minlength=len(counts))
        pairs = np.lexsort((words, row))
        first = np.ones(len(words), bool)
        first[1:] = (words[pairs][1:] != words[pairs][:-1]) | (row[1:] != row[:-1])
        distinct = np.bincount(row[first], minlength=len(counts))
        chars = np.maximum(pc.fill_null(pc.utf8_length(part), 0).to_numpy(zero_copy_only=False), 1)
        share = lambda pattern: pc.fill_null(pc.count_substring_regex(part, pattern), 0).to_numpy(zero_copy_only=False) / chars
        dense = [again / n, distinct / np.sqrt(n) / 10, distinct / n, share(r"\p{Lu}"), chars / n / 10]
        out.append(np.column_stack([np.sqrt(bins / n[:, None]), *dense]))
    return np.concatenate(out) if out else np.empty((0, WORD_BINS + 5))


def page_view(texts: pa.Array, *values: pa.Array) -> np.ndarray:
    """Length, lines and punctuation, and ``values`` such as language and source in hashed bins."""
    number = lambda found: pc.fill_null(found, 0).to_numpy(zero_copy_only=False).astype(float)
    chars, size = number(pc.utf8_length(texts)), number(pc.binary_length(texts))
    lines = number(pc.count_substring(texts, "\n")) + 1
    columns = [np.log1p(chars) / 10, np.log1p(lines), np.log1p(chars / lines) / 5, size / np.maximum(chars, 1), chars < 200]
    signs = lambda pattern: number(pc.count_substring_regex(texts, pattern))
    columns.append(signs(r"[.!?]\s*(?:\n|\z)") / lines)  # lines that end like a sentence
    columns += [np.sqrt(signs(pattern) / np.maximum(chars, 1)) for pattern in (r"[.,;:]", r"[!?]", r"[|<>/]", r"[#*$%&]", r"\d")]
    for column in values:
        bins = word_hashes(column.cast(pa.string()))
        hashed = np.zeros((len(column), VALUE_BINS))
        some = np.flatnonzero(bins[1] > 0)
        first = (np.cumsum(bins[1]) - bins[1])[some]
        hashed[some, (bins[0][first] % np.uint64(VALUE_BINS)).astype(np.int64)] = 1
        columns.append(hashed)
    return np.column_stack(columns)


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 10.0) -> np.ndarray:
    """Weights, the constant last, of a penalised logistic regression (Newton steps)."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + ridge * weights
        weights -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), slope)
    return weights


def log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(features @ weights[:-1] + weights[-1], -15, 15)


Handed = tuple[Sequence[np.ndarray], np.ndarray]  # both views of some documents, and their labels


class Scale(NamedTuple):
    """Brings the features of a view to a common range, and odd values to its ends."""

    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray) -> Scale:
        return cls(features.mean(axis=0), np.maximum(features.std(axis=0), 0.05))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -3, 3)


def co_train(views: Sequence[np.ndarray], labels: np.ndarray, surest: Callable[[list[np.ndarray]], list[Handed]], rounds: int = ROUNDS):
    """Weights of the classifier of each of two views, and of their combination.

    ``surest`` finds the documents that each of the given classifiers is surest of. A
    third of the labelled rows of either kind only serves to calibrate and combine the two.
    """
    held = np.zeros(len(labels), bool)
    for kind in (0, 1):
        held[np.flatnonzero(labels == kind)[::3]] = True
    seen = [[(view[~held], labels[~held])] for view in views]
    fit = lambda: [fit_logistic(*map(np.concatenate, zip(*rows))) for rows in seen]
    models = fit()
    for _ in range(rounds):
        for giver, (found, given) in enumerate(surest(models)):
            taker = 1 - giver
            seen[taker].append((found[taker], given))
        models = fit()
    votes = np.column_stack([log_odds(view[held], model) for view, model in zip(views, models)])
    return models, fit_logistic(votes, labels[held], 1.0)


def _drawn(share: float, *key) -> Column:
    """Whether a document is in a draw of a ``share`` of all: by a hash, so that every task
    picks its own and no more than the draw is ever passed on."""
    return F.pmod(F.xxhash64("doc_id", *map(F.lit, key)), F.lit(1 << 40)) < F.lit(int(min(share, 1.0) * (1 << 40)))


def _matrix(values: pa.Array) -> np.ndarray:
    """A list column, all of one length, as rows of a matrix."""
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1).astype(float)


def _surest(pool: DataFrame, scales: Sequence[Scale], good: float) -> Callable[[list[np.ndarray]], list[Handed]]:
    """The search of ``co_train`` in ``pool`` (``doc_id``, ``words``, ``page``), a table of any
    size, when a share of ``good`` documents is expected in it. About ``PER_ROUND`` reach
    the driver from each classifier."""
    kinds = {1: max(1, round(PER_ROUND * good)), 0: max(1, PER_ROUND - round(PER_ROUND * good))}
    drawn: list[set] = [set(), set()]

    def search(models: list[np.ndarray]) -> list[Handed]:
        @F.arrow_udf("words_odds double, page_odds double")
        def votes(*views: pa.Array) -> pa.Array:
            odds = [pa.array(log_odds(scale(_matrix(view)), model)) for view, scale, model in zip(views, scales, models)]
            return pa.StructArray.from_arrays(odds, ["words_odds", "page_odds"])

        odds = materialize(pool.select("doc_id", votes("words", "page").alias("v")).select("doc_id", "v.*"), "quality_votes")
        shares = {0: (1 - good) * SUREST, 1: good * SUREST}
        edges = [F.percentile_approx(c, [shares[0], 1 - shares[1]]).alias(c) for c in odds.columns[1:]]
        found = odds.agg(F.count("*").alias("n"), *edges).first()
        chosen: list[dict] = []
        for column, before in zip(odds.columns[1:], drawn):
            poor, well = found[column] or (0.0, 0.0)
            own = {}
            for label, sure in ((0, F.col(column) <= poor), (1, F.col(column) >= well)):
                share = kinds[label] / max(1, shares[label] * found.n)
                draw = odds.where(sure & _drawn(share, column, len(before))).select("doc_id").collect()
                new = sorted({row.doc_id for row in draw} - before - own.keys())
                own.update(dict.fromkeys(new, label))
            before.update(own)
            chosen.append(own)
        ids = pool.sparkSession.createDataFrame([(i,) for i in {**chosen[0], **chosen[1]}], pool.select("doc_id").schema)
        rows = pool.join(F.broadcast(ids), "doc_id").toPandas().drop_duplicates("doc_id").sort_values("doc_id")
        handed = []
        for labels in chosen:
            own = rows[rows["doc_id"].isin(list(labels))]
            views = [scale(np.array(own[v].tolist(), float).reshape(-1, len(scale.mean))) for v, scale in zip(("words", "page"), scales)]
            handed.append((views, own["doc_id"].map(labels).to_numpy(float)))
        return handed

    return search


def quality_scores(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ("lang", "source"), rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with ``quality_score``, the probability of good quality.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null rows are ignored). About
    ``LABELLED_ROWS`` labelled documents are learned from at most, chosen by a hash of
    ``doc_id``; the classifiers search all others for documents to hand to each other. Null texts
    count as empty, null metadata as unknown; repeated rows get equal scores. With
    fewer than three labels of either kind nothing can be learned and every score
    is 1. A column named ``quality_score`` is replaced.
    """
    docs = docs.drop("quality_score")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("_quality"))

    @F.arrow_udf("struct<words: array<float>, page: array<float>>")
    def both_views(texts: pa.Array, *values: pa.Array) -> pa.Array:
        views = [pa.array(list(v.astype(np.float32)), pa.list_(pa.float32())) for v in (word_view(texts), page_view(texts, *values))]
        return pa.StructArray.from_arrays(views, ["words", "page"])

    inputs = ["text", *metadata]
    views = docs.where("doc_id is not null").select("doc_id", both_views(*inputs).alias("v")).select("doc_id", "v.*")
    views = materialize(views.join(known, "doc_id", "left"), "quality_views")
    labelled = views.where("_quality is not null")
    sample = labelled.where(_drawn(LABELLED_ROWS / max(1, labelled.count()), "sample"))
    rows = sample.withColumn("_order", F.xxhash64("doc_id")).toPandas().drop_duplicates("doc_id").sort_values(["_order", "doc_id"])
    target = rows["_quality"].to_numpy(float)
    if min((target == 0).sum(), (target == 1).sum()) < 3:
        return docs.withColumn("quality_score", F.lit(1.0))
    known_views = [np.stack(rows[v]).astype(float) for v in ("words", "page")]
    scales = [Scale.of(view) for view in known_views]
    surest = _surest(views.where("_quality is null").drop("_quality"), scales, target.mean())
    models, combined = co_train([scale(view) for scale, view in zip(scales, known_views)], target, surest, rounds)

    @F.arrow_udf("double")
    def score(texts: pa.Array, *values: pa.Array) -> pa.Array:
        both = zip((word_view(texts), page_view(texts, *values)), scales, models)
        votes = np.column_stack([log_odds(scale(view), model) for view, scale, model in both])
        return pa.array(1 / (1 + np.exp(-log_odds(votes, combined))))

    return docs.withColumn("quality_score", score(*inputs))
