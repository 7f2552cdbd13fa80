"""Zero-shot genre labelling.

A genre value is labelled with the best of a fixed label list for the
hypothesis "<genre> is a music genre.". Two scorers are offered:

* ``lexical_label`` - a built-in Spark expression that needs no model: a label
  that appears as a whole word sequence of the genre wins, ties and misses go
  to the smallest edit distance, then to the label's list position.
* ``model_labeller`` - any Python scorer (for example an NLI model run with
  ONNX Runtime) applied with ``mapInPandas`` to the distinct genre values, the
  scorer built once per task and fed Arrow batches.

Both label each distinct value once; the caller joins labels back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentence template the scorer judges for each genre value.
HYPOTHESIS = "{} is a music genre."


def word_form(text: Column) -> Column:
    """Lower-case, runs of anything but letters, digits and '&' as one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}&]+", " "))


def lexical_label(genre: Column, labels: Sequence[str]) -> Column:
    """Best label by the lexical rule; NULL for a NULL genre."""
    words = word_form(genre)
    padded = F.concat(F.lit(" "), words, F.lit(" "))
    ranked = F.array(*[
        F.struct(
            F.when(F.instr(padded, f" {label} ") > 0, F.lit(0)).otherwise(F.lit(1)).alias("miss"),
            F.levenshtein(words, F.lit(label)).alias("distance"),
            F.lit(position).alias("position"),
            F.lit(label).alias("label"),
        )
        for position, label in enumerate(labels)
    ])
    return F.when(genre.isNotNull(), F.array_min(ranked).getField("label"))


Scorer = Callable[[Sequence[str], Sequence[str]], Sequence[str | None]]


def model_labeller(values: DataFrame, column: str, labels: Sequence[str],
                   make_scorer: Callable[[], Scorer], out: str = "predicted_genre") -> DataFrame:
    """Label ``values[column]`` with a Python scorer, batch by batch.

    ``make_scorer()`` runs once per task (load a model there); the scorer gets
    a list of hypothesis sentences and the labels and returns one label (or
    None) per sentence. A failing batch falls back to one value at a time, and
    a value whose scoring fails gets NULL, so one bad value never stops the job.
    """
    label_list = list(labels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = make_scorer()
        for batch in batches:
            texts = [HYPOTHESIS.format(v) for v in batch[column]]
            try:
                predicted = list(scorer(texts, label_list))
            except Exception:
                predicted = []
                for text in texts:
                    try:
                        predicted.append(scorer([text], label_list)[0])
                    except Exception:
                        predicted.append(None)
            predicted = [p if p in label_list else None for p in predicted]
            yield pd.DataFrame({column: batch[column], out: pd.Series(predicted, dtype="object")})

    schema = f"`{column}` STRING, `{out}` STRING"
    return values.select(column).mapInPandas(run, schema)
