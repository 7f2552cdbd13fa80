"""Stretches of a text that repeat the same few words over and over.

A run has a smallest period ``q`` (words ``q`` apart are the same), at least four
periods and six words, and no neighbouring word extends it.

Words are followed along diagonals: where the words before and at a place occurred
``q`` words earlier, the match of lag ``q`` grows by one, and a lag that ends after
enough matches is a run. To keep diagonals sparse in texts that hold little but
repetition, each octave of lags (``g`` to ``2g - 1``) looks for its earlier
occurrences with the last ``3g`` words instead of one. A run of such a period has
that many matches in any case, and its period is then the lag of the *nearest*
occurrence: a nearer one would give the run a smaller period. So each word follows
one lag an octave, and the work grows with ``n log n`` for any text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.llm.arrays import mix

MIN_WORDS = 6
MIN_PERIODS = 4
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _nearest_lags(windows: np.ndarray) -> np.ndarray:
    """For each window, how far back the same one was last seen (0: never)."""
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    lags = np.zeros(len(windows), np.int64)
    lags[order[1:][same]] = (order[1:] - order[:-1])[same]
    return lags


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and period of all runs, by start and period. ``words`` holds a
    64-bit hash for each word."""
    n = len(words)
    found = []
    once, g = words, 1  # ``once`` has a hash for each stretch of g words
    while MIN_PERIODS * g <= n and n >= MIN_WORDS:
        windows = mix(mix(once[: n - 3 * g + 1] + np.uint64(1)) + once[g : n - 2 * g + 1]) + once[2 * g :]
        lags = _nearest_lags(windows)
        lags[(lags < g) | (lags >= 2 * g)] = 0
        if lags.any():
            first = np.flatnonzero(np.diff(lags, prepend=0))
            period = lags[first]
            matches = np.diff(first, append=len(lags)) + 3 * g - 1
            run = (period > 0) & (matches + period >= np.maximum(MIN_WORDS, MIN_PERIODS * period))
            found.append(np.column_stack([first - period, matches + period, period])[run])
        once = mix(mix(once[:-g] + np.uint64(2)) + once[g:])
        g *= 2
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(text: Column) -> Column:
    """``runs`` (``start``, ``length`` and ``period`` in words, by start and period) of
    each whole text, and ``collapsed``: its words without the repeats, joined by spaces.

    Words are runs of characters other than space and 0x09-0x0D, compared as they are.
    Of each run, ``collapsed`` keeps the first period. A text without words, also a
    null one, has no runs and an empty ``collapsed``.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def described(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for value in texts.cast(pa.large_binary()):
            words = (value.as_py() or b"").split()  # of bytes, split takes just these six characters as space
            rows = periodic_runs(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)).tolist()
            if rows:
                kept = np.ones(len(words), bool)
                for start, length, period in rows:
                    kept[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            runs.append([dict(zip(("start", "length", "period"), row)) for row in rows])
            collapsed.append(b" ".join(words))
        return pa.StructArray.from_arrays([pa.array(runs, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return described(text)
