"""Licence notices in documents.

Every window of ``WINDOW`` words gets a MinHash signature of its word pairs, and so
does the window of each known notice that holds its first deciding phrase.
Signatures are compared in bands of few rows, so equal windows always collide. The
words around a collision are then compared with the whole notice by exact
containment of its word pairs, and must hold all its deciding phrases. Punctuation
at the edges of words is ignored throughout.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.arrays import mix, text_slices, word_hashes
from encore.llm.license_notices import Notice, known_notices

WINDOW = 4
BANDS = 6
ROWS = 2
LEAST_CONTAINED = 0.8
NOTICES = known_notices(WINDOW)


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(mix(words[:-1]) + words[1:])


def _band_keys(pairs: np.ndarray) -> np.ndarray:
    """One column of band keys for each window of ``WINDOW`` words."""
    n = max(0, len(pairs) - WINDOW + 2)
    keys = np.zeros((BANDS, n), np.uint64)
    for band in range(BANDS if n else 0):
        for row in range(ROWS):
            drawn = mix(pairs ^ mix(np.full(1, band * ROWS + row + 1, np.uint64)))
            least = drawn[:n]
            for i in range(1, WINDOW - 1):
                least = np.minimum(least, drawn[i : n + i])
            keys[band] = mix(keys[band] + least + np.uint64(band))
    return keys


class _Template:
    """A notice as word hashes: its word pairs, its deciding phrases, and where its
    indexed window and its first deciding phrase begin."""

    def __init__(self, words: np.ndarray, phrases: list[bytes]):
        self.words = words
        self.length = len(words)
        self.phrases = phrases
        self.decides = words.tobytes().index(phrases[0]) // 8
        self.window = max(0, self.decides + len(phrases[0]) // 8 - WINDOW)
        self.weight = sum(map(len, phrases)) // 8

    @cached_property
    def pairs(self) -> np.ndarray:
        return np.unique(_pairs(self.words))


@lru_cache(maxsize=4)
def _templates(notices: tuple[Notice, ...]) -> tuple[np.ndarray, np.ndarray, list[_Template], np.ndarray, np.ndarray]:
    """Sorted band keys of all notices, the notice of each, the notices, and the last
    word of each one's first deciding phrase with its distance from the window."""
    words, counts = word_hashes(pa.array([n.text for n in notices], pa.string()), trim=True)
    spelled = sorted({phrase for n in notices for phrase in n.deciding})
    hashes, sizes = word_hashes(pa.array(spelled, pa.string()), trim=True)
    phrases = {p: part.tobytes() for p, part in zip(spelled, np.split(hashes, np.cumsum(sizes)[:-1]))}
    texts = np.split(words, np.cumsum(counts)[:-1])
    templates = [_Template(text, [phrases[p] for p in n.deciding]) for n, text in zip(notices, texts)]
    windows = np.cumsum(counts) - counts + np.array([t.window for t in templates])
    keys = _band_keys(_pairs(words))[:, windows].reshape(-1)
    owner = np.tile(np.arange(len(notices)), BANDS)
    order = np.argsort(keys, kind="stable")
    ends = np.array([t.decides + len(t.phrases[0]) // 8 - 1 for t in templates])
    return keys[order], owner[order], templates, words[np.cumsum(counts) - counts + ends], ends - [t.window for t in templates]


def _matched(words: np.ndarray, at: int, template: _Template) -> tuple[int, float] | None:
    """First word and contained share of a notice whose indexed window is at ``at``."""
    start = at - template.window
    decides = start + template.decides
    if decides < 0 or words[decides : decides + len(template.phrases[0]) // 8].tobytes() != template.phrases[0]:
        return None
    slack = template.length // 10  # for words put in
    low = max(0, start - slack)
    place = words[low : start + template.length + slack]
    pairs = _pairs(place)
    hits = np.isin(pairs, template.pairs)
    contained = len(np.unique(pairs[hits])) / len(template.pairs)
    text = place.tobytes()
    if contained < LEAST_CONTAINED or not all(phrase in text for phrase in template.phrases):
        return None
    return low + int(np.argmax(hits)), contained


def find_notices(texts: pa.Array, notices: tuple[Notice, ...] = NOTICES) -> list[list[dict]]:
    """The notices in each text: licence, first word and contained share. Where the
    deciding words of several overlap, only the one with most of them counts."""
    keys, owner, templates, decisive, distance = _templates(notices)
    known, starts = np.unique(keys, return_index=True)
    starts, out = np.append(starts, len(keys)), []
    for part in text_slices(texts):
        words, counts = word_hashes(part, trim=True)
        ends = np.cumsum(counts)
        found: list[list[tuple]] = [[] for _ in range(len(counts))]
        tried = set()
        for row in _band_keys(_pairs(words)):
            near = np.minimum(np.searchsorted(known, row), len(known) - 1)
            for at in np.flatnonzero(known[near] == row).tolist():
                doc = int(np.searchsorted(ends, at, side="right"))
                first, last = int(ends[doc] - counts[doc]), int(ends[doc])
                alike = owner[starts[near[at]] : starts[near[at] + 1]]
                alike = alike[words[np.minimum(at + distance[alike], last - 1)] == decisive[alike]]
                for i in alike.tolist():
                    if (at, i) in tried:
                        continue
                    tried.add((at, i))
                    template = templates[i]
                    if match := _matched(words[first:last], at - first, template):
                        decides = at - first - template.window + template.decides
                        place = range(decides, decides + len(template.phrases[0]) // 8)
                        found[doc].append((-template.weight, -match[1] * template.length, match[0], notices[i].license, match[1], place))
        for matches in found:
            best: list[tuple] = []
            for match in sorted(matches, key=lambda m: m[:4]):
                if all(match[5].stop <= b[5].start or b[5].stop <= match[5].start for b in best):
                    best.append(match)
            out.append([{"license": b[3], "word": b[2], "contained": b[4]} for b in sorted(best, key=lambda b: (b[3], b[2]))])
    return out


def license_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``docs`` without ``text`` but with ``notices``: the licence, first word and
    contained share of each notice found in the whole text. Words of punctuation
    alone are not counted.

    Null and empty texts have none. Rows are scanned one by one, so repeated rows
    get equal results; a column named ``notices`` is replaced.
    """

    @F.arrow_udf("array<struct<license: string, word: long, contained: double>>")
    def scanned(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("license", pa.string()), ("word", pa.int64()), ("contained", pa.float64())])
        return pa.array(find_notices(texts, notices), pa.list_(kind))

    others = [c for c in docs.columns if c not in ("text", "notices")]
    return docs.select(*others, scanned("text").alias("notices"))
