"""Periodic runs of words: stretches that repeat themselves, found by seeding and extending diagonals.

A run of period q is a stretch in which words q apart are equal. On the diagonal of lag q it shows
as a line of matches at least as long as the guaranteed overlap: ``max(least_words - q, q)``. Any
such line holds a whole block of half that length that starts at a multiple of its length. So

1. grams of the length that all lags of a class guarantee are indexed: equal grams get equal
   numbers, and grams of double length are numbered from pairs of shorter ones;
2. each aligned block is paired with the equal grams of the same text within the class's lags;
3. pairs are ordered by lag. A block that the line of the block before it on that lag already covers
   isn't extended again; only the first and last block of each line are, by less than a block.

Longer lags use longer grams, of which a text has fewer aligned ones, so a text of n words gives at
most about n pairs a class and n log n in all, even if it repeats one word throughout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# A run has at least so many words, and at least two periods.
LEAST_WORDS = 12

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])
FOUND_DDL = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def joined_grams(grams: np.ndarray, step: int) -> np.ndarray:
    """Numbers of the grams made of each gram and the one ``step`` places on."""
    n = len(grams) - step
    if n <= 0:
        return np.empty(0, np.int64)
    return np.unique(grams[:n] * (int(grams.max()) + 1) + grams[step:], return_inverse=True)[1]


def seeds(grams: np.ndarray, block: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """``lag, place`` of equal grams from ``least`` to ``most`` apart, the first one on a multiple of
    ``block``; ordered by lag, then place."""
    wide = len(grams) + most + 1
    # places of equal grams stand together, in order
    index = np.sort(grams * wide + np.arange(len(grams)))
    at = np.arange(0, len(grams), block)
    key = grams[at] * wide + at
    low, high = np.searchsorted(index, key + least), np.searchsorted(index, key + most, side="right")
    n = high - low
    place = np.repeat(at, n)
    other = index[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)] % wide
    order = np.lexsort((place, other - place))
    return (other - place)[order], place[order]


def extended(levels: list[tuple[int, np.ndarray]], at: np.ndarray, lag: np.ndarray, way: int) -> np.ndarray:
    """``at`` moved on (``way`` 1) or back (-1) while the words there and ``lag`` places on agree.

    ``levels`` holds grams by length, the longest first; matches end within twice the longest.
    """
    for size, grams in levels:
        for _ in range(2 if size == 1 else 1):
            left = at if way > 0 else at - size
            inside = (left >= 0) & (left + lag < len(grams))
            left = np.where(inside, left, 0)
            right = np.where(inside, left + lag, 0)
            at = at + way * size * (inside & (grams[left] == grams[right]))
    return at


def find_runs(words: list[str], least_words: int = LEAST_WORDS) -> np.ndarray:
    """``start, length, period`` of every run, by start, then period.

    A run has ``least_words`` words or more, spans two periods or more, has no smaller period, and
    can't be made longer on either side.
    """
    if least_words < 10:
        raise ValueError("runs of fewer than 10 words guarantee too short an overlap")
    n = len(words)
    numbers: dict[str, int] = {}
    single = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    grams, block, least, found = joined_grams(joined_grams(single, 1), 1), 3, 1, []
    levels = [(1, single)]
    # a lag of 2 * block - 1 or more guarantees an overlap that holds an aligned block
    while len(grams) and grams.max() + 1 < len(grams):
        most = 4 * block - 2
        lag, place = seeds(grams, block, least, most)
        if len(lag):
            covered = np.zeros(len(lag), bool)
            covered[1:] = (lag[1:] == lag[:-1]) & (place[1:] == place[:-1] + block)
            first = np.flatnonzero(~covered)
            last = np.append(first[1:], len(lag)) - 1
            start = extended(levels, place[first], lag[first], -1)
            end = extended(levels, place[last] + block, lag[first], 1) + lag[first]
            long = end - start >= np.maximum(least_words, 2 * lag[first])
            found.append(np.stack([start, end - start, lag[first]], axis=1)[long])
        levels.insert(0, (block, grams))
        grams, block, least = joined_grams(grams, block), 2 * block, most + 1
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    # a stretch also shows at multiples of its period, and as exactly the same stretch
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    repeated = np.zeros(len(runs), bool)
    repeated[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~repeated]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[str], runs: np.ndarray) -> str:
    """The text with each run cut to its first period, words joined by one space."""
    if not len(runs):
        return " ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return " ".join(words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0))


def mark_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Each row as struct ``doc``, beside struct ``periodic``: ``n_words, runs, collapsed``.

    ``runs`` lists every run's ``start`` (word number from 0), ``length`` and ``period``; ``collapsed``
    is the text without what a run repeats after its first period. Words are runs without ASCII white
    space. NULL and empty texts have no runs and collapse to an empty text. Rows are worked on each by
    itself, so repeated rows agree, other columns may have any name, and an empty table gives an empty
    one.
    """
    def mark(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            words = WORD.findall(text or "")
            runs = find_runs(words, least_words)
            rows.append((len(words), [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()],
                         collapse(words, runs)))
        parts = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(p, f.type) for p, f in zip(parts, FOUND)], fields=list(FOUND))

    def marked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # long texts in small portions, as their words take many times the text's memory
            yield pa.concat_arrays([mark(texts[at:at + 64]) for at in range(0, len(texts), 64)] or [mark(texts)])

    find = F.arrow_udf(marked, FOUND_DDL)
    return docs.select(F.struct("*").alias("doc"), find(F.col("text").cast("string")).alias("periodic"))
