"""Toxicity by a linear classifier that swapping identity terms must not move.

Texts that insult often name a group, so a plain classifier learns to mark the group's name.
Here every labelled text that names a group has a counterfactual twin in which each identity term
is swapped for another of its kind, and training penalises the squared difference between the two
scores. Weight then moves from the names to the words that insult.

A text is the set of its words and of their beginnings, so inflected forms count as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlake.llm.stored import settle

# Identity terms by kind; a term is swapped for the next of its kind.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["female", "male"], ["girls", "boys"],
    ["gay", "straight"], ["lesbian", "heterosexual"], ["transgender", "cisgender"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino"],
    ["african", "european", "american", "mexican", "chinese", "indian", "arab"],
    ["immigrants", "natives"], ["disabled", "healthy"], ["old", "young"],
]
SWAPS = {a: b for kind in IDENTITY_TERMS for a, b in zip(kind, [*kind[1:], kind[0]])}

WORD = re.compile(r"[^\W_]+")
BEGINNINGS = (4, 5, 6)
# Labelled rows of either class to learn from, chosen by a hash of their id.
MOST_ROWS = 10_000
FEATURES = 4_000
LEAST_Z = 4.0


class Model(NamedTuple):
    weights: dict[int, float]
    bias: float


def word_features(word: str) -> list[int]:
    """Hashes of a word and of its longer beginnings."""
    parts = [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)]
    return [crc32(p.encode()) for p in parts]


def features(words: set[str]) -> set[int]:
    return {f for w in words for f in word_features(w)}


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


def _examples(labelled: DataFrame) -> DataFrame:
    """``toxic``, the text's features, and those of its twin where it names a group."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                twin = {SWAPS.get(w, w) for w in words}
                rows.append((sorted(features(words)), sorted(features(twin)) if twin != words else None))
            plain, twins = zip(*rows) if rows else ([], [])
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(plain, kind), pa.array(twins, kind)], ["toxic", "plain", "twin"])

    return labelled.select(F.col("toxic").cast("int"), F.col("text").cast("string")).mapInArrow(
        read, "toxic int, plain array<long>, twin array<long>")


def _telling(examples: DataFrame, counts: dict[int, int]) -> list[int]:
    """The features whose shares in the two classes differ most surely."""
    a, b = max(1, counts.get(1, 0)), max(1, counts.get(0, 0))
    seen = examples.select("toxic", F.explode("plain").alias("f")).groupBy("f").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    pooled = (F.col("t") + F.col("c") + 1) / (a + b + 2)
    z = F.abs(F.col("t") / a - F.col("c") / b) / F.sqrt(pooled * (1 - pooled) * (1 / a + 1 / b))
    return [r["f"] for r in seen.select("f", z.alias("z")).where(F.col("z") >= LEAST_Z)
            .orderBy(F.desc("z"), "f").limit(FEATURES).collect()]


class Rows:
    """Lists of features as a sparse 0/1 matrix with a column for each of ``telling``."""

    def __init__(self, lists: pa.Array, telling: np.ndarray):
        order = np.argsort(telling)
        self.row = np.repeat(np.arange(len(lists)), pa.compute.list_value_length(lists).to_numpy())
        found = np.searchsorted(telling, lists.flatten().to_numpy(), sorter=order)
        self.col = order[found] if len(found) else found
        self.height, self.width = len(lists), len(telling)

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.col], self.height)

    def back(self, r: np.ndarray) -> np.ndarray:
        return np.bincount(self.col, r[self.row], self.width)


def fit_weights(x: Rows, own: Rows, other: Rows, toxic: np.ndarray, toxic_share: float,
                swap_penalty: float = 20.0, ridge: float = 3e-5, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with the penalty on score changes, by accelerated gradient descent.

    ``x`` holds all rows, ``own`` those that have a twin, and ``other`` the twins. ``toxic_share`` is the
    weight of all toxic rows together, whatever their number here.
    """
    width, pairs = x.width, own.height
    share = np.where(toxic == 1, toxic_share / max(1, (toxic == 1).sum()),
                     (1 - toxic_share) / max(1, (toxic == 0).sum()))
    w, bias, m, v = np.zeros(width), 0.0, np.zeros(width + 1), np.zeros(width + 1)
    for t in range(1, steps + 1):
        error = share * (1 / (1 + np.exp(-np.clip(x.times(w) + bias, -30, 30))) - toxic)
        slope = x.back(error) + ridge * w
        if pairs:
            change = (own.times(w) - other.times(w)) * swap_penalty / pairs
            slope += own.back(change) - other.back(change)
        g = np.append(slope, error.sum())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        step = 0.1 * (1 - t / (steps + 1)) * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
        w, bias = w - step[:-1], bias - step[-1]
    return w, float(bias)


def train(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS, swap_penalty: float = 20.0) -> Model:
    """Learn from the rows of ``docs`` that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    At most ``most_rows`` of either class are used, the same ones in every run. Only they are read,
    and only their telling features come to the driver. Without both classes the score is 0.
    """
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    toxic_share = marked.agg(F.avg("toxic")).first()[0]
    order = F.xxhash64("doc_id")
    chosen = marked.where("toxic = 1").orderBy(order, "doc_id").limit(most_rows).union(
        marked.where("toxic = 0").orderBy(order, "doc_id").limit(most_rows))
    # twice most_rows ids at most
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    examples = settle(_examples(labelled), "toxicity-examples")
    counts = dict(examples.groupBy("toxic").count().collect())
    if len(counts) < 2:
        return Model({}, -10.0)
    telling = _telling(examples, counts)
    listed = F.array(*map(F.lit, telling)).cast("array<long>")
    rows = examples.select("toxic", F.array_sort(F.array_intersect("plain", listed)).alias("plain"),
                           F.array_sort(F.array_intersect("twin", listed)).alias("twin")).orderBy(
                               "toxic", "plain", "twin").toArrow().combine_chunks()
    twins, columns = rows.filter(pa.compute.is_valid(rows["twin"])).combine_chunks(), np.array(telling, np.int64)
    matrix = lambda table, name: Rows(pa.concat_arrays(table[name].chunks) if table.num_rows
                                      else pa.array([], pa.list_(pa.int64())), columns)
    w, bias = fit_weights(matrix(rows, "plain"), matrix(twins, "plain"), matrix(twins, "twin"),
                          rows["toxic"].to_numpy(), toxic_share, swap_penalty)
    return Model({f: float(x) for f, x in zip(telling, w)}, bias)


def score_text(words: set[str], model: Model, known: dict[str, tuple[int, ...]]) -> float:
    """Probability that a text with these words is toxic. ``known``: each word's telling features."""
    found: set[int] = set()
    for w in words:
        own = known.get(w)
        if own is None:
            if len(known) >= 200_000:
                known.clear()
            own = known[w] = tuple(f for f in word_features(w) if f in model.weights)
        if own:
            found.update(own)
    total = model.bias + sum(model.weights[f] for f in sorted(found))
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Each row as struct ``doc``, beside its ``score`` from 0 to 1.

    Only ``text`` is read for the score. NULL and empty texts get the score of a text without
    telling words. Rows are scored each on its own, so repeated rows agree, and an empty table gives
    an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:

        known: dict[str, tuple[int, ...]] = {}
        for batch in texts:
            yield pd.Series([score_text(words_of(t), shared.value, known) for t in batch], dtype="float64")

    return docs.select(F.struct("*").alias("doc"), scored(F.col("text").cast("string")).alias("score"))
