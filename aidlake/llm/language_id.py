"""Language of a text by word-piece probabilities, summed over all ways to cut its words.

The pieces come from a public vocabulary that is the same for all languages; each language has its
own probability for each piece. A word can be cut into pieces in many ways. Its probability is the sum
over all of them, which a forward pass over the word's bytes gives at once, so no single cut has to
be right. Expectation maximisation learns the piece probabilities from words of known language: a
forward and a backward pass share each word's count out among its possible pieces.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlake.llm.stored import settle

# Letters that stand together; longer runs are worked on in parts.
PART = re.compile(r"[^\W\d_]{1,64}")
NO_LETTERS = "und"
# Rows to learn from, about so many of each language.
ROWS_PER_LANGUAGE = 1_000
ROUNDS = 3
# Bytes up to which words are learnt from, so that their probabilities stay above the least double.
LEARNT_BYTES = 40
# A piece's probability: mostly the language's own, a little of all languages', a little of none.
OWN, SHARED, EVEN = 0.98, 0.01, 0.01
# Words a worker remembers, and characters of text it cuts into words at a time.
CACHE_ENTRIES, PORTION_CHARS = 300_000, 1 << 20

COUNTS_DDL = "word binary, lang int, n long"


class Model(NamedTuple):
    """``chances`` has a row for each piece and a column for each language; row 0 is no piece."""
    name: str
    languages: list[str]
    pieces: dict[bytes, int]
    chances: np.ndarray


def read_pieces(path: str) -> dict[bytes, int]:
    """Numbers, from 1, of the pieces in a rank file that words in lower case can hold.

    Words carry a leading space. Every byte is a piece, so every word can be cut.
    """
    with open(path, "rb") as f:
        every = {base64.b64decode(line.split()[0]) for line in f if line.strip()}
    within = re.compile(rb" ?[a-z\x80-\xff]*")
    some = {p for p in every if within.fullmatch(p)} | {bytes([b]) for b in range(256)}
    return {p: k for k, p in enumerate(sorted(some), 1)}


def spelled(word: str) -> bytes:
    """A word as it is cut; empty if it has no letter."""
    letters = "".join(filter(str.isalpha, word))
    return b" " + letters.encode("utf-8", "ignore") if letters else b""


def cuts(words: list[bytes], pieces: dict[bytes, int]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """For words of equal length: all stretches ``start, end``, and the piece number of each word there."""
    n, widest = len(words[0]), max(map(len, pieces))
    stretches = [(s, e) for s in range(n) for e in range(s + 1, min(n, s + widest) + 1)]
    found = np.array([[pieces.get(w[s:e], 0) for s, e in stretches] for w in words])
    used = np.flatnonzero(found.any(axis=0))
    return [stretches[k] for k in used], found[:, used]


def forward(stretches: list[tuple[int, int]], chances: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``reached``: the probability of each word's first bytes, summed over all cuts; and a logarithm to
    add to it. ``chances`` has a word's chance of each stretch, words first."""
    reached = np.zeros((n + 1, len(chances), *chances.shape[2:]))
    reached[0] = 1
    lost, tested = np.zeros(reached.shape[1:]), 0
    for k, (s, e) in enumerate(stretches):
        if s >= tested + 8:  # keep long words above the least double
            tested = s
            factor = np.where(reached[s] < 1e-100, 1e100, 1.0)
            reached[s:] *= factor
            lost -= np.log(factor)
        reached[e] += reached[s] * chances[:, k]
    return reached, lost


def piece_counts(words: list[bytes], lang: np.ndarray, n: np.ndarray, model: Model) -> np.ndarray:
    """How often each piece is expected in words of equal length, each seen ``n`` times in ``lang``."""
    stretches, found = cuts(words, model.pieces)
    chances, size = model.chances[found, lang[:, None]], len(words[0])
    reached, _ = forward(stretches, chances, size)
    rest = np.zeros_like(reached)
    rest[size] = 1
    for k in reversed(range(len(stretches))):
        s, e = stretches[k]
        rest[s] += rest[e] * chances[:, k]
    s, e = np.array(stretches).T
    share = reached[s].T * chances * rest[e].T * (n / np.maximum(reached[size], 1e-300))[:, None]
    width = len(model.languages)
    at = found * width + lang[:, None]
    return np.bincount(at.ravel(), share.ravel(), model.chances.size).reshape(-1, width)


def _word_counts(labelled: DataFrame) -> DataFrame:
    """How often each word occurs in each language (``lang`` as a number)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen = Counter(map(spelled, PART.findall((text or "").lower())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(seen), pa.binary()), pa.array([lang] * len(seen), pa.int32()),
                     pa.array(list(seen.values()), pa.int64())], ["word", "lang", "n"])

    return (labelled.select("lang", "text").mapInArrow(count, COUNTS_DDL)
            .where((F.octet_length("word") > 0) & (F.octet_length("word") <= LEARNT_BYTES))
            .groupBy("word", "lang").agg(F.sum("n").alias("n")))


def _expected(words: DataFrame, model: Model) -> np.ndarray:
    """Expected counts of all pieces: one number for each piece and language reaches the driver."""
    shared, shape = words.sparkSession.sparkContext.broadcast(model), model.chances.shape

    def share_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            rows = sorted(zip(*(c.to_pylist() for c in batch.columns)), key=lambda r: (len(r[0]), r))
            for at in range(0, len(rows), 2048):
                for _, same in groupby(rows[at:at + 2048], key=lambda r: len(r[0])):
                    word, lang, n = zip(*same)
                    total += piece_counts(list(word), np.array(lang), np.array(n), shared.value)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "n"])

    total = np.zeros(shape)
    summed = words.mapInArrow(share_out, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total.ravel()[summed["at"].to_numpy()] = summed["n"].to_numpy()
    return total


def _chances(counts: np.ndarray) -> np.ndarray:
    """Piece probabilities from counts; row 0 stays 0."""
    own = counts / np.maximum(counts.sum(axis=0), 1e-300)
    chances = OWN * own + SHARED * own.mean(axis=1, keepdims=True) + EVEN / (len(counts) - 1)
    chances[0] = 0
    return chances


def train(docs: DataFrame, pieces: dict[bytes, int], rows_per_language: int = ROWS_PER_LANGUAGE) -> Model:
    """Learn piece probabilities from the whole texts of rows that have a ``lang``.

    Of each language about ``rows_per_language`` rows are used, or all if it has fewer, chosen by a hash
    of ``doc_id``. Repeated rows count each; without any labelled row the model knows no language.
    """
    marked = docs.where("lang is not null and text is not null").select(
        "doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    sizes = {r["lang"]: r["count"] for r in marked.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    chances = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    chances[0] = 0
    model = Model(uuid.uuid4().hex, languages, pieces, chances)
    if not languages:
        return model
    of = docs.sparkSession.createDataFrame(
        [(l, k, rows_per_language / sizes[l]) for k, l in enumerate(languages)], "lang string, k int, share double")
    # one row for each language
    chosen = marked.join(F.broadcast(of), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    words = settle(_word_counts(chosen.select(F.col("k").alias("lang"), "text")), "language-words")
    for _ in range(ROUNDS):
        model = model._replace(chances=_chances(_expected(words, model)))
    return model


class Scorer:
    """Log probabilities of words in each language, remembered between texts."""

    def __init__(self, model: Model):
        self.model = model
        self.forget()

    def forget(self) -> None:
        # row 0: without a letter
        self.at: dict[str, int] = {}
        self.logs = np.zeros((1, len(self.model.languages)))

    def learn(self, words: set[str]) -> None:
        if len(self.at) > CACHE_ENTRIES:
            self.forget()
        new = sorted(((spelled(w), w) for w in words if w not in self.at), key=lambda x: (len(x[0]), x))
        tables, row = [self.logs], len(self.logs)
        for size, same in groupby(new, key=lambda x: len(x[0])):
            same = list(same)
            if not size:
                self.at.update((w, 0) for _, w in same)
                continue
            for k in range(0, len(same), 1024):
                some = [s for s, _ in same[k:k + 1024]]
                stretches, found = cuts(some, self.model.pieces)
                reached, lost = forward(stretches, self.model.chances[found], size)
                tables.append(np.log(reached[size]) + lost)
            self.at.update((w, row + k) for k, (_, w) in enumerate(same))
            row += len(same)
        self.logs = np.concatenate(tables)

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """Language and its probability for each text."""
        split = [PART.findall(t.lower()) if t else [] for t in texts]
        self.learn(set().union(*split))
        for words in split:
            rows = np.fromiter(map(self.at.__getitem__, words), np.int64, len(words))
            if not rows.any() or not self.model.languages:
                yield NO_LETTERS, 0.0
                continue
            total = self.logs[rows].sum(axis=0)
            best = int(total.argmax())
            yield self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


_scorers: dict[str, Scorer] = {}


def _scorer(model: Model) -> Scorer:
    """This worker's scorer; an older model's is let go."""
    if model.name not in _scorers:
        _scorers.clear()
        _scorers[model.name] = Scorer(model)
    return _scorers[model.name]


def _portions(texts: list[str | None]) -> Iterator[list[str | None]]:
    some, held = [], 0
    for text in texts:
        some.append(text)
        held += len(text or "")
        if held >= PORTION_CHARS:
            yield some
            some, held = [], 0
    if some:
        yield some


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Each row as struct ``doc``, beside struct ``language``: ``lang_pred`` and its ``score`` from 0 to 1.

    Only ``text`` is read. The score is the language's share of the text's probability in all languages.
    A text that is NULL, empty or has no letter is ``und`` with score 0, as is every text if the model
    knows no language. Rows are judged each by itself, so repeated rows agree, other columns may have
    any name, and an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _scorer(shared.value)
        for texts in batches:
            found = [f for some in _portions(texts.to_pylist()) for f in scorer.predict(some)]
            lang, score = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"])

    guess = F.arrow_udf(predict, "lang_pred string, score double")
    return docs.select(F.struct("*").alias("doc"), guess(F.col("text").cast("string")).alias("language"))
