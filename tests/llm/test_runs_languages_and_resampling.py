"""Periodic runs, languages and resampling against plain versions and held-out rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from aidlake.llm import jobs, language_id, periodic_runs, target_resampling


def all_runs(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    """Every run, by comparing the text with itself at every lag."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i - start + q >= max(least, 2 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_a_comparison_at_every_lag():
    rng = random.Random(3)
    for _ in range(3000):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 40]))) for _ in range(rng.randrange(120))]
        for _ in range(rng.randrange(3)):
            lag = rng.randrange(1, 40)
            at = rng.randrange(len(words) + 1)
            for i in range(at + lag, rng.randrange(at, len(words) + 1)):
                words[i] = words[i - lag]
        assert [tuple(r) for r in periodic_runs.find_runs(words).tolist()] == all_runs(words)


def test_long_texts_are_searched_whole():
    words = ["a"] * 200_000 + [str(i) for i in range(9)] + [f"w{i % 30_000}" for i in range(90_000)]
    assert periodic_runs.find_runs(words).tolist() == [[0, 200_000, 1], [200_009, 90_000, 30_000]]


def test_run_summary_of_odd_rows(spark):
    text = "x " + "a b c " * 5 + "end"
    rows = [(1, text, 5), (1, text, 5), (None, text, 5), (2, None, 5), (3, "", 5), (4, " \n", 5), (5, "no run here", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, periodic int")
    got = jobs.summarise_runs(docs).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    full = (1, 1, 15, 3, 5000, sha("1,15,3\n"), sha("x a b c end"))
    none = (0, None, None, None, None, sha(""))
    expected = [(1, *full), (1, *full), (None, *full), *[(i, *none, sha("")) for i in (2, 3, 4)], (5, *none, sha("no run here"))]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert jobs.summarise_runs(docs.limit(0)).count() == 0


def test_word_probability_sums_all_cuts():
    pieces = {p: k for k, p in enumerate([b" ", b"a", b"b", b" a", b"ab", b"ba", b"bab"], 1)}
    chances = np.vstack([[0.0, 0.0], np.random.default_rng(1).uniform(0.01, 0.2, (len(pieces), 2))])
    word = b" abab" + b"ab" * 20

    def total(at: int, lang: int, known: dict) -> float:
        if at == len(word):
            return 1.0
        if at not in known:
            known[at] = sum(chances[k, lang] * total(at + len(p), lang, known)
                            for p, k in pieces.items() if word.startswith(p, at))
        return known[at]

    stretches, found = language_id.cuts([word], pieces)
    reached, lost = language_id.forward(stretches, chances[found], len(word))
    for lang in (0, 1):
        assert np.log(reached[-1][0, lang]) + lost[0, lang] == pytest.approx(math.log(total(0, lang, {})))


def test_long_letter_runs_stay_finite():
    pieces = {bytes([b]): b + 1 for b in range(256)}
    chances = np.vstack([[0.0, 0.0], np.full((256, 2), 1e-7)])
    scorer = language_id.Scorer(language_id.Model("even", ["a", "b"], pieces, chances))
    assert list(scorer.predict(["中" * 500])) == [("a", 0.5)]


def test_languages_of_held_out_and_odd_rows(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    lang = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    got = jobs.identify_languages(spark, sf_small).where("held_out").collect()
    assert len(got) > 20 and np.mean([r.lang_pred == lang[r.doc_id] for r in got]) > 0.95
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = [(1, "one two three", "en"), (1, "one two three", "en"), (2, "eins zwei drei", "de"), (3, None, "de"),
            (4, "12 \xb2 !", None), (5, "ZWEI", None), (None, "three " * 90_000, None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as language")
    model = language_id.train(odd, language_id.read_pieces(path))
    pairs = {(r.doc_id, r.lang_pred, r.score > 0.5)
             for r in language_id.identify(odd, model).select("doc.doc_id", "language.*").collect()}
    assert pairs == {(1, "en", True), (2, "de", True), (3, "und", False), (4, "und", False), (5, "de", True), (None, "en", True)}
    nothing = language_id.train(odd.limit(0), language_id.read_pieces(path))
    assert {r[0] for r in language_id.identify(odd, nothing).select("language.lang_pred").collect()} == {"und"}
    assert language_id.identify(odd.limit(0), model).count() == 0


def plain_draw(docs: list[tuple], target: list[str], percent: int, least: int) -> dict:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        return len(w), [zlib.crc32(" ".join(w[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(w) - k + 1)]

    own, s, t = [features(x) for _, x in docs], Counter(), Counter()
    for _, f in own:
        s.update(f)
    for x in target:
        t.update(features(x)[1])
    n_s, n_t = s.total() + 10_000, t.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t)))
    rows = {}
    for (doc, _), (n, f) in zip(docs, own):
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows[doc] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n >= least)
    able = sorted((-r[2], doc) for doc, r in rows.items() if r[3])
    rank = {doc: k for k, (_, doc) in enumerate(able[:percent * len(able) // 100], 1)}
    return {doc: (*r[:3], rank.get(doc)) for doc, r in rows.items()}


@pytest.mark.parametrize("segment_rows", [20, 100_000])
def test_draw_equals_a_plain_sort(spark, segment_rows):
    rng = random.Random(6)
    words = [f"W{i}" for i in range(50)] + ["\xc9t\xe9", "x-y", "don't"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 60)))) for i in range(900)] + [(900, None), (901, "")]
    target = [" ".join(rng.choices(words[:9], k=30)) for _ in range(20)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score").repartition(7)
    got = target_resampling.resample(frame, spark.createDataFrame([(t,) for t in [*target, None]], "text string"),
                                     percent=35, segment_rows=segment_rows).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_draw(docs, target, 35, 20)


def test_draw_of_repeated_and_missing_rows(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(None, text), *[(7, text)] * 50, (None, None)], "doc_id long, text string")
    got = target_resampling.resample(docs, docs.limit(0), percent=100, segment_rows=5).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 52)) and len(got) == 52
    assert target_resampling.resample(docs.limit(0), docs).count() == 0
