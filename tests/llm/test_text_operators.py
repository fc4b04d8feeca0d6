"""Token counts, id planes, packing, licences and quality rules against plain versions."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from aidlake.llm import id_planes, licenses, packing, quality_rules, token_counts
from aidlake.llm.tokens import IdCache, read_tokenizer

SCHEMA = "doc_id long, text string, quality string, licence string, node int"
WORDS = "the cat sat on a mat and the cat sat on a hat ".split()
TEXTS = [
    None, "", " \n\t", "one", "the cat sat on the cat sat", "It's  DON'T\n\n<|endoftext|> 12\xbd !?", "e\u0301 \u0130stanbul \u03a3\u03c2",
    "\u4f60\u597d \u3000 x\x1cy", "Licensed under CC BY-NC 4.0. All rights reserved", "gnu general public  license, general public license",
    "cc\nby cc by", "a b\na b\n\n # $ | <x>", " ".join(WORDS * 400), "a b\na b\n\n # $ | <x>",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i else None, t, "q", "l", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(3)


def tokenizer(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    text = tokenizer(name)
    cache, whole = IdCache(text, entries=50), Tokenizer.from_str(text)
    rng = np.random.default_rng(5)
    parts = ["a", "B", " ", "  ", "\n", "'s", "'T", "'", "e\u0301", "\u0130", "\u03a3", "1", "\xb2", "!", "<|endoftext|>", "<|", "\x1c",
             "\xa0", "\u4e2d", "\u212a", "\u023a", "\u017f", "\u2009"]
    for _ in range(3000):
        t = "".join(rng.choice(parts, rng.integers(0, 9)))
        expected = whole.encode(t, add_special_tokens=False).ids
        assert np.frombuffer(cache.ids(t), "<u4").tolist() == expected, repr(t)


def test_token_counts_equal_the_library(docs):
    text = tokenizer("byte_bpe_50k.json")
    whole = Tokenizer.from_str(text)
    got = token_counts.count_tokens(docs, text, limit=5).collect()
    expected = [(len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids))
                for t in [*TEXTS, TEXTS[-1]]]
    assert sorted((r.n_bytes, r.n_tokens) for r in got) == sorted(expected)
    assert all(r.over_limit == (r.n_tokens > 5) for r in got)
    assert token_counts.count_tokens(docs.limit(0), text, 5).count() == 0


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1003, dtype=np.uint64).astype("<u4")
    assert (id_planes.from_planes(id_planes.to_planes(ids, bits), len(ids)) == ids).all()


def test_stored_ids_are_read_back_in_order(spark, docs, tmp_path, monkeypatch):
    text = tokenizer("word_bpe_49k.json")
    whole = Tokenizer.from_str(text)
    path = str(tmp_path / "ids")
    id_planes.write_ids(docs, text, path, end_id=2)
    rows = sorted(id_planes.read_ids(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda i: -1 if i is None else i)
    at = 0
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == at
        assert ids == [*whole.encode(TEXTS[r.doc_id or 0] or "", add_special_tokens=False).ids, 2]
        at += len(ids)
    index = spark.read.parquet(f"{path}/index")
    assert index.agg({"n_ids": "sum"}).first()[0] == at
    id_planes.write_ids(docs.limit(0), text, str(tmp_path / "none"), end_id=2)
    assert id_planes.read_ids(spark, str(tmp_path / "none")).count() == 0


def test_packed_pieces_fill_sequences_without_gaps(docs):
    text = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(docs, text, end_id=1, capacity=64).collect()
    placed: dict[int, list] = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length <= 256 and zlib.crc32(r.ids) == r.ids_crc32
        placed.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in placed.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(placed) <= -(-sum(r.length for r in rows) // 64) + 1
    assert packing.pack_documents(docs.limit(0), text, 1, 64).count() == 0


def test_crossover_keeps_every_piece_and_finds_a_perfect_packing():
    rng = np.random.default_rng(3)
    cuts = [np.diff([0, *sorted(rng.choice(np.arange(1, 100), 2, replace=False)), 100]) for _ in range(40)]
    lengths = rng.permutation(np.concatenate(cuts))
    plain = packing.evolve(lengths, [], 100, seed=1, generations=0)[0]
    best = packing.evolve(lengths, [], 100, seed=1, generations=300)[0]
    assert np.bincount(best, weights=lengths).max() <= 100
    assert packing.quality(best, lengths, 100) <= packing.quality(plain, lengths, 100)
    assert best.max() + 1 <= 41


def test_quality_measures_equal_a_plain_count(docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    got = sorted((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
                 for r in quality_rules.judge(docs).select("quality.*").collect())
    expected = []
    for t in [*TEXTS, TEXTS[-1]]:
        w, seen, dup = word.findall(t or ""), set(), 0
        for line in (t or "").split("\n"):
            dup += bool(word.search(line)) and line in seen
            seen.add(line)
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for k in range(3)}
        expected.append((len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), dup, len(repeated)))
    assert got == sorted(expected)


def test_quality_verdict_keeps_plain_prose_and_all_columns(spark):
    prose = " ".join(f"the word{i} of line{i}" for i in range(60))
    docs = spark.createDataFrame([(1, prose, "x"), (2, "too short", "y"), (3, "### " * 80, "z")], "id int, text string, quality string")
    kept = quality_rules.judge(docs).where("quality.kept").select("doc.*")
    assert [tuple(r) for r in kept.collect()] == [(1, prose, "x")]


def test_licence_phrases_and_notices(docs):
    rows = {r.doc_id: r for r in licenses.scan(docs).select("doc.doc_id", "licence.*").collect()}
    assert rows[8].base_labels == "cc-by,reserved" and rows[8].labels == "cc-by,cc-by-nc,reserved"
    assert sorted(rows[9].starts) == [1, 4] and rows[9].base_labels == "gpl"
    assert sorted(rows[10].starts) == [0, 2] and rows[10].score == 1
    assert rows[None].n_words == 0 and rows[None].labels == "" and rows[3].score == 0


def test_licence_notice_needs_its_mandatory_phrase(spark):
    docs = spark.createDataFrame([("Released under the MIT license.",), ("released under the mit of a license",)], "text string")
    assert [r.labels for r in licenses.scan(docs).select("licence.labels").collect()] == ["mit", ""]


def test_mentions_of_a_licence_are_no_notices(spark):
    notices = {" ".join([f"Header {k}.", n.text.upper(), "end"]): n.label for k, n in enumerate(licenses.NOTICES)}
    plain = ["This file is not under the Apache License", "they spoke of the mit license", "version 2 0 of the public software",
             "", None]
    lines = {"This work is licensed under the GNU General Public License, version 3.": "gpl",
             "Released under the MIT License.": "mit", "Licensed under the Apache License, Version 2.0.": "apache"}
    texts = [*notices, *plain, *lines, " ".join([*notices][:3] * 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r.labels.split(",") for r in licenses.scan(docs).orderBy("doc.doc_id").select("licence.labels").collect()]
    assert all(label in found for label, found in zip(notices.values(), got))
    assert got[len(notices):-1] == [[""]] * len(plain) + [[label] for label in lines.values()]
    assert got[-1] == ["agpl", "apache", "gpl"]
