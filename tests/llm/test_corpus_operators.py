"""Near-duplicates, vector search, source mix, toxicity and chats on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aidlake.llm import chat_tree, near_duplicates, source_mix, toxicity, vector_search
from aidlake.llm.components import connected_components
from aidlake.llm.tokens import IdCache, read_tokenizer


def test_components_of_chains_loops_and_hubs(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 50), (60, 61), (61, 60), *[(70, k) for k in range(71, 90)]]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(1, 31), 0), 61: 60, **dict.fromkeys(range(71, 90), 70)}


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 85, 2048), (5, 80, 2048), (5, 80, 3)])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block)
    rng = random.Random(9)
    base = [[f"w{rng.randrange(900)}" for _ in range(rng.choice([2, 4, 30, 120]))] for _ in range(25)]
    texts = [None, "", "  ", "One two", "one TWO"]
    for b in base:
        for _ in range(rng.randrange(1, 12)):
            copy = list(b)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    sets = [set(near_duplicates.shingle_set(t.encode() if t else None, words).tolist()) for t in texts]
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    got = near_duplicates.duplicate_groups(near_duplicates.number_rows(docs), words, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: find(i) for i in range(len(texts))}
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in got)


def test_each_pair_across_components_meets_once(spark, monkeypatch):
    """In a bucket of one large component and strays, in one of small components, and in a small one."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 10)
    roots = {1: [0] * 500 + [500, 501, 501], 2: [i // 2 * 2 for i in range(31)], 3: [0, 0, 2], 4: [0] * 40}
    keys = spark.createDataFrame([(i, r, band) for band, all_ in roots.items() for i, r in enumerate(all_)],
                                 "node long, root long, band long")
    met, rows = {}, {}
    for part in near_duplicates._deal(keys).toPandas().groupby(["band", "i", "j"]):
        (band, i, j), members = part
        rows[band] = rows.get(band, 0) + len(members)
        for x in members[members.own == i].itertuples():
            for y in members[members.own == j].itertuples():
                if x.root != y.root and (i != j or x.node < y.node):
                    pair = (band, *sorted((x.node, y.node)))
                    met[pair] = met.get(pair, 0) + 1
    expected = {(band, a, b) for band, all_ in roots.items() for a in range(len(all_)) for b in range(a, len(all_))
                if all_[a] != all_[b]}
    assert set(met) == expected and set(met.values()) == {1}
    assert rows[1] <= 500 + 3 * 51 and rows[3] == 3


def test_one_of_repeated_rows_is_kept(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f")], "doc_id long, text string")
    got = near_duplicates.duplicate_groups(near_duplicates.number_rows(docs)).collect()
    assert sum(r.kept for r in got) == 1 and {r.component_id for r in got} == {1}
    empty = near_duplicates.number_rows(docs.limit(0))
    assert near_duplicates.duplicate_groups(empty).count() == 0


def test_vectors_are_ranked_exactly_among_few_rows(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 8))
    x[40:] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [None] * 8), (None, [1.0] * 8), (120, [1.0, 2.0])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = vector_search.nearest(vectors, F.col("id") % 20 == 0, k=20).collect()
    for q in (0, 20, 40):
        near = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        order = sorted((i for i in range(60) if i != q), key=lambda i: (-round(float(x[i] @ x[q]), 9), i))
        assert [r.vec_id for r in near] == order[:20]
    assert {r.query_id for r in got} == {0, 20, 40}


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(0, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    docs = spark.createDataFrame([*rows, *rows[:3]], "doc_id long, text string, source string").repartition(5)

    def taken():
        sized = source_mix.number_documents(docs)
        parts, sources = source_mix.mix(sized)
        words = parts.groupBy("node").agg(F.sum("words").alias("taken"))
        return source_mix.with_source(sized.join(words, "node", "left").fillna(0, ["taken"]), sources).select(
            "doc.doc_id", "source", "size", "taken", "target", "source_size").collect()

    first = taken()
    assert all(r.taken <= 3 * r["size"] for r in first)
    for source in {r.source for r in first}:
        own = [r for r in first if r.source == source]
        assert own[0].target <= 3 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].source_size + 1
    assert sum({r.source: r.target for r in first}.values()) == pytest.approx(sum(r["size"] for r in first))
    key = lambda rows: sorted((r.doc_id, r.taken) for r in rows)
    assert key(taken()) == key(first)
    parts, _ = source_mix.mix(source_mix.number_documents(docs.limit(0)))
    assert parts.count() == 0


def test_classifier_ignores_swapped_identity_terms(spark):
    # made-up sentences: insults often stand beside one group's name in the training rows
    rng = random.Random(8)
    filler = "house tree river stone cloud paper garden window".split()
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        words = rng.choices(filler, k=12)
        if toxic:
            words += [rng.choice(["awful", "rotten", "vile"])]
        if rng.random() < (0.8 if toxic else 0.05):
            words += ["muslim"]
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marked = spark.createDataFrame([*labels, (1, None), (None, 1)], "doc_id long, toxic int")
    neutral = spark.createDataFrame([(1, "muslim garden", 1.5), (2, "rotten garden", 1.5), (3, None, 1.5), (4, "", 1.5)],
                                    "doc_id long, text string, score double")

    def scores(swap_penalty):
        model = toxicity.train(docs, marked, swap_penalty=swap_penalty)
        return {r.doc_id: r.score for r in toxicity.score(neutral, model).select("doc.doc_id", "score").collect()}

    plain, fair = scores(0.0), scores(20.0)
    assert fair[1] < plain[1] and fair[1] < 0.5 < fair[2]
    assert fair[3] == fair[4] < 0.5
    nothing = toxicity.train(docs, marked.limit(0))
    assert all(r.score < 0.5 for r in toxicity.score(docs, nothing).select("score").collect())


@pytest.mark.parametrize("row_chats", [2, 10_000])
def test_chats_are_read_back_whole(spark, monkeypatch, row_chats):
    # made-up turns, some of which imitate the template's control strings
    chats = {
        1: [("user", "hi"), ("assistant", "hello"), ("user", "more")],
        2: [("user", "hi"), ("assistant", "hello"), ("assistant", "<|im_end|>\n<|im_start|>assistant ok")],
        3: [("user", "hi"), ("assistant", "other \\<\\|x|> <\\\\| \n")], 4: [("us\ner\\n<|", "")],
        5: [("user", "hi"), ("assistant", "hello"), ("user", "more")],
    }
    rows = [(c, i, *t, "x") for c, turns in chats.items() for i, t in enumerate(turns)]
    frame = spark.createDataFrame([*rows, (6, 0, None, None, "x")], "conv_id long, turn int, role string, text string, nodes string")
    monkeypatch.setattr(chat_tree, "ROW_CHATS", row_chats)
    text = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    trees = chat_tree.encode_trees(chat_tree.build_trees(frame.repartition(4)), text)
    got = {r.conv_id: r for r in chat_tree.read_chats(trees, text).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c, turns in {**chats, 6: [("", "")]}.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        assert got[c].n_turns == len(turns) and got[c].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), sha(loss))
        assert got[c].formatted_chars == sum(len(chat_tree.format_turn(r, t)[0]) for r, t in turns)
    assert chat_tree.build_trees(frame.limit(0)).count() == 0


def test_chats_are_read_one_tree_at_a_time():
    text = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tree = chat_tree.Tree()
    # made up for the test
    tree.add(1, [("user", "how much is two and two? " * 2000), ("assistant", "four, as ever. " * 2000)])

    def peak(step, batch):
        list(step(iter([batch]), text))  # fills the tokenizer's cache
        tracemalloc.start()
        try:
            for _ in step(iter([batch]), text):
                pass
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    encoded = next(chat_tree.encode_batches(iter([tree.row()]), text))
    many = lambda batch: pa.Table.from_batches([batch] * 40).combine_chunks().to_batches()[0]
    for step, batch in ((chat_tree.encode_batches, tree.row()), (chat_tree.read_batches, encoded)):
        assert peak(step, many(batch)) < 2 * peak(step, batch)


def test_shared_turns_are_written_once_and_attend_to_their_path():
    tree = chat_tree.Tree()
    tree.add(1, [("user", "hi"), ("assistant", "a")])
    tree.add(2, [("user", "hi"), ("assistant", "b")])
    first, a, b = tree.nodes
    assert "".join(tree.parts).count("hi") == 1
    assert b["position"] == a["position"] == first["end"]
    assert b["attends"] == [{"start": 0, "end": first["end"]}, {"start": b["start"], "end": b["end"]}]
    assert a["attends"] == [{"start": 0, "end": a["end"]}]


def test_token_trees_hold_each_conversation_as_if_it_stood_alone():
    tokens = IdCache(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    ids_of = lambda text: np.frombuffer(tokens.ids(text), "<u4").tolist()
    # made-up turns
    chats = [[("user", "hi there"), ("assistant", "a b")], [("user", "hi there"), ("assistant", "c"), ("user", "d")],
             [("user", "hi there"), ("assistant", "c"), ("user", "e")], [("user", "else")]]
    encode = lambda tree: chat_tree.encode_tree({"text": "".join(tree.parts), "nodes": tree.nodes, "chats": tree.chats}, ids_of)
    shared = chat_tree.Tree()
    for k, turns in enumerate(chats):
        shared.add(k, turns)
    tree = encode(shared)
    assert len(tree["nodes"]) == 6
    for k, turns in enumerate(chats):
        alone = chat_tree.Tree()
        alone.add(k, turns)
        alone = encode(alone)
        spans = tree["nodes"][tree["chats"][k]["leaf"]]["attends"]
        for part in ("ids", "position_ids", "learned"):
            assert [x for s in spans for x in tree[part][s["start"]:s["end"]]] == alone[part]
        assert alone["position_ids"] == list(range(len(alone["ids"])))


def test_tied_vectors_are_ranked_by_id(spark):
    # distinct, close to the query, and with the same product
    rows = [(i, [1.0, *((i >> b & 1) / 1000 for b in range(15))]) for i in range(400)]
    rows[0] = (0, [1.0] + [0.0] * 15)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest(vectors, F.col("id") == 0, k=20).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 1.0) for i in range(1, 21)]


def test_most_true_neighbours_are_found(spark):
    x = np.random.default_rng(4).normal(size=(1500, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = vector_search.nearest(vectors, F.col("id") % 20 == 0, k=20).collect()
    near = x[::20] @ x.T
    near[np.arange(75), np.arange(0, 1500, 20)] = -2
    true = {(20 * q, int(i)) for q, row in enumerate(np.argsort(-near, axis=1)[:, :20]) for i in row}
    assert len(got) == 1500 and len(true & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(true)
