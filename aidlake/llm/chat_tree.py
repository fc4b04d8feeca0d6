"""Chats formatted for training as prefix trees that hold shared turns once.

Conversations that begin with the same turns are merged: sorted by their turns, each one shares
the longest possible beginning with the one before it, and only its remaining turns are written.
That is the tree in depth-first order. Every node (one turn) keeps the position its first
character would have in its own conversation, and the stretches of the row that lie on its path,
which are all it may attend to. :func:`encode_trees` gives the same tree as tokens, which is what a
model trains on, and :func:`read_chats` reads conversations back from those.

A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. Inside
roles and texts a backslash goes between ``<`` and ``|``, so no text can end its turn or open
another; :func:`plain` takes it out again.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlake.llm.tokens import id_cache

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# A row is closed beyond so many characters or conversations; the next one repeats what it needs.
ROW_CHARS, ROW_CHATS = 1 << 18, 10_000

_control, _escaped = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")

SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
TREES = pa.schema([
    ("text", pa.string()),
    ("nodes", pa.list_(pa.struct([
        ("parent", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()),
        ("loss", SPAN), ("attends", pa.list_(SPAN))]))),
    ("chats", pa.list_(pa.struct([("conv_id", pa.int64()), ("leaf", pa.int32())]))),
])
_SPAN_DDL = "struct<start:long,end:long>"
TREES_DDL = (f"text string, nodes array<struct<parent:int,start:long,end:long,position:long,loss:{_SPAN_DDL},"
             f"attends:array<{_SPAN_DDL}>>>, chats array<struct<conv_id:long,leaf:int>>")


def escape(text: str) -> str:
    return _control.sub(r"<\\\1|", text)


def plain(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _escaped.sub(r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """A turn as it is written, and where its text starts. Line breaks in a role become ``\\n``."""
    head = OPEN + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    return head + escape(text) + CLOSE, len(head)


def read_turn(written: str) -> tuple[str, str]:
    """Role and text of a written turn."""
    role, text = written[len(OPEN):-len(CLOSE)].split("\n", 1)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], plain(role))
    return role, plain(text)


class Tree:
    """One output row under way."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.nodes: list[dict] = []
        self.chats: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []
        self.length = 0

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(self.path), len(turns)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            written, at = format_turn(role, text)
            start, end = self.length, self.length + len(written)
            up = self.nodes[self.path[-1][1]] if self.path else None
            attends = [dict(span) for span in up["attends"]] if up else []
            if attends and attends[-1]["end"] == start:
                attends[-1]["end"] = end
            else:
                attends.append({"start": start, "end": end})
            loss = {"start": start + at, "end": end - len(CLOSE)} if role == "assistant" else None
            node = {"parent": self.path[-1][1] if self.path else -1, "start": start, "end": end,
                    "position": up["position"] + up["end"] - up["start"] if up else 0,
                    "loss": loss, "attends": attends}
            self.path.append(((role, text), len(self.nodes)))
            self.nodes.append(node)
            self.parts.append(written)
            self.length = end
        self.chats.append({"conv_id": conv_id, "leaf": self.path[-1][1]})

    def row(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"text": "".join(self.parts), "nodes": self.nodes, "chats": self.chats}], schema=TREES)


def build_trees(chats: DataFrame) -> DataFrame:
    """Rows of ``conv_id, turn, role, text`` as prefix trees: ``text, nodes, chats``.

    ``chats`` names each conversation's last node. A conversation's turns are ordered by ``turn``,
    then role and text; repeated rows are turns of their own. A NULL role or text counts as empty, and
    rows without ``conv_id`` form one conversation. Equal conversations are merged wherever they meet,
    but spread over several rows if there are many. One conversation always stands in one row, as a
    training sample does. Other columns are ignored; an empty table gives an empty one.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    whole = (chats.select(F.col("conv_id").cast("long"), F.struct("turn", text("role"), text("text")).alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    # the id as well, so that many equal conversations can be dealt to several tasks
    order = [F.transform("turns", lambda t: F.xxhash64(t.role, t.text)), F.col("conv_id")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree()
        for batch in batches:
            for conv_id, turns in zip(*batch.columns):
                if tree.length >= ROW_CHARS or len(tree.chats) >= ROW_CHATS:
                    yield tree.row()
                    tree = Tree()
                tree.add(conv_id.as_py(), [(t["role"], t["text"]) for t in turns.as_py()])
        if tree.chats:
            yield tree.row()

    sorted_chats = (whole.withColumn("path", order[0]).repartitionByRange("path", "conv_id")
                    .sortWithinPartitions("path", "conv_id"))
    return sorted_chats.select("conv_id", "turns").mapInArrow(write, TREES_DDL)


_TOKEN_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
TOKEN_TREES = pa.schema([
    ("ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())), ("learned", pa.list_(pa.bool_())),
    ("nodes", pa.list_(pa.struct([("parent", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                  ("attends", pa.list_(_TOKEN_SPAN))]))),
    ("chats", pa.list_(pa.struct([("conv_id", pa.int64()), ("leaf", pa.int32())]))),
])
TOKEN_TREES_DDL = ("ids array<int>, position_ids array<int>, learned array<boolean>, "
                   "nodes array<struct<parent:int,start:int,end:int,attends:array<struct<start:int,end:int>>>>, "
                   "chats array<struct<conv_id:long,leaf:int>>")


def encode_tree(tree: dict, ids_of: Callable[[str], list[int]]) -> dict:
    """A tree of :func:`build_trees` as tokens.

    What stands before, in and after a turn's text is encoded by itself. So shared turns have the same
    tokens in every conversation, and ``learned`` marks exactly the assistant's words.
    """
    ids: list[int] = []
    positions: list[int] = []
    learned: list[bool] = []
    nodes: list[dict] = []
    for node in tree["nodes"]:
        written = tree["text"][node["start"]:node["end"]]
        head = written.index("\n") + 1
        start = len(ids)
        for part, own in ((written[:head], False), (written[head:-len(CLOSE)], node["loss"] is not None), (CLOSE, False)):
            found = ids_of(part)
            ids += found
            learned += [own] * len(found)
        up = nodes[node["parent"]] if node["parent"] >= 0 else None
        first = positions[up["end"] - 1] + 1 if up else 0
        positions += range(first, first + len(ids) - start)
        attends = [dict(s) for s in up["attends"]] if up else []
        if attends and attends[-1]["end"] == start:
            attends[-1]["end"] = len(ids)
        else:
            attends.append({"start": start, "end": len(ids)})
        nodes.append({"parent": node["parent"], "start": start, "end": len(ids), "attends": attends})
    return {"ids": ids, "position_ids": positions, "learned": learned, "nodes": nodes, "chats": tree["chats"]}


def encode_trees(trees: DataFrame, tokenizer_json: str) -> DataFrame:
    """The trees as tokens: ``ids, position_ids, learned`` for each token, ``nodes`` and ``chats``.

    Shared turns stand once, before all that follow them. A token's position is its place in its own
    conversation; a node attends to the token stretches on its path, its own being the last, and to
    nothing behind the token itself. ``tokenizer_json`` must be a byte-level tokenizer, which keeps
    every character.
    """
    return trees.mapInArrow(lambda batches: encode_batches(batches, tokenizer_json), TOKEN_TREES_DDL)


def encode_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    """:func:`encode_tree` for each row. Only one tree at a time is held as Python objects, which take
    many times its size."""
    encoder = id_cache(tokenizer_json)
    ids_of = lambda text: np.frombuffer(encoder.ids(text), "<u4").tolist()
    for batch in batches:
        for k in range(batch.num_rows):
            tree = batch.slice(k, 1).to_pylist()[0]
            yield pa.RecordBatch.from_pylist([encode_tree(tree, ids_of)], schema=TOKEN_TREES)


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes of each token of a byte-level tokenizer, whose files write a byte as one sign."""
    from tokenizers import Tokenizer

    # visible signs stand for themselves, the other bytes for signs from U+0100 on
    plain_signs = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    moved = [b for b in range(256) if b not in set(plain_signs)]
    byte_of = {chr(b): b for b in plain_signs} | {chr(256 + k): b for k, b in enumerate(moved)}
    tokenizer = Tokenizer.from_str(tokenizer_json)
    added = {k: t.content.encode() for k, t in tokenizer.get_added_tokens_decoder().items()}
    return [added[k] if k in added else bytes(byte_of[c] for c in tokenizer.id_to_token(k))
            for k in range(tokenizer.get_vocab_size())]


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
DIGESTS_DDL = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
               "formatted_chars long")


def read_chats(token_trees: DataFrame, tokenizer_json: str) -> DataFrame:
    """What each conversation trains on, read back from the tokens of :func:`encode_trees`.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``: a digest of
    role, line break, text, line break for each turn; length and digest of all text under the loss
    mask; and the length of the conversation as it is written.
    """
    return token_trees.mapInArrow(lambda batches: read_batches(batches, tokenizer_json), DIGESTS_DDL)


def read_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`read_chats`, one batch for each tree. Tokens stay in Arrow's memory."""
    known = np.array(token_bytes(tokenizer_json), dtype=object)
    for batch in batches:
        for ids, learned, nodes, chats in zip(*(batch.column(c) for c in ("ids", "learned", "nodes", "chats"))):
            leaves, conv_ids = (chats.values.field(c).to_pylist() for c in ("leaf", "conv_id"))
            by_leaf = _digest_paths(ids.values.to_numpy(), learned.values.to_numpy(zero_copy_only=False),
                                    nodes.values, set(leaves), known)
            rows = [(conv_id, *by_leaf[leaf]) for conv_id, leaf in zip(conv_ids, leaves)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), DIGESTS)], schema=DIGESTS)


def _digest_paths(ids: np.ndarray, learned: np.ndarray, nodes: pa.StructArray, leaves: set[int],
                  known: np.ndarray) -> dict[int, tuple]:
    """For each of ``leaves``, the digests of its path. Every node is read once, after its parent, whose
    digests it goes on from."""
    text = lambda part: b"".join(known[part].tolist()).decode()
    parents, starts, ends = (nodes.field(c).to_pylist() for c in ("parent", "start", "end"))
    followers = Counter(parents)
    under_way = {-1: (0, hashlib.sha256(), 0, hashlib.sha256(), 0)}
    found = {}
    for k, (parent, start, end) in enumerate(zip(parents, starts, ends)):
        followers[parent] -= 1
        if followers[parent]:
            n_turns, turns, loss_chars, loss, written_chars = under_way[parent]
            turns, loss = turns.copy(), loss.copy()
        else:
            n_turns, turns, loss_chars, loss, written_chars = under_way.pop(parent)
        own = ids[start:end]
        written, under = text(own), plain(text(own[learned[start:end]]))
        role, said = read_turn(written)
        turns.update(f"{role}\n{said}\n".encode())
        loss.update(under.encode())
        state = n_turns + 1, turns, loss_chars + len(under), loss, written_chars + len(written)
        if k in leaves:
            found[k] = state[0], turns.hexdigest(), state[2], loss.hexdigest(), state[4]
        if followers[k]:
            under_way[k] = state
    return found
