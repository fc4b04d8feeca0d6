"""Token counts of whole texts by a two-tier lookup of pre-token lengths.

The first tier is a broadcast table with the length of every pre-token that the tokenizer's
own vocabulary holds. Those are the strings its training found frequent, so the table is
bounded by the vocabulary and no pass over the corpus, nor any shuffle of pre-tokens, is
needed to build it. Pre-tokens missing there are encoded once per worker and kept in that
worker's cache, the second tier.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlake.llm.tokens import CACHE_ENTRIES, Pieces

COUNTED = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def frequent_lengths(tokenizer_json: str) -> dict[str, int]:
    """Token counts of all vocabulary entries that are a single pre-token."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer, pieces = Tokenizer.from_str(tokenizer_json), Pieces(tokenizer_json)
    if pieces.layout == "other":
        return {}
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())],
                                   skip_special_tokens=True)
    whole = [t for t in dict.fromkeys(texts) if t and "\ufffd" not in t and pieces.cut(t) == [t]]
    return {t: len(e) for t, e in
            zip(whole, tokenizer.encode_batch(whole, add_special_tokens=False))}


class Lengths(dict):
    """Second tier: lengths this worker had to encode; asks the broadcast table first."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__(frequent)
        self.frequent = frequent
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.pieces = Pieces(tokenizer_json)

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= 64:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.pieces.cut(text)))


_workers: dict[int, Lengths] = {}


def _worker(shared: Broadcast) -> Lengths:
    """This worker's lengths for one broadcast table; an older table's are let go."""
    key = hash(shared.value)
    if key not in _workers:
        _workers.clear()
        _workers[key] = Lengths(shared.value[0], dict(shared.value[1]))
    return _workers[key]


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int) -> DataFrame:
    """Bytes and tokens of every row's ``text``, and whether it has more than ``limit`` tokens.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row for each input row. Counts are
    the library's without begin, end or other added tokens; added tokens that a text spells
    out count as the library's default has it. NULL and empty texts count 0; repeated rows
    are counted each; an empty table gives an empty one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, tuple(frequent_lengths(tokenizer_json).items())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _worker(shared)
        for batch in batches:
            n = pa.array([lengths.count(t) if t else 0 for t in batch.column(1).to_pylist()],
                         pa.int64())
            size = pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), size.cast(pa.int64()), n, pa.compute.greater(n, limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, COUNTED)
