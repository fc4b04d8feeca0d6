"""Best-fit packing of token sequences by a grouping genetic algorithm on islands.

Documents are cut into pieces of at most one sequence. Pieces are dealt into blocks of similar
size by a hash, so that no key or source can crowd one task, and every block is packed by
several islands. An island keeps a few packings: crossover takes well-filled bins of one
packing whole into another, drops the pieces that would then stand twice, and puts displaced
pieces where they fit best. Between epochs each island's best packing moves on to the next
island. An island stops as soon as it needs no more bins than the tokens themselves do.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlake.llm.stored import settle
from aidlake.llm.tokens import id_cache

BLOCK_PIECES = 8_192
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 20
POPULATION = 4
# Ids a task gathers before it hands them on.
WRITE_BYTES = 8 << 20

PIECES_DDL = ("item long, doc_id long, piece int, start long, length long, ids_crc32 long, "
              "ids binary")
ISLAND_DDL = "block long, island int, items binary, lengths binary, packings array<binary>, bins int"


def cut_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Encode every row's ``text`` with ``end_id`` behind it, cut into pieces of ``capacity``.

    Returns ``item`` (unique), ``doc_id, piece, start, length, ids_crc32, ids``. Only documents
    longer than ``capacity`` have more than one piece.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, item = id_cache(tokenizer_json), TaskContext.get().partitionId() << 36
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = [c.split()[0] for c in PIECES_DDL.split(", ")]
        write = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.ids(text.as_py()) + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((item, doc.as_py(), n, at // 4, len(part) // 4, zlib.crc32(part), part))
                    item += 1
                held += len(ids)
                if held >= WRITE_BYTES:
                    yield write(rows)
                    rows, held = [], 0
            if rows:
                yield write(rows)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                .mapInArrow(pieces, PIECES_DDL))


class Bins:
    """A packing under way: the room left in every bin, and bins ordered by it."""

    def __init__(self, room: list[int]):
        self.room = room
        self.order = sorted((r, b) for b, r in enumerate(room) if r)

    def put(self, length: int) -> int:
        """Place one piece in the fullest bin that can take it, or in a new one."""
        at = bisect_left(self.order, (length, -1))
        if at < len(self.order):
            room, b = self.order.pop(at)
        else:
            room, b = self.capacity, len(self.room)
            self.room.append(room)
        self.room[b] = room - length
        if room > length:
            insort(self.order, (room - length, b))
        return b

    capacity = 0


def best_fit(lengths: np.ndarray, packing: np.ndarray, capacity: int, missing: np.ndarray) -> np.ndarray:
    """Fill ``packing`` (bin of each piece, -1 for none) with the ``missing`` pieces in order."""
    placed = packing >= 0
    _, packing[placed] = np.unique(packing[placed], return_inverse=True)
    used = np.bincount(packing[placed], weights=lengths[placed]).astype(int) if placed.any() else []
    bins = Bins([capacity - int(u) for u in used])
    bins.capacity = capacity
    for i in missing.tolist():
        packing[i] = bins.put(int(lengths[i]))
    return packing


def crossover(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, capacity: int,
              rng: np.random.Generator) -> np.ndarray:
    """A child of packing ``a`` that holds some of the well-filled bins of ``b`` whole."""
    fill = np.bincount(b, weights=lengths)
    good = np.argsort(-fill, kind="stable")[:max(1, len(fill) // 2)]
    injected = np.isin(b, rng.choice(good, size=max(1, len(good) // 10), replace=False))
    child = a.copy()
    # bins of ``a`` that lose a piece to the injected ones are dissolved, as is the emptiest
    lost = np.unique(a[injected])
    lost = np.append(lost, np.argmin(np.bincount(a, weights=lengths)))
    child[np.isin(a, lost)] = -1
    child[injected] = b[injected] + a.max() + 1
    missing = np.flatnonzero(child < 0)
    return best_fit(lengths, child, capacity, missing[np.argsort(-lengths[missing], kind="stable")])


def quality(packing: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins first; among equals the one that leaves its room in fewer bins."""
    fill = np.bincount(packing, weights=lengths) / capacity
    return len(fill), -float((fill ** 2).sum())


def evolve(lengths: np.ndarray, packings: list[np.ndarray], capacity: int, seed: int,
           generations: int = GENERATIONS) -> list[np.ndarray]:
    """Improve an island's packings; the best comes first."""
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)
    grade = lambda p: quality(p, lengths, capacity)
    if not packings:
        nothing = lambda: np.full(len(lengths), -1, np.int64)
        packings = [best_fit(lengths, nothing(), capacity, np.argsort(-lengths, kind="stable"))]
        while grade(packings[0])[0] > least and len(packings) < POPULATION:
            packings.append(best_fit(lengths, nothing(), capacity, rng.permutation(len(lengths))))
    packings = sorted(packings, key=grade)
    for _ in range(generations):
        if grade(packings[0])[0] <= least or len(packings) < 2:
            break
        a, b = rng.choice(len(packings), 2, replace=False)
        packings = sorted([*packings, crossover(packings[a], packings[b], lengths, capacity, rng)],
                          key=grade)[:POPULATION]
    return packings


def _epoch(islands: DataFrame, capacity: int, epoch: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], "<i4").astype(np.int64)
                start = [np.frombuffer(p, "<i4").astype(np.int64) for p in row["packings"]]
                seed = zlib.crc32(f"{row['block']}/{row['island']}/{epoch}".encode())
                best = evolve(lengths, start, capacity, seed)
                row["packings"] = [p.astype("<i4").tobytes() for p in best]
                row["bins"] = int(best[0].max()) + 1
                yield pa.RecordBatch.from_pylist([row], schema=batch.schema)

    return islands.mapInArrow(run, ISLAND_DDL)


def _islands(items: DataFrame, blocks: int) -> DataFrame:
    """A row for each block and island: its pieces, in a fixed order, and no packing yet."""
    def gather(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        ids, lengths = (table[c].to_numpy() for c in ("item", "length"))
        return pa.table({
            "block": [key[0].as_py()], "items": [ids.astype("<i8").tobytes()],
            "lengths": [lengths.astype("<i4").tobytes()]},
            schema=pa.schema([("block", pa.int64()), ("items", pa.binary()), ("lengths", pa.binary())]))

    return (items.select("item", "length", F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"))
                 .groupBy("block").applyInArrow(gather, "block long, items binary, lengths binary")
                 .select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                         "items", "lengths", F.array().cast("array<binary>").alias("packings"),
                         F.lit(0).alias("bins")))


def pack(pieces: DataFrame, capacity: int, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Place pieces (``item`` unique, ``length``) in sequences of at most ``capacity`` tokens.

    Returns ``item, sequence_id, offset``; offsets leave no gaps. Pieces that fill a sequence
    alone are not shuffled. Repeated documents are separate pieces. An empty table gives an
    empty one.
    """
    full = pieces.where(F.col("length") == capacity)
    items = pieces.where(F.col("length") < capacity).select("item", "length")
    islands = _islands(items, max(1, -(-items.count() // block_pieces)))
    for epoch in range(EPOCHS):
        islands = settle(_epoch(islands.repartition("block", "island"), capacity, epoch), "packing-islands")
        if epoch + 1 < EPOCHS:
            elite = islands.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"),
                                   F.slice("packings", 1, 1).alias("guest"))
            islands = (islands.join(elite, ["block", "island"])
                       .withColumn("packings", F.concat("packings", "guest")).drop("guest")
                       .select("block", "island", "items", "lengths", "packings", "bins"))
    best = islands.groupBy("block").agg(F.min_by(
        F.struct("items", "lengths", F.col("packings")[0].alias("packing")),
        F.struct("bins", "island")).alias("b")).select("block", "b.*")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                items = np.frombuffer(row["items"], "<i8")
                lengths = np.frombuffer(row["lengths"], "<i4").astype(np.int64)
                bins = np.frombuffer(row["packing"], "<i4").astype(np.int64)
                order = np.argsort(bins, kind="stable")
                before = np.cumsum(lengths[order]) - lengths[order]
                first = np.searchsorted(bins[order], bins[order])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(items[order]), pa.array((row["block"] << 32) + bins[order]),
                     pa.array(before - before[first])], ["item", "sequence_id", "offset"])

    placed = best.mapInArrow(place, "item long, sequence_id long, offset long")
    # sequences of one full piece are numbered below zero, by their piece
    return placed.unionByName(full.select(
        "item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the method finds.

    Returns a row for each piece: ``doc_id, piece, start, length, ids_crc32, ids, sequence_id,
    offset``. A NULL or empty text is ``end_id`` alone. Rows that repeat, also with the same
    ``doc_id``, are packed each; a NULL ``doc_id`` stays NULL. Other columns are ignored. An
    empty table gives an empty one.
    """
    pieces = settle(cut_pieces(docs, tokenizer_json, end_id, capacity), "packing-pieces")
    return pieces.join(pack(pieces, capacity), "item").drop("item")
