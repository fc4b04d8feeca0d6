"""Near-duplicate documents by banded MinHash with odd sketches, confirmed on full sets.

1. Each document becomes a set of word shingles. Documents with equal sets form a class and
   only the class's first member goes on, however many copies there are.
2. MinHash samples of each set give band keys and an odd sketch: a bitmap in which every sample
   flips one bit. The set bits of two sketches' XOR count how many samples differ, which is most
   precise just where near-duplicates lie.
3. In each bucket of equal band keys all members are compared with the most central one. Sketches
   rule out distant pairs; the rest are confirmed on the full sets.
4. Buckets whose members are still in several components are compared across components, in
   blocks, again by sketch and then on full sets. Members known to be linked aren't compared.

No bucket is capped, and no step emits all pairs of a group.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlake.llm.components import connected_components
from aidlake.llm.stored import settle

ROWS, BANDS = 5, 30
SKETCH_BITS = 1024
# Members of one bucket that a task compares with as many others at a time.
BLOCK_MEMBERS = 2048

_SAMPLES = ROWS * BANDS
_rng = np.random.default_rng(20240229)
_FACTORS = _rng.integers(0, 1 << 32, _SAMPLES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_BAND_FACTORS = _rng.integers(0, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

SIGNATURE_DDL = "node long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
SETS_DDL = "node long, shingles array<long>, pivots array<long>"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Distinct shingles of ``words`` consecutive words, as sorted 64-bit hashes.

    Words are runs without ASCII white space, A-Z in lower case. A text with fewer words is one
    shingle; a text without words has none.
    """
    from xxhash import xxh3_64_intdigest

    found = text.lower().split() if text else []
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(h))
    joined = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        joined = mix(joined + h[k:len(h) - width + 1 + k])
    return np.unique(joined)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketch of a non-empty set."""
    h = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(h), 4096):  # keeps the products in the processor's cache
        np.minimum(least, (h[at:at + 4096, None] * _FACTORS).min(axis=0), out=least)
    samples = mix(least.astype(np.uint64) + (np.arange(_SAMPLES, dtype=np.uint64) << np.uint64(32)))
    bands = mix((samples.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64))
    flips = np.bincount((samples % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return bands.view(np.int64), np.packbits(flips.astype(np.uint8)).view(np.int64)


def sketch_limit(percent: int) -> int:
    """Differing sketch bits up to which a pair may still be linked.

    A pair at the threshold stays below this limit but for chances of about one in a million:
    five standard deviations of the samples' agreement, and of the bits that cancel out.
    """
    j = percent / 100
    apart = 2 * _SAMPLES * (1 - j + 5 * math.sqrt(j * (1 - j) / _SAMPLES))
    bits = SKETCH_BITS / 2 * (1 - math.exp(-2 * apart / SKETCH_BITS))
    return math.ceil(bits + 5 * math.sqrt(apart * apart / SKETCH_BITS / 2))


def _signatures(nodes: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                s = shingle_set(text, words)
                bands, sketch = signature(s) if len(s) else ([], [])
                rows.append((node, len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), bands, sketch))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5,
                                                (pa.int64(), pa.int64(), pa.binary(), longs, longs))],
                ["node", "n_shingles", "digest", "bands", "sketch"])

    return nodes.select("node", F.col("text").cast("binary")).mapInArrow(sign, SIGNATURE_DDL)


def _sets(nodes: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``wanted`` (``node`` and ``pivots``) with the ``shingles`` of each node's text, read again."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t, words).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int64())), batch.column(2)],
                ["node", "shingles", "pivots"])

    return settle(nodes.select("node", F.col("text").cast("binary").alias("text")).join(wanted, "node")
                  .select("node", "text", "pivots").mapInArrow(read, SETS_DDL), "near-duplicate-sets")


def _confirmed(pairs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Of ``a, b`` pairs, those whose full sets are similar enough.

    Each set travels once to every central document it is compared with.
    """
    wanted = (pairs.select(F.col("b").alias("node"), F.col("a").alias("pivot"))
              .union(pairs.select("a", F.lit(None).cast("long"))).groupBy("node")
              .agg(F.collect_set("pivot").alias("pivots")))
    known = _sets(nodes, wanted, words)
    centre = known.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    common = F.size(F.array_intersect("left", "right"))
    return (known.select(F.explode("pivots").alias("a"), F.col("node").alias("b"), F.col("shingles").alias("right"))
            .join(centre, "a")
            .select("a", "b", common.cast("long").alias("n"), (F.size("left") + F.size("right")).alias("all"))
            .where(F.lit(100) * F.col("n") >= F.lit(percent) * (F.col("all") - F.col("n")))
            .select("a", "b"))


def _apart(left: str, right: str) -> F.Column:
    """Bits in which two sketches differ."""
    return F.aggregate(F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda total, bits: total + bits)


def _central_pairs(members: DataFrame, limit: int) -> DataFrame:
    """Every bucket's members paired with its most central one, unless their sketches are far apart.

    The more members share a document's buckets, over all bands, the more central it is. Copies of
    one original differ from each other more than from it, and its buckets are the fullest.
    """
    keys = members.select("node", F.explode("bands").alias("band"))
    full = keys.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = settle(keys.join(full, "band"), "near-duplicate-buckets")
    weight = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    centre = shared.join(weight, "node").groupBy("band").agg(
        F.min(F.struct((-F.col("weight")).alias("w"), "node")).alias("c")).select("band", F.col("c.node").alias("a"))
    pairs = shared.join(centre, "band").where("node <> a").select("a", F.col("node").alias("b")).distinct()
    sketches = members.select("node", "sketch")
    return (pairs.join(sketches.toDF("b", "right"), "b").join(sketches.toDF("a", "left"), "a")
            .where(_apart("left", "right") <= limit).select("a", "b"))


def _rows(table: pa.Table, column: str) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return table[column].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


class Block:
    """Members of one bucket, or two parts of a large one, to be compared across components."""

    def __init__(self, key: tuple, table: pa.Table, limit: int):
        self.node, self.root, own = (table[c].to_numpy().copy() for c in ("node", "root", "own"))
        self.sketch, self.bands = _rows(table, "sketch").view(np.uint64), _rows(table, "bands")
        band, self.i, self.j = (k.as_py() for k in key)
        self.here = int(np.flatnonzero(self.bands[0] == band)[0])
        self.left, self.right = np.flatnonzero(own == self.i), np.flatnonzero(own == self.j)
        self.limit = limit

    def close(self, x: int) -> np.ndarray:
        """Members of other components near ``x`` by sketch. Pairs count in their first bucket only."""
        near = self.right[self.root[self.right] != self.root[x]]
        if self.i == self.j:
            near = near[self.node[near] > self.node[x]]
        near = near[np.bitwise_count(self.sketch[near] ^ self.sketch[x]).sum(axis=1) <= self.limit]
        return near[~(self.bands[near, :self.here] == self.bands[x, :self.here]).any(axis=1)]


def _deal(keys: DataFrame) -> DataFrame:
    """Members of buckets with several components (``node, root, band``), dealt to pairs of blocks ``i, j``.

    In a bucket of more than one block, members of its largest component meet only those of others, so
    a few strays among very many near copies cost little more than reading the bucket.
    """
    mixed = keys.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.min("root").alias("r0"), F.max("root").alias("r1")).where("r0 < r1")
    met = settle(keys.join(mixed.select("band", "n"), "band"), "near-duplicate-mixed")
    largest = (met.where(F.col("n") > BLOCK_MEMBERS).groupBy("band", "root").agg(F.count(F.lit(1)).alias("size"))
               .groupBy("band").agg(F.max(F.struct("size", "root")).alias("top")))
    inside = F.coalesce(F.col("root") == F.col("top.root"), F.lit(False))
    size = F.coalesce("top.size", F.lit(0))
    blocks = lambda n: F.ceil(n / BLOCK_MEMBERS).cast("int")
    place = lambda among: F.pmod(F.xxhash64("node"), among).cast("int")
    return (met.join(largest, "band", "left")
            .withColumns({"inside": inside, "outer": blocks(F.col("n") - size), "inner": blocks(size)})
            .withColumn("own", F.when(F.col("inside"), F.col("outer") + place(F.col("inner")))
                                .otherwise(place(F.col("outer"))))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("outer") - 1 + F.when(
                F.col("inside"), 0).otherwise(F.col("inner")))))
            .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                    "own", "node", "root"))


def _across(members: DataFrame, roots: DataFrame, nodes: DataFrame, limit: int, words: int,
            percent: int) -> DataFrame:
    """Links between members that share a bucket but not, so far, a component.

    Buckets with several components are compared in blocks where they lie, first by sketch. Only
    members with a close partner get their full sets, and only links leave a task.
    """
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    part = ["band", "i", "j"]
    signs = members.select("node", "sketch", "bands")
    dealt = _deal(placed.select("node", "root", F.explode("bands").alias("band")))

    def pick(key: tuple, table: pa.Table) -> pa.Table:
        block, chosen = Block(key, table, limit), np.zeros(table.num_rows, bool)
        for x in block.left:
            near = block.close(x)
            chosen[near] = True
            chosen[x] |= len(near) > 0
        return table.select([*part, "own", "node", "root"]).filter(pa.array(chosen))

    def link(key: tuple, table: pa.Table) -> pa.Table:
        block, a, b = Block(key, table, limit), [], []
        sets = [s.values.to_numpy() for s in table["shingles"]]
        for x in block.left:
            near = block.close(x)
            while len(near):
                # as many sets at a time as a few megabytes hold
                size = np.array([len(sets[y]) for y in near])
                most = max(1, int(np.searchsorted(np.cumsum(size), 1 << 20)))
                some, size, near = near[:most], size[:most], near[most:]
                held = np.concatenate([sets[y] for y in some])
                at = np.minimum(np.searchsorted(sets[x].view(np.uint64), held.view(np.uint64)), len(sets[x]) - 1)
                common = np.add.reduceat((sets[x][at] == held).astype(np.int64), np.cumsum(size) - size)
                for y in some[100 * common >= percent * (len(sets[x]) + size - common)]:
                    if block.root[y] != block.root[x]:
                        a.append(block.node[x])
                        b.append(block.node[y])
                        block.root[block.root == block.root[y]] = block.root[x]
                near = near[block.root[near] != block.root[x]]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    picked = settle(dealt.join(signs, "node").groupBy(*part).applyInArrow(
        pick, "band long, i int, j int, own int, node long, root long"), "near-duplicate-close")
    wanted = picked.select("node").distinct().withColumn("pivots", F.array().cast("array<long>"))
    sets = _sets(nodes, wanted, words).select("node", "shingles")
    return picked.join(signs, "node").join(sets, "node").groupBy(*part).applyInArrow(link, "a long, b long")


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` stored once with a unique ``node`` for each row."""
    return settle(docs.withColumn("node", F.monotonically_increasing_id()), "near-duplicate-rows")


def duplicate_groups(nodes: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``nodes`` (``node`` unique, ``doc_id``, ``text``) by near-duplication.

    Two documents are linked if 100 * shared shingles >= ``percent`` * shingles of either.
    Returns ``node, doc_id, n_shingles, component_id, kept``: the smallest ``doc_id`` reachable
    over links, and whether this row is the one to keep of its group. Documents without words
    are linked with nothing and kept. Of rows that share their ``doc_id`` and group, one is kept.
    NULL ids come after all others. An empty table gives an empty one.
    """
    signed = settle(_signatures(nodes, words), "near-duplicate-signatures")
    some = signed.where("n_shingles > 0")
    members = settle(some.groupBy("digest").agg(
        F.min("node").alias("node"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")),
        "near-duplicate-classes")
    limit = sketch_limit(percent)
    links = settle(_confirmed(_central_pairs(members, limit), nodes, words, percent), "near-duplicate-links")
    roots = connected_components(links)
    more = _across(members, roots, nodes, limit, words, percent)
    roots = connected_components(roots.toDF("a", "b").union(more))
    classes = (members.select("digest", "node").join(roots, "node", "left")
               .select("digest", F.coalesce("root", "node").alias("root")))
    rows = (signed.select("node", "n_shingles", "digest").join(nodes.select("node", "doc_id"), "node")
            .join(classes, "digest", "left")
            .withColumn("root", F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("node"))))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "node")
    first = rows.groupBy("root").agg(F.min(order).alias("first"))
    return rows.join(first, "root").select(
        "node", "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
        (F.col("node") == F.col("first.node")).alias("kept"))
