"""Nearest neighbours by cross-polytope hashing with multiprobe tables and exact reranking.

A table's hash turns a vector by fast Hadamard pseudo-rotations (random signs, then a Hadamard
transform, three times) and takes the signed axis it then points to most. Near vectors tend to
point to the same axis. A query looks into the buckets of the axes it points to most, in every
table, and all candidates found are ranked by their exact inner product.

How many buckets a query has to open depends on the data: few if neighbours are close, many if
they are hardly nearer than any other vector. The number is the smallest that reaches the wanted
recall on a bounded sample of queries, measured against a complete search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlake.llm.stored import settle

TABLES = 8
ROTATIONS = 3
# Vectors of one bucket that a task holds at a time, and queries compared with them.
BLOCK_VECTORS, BLOCK_QUERIES = 50_000, 5_000
# Queries and vectors the number of probes is chosen on.
TRIAL_QUERIES, TRIAL_VECTORS = 200, 20_000
WANTED_RECALL = 0.95


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """The rows of ``x`` under the pseudo-rotation of ``table``, padded to a power of two."""
    width = 1 << max(0, (x.shape[1] - 1).bit_length())
    rng = np.random.default_rng((table, width))
    out = np.zeros((len(x), width))
    out[:, :x.shape[1]] = x
    for _ in range(ROTATIONS):
        out *= rng.choice((-1.0, 1.0), width)
        step = 1
        while step < width:
            pair = out.reshape(len(x), -1, 2, step)
            a, b = pair[:, :, 0].copy(), pair[:, :, 1].copy()
            pair[:, :, 0], pair[:, :, 1] = a + b, a - b
            step *= 2
        out /= np.sqrt(width)
    return out


def probes(x: np.ndarray, table: int, n: int) -> np.ndarray:
    """The ``n`` signed axes each row points to most, the best first."""
    turned = rotate(x, table)
    both = np.concatenate([turned, -turned], axis=1)
    if n == 1:
        return both.argmax(axis=1)[:, None]
    return np.argsort(-both, axis=1, kind="stable")[:, :n]


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, v`` of all rows with a finite, non-zero vector."""
    v = F.col(vector_column).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.select(F.col(id_column).cast("long").alias("id"), v.alias("v"))
            .where("id is not null and v is not null")
            .where(F.forall("v", finite) & F.exists("v", lambda x: x != 0)))


def _buckets(rows: DataFrame, tables: int, n: int | None) -> DataFrame:
    """A row for each table and axis: ``key`` and ``v`` of its vector. ``n`` None: every axis."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, lists = batch.column(0).to_numpy(), batch.column(1)
            width = lists.value_lengths().to_numpy()
            for d in np.unique(width):  # vectors of another length lie in another space
                at = np.flatnonzero(width == d)
                x = lists.take(pa.array(at)).flatten().to_numpy().reshape(len(at), d)
                for table in range(tables):
                    count = n or 2 << max(0, int(d - 1).bit_length())
                    axes = probes(x, table, count)
                    take = np.repeat(np.arange(len(at)), axes.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(take), d, np.int64)), pa.array(np.full(len(take), table, np.int64)),
                         pa.array(axes.ravel().astype(np.int64)), pa.array(key[at][take]),
                         lists.take(pa.array(at[take]))], ["d", "t", "axis", "key", "v"])

    return rows.select("key", "v").mapInArrow(hashed, "d long, t long, axis long, key long, v array<double>")


def exact(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products row by row, summed in one order wherever the rows stand."""
    return (q * c).sum(axis=1)


def closest(near: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` largest values, and of all that may equal the last of them.

    A matrix product can differ from the exact score in its last digits, hence the margin.
    """
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    margin = 1e-9 * np.maximum(1.0, np.abs(near).max(axis=1))
    least = np.take_along_axis(near, best, axis=1).min(axis=1) - margin
    tied = np.flatnonzero((near >= least[:, None]).sum(axis=1) > k)
    clear = np.setdiff1d(np.arange(len(near)), tied)
    more, at = np.nonzero(near[tied] >= least[tied, None])
    return np.concatenate([np.repeat(clear, k), tied[more]]), np.concatenate([best[clear].ravel(), at])


def _closest(queries: DataFrame, index: DataFrame, tables: int, n: int | None, k: int) -> DataFrame:
    """``q, key, score``: for each distinct query vector the ``k`` nearest distinct vectors found."""
    spots = ["d", "t", "axis"]
    sizes = index.groupBy(*spots).agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("parts"))
    asked = _buckets(queries, tables, n).withColumn("side", F.lit(0))
    # a bucket beyond one block is dealt over several tasks, and queries go to each of them
    deal = lambda key, parts: F.pmod(F.xxhash64(key), parts).cast("int")
    held = index.join(sizes, spots).select(*spots, deal("key", F.col("parts")).alias("part"), "key", "v", F.lit(1).alias("side"))
    asked = asked.join(sizes, spots).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    both = held.unionByName(asked.select(*spots, "part", "key", "v", "side"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        side, keys = table["side"].to_numpy(), table["key"].to_numpy()
        x = table["v"].combine_chunks().flatten().to_numpy().reshape(len(side), -1)
        qs, cs = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        rows: list[tuple] = []
        for at in range(0, len(qs) if len(cs) else 0, 256):
            block = qs[at:at + 256]
            q, c = closest(x[block] @ x[cs].T, min(k, len(cs)))
            # with very many ties, a bounded number of vectors at a time
            score = np.concatenate([exact(x[block[q[i:i + 50_000]]], x[cs[c[i:i + 50_000]]])
                                    for i in range(0, len(q), 50_000)])
            order = np.lexsort((keys[cs[c]], -score, q))
            place = np.arange(len(q)) - np.searchsorted(q[order], q[order])
            best = order[place < k]
            rows.append((keys[block[q[best]]], keys[cs[c[best]]], score[best]))
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("q", "key", "score"), columns)))

    found = both.groupBy(*spots, "part").applyInArrow(compare, "q long, key long, score double")
    return found.groupBy("q", "key").agg(F.max("score").alias("score"))


def _choose_probes(distinct: DataFrame, k: int, tables: int) -> int:
    """The fewest probes a table that find ``WANTED_RECALL`` of a sample's true neighbours."""
    ordered = lambda salt: distinct.orderBy(F.xxhash64("key", F.lit(salt)))
    held = ordered(1).select("v").limit(TRIAL_VECTORS).toArrow()["v"].to_pylist()
    if not held:
        return 1
    d = max(map(len, held))
    x = np.array([v for v in held if len(v) == d])
    q = x[:TRIAL_QUERIES]
    near = q @ x.T
    near[np.arange(len(q)), np.arange(len(q))] = -np.inf
    true = np.argsort(-near, axis=1)[:, :min(k, len(x) - 1)]
    place = np.full(true.shape, np.inf)
    for table in range(tables):
        own = probes(x, table, 1)[:, 0]
        order = probes(q, table, 2 << max(0, (d - 1).bit_length()))
        rank = np.argsort(order, axis=1)
        place = np.minimum(place, np.take_along_axis(rank, own[true], axis=1))
    return int(np.quantile(place, WANTED_RECALL, method="higher")) + 1 if place.size else 1


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding", tables: int = TABLES) -> DataFrame:
    """The ``k`` nearest other rows of each row that ``is_query`` (over ``id``) picks.

    Returns ``query_id, rank, vec_id, score``: nearest first, ties to the smaller id; the score is
    the inner product in double precision. Rows whose id is NULL, or whose vector is NULL, zero or
    holds a NULL or non-finite component, take no part; vectors are compared with those of their own
    length. Equal vectors are hashed and compared once, whatever their number, and only their first
    ids can be among the nearest. Queries with too few candidates search every bucket. An empty
    table gives an empty one.
    """
    rows = settle(usable(vectors, id_column, vector_column), "vector-rows")
    rows = rows.withColumn("query", is_query)
    # k + 1 ids of each distinct vector are enough: one of them may be the query itself
    part = F.pmod(F.xxhash64("id"), F.lit(64))
    some = rows.groupBy("v", part.alias("part")).agg(
        F.slice(F.sort_array(F.collect_list("id")), 1, k + 1).alias("ids"), F.max("query").alias("query"))
    distinct = some.groupBy("v").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids"), F.max("query").alias("query"))
    distinct = settle(distinct.withColumn("key", F.col("ids")[0]), "vector-classes")
    asked, ids = distinct.where("query"), distinct.select("key", "ids")
    index = settle(_buckets(distinct, tables, 1), "vector-index")
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "id")))

    def ranks(found: DataFrame) -> DataFrame:
        each = found.join(ids, "key").select("q", "score", F.explode("ids").alias("id"))
        return each.groupBy("q").agg(F.slice(ranked, 1, k + 1).alias("near"))

    n = _choose_probes(distinct, k, tables)
    near = settle(ranks(_closest(asked, index, tables, n, k + 1)), "vector-neighbours")
    short = asked.join(near.where(F.size("near") <= k).select(F.col("q").alias("key")), "key", "left_semi")
    short = short.unionByName(asked.join(near.select(F.col("q").alias("key")), "key", "left_anti"))
    again = ranks(_closest(short, index.where("t = 0"), 1, None, k + 1))
    near = near.where(F.size("near") > k).unionByName(again)
    queries = rows.where("query").select("id", "v").join(asked.select("v", "key"), "v").select("id", "key")
    others = F.filter("near", lambda x: x.id != F.col("query_id"))
    return (queries.select(F.col("id").alias("query_id"), F.col("key").alias("q")).join(near, "q")
            .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("rank", "n"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("n.id").alias("vec_id"),
                    (-F.col("n.far")).alias("score")))
