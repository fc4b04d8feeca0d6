"""Draw the documents that look most like a target set, by importance weights and exact ranks.

Every run of one to three words falls into one of a fixed number of buckets. A bucket's gain says how
much more common it is in the target than in all documents, and a document's weight is the sum of its
buckets' gains. Random noise that depends on the document alone turns the highest scores into a sample
drawn in proportion to the weights.

The highest scores get exact ranks by parallel sorting with regular sampling: each task sorts its own
rows and names every n-th of them; those regular samples give splitters between segments of about equal
size; rows move to their segment and are ordered there; counts of earlier segments make the order's
places ranks. Segments beyond the last drawn row aren't moved at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlake.llm.stored import settle

BUCKETS = 10_000
LONGEST_RUN = 3
# Rows of a segment, more only where there would be more than MOST_SEGMENTS.
SEGMENT_ROWS, MOST_SEGMENTS = 50_000, 10_000
SAMPLES_PER_SEGMENT = 16

# Letters and digits of ASCII, in lower case, and all bytes beyond it; everything else separates.
_FOLD = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else c + 32 if 0x41 <= c <= 0x5A else 0x20
              for c in range(256))
# The order of the draw: highest score first, ties to the smaller id, then to the earlier row.
_KEYS = ["score", "tie", "node"]


def buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of each run of one to three words."""
    words = text.translate(_FOLD).split() if text else []
    spaced = [b" " + w for w in words]
    runs = list(map(crc32, words))
    found = runs
    for k in range(1, LONGEST_RUN):
        # a longer run's checksum goes on from that of the run without its last word
        runs = list(map(crc32, spaced[k:], runs))
        found = found + runs
    return len(words), np.fromiter(found, np.int64, len(found)) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all rows' ``text`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(buckets(text.as_py())[1], minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    sums = (texts.select(F.col("text").cast("string").cast("binary")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(BUCKETS, np.int64)
    total[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return total


def bucket_gains(every: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target."""
    ratio = ((target + 1.0) * (every.sum() + float(BUCKETS))) / ((every + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                n, found = buckets(text.as_py())
                rows.append((n, len(found), int(shared.value[found].sum())))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        read, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> F.Column:
    """Thousandths of a Gumbel variate that depends on the seed and ``doc_id`` alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def _places(batch: pa.RecordBatch, splitters: np.ndarray) -> np.ndarray:
    """The segment of each row: how many splitters stand before it."""
    rows = np.stack([batch.column(k).to_numpy() for k in _KEYS])
    both = np.concatenate([splitters, rows], axis=1)
    order = np.lexsort((both[2], both[1], -both[0]))
    before = np.cumsum(order < splitters.shape[1])
    out = np.empty(both.shape[1], np.int64)
    out[order] = before
    return out[splitters.shape[1]:]


def top_ranks(rows: DataFrame, drawn: int, total: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``node, rank`` of the ``drawn`` first of ``total`` rows (``score, tie, node``), by regular sampling."""
    size = max(segment_rows, -(-total // MOST_SEGMENTS))
    step = max(1, size // SAMPLES_PER_SEGMENT)
    order = [F.desc("score"), F.asc("tie"), F.asc("node")]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = step // 2
        for batch in batches:
            yield batch.take(pa.array(np.arange(at, batch.num_rows, step)))
            at = at - batch.num_rows if at >= batch.num_rows else (at - batch.num_rows) % step

    keys = rows.select(*_KEYS)
    samples = keys.sortWithinPartitions(*order).mapInArrow(sample, keys.schema).toArrow()
    regular = np.stack([samples[k].to_numpy() for k in _KEYS])
    regular = regular[:, np.lexsort((regular[2], regular[1], -regular[0]))]
    splitters = regular[:, SAMPLES_PER_SEGMENT::SAMPLES_PER_SEGMENT]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_places(batch, splitters))],
                                             [*_KEYS, "segment"])

    placed = settle(keys.mapInArrow(place, "score long, tie long, node long, segment long"), "resampling-segments")
    # a row for each segment
    earlier = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).select(
        "segment", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).where(F.col("before") < drawn)
    within = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    return (placed.join(F.broadcast(counts), "segment")
            .select("node", (F.col("before") + within).cast("long").alias("rank")).where(F.col("rank") <= drawn))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Rank the ``percent`` of ``docs`` that are drawn for their likeness to ``target``'s texts.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of ``docs``; ``rank`` counts from 1,
    highest score first, ties to the smaller ``doc_id``, and is NULL for rows that aren't drawn. Rows
    of fewer than ``least_words`` words are never drawn. A NULL or empty text has no features and weighs
    0. Repeated rows are drawn each, a NULL ``doc_id`` comes last among ties, other columns are ignored,
    and an empty table gives an empty one. The same rows and seed give the same draw.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = settle(weigh(docs, gains).select(
        "*", (F.col("weight") + noise(seed)).cast("long").alias("score"),
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("tie"),
        F.monotonically_increasing_id().alias("node")), "resampling-scores")
    able = scored.where(F.col("n_words") >= least_words)
    total = able.count()
    ranks = top_ranks(able, percent * total // 100, total, segment_rows)
    return scored.join(ranks, "node", "left").select("doc_id", "n_features", "weight", "score", "rank")
