"""Token ids stored as compressed byte or bit planes, and read back per document.

Neighbouring ids share little, but their high bytes are nearly constant. Each block of ids is
transposed so that equal bytes (or bits) of all its ids lie together, and every such plane is
compressed on its own with zstandard, which saves far more than compressing ids as they stand.

A stored corpus is a folder with two Parquet tables:

``segments``  one row for each run of whole documents: its documents' ids and lengths, and its
              blocks, each with the compressed planes of up to ``BLOCK`` ids;
``index``     one row for each block: where it starts in the whole corpus, how many ids it
              holds, its planes' sizes, so that a reader can fetch any range of ids.

Parquet carries the planes so that Spark's committer makes a stored corpus whole or absent on
any file system, whatever happens to single executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlake.llm.tokens import id_cache

BLOCK = 65_536
# Ids gathered before a segment is closed; one longer document still makes one segment.
SEGMENT_IDS = 1 << 20

SEGMENTS = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()),
    ("shard_start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("block_ids", pa.list_(pa.int32())), ("planes", pa.list_(pa.list_(pa.binary()))),
])
SEGMENTS_DDL = ("shard int, segment int, shard_start long, n_ids long, doc_ids array<long>, "
                "lengths array<long>, block_ids array<int>, planes array<array<binary>>")
READ_DDL = "shard int, doc_id long, shard_start long, ids binary"


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The planes of one block, lowest first: 4 byte planes or 32 bit planes."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return [raw[:, k].tobytes() for k in range(4)]
    unpacked = np.unpackbits(raw, axis=1, bitorder="little")
    return [np.packbits(unpacked[:, k], bitorder="little").tobytes() for k in range(32)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids whose planes :func:`to_planes` made; the number of planes tells their kind."""
    if len(planes) == 4:
        raw = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
    else:
        bits = [np.unpackbits(np.frombuffer(p, np.uint8), count=n, bitorder="little")
                for p in planes]
        raw = np.packbits(np.stack(bits, axis=1), axis=1, bitorder="little")
    return np.ascontiguousarray(raw).view("<u4").reshape(-1)


def write_ids(docs: DataFrame, tokenizer_json: str, path: str, end_id: int,
              bits: bool = False, level: int = 3) -> None:
    """Encode every row's ``text``, append ``end_id``, and store all ids under ``path``.

    Documents are stored in ascending ``doc_id`` order, NULL ids first; rows that share an id
    are each stored. A NULL or empty text holds ``end_id`` alone. An empty table gives an empty
    corpus. Other columns are ignored. ``path`` must not exist yet.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encoder, squeeze = id_cache(tokenizer_json), zstandard.ZstdCompressor(level=level).compress
        shard, done, number = TaskContext.get().partitionId(), 0, 0
        names: list[int | None] = []
        parts: list[bytes] = []

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            blocks = [ids[i:i + BLOCK] for i in range(0, len(ids), BLOCK)]
            row = {"shard": shard, "segment": number, "shard_start": done, "n_ids": len(ids),
                   "doc_ids": names, "lengths": [len(p) // 4 for p in parts],
                   "block_ids": [len(b) for b in blocks],
                   "planes": [[squeeze(p) for p in to_planes(b, bits)] for b in blocks]}
            return pa.RecordBatch.from_pylist([row], schema=SEGMENTS)

        held = 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                names.append(name)
                parts.append(encoder.ids(text) + end)
                held += len(parts[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield segment()
                    done, number, held = done + held, number + 1, 0
                    names.clear()
                    parts.clear()
        if names:
            yield segment()

    spark = docs.sparkSession
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                   .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(segments, SEGMENTS_DDL)
            .write.option("compression", "uncompressed").parquet(f"{path}/segments"))
    _block_index(spark, path).write.parquet(f"{path}/index")


def _segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENTS_DDL).parquet(f"{path}/segments")


def _shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """Ids before each shard. One row for each task that wrote, so one window holds them all."""
    sizes = _segments(spark, path).groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))


def _block_index(spark: SparkSession, path: str) -> DataFrame:
    sizes = F.transform("planes", lambda block: F.transform(block, F.octet_length))
    blocks = _segments(spark, path).select(
        "shard", "segment", "shard_start",
        F.posexplode(F.arrays_zip("block_ids", sizes.alias("plane_bytes"))).alias("block", "b"))
    return (blocks.join(F.broadcast(_shard_starts(spark, path)), "shard")
                  .select("shard", "segment", "block",
                          (F.col("before") + F.col("shard_start") + F.col("block") * BLOCK)
                          .alias("start"),
                          F.col("b.block_ids").alias("n_ids"), F.col("b.plane_bytes")))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The stored corpus, one row for each document: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds the document's ids as
    little-endian unsigned 32-bit integers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in range(batch.num_rows):
                s = batch.slice(row, 1).to_pylist()[0]
                ids = b"".join(from_planes([expand(p) for p in planes], n).tobytes()
                               for n, planes in zip(s["block_ids"], s["planes"]))
                ends = np.cumsum([0, *s["lengths"]])
                yield pa.RecordBatch.from_arrays([
                    pa.array([s["shard"]] * len(s["doc_ids"]), pa.int32()),
                    pa.array(s["doc_ids"], pa.int64()),
                    pa.array(s["shard_start"] + ends[:-1], pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                ], ["shard", "doc_id", "shard_start", "ids"])

    # one row for each writing task: small enough to go to every executor
    starts = F.broadcast(_shard_starts(spark, path))
    return (_segments(spark, path).mapInArrow(documents, READ_DDL).join(starts, "shard")
            .select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "ids"))
