"""Exactly-once outputs for ``foreachBatch``.

Structured Streaming may run a micro-batch again after a failure. Each output of a
batch is written to a folder of its own and then recorded in a commit log keyed by
(output, batch id); a replayed batch finds its outputs already recorded and skips them,
and readers take exactly one committed folder per batch. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlake.sources.tables import read_if_stored

LOG = "_commits"


class BatchOutputs:
    """Per-batch outputs of one streaming job under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        return read_if_stored(self.spark, f"{self.root}/{LOG}")

    def committed(self, name: str, batch_id: int) -> bool:
        log = self._log()
        if log is None:
            return False
        return log.where((F.col("name") == name) & (F.col("batch_id") == batch_id)).limit(1).count() > 0

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write one output of one batch once."""
        if self.committed(name, batch_id):
            return
        path = f"{self.root}/{name}/batch-{batch_id:09d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame([(name, int(batch_id), path)],
                                           "name string, batch_id bigint, path string")
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/{LOG}")

    def paths(self, name: str) -> list[tuple[int, str]]:
        """(batch id, folder) of each committed batch of an output, first commit per batch."""
        log = self._log()
        if log is None:
            return []
        rows = (log.where(F.col("name") == name).groupBy("batch_id")
                   .agg(F.min("path").alias("path")).orderBy("batch_id").collect())
        return [(r["batch_id"], r["path"]) for r in rows]

    def read(self, name: str, schema: str | None = None, with_batch: bool = False) -> DataFrame:
        """All committed batches of an output as one table (one scan over their folders)."""
        found = self.paths(name)
        if not found:
            if schema is None:
                raise FileNotFoundError(f"no committed batch of {name!r} under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        out = reader.parquet(*[path for _, path in found])
        if with_batch:
            out = out.withColumn("_batch_id", F.regexp_extract(
                F.col("_metadata.file_path"), r"batch-([0-9]+)-", 1).cast("bigint"))
        return out

    def latest(self, name: str) -> DataFrame | None:
        """The output of the newest committed batch, or None."""
        found = self.paths(name)
        return self.spark.read.parquet(found[-1][1]) if found else None
