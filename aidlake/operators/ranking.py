"""Global ranks over large tables without gathering them into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidlake.operators.joins import sized_lookup
from aidlake.session import ensure_checkpoint_dir


def rank_by(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Add a 1-based position in ``order`` (ties broken arbitrarily but consistently).

    The table is range-partitioned and sorted by Spark and materialised with a
    checkpoint, which fixes each row's partition and place. A rank is then the number
    of rows in earlier partitions plus the place within the partition; only the
    per-partition counts (one row per partition) are combined.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    placed = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_mid"))
    parts = (placed.groupBy("_part")
                   .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base")))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sized_lookup(parts.withColumn("_offset", F.coalesce(F.sum("_n").over(before),
                                                                  F.lit(0))))
    return (placed.join(offsets, "_part")
                  .withColumn(out, (F.col("_offset") + F.col("_mid") - F.col("_base") + 1)
                              .cast("bigint"))
                  .drop("_part", "_mid", "_n", "_base", "_offset"))
