"""Intermediate results kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlake.session import run_dir


def settle(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of this run and return it read back.

    Later steps then start from files that every executor can read: nothing upstream runs
    twice, and losing an executor costs only the tasks it was running.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return read_settled(df.sparkSession, path, df)


def read_settled(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path)


def number_stored(docs: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of a table read from files, beside ``node``, a unique number for each row.

    The number comes from the row's file and its place there, so it is the same in every pass and no
    row has to be written again. ``docs`` must be a plain read of a stored table, where each row stands
    once; a table that doesn't come from files is stored first.
    """
    try:
        origin = docs.metadataColumn("_metadata")
        placed = docs.select(origin["file_path"].alias("file"), origin["row_index"].alias("at"), *columns)
    except AnalysisException:
        return number_stored(settle(docs, "numbered-rows"), *columns)
    # one row for each file
    files = placed.select("file").distinct().select("file", F.row_number().over(Window.orderBy("file")).alias("k"))
    node = F.shiftleft(F.col("k").cast("long"), 36) + F.col("at")
    return placed.join(F.broadcast(files), "file").select(
        node.alias("node"), *[c for c in placed.columns if c not in ("file", "at")])
