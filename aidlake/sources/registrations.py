"""Readers for the registration tables kept as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlake.schema import POSITION_COLUMNS, RAW_NAMES
from aidlake.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def with_position(df: DataFrame) -> DataFrame:
    """Add each row's identity: a hash of its content and its number among exact copies.

    It depends on the data alone, so seeded samples and splits keyed on it stay the same when
    a table is moved, rewritten or partitioned anew. Which of several equal rows gets which
    number makes no difference.
    """
    content = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    copies = Window.partitionBy(POSITION_COLUMNS[0]).orderBy(POSITION_COLUMNS[0])
    return (df.withColumn(POSITION_COLUMNS[0], content)
              .withColumn(POSITION_COLUMNS[1], F.row_number().over(copies).cast("bigint")))


def read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw 42-column registrations table."""
    return read_table(spark, data_dir, "registrations").select(*RAW_NAMES)
