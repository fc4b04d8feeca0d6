"""How far the values of delivered files lie from those of stored registrations, column by column."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlake.operators.joins import sized_lookup
from aidlake.session import ensure_checkpoint_dir

RUNNING = "part int, column int, file_name string, file_upto bigint, stored_upto bigint"
RUNNING_NAMES = [c.split()[0] for c in RUNNING.split(", ")]


def _ordered_value(field: T.StructField) -> Column:
    """A column's value in a type that all columns share and that keeps its order, NULL first."""
    value = F.col(f"`{field.name}`")
    whole = number = text = F.lit(None)
    if isinstance(field.dataType, T.StringType):
        text = value
    elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        number = value + F.lit(0.0)  # makes -0.0 equal 0.0
    elif isinstance(field.dataType, T.TimestampType):
        whole = F.unix_micros(value)
    else:
        whole = value
    return F.struct(whole.cast("bigint").alias("whole"), number.cast("double").alias("number"),
                    text.cast("string").alias("text"))


def _value_counts(df: DataFrame, columns: Sequence[str], file_name: Column) -> DataFrame:
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), _ordered_value(df.schema[c]).alias("value"))
                                for i, c in enumerate(columns)]))
    return (df.select(file_name.alias("file_name"), cells.alias("cell"))
              .groupBy("file_name", "cell.column", "cell.value").agg(F.count(F.lit(1)).alias("n")))


def _running_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each row of a file in a partition of ordered values, the file's and the registrations' rows so far.

    Only the counts reached are kept from one batch to the next.
    """
    in_files, in_stored = defaultdict(int), defaultdict(int)
    for rows in batches:
        of_file = rows["file_name"].notna()
        stored = rows["n"].where(~of_file, 0).groupby(rows["column"])
        rows["stored_upto"] = stored.cumsum() + rows["column"].map({c: in_stored[c] for c in rows["column"].unique()})
        for c, n in stored.sum().items():
            in_stored[c] += n
        found = rows[of_file]
        keys = [found["column"], found["file_name"]]
        before = [in_files[k] for k in zip(*keys)]
        yield found.assign(file_upto=found.groupby(keys)["n"].cumsum() + before)[RUNNING_NAMES]
        for k, n in found.groupby(keys)["n"].sum().items():
            in_files[k] += n


def delivery_drift(delivered: DataFrame, registrations: DataFrame, columns: Sequence[str],
                   least: float = 0.05, factor: float = 1.63) -> DataFrame:
    """Per file and column, the largest gap between the file's and the registrations' share of rows up to a value.

    This is the two-sample Kolmogorov-Smirnov distance; ``factor`` 1.63 is its limit at a one percent
    error. ``delivered`` has a ``file_name`` beside ``columns``. NULL orders first, NaN last and text by
    code point. Without registrations there is nothing to compare with, hence no rows.

    Rows are counted per value first. Spark then orders the values over all its partitions, and running
    counts inside a partition are raised by the totals of those before it. They are taken in one pass over
    the ordered values, so no column, file or partition has to fit into a task's memory.
    """
    ensure_checkpoint_dir(registrations.sparkSession)
    # A file is compared just below each of its values and at it, the registrations' rows of that value in between.
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.lit(0).cast("bigint").alias("n")),
                              F.struct(F.lit(2).alias("side"), F.col("n"))))
    in_files = (_value_counts(delivered, columns, F.col("file_name")).select("file_name", "column", "value", sides.alias("s"))
                .select("file_name", "column", "value", "s.side", "s.n"))
    in_stored = (_value_counts(registrations, columns, F.lit(None).cast("string"))
                 .select("file_name", "column", "value", F.lit(1).alias("side"), "n"))
    placed = (in_files.unionByName(in_stored).orderBy("column", "value", "side")
                      .select("file_name", "column", "n").checkpoint(eager=True)
                      .select(F.spark_partition_id().alias("part"), "*"))
    stored = F.when(F.col("file_name").isNull(), F.col("n")).otherwise(0)

    totals = placed.groupBy("part", "column", "file_name").agg(F.sum("n").alias("n"))
    column, file = Window.partitionBy("column"), Window.partitionBy("column", "file_name")
    earlier = (Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part", "column", "file_name",
        F.sum("n").over(file).alias("n_rows"), F.sum(stored).over(column).alias("n_stored"),
        F.coalesce(F.sum("n").over(file.orderBy("part").rangeBetween(*earlier)), F.lit(0)).alias("file_before"),
        F.coalesce(F.sum(stored).over(column.orderBy("part").rangeBetween(*earlier)), F.lit(0))
         .alias("stored_before")).where(F.col("file_name").isNotNull() & (F.col("n_stored") > 0))

    # Between two values of a file only the registrations' share moves, so its ends suffice.
    gap = F.abs((F.col("file_before") + F.col("file_upto")) / F.col("n_rows")
                - (F.col("stored_before") + F.col("stored_upto")) / F.col("n_stored"))
    limit = F.lit(factor) * F.sqrt(1 / F.col("n_rows") + 1 / F.col("n_stored"))
    return (placed.mapInPandas(_running_counts, RUNNING).join(sized_lookup(offsets), ["part", "column", "file_name"])
                  .groupBy("file_name", "column", "n_rows", "n_stored").agg(F.max(gap).alias("distance"))
                  .select("file_name", F.array(*map(F.lit, columns))[F.col("column")].alias("column_name"),
                          "n_rows", "distance",
                          ((F.col("distance") > least) & (F.col("distance") > limit)).alias("drifted")))


def files_to_review(drift: DataFrame) -> DataFrame:
    """Files with a drifted column, with those columns, the farthest first."""
    farthest = F.sort_array(F.collect_list(F.struct("distance", "column_name")), asc=False)
    return (drift.where("drifted").groupBy("file_name").agg(farthest.alias("found"))
                 .select("file_name", F.col("found.column_name").alias("drifted_columns")))
