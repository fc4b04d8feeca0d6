"""Exact and approximate grouped medians that stay distributed under skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 out_col: str = "median", count_col: str | None = None) -> DataFrame:
    """Exact median of ``value_col`` per group; the mean of the two middle values for an
    even count. NULL values are ignored; a group with no value has no row.

    The rows are first counted per (group, value). That aggregation shuffles on the pair,
    so one group holding a third of all rows is still spread over many tasks, and only
    its distinct values, with their multiplicities, reach the per-group step.
    """
    groups = list(group_cols)
    counted = (df.where(F.col(value_col).isNotNull())
                 .groupBy(*groups, value_col)
                 .agg(F.count(F.lit(1)).alias("_freq")))
    aggs: list[Column] = [
        F.percentile(F.col(value_col).cast("double"), F.lit(0.5), F.col("_freq")).alias(out_col)
    ]
    if count_col:
        aggs.append(F.sum("_freq").alias(count_col))
    return counted.groupBy(*groups).agg(*aggs)


def approx_median(df: DataFrame, group_cols: Sequence[str], value_col: str,
                  out_col: str = "approx_median", relative_error: float = 0.001,
                  count_col: str | None = None) -> DataFrame:
    """Median per group with bounded rank error, in one pass with bounded memory.

    Uses Spark's quantile sketch (``percentile_approx``): the returned value is present
    in the group and its rank is within ``relative_error * n`` of the exact rank.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    aggs: list[Column] = [
        F.percentile_approx(F.col(value_col).cast("double"), 0.5, accuracy).alias(out_col)
    ]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(*aggs)


def kth_smallest(df: DataFrame, value_col: str, k: int, buckets: int = 65_536,
                 final_rows: int = 200_000) -> float | None:
    """Exact k-th smallest (1-based) non-NULL value of a column, without a global sort.

    Each round counts the remaining values in ``buckets`` equal-width bins over their
    range (one scan, a histogram of at most ``buckets`` numbers) and keeps only the bin
    holding the wanted rank. Once at most ``final_rows`` values remain, or they are all
    equal, they are ordered directly. ``df`` should be materialised (checkpointed) when
    it is expensive to recompute, since each round scans it.
    """
    col = F.col(value_col)
    current = df.where(col.isNotNull() & ~F.isnan(col.cast("double")))
    stats = current.agg(F.min(col).alias("lo"), F.max(col).alias("hi"),
                        F.count(F.lit(1)).alias("n")).first()
    total = stats["n"]
    if total == 0 or k < 1 or k > total:
        return None
    lo, hi, rank = float(stats["lo"]), float(stats["hi"]), k
    while True:
        if lo == hi:
            return lo
        if total <= final_rows:
            return float(current.select(col).orderBy(col).offset(rank - 1).limit(1).first()[0])
        width = (hi - lo) / buckets
        b = F.least(F.floor((col.cast("double") - F.lit(lo)) / F.lit(width)).cast("bigint"),
                    F.lit(buckets - 1))
        hist = sorted((r["b"], r["n"]) for r in
                      current.groupBy(b.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect())
        for idx, n in hist:
            if n >= rank:
                break
            rank -= n
        current = current.where(b == F.lit(idx))
        bounds = current.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
        lo, hi, total = float(bounds["lo"]), float(bounds["hi"]), n


def global_median(df: DataFrame, value_col: str) -> tuple[int, float | None]:
    """Row count and exact median of a column (mean of the two middle values when even)."""
    n = df.where(F.col(value_col).isNotNull()).count()
    if n == 0:
        return 0, None
    if n % 2:
        return n, kth_smallest(df, value_col, (n + 1) // 2)
    low = kth_smallest(df, value_col, n // 2)
    high = kth_smallest(df, value_col, n // 2 + 1)
    return n, (low + high) / 2.0
