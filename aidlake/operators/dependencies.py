"""Columns of a table that one or two of its other columns determine."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlake.session import ensure_checkpoint_dir

RESULT = "determinant string, dependent string, n_values bigint"


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


class _Sample:
    """Some rows of a table as numbers, equal where values are equal.

    A set of columns that doesn't determine another here doesn't do so in the whole table either. So the
    sample only spares passes over the table; it never decides that a dependency holds.
    """

    def __init__(self, df: DataFrame):
        cells = df.select(*[F.xxhash64(_quoted(c), _quoted(c).isNull()).alias(f"c{i}")
                              for i, c in enumerate(df.columns)]).toPandas()
        self.columns = df.columns
        self.codes = np.column_stack([np.unique(cells[c], return_inverse=True)[1] for c in cells])

    def nearly_unique(self) -> list[str]:
        """Columns in which nine of ten rows have a value of their own."""
        return [c for c, codes in zip(self.columns, self.codes.T) if len(np.unique(codes)) > 0.9 * len(codes)]

    def refuted(self, determinant: Sequence[str]) -> set[str]:
        keys = self.codes[:, [self.columns.index(c) for c in determinant]]
        order = np.lexsort(keys.T) if determinant else np.arange(len(keys))
        together = (keys[order][1:] == keys[order][:-1]).all(axis=1)
        after, before = order[1:][together], order[:-1][together]
        differ = (self.codes[after] != self.codes[before]).any(axis=0)
        return {c for c, d in zip(self.columns, differ) if d}


class _Repeats(NamedTuple):
    """The rows that share their value of a column with another row, and how many values occur once.

    Only rows that agree can break a dependency, so these rows decide all sets with that column.
    """
    table: DataFrame
    sample: _Sample
    once: int


def _repeats(df: DataFrame, column: str, n_rows: int, sample_rows: int) -> _Repeats | None:
    """The repeats of a column, or None if they are more than a quarter of the table."""
    counts = df.groupBy(_quoted(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    once = counts.agg(F.count_if(F.col("_n") == 1)).first()[0]
    n_shared = n_rows - once
    if n_shared > n_rows / 4:
        return None
    ensure_checkpoint_dir(df.sparkSession)
    table = df.join(counts.where("_n > 1").select("_value"), _quoted(column).eqNullSafe(F.col("_value")),
                    "left_semi").checkpoint(eager=True)
    # whole groups of equal values, as single rows of them refute nothing
    groups = table.where(F.pmod(F.xxhash64(_quoted(column)), F.lit(1 + n_shared // sample_rows)) == 0)
    return _Repeats(table, _Sample(groups.limit(2 * sample_rows)), once)


def _determined(df: DataFrame, determinant: Sequence[str], candidates: Sequence[str]) -> tuple[set[str], int]:
    """Those of ``candidates`` that have one value for each value of ``determinant`` in all rows, and how
    many values it has. Only these columns are read, and rows are combined before they are shuffled."""
    if not candidates:
        return set(), 0
    one_value = lambda c: (F.min(c).eqNullSafe(F.max(c)) & F.count(c).isin(F.lit(0), F.count(F.lit(1))))
    groups = df.groupBy(*map(_quoted, determinant)).agg(*[one_value(_quoted(c)).alias(f"_{i}")
                                                          for i, c in enumerate(candidates)])
    row = groups.agg(F.count(F.lit(1)).alias("n"), *[F.min(f"_{i}").alias(f"_{i}")
                                                     for i in range(len(candidates))]).first()
    return {c for i, c in enumerate(candidates) if row[f"_{i}"] is not False}, row["n"]


def column_dependencies(df: DataFrame, sample_rows: int = 50_000, at_once: int = 8) -> DataFrame:
    """Smallest sets of up to two columns that determine another column, with their number of values.

    NULL equals NULL. The empty set determines columns of a single value. Sets are tried from small to
    large, and a set is left out where a smaller one inside it already does the same. What a sample of
    rows doesn't refute is checked by one aggregation for each set, ``at_once`` side by side: on all rows, or,
    for sets with a nearly unique column, on the few rows that repeat a value of it.
    A table without rows has no dependencies. Columns must be of types that have an order.
    """
    spark, columns, n_rows = df.sparkSession, sorted(df.columns), df.count()
    if n_rows == 0:
        return spark.createDataFrame([], RESULT)
    sample = _Sample(df if n_rows <= sample_rows else df.sample(sample_rows / n_rows, 42))
    repeats = {c: found for c in sample.nearly_unique() if (found := _repeats(df, c, n_rows, sample_rows))}
    found: dict[tuple[str, ...], tuple[set[str], int]] = {}

    def check(sets: Iterable[tuple[str, ...]]) -> None:
        def one(chosen: tuple[str, ...]) -> tuple[set[str], int]:
            known = set(chosen).union(*(found[s][0] for k in range(len(chosen)) for s in combinations(chosen, k)))
            part = next((repeats[c] for c in chosen if c in repeats), None)
            known |= sample.refuted(chosen) | (part.sample.refuted(chosen) if part else set())
            determined, n = _determined(part.table if part else df, chosen, [c for c in columns if c not in known])
            return determined, n + part.once if part else n
        sets = list(sets)
        with ThreadPoolExecutor(at_once) as pool:
            found.update(zip(sets, list(pool.map(one, sets))))

    check([()])
    varied = [c for c in columns if c not in found[()][0]]
    check((c,) for c in varied)
    # A column adds nothing to one that determines it.
    found.update({(c,): (set(), 0) for c in columns if c not in varied})
    check((a, b) for a, b in combinations(varied, 2) if b not in found[a,][0] and a not in found[b,][0])
    return spark.createDataFrame([(",".join(chosen), c, n) for chosen, (determined, n) in found.items()
                                  for c in sorted(determined)], RESULT)
