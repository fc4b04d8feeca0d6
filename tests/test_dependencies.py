"""Column dependencies, against a check of every set on plain rows."""

from __future__ import annotations

import os
from itertools import combinations

import pytest

from aidlake.operators import dependencies
from aidlake.operators.dependencies import column_dependencies
from aidlake.sources.registrations import read_registrations


def every_dependency(rows, columns):
    found = {}
    for size in range(3):
        for chosen in combinations(sorted(columns), size):
            smaller = set().union(*(found.get(s, set()) for k in range(size) for s in combinations(chosen, k)))
            values, broken = {}, set(chosen) | smaller
            for r in rows:
                first = values.setdefault(tuple(r[c] for c in chosen), r)
                if first is not r:
                    broken |= {c for c in columns if c not in broken and r[c] != first[c]}
            for c in set(columns) - broken:
                found.setdefault(chosen, set()).add(c)
                yield ",".join(chosen), c, len(values)


@pytest.mark.parametrize("sample_rows", [50_000, 5])
def test_planted_dependencies_are_found(spark, sample_rows):
    """A small sample refutes less, and the result stays the same."""
    df = spark.range(300).selectExpr(
        "id % 12 AS a", "id % 25 AS b", "IF(id % 12 < 6, NULL, 'late') AS `from.a`", "(id % 12) * (id % 25) AS both",
        "CAST(NULL AS STRING) AS nothing", "IF(id = 7, DOUBLE('NaN'), 1.5D * (id % 2)) AS odd", "id % 7 AS free")
    rows = [{**r.asDict(), "odd": str(r.odd)} for r in df.collect()]
    got = set(map(tuple, column_dependencies(df.union(df), sample_rows).collect()))
    assert got == set(every_dependency(rows, df.columns))
    assert {("", "nothing", 1), ("a", "from.a", 12), ("a,b", "both", 300)} <= got


def test_registrations_equal_a_plain_search(spark, data_root):
    columns = ["censusBlockId", "censusYear", "damagedStateAbbreviation", "disasterNumber", "id", "inspected",
               "highWaterLocation", "roofDamage", "roofDamageAmount", "rpfvl", "grossIncome", "waterLevel"]
    for folder in ("odd", "sf0.001"):
        df = read_registrations(spark, os.path.join(data_root, folder)).select(*columns)
        rows = [r.asDict() for r in df.collect()]
        assert set(map(tuple, column_dependencies(df, 200).collect())) == set(every_dependency(rows, columns))


def test_no_rows_have_no_dependencies(spark):
    assert column_dependencies(spark.range(0)).isEmpty()


def test_sets_with_a_nearly_unique_column_are_decided_by_its_repeats(spark):
    """Only few rows share an ``id``; one such pair breaks ``id -> b``, and ``id, a`` still determines b."""
    df = spark.range(400).selectExpr("IF(id < 392, id, IF(id < 396, id - 8, NULL)) AS id", "id % 9 AS a",
                                     "(id % 9) * 2 + IF(id = 395, 1, 0) AS b", "id % 5 AS c")
    rows = [r.asDict() for r in df.collect()]
    found = dependencies._repeats(df, "id", 400, 50)
    assert (found.table.count(), found.once) == (12, 388)
    assert dependencies._repeats(df.union(df), "id", 800, 50) is None
    for sample_rows in (20, 50_000):
        assert set(map(tuple, column_dependencies(df, sample_rows).collect())) == set(every_dependency(rows, df.columns))
