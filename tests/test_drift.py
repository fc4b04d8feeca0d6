"""Distances of delivered files from stored registrations, against a comparison at every value."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aidlake.operators import drift
from aidlake.plans import ingest_jobs
from aidlake.schema import RAW_NAMES
from aidlake.sources.registrations import read_registrations


def _order(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float) and math.isnan(value):
        return (2, 0)
    return (1, value.encode() if isinstance(value, str) else value)


def _distance(delivered, stored):
    a, b = sorted(map(_order, delivered)), sorted(map(_order, stored))
    far, i, j = 0.0, 0, 0
    for value in sorted(set(a) | set(b)):
        while i < len(a) and a[i] <= value:
            i += 1
        while j < len(b) and b[j] <= value:
            j += 1
        far = max(far, abs(i / len(a) - j / len(b)))
    return far


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distances_equal_a_comparison_at_every_value(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    stored = read_registrations(spark, path).collect()
    files = defaultdict(list)
    for row in ingest_jobs.csv_ingest_lenient(spark, path).collect():
        files[row.file_name].append(row)
    got = {(r.file_name, r.column_name): r for r in ingest_jobs.delivery_drift(spark, path).collect()}
    assert got.keys() == {(f, c) for f in files for c in RAW_NAMES}
    for (name, column), row in got.items():
        expected = _distance([r[column] for r in files[name]], [r[column] for r in stored])
        assert row.n_rows == len(files[name])
        assert row.distance == pytest.approx(expected, abs=1e-12), (name, column)
        limit = 1.63 * math.sqrt(1 / len(files[name]) + 1 / len(stored))
        assert row.drifted == (row.distance > 0.05 and row.distance > limit)


def test_equal_files_do_not_drift_and_a_shifted_one_is_listed(spark):
    # made-up values for the test
    stored = spark.range(1000).select((F.col("id") % 100).alias("income"),
                                      F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("city"))
    same = stored.withColumn("file_name", F.lit("same.csv"))
    shifted = stored.select(F.col("income") + 20, "city", F.lit("shifted.csv")).toDF("income", "city", "file_name")
    found = drift.delivery_drift(same.unionByName(shifted), stored, ["income", "city"])
    distances = {(r.file_name, r.column_name): r.distance for r in found.collect()}
    assert distances == {("same.csv", "income"): 0, ("same.csv", "city"): 0,
                         ("shifted.csv", "income"): pytest.approx(0.2), ("shifted.csv", "city"): 0}
    assert [tuple(r) for r in drift.files_to_review(found).collect()] == [("shifted.csv", ["income"])]
    assert drift.delivery_drift(same, stored.limit(0), ["income", "city"]).count() == 0
    assert drift.delivery_drift(same.limit(0), stored, ["income", "city"]).count() == 0


def test_counts_run_on_from_batch_to_batch_without_windows(spark):
    """A window would hold all values of a partition in a task's memory."""
    stored = spark.range(500).select((F.col("id") * 7 % 90).alias("income"), F.col("id").cast("string").alias("city"))
    files = [stored.limit(200).withColumn("file_name", F.lit("a.csv")),
             stored.where("income > 30").withColumn("file_name", F.lit("b.csv"))]
    rows = {name: df.collect() for name, df in zip(("a.csv", "b.csv"), files)}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = drift.delivery_drift(files[0].unionByName(files[1]), stored, ["income", "city"])
        got = {(r.file_name, r.column_name): r.distance for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    everything = stored.collect()
    assert got == {(f, c): pytest.approx(_distance([r[c] for r in rows[f]], [r[c] for r in everything]), abs=1e-12)
                   for f in rows for c in ("income", "city")}
    assert "Window" not in found._jdf.queryExecution().toString()
