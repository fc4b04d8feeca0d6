"""Metrics on small hand-built label/prediction tables, including empty classes."""

from __future__ import annotations

import pytest
from aidlake.operators.medians import global_median, kth_smallest


def _table(spark, pairs):
    return spark.createDataFrame(pairs, "label bigint, prediction bigint")


def test_kth_smallest_matches_sorting(spark):
    import random
    rng = random.Random(3)
    values = [rng.lognormvariate(6, 2) for _ in range(5000)] + [7.0] * 3000
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values)
    for k in (1, 2, 2500, 4000, 8000):
        assert kth_smallest(df, "v", k, buckets=16, final_rows=100) == ordered[k - 1]
    n, med = global_median(df, "v")
    assert n == 8000 and med == pytest.approx((ordered[3999] + ordered[4000]) / 2)
