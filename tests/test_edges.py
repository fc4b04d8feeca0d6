"""Edge cases of rounding, histograms and grouped rates on hand-built rows."""

from __future__ import annotations

import pytest

from aidlake.functions.rounding import pct_half_up, ratio_half_up
from aidlake.operators import analytics


def test_percentages_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 16), (1, 3), (2, 3), (0, 5), (-1, 16), (1, 0)],
                               "num bigint, den bigint")
    got = [r.p for r in df.select(pct_half_up("num", "den", 1).alias("p")).collect()]
    assert got == [12.5, 6.3, 33.3, 66.7, 0.0, -6.3, None]


def test_ratio_to_two_decimals(spark):
    df = spark.createDataFrame([(1, 8), (5, 3)], "num bigint, den bigint")
    got = [r.p for r in df.select(ratio_half_up("num", "den", 1, 2).alias("p")).collect()]
    assert got == [0.13, 1.67]


def test_histogram_constant_label_and_edges(spark):
    rows = [(5.0, 0)] * 4 + [(0.0, 1), (60.0, 1), (30.0, 1), (59.999, 1)]
    df = spark.createDataFrame(rows, "grossIncome double, habitabilityRepairsRequired bigint")
    hist = analytics.income_histogram(df).toPandas()
    assert len(hist) == 120
    for label, grp in hist.groupby("label"):
        width = grp.bin_end.iloc[0] - grp.bin_start.iloc[0]
        assert (grp.density * width).sum() == pytest.approx(1.0)
    zero = hist[hist.label == 0]
    assert zero.bin_start.min() == pytest.approx(4.5) and zero.bin_end.max() == pytest.approx(5.5)
    one = hist[hist.label == 1].set_index("bin")
    assert one.loc[60, "n"] == 2 and one.loc[31, "n"] == 1 and one.loc[1, "n"] == 1


def test_grouped_rate_floor_and_null_groups(spark):
    rows = [("A", 1)] * 999 + [("B", 0)] * 1000 + [(None, 1)] * 1000
    df = spark.createDataFrame(rows, "s string, habitabilityRepairsRequired bigint")
    got = {r.s: (r.total, r.repairs_needed) for r in
           analytics.grouped_rate(df, ["s"], min_count=1000).collect()}
    assert got == {"B": (1000, 0), None: (1000, 1000)}


def test_duplicate_keys_versions(spark):
    rows = [("a", 1, None), ("a", 1, None), ("b", 1, 2), ("b", 1, 3), ("c", 1, 1)]
    df = spark.createDataFrame(rows, "id string, x bigint, y bigint")
    got = {r.id: (r.n_rows, r.n_versions) for r in analytics.duplicate_keys(df).collect()}
    assert got == {"a": (2, 1), "b": (2, 2)}


def test_damage_rates_long_missing_label(spark):
    df = spark.createDataFrame([(0, 10.0, 20.0, 30.0, 40.0)],
                               "repairs_required bigint, pct_flood double, pct_foundation double, "
                               "pct_roof double, pct_destroyed double")
    got = {r.damage_type: (r.pct_no_repairs, r.pct_repairs)
           for r in analytics.damage_rates_long(df).collect()}
    assert got == {"Flood": (10.0, None), "Foundation": (20.0, None), "Roof": (30.0, None),
                   "Destroyed": (40.0, None)}
