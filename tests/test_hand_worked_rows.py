"""Checks, breakdowns and encodings on a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import pytest

from aidlake.ml import features
from aidlake.operators import analytics


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def entity_tables(spark):
    """Four tables: one is a row short, two repeat ids, two lack required values."""
    return {
        "registrants": spark.createDataFrame(
            [("a", 10.0), ("b", None), ("b", None), ("b", 5.0)], "id string, grossIncome double"),
        "damage_assessment": spark.createDataFrame(
            [("a", 1), ("b", None), ("c", 0), ("d", 1)], "id string, habitabilityRepairsRequired bigint"),
        "assistance_outcomes": spark.createDataFrame(
            [("a", 1), ("a", 0), ("c", 0), ("c", 1)], "id string, rentalAssistanceEligible bigint"),
        "location": spark.createDataFrame([("a",), ("b",), ("c",)], "id string"),
    }


def test_damage_types_by_label(spark):
    clean = spark.createDataFrame(
        [(1, 1, 0, 1, 0, 10, 100.0), (1, 1, 0, 0, 0, 5, 50.0), (1, 0, 0, 0, 1, 0, 0.005), (0, 0, 1, 0, 0, 0, 0.0)],
        "habitabilityRepairsRequired bigint, floodDamage bigint, foundationDamage bigint, roofDamage bigint, "
        "destroyed bigint, waterLevel bigint, rpfvl double")
    assert _rows(analytics.damage_type_breakdown(clean)) == [
        (0, 1, 0.0, 100.0, 0.0, 0.0, 0.0, 0.0),
        (1, 3, 66.7, 0.0, 33.3, 33.3, 5.0, 50.0)]


def test_only_rates_above_the_threshold_are_flagged(spark):
    rates = spark.createDataFrame([("TX", 40.0), ("FL", 40.1), ("LA", 39.9)], "state string, repair_rate_pct double")
    assert _rows(analytics.rate_bands(rates).select("state", "above_40")) == [
        ("TX", False), ("FL", True), ("LA", False)]


def test_class_balance_and_state_codes(spark):
    matrix = spark.createDataFrame(
        [(0, "TX"), (0, "FL"), (1, "TX"), (0, None), (0, "LA"), (0, "FL")], "target bigint, state string")
    assert _rows(features.class_balance(matrix)) == [(0, 5, 83.3), (1, 1, 16.7)]
    codes = features.state_codes(matrix)
    assert sorted(_rows(codes)) == [("FL", 0), ("LA", 1), ("TX", 2)]
    unseen = spark.createDataFrame([("TX",), ("SC",), (None,)], "state string")
    assert set(_rows(features.encode_states(unseen, codes))) == {("TX", 2), ("SC", None), (None, None)}
    assert set(_rows(features.encode_states(unseen, codes, unseen_code=3))) == {("TX", 2), ("SC", 3), (None, 3)}


def test_feature_vectors_keep_the_given_order(spark):
    rows = spark.createDataFrame([(1, 2.5, 3)], "a bigint, b double, c bigint")
    assert features.assemble(rows, ["c", "a", "b"]).first().features == [3.0, 1.0, 2.5]


def test_incomplete_rows_are_counted_and_dropped(spark):
    rows = spark.createDataFrame([(1, 1.0), (None, 1.0), (2, float("nan")), (3, None), (4, 0.0)], "a bigint, b double")
    assert _rows(features.incomplete_count(rows)) == [(5, 3, 2)]
    assert _rows(features.drop_incomplete(rows)) == [(1, 1.0), (4, 0.0)]
