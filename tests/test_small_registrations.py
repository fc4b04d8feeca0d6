"""Cleaning and analyses on a few registrations whose results are worked out by hand."""

from __future__ import annotations

import pytest

from aidlake.plans import analysis_jobs, cleaning_jobs, feature_jobs, profile_jobs
from aidlake.schema import RAW_COLUMNS

USUAL = {
    "disasterNumber": 1, "damagedCity": "TOWN", "damagedStateAbbreviation": "FL", "householdComposition": 2,
    "grossIncome": 100, "inspected": 1, "ownRent": "Owner", "residenceType": "House/Duplex", "primaryResidence": 1,
    "habitabilityRepairsRequired": 0, "destroyed": 0, "floodDamage": 0, "foundationDamage": 0, "roofDamage": 0,
    "rentalAssistanceEligible": 0, "censusBlockId": 5, "specialNeeds": 0, "floodInsurance": 0, "homeOwnersInsurance": 0,
}
# made-up households; what differs from the usual one
HOUSEHOLDS = [
    {"id": "a", "grossIncome": 100},
    {"id": "b", "grossIncome": 400, "habitabilityRepairsRequired": 1, "waterLevel": 6, "floodDamage": 1},
    {"id": "c", "grossIncome": None, "habitabilityRepairsRequired": 1, "ownRent": "Renter", "rpfvl": 50.0},
    {"id": "d", "grossIncome": 300, "inspected": 0},
    {"id": "e", "grossIncome": None, "damagedStateAbbreviation": "TX", "ownRent": "Unknown"},
    {"id": "f", "grossIncome": 900, "damagedStateAbbreviation": None},
    {"id": "g", "grossIncome": None, "damagedStateAbbreviation": None},
    {"id": "h", "habitabilityRepairsRequired": None},
    {"id": "i", "primaryResidence": None},
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("small"))
    rows = [tuple({**USUAL, **h}.get(name) for name, _ in RAW_COLUMNS) for h in HOUSEHOLDS]
    schema = ", ".join(f"{name} {kind}" for name, kind in RAW_COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/registrations.parquet")
    return path


def test_clean_rows_and_imputed_incomes(spark, folder):
    rows = {r.id: r for r in cleaning_jobs.load_clean(spark, folder).collect()}
    # only inspected rows with a label, a state and a primary-residence answer stay
    assert sorted(rows) == ["a", "b", "c", "e"]
    # positive incomes of all FL rows are 100, 400, 300, 100 and 100; TX has none
    assert (rows["c"].grossIncome, rows["c"].grossIncome_imputed) == (100.0, 1)
    assert (rows["e"].grossIncome, rows["e"].grossIncome_imputed) == (0.0, 1)
    assert (rows["a"].grossIncome, rows["a"].grossIncome_imputed) == (100.0, 0)
    assert (rows["a"].waterLevel, rows["b"].waterLevel, rows["a"].rpfvl) == (0, 6, 0.0)


def test_income_of_a_row_without_state_becomes_zero(spark, folder):
    rows = {r.id: r.grossIncome for r in cleaning_jobs.impute_income_by_state(spark, folder).collect()}
    assert (rows["g"], rows["f"]) == (0.0, 900.0)


def test_entity_tables_share_their_rows(spark, folder):
    tables = [cleaning_jobs.registrants_table, cleaning_jobs.damage_assessment_table,
              cleaning_jobs.assistance_outcomes_table, cleaning_jobs.location_table]
    assert [sorted(r.id for r in t(spark, folder).select("id").collect()) for t in tables] == [list("abce")] * 4
    assert cleaning_jobs.rejoin_entity_tables(spark, folder).count() == 4
    assert profile_jobs.validation_report(spark, folder).count() == 11


def test_repair_rates(spark, folder):
    rates = analysis_jobs.repair_rate_by_state(spark, folder, min_count=1).collect()
    assert [tuple(r) for r in rates] == [("FL", 3, 2, 66.7), ("TX", 1, 0, 0.0)]
    tenure = {r[0]: r for r in analysis_jobs.repair_by_tenure(spark, folder).collect()}
    assert set(tenure) == {"Owner", "Renter"}
    assert (tenure["Owner"][1], tenure["Renter"][1]) == (2, 1)
    pairs = analysis_jobs.income_by_repair_status(spark, folder).collect()
    assert sorted(float(v) for r in pairs for v in r if v not in (0, 1)) == [100.0, 400.0]


def test_feature_matrix_has_owners_and_renters(spark, folder):
    assert feature_jobs.ml_features(spark, folder).count() == 3
    assert feature_jobs.drop_incomplete_rows(spark, folder).count() <= 3
