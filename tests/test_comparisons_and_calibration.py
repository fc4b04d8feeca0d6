"""Stable block rates, aid of like households, calibrated risks and loss ranges."""

from __future__ import annotations

import math
import random

import pytest

from aidlake.ml import calibration
from aidlake.operators import comparisons
from aidlake.plans import analysis_jobs
from aidlake.plans.cleaning_jobs import load_clean, load_reported


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_stable_rates_equal_a_walk_down_the_areas(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = load_clean(spark, data_dir, with_income=False).select("censusBlockId", "habitabilityRepairsRequired").toPandas().dropna()
    rows = rows.astype("int64").rename(columns={"habitabilityRepairsRequired": "y"})
    rate = {}

    def stable(block: int, digits: int) -> float:
        area = block // digits
        if (area, digits) not in rate:
            own = rows.y[rows.censusBlockId // digits == area]
            wider = {1: 10**4, 10**4: 10**10, 10**10: 10**13}
            above = stable(block, wider[digits]) if digits in wider else rows.y.mean()
            rate[area, digits] = (own.sum() + 20 * above) / (len(own) + 20)
        return rate[area, digits]

    got = analysis_jobs.stable_block_repair_rates(spark, data_dir).toPandas()
    assert sorted(got.censusBlockId) == sorted(rows.censusBlockId.unique()) and got.n.sum() == len(rows)
    for r in got.sample(min(150, len(got)), random_state=1).itertuples():
        assert [r.stable_rate, r.tract_rate, r.county_rate] == pytest.approx(
            [stable(r.censusBlockId, d) for d in (1, 10**4, 10**10)])
        assert min(r.block_rate, r.tract_rate) - 1e-12 <= r.stable_rate <= max(r.block_rate, r.tract_rate) + 1e-12


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_aid_gap_equals_matching_renter_by_renter(spark, request, which):
    data_dir = request.getfixturevalue(which)
    d = load_reported(spark, data_dir).toPandas()
    d = d[(d.grossIncome > 0) & (d.grossIncome < 200_000) & d.ownRent.isin(["Owner", "Renter"])].copy()
    d["fifth"] = [1 + 5 * int(x) // len(d) for x in d.grossIncome.rank(method="min") - 1]
    d["size"] = d.householdComposition.clip(upper=5)
    d["aid"] = d.rentalAssistanceAmount + d.repairAmount + d.replacementAmount
    keys = ["disasterNumber", "habitabilityRepairsRequired", "destroyed", "floodDamage", "roofDamage", "foundationDamage", "fifth", "size"]
    owners = {k: g.aid for k, g in d[d.ownRent == "Owner"].groupby(keys)}
    expected = {}
    for disaster, renters in d[d.ownRent == "Renter"].groupby("disasterNumber"):
        pairs = [(r.aid, owners[k]) for r, k in zip(renters.itertuples(), zip(*(renters[c] for c in keys))) if k in owners]
        mean = lambda values: sum(values) / len(pairs) if pairs else None
        expected[disaster] = (len(renters), len(pairs), mean([a > 0 for a, _ in pairs]), mean([(o > 0).mean() for _, o in pairs]),
                              mean([a for a, _ in pairs]), mean([o.mean() for _, o in pairs]))
    got = {r[0]: tuple(r)[1:] for r in analysis_jobs.aid_gap_like_households(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v) for k, v in expected.items())


def test_empty_tables_give_no_rates(spark, sf_small):
    assert comparisons.stable_block_rates(load_clean(spark, sf_small, with_income=False).limit(0)).count() == 0
    assert comparisons.aid_gap(load_reported(spark, sf_small).limit(0)).count() == 0


def test_calibration_rises_and_matches_real_shares(spark):
    rng = random.Random(5)
    draws = [(s, int(rng.random() < s * s)) for s in (rng.random() for _ in range(6000))]
    rows = spark.createDataFrame(draws, "probability double, target int")
    model = calibration.fit_calibration(rows.limit(3000))
    checked = calibration.calibrate(rows, model).orderBy("probability").collect()
    risks = [r.calibrated for r in checked]
    assert risks == sorted(risks) and 0 <= risks[0] and risks[-1] <= 1
    table = calibration.reliability(calibration.calibrate(rows, model), {"score": "probability", "calibrated": "calibrated"}).toPandas()
    off = {s: (t.n * t.mean_risk - t.repairs).abs().sum() for s, t in table.groupby("stage")}
    assert off["calibrated"] < off["score"] / 3
    assert set(table.groupby("stage").n.sum()) == {6000} and table.groupby("stage").repairs.sum().nunique() == 1
    missing = calibration.calibrate(spark.createDataFrame([(None,)], "probability double"), model).first()
    assert missing.calibrated is None


def test_ranges_hold_nine_of_ten_further_values(spark):
    rng = random.Random(6)
    make = lambda n: spark.createDataFrame([(p, p + rng.gauss(0, 0.2 + p / 5)) for p in (rng.uniform(0, 10) for _ in range(n))],
                                           "predicted double, actual double")
    ranges = calibration.fit_ranges(make(4000), "predicted", "actual")
    further = calibration.with_ranges(make(4000), ranges, "predicted").toPandas()
    held = further.actual.between(further.low, further.high)
    assert abs(held.mean() - 0.9) < 1.7 / math.sqrt(4000)
    small, large = further.predicted < 2, further.predicted > 8
    assert held[small].mean() > 0.8 and held[large].mean() > 0.8
    width = further.high - further.low
    assert width[large].mean() > 2 * width[small].mean()
    assert calibration.fit_ranges(make(4000).limit(0), "predicted", "actual")[0].high == math.inf
