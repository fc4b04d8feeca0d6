"""Visit planning, standard places, unique registrations and aid shares on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from aidlake.operators import analytics, places, triage


def test_visits_follow_risk_and_capacity(spark):
    waiting = spark.createDataFrame(
        [(1, "a", 0.9), (1, "a", 0.2), (1, "b", 0.5), (1, "c", 0.5), (1, "d", 0.1), (2, "a", 0.3)],
        "disasterNumber bigint, id string, risk double")
    day = lambda d: dt.datetime(2020, 1, d, tzinfo=dt.timezone.utc)
    crews = spark.createDataFrame(
        [(1, 1, day(1), 1), (1, 1, day(1), 1), (2, 1, day(1), 1), (3, 1, day(2), None), (4, 1, day(3), 1),
         (5, 3, day(1), 4), (6, 1, day(2), -5)],
        "capacity_id bigint, disasterNumber bigint, day timestamp, visits bigint")
    capacity, queued = triage.daily_capacity(crews), triage.queue(waiting)
    lengths = triage.queue_lengths(queued)
    days = triage.day_places(capacity, lengths)
    plan = triage.visit_plan(queued, days)
    assert sorted((r.day.day, r.id) for r in plan.collect()) == [(1, "a"), (1, "b"), (3, "c")]
    report = sorted((r.disasterNumber, r.day.day, *r[2:]) for r in triage.daily_report(days, plan).collect())
    assert report == [(1, 1, 2, 2, 2, 0.5), (1, 2, 0, 0, 2, None), (1, 3, 1, 1, 1, 0.5), (3, 1, 4, 0, 0, None)]
    assert sorted(map(tuple, triage.never_reached(lengths, capacity).collect())) == [(1, 1), (2, 1)]


def test_places_get_one_spelling(spark):
    rows = spark.createDataFrame(
        [(" Harbor  Falls", "601"), ("HARBOR FALLS\t", "00601-1234"), ("Mayagüez", " 12345 "),
         ("  ", "1234567"), (None, None)], "damagedCity string, damagedZipCode string")
    once = places.standardise_locations(rows)
    assert [tuple(r) for r in once.collect()] == [
        ("HARBOR FALLS", "00601"), ("HARBOR FALLS", "00601"), ("MAYAGÜEZ", "12345"), (None, "1234567"),
        (None, None)]
    assert places.standardise_locations(once).collect() == once.collect()
    assert [r[1] for r in places.unrecognised_zips(once).collect()] == ["1234567"]


def test_aid_by_income_fifth(spark):
    # incomes 1 to 5, the last one twice; rows outside the range or imputed don't count
    rows = [("Owner", 1, 0, 10.0, 20.0), ("Owner", 2, 0, 0.0, 20.0), ("Renter", 3, 0, 0.0, 0.0),
            ("Renter", 4, 0, 6.0, 3.0), ("Owner", 5, 0, 1.0, 4.0), ("Owner", 5, 0, 3.0, 4.0),
            ("Owner", 2, 1, 9.0, 9.0), ("Owner", 0, 0, 9.0, 9.0), ("Unknown", 3, 0, 9.0, 9.0)]
    clean = spark.createDataFrame(
        [(o, i, f, a, 0.0, 0.0, loss, 0.0) for o, i, f, a, loss in rows],
        "ownRent string, grossIncome bigint, grossIncome_imputed bigint, rentalAssistanceAmount double, "
        "repairAmount double, replacementAmount double, rpfvl double, ppfvl double")
    found = sorted(map(tuple, analytics.aid_by_income_and_tenure(clean).collect()))
    assert found == [
        ("Owner", 1, 2, 1.0, 2.0, 1, 50.0, 10.0, 20.0, 0.25),
        ("Owner", 4, 2, 5.0, 5.0, 2, 100.0, 2.0, 4.0, 0.5),
        ("Renter", 2, 1, 3.0, 3.0, 0, 0.0, None, 0.0, None),
        ("Renter", 3, 1, 4.0, 4.0, 1, 100.0, 6.0, 3.0, 2.0)]
