"""The published extract hides every household, and releases all that it can."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aidlake.operators import private_extract
from aidlake.plans import cleaning_jobs


def expected_rows(clean, k):
    """Rows released, kind of area by kind of area, from plain dictionaries."""
    left, out = clean, []
    areas = {"tract": lambda r: None if r.censusBlockId is None else str(r.censusBlockId // 10**4),
             "county": lambda r: None if r.censusBlockId is None else str(r.censusBlockId // 10**10),
             "state": lambda r: r.damagedStateAbbreviation}
    for level, area in areas.items():
        traits = lambda r: (area(r), r.ownRent, r.residenceType, min(r.householdComposition, 5))
        ids = defaultdict(set)
        for r in left:
            ids[traits(r)].add(r.id)
        safe = lambda r: area(r) is not None and len(ids[traits(r)]) >= k
        out += [(level, *traits(r), math.floor(r.grossIncome / 10_000) * 10_000.0, r.habitabilityRepairsRequired,
                 r.destroyed, r.floodDamage, r.roofDamage) for r in left if safe(r)]
        left = [r for r in left if not safe(r)]
    return Counter(out), len(left)


@pytest.mark.parametrize("which,k", [("sf_mid", 10), ("odd_dir", 3)])
def test_extract_equals_a_plain_release(spark, request, which, k):
    data_dir = request.getfixturevalue(which)
    clean = cleaning_jobs.load_clean(spark, data_dir)
    expected, withheld = expected_rows(clean.collect(), k)
    got = cleaning_jobs.publish_private_extract(spark, data_dir, k)
    assert "id" not in got.columns
    assert Counter(map(tuple, got.collect())) == expected
    counts = private_extract.withheld_by_state(private_extract.generalise(clean, k)).agg(
        F.sum("released").alias("released"), F.sum("withheld").alias("withheld")).first()
    assert (counts.released, counts.withheld) == (sum(expected.values()), withheld)


def test_exposed_households_are_found(spark, sf_small):
    rows = private_extract.generalise(cleaning_jobs.load_clean(spark, sf_small), 2)
    assert private_extract.exposed(rows, 2).isEmpty()
    assert not private_extract.exposed(rows, 50).isEmpty()
