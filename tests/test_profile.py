"""Profiles without an exact SQL statement: checked against brute-force counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from aidlake.operators import medians
from aidlake.plans import profile_jobs
from aidlake.sources.registrations import read_registrations


def test_preview_rows_transposes_the_same_rows(spark, sf_mid):
    raw = read_registrations(spark, sf_mid)
    out = profile_jobs.preview_rows(spark, sf_mid).toPandas()
    assert list(out["column_name"]) == raw.columns
    assert list(out["ordinal"]) == list(range(1, 43))
    # the id column identifies the three picked rows; every other column comes from them
    ids = [out.loc[out.column_name == "id", f"row_{i}"].iloc[0] for i in (1, 2, 3)]
    picked = raw.where(F.col("id").isin(ids)).toPandas()
    for i, rid in enumerate(ids, start=1):
        row = picked[picked.id == rid].astype(str)
        cities = set(row["damagedCity"])
        assert out.loc[out.column_name == "damagedCity", f"row_{i}"].iloc[0] in cities | {None}


def test_approx_top_values_error_bounds(spark, odd_dir):
    raw = read_registrations(spark, odd_dir)
    got = profile_jobs.approx_top_values(spark, odd_dir).toPandas()
    for col in ["damagedZipCode", "damagedCity"]:
        exact = (raw.where(F.col(col).isNotNull()).groupBy(col).count().toPandas()
                    .set_index(col)["count"].sort_values(ascending=False))
        n = int(exact.sum())
        mine = got[got.column_name == col]
        assert 0 < len(mine) <= 10
        for value, est in zip(mine["value"], mine["est_count"]):
            assert abs(exact[value] - est) <= 0.001 * n
        tenth = int(exact.iloc[9]) if len(exact) >= 10 else 0
        must = set(exact[exact > tenth + 0.002 * n].index)
        assert must <= set(mine["value"])


def test_approx_median_rank_error(spark, sf_mid):
    raw = read_registrations(spark, sf_mid).where(F.col("grossIncome") > 0)
    got = profile_jobs.approx_state_income_medians(spark, sf_mid).toPandas()
    pdf = raw.select("damagedStateAbbreviation", "grossIncome").toPandas()
    for _, row in got.iterrows():
        st = row["damagedStateAbbreviation"]
        vals = sorted(pdf[pdf.damagedStateAbbreviation.isna()]["grossIncome"] if st is None
                      else pdf[pdf.damagedStateAbbreviation == st]["grossIncome"])
        n = len(vals)
        assert row["n"] == n
        assert row["approx_median"] in vals
        ranks = [i + 1 for i, v in enumerate(vals) if v == row["approx_median"]]
        assert min(abs(r - n / 2) for r in ranks) <= max(0.01 * n, 1)


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 4), ("a", 10), ("b", 5), ("b", None)],
                               "g string, v bigint")
    out = {r.g: r.m for r in medians.exact_median(df, ["g"], "v", "m").collect()}
    assert out == {"a": 3.0, "b": 5.0}
