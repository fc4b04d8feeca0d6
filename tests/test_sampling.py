"""Samples and splits: exact sizes, containment, quotas and independence of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aidlake.ml import features
from aidlake.operators import sampling
from aidlake.plans import feature_jobs
from aidlake.plans.cleaning_jobs import load_clean


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("n", [0, 1, 7, 500, 10**9])
def test_sample_exact_size_and_containment(spark, sf_mid, n):
    cleaned = load_clean(spark, sf_mid, positioned=True)
    total = cleaned.count()
    got = sampling.sample_exact(cleaned, n, 42)
    assert got.count() == min(n, total)
    if 0 < n < 1000:
        assert got.exceptAll(cleaned).count() == 0


def test_sample_ignores_partitioning(spark, sf_mid):
    cleaned = load_clean(spark, sf_mid, positioned=True)
    a = sampling.sample_exact(cleaned, 300, 7).select("_src_file", "_src_row")
    b = sampling.sample_exact(cleaned.repartition(13), 300, 7).select("_src_file", "_src_row")
    c = sampling.sample_exact(cleaned, 300, 8).select("_src_file", "_src_row")
    assert _rows(a) == _rows(b)
    assert _rows(a) != _rows(c)


def test_split_follows_the_rows_to_another_folder(spark, sf_mid, tmp_path):
    moved = str(tmp_path / "moved")
    raw = spark.read.parquet(f"{sf_mid}/registrations.parquet")
    raw.repartition(7).write.parquet(f"{moved}/registrations.parquet")
    assert _rows(feature_jobs.split_random(spark, sf_mid)) == _rows(feature_jobs.split_random(spark, moved))


def test_sample_rows_job_is_whole_input_when_small(spark, sf_small):
    got = feature_jobs.sample_rows(spark, sf_small)
    assert got.count() == load_clean(spark, sf_small).count()
    assert got.columns == load_clean(spark, sf_small).columns


def test_sample_of_exact_copies(spark):
    # many identical rows: positions keep them apart, so the size stays exact
    df = spark.range(5000).select(F.lit("same").alias("v"), F.lit(1).cast("bigint").alias("_src_file"),
                                  F.col("id").alias("_src_row"))
    assert sampling.sample_exact(df, 1234, 1).count() == 1234


def test_stratified_quotas_example():
    assert sampling.stratum_quotas({0: 61, 1: 40}, 0.2) == {0: 13, 1: 8}
    assert sum(sampling.stratum_quotas({0: 7, 1: 8}, 0.2).values()) == 3


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_split_stratified_sizes(spark, request, which):
    split = feature_jobs.split_stratified(spark, request.getfixturevalue(which)).toPandas()
    n = len(split)
    assert split.is_test.sum() == -(-n // 5)
    counts = split.groupby("target").size().to_dict()
    quotas = sampling.stratum_quotas(counts, 0.2)
    assert split[split.is_test].groupby("target").size().to_dict() == quotas


def test_split_random_size_and_repeatable(spark, sf_mid):
    a = feature_jobs.random_split(spark, sf_mid)
    n = a.count()
    assert a.where("is_test").count() == -(-n // 5)
    b = feature_jobs.random_split(spark, sf_mid)
    assert _rows(a.where("is_test").select("_src_row")) == _rows(b.where("is_test").select("_src_row"))


def test_class_weights_sum_to_rows(spark):
    train = spark.createDataFrame([(0,), (0,), (0,), (1,)], "target bigint")
    w = {r.target: r.weight for r in features.class_weights(train).collect()}
    assert w == pytest.approx({0: 2 / 3, 1: 2.0})


def test_feature_matrix_csv_roundtrip_keeps_types(spark, sf_small):
    back = feature_jobs.feature_matrix_csv_roundtrip(spark, sf_small)
    original = feature_jobs.ml_features(spark, sf_small).drop("id")
    assert back.dtypes == original.dtypes
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, original.collect()))
