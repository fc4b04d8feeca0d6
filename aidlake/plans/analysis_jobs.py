"""Jobs of the analysis stage: the four repair queries, their chart tables and two
further breakdowns (by disaster and by city)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidlake.operators import analytics, comparisons
from aidlake.plans.cleaning_jobs import load_clean, load_reported
from aidlake.sources.registrations import read_registrations, read_table

MIN_STATE_ROWS = 1000


def repair_rate_by_state(spark: SparkSession, data_dir: str,
                         min_count: int = MIN_STATE_ROWS) -> DataFrame:
    return analytics.repair_rate_by_state(load_clean(spark, data_dir, with_income=False), min_count)


def rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rate_bands(repair_rate_by_state(spark, data_dir))


def damage_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.damage_type_breakdown(load_clean(spark, data_dir, with_income=False))


def damage_rates_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.damage_rates_long(damage_type_breakdown(spark, data_dir))


def income_by_repair_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.income_by_repair_status(load_reported(spark, data_dir))


def repair_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.repair_by_tenure(load_clean(spark, data_dir))


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.income_histogram(income_by_repair_status(spark, data_dir))


def income_median_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.median_by_class(income_by_repair_status(spark, data_dir))


def repair_rate_by_disaster(spark: SparkSession, data_dir: str) -> DataFrame:
    disasters = read_table(spark, data_dir, "disasters")
    return analytics.repair_rate_by_disaster(load_clean(spark, data_dir, with_income=False),
                                             disasters)


def repair_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.repair_rate_by_city(load_clean(spark, data_dir, with_income=False))


def repair_rate_by_census_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rate per census block id (NULL blocks form one group)."""
    rates = analytics.grouped_rate(load_clean(spark, data_dir, with_income=False),
                                   ["censusBlockId"])
    return rates.select("censusBlockId", "total", "repairs_needed", "repair_rate_pct")


def aid_by_income_and_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.aid_by_income_and_tenure(load_reported(spark, data_dir))


def stable_block_repair_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.stable_block_rates(load_clean(spark, data_dir, with_income=False))


def aid_gap_like_households(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.aid_gap(load_reported(spark, data_dir))


def repair_need_of_all_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes that need repairs per disaster, those never assessed included."""
    return comparisons.repair_need_of_all(read_registrations(spark, data_dir))


REPAIR_NEED_OF_ALL_REGISTRATIONS_SQL = """
WITH r AS (
  SELECT disasterNumber AS d, damagedZipCode AS zip, ownRent AS o, residenceType AS t,
         CASE WHEN inspected = 1 AND id IS NOT NULL AND damagedStateAbbreviation IS NOT NULL
                   AND primaryResidence IS NOT NULL THEN habitabilityRepairsRequired END AS need
  FROM registrations),
n AS (
  SELECT d, need, COALESCE(need, AVG(need) OVER (PARTITION BY d, zip, o, t), AVG(need) OVER (PARTITION BY d, o, t),
                           AVG(need) OVER (PARTITION BY d), AVG(need) OVER ()) AS estimate
  FROM r)
SELECT d AS disasterNumber, COUNT(*) AS registrations, COUNT(need) AS assessed,
       CAST(COALESCE(SUM(need), 0) AS BIGINT) AS repairs_assessed, SUM(estimate) AS estimated_repairs,
       100.0 * SUM(need) / NULLIF(COUNT(need), 0) AS assessed_pct, 100.0 * SUM(estimate) / COUNT(*) AS estimated_pct
FROM n GROUP BY d
"""
