"""Jobs that fold the revision feed into registrations and refresh the clean tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlake.operators import corrections, history, revisions
from aidlake.operators.medians import exact_median
from aidlake.plans import stages
from aidlake.schema import RAW_NAMES, REVISED_COLUMNS
from aidlake.session import output_dir
from aidlake.sources import tables
from aidlake.sources.registrations import read_registrations, read_table


def merged_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.merge_revisions(read_registrations(spark, data_dir),
                                     read_table(spark, data_dir, "registration_revisions"))


def merge_registration_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, store the merged table and its counts, and return the table."""
    regs = read_registrations(spark, data_dir)
    feed = read_table(spark, data_dir, "registration_revisions")
    root = output_dir(spark, "revisions", data_dir)
    with ThreadPoolExecutor(max_workers=2) as pool:
        merged = pool.submit(tables.store_table, revisions.merge_revisions(regs, feed), root,
                             "registrations_merged")
        report = pool.submit(lambda: tables.store_table(revisions.merge_report(regs, feed), root,
                                                        "merge_report"))
        report.result()
        return spark.read.parquet(merged.result())


_WINNERS = """
winners AS (
  SELECT id, arg_max(struct_pack(revised_at, revision_id, action, inspected,
                     habitabilityRepairsRequired, destroyed, waterLevel, rpfvl, ppfvl, grossIncome),
                     struct_pack(revised_at, revision_id)) AS w
  FROM registration_revisions GROUP BY id)
"""

MERGE_REGISTRATION_REVISIONS_SQL = "WITH " + _WINNERS + """
SELECT """ + ", ".join(
    f"CASE WHEN w.action = 'update' THEN w.{c} ELSE r.{c} END AS {c}" if c in REVISED_COLUMNS
    else f"r.{c}" for c in RAW_NAMES) + """
FROM registrations r LEFT JOIN winners ON r.id = winners.id
WHERE w.action IS NULL OR w.action <> 'withdraw'
"""


def refresh_clean_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, then rebuild the clean and entity tables from the merged rows."""
    regs = read_registrations(spark, data_dir)
    feed = read_table(spark, data_dir, "registration_revisions")
    root = output_dir(spark, "refresh", data_dir)
    tables.store_table(revisions.merge_revisions(regs, feed), root, "registrations_merged")
    merged = tables.read_stored(spark, root, "registrations_merged")
    return stages.clean_stage(spark, merged, root)


def revision_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source of revisions, how often they turn the repair decision and how far they move the loss."""
    return corrections.revision_effects(read_registrations(spark, data_dir),
                                        read_table(spark, data_dir, "registration_revisions"))


def restated_repair_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rates per state at each month's end, as known then and as known today."""
    return corrections.restated_repair_rates(read_registrations(spark, data_dir),
                                             read_table(spark, data_dir, "registration_revisions"))


def assessment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revised assessment with the time it applied to and the time it was believed."""
    return history.assessment_history(read_table(spark, data_dir, "registration_revisions"))


def revision_delay_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay of distinct revisions per source and month of taking effect: rows,
    exact median delay and an approximate 90th percentile, in whole minutes.

    Whole minutes bound the distinct values of a group (at most ~576,000 within the
    feed's 400-day range), which bounds the memory of the exact median however many
    revisions one source and month holds.
    """
    feed = (read_table(spark, data_dir, "registration_revisions")
            .dropDuplicates(["revision_id"])
            .select("source", F.date_trunc("month", "revised_at").cast("date").alias("month"),
                    F.floor((F.col("received_at").cast("long") - F.col("revised_at").cast("long"))
                            / 60).cast("bigint").alias("delay_minutes")))
    median = exact_median(feed, ["source", "month"], "delay_minutes", "median_delay_minutes",
                          count_col="revisions")
    p90 = feed.groupBy("source", "month").agg(
        F.percentile_approx("delay_minutes", 0.9, 10_000).cast("double").alias("p90_delay_minutes"))
    return (median.join(p90, ["source", "month"])
                  .select("source", "month", F.col("revisions").cast("bigint"),
                          "median_delay_minutes", "p90_delay_minutes"))


REVISION_DELAY_MEDIANS_SQL = """
WITH d AS (SELECT DISTINCT * FROM registration_revisions)
SELECT source, CAST(date_trunc('month', timezone('UTC', revised_at)) AS DATE) AS month,
       COUNT(*) AS revisions,
       CAST(median(CAST(floor((epoch(received_at) - epoch(revised_at)) / 60) AS BIGINT)) AS DOUBLE)
         AS median_delay_minutes
FROM d GROUP BY ALL
"""
