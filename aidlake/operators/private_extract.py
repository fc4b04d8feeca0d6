"""Household records fit for publication: each hidden among enough others that look the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlake.operators.comparisons import COUNTY, TRACT
from aidlake.operators.joins import sized_lookup
from aidlake.schema import INCOME, LABEL, STATE
from aidlake.session import ensure_checkpoint_dir

TRAITS = ["ownRent", "residenceType", "household_size"]
PUBLISHED = ["area_level", "area", *TRAITS, "income_from", LABEL, "destroyed", "floodDamage", "roofDamage"]


def generalise(clean: DataFrame, k: int = 10) -> DataFrame:
    """Clean rows with the smallest kind of area in which at least ``k`` ids share their traits.

    Tracts are tried first, then counties, then states, each with the rows that are left. Rows that no
    area can hide have NULL as ``area_level``. The ids and states are still there, for checks.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    size = F.col("householdComposition")
    block = lambda digits: F.call_function("div", F.col("censusBlockId"), F.lit(digits)).cast("string")
    rows = clean.select(
        "id", "ownRent", "residenceType", F.when(size >= 5, 5).otherwise(size).cast("bigint").alias("household_size"),
        (F.floor(F.col(INCOME) / 10_000) * 10_000).cast("double").alias("income_from"), LABEL, "destroyed",
        "floodDamage", "roofDamage", block(TRACT).alias("tract"), block(COUNTY).alias("county"),
        F.col(STATE).alias("state"), F.lit(None).cast("string").alias("area_level"),
        F.lit(None).cast("string").alias("area")).checkpoint(eager=True)
    for level in ("tract", "county", "state"):
        left = rows.where(F.col("area_level").isNull() & F.col(level).isNotNull())
        safe = sized_lookup(left.groupBy(level, *TRAITS).agg(F.count_distinct("id").alias("_ids"))
                                .where(F.col("_ids") >= k).select(F.struct(level, *TRAITS).alias("_safe")))
        alike = F.col("area_level").isNull() & (F.col(level) == F.col(f"_safe.{level}"))
        for trait in TRAITS:
            alike = alike & F.col(trait).eqNullSafe(F.col(f"_safe.{trait}"))
        found = F.col("_safe").isNotNull()
        rows = rows.join(safe, alike, "left").withColumns({
            "area_level": F.when(found, F.lit(level)).otherwise(F.col("area_level")),
            "area": F.when(found, F.col(level)).otherwise(F.col("area"))}).drop("_safe")
    return rows


def exposed(rows: DataFrame, k: int = 10) -> DataFrame:
    """Combinations of area and traits among released rows that fewer than ``k`` ids share; none may exist."""
    return (rows.where(F.col("area_level").isNotNull()).groupBy("area_level", "area", *TRAITS)
                .agg(F.count_distinct("id").alias("n_ids")).where(F.col("n_ids") < k))


def withheld_by_state(rows: DataFrame) -> DataFrame:
    """Rows released and withheld per state."""
    return rows.groupBy("state").agg(F.count("area_level").alias("released"),
                                     F.count_if(F.col("area_level").isNull()).alias("withheld"))
