"""Comparisons that small numbers or unlike households would otherwise distort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidlake.operators.clean import labelled_condition
from aidlake.operators.joins import sized_lookup
from aidlake.schema import INCOME, LABEL

# Digits of a census block id below its tract, county and state.
TRACT, COUNTY, STATE = 10**4, 10**10, 10**13


def stable_block_rates(clean: DataFrame, weight: float = 20.0) -> DataFrame:
    """Repair rate of each census block, drawn towards its tract's, county's and state's.

    An area's stable rate counts ``weight`` further homes that need repairs as often as in the area
    above it. A block of few homes so takes most of its rate from its tract, a large one keeps its own.
    Rows are summed once, by block; all larger areas are sums of those.
    """
    blocks = (clean.where(F.col("censusBlockId").isNotNull()).groupBy("censusBlockId")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("repairs")))
    part = lambda digits: F.call_function("div", F.col("censusBlockId"), F.lit(digits))
    blocks = blocks.select("*", part(TRACT).alias("tract"), part(COUNTY).alias("county"), part(STATE).alias("_state"))
    drawn = lambda n, repairs, above: (F.col(repairs) + weight * F.col(above)) / (F.col(n) + weight)
    tracts = blocks.groupBy("tract", "county", "_state").agg(F.sum("n").alias("_n"), F.sum("repairs").alias("_r"))
    counties = tracts.groupBy("county", "_state").agg(F.sum("_n").alias("_cn"), F.sum("_r").alias("_cr"))
    # a handful of states: their own sums and those of all of them
    every = Window.partitionBy(F.lit(1))
    states = (counties.groupBy("_state").agg(F.sum("_cn").alias("_sn"), F.sum("_cr").alias("_sr"))
              .withColumn("_all", F.sum("_sr").over(every) / F.sum("_sn").over(every))
              .select("_state", drawn("_sn", "_sr", "_all").alias("_state_rate")))
    counties = counties.join(states, "_state").select("county", drawn("_cn", "_cr", "_state_rate").alias("county_rate"))
    tracts = tracts.join(counties, "county").select("tract", "county_rate", drawn("_n", "_r", "county_rate").alias("tract_rate"))
    return blocks.join(tracts, "tract").select(
        "censusBlockId", "tract", "county", "n", "repairs", (F.col("repairs") / F.col("n")).alias("block_rate"),
        "tract_rate", "county_rate", drawn("n", "repairs", "tract_rate").alias("stable_rate"))


def income_fifths(rows: DataFrame) -> DataFrame:
    """Each income's fifth, from how many of ``rows`` have a smaller one; whole incomes keep this small."""
    every = Window.partitionBy(F.lit(1))
    counts = rows.groupBy(INCOME).agg(F.count(F.lit(1)).alias("_n"))
    smaller = F.sum("_n").over(every.orderBy(INCOME)) - F.col("_n")
    return counts.select(INCOME, (F.call_function("div", smaller * 5, F.sum("_n").over(every)) + 1).alias("income_fifth"))


def aid_gap(reported: DataFrame, high: float = 200_000) -> DataFrame:
    """Aid of renters and of owners in the same situation, by disaster.

    Households are alike if disaster, damage, income fifth and size agree. Owners count as often as there
    are renters like them, so both sides hold the same mix of situations. ``reported`` has incomes as
    reported; rows without one, or with one outside 0 to ``high``, are left out.
    """
    rows = reported.where((F.col(INCOME) > 0) & (F.col(INCOME) < high) & F.col("ownRent").isin("Owner", "Renter"))
    aid = F.col("rentalAssistanceAmount") + F.col("repairAmount") + F.col("replacementAmount")
    alike = ["disasterNumber", LABEL, "destroyed", "floodDamage", "roofDamage", "foundationDamage", "income_fifth", "_size"]
    placed = (rows.join(sized_lookup(income_fifths(rows)), INCOME)
              .select("*", F.least("householdComposition", F.lit(5)).alias("_size"), aid.alias("_aid")))

    def sums(tenure: str, name: str) -> list[Column]:
        own = F.col("ownRent") == tenure
        return [F.count_if(own).alias(f"{name}"), F.count_if(own & (F.col("_aid") > 0)).alias(f"{name}_aided"),
                F.coalesce(F.sum(F.when(own, F.col("_aid"))), F.lit(0.0)).alias(f"{name}_aid")]

    cells = placed.groupBy(*alike).agg(*sums("Renter", "_r"), *sums("Owner", "_o"))
    matched = (F.col("_r") > 0) & (F.col("_o") > 0)
    mean = lambda total: F.try_divide(F.sum(F.when(matched, total)), F.sum(F.when(matched, F.col("_r"))))
    as_renters = lambda total: F.col("_r") * F.col(total) / F.when(matched, F.col("_o"))
    return (cells.groupBy("disasterNumber").agg(
        F.sum("_r").alias("renters"), F.sum(F.when(matched, F.col("_r")).otherwise(0)).alias("matched_renters"),
        mean(F.col("_r_aided")).alias("renters_aided"), mean(as_renters("_o_aided")).alias("owners_aided"),
        mean(F.col("_r_aid")).alias("renters_avg_aid"), mean(as_renters("_o_aid")).alias("owners_avg_aid"))
        .where("renters > 0"))


# Homes without an assessment take the repair rate of the narrowest of these groups that has one.
ALIKE = (["disasterNumber", "ownRent", "residenceType", "damagedZipCode"],
         ["disasterNumber", "ownRent", "residenceType"], ["disasterNumber"])


def repair_need_of_all(registrations: DataFrame) -> DataFrame:
    """Homes that need repairs per disaster, with an estimate for those that were never assessed.

    Inspectors don't visit all kinds of homes equally often, so the rate among assessed homes alone is
    off. Homes still ``_waiting`` for a rate move up one group at a time, as sums: rows are read and
    shuffled once. Without any assessed home there is no estimate.
    """
    assessed = F.coalesce(labelled_condition(), F.lit(False))
    need = F.when(assessed, F.col(LABEL)).otherwise(0)
    sums = registrations.select(
        *ALIKE[0], F.lit(1).alias("registrations"), assessed.cast("bigint").alias("assessed"),
        need.alias("repairs_assessed"), need.cast("double").alias("estimated_repairs"),
        (~assessed).cast("bigint").alias("_waiting"))
    counted = ["registrations", "assessed", "repairs_assessed", "estimated_repairs", "_waiting"]

    def with_rate(rate: Column) -> dict[str, Column]:
        found = rate.isNotNull()
        return {"estimated_repairs": F.when(found, F.col("estimated_repairs") + F.col("_waiting") * rate)
                                      .otherwise(F.col("estimated_repairs")),
                "_waiting": F.when(found, 0).otherwise(F.col("_waiting"))}

    for group in ALIKE:
        sums = (sums.groupBy(*group).agg(*[F.sum(c).alias(c) for c in counted])
                    .withColumns(with_rate(F.try_divide("repairs_assessed", "assessed"))))
    every = Window.partitionBy(F.lit(1))  # one row per disaster
    overall = F.try_divide(F.sum("repairs_assessed").over(every), F.sum("assessed").over(every))
    done = sums.withColumns(with_rate(overall)).withColumn(
        "estimated_repairs", F.when(F.col("_waiting") == 0, F.col("estimated_repairs")))
    return done.select("disasterNumber", *counted[:4],
                       F.try_divide(100 * F.col("repairs_assessed"), "assessed").alias("assessed_pct"),
                       (100 * F.col("estimated_repairs") / F.col("registrations")).alias("estimated_pct"))
