"""Grouped repair rates, damage breakdowns, income distributions and chart tables.

Every aggregate here is a ``groupBy`` on low- or high-cardinality keys; Spark combines
partial aggregates map-side, so a key holding a third of all rows costs one row per
partition in the shuffle, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlake.functions.rounding import pct_half_up, ratio_half_up, round_half_up
from aidlake.operators.joins import sized_lookup
from aidlake.operators.medians import exact_median
from aidlake.schema import INCOME, INCOME_FLAG, LABEL, STATE


def grouped_rate(df: DataFrame, group_cols: Sequence[str], flag_col: str = LABEL,
                 min_count: int = 0, total_col: str = "total",
                 hits_col: str = "repairs_needed", pct_col: str = "repair_rate_pct") -> DataFrame:
    """Rows, sum of a 0/1 flag and its exact percentage per group (1 dp, half up).

    Groups with fewer than ``min_count`` rows are left out. Every row counts, so rows
    that repeat a key count once each.
    """
    agg = (df.groupBy(*group_cols)
             .agg(F.count(F.lit(1)).alias(total_col),
                  F.sum(F.col(flag_col)).cast("bigint").alias(hits_col)))
    if min_count > 0:
        agg = agg.where(F.col(total_col) >= min_count)
    return agg.withColumn(pct_col, pct_half_up(F.col(hits_col), F.col(total_col), 1))


def repair_rate_by_state(clean: DataFrame, min_count: int = 1000) -> DataFrame:
    """Query 1: repair rate per state with at least ``min_count`` clean rows, highest first."""
    rates = grouped_rate(clean, [STATE], LABEL, min_count)
    return (rates.select(F.col(STATE).alias("state"), "total", "repairs_needed",
                         "repair_rate_pct")
                 .orderBy(F.col("repair_rate_pct").desc(), F.col("state").asc_nulls_last()))


def rate_bands(rates: DataFrame, threshold: float = 40.0, flag_col: str = "above_40") -> DataFrame:
    """Flag rows whose (already rounded) rate is strictly above ``threshold``."""
    return rates.withColumn(flag_col, F.col("repair_rate_pct") > F.lit(threshold))


DAMAGE_FLAGS = [
    ("pct_flood", "floodDamage", "Flood"),
    ("pct_foundation", "foundationDamage", "Foundation"),
    ("pct_roof", "roofDamage", "Roof"),
    ("pct_destroyed", "destroyed", "Destroyed"),
]


def damage_type_breakdown(clean: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Query 2: per label, damage-type percentages, mean water level and mean loss.

    Means skip NULLs; zero-filled values count. Flag percentages and the water-level
    mean are exact ratios of whole numbers, rounded half away from zero.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for out, col, _ in DAMAGE_FLAGS:
        aggs += [F.sum(col).alias(f"_{out}_s"), F.count(col).alias(f"_{out}_c")]
    aggs += [F.sum("waterLevel").alias("_wl_s"), F.count("waterLevel").alias("_wl_c"),
             F.avg("rpfvl").alias("_rp")]
    grouped = clean.groupBy(label_col).agg(*aggs)
    cols = [F.col(label_col).alias("repairs_required"), "n"]
    cols += [pct_half_up(f"_{out}_s", f"_{out}_c", 1).alias(out) for out, _, _ in DAMAGE_FLAGS]
    cols += [ratio_half_up("_wl_s", "_wl_c", 1, 2).alias("avg_water_level"),
             round_half_up("_rp", 2).alias("avg_rpfvl")]
    return grouped.select(*cols).orderBy(F.col("repairs_required").asc_nulls_last())


def damage_rates_long(breakdown: DataFrame) -> DataFrame:
    """Reshape Query 2's four percentages to one row per damage type, a column per label."""
    stacked = breakdown.select(
        "repairs_required",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("damage_type"), F.lit(i).alias("_ord"),
                     F.col(out).alias("pct"))
            for i, (out, _, name) in enumerate(DAMAGE_FLAGS)
        ])).alias("_d"))
    return (stacked.groupBy(F.col("_d.damage_type").alias("damage_type"),
                            F.col("_d._ord").alias("_ord"))
                   .agg(F.max(F.when(F.col("repairs_required") == 0, F.col("_d.pct")))
                         .alias("pct_no_repairs"),
                        F.max(F.when(F.col("repairs_required") == 1, F.col("_d.pct")))
                         .alias("pct_repairs"))
                   .orderBy("_ord")
                   .drop("_ord"))


def income_by_repair_status(clean: DataFrame, low: float = 0, high: float = 200_000) -> DataFrame:
    """Query 3: reported incomes strictly inside (low, high) with the label; imputed excluded."""
    return (clean.where((F.col(INCOME_FLAG) == 0) & (F.col(INCOME) > low)
                        & (F.col(INCOME) < high))
                 .select(F.col(INCOME).cast("double").alias(INCOME), LABEL))


def repair_by_tenure(clean: DataFrame, tenures: Sequence[str] = ("Owner", "Renter")) -> DataFrame:
    """Query 4: repair rate and mean cleaned income (imputed included) per tenure."""
    rows = clean.where(F.col("ownRent").isin(list(tenures)))
    agg = (rows.groupBy("ownRent")
               .agg(F.count(F.lit(1)).alias("total"),
                    F.sum(LABEL).cast("bigint").alias("repairs_needed"),
                    F.avg(INCOME).alias("_avg")))
    return (agg.select("ownRent", "total", "repairs_needed",
                       pct_half_up("repairs_needed", "total", 1).alias("repair_rate_pct"),
                       round_half_up("_avg", 0).alias("avg_income"))
               .orderBy(F.col("repair_rate_pct").desc(), "ownRent"))


def income_histogram(rows: DataFrame, value_col: str = INCOME, label_col: str = LABEL,
                     bins: int = 60) -> DataFrame:
    """Equal-width density histogram per label, each label over its own range.

    The per-label range is a small aggregate joined back by a sized broadcast; binning
    and counting run on the executors, and the empty bins are produced from the range
    table with ``sequence``, so no row-level data reaches the driver. The last bin holds
    the maximum; a constant label is widened by 0.5 each way.
    """
    stats = (rows.groupBy(F.col(label_col).alias("label"))
                 .agg(F.min(value_col).alias("_min"), F.max(value_col).alias("_max"),
                      F.count(F.lit(1)).alias("_rows"))
                 .withColumns({
                     "_lo": F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5)
                             .otherwise(F.col("_min")),
                     "_hi": F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5)
                             .otherwise(F.col("_max")),
                 })
                 .withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
                 .select("label", "_lo", "_w", "_rows"))
    lookup = sized_lookup(stats)
    x = F.col(value_col)
    guess = F.floor((x - F.col("_lo")) / F.col("_w")).cast("bigint") + 1
    start = F.col("_lo") + (guess - 1) * F.col("_w")
    end = F.col("_lo") + guess * F.col("_w")
    exact = (F.when(x < start, guess - 1).when(x >= end, guess + 1).otherwise(guess))
    binned = (rows.join(lookup, rows[label_col].eqNullSafe(lookup["label"]))
                  .select("label", F.least(F.greatest(exact, F.lit(1)), F.lit(bins)).alias("bin")))
    counts = binned.groupBy("label", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = lookup.select("label", "_lo", "_w", "_rows",
                         F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(bins).cast("bigint")))
                         .alias("bin"))
    return (grid.join(counts, ["label", "bin"], "left")
                .select(
                    F.col("label").cast("bigint").alias("label"), "bin",
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_start"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_end"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    (F.coalesce(F.col("n"), F.lit(0)) / (F.col("_rows") * F.col("_w")))
                    .alias("density"))
                .orderBy("label", "bin"))


def median_by_class(rows: DataFrame, value_col: str = INCOME, label_col: str = LABEL) -> DataFrame:
    """Exact median of ``value_col`` and row count per label."""
    med = exact_median(rows, [label_col], value_col, "median_income", count_col="n")
    return med.select(F.col(label_col).alias("label"), F.col("n").cast("bigint"),
                      "median_income").orderBy("label")


def repair_rate_by_disaster(clean: DataFrame, disasters: DataFrame) -> DataFrame:
    """Repair rate per disaster number with the declared title and state (left lookup)."""
    rates = grouped_rate(clean, ["disasterNumber"], LABEL)
    lookup = sized_lookup(disasters.select(F.col("disasterNumber").alias("_dn"), "title", "state"))
    return (rates.join(lookup, rates["disasterNumber"] == lookup["_dn"], "left")
                 .select("disasterNumber", "title", "state", "total", "repairs_needed",
                         "repair_rate_pct")
                 .orderBy("disasterNumber"))


def repair_rate_by_city(clean: DataFrame) -> DataFrame:
    """Repair rate per (state, city) as written; texts compare exactly, NULL is a group."""
    rates = grouped_rate(clean, [STATE, "damagedCity"], LABEL)
    return rates.select(F.col(STATE).alias("state"), F.col("damagedCity").alias("city"),
                        "total", "repairs_needed", "repair_rate_pct")


def income_imputation_audit(clean: DataFrame, medians: DataFrame) -> DataFrame:
    """Per state: clean rows, imputed rows, the state median, the fill value and the share."""
    per_state = (clean.groupBy(STATE)
                      .agg(F.count(F.lit(1)).alias("clean_rows"),
                           F.sum(INCOME_FLAG).cast("bigint").alias("imputed_rows")))
    lookup = sized_lookup(medians.select(F.col(STATE).alias("_grp"), "median_income"))
    return (per_state.join(lookup, per_state[STATE].eqNullSafe(lookup["_grp"]), "left")
                     .select(F.col(STATE).alias("state"), "clean_rows", "imputed_rows",
                             "median_income",
                             F.coalesce("median_income", F.lit(0.0)).alias("fill_value"),
                             pct_half_up("imputed_rows", "clean_rows", 1).alias("imputed_pct")))


def duplicate_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys occurring in two or more rows, with their row count and distinct versions.

    Rows are first collapsed to distinct versions with a count (NULLs group together),
    so exact copies, however many, are combined map-side before any shuffle.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(key)
                    .agg(F.sum("_n").cast("bigint").alias("n_rows"),
                         F.count(F.lit(1)).alias("n_versions"))
                    .where(F.col("n_rows") >= 2))


def aid_by_income_and_tenure(clean: DataFrame, low: float = 0, high: float = 200_000,
                             tenures: Sequence[str] = ("Owner", "Renter")) -> DataFrame:
    """Share aided, and aid against assessed loss, per tenure and fifth of reported incomes.

    A row's fifth follows from how many rows have a smaller income, so equal incomes share one.
    Rows are summed per tenure and income first; incomes are whole, so fewer than ``high`` sums
    per tenure are ordered, however many rows there are.
    """
    rows = clean.where((F.col(INCOME_FLAG) == 0) & (F.col(INCOME) > low) & (F.col(INCOME) < high)
                       & F.col("ownRent").isin(*tenures))
    aid = F.col("rentalAssistanceAmount") + F.col("repairAmount") + F.col("replacementAmount")
    sums = rows.groupBy("ownRent", INCOME).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(aid > 0).alias("aided"), F.sum(aid).alias("_aid"),
        F.sum(F.when(aid > 0, aid)).alias("_given"), F.sum(F.col("rpfvl") + F.col("ppfvl")).alias("_loss"))
    every = Window.partitionBy(F.lit(1))
    smaller = F.sum("n").over(every.orderBy(INCOME)) - F.sum("n").over(Window.partitionBy(INCOME))
    fifth = F.call_function("div", smaller * 5, F.sum("n").over(every)) + 1
    return (sums.withColumn("income_fifth", fifth).groupBy("ownRent", "income_fifth")
                .agg(F.sum("n").alias("n"), F.min(INCOME).cast("double").alias("lowest_income"),
                     F.max(INCOME).cast("double").alias("highest_income"), F.sum("aided").alias("aided"),
                     *[F.sum(c).alias(c) for c in ("_aid", "_given", "_loss")])
                .select("ownRent", "income_fifth", "n", "lowest_income", "highest_income", "aided",
                        pct_half_up("aided", "n", 1).alias("aided_pct"),
                        F.try_divide("_given", "aided").alias("avg_aid"),
                        (F.col("_loss") / F.col("n")).alias("avg_loss"),
                        F.try_divide("_aid", "_loss").alias("aid_per_loss")))
