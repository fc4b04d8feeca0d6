"""Cleaning of raw registrations: label filter, sparse-column drop, structural zero
fill and group-median income imputation, composed into the 38-column clean table.

NULL carries three meanings in the extract and each gets its own treatment:
"none occurred" (money, water level) becomes zero, "not reported" (income) is imputed
and flagged, and "no label or key" removes the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlake.operators.joins import sized_lookup
from aidlake.operators.medians import exact_median
from aidlake.schema import (
    CLEAN_NAMES,
    INCOME,
    INCOME_FLAG,
    REQUIRED_FOR_CLEAN,
    SPARSE_COLUMNS,
    STATE,
    STRUCTURAL_ZERO_COLUMNS,
)


def labelled_condition(inspected_col: str = "inspected",
                       required: Sequence[str] = REQUIRED_FOR_CLEAN):
    """Row predicate: inspected exactly 1 and every required column non-NULL."""
    cond = F.col(inspected_col) == 1
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return cond


def filter_labelled(df: DataFrame, inspected_col: str = "inspected",
                    required: Sequence[str] = REQUIRED_FOR_CLEAN) -> DataFrame:
    """Keep inspected rows that carry the label, id, state and primary-residence answer."""
    return df.where(labelled_condition(inspected_col, required))


def drop_sparse_columns(df: DataFrame, columns: Sequence[str] = SPARSE_COLUMNS) -> DataFrame:
    """Drop nearly empty columns, keeping the others in order."""
    return df.drop(*columns)


def fill_structural_zeros(df: DataFrame,
                          columns: Sequence[str] = STRUCTURAL_ZERO_COLUMNS) -> DataFrame:
    """NULL -> 0 where NULL means "none occurred"; each column keeps its type."""
    fills = {}
    for field in df.schema.fields:
        if field.name in columns:
            zero = F.lit(0).cast(field.dataType)
            fills[field.name] = F.coalesce(F.col(field.name), zero)
    return df.withColumns(fills)


def group_income_medians(df: DataFrame, group_col: str = STATE, value_col: str = INCOME,
                         out_col: str = "median_income") -> DataFrame:
    """Exact median of positive values per group over every row given (NULL group kept)."""
    positive = df.select(group_col, value_col).where(F.col(value_col) > 0)
    return exact_median(positive, [group_col], value_col, out_col)


def impute_from_groups(df: DataFrame, medians: DataFrame, group_col: str = STATE,
                       value_col: str = INCOME, median_col: str = "median_income",
                       flag_col: str = INCOME_FLAG, default: float = 0.0) -> DataFrame:
    """Replace NULL ``value_col`` by its group's median, else ``default``; flag the fills.

    The value becomes a double; reported zeros and negatives stay. ``medians`` holds one
    row per group; it is materialised and broadcast when its row count is small, else
    joined with a shuffle. A row without a group has no median and gets ``default``.
    """
    lookup = sized_lookup(
        medians.select(F.col(group_col).alias("_grp"), F.col(median_col).alias("_med")))
    joined = df.join(lookup, F.col(group_col) == F.col("_grp"), "left")
    raw = F.col(value_col)
    return (joined
            .withColumns({
                value_col: F.coalesce(raw.cast("double"), F.col("_med"), F.lit(float(default))),
                flag_col: F.when(raw.isNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
            })
            .drop("_grp", "_med"))


def clean_registrations(raw: DataFrame, medians: DataFrame | None = None,
                        keep: Sequence[str] = (), with_income: bool = True) -> DataFrame:
    """The 38-column clean table from raw registrations.

    ``medians`` defaults to the exact positive-income median per state over all of
    ``raw`` (before the label filter). ``keep`` names extra columns to carry through,
    such as row positions. With ``with_income=False`` the two income columns are left
    out, which spares the median pass over all rows for analyses that never read them.
    """
    labelled = filter_labelled(raw)
    filled = fill_structural_zeros(drop_sparse_columns(labelled))
    if not with_income:
        return filled.select(*[c for c in CLEAN_NAMES if c not in (INCOME, INCOME_FLAG)], *keep)
    if medians is None:
        medians = group_income_medians(raw)
    imputed = impute_from_groups(filled, medians)
    return imputed.select(*CLEAN_NAMES, *keep)


def clean_row_counts(raw: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """One row: rows in, kept, removed, kept incomes imputed and kept incomes set to 0.0.

    One scan of ``raw`` with conditional counts; the median lookup is a broadcast of one
    row per state.
    """
    if medians is None:
        medians = group_income_medians(raw)
    has_median = sized_lookup(
        medians.select(F.col(STATE).alias("_grp"), F.lit(True).alias("_has")))
    joined = raw.join(has_median, F.col(STATE).eqNullSafe(F.col("_grp")), "left")
    kept = labelled_condition()
    imputed = kept & F.col(INCOME).isNull()
    return (joined.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(kept).alias("rows_kept"),
        F.count_if(imputed).alias("incomes_imputed"),
        F.count_if(imputed & F.col("_has").isNull()).alias("incomes_zero_filled"),
    ).select(
        "rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("rows_removed"),
        "incomes_imputed", "incomes_zero_filled",
    ))
