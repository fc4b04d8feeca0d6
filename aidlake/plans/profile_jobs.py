"""Jobs that profile the raw registrations and validate the entity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlake.operators import dependencies, entities, medians, profile, validate
from aidlake.plans.cleaning_jobs import load_clean
from aidlake.plans.sql_text import pct_sql
from aidlake.schema import ENTITY_TABLES, INCOME, RAW_COLUMNS, STATE
from aidlake.session import ensure_checkpoint_dir
from aidlake.sources.registrations import read_registrations

# Columns whose value distributions are reported.
KEY_COLUMNS = ["ownRent", "residenceType", "damagedStateAbbreviation",
               "rentalAssistanceEligible", "habitabilityRepairsRequired"]


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_summary(read_registrations(spark, data_dir))


TABLE_SUMMARY_SQL = "WITH n AS (SELECT COUNT(*) AS row_count FROM registrations)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS column_name, CAST({i + 1} AS BIGINT) AS ordinal, "
        f"'{typ}' AS column_type, row_count, CAST(42 AS BIGINT) AS column_count FROM n"
        for i, (name, typ) in enumerate(RAW_COLUMNS))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(read_registrations(spark, data_dir))


NULL_PROFILE_SQL = "WITH counts AS (SELECT COUNT(*) AS rows_n, " + ", ".join(
    f"COUNT(*) FILTER (WHERE {name} IS NULL) AS n_{name}" for name, _ in RAW_COLUMNS
) + " FROM registrations), long AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, n_{name} AS null_count, rows_n FROM counts"
    for name, _ in RAW_COLUMNS
) + f""")
SELECT column_name, null_count, {pct_sql('null_count', 'rows_n')} AS pct_null
FROM long WHERE null_count > 0 ORDER BY pct_null DESC, column_name"""


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_distribution(read_registrations(spark, data_dir), KEY_COLUMNS)


VALUE_DISTRIBUTION_SQL = "WITH long AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM registrations "
    f"WHERE {c} IS NOT NULL" for c in KEY_COLUMNS
) + f"""),
counted AS (SELECT column_name, value, COUNT(*) AS count FROM long GROUP BY column_name, value),
ranked AS (
  SELECT *, SUM(count) OVER (PARTITION BY column_name) AS total,
         ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE C) AS rank
  FROM counted)
SELECT column_name, CAST(rank AS BIGINT) AS rank, value, count,
       {pct_sql('count', 'total')} AS pct
FROM ranked WHERE rank <= 10"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview_rows(read_registrations(spark, data_dir), 3)


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_top_values(read_registrations(spark, data_dir),
                                     ["damagedZipCode", "damagedCity"])


def approx_state_income_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_registrations(spark, data_dir).where(F.col(INCOME) > 0)
    approx = medians.approx_median(raw, [STATE], INCOME, "approx_median",
                                   relative_error=0.0001, count_col="n")
    return approx.select(STATE, "n", "approx_median")


def entity_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The entity tables over one materialised clean table, with only the columns that are checked."""
    ensure_checkpoint_dir(spark)
    checked = ["id", *dict.fromkeys(column for _, _, column in validate.NOT_NULL_CHECKS)]
    cleaned = load_clean(spark, data_dir).select(*checked).checkpoint(eager=True)
    return entities.split_entities(cleaned, {
        name: [c for c in columns if c in checked] for name, columns in ENTITY_TABLES.items()})


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.check_row_counts(entity_tables(spark, data_dir))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.check_duplicate_keys(entity_tables(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.check_not_null(entity_tables(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.validation_report(entity_tables(spark, data_dir))


_TABLES = ["registrants", "damage_assessment", "assistance_outcomes", "location"]


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the raw extract that one or two others determine: redundant columns, hidden keys and rules."""
    return dependencies.column_dependencies(read_registrations(spark, data_dir))
