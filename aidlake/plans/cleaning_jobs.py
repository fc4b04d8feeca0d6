"""Jobs of the cleaning stage: filters, fills, medians, imputation and entity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlake.operators import analytics, clean, entities, places, private_extract, validate
from aidlake.schema import ENTITY_TABLES, INCOME, INCOME_FLAG, STATE
from aidlake.session import output_dir
from aidlake.sources import tables
from aidlake.sources.registrations import read_registrations, with_position


def load_clean(spark: SparkSession, data_dir: str, positioned: bool = False,
               with_income: bool = True) -> DataFrame:
    """The 38-column clean table of a data folder's registrations (with row identities if
    ``positioned``; without the two income columns if not ``with_income``).

    Rows get their identities after cleaning, so only the rows and columns that are kept are shuffled.
    """
    cleaned = clean.clean_registrations(read_registrations(spark, data_dir), with_income=with_income)
    return with_position(cleaned) if positioned else cleaned


def load_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table with incomes as reported, NULL and flagged where they were not.

    Analyses that leave out imputed incomes need no medians, which take a pass over all rows.
    """
    cleaned = clean.clean_registrations(read_registrations(spark, data_dir), keep=[INCOME], with_income=False)
    return cleaned.withColumn(INCOME_FLAG, F.col(INCOME).isNull().cast("bigint"))


def filter_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.filter_labelled(read_registrations(spark, data_dir))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_sparse_columns(read_registrations(spark, data_dir))


DROP_SPARSE_COLUMNS_SQL = """
SELECT * EXCLUDE (highWaterLocation, rentalAssistanceEndDate, rentalResourceCity,
                  rentalResourceStateAbbreviation, rentalResourceZipCode)
FROM registrations
"""


def fill_structural_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.fill_structural_zeros(read_registrations(spark, data_dir))


FILL_STRUCTURAL_ZEROS_SQL = """
SELECT * REPLACE (
  COALESCE(waterLevel, 0) AS waterLevel, COALESCE(rpfvl, 0.0) AS rpfvl,
  COALESCE(ppfvl, 0.0) AS ppfvl, COALESCE(foundationDamageAmount, 0.0) AS foundationDamageAmount,
  COALESCE(roofDamageAmount, 0.0) AS roofDamageAmount,
  COALESCE(rentalAssistanceAmount, 0.0) AS rentalAssistanceAmount,
  COALESCE(repairAmount, 0.0) AS repairAmount, COALESCE(replacementAmount, 0.0) AS replacementAmount)
FROM registrations
"""


def state_income_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.group_income_medians(read_registrations(spark, data_dir))


def impute_income_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_registrations(spark, data_dir)
    medians = clean.group_income_medians(raw)
    return clean.impute_from_groups(raw, medians).select("id", STATE, INCOME, INCOME_FLAG)


def clean_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_row_counts(read_registrations(spark, data_dir))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table itself."""
    return load_clean(spark, data_dir)


def _entity(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    columns = ENTITY_TABLES[name]
    return load_clean(spark, data_dir, with_income=INCOME in columns).select(*columns)


def registrants_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entity(spark, data_dir, "registrants")


def damage_assessment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entity(spark, data_dir, "damage_assessment")


def assistance_outcomes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entity(spark, data_dir, "assistance_outcomes")


def location_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entity(spark, data_dir, "location")


def standardise_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location table with standard cities and ZIP codes; rows with an unrecognised ZIP code are
    stored for review."""
    standard = places.standardise_locations(location_table(spark, data_dir))
    tables.store_table(places.unrecognised_zips(standard), output_dir(spark, "places", data_dir), "unrecognised_zips")
    return standard


def unique_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table with each id once.

    Also stores the four entity tables cut from it, their repeated-id check, and all versions of ids
    whose rows differ, for review.
    """
    cleaned, root = load_clean(spark, data_dir), output_dir(spark, "unique-registrations", data_dir)
    tables.store_table(entities.conflicting_versions(cleaned), root, "conflicting_versions")
    unique = spark.read.parquet(tables.store_table(entities.one_row_per_key(cleaned), root, "clean"))
    stored = {name: spark.read.parquet(tables.store_table(df, root, name))
              for name, df in entities.split_entities(unique).items()}
    tables.store_table(validate.check_duplicate_keys(stored), root, "duplicate_ids")
    return unique


def publish_private_extract(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Household records without ids, each alike to those of at least ``k`` registrations.

    The extract is checked before it is written. Rows released and withheld are stored by state.
    """
    root = output_dir(spark, "private-extract", data_dir)
    rows = private_extract.generalise(load_clean(spark, data_dir), k).checkpoint(eager=True)
    if not private_extract.exposed(rows, k).isEmpty():
        raise ValueError(f"the extract would show households that fewer than {k} registrations are like")
    tables.store_table(private_extract.withheld_by_state(rows), root, "withheld_by_state")
    released = rows.where(F.col("area_level").isNotNull()).select(*private_extract.PUBLISHED)
    return spark.read.parquet(tables.store_table(released, root, "households"))


def rejoin_entity_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.rejoin_entities(entities.split_entities(load_clean(spark, data_dir)))


def income_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_registrations(spark, data_dir)
    medians = clean.group_income_medians(raw)
    cleaned = clean.clean_registrations(raw, medians)
    return analytics.income_imputation_audit(cleaned, medians)


def duplicate_registration_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_keys(read_registrations(spark, data_dir), "id")


DUPLICATE_REGISTRATION_IDS_SQL = """
WITH versions AS (SELECT *, COUNT(*) AS n FROM registrations GROUP BY ALL)
SELECT id, CAST(SUM(n) AS BIGINT) AS n_rows, COUNT(*) AS n_versions
FROM versions GROUP BY id HAVING SUM(n) >= 2
"""
