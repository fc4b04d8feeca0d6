"""Jobs that build the modelling matrix, its encodings, samples and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlake.ml import features
from aidlake.operators import sampling
from aidlake.plans.cleaning_jobs import load_clean
from aidlake.schema import CLEAN_NAMES, MODEL_FEATURES
from aidlake.session import ensure_checkpoint_dir, output_dir
from aidlake.sources import csv_lenient, tables
from aidlake.sources.registrations import read_registrations, with_position

SAMPLE_SIZE = 500_000
SEED = 42
TEST_FRACTION = 0.2


def complete_matrix(spark: SparkSession, data_dir: str, only: str = "true") -> DataFrame:
    """Complete rows of the feature matrix with their identities, and state codes fitted on the whole matrix.

    ``only`` is a condition on the matrix's columns. Rows that it leaves out get no identity, which takes a shuffle.
    """
    matrix = features.feature_matrix(load_clean(spark, data_dir))
    codes = features.state_codes(matrix)
    return features.encode_states(with_position(features.drop_incomplete(matrix).where(only)), codes)


def encode_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.encode_tenure(read_registrations(spark, data_dir)).select(
        "id", "ownRent", "is_owner")


ENCODE_TENURE_SQL = """
SELECT id, ownRent, CAST(CASE WHEN ownRent = 'Owner' THEN 1 WHEN ownRent = 'Renter' THEN 0 END AS BIGINT)
       AS is_owner
FROM registrations
"""


def encode_residence_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.encode_residence_one_hot(read_registrations(spark, data_dir)).select(
        "id", "residenceType", *[name for name, _ in features.RESIDENCE_INDICATORS])


ENCODE_RESIDENCE_ONE_HOT_SQL = "SELECT id, residenceType, " + ", ".join(
    f"CAST(CASE WHEN residenceType = '{value}' THEN 1 ELSE 0 END AS BIGINT) AS {name}"
    for name, value in features.RESIDENCE_INDICATORS) + " FROM registrations"


def ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_matrix(load_clean(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.class_balance(ml_features(spark, data_dir))


def encode_state_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.state_codes(ml_features(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the feature matrix without a NULL or NaN; stores how many were dropped."""
    root = output_dir(spark, "features", data_dir)
    matrix = spark.read.parquet(tables.store_table(ml_features(spark, data_dir), root, "ml_features"))
    tables.store_table(features.incomplete_count(matrix), root, "incomplete_rows")
    return features.drop_incomplete(matrix)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    complete = complete_matrix(spark, data_dir)
    return features.assemble(complete, MODEL_FEATURES).select("id", "target", "features")


def regression_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.regression_target(features.drop_incomplete(ml_features(spark, data_dir))).select(
        "id", "rpfvl", "rpfvl_log")


def sample_rows(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE,
                seed: int = SEED) -> DataFrame:
    """Exactly min(n, rows) clean rows, uniformly and repeatably for the seed."""
    cleaned = load_clean(spark, data_dir, positioned=True)
    return sampling.sample_exact(cleaned, n, seed).select(*CLEAN_NAMES)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete feature rows with an ``is_test`` flag from the stratified split."""
    return sampling.split_exact(complete_matrix(spark, data_dir), TEST_FRACTION, SEED,
                                strata_col="target")


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(spark, data_dir).select("id", "target", "is_test")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-loss rows with an ``is_test`` flag from the plain random split.

    They are few among all registrations and are stored once, as the split reads them several times.
    """
    ensure_checkpoint_dir(spark)
    rows = features.regression_target(complete_matrix(spark, data_dir, only="rpfvl > 0")).checkpoint(eager=True)
    return sampling.split_exact(rows, TEST_FRACTION, SEED)


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    return random_split(spark, data_dir).select("id", "rpfvl", "is_test")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = stratified_split(spark, data_dir).where(~F.col("is_test"))
    return features.class_weights(train)


def feature_matrix_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the matrix without id as headed CSV and read it back with inferred types."""
    matrix = ml_features(spark, data_dir).drop("id")
    path, _, _ = tables.export_csv(matrix, output_dir(spark, "exports", data_dir), "ml_features")
    return read_csv_inferred(spark, path)


_WIDER = {("bigint", "double"): "double", ("double", "bigint"): "double"}


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of headed CSV files with column types inferred from their text.

    Types are inferred per file by the lenient reader's rules and combined across
    files (bigint and double widen to double; any other disagreement is string).
    """
    lines = csv_lenient.read_text_lines(spark, f"{path}/*.csv")
    header = lines.where(F.col("line_no") == 1).select("line").first()
    width = csv_lenient.field_count_py(header["line"]) if header else 0
    inferred = csv_lenient.infer_types(lines)
    per_column = (inferred.groupBy("ordinal", "column_name")
                          .agg(F.collect_set("inferred_type").alias("types"))
                          .orderBy("ordinal").collect())
    fields = []
    for row in per_column:
        kinds = sorted(row["types"])
        kind = kinds[0] if len(kinds) == 1 else _WIDER.get(tuple(kinds), "string")
        fields.append(f"`{row['column_name']}` {kind}")
    return tables.read_csv(spark, path, ", ".join(fields))
