"""The four stages of a registration run - load, clean, analyse, model - and the
resumable end-to-end run that chains them.

Every stage reads its input, writes each output as a new version of a stored table
under ``out_root`` (so readers never see a partial table), and returns its main table
read back from storage. Parameters - paths, thresholds, seeds - are arguments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlake.ml import features, metrics, models
from aidlake.operators import analytics, clean, entities, profile, sampling, validate
from aidlake.schema import (
    ENTITY_TABLES,
    MODEL_FEATURES,
    POSITION_COLUMNS,
    RAW_COLUMNS,
    RAW_NAMES,
)
from aidlake.sources import csv_lenient, tables
from aidlake.sources.registrations import with_position


@dataclass
class RunSettings:
    """Constants of a registration run."""

    min_state_rows: int = 1000
    income_low: float = 0.0
    income_high: float = 200_000.0
    histogram_bins: int = 60
    rate_band: float = 40.0
    test_fraction: float = 0.2
    seed: int = 42
    scatter_limit: float = 50_000.0
    profile_columns: Sequence[str] = field(default_factory=lambda: [
        "ownRent", "residenceType", "damagedStateAbbreviation", "rentalAssistanceEligible",
        "habitabilityRepairsRequired"])
    forest: dict = field(default_factory=dict)
    boosting: dict = field(default_factory=dict)


def _store_all(outputs: dict[str, DataFrame], root: str, workers: int = 4) -> dict[str, str]:
    """Store independent tables concurrently; Spark runs their jobs side by side."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(tables.store_table, df, root, name)
                   for name, df in outputs.items()}
        return {name: f.result() for name, f in futures.items()}


def _store(df: DataFrame, root: str, name: str) -> DataFrame:
    """Store ``df`` as the new version of ``name`` and read that version back."""
    return df.sparkSession.read.parquet(tables.store_table(df, root, name))


def load_stage(spark: SparkSession, csv_paths: str | Sequence[str], out_root: str,
               settings: RunSettings | None = None) -> DataFrame:
    """Read delivered CSV files leniently into the stored raw table.

    Each line is parsed once into a staging table holding both outcomes; the raw table
    (accepted lines, 42 typed columns) and the quarantine (rejected lines with file,
    line number and reason) are projections of it. The raw table is then profiled:
    schema summary, NULL profile, a preview and key value distributions. A missing
    input path fails the read, and so the run.
    """
    settings = settings or RunSettings()
    lines = csv_lenient.read_text_lines(spark, csv_paths)
    parsed = _store(csv_lenient.parse_lines(lines, RAW_COLUMNS), out_root, "parsed_lines")
    raw = _store(csv_lenient.accepted_rows(parsed, with_origin=False), out_root, "raw_registrations")
    _store_all({
        "rejected_lines": csv_lenient.rejected_lines(parsed),
        "raw_summary": profile.table_summary(raw),
        "raw_null_profile": profile.null_profile(raw),
        "raw_preview": profile.preview_rows(raw, 3),
        "raw_value_distribution": profile.value_distribution(raw, settings.profile_columns),
    }, out_root)
    return raw


def clean_stage(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Build the clean table and its four entity tables, export them and validate them.

    The state medians are computed once over all raw rows and stored; the clean table
    is written once and the entity tables, exports and checks read it back.
    """
    medians = _store(clean.group_income_medians(raw.select(*RAW_NAMES)), out_root, "state_income_medians")
    cleaned = _store(clean.clean_registrations(raw.select(*RAW_NAMES), medians), out_root, "clean")
    paths = _store_all({
        "clean_row_counts": clean.clean_row_counts(raw.select(*RAW_NAMES), medians),
        **entities.split_entities(cleaned, ENTITY_TABLES),
    }, out_root)
    stored = {name: spark.read.parquet(paths[name]) for name in ENTITY_TABLES}
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda item: tables.export_csv(item[1], f"{out_root}/csv", item[0]),
                      stored.items()))
    tables.store_table(validate.validation_report(stored), out_root, "validation_report")
    return cleaned


def analyse_stage(spark: SparkSession, cleaned: DataFrame, out_root: str,
                  settings: RunSettings | None = None) -> DataFrame:
    """The four repair queries, their chart tables and the stored feature matrix."""
    s = settings or RunSettings()
    q1 = analytics.repair_rate_by_state(cleaned, s.min_state_rows)
    q2 = analytics.damage_type_breakdown(cleaned)
    q3 = _store(analytics.income_by_repair_status(cleaned, s.income_low, s.income_high),
                out_root, "income_by_repair_status")
    matrix = _store(features.feature_matrix(cleaned), out_root, "ml_features")
    _store_all({
        "repair_rate_by_state": q1,
        "damage_type_breakdown": q2,
        "repair_by_tenure": analytics.repair_by_tenure(cleaned),
        "income_histogram": analytics.income_histogram(q3, bins=s.histogram_bins),
        "income_median_by_class": analytics.median_by_class(q3),
        "rate_bands": analytics.rate_bands(q1, s.rate_band),
        "damage_rates_long": analytics.damage_rates_long(q2),
        "class_balance": features.class_balance(matrix),
    }, out_root)
    tables.export_csv(matrix.drop("id"), f"{out_root}/csv", "ml_features")
    return matrix


def model_stage(spark: SparkSession, matrix_root: str, out_root: str,
                settings: RunSettings | None = None) -> DataFrame:
    """Train and evaluate both models from the stored feature matrix.

    Returns ``model, metric, value`` rows. Also stores the classification report,
    confusion matrix, top-15 importances, predicted-versus-actual pairs and the fitted
    models, and reports how many incomplete rows were dropped.
    """
    s = settings or RunSettings()
    path = tables.current_version(spark, matrix_root, "ml_features")
    matrix = with_position(spark.read.parquet(path))
    codes = _store(features.state_codes(matrix), out_root, "state_codes")
    dropped = features.incomplete_count(matrix.drop(*POSITION_COLUMNS)).first()
    complete = features.encode_states(features.drop_incomplete(matrix), codes)

    split = sampling.split_exact(complete, s.test_fraction, s.seed, strata_col="target")
    split = _store(split, out_root, "classifier_split")
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    fitted = models.train_classifier(train, MODEL_FEATURES, params=s.forest)
    models.save_model(fitted, f"{out_root}/models", "repair_forest")
    forest = models.load_model(spark, f"{out_root}/models", "repair_forest", "forest")
    scored = _store(models.score_classifier(forest, test, MODEL_FEATURES), out_root,
                    "classifier_predictions")
    cls = metrics.classification_metrics(scored, "target", "prediction").first()
    tables.store_table(metrics.classification_report(scored, "target", "prediction"), out_root,
                       "classification_report")
    tables.store_table(metrics.confusion_matrix(scored, "target", "prediction"), out_root,
                       "confusion_matrix")
    tables.store_table(models.feature_importance(forest, MODEL_FEATURES, spark), out_root,
                       "feature_importance")

    loss_rows = features.regression_target(complete)
    loss_split = _store(sampling.split_exact(loss_rows, s.test_fraction, s.seed), out_root,
                        "regressor_split")
    fitted_booster = models.train_regressor(loss_split.where(~F.col("is_test")), MODEL_FEATURES,
                                            "rpfvl_log", params=s.boosting)
    models.save_model(fitted_booster, f"{out_root}/models", "loss_boosting")
    booster = models.load_model(spark, f"{out_root}/models", "loss_boosting", "boosting")
    preds = models.score_regressor(booster, loss_split.where(F.col("is_test")), MODEL_FEATURES)
    pairs = _store(preds.select("id", F.expm1("rpfvl_log").alias("actual"),
                                F.expm1("predicted_log").alias("predicted")),
                   out_root, "loss_predictions")
    reg = metrics.regression_metrics(pairs).first()
    med = metrics.regression_medians(pairs).first()
    tables.store_table(metrics.predicted_vs_actual(pairs, s.scatter_limit), out_root,
                       "predicted_vs_actual")
    n_train_cls, n_test_cls = train.count(), test.count()
    tables.store_table(spark.createDataFrame(
        [(dropped["rows_in"], dropped["rows_dropped"], dropped["rows_out"])],
        "rows_in bigint, rows_dropped bigint, rows_out bigint"), out_root, "incomplete_rows")
    rows = [
        ("classifier", "n_train", float(n_train_cls)),
        ("classifier", "n_test", float(n_test_cls)),
        ("classifier", "accuracy", cls["accuracy"]),
        ("classifier", "f1", cls["f1"]),
        ("regressor", "n_train", float(loss_split.where(~F.col("is_test")).count())),
        ("regressor", "n_test", float(reg["n"])),
        ("regressor", "r2_log", reg["r2_log"]),
        ("regressor", "rmse_log", reg["rmse_log"]),
        ("regressor", "rmse_dollars", reg["rmse_dollars"]),
        ("regressor", "median_actual", med["median_actual"]),
        ("regressor", "median_predicted", med["median_predicted"]),
    ]
    report = spark.createDataFrame(rows, "model string, metric string, value double")
    return _store(report, out_root, "model_metrics")


STAGES = ["load", "clean", "analyse", "model"]


def run_key(spark: SparkSession, csv_paths: str | Sequence[str], settings: RunSettings) -> str:
    """Identifies a run's delivered files (path, size, time of change) and settings."""
    files = spark.read.format("binaryFile").load(csv_paths)
    listing = files.agg(F.count(F.lit(1)), F.sum(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))).first()
    return hashlib.sha256(repr((tuple(listing), settings)).encode()).hexdigest()


def _done(spark: SparkSession, out_root: str, stage: str, key: str) -> int | None:
    path = tables.current_version(spark, f"{out_root}/_progress", stage)
    row = None if path is None else spark.read.parquet(path).first()
    return row["rows_out"] if row and row["run_key"] == key else None


def _mark(spark: SparkSession, out_root: str, stage: str, rows_out: int, key: str) -> None:
    tables.store_table(spark.createDataFrame([(stage, rows_out, key)],
                                             "stage string, rows_out bigint, run_key string"),
                       f"{out_root}/_progress", stage)


def once(spark: SparkSession, out_root: str, stage: str, key: str, work: Callable[[], int]) -> int:
    """Do ``work`` unless ``stage`` is recorded as done for ``key``; returns its row count."""
    n = _done(spark, out_root, stage, key)
    if n is None:
        n = work()
        _mark(spark, out_root, stage, n, key)
    return n


def run_stage(spark: SparkSession, stage: str, out_root: str, csv_paths: str | Sequence[str] = (),
              settings: RunSettings | None = None) -> int:
    """Run one stage from what the earlier ones stored under ``out_root``; returns its row count.

    Only ``load`` reads ``csv_paths``. Each output replaces the stage's earlier one.
    """
    s, out = settings or RunSettings(), f"{out_root}/{stage}"
    if stage == "load":
        return load_stage(spark, csv_paths, out, s).count()
    if stage == "clean":
        raw = tables.read_stored(spark, f"{out_root}/load", "raw_registrations")
        return clean_stage(spark, raw, out).count()
    if stage == "analyse":
        return analyse_stage(spark, tables.read_stored(spark, f"{out_root}/clean", "clean"), out, s).count()
    if stage == "model":
        report = model_stage(spark, f"{out_root}/analyse", out, s)
        return int(report.where("model = 'classifier' AND metric = 'n_test'").first()["value"])
    raise ValueError(f"unknown stage {stage!r}; stages are {', '.join(STAGES)}")


def full_run(spark: SparkSession, csv_paths: str | Sequence[str], out_root: str,
             settings: RunSettings | None = None) -> DataFrame:
    """Load, clean, analyse and model in order, resumable after a stop.

    A stage's completion is recorded only after all its outputs are stored. A rerun over the same
    files and settings skips recorded stages and redoes the first unrecorded one from its stored
    inputs; new or changed files, or other settings, run all stages again and replace their
    outputs. Returns ``stage, status, rows_out``.
    """
    s = settings or RunSettings()
    key = run_key(spark, csv_paths, s)
    rows = [(stage, "done", once(spark, out_root, stage, key, lambda: run_stage(spark, stage, out_root, csv_paths, s)))
            for stage in STAGES]
    return spark.createDataFrame(rows, "stage string, status string, rows_out bigint")
