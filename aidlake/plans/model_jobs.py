"""Jobs that train, store and apply the repair classifier and the loss regressor.

Fitted models are saved under the shared folder, keyed by a fingerprint of the input
files, and reused by later jobs on the same input; scoring jobs load them from storage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlake.ml import calibration, explanations, features, metrics, models, scoring
from aidlake.operators import clean, sampling, triage
from aidlake.operators.ranking import rank_by
from aidlake.plans import cleaning_jobs, feature_jobs
from aidlake.schema import LABEL, MODEL_FEATURES, REGISTRATION_TIME_FEATURES, STATE
from aidlake.session import ensure_checkpoint_dir, output_dir, run_dir, shared_dir, table_path
from aidlake.sources import tables
from aidlake.sources.registrations import read_registrations, read_table

FOREST_NAME = "repair_forest"
REGISTRATION_FOREST_NAME = "registration_time_forest"
BOOSTING_NAME = "loss_boosting"
CALIBRATION_NAME = "registration_time_calibration"
# Divides held-out rows into those that set calibrations and ranges and those that check them.
CHECK_SEED = 43


def model_root(spark: SparkSession, data_dir: str) -> str:
    """Model folder for one input: the shared folder plus a fingerprint of the files."""
    listing = (spark.read.format("binaryFile").load(table_path(data_dir, "registrations"))
                    .select("path", "length", "modificationTime").collect())
    digest = hashlib.sha256(repr(sorted(tuple(r) for r in listing)).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/models/{digest}"


def _materialise(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def classifier_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete feature rows with the stratified ``is_test`` flag, materialised once."""
    return _materialise(feature_jobs.stratified_split(spark, data_dir))


def fitted_classifier(spark: SparkSession, data_dir: str, split: DataFrame | None = None,
                      name: str = FOREST_NAME, feature_cols: Sequence[str] = MODEL_FEATURES):
    """The stored forest for this input, trained and saved first if there is none.

    The split is built only if it is needed for training and not given.
    """
    root = model_root(spark, data_dir)
    model = models.load_model(spark, root, name, "forest")
    if model is None:
        split = split if split is not None else classifier_split(spark, data_dir)
        model = models.train_classifier(split.where(~F.col("is_test")), feature_cols)
        models.save_model(model, root, name)
        model = models.load_model(spark, root, name, "forest")
    return model


def _classifier_report(spark: SparkSession, data_dir: str, name: str,
                       feature_cols: Sequence[str]) -> DataFrame:
    split = classifier_split(spark, data_dir)
    model = fitted_classifier(spark, data_dir, split, name, feature_cols)
    test = split.where(F.col("is_test"))
    scored = models.score_classifier(model, test, feature_cols)
    score = metrics.classification_metrics(scored, "target", "prediction").first()
    sizes = split.groupBy("is_test").agg(F.count(F.lit(1)).alias("n")).collect()
    n_by = {r["is_test"]: r["n"] for r in sizes}
    majority = test.groupBy("target").agg(F.count(F.lit(1)).alias("n")) \
                   .agg(F.max("n").alias("m")).first()["m"] or 0
    n_test = n_by.get(True, 0)
    row = (n_by.get(False, 0), n_test, score["accuracy"], score["f1"],
           majority / n_test if n_test else None)
    return spark.createDataFrame(
        [row], "n_train bigint, n_test bigint, accuracy double, f1 double, majority_share double")


def train_repair_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classifier_report(spark, data_dir, FOREST_NAME, MODEL_FEATURES)


def registration_time_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same forest on registration-time columns only, against the majority class."""
    return _classifier_report(spark, data_dir, REGISTRATION_FOREST_NAME, REGISTRATION_TIME_FEATURES)


def registration_scorer(spark: SparkSession, data_dir: str) -> scoring.Scorer:
    """The stored registration-time classifier with its lookups, trained and saved first if there is none."""
    root = model_root(spark, data_dir)
    fitted_classifier(spark, data_dir, None, REGISTRATION_FOREST_NAME, REGISTRATION_TIME_FEATURES)
    if tables.current_version(spark, root, scoring.MEDIANS) is None:
        scoring.save_lookups(read_registrations(spark, data_dir), root)
    return scoring.load_scorer(spark, root, REGISTRATION_FOREST_NAME)


def _halved_test_rows(split: DataFrame) -> DataFrame:
    """The test rows of a split, half of them (the larger, if odd) flagged as ``checks``."""
    return sampling.split_exact(split.where(F.col("is_test")), 0.5, CHECK_SEED, flag_col="checks")


def calibrated_repair_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well scores and calibrated risks match real repairs, on held-out homes.

    Half of the test rows fit the calibration, the others check it. The calibration is saved beside the
    classifier, and every unassessed owner's and renter's calibrated risk is stored as ``calibrated_risks``.
    """
    scorer, root = registration_scorer(spark, data_dir), model_root(spark, data_dir)
    halves = _halved_test_rows(classifier_split(spark, data_dir))
    scored = _materialise(models.score_classifier(scorer.model, halves, REGISTRATION_TIME_FEATURES)
                          .select("target", "probability", "checks"))
    fitting = scored.where(~F.col("checks"))
    if fitting.isEmpty():
        raise ValueError("there are too few assessed homes to calibrate on")
    models.save_model(calibration.fit_calibration(fitting), root, CALIBRATION_NAME)
    fitted = models.load_model(spark, root, CALIBRATION_NAME, "isotonic")
    waiting = read_registrations(spark, data_dir).where(F.col(LABEL).isNull())
    risks = calibration.calibrate(scoring.score_registrations(waiting, scorer), fitted, "risk", "calibrated_risk")
    tables.store_table(risks.select("id", "disasterNumber", "risk", "calibrated_risk"),
                       output_dir(spark, "triage", data_dir), "calibrated_risks")
    checked = calibration.calibrate(scored.where("checks"), fitted)
    return calibration.reliability(checked, {"score": "probability", "calibrated": "calibrated"})


def _scored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    split = classifier_split(spark, data_dir)
    model = fitted_classifier(spark, data_dir, split)
    return models.score_classifier(model, split.where(F.col("is_test")), MODEL_FEATURES)


def predict_repair_need(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_test_rows(spark, data_dir).select("id", "target", "prediction", "probability")


def model_errors_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed repairs and false alarms among the held-out rows, by tenure, income reporting and state."""
    return metrics.errors_by_group(_scored_test_rows(spark, data_dir), {
        "tenure": F.when(F.col("is_owner") == 1, "Owner").otherwise("Renter"),
        "income": F.when(F.col("grossIncome_imputed") == 1, "imputed").otherwise("reported"),
        "state": F.col("state")}, "target", "prediction")


def _score_unseen(rows: DataFrame, disaster: int, root: str) -> tuple[float | None, float | None]:
    """Accuracy and F1 for one disaster of a forest that learned from all others.

    Incomes are put into the quantile bins that a forest would split them at, all taken from the training
    rows. Most rows then have equals, and the forest learns from each kind of row once, weighted by its number.
    """
    train = rows.where(F.col("disasterNumber") != disaster)
    codes = features.state_codes(train)
    bins = QuantileDiscretizer(numBuckets=models.FOREST["maxBins"], inputCol="grossIncome", outputCol="_bin").fit(train)
    encode = lambda part: (features.encode_states(bins.transform(part), codes, unseen_code=codes.count())
                           .drop("grossIncome").withColumnRenamed("_bin", "grossIncome"))
    kinds = _materialise(encode(train).groupBy(*REGISTRATION_TIME_FEATURES, "target")
                         .agg(F.count(F.lit(1)).alias("copies")))
    model = models.reloaded(models.train_classifier(kinds, REGISTRATION_TIME_FEATURES, copies="copies"),
                            f"{root}/without-{disaster}")
    scored = models.score_classifier(model, encode(rows.where(F.col("disasterNumber") == disaster)),
                                     REGISTRATION_TIME_FEATURES)
    score = metrics.classification_metrics(scored, "target", "prediction").first()
    return score["accuracy"], score["f1"]


def evaluate_unseen_disasters(spark: SparkSession, data_dir: str, min_rows: int = 1000) -> DataFrame:
    """Each disaster with ``min_rows`` complete rows predicted by a model trained on all others.

    The model sees only what is known at registration. State codes come from the training rows too.
    """
    matrix = features.feature_matrix(cleaning_jobs.load_clean(spark, data_dir), keep=["disasterNumber"])
    rows = _materialise(features.drop_incomplete(matrix))
    sizes = rows.groupBy("disasterNumber").agg(
        F.count(F.lit(1)).alias("n"), F.sum("target").alias("repairs")).orderBy("disasterNumber").collect()
    total = sum(r["n"] for r in sizes)
    tested = [r for r in sizes if r["n"] >= min_rows]
    root = run_dir(spark, "unseen-disasters")
    # side by side, as a fit is a long row of short jobs
    with ThreadPoolExecutor(4) as pool:
        scores = list(pool.map(lambda r: _score_unseen(rows, r["disasterNumber"], root) if r["n"] < total
                               else (None, None), tested))
    return spark.createDataFrame(
        [(r["disasterNumber"], total - r["n"], r["n"], r["repairs"],
          max(r["repairs"], r["n"] - r["repairs"]) / r["n"], *score) for r, score in zip(tested, scores)],
        "disasterNumber bigint, n_train bigint, n_test bigint, n_repairs bigint, majority_share double, "
        "accuracy double, f1 double")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fitted_classifier(spark, data_dir)
    return models.feature_importance(model, MODEL_FEATURES, spark)


def unassessed_features(spark: SparkSession, data_dir: str, codes: DataFrame) -> DataFrame:
    """Owner and renter registrations without a repair label, with model features built as
    for clean rows: zero fills, state-median income, encodings and state codes (a state
    unseen in training gets the next code). Other missing inputs count as 0."""
    raw = read_registrations(spark, data_dir)
    medians = clean.group_income_medians(raw)
    waiting = raw.where(F.col("habitabilityRepairsRequired").isNull()
                        & F.col("ownRent").isin(*features.TENURES))
    prepared = clean.impute_from_groups(clean.fill_structural_zeros(waiting), medians)
    encoded = prepared.select("*", features.tenure_flag().alias("is_owner"),
                              *features.residence_indicators())
    next_code = codes.agg(F.coalesce(F.max("state_encoded") + 1, F.lit(0))).first()[0]
    with_codes = features.encode_states(
        encoded.withColumn("state", F.col("damagedStateAbbreviation")), codes,
        unseen_code=int(next_code))
    return with_codes.fillna(0, subset=[c for c in MODEL_FEATURES if c != "state_encoded"])


def waiting_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unassessed registrations with the features and state codes that the stored forest was trained on."""
    assessed = cleaning_jobs.load_clean(spark, data_dir, with_income=False)
    codes = features.state_codes(assessed.where(F.col("ownRent").isin(*features.TENURES))
                                         .select(F.col(STATE).alias("state")))
    return unassessed_features(spark, data_dir, codes)


def unassessed_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``disasterNumber, id, risk`` of unassessed registrations, by the stored forest."""
    model = fitted_classifier(spark, data_dir)
    return models.score_classifier(model, waiting_homes(spark, data_dir), MODEL_FEATURES).select(
        "disasterNumber", "id", F.col("probability").alias("risk"))


def explain_repair_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raised or lowered the risk of every home that waits for an assessment."""
    model = fitted_classifier(spark, data_dir)
    path = tables.current_version(spark, model_root(spark, data_dir), FOREST_NAME)
    credits = explanations.leaf_credits(spark, path, len(MODEL_FEATURES))
    return explanations.explain_risks(model, credits, waiting_homes(spark, data_dir), MODEL_FEATURES).select(
        "id", "risk", "base_risk", "contributions", "top_reasons")


def rank_registrations_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unassessed registrations with the stored forest and rank them, riskiest first.

    The model is loaded from storage, not refitted here. The ranked list is stored as a
    table and read back.
    """
    scored = unassessed_risks(spark, data_dir).select("id", "risk")
    ranked = rank_by(scored, [F.col("risk").desc(), F.col("id").asc()], "risk_rank")
    root = output_dir(spark, "triage", data_dir)
    tables.store_table(ranked, root, "risk_ranking")
    return tables.read_stored(spark, root, "risk_ranking")


def triage_capacity_by_disaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many waiting registrations each disaster's crews reach per day, riskiest first.

    Stores the visit plan and, per disaster, how many registrations are never reached.
    """
    root = output_dir(spark, "triage", data_dir)
    capacity = _materialise(triage.daily_capacity(read_table(spark, data_dir, "inspector_capacity")))
    queued = triage.queue(unassessed_risks(spark, data_dir))
    lengths = _materialise(triage.queue_lengths(queued))
    days = triage.day_places(capacity, lengths)
    plan = spark.read.parquet(tables.store_table(triage.visit_plan(queued, days), root, "visit_plan"))
    tables.store_table(triage.never_reached(lengths, capacity), root, "never_reached")
    return triage.daily_report(days, plan)


def regression_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _materialise(feature_jobs.random_split(spark, data_dir))


def fitted_regressor(spark: SparkSession, data_dir: str, split: DataFrame):
    root = model_root(spark, data_dir)
    model = models.load_model(spark, root, BOOSTING_NAME, "boosting")
    if model is None:
        model = models.train_regressor(split.where(~F.col("is_test")), MODEL_FEATURES, "rpfvl_log")
        models.save_model(model, root, BOOSTING_NAME)
        model = models.load_model(spark, root, BOOSTING_NAME, "boosting")
    return model


def loss_predictions(spark: SparkSession, data_dir: str,
                     split: DataFrame | None = None) -> DataFrame:
    """Held-out loss rows with predicted and actual values, in log and dollars."""
    split = split if split is not None else regression_split(spark, data_dir)
    model = fitted_regressor(spark, data_dir, split)
    scored = models.score_regressor(model, split.where(F.col("is_test")), MODEL_FEATURES)
    return scored.select("id", F.col("rpfvl_log").alias("actual_log"), "predicted_log",
                         F.expm1("rpfvl_log").alias("actual_dollars"),
                         F.expm1("predicted_log").alias("predicted_dollars"))


def predict_property_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return loss_predictions(spark, data_dir)


def train_loss_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    split = regression_split(spark, data_dir)
    preds = _materialise(loss_predictions(spark, data_dir, split))
    score = metrics.regression_metrics(preds, "actual_dollars", "predicted_dollars").first()
    n_train = split.where(~F.col("is_test")).count()
    row = (n_train, score["n"], score["r2_log"], score["rmse_log"], score["rmse_dollars"])
    return spark.createDataFrame(
        [row], "n_train bigint, n_test bigint, r2_log double, rmse_log double, rmse_dollars double")


def loss_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A range around each predicted loss that holds the real one nine times in ten.

    Half of the test rows set the ranges, which are stored beside the regressor; the others get them.
    """
    split, root = regression_split(spark, data_dir), model_root(spark, data_dir)
    model = fitted_regressor(spark, data_dir, split)
    scored = _materialise(models.score_regressor(model, _halved_test_rows(split), MODEL_FEATURES))
    ranges = calibration.fit_ranges(scored.where(~F.col("checks")), "predicted_log", "rpfvl_log")
    tables.store_table(spark.createDataFrame(ranges, "from_value double, low double, high double"), root, "loss_ranges")
    dollars = lambda c: F.greatest(F.lit(0.0), F.expm1(c))
    return calibration.with_ranges(scored.where("checks"), ranges, "predicted_log").select(
        "id", F.col("rpfvl").alias("actual_dollars"), F.expm1("predicted_log").alias("predicted_dollars"),
        dollars("low").alias("low_dollars"), dollars("high").alias("high_dollars"))
