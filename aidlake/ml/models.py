"""MLlib models of repair need and of structural loss, with versioned storage.

Settings that match common single-machine tree ensembles:

* MLlib's gradient boosting fits each later tree to the gradient of squared error,
  which is twice the residual, so ``stepSize`` 0.05 adds 0.1 of the residual fit per
  tree, the usual meaning of a 0.1 learning rate.
* ``featureSubsetStrategy`` is given as a count (4 of 21) rather than "sqrt", which
  MLlib rounds up to 5.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlake.ml.features import class_weights
from aidlake.operators.joins import sized_lookup
from aidlake.session import ensure_checkpoint_dir
from aidlake.sources import tables

FOREST = dict(numTrees=100, maxDepth=10, featureSubsetStrategy="4", seed=42, maxBins=64,
              cacheNodeIds=True, maxMemoryInMB=1024)
# No cached node ids: in trees this shallow, finding a row's node takes less time than storing it at each level.
BOOSTING = dict(maxIter=100, maxDepth=4, stepSize=0.05, subsamplingRate=0.8, seed=42, maxBins=64,
                maxMemoryInMB=1024, checkpointInterval=10)

# About 320 MB of a forest's training data.
ROWS_PER_TASK = 200_000

KINDS = {"forest": RandomForestClassificationModel, "boosting": GBTRegressionModel, "isotonic": IsotonicRegressionModel}


def with_vector(df: DataFrame, features: Sequence[str], out: str = "features_vec") -> DataFrame:
    """Add the features as an MLlib vector, built on the JVM from an array of doubles."""
    return df.withColumn(out, array_to_vector(F.array(*[F.col(c).cast("double") for c in features])))


def spread(rows: DataFrame) -> DataFrame:
    """Training rows in parts of at most about ``ROWS_PER_TASK``.

    A tree ensemble keeps two numbers for each tree beside every row, so a part that is small in a
    shuffle grows to many times its size in training. A table that fits into one part stays as it is.
    """
    parts = math.ceil(rows.count() / ROWS_PER_TASK)
    return rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism)) if parts > 1 else rows


def train_classifier(train: DataFrame, features: Sequence[str], label: str = "target",
                     params: dict | None = None, copies: str | None = None) -> RandomForestClassificationModel:
    """Random forest on class-balanced weights (see ``features.class_weights``).

    ``copies`` names a column that says for how many equal rows a row stands. Score with the model only
    after saving and loading it: a fresh one holds its session, which can't always be sent to executors.
    """
    weights = sized_lookup(class_weights(train, label, copies).select(F.col(label).alias("_w_label"),
                                                                      F.col("weight").alias("_weight")))
    weight = F.col("_weight") * F.col(copies) if copies else F.col("_weight")
    rows = (with_vector(spread(train), features)
            .join(weights, F.col(label) == F.col("_w_label"))
            .select("features_vec", F.col(label).cast("double").alias("_label"), weight.alias("_weight")))
    forest = RandomForestClassifier(featuresCol="features_vec", labelCol="_label",
                                    weightCol="_weight", **{**FOREST, **(params or {})})
    return forest.fit(rows)


def score_classifier(model: RandomForestClassificationModel, rows: DataFrame,
                     features: Sequence[str]) -> DataFrame:
    """Add ``prediction`` (0/1) and ``probability`` (of class 1) to ``rows``."""
    scored = model.transform(with_vector(rows, features).withColumnRenamed("features_vec",
                                                                           model.getFeaturesCol()))
    return (scored.withColumn("probability", vector_to_array(F.col(model.getProbabilityCol()))[1])
                  .withColumn("prediction", F.col(model.getPredictionCol()).cast("bigint"))
                  .drop(model.getFeaturesCol(), model.getRawPredictionCol()))


def feature_importance(model: RandomForestClassificationModel, features: Sequence[str],
                       spark: SparkSession, top: int = 15) -> DataFrame:
    """The ``top`` impurity importances (not renormalised), flagged when at least half the
    largest. The importance vector is model metadata, one number per feature."""
    values = model.featureImportances.toArray().tolist()
    ordered = sorted(zip(features, values), key=lambda fv: (-fv[1], fv[0]))
    largest = ordered[0][1] if ordered else 0.0
    rows = [(i + 1, f, float(v), bool(v >= 0.5 * largest)) for i, (f, v) in enumerate(ordered[:top])]
    return spark.createDataFrame(rows, "rank bigint, feature string, importance double, is_major boolean")


def train_regressor(train: DataFrame, features: Sequence[str], target: str,
                    params: dict | None = None) -> GBTRegressionModel:
    """Gradient-boosted trees on ``target``; lineage is checkpointed every 10 trees."""
    ensure_checkpoint_dir(train.sparkSession)
    rows = with_vector(spread(train), features).select("features_vec", F.col(target).alias("_target"))
    booster = GBTRegressor(featuresCol="features_vec", labelCol="_target",
                           **{**BOOSTING, **(params or {})})
    return booster.fit(rows)


def score_regressor(model: GBTRegressionModel, rows: DataFrame,
                    features: Sequence[str], out: str = "predicted_log") -> DataFrame:
    scored = model.transform(with_vector(rows, features).withColumnRenamed("features_vec",
                                                                           model.getFeaturesCol()))
    return scored.withColumnRenamed(model.getPredictionCol(), out).drop(model.getFeaturesCol())


def save_model(model, root: str, name: str) -> str:
    """Save a fitted model as a new version under ``root``; returns its path."""
    version, now = tables.new_version()
    path = f"{root}/{name}/{version}"
    model.write().save(path)
    tables.commit_version(SparkSession.getActiveSession(), root, name, version, now)
    return path


def reloaded(model, path: str):
    """The model as read back from ``path``, where it is saved first."""
    model.write().save(path)
    return type(model).load(path)


def load_model(spark: SparkSession, root: str, name: str, kind: str = "forest"):
    """Load the latest saved version of a model, or None if none was saved."""
    path = tables.current_version(spark, root, name)
    if path is None:
        return None
    return KINDS[kind].load(path)
