"""Scores turned into risks and ranges that held-out rows confirm."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct scores a calibration is fitted on; equal ones after rounding are summed first.
SCORE_LEVELS = 10_000
# Rows a band of predictions must have to get a range of its own, and the most bands.
BAND_ROWS, MOST_BANDS = 500, 10


def fit_calibration(scored: DataFrame, score: str = "probability", label: str = "target") -> IsotonicRegressionModel:
    """The rising step-and-slope line from scores to shares of class 1 (isotonic regression).

    Scores are summed by level first, so however many rows there are, the fit sees a bounded number.
    """
    levels = (scored.groupBy((F.round(F.col(score) * SCORE_LEVELS) / SCORE_LEVELS).alias("score"))
              .agg(F.avg(F.col(label).cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("n")))
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n",
                              predictionCol="calibrated").fit(levels)


def calibrate(rows: DataFrame, model: IsotonicRegressionModel, score: str = "probability",
              out: str = "calibrated") -> DataFrame:
    """Add each row's calibrated risk, from 0 to 1; NULL where there is no score."""
    placed = model.transform(rows.withColumn("score", F.coalesce(F.col(score), F.lit(0.0))))
    return placed.withColumn(out, F.when(F.col(score).isNotNull(), F.col("calibrated"))).drop(
        *{"score", "calibrated"} - {score, out})


def reliability(rows: DataFrame, risks: dict[str, str], label: str = "target") -> DataFrame:
    """For each named risk column and tenth of the risk: rows, mean risk and share of class 1."""
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("stage"), F.col(c).alias("risk")) for name, c in risks.items()]))
    return (rows.select(F.col(label).alias("_label"), each.alias("r"))
            .groupBy("r.stage", F.least(F.floor(10 * F.col("r.risk")) + 1, F.lit(10)).cast("bigint").alias("band"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("r.risk").alias("mean_risk"), F.sum("_label").cast("bigint").alias("repairs"))
            .withColumn("repair_share", F.col("repairs") / F.col("n")))


class Range(NamedTuple):
    """How far actual values lie below and above predictions of at least ``from_value``."""
    from_value: float
    low: float
    high: float


def fit_ranges(rows: DataFrame, predicted: str, actual: str, coverage: float = 0.9) -> list[Range]:
    """Ranges around predictions that hold a further actual value with probability ``coverage``.

    Rows that the model didn't learn from show its errors. Predictions are cut into bands of equally many
    rows, as large losses are predicted less exactly than small ones; each band's range leaves out as many
    errors on either side as the coverage allows, counted for one row more than there are.
    """
    n = rows.count()
    if not n:
        return [Range(-math.inf, -math.inf, math.inf)]
    bands = max(1, min(MOST_BANDS, n // BAND_ROWS))
    cuts = rows.agg(F.percentile_approx(predicted, [k / bands for k in range(1, bands)] or [0.5], 10_000)).first()[0]
    starts = [-math.inf, *sorted(set(cuts))] if bands > 1 else [-math.inf]
    error, side, ranges = F.col(actual) - F.col(predicted), (1 - coverage) / 2, []
    for start, end in zip(starts, [*starts[1:], math.inf]):
        band = rows.where((F.col(predicted) >= start) & (F.col(predicted) < end))
        size = band.count()
        beyond = math.floor((size + 1) * side)
        share = lambda k: min(1.0, max(0.0, k / size))
        low, high = band.agg(F.percentile_approx(error, [share(beyond), share(size + 1 - beyond)], 100_000)).first()[0]
        ranges.append(Range(float(start), float(low), float(high)))
    return ranges


def with_ranges(rows: DataFrame, ranges: list[Range], predicted: str) -> DataFrame:
    """Add ``low`` and ``high``, the ends of each prediction's range."""
    low, high = F.lit(None), F.lit(None)
    for r in sorted(ranges):
        reached = F.col(predicted) >= r.from_value
        low, high = F.when(reached, F.lit(r.low)).otherwise(low), F.when(reached, F.lit(r.high)).otherwise(high)
    return rows.withColumns({"low": F.col(predicted) + low, "high": F.col(predicted) + high})
