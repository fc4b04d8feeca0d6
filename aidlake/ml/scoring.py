"""Repair risk of households that have only just registered.

What the registration-time classifier needs besides its trees - the state medians that stand in for
missing incomes and the state codes - is stored beside it, so scoring reads no earlier registration.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlake.ml import features, models
from aidlake.operators import clean
from aidlake.schema import REGISTRATION_TIME_FEATURES, STATE
from aidlake.sources import tables

MEDIANS, CODES = "registration_time_medians", "registration_time_codes"
# Without one of these a household gets no risk.
NEEDED = [STATE, "householdComposition", "specialNeeds", "homeOwnersInsurance", "floodInsurance",
          "primaryResidence"]


class Scorer(NamedTuple):
    model: RandomForestClassificationModel
    medians: DataFrame
    codes: DataFrame


def save_lookups(registrations: DataFrame, root: str) -> None:
    """Store the state medians and state codes that belong to a model trained on ``registrations``."""
    trained = clean.clean_registrations(registrations, with_income=False).where(
        F.col("ownRent").isin(*features.TENURES))
    tables.store_table(features.state_codes(trained.select(F.col(STATE).alias("state"))), root, CODES)
    tables.store_table(clean.group_income_medians(registrations), root, MEDIANS)


def load_scorer(spark: SparkSession, root: str, name: str) -> Scorer:
    """The stored classifier ``name`` and its lookups; nothing is fitted."""
    model = models.load_model(spark, root, name)
    if model is None:
        raise FileNotFoundError(f"no model {name!r} has been saved under {root}")
    return Scorer(model, tables.read_stored(spark, root, MEDIANS), tables.read_stored(spark, root, CODES))


def score_registrations(rows: DataFrame, scorer: Scorer) -> DataFrame:
    """Owner and renter ``rows`` with ``grossIncome`` filled and flagged, and their ``risk``.

    A missing income is the state's median, else 0. A state that training didn't see gets one code
    beyond the last. ``risk`` is NULL where a needed answer is missing; repeated rows get equal risks.
    """
    known = F.lit(True)
    for name in NEEDED:
        known = known & F.col(name).isNotNull()
    asked = rows.where(F.col("ownRent").isin(*features.TENURES)).withColumn("_known", known)
    filled = clean.impute_from_groups(asked, scorer.medians)
    encoded = filled.select("*", F.col(STATE).alias("state"), features.tenure_flag().alias("is_owner"),
                            *features.residence_indicators())
    coded = features.encode_states(encoded, scorer.codes, unseen_code=scorer.codes.count())
    whole = coded.fillna(0, subset=REGISTRATION_TIME_FEATURES)
    return (models.score_classifier(scorer.model, whole, REGISTRATION_TIME_FEATURES)
            .withColumn("risk", F.when(F.col("_known"), F.col("probability"))))
