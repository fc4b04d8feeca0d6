"""What each feature adds to or takes from a home's repair risk.

On its way through a tree, a home's risk moves from the share of repairs at the root to that of its
leaf. Each step's change belongs to the feature that the step asks about.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlake.ml.models import score_classifier


class LeafCredits(NamedTuple):
    """``credits`` has a row per leaf, tree after tree, and a column per feature; ``starts`` is each tree's first row."""
    base: float
    starts: np.ndarray
    credits: np.ndarray


def leaf_credits(spark: SparkSession, model_path: str, n_features: int) -> LeafCredits:
    """The credits of a saved forest's leaves. Its trees' number and depth bound what is read here."""
    node = F.col("nodeData")
    nodes = (spark.read.parquet(f"{model_path}/data")
             .select("treeID", node.id.alias("id"), node.leftChild.alias("left"), node.rightChild.alias("right"),
                     node.split.featureIndex.alias("feature"),
                     (node.impurityStats[1] / (node.impurityStats[0] + node.impurityStats[1])).alias("share"))
             .toPandas().sort_values(["treeID", "id"]))
    roots, starts, leaves = [], [], []
    for _, tree in nodes.groupby("treeID"):
        share, credits = tree["share"].to_numpy(), np.zeros((len(tree), n_features))
        starts.append(len(leaves))
        roots.append(share[0])
        # A parent's number is smaller than its children's, and leaves are numbered from left to right.
        for i, (left, right, feature) in enumerate(zip(tree["left"], tree["right"], tree["feature"])):
            if left < 0:
                leaves.append(credits[i])
                continue
            for child in (left, right):
                credits[child] = credits[i]
                credits[child, feature] += share[child] - share[i]
    return LeafCredits(float(np.mean(roots)), np.array(starts), np.array(leaves))


def explain_risks(model: RandomForestClassificationModel, found: LeafCredits, rows: DataFrame,
                  features: Sequence[str], top: int = 3) -> DataFrame:
    """``rows`` with ``risk``, ``base_risk``, each feature's contribution and the main reasons for a high risk.

    ``base_risk`` and the contributions add up to ``risk``. Reasons are the ``top`` features that raise
    it most, equal ones in the order of ``features``.
    """
    shared = rows.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf("array<double>")
    def contributions(leaves: pd.Series) -> pd.Series:
        _, starts, credits = shared.value
        if leaves.empty:
            return pd.Series([], dtype=object)
        places = np.stack(leaves.to_numpy()).astype(np.int64) + starts
        total = np.zeros((len(places), credits.shape[1]))
        for tree in range(places.shape[1]):
            total += credits[places[:, tree]]
        return pd.Series(list(total / places.shape[1]))

    scored = score_classifier(model.copy().setLeafCol("_leaves"), rows, features)
    explained = scored.withColumn("contributions", contributions(vector_to_array("_leaves")))
    named = F.transform("contributions", lambda c, i: F.struct((-c).alias("minus"), i.alias("place")))
    raising = F.slice(F.array_sort(F.filter(named, lambda r: r.minus < 0)), 1, top)
    names = F.array(*map(F.lit, features))
    return explained.withColumns({
        "risk": F.col("probability"), "base_risk": F.lit(found.base),
        "top_reasons": F.transform(raising, lambda r: F.get(names, r.place))}).drop("_leaves")
