"""Contributions add up to the risk and equal a walk down every tree."""

from __future__ import annotations

import pytest

from aidlake.ml import explanations, models
from aidlake.plans import model_jobs
from aidlake.schema import MODEL_FEATURES

NAMES = ["a", "b", "unused", "c"]


@pytest.fixture(scope="module")
def small_forest(spark, tmp_path_factory):
    rows = spark.range(600).selectExpr("id % 11 AS a", "id % 7 AS b", "7 AS unused", "id % 5 AS c",
                                       "CAST(id % 11 + id % 7 > 8 OR id % 5 = 3 AS BIGINT) AS target")
    model = models.train_classifier(rows, NAMES, params=dict(numTrees=5, maxDepth=4, featureSubsetStrategy="2"))
    path = models.save_model(model, str(tmp_path_factory.mktemp("forest")), "small")
    return rows.select(*NAMES).distinct(), model, path


def test_contributions_equal_a_walk_down_each_tree(spark, small_forest):
    rows, model, path = small_forest
    trees = {}
    for r in spark.read.parquet(f"{path}/data").collect():
        trees.setdefault(r.treeID, {})[r.nodeData.id] = r.nodeData
    share = lambda node: node.impurityStats[1] / sum(node.impurityStats)
    got = explanations.explain_risks(model, explanations.leaf_credits(spark, path, len(NAMES)), rows, NAMES)
    for r in got.collect():
        expected = dict.fromkeys(NAMES, 0.0)
        for tree in trees.values():
            node = tree[0]
            while node.leftChild >= 0:
                name = NAMES[node.split.featureIndex]
                left = r[name] <= node.split.leftCategoriesOrThreshold[0]
                child = tree[node.leftChild if left else node.rightChild]
                expected[name] += (share(child) - share(node)) / len(trees)
                node = child
        assert r.contributions == pytest.approx(list(expected.values()))
        assert r.base_risk + sum(r.contributions) == pytest.approx(r.risk, abs=1e-9)
        raising = sorted((-c, i) for i, c in enumerate(r.contributions) if c > 0)[:3]
        assert r.top_reasons == [NAMES[i] for _, i in raising] and "unused" not in r.top_reasons


def test_waiting_homes_are_explained_by_the_ranking_model(spark, sf_mid):
    got = model_jobs.explain_repair_risk(spark, sf_mid).toPandas()
    assert (got.base_risk + got.contributions.map(sum) - got.risk).abs().max() < 1e-6
    assert set(got.contributions.map(len)) == {len(MODEL_FEATURES)} and got.base_risk.nunique() == 1
    ranked = model_jobs.rank_registrations_by_risk(spark, sf_mid).toPandas()
    assert sorted(zip(got.id, got.risk.round(9))) == sorted(zip(ranked.id, ranked.risk.round(9)))


def test_no_waiting_homes_give_no_explanations(spark, small_forest):
    rows, model, path = small_forest
    credits = explanations.leaf_credits(spark, path, len(NAMES))
    assert explanations.explain_risks(model, credits, rows.where("false"), NAMES).isEmpty()
