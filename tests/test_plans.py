"""Physical plans: work stays in the JVM, filters reach the scan, no all-pairs joins."""

from __future__ import annotations

import pytest

from aidlake.plans import analysis_jobs, cleaning_jobs, feature_jobs, revision_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("job", [
    analysis_jobs.repair_rate_by_state,
    analysis_jobs.damage_type_breakdown,
    analysis_jobs.repair_by_tenure,
    analysis_jobs.income_histogram,
    analysis_jobs.repair_rate_by_city,
    cleaning_jobs.clean_table,
    cleaning_jobs.rejoin_entity_tables,
    cleaning_jobs.duplicate_registration_ids,
    feature_jobs.assemble_features,
    revision_jobs.merge_registration_revisions,
], ids=lambda f: f.__name__)
def test_no_python_rows_or_all_pairs(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_label_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(analysis_jobs.repair_rate_by_state(spark, sf_small))
    assert "PushedFilters: [IsNotNull(inspected), EqualTo(inspected,1)" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "grossIncome" not in scan and "rpfvl" not in scan


def test_state_medians_are_broadcast(spark, sf_small):
    plan = _plan(cleaning_jobs.clean_table(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_medians_combine_by_state_and_value_first(spark, sf_small):
    plan = _plan(cleaning_jobs.state_income_medians(spark, sf_small))
    # counts per (state, income) are formed map-side before the per-state median
    assert "partial_count" in plan and "percentile" in plan


def test_rows_with_losses_are_found_once_for_their_split(spark, sf_small):
    plan = feature_jobs.random_split(spark, sf_small)._jdf.queryExecution().toString()
    assert "Window" not in plan and "FileScan" not in plan
