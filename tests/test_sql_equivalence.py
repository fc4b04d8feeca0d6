"""Each job with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from aidlake.plans import analysis_jobs as aj
from aidlake.plans import cleaning_jobs as cj
from aidlake.plans import feature_jobs as fj
from aidlake.plans import profile_jobs as pj
from aidlake.plans import revision_jobs as rj
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    (cj.drop_sparse_columns, cj.DROP_SPARSE_COLUMNS_SQL),
    (cj.fill_structural_zeros, cj.FILL_STRUCTURAL_ZEROS_SQL),
    (cj.duplicate_registration_ids, cj.DUPLICATE_REGISTRATION_IDS_SQL),
    (pj.table_summary, pj.TABLE_SUMMARY_SQL),
    (pj.null_profile, pj.NULL_PROFILE_SQL),
    (pj.value_distribution, pj.VALUE_DISTRIBUTION_SQL),
    (fj.encode_tenure, fj.ENCODE_TENURE_SQL),
    (fj.encode_residence_one_hot, fj.ENCODE_RESIDENCE_ONE_HOT_SQL),
    (aj.repair_need_of_all_registrations, aj.REPAIR_NEED_OF_ALL_REGISTRATIONS_SQL),
    (rj.merge_registration_revisions, rj.MERGE_REGISTRATION_REVISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, sql))
