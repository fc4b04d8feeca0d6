"""Stored tables: nothing stored yet is told apart from storage that can't be read."""

from __future__ import annotations

import pytest

from aidlake.sources import tables


def test_only_a_missing_table_counts_as_not_stored(spark, tmp_path):
    root = str(tmp_path)
    assert tables.current_version(spark, root, "t") is None
    tables.store_table(spark.range(3), root, "t")
    tables.store_table(spark.range(5), root, "t")
    assert tables.read_stored(spark, root, "t").count() == 5
    with pytest.raises(Exception):
        tables.read_if_stored(spark, "nosuchscheme://folder/t")
