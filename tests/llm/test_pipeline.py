"""The corpus pipeline on a small corpus with odd rows."""

from __future__ import annotations

import random
from aidlake.llm.stored import number_stored


def test_stored_rows_keep_their_numbers(spark, tmp_path):
    spark.range(1000).repartition(7).write.parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t")
    first, again = (dict(map(tuple, number_stored(t, t.id).select("id", "node").collect())) for t in (table, table.repartition(3)))
    assert first == again and len(set(first.values())) == 1000
