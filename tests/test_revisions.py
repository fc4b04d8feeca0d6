"""Revision merges: idempotent, order-free, and equal to a brute-force replay."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aidlake.operators import revisions
from aidlake.schema import RAW_COLUMNS
from aidlake.plans import revision_jobs
from aidlake.sources.registrations import read_registrations, read_table
from aidlake.streaming.revisions import CHANGE_SCHEMA, winner_changes
from tests.compare import assert_same_rows, duckdb_result


def _multiset(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_merge_is_idempotent_and_batch_free(spark, sf_small):
    regs = read_registrations(spark, sf_small)
    feed = read_table(spark, sf_small, "registration_revisions")
    once = revisions.merge_revisions(regs, feed)
    twice = revisions.merge_revisions(regs, feed.unionByName(feed))
    assert _multiset(once) == _multiset(twice)
    # split the feed in two batches, combining winners batch by batch
    first = feed.where(F.col("revision_id") % 2 == 0)
    second = feed.where(F.col("revision_id") % 2 == 1)
    winners = revisions.combine_winners(revisions.latest_revisions(first), second)
    assert _multiset(revisions.apply_winners(regs, winners)) == _multiset(once)


def test_tie_on_revised_at_goes_to_larger_revision_id(spark):
    # made-up registrations and revisions for the test
    cols = ", ".join(f"`{n}` {t}" for n, t in RAW_COLUMNS)
    row = {n: None for n, _ in RAW_COLUMNS}
    row.update(id="a", inspected=0, grossIncome=10)
    base = spark.createDataFrame([tuple(row[n] for n, _ in RAW_COLUMNS)] * 2, cols)
    feed = spark.createDataFrame([
        (1, "a", "update", "inspection", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc),
         dt.datetime(2020, 1, 2, tzinfo=dt.timezone.utc), 1, 1, 0, 3, 1.0, 2.0, 50),
        (2, "a", "update", "appeal", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc),
         dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), 1, 0, 0, None, None, None, None),
        (3, "zz", "withdraw", "appeal", dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc),
         dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc), None, None, None, None, None, None, None),
    ], "revision_id bigint, id string, action string, source string, revised_at timestamp, "
       "received_at timestamp, inspected bigint, habitabilityRepairsRequired bigint, "
       "destroyed bigint, waterLevel bigint, rpfvl double, ppfvl double, grossIncome bigint")
    out = revisions.merge_revisions(base, feed).collect()
    assert len(out) == 2
    assert all(r.habitabilityRepairsRequired == 0 and r.grossIncome is None and r.inspected == 1
               for r in out)
    report = revisions.merge_report(base, feed).first()
    assert report.revisions_unmatched == 1 and report.rows_updated == 2


def test_withdraw_removes_every_copy(spark, sf_small):
    regs = read_registrations(spark, sf_small)
    feed = read_table(spark, sf_small, "registration_revisions")
    winners = revisions.latest_revisions(feed)
    withdrawn = winners.where(F.col("action") == "withdraw").select("id")
    merged = revisions.merge_revisions(regs, feed)
    assert merged.join(withdrawn, "id").count() == 0
    kept_ids = regs.join(withdrawn, "id", "left_anti").count()
    assert merged.count() == kept_ids


def test_revision_delay_medians_are_exact(spark, sf_mid):
    got = revision_jobs.revision_delay_by_source(spark, sf_mid).drop("p90_delay_minutes")
    assert_same_rows(got, duckdb_result(sf_mid, revision_jobs.REVISION_DELAY_MEDIANS_SQL))


def test_a_batch_changes_only_the_winners_it_beats(spark):
    names = ["id", "revised_at", "revision_id", "action", "inspected"]
    rest = [c for c in CHANGE_SCHEMA.split(", ") if c.split()[0] not in ("sign", *names)]

    def batch(*rows):
        frame = spark.createDataFrame(rows, "id string, at int, revision_id bigint, action string, inspected bigint")
        return frame.selectExpr("id", "timestamp_seconds(at) revised_at", "revision_id", "action", "inspected",
                                *[f"cast(null as {c.split()[1]}) {c.split()[0]}" for c in rest])

    changes = lambda df: sorted((r.id, r.sign, r.revision_id, r.action) for r in df.collect())
    first = winner_changes(spark.createDataFrame([], CHANGE_SCHEMA),
                           batch(("a", 5, 1, "update", 1), ("a", 3, 9, "update", 0), ("b", 5, 2, "update", 1)))
    assert changes(first) == [("a", -1, None, None), ("a", 1, 1, "update"), ("b", -1, None, None), ("b", 1, 2, "update")]
    # a late revision, a copy of the winner, and a withdrawal that wins a tie by its number
    second = winner_changes(first, batch(("a", 4, 7, "update", 0), ("a", 5, 1, "update", 1), ("b", 5, 3, "withdraw", None)))
    assert changes(second) == [("b", -1, 2, "update"), ("b", 1, 3, "withdraw")]
