"""What corrections change, against a replay of the feed one registration at a time."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aidlake.operators import clean, corrections, revisions
from aidlake.plans import revision_jobs
from aidlake.schema import LABEL, STATE
from aidlake.sources.registrations import read_registrations, read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return read_registrations(spark, folder), read_table(spark, folder, "registration_revisions")


def _shared(values):
    return values[0] if values and None not in values and len(set(values)) == 1 else None


def test_effects_equal_a_replay(tables):
    regs, feed = tables
    original = defaultdict(list)
    for r in regs.select("id", LABEL, "rpfvl").collect():
        original[r.id].append((r[LABEL], r.rpfvl))
    by_id = defaultdict(dict)
    for r in feed.collect():
        by_id[r.id][r.revision_id] = r
    expected = defaultdict(lambda: defaultdict(int))
    moves = defaultdict(list)
    for key, revs in by_id.items():
        label, loss = (_shared([v[i] for v in original[key]]) for i in (0, 1))
        for r in sorted(revs.values(), key=lambda r: (r.revised_at, r.revision_id)):
            if r.action == "withdraw":
                kind = "withdrawals"
            elif r[LABEL] == label:
                kind = "unchanged"
            elif label is None or r[LABEL] is None:
                kind = "first_decided" if label is None else "undecided"
            else:
                kind = "raised" if r[LABEL] > label else "lowered"
            expected[r.source][kind] += 1
            if r.action != "withdraw" and None not in (r.rpfvl, loss):
                moves[r.source].append(r.rpfvl - loss)
            label, loss = r[LABEL], r.rpfvl
    got = {r.source: r for r in corrections.revision_effects(regs, feed).collect()}
    assert got.keys() == expected.keys()
    kinds = ("withdrawals", "first_decided", "undecided", "raised", "lowered", "unchanged")
    for source, row in got.items():
        assert {k: row[k] for k in kinds} == {k: expected[source][k] for k in kinds}
        assert row.revisions == sum(expected[source].values())
        assert row.loss_compared == len(moves[source])
        if moves[source]:
            assert row.avg_loss_change == pytest.approx(sum(moves[source]) / len(moves[source]))


def _rates(regs, feed):
    merged = clean.filter_labelled(revisions.merge_revisions(regs, feed))
    return {r[STATE]: (r.n, r.hits) for r in merged.groupBy(STATE).agg(
        F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("hits")).collect()}


def test_restated_rates_equal_merges_at_each_months_end(tables):
    regs, feed = tables
    got = defaultdict(dict)
    for r in corrections.restated_repair_rates(regs, feed).collect():
        got[r.month][r.state] = ((r.rows_reported, r.repairs_reported), (r.rows_restated, r.repairs_restated))
        assert (r.rate_reported is None) == (r.rows_reported == 0)
    months = sorted(got)
    received = {r.m for r in feed.select(F.trunc("received_at", "month").alias("m")).distinct().collect()}
    assert set(months) == received
    for month in {months[0], months[len(months) // 2], months[-1]}:
        end = F.add_months(F.lit(month), 1).cast("timestamp")
        effective = feed.where(F.col("revised_at") < end)
        reported, restated = _rates(regs, effective.where(F.col("received_at") < end)), _rates(regs, effective)
        assert got[month] == {s: (reported.get(s, (0, 0)), restated.get(s, (0, 0)))
                              for s in reported.keys() | restated.keys()}
    assert all(then == now for then, now in got[months[-1]].values())


def test_empty_tables_give_no_rows(tables):
    regs, feed = tables
    assert corrections.revision_effects(regs, feed.limit(0)).count() == 0
    assert corrections.restated_repair_rates(regs, feed.limit(0)).count() == 0
    assert corrections.restated_repair_rates(regs.limit(0), feed).count() == 0


def test_jobs_return_their_columns(spark, sf_small):
    assert revision_jobs.revision_effects(spark, sf_small).columns[:3] == ["source", "revisions", "withdrawals"]
    assert revision_jobs.restated_repair_rates(spark, sf_small).columns == [
        "month", "state", "rows_reported", "repairs_reported", "rate_reported",
        "rows_restated", "repairs_restated", "rate_restated"]
