"""The history of assessments, against a replay of the feed up to every moment of arrival."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from aidlake.operators.history import assessment_history
from aidlake.schema import REVISED_COLUMNS
from aidlake.sources.registrations import read_table


def replay(feed):
    """Rows ``revision_id, valid_from, valid_to, known_from, known_to`` by applying one arrival after the other."""
    by_id = defaultdict(dict)
    for r in feed:
        by_id[r["id"]][r["revision_id"]] = r
    rows = []
    for revisions in by_id.values():
        moments = sorted({r["received_at"] for r in revisions.values()})
        believed = {}
        for moment in moments:
            known = {}
            for r in sorted(revisions.values(), key=lambda r: r["revision_id"]):
                if r["received_at"] <= moment:
                    known[r["revised_at"]] = r["revision_id"]
            dates = sorted(known)
            now = {(known[d], d, end) for d, end in zip(dates, [*dates[1:], None])}
            for gone in [k for k in believed if k not in now]:
                rows.append((*gone, believed.pop(gone), moment))
            for new in now - believed.keys():
                believed[new] = moment
        rows += [(*k, since, None) for k, since in believed.items()]
    return sorted(rows, key=repr)


def history_rows(feed):
    got = assessment_history(feed).select("revision_id", "valid_from", "valid_to", "known_from", "known_to")
    return sorted(map(tuple, got.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_a_replay(spark, data_root, folder):
    feed = read_table(spark, os.path.join(data_root, folder), "registration_revisions")
    assert history_rows(feed) == replay([r.asDict() for r in feed.collect()])


@pytest.mark.parametrize("late", [0, 3, 60])
def test_one_registration_may_fill_many_partitions(spark, late):
    """Made-up revisions, most of one registration, with equal dates, equal arrivals and copies."""
    draw, start = random.Random(late), dt.datetime(2020, 1, 1)
    rows = []
    for i in range(400):
        day = draw.randrange(80)
        rows.append(("hot" if i % 5 else f"home-{i % 7}", i, start + dt.timedelta(days=day),
                     start + dt.timedelta(days=day + draw.randint(0, late)), "update"))
    schema = "id string, revision_id bigint, revised_at timestamp, received_at timestamp, action string"
    feed = spark.createDataFrame(rows + rows[:20], schema).selectExpr(
        "*", *[f"CAST(NULL AS BIGINT) AS {c}" for c in REVISED_COLUMNS])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert feed.orderBy("id", "revised_at").rdd.getNumPartitions() > 4
        assert history_rows(feed) == replay([r.asDict() for r in feed.collect()])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_no_revisions_give_no_history(spark, sf_small):
    feed = read_table(spark, sf_small, "registration_revisions")
    assert assessment_history(feed.where("false")).isEmpty()
