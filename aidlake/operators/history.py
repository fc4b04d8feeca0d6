"""Revised assessments over two time axes: when each applied, and when that was believed."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlake.operators.joins import sized_lookup
from aidlake.schema import REVISED_COLUMNS
from aidlake.session import ensure_checkpoint_dir

SPAN, HEAD, TAIL = "span", "head", "tail"
_FOUND = ["role", "id", "revision_id", "known_from", "applies"]


def _successors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Which revision follows which, and from when on, for revisions sorted by id and date of effect.

    ``waiting`` holds an id's revisions that no later one, received as early, has followed yet. What
    the rows of other partitions decide is given back as heads (of the first id) and tails (of the last).
    """
    current, first, waiting = None, False, []
    for batch in batches:
        out = []
        for key, applies, revision, received in zip(*(batch[c].tolist() for c in batch.columns)):
            if current is None or key != current:
                out += [(SPAN, current, r, known, None) for r, known, _ in waiting]
                current, first, waiting = key, current is None, []
            together = False
            while waiting and waiting[-1][1] >= received:
                earlier, known, _ = waiting.pop()
                together = known == received
                out.append((SPAN, key, earlier, known, applies))
            if waiting and not together:
                out.append((SPAN, key, waiting[-1][0], received, applies))
            elif first and not together:
                out.append((HEAD, key, revision, received, applies))
            waiting.append((revision, received, applies))
        yield pd.DataFrame(out, columns=_FOUND).astype({"applies": "Int64"})
    yield pd.DataFrame([(TAIL, current, *row) for row in waiting], columns=_FOUND).astype({"applies": "Int64"})


def _across_partitions(borders: DataFrame) -> DataFrame:
    """Spans of ids whose revisions lie in several partitions, from their heads and tails.

    The partition that holds the answer is the nearest with a revision received early enough. There it
    is the one received last among those.
    """
    parts = (borders.groupBy("id", "part").agg(F.min("known_from").alias("least"))
                    .groupBy("id").agg(F.collect_list(F.struct("part", "least")).alias("parts")))
    is_head = F.col("role") == HEAD
    early = F.filter("parts", lambda p: (p.least <= F.col("known_from")) & F.when(
        is_head, p.part < F.col("part")).otherwise(p.part > F.col("part")))
    target = F.when(is_head, F.array_max(early.part)).otherwise(F.array_min(early.part))
    asking = borders.join(sized_lookup(parts), "id").withColumn("target", target)
    own = F.struct("revision_id", "known_from", "applies")
    questions = asking.where("target IS NOT NULL").select(
        "id", F.col("target").alias("part"), F.when(is_head, TAIL).otherwise(HEAD).alias("role"), "known_from",
        own.alias("asks"))
    answers = borders.select("id", "part", "role", "known_from", own.alias("is"))
    nearest = Window.partitionBy("id", "part", "role").orderBy("known_from", F.col("asks").isNotNull())
    met = (answers.unionByName(questions, allowMissingColumns=True)
                  .withColumn("met", F.last("is", ignorenulls=True).over(nearest)).where("asks IS NOT NULL"))
    followed = met.where(F.col("role") == HEAD).select("asks.revision_id", "asks.known_from", "met.applies")
    changed = (met.where((F.col("role") == TAIL) & (F.col("met.known_from") < F.col("asks.known_from")))
                  .select("met.revision_id", "asks.known_from", "asks.applies"))
    last = asking.where((F.col("role") == TAIL) & F.col("target").isNull()).select(
        "revision_id", "known_from", F.lit(None).cast("bigint").alias("applies"))
    return followed.unionByName(changed).unionByName(last)


def assessment_history(revisions: DataFrame) -> DataFrame:
    """Every revision with the dates it applied to and the moments at which that was the state of knowledge.

    A revision applies from ``valid_from`` until the next later one takes effect; of several with the
    same date, the largest ``revision_id`` applies. A revision received later may shorten that time, which
    gives a further row from its arrival on. Open ends are NULL. Copies count once; revisions without an
    id, a date of effect or one of arrival are left out.

    Each arrival adds two rows at most, so the history grows with the feed. Revisions are sorted over all
    partitions and compared with their neighbours there, so one registration may hold any share of them.
    """
    ensure_checkpoint_dir(revisions.sparkSession)
    feed = (revisions.dropna(subset=["id", "revised_at", "received_at"])
                     .dropDuplicates(["revision_id"])
                     .select("id", "revision_id", "revised_at", "received_at", "action", *REVISED_COLUMNS))
    in_order = (feed.select("id", F.unix_micros("revised_at").alias("applies"), "revision_id",
                            F.unix_micros("received_at").alias("known_from"))
                    .orderBy("id", "applies", "revision_id"))
    found = (in_order.mapInPandas(_successors, "role string, id string, revision_id bigint, known_from bigint, "
                                               "applies bigint")
                     .withColumn("part", F.spark_partition_id()).checkpoint(eager=True))
    spans = (found.where(F.col("role") == SPAN).select("revision_id", "known_from", "applies")
                  .unionByName(_across_partitions(found.where(F.col("role") != SPAN))))
    over_time = Window.partitionBy("revision_id").orderBy("known_from")
    changes = (spans.withColumns({"_first": F.row_number().over(over_time) == 1,
                                  "_before": F.lag("applies").over(over_time)})
                    .where(F.col("_first") | ~F.col("applies").eqNullSafe(F.col("_before")))
                    .withColumn("known_to", F.lead("known_from").over(over_time)))
    moment = lambda c: F.timestamp_micros(F.col(c))
    return (changes.join(feed, "revision_id")
                   .select("id", "revision_id", F.col("revised_at").alias("valid_from"),
                           moment("applies").alias("valid_to"), moment("known_from").alias("known_from"),
                           moment("known_to").alias("known_to"), "action", *REVISED_COLUMNS)
                   .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
