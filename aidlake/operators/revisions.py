"""Applying the revision feed to registrations.

The winning revision of an id has the latest ``revised_at``, ties to the larger
``revision_id``; arrival time does not matter and repeated copies count once. The
merged table is a function of the registrations and the *set* of revisions received,
so merging is idempotent and any split of the feed into batches gives the same
result: keep the winners table (one row per revised id) and combine each new batch
into it with :func:`combine_winners`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlake.schema import RAW_NAMES, REVISED_COLUMNS

WINNER_FIELDS = ["revised_at", "revision_id", "action", *REVISED_COLUMNS]


def _order_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in WINNER_FIELDS])


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """One row per id: the winning revision's fields.

    ``max`` over a struct led by (revised_at, revision_id) picks the winner; it is a
    partial aggregate, so an id with very many revisions is reduced map-side.
    """
    return (revisions.groupBy("id")
                     .agg(F.max(_order_struct()).alias("w"))
                     .select("id", *[F.col(f"w.{c}").alias(c) for c in WINNER_FIELDS]))


def combine_winners(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Winners after adding a batch of revisions to the current winners."""
    return latest_revisions(current.select("id", *WINNER_FIELDS)
                                   .unionByName(batch.select("id", *WINNER_FIELDS)))


def apply_winners(registrations: DataFrame, winners: DataFrame) -> DataFrame:
    """Registrations with each revised id updated or, when withdrawn, removed.

    A left join on id: rows without a winner pass unchanged, repeats kept. Adaptive
    execution splits an id that holds a large share of the rows across tasks.
    """
    w = winners.select(F.col("id").alias("_wid"), F.col("action").alias("_action"),
                       *[F.col(c).alias(f"_w_{c}") for c in REVISED_COLUMNS])
    joined = registrations.join(w, F.col("id") == F.col("_wid"), "left")
    kept = joined.where(F.col("_action").isNull() | (F.col("_action") != "withdraw"))
    updated = F.col("_action") == "update"
    return kept.select(*[
        F.when(updated, F.col(f"_w_{c}")).otherwise(F.col(c)).cast(registrations.schema[c].dataType).alias(c)
        if c in REVISED_COLUMNS else F.col(c)
        for c in RAW_NAMES
    ])


def merge_revisions(registrations: DataFrame, revisions: DataFrame) -> DataFrame:
    """The registrations as of every revision given (see module notes)."""
    return apply_winners(registrations, latest_revisions(revisions))


def merge_report(registrations: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row of counts: distinct revisions, those matching no registration, ids
    updated and withdrawn, and registration rows updated and removed."""
    distinct = revisions.dropDuplicates(["revision_id"])
    ids = registrations.groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
    winners = latest_revisions(revisions)
    matched = winners.join(ids, "id", "inner")
    applied = matched.agg(
        F.count_if(F.col("action") == "update").alias("ids_updated"),
        F.count_if(F.col("action") == "withdraw").alias("ids_withdrawn"),
        F.coalesce(F.sum(F.when(F.col("action") == "update", F.col("_rows"))), F.lit(0))
         .alias("rows_updated"),
        F.coalesce(F.sum(F.when(F.col("action") == "withdraw", F.col("_rows"))), F.lit(0))
         .alias("rows_removed")).first()
    flagged = distinct.join(ids.select("id", F.lit(True).alias("_known")), "id", "left")
    seen = flagged.agg(F.count(F.lit(1)).alias("revisions"),
                       F.count_if(F.col("_known").isNull()).alias("unmatched")).first()
    row = (seen["revisions"], seen["unmatched"], applied["ids_updated"], applied["ids_withdrawn"],
           applied["rows_updated"], applied["rows_removed"])
    return registrations.sparkSession.createDataFrame(
        [row], "revisions bigint, revisions_unmatched bigint, ids_updated bigint, "
               "ids_withdrawn bigint, rows_updated bigint, rows_removed bigint")
