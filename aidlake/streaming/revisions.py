"""Streaming consumers of the revision feed.

* :func:`start_current_assessment` keeps each registration's winning revision in
  Structured Streaming state (latest ``revised_at``, ties to the larger
  ``revision_id``, copies counted once), whatever the arrival order.
* :func:`start_daily_counts` counts on-time revisions per day and source, and writes
  revisions that arrive more than a threshold after taking effect to a quarantine.
* :func:`start_state_rates` keeps the repair rate per state of the merged
  registrations current, applying each batch as a delta of the rows it changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aidlake.functions.rounding import pct_half_up
from aidlake.operators import clean
from aidlake.operators.joins import sized_lookup
from aidlake.operators.revisions import WINNER_FIELDS, apply_winners, latest_revisions
from aidlake.schema import LABEL, REVISED_COLUMNS, STATE
from aidlake.streaming.batches import BatchOutputs


def _source(spark: SparkSession, incoming: str, schema, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(incoming))


def _start(df: DataFrame, handler, out_root: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(handler)
                .option("checkpointLocation", f"{out_root}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# --- current assessment per registration -------------------------------------------

WINNER_SCHEMA = ("id string, revision_id bigint, action string, revised_at timestamp, "
                 "inspected bigint, habitabilityRepairsRequired bigint, destroyed bigint, "
                 "waterLevel bigint, rpfvl double, ppfvl double, grossIncome bigint, "
                 "n_revisions bigint")


def start_current_assessment(spark: SparkSession, incoming: str, out_root: str, schema,
                             files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stateful per-id winner; each batch's changed ids are committed as an update."""
    feed = _source(spark, incoming, schema, files_per_batch)
    state = feed.dropDuplicates(["revision_id"]).groupBy("id").agg(
        F.max(F.struct(*[F.col(c) for c in WINNER_FIELDS])).alias("w"),
        F.count(F.lit(1)).alias("n_revisions"))
    outputs = BatchOutputs(spark, f"{out_root}/outputs")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("id", "w.revision_id", "w.action", "w.revised_at",
                            *[F.col(f"w.{c}").alias(c) for c in REVISED_COLUMNS],
                            "n_revisions")
        outputs.write(rows, "updates", batch_id)

    return _start(state, handle, out_root, "update", available_now)


def current_assessment(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per id: its latest update across batches."""
    updates = BatchOutputs(spark, f"{out_root}/outputs").read("updates", WINNER_SCHEMA,
                                                               with_batch=True)
    names = [c.split()[0] for c in WINNER_SCHEMA.split(", ")]
    return (updates.groupBy("id")
                   .agg(F.max_by(F.struct(*[F.col(c) for c in names if c != "id"]),
                                 F.col("_batch_id")).alias("r"))
                   .select("id", *[F.col(f"r.{c}").alias(c) for c in names if c != "id"]))


# --- daily counts with a late-arrival quarantine ------------------------------------

COUNTS_SCHEMA = "day date, source string, n_revisions bigint, n_withdrawals bigint"


def start_daily_counts(spark: SparkSession, incoming: str, out_root: str, schema,
                       late_after: dt.timedelta = dt.timedelta(days=30),
                       files_per_batch: int = 1,
                       available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries over the feed: the quarantine of late revisions (file sink) and the
    per-day counts of distinct on-time revisions (deduplicated in streaming state)."""
    feed = _source(spark, incoming, schema, files_per_batch)
    delay = F.col("received_at").cast("long") - F.col("revised_at").cast("long")
    late = (F.unix_micros("received_at") - F.unix_micros("revised_at")
            > F.lit(late_after // dt.timedelta(microseconds=1)))
    quarantine = (feed.where(late).withColumn("delay_seconds", delay)
                      .writeStream.format("parquet").outputMode("append")
                      .option("path", f"{out_root}/late")
                      .option("checkpointLocation", f"{out_root}/late_checkpoint"))
    quarantine = (quarantine.trigger(availableNow=True) if available_now else quarantine).start()
    counts = (feed.where(~late).dropDuplicates(["revision_id"])
                  .groupBy(F.to_date("revised_at").alias("day"), "source")
                  .agg(F.count(F.lit(1)).alias("n_revisions"),
                       F.count_if(F.col("action") == "withdraw").alias("n_withdrawals")))
    outputs = BatchOutputs(spark, f"{out_root}/outputs")

    def handle(batch: DataFrame, batch_id: int) -> None:
        outputs.write(batch, "counts", batch_id)

    return quarantine, _start(counts, handle, out_root, "complete", available_now)


def daily_counts(spark: SparkSession, out_root: str) -> DataFrame:
    latest = BatchOutputs(spark, f"{out_root}/outputs").latest("counts")
    return latest if latest is not None else spark.createDataFrame([], COUNTS_SCHEMA)


def late_revisions(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/late")


# --- repair rate by state over merged registrations ---------------------------------

TOTALS_SCHEMA = f"{STATE} string, total bigint, repairs_needed bigint"
# A change of one id's winning revision: sign -1 with the old winner (action NULL when
# the id had none), sign +1 with the new one.
CHANGE_SCHEMA = ("id string, sign int, revised_at timestamp, revision_id bigint, action string, inspected bigint, "
                 "habitabilityRepairsRequired bigint, destroyed bigint, waterLevel bigint, "
                 "rpfvl double, ppfvl double, grossIncome bigint")


def winner_changes(earlier: DataFrame, batch: DataFrame) -> DataFrame:
    """The ids whose winning revision moves with ``batch``, each with its old and its new winner.

    ``earlier`` holds the changes of all batches before.
    """
    came = latest_revisions(batch)
    known = latest_revisions(earlier.where(F.col("sign") == 1).join(came.select("id"), "id", "left_semi"))
    winner = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in WINNER_FIELDS])
    newer = lambda side: F.struct(f"{side}.revised_at", f"{side}.revision_id")
    moved = (came.alias("new").join(known.alias("old"), F.col("new.id") == F.col("old.id"), "left")
                 .where(F.col("old.id").isNull() | (newer("new") > newer("old"))))
    both = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), winner("old").alias("w")),
                             F.struct(F.lit(1).alias("sign"), winner("new").alias("w"))))
    return moved.select(F.col("new.id").alias("id"), both.alias("c")).select("id", "c.sign", "c.w.*")


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    kept = clean.filter_labelled(rows)
    return kept.groupBy(STATE).agg((F.count(F.lit(1)) * sign).alias("total"),
                                   (F.sum(LABEL) * sign).alias("repairs_needed"))


def start_state_rates(spark: SparkSession, registrations: DataFrame, incoming: str, out_root: str,
                      schema, files_per_batch: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Maintain per-state clean totals of the merged registrations as revisions arrive.

    A batch's winning revision per id is compared with the one that earlier batches left. Only
    ids whose winner moved are written, with the old and the new winner. Their
    registrations rows (a semi-join on id) are evaluated under both winners, and the
    difference of their clean contributions is added to the previous batch's totals.
    Each batch reads the registrations' columns it needs and the changes of earlier batches.
    """
    outputs = BatchOutputs(spark, f"{out_root}/outputs")
    feed = _source(spark, incoming, schema, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if outputs.committed("totals", batch_id):
            return
        before = [path for b, path in outputs.paths("changes") if b < batch_id]
        changes = spark.read.schema(CHANGE_SCHEMA)
        earlier = changes.parquet(*before) if before else spark.createDataFrame([], CHANGE_SCHEMA)
        outputs.write(winner_changes(earlier, batch), "changes", batch_id)
        moved = changes.parquet(dict(outputs.paths("changes"))[batch_id])
        earlier = [(b, p) for b, p in outputs.paths("totals") if b < batch_id]
        totals = (spark.read.schema(TOTALS_SCHEMA).parquet(earlier[-1][1]) if earlier
                  else _contributions(registrations, 1))
        ids = sized_lookup(moved.select("id").distinct())
        affected = registrations.join(ids, "id", "left_semi")
        gained = _contributions(apply_winners(affected, moved.where(F.col("sign") == 1)), 1)
        lost = _contributions(apply_winners(affected, moved.where(F.col("sign") == -1)), -1)
        new_totals = (totals.unionByName(gained).unionByName(lost).groupBy(STATE)
                            .agg(F.sum("total").cast("bigint").alias("total"),
                                 F.sum("repairs_needed").cast("bigint").alias("repairs_needed")))
        outputs.write(new_totals, "totals", batch_id)

    return _start(feed, handle, out_root, "append", available_now)


def state_rates(spark: SparkSession, out_root: str, min_count: int = 1000) -> DataFrame:
    """Repair rate per state from the latest committed totals."""
    totals = BatchOutputs(spark, f"{out_root}/outputs").latest("totals")
    if totals is None:
        totals = spark.createDataFrame([], TOTALS_SCHEMA)
    return (totals.where(F.col("total") >= min_count)
                  .select(F.col(STATE).alias("state"), "total", "repairs_needed",
                          pct_half_up("repairs_needed", "total", 1).alias("repair_rate_pct"))
                  .orderBy(F.col("repair_rate_pct").desc(), "state"))
