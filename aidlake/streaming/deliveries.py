"""Streaming ingest of registration CSV files as they land in a folder.

Each micro-batch holds whole new files. The batch's lines are numbered, parsed with
the lenient rules and split into accepted rows and quarantined lines; the clean-stage
inputs are kept incrementally:

* ``clean_base`` - accepted rows that pass the label filter, zero-filled, with the raw
  income and its imputation flag (the one part of cleaning that depends on all rows);
* ``income_counts`` - per batch, the number of rows per (state, positive income).

The clean table is then a view: ``clean_base`` joined with state medians computed
from the summed ``income_counts``. Medians move as files arrive, so earlier rows may
get a new imputed income; nothing already written has to be rewritten.

Files are processed exactly once: the stream's checkpoint records which files each
batch took, batch outputs are committed once per batch id (see ``batches``), and a
file name already committed is skipped if the same name lands again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aidlake.operators import clean
from aidlake.operators.joins import sized_lookup
from aidlake.schema import CLEAN_NAMES, INCOME, INCOME_FLAG, RAW_COLUMNS, RAW_NAMES, STATE
from aidlake.session import ensure_checkpoint_dir
from aidlake.sources import csv_lenient
from aidlake.streaming.batches import BatchOutputs

ACCEPTED_SCHEMA = "file_name string, line_no bigint, " + ", ".join(f"`{n}` {t}" for n, t in RAW_COLUMNS)
REJECTED_SCHEMA = "file_name string, line_no bigint, line string, reason string, bad_column string"
FILES_SCHEMA = "file_name string"
COUNTS_SCHEMA = f"{STATE} string, {INCOME} bigint, n bigint"


def parse_new_files(outputs: BatchOutputs, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The batch's parsed lines and the names of its files, without files that an earlier batch took in.

    :func:`commit_files` records the names after all other outputs of the batch.
    """
    ensure_checkpoint_dir(batch.sparkSession)
    origin = csv_lenient.add_read_order(batch).checkpoint(eager=True)
    if outputs.paths("files"):
        seen = outputs.read("files", FILES_SCHEMA, with_batch=True).where(F.col("_batch_id") < batch_id)
        origin = origin.join(seen.select("file_name").distinct(), "file_name", "left_anti")
    parsed = csv_lenient.parse_lines(csv_lenient.number_lines(origin), RAW_COLUMNS).checkpoint(eager=True)
    return parsed, origin.select("file_name").distinct()


def commit_files(outputs: BatchOutputs, parsed: DataFrame, files: DataFrame, batch_id: int) -> None:
    """Quarantine the batch's rejected lines and record its files as taken in."""
    outputs.write(csv_lenient.rejected_lines(parsed), "rejected", batch_id)
    outputs.write(files, "files", batch_id)


def _process(outputs: BatchOutputs):
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed, files = parse_new_files(outputs, batch, batch_id)
        accepted = csv_lenient.accepted_rows(parsed)
        base = clean.fill_structural_zeros(clean.drop_sparse_columns(
            clean.filter_labelled(accepted.select(*RAW_NAMES))))
        base = base.withColumn(INCOME_FLAG, F.when(F.col(INCOME).isNull(), 1).otherwise(0)
                               .cast("bigint"))
        counts = (accepted.where(F.col(INCOME) > 0).groupBy(STATE, INCOME)
                          .agg(F.count(F.lit(1)).alias("n")))
        outputs.write(accepted, "accepted", batch_id)
        outputs.write(base, "clean_base", batch_id)
        outputs.write(counts, "income_counts", batch_id)
        commit_files(outputs, parsed, files, batch_id)

    return handle


def start_file_stream(spark: SparkSession, incoming: str, out_root: str, handle,
                      files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` on the lines of new files, resuming from ``out_root``'s checkpoint."""
    source = (spark.readStream.format("text")
                   .option("maxFilesPerTrigger", files_per_batch)
                   .load(incoming))
    writer = (csv_lenient.with_line_origin(source, read_order=False).writeStream
              .foreachBatch(handle)
              .option("checkpointLocation", f"{out_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_delivery_stream(spark: SparkSession, incoming: str, out_root: str,
                          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start (or resume, from ``out_root``'s checkpoint) the stream over ``incoming``."""
    return start_file_stream(spark, incoming, out_root, _process(BatchOutputs(spark, f"{out_root}/outputs")),
                             files_per_batch, available_now)


def _outputs(spark: SparkSession, out_root: str) -> BatchOutputs:
    return BatchOutputs(spark, f"{out_root}/outputs")


def accepted_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """Every accepted line so far, with its file and line number."""
    return _outputs(spark, out_root).read("accepted", ACCEPTED_SCHEMA)


def rejected_lines(spark: SparkSession, out_root: str) -> DataFrame:
    return _outputs(spark, out_root).read("rejected", REJECTED_SCHEMA)


def clean_view(spark: SparkSession, out_root: str) -> DataFrame:
    """The clean table over every row received so far, with medians over all of them."""
    outputs = _outputs(spark, out_root)
    counts = outputs.read("income_counts", COUNTS_SCHEMA)
    medians = (counts.groupBy(STATE, INCOME).agg(F.sum("n").alias("n"))
                     .groupBy(STATE)
                     .agg(F.percentile(F.col(INCOME).cast("double"), F.lit(0.5), F.col("n"))
                           .alias("median_income")))
    base = outputs.read("clean_base")
    lookup = medians.select(F.col(STATE).alias("_grp"), F.col("median_income").alias("_med"))
    # rows without a state match no median
    joined = base.join(sized_lookup(lookup), F.col(STATE) == F.col("_grp"), "left")
    return joined.withColumn(
        INCOME, F.coalesce(F.col(INCOME).cast("double"), F.col("_med"), F.lit(0.0))
    ).select(*CLEAN_NAMES)
