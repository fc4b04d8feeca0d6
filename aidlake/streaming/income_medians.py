"""State income medians kept current by small mergeable summaries.

A summary is a quantile sketch (KLL) of one state's positive incomes. One set of summaries is stored
for the registrations at hand and one for each batch of delivered files. Merging them gives the
median over everything received, and no earlier row is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aidlake.schema import INCOME, STATE
from aidlake.sources import csv_lenient, tables
from aidlake.streaming import deliveries
from aidlake.streaming.batches import BatchOutputs

# Values a sketch keeps at its widest; ranks are then off by about 0.2 percent of all values.
SKETCH_WIDTH = 2_000
SUMMARY_SCHEMA = f"{STATE} string, sketch binary"


def summarise(rows: DataFrame) -> DataFrame:
    """A sketch of each state's positive incomes; rows without a state form a group of their own."""
    return (rows.where(F.col(INCOME) > 0).groupBy(STATE)
                .agg(F.kll_sketch_agg_bigint(INCOME, F.lit(SKETCH_WIDTH)).alias("sketch")))


def merged_medians(summaries: DataFrame) -> DataFrame:
    """``n`` (exact) and ``approx_median`` (an income that occurs) of each state, from all its sketches."""
    merged = summaries.groupBy(STATE).agg(F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_WIDTH)).alias("all"))
    return merged.select(STATE, F.kll_sketch_get_n_bigint("all").alias("n"),
                         F.kll_sketch_get_quantile_bigint("all", F.lit(0.5)).cast("double").alias("approx_median"))


def start_median_stream(spark: SparkSession, registrations: DataFrame, incoming: str, out_root: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Summarise each batch of new files; ``registrations`` are summarised at the first start only."""
    if tables.current_version(spark, out_root, "registrations_summary") is None:
        tables.store_table(summarise(registrations), out_root, "registrations_summary")
    outputs = BatchOutputs(spark, f"{out_root}/outputs")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed, files = deliveries.parse_new_files(outputs, batch, batch_id)
        outputs.write(summarise(csv_lenient.accepted_rows(parsed)), "summaries", batch_id)
        deliveries.commit_files(outputs, parsed, files, batch_id)

    return deliveries.start_file_stream(spark, incoming, out_root, handle, files_per_batch, available_now)


def state_medians(spark: SparkSession, out_root: str) -> DataFrame:
    """Medians over the registrations and every file taken in so far."""
    later = BatchOutputs(spark, f"{out_root}/outputs").read("summaries", SUMMARY_SCHEMA)
    return merged_medians(tables.read_stored(spark, out_root, "registrations_summary").unionByName(later))
