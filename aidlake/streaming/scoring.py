"""Repair risks written as registrations arrive, by a stored classifier.

The classifier and its lookups are loaded once when the stream starts and never change with what
arrives, so batches, file order and restarts make no difference to a household's risk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aidlake.ml.scoring import Scorer, score_registrations
from aidlake.schema import INCOME, INCOME_FLAG
from aidlake.sources import csv_lenient
from aidlake.streaming import deliveries
from aidlake.streaming.batches import BatchOutputs

SCORES_SCHEMA = ("file_name string, line_no bigint, id string, income double, income_imputed bigint, "
                 "risk double")


def start_scoring_stream(spark: SparkSession, incoming: str, out_root: str, scorer: Scorer,
                         files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Score the accepted lines of new files in ``incoming``; rejected lines are quarantined."""
    outputs = BatchOutputs(spark, f"{out_root}/outputs")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed, files = deliveries.parse_new_files(outputs, batch, batch_id)
        scored = score_registrations(csv_lenient.accepted_rows(parsed), scorer)
        outputs.write(scored.select("file_name", "line_no", "id", F.col(INCOME).alias("income"),
                                    F.col(INCOME_FLAG).alias("income_imputed"), "risk"), "scores", batch_id)
        deliveries.commit_files(outputs, parsed, files, batch_id)

    return deliveries.start_file_stream(spark, incoming, out_root, handle, files_per_batch, available_now)


def scores(spark: SparkSession, out_root: str) -> DataFrame:
    """Every score written so far."""
    return BatchOutputs(spark, f"{out_root}/outputs").read("scores", SCORES_SCHEMA)
