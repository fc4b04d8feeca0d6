"""Joins against lookups whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlake.session import ensure_checkpoint_dir

# Largest lookup copied to every executor, in rows and in bytes of its text form.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20


def sized_lookup(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                 max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialise a lookup once and mark it for broadcast only if it is small.

    The lookup is checkpointed to the shared folder (so it is computed once and survives
    executor loss), then measured: rows, and bytes of its rows written as JSON, an upper
    estimate of its in-memory size. Within both bounds it is hinted for a broadcast
    join; beyond them it is returned as is and Spark shuffles both sides.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    size = stored.agg(F.count(F.lit(1)).alias("rows"),
                      F.coalesce(F.sum(F.length(F.to_json(F.struct("*")))), F.lit(0))
                       .alias("bytes")).first()
    small = size["rows"] <= max_rows and size["bytes"] <= max_bytes
    return F.broadcast(stored) if small else stored
