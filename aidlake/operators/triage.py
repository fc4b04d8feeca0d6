"""Which waiting registrations each disaster's inspection crews can visit, and on which day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlake.operators.joins import sized_lookup
from aidlake.operators.ranking import rank_by

DAY_MICROS = 86_400_000_000


def daily_capacity(crews: DataFrame) -> DataFrame:
    """``disasterNumber, day, capacity``: visits of all crews on each UTC day.

    Rows that share a ``capacity_id`` are copies and count once; missing or negative visits count 0.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("day") / DAY_MICROS).cast("int"))
    visits = F.greatest(F.coalesce("visits", F.lit(0)), F.lit(0))
    return (crews.dropDuplicates(["capacity_id"]).groupBy("disasterNumber", day.alias("day"))
                 .agg(F.sum(visits).cast("bigint").alias("capacity")))


def queue(waiting: DataFrame) -> DataFrame:
    """Each disaster's registrations numbered from 1 by falling ``risk``, ties by ``id``.

    ``waiting`` has ``disasterNumber, id, risk``; an id counts once per disaster, at its highest risk.
    All disasters are ranked in one distributed sort, so a disaster with most of the rows needs no
    task of its own.
    """
    once = waiting.groupBy("disasterNumber", "id").agg(F.max("risk").alias("risk"))
    ranked = rank_by(once, [F.col("disasterNumber"), F.desc("risk"), F.col("id")], "place")
    starts = sized_lookup(ranked.groupBy("disasterNumber").agg((F.min("place") - 1).alias("_before")))
    return (ranked.join(starts, "disasterNumber")
                  .select("disasterNumber", "id", "risk", (F.col("place") - F.col("_before")).alias("place")))


def queue_lengths(queued: DataFrame) -> DataFrame:
    return queued.groupBy("disasterNumber").agg(F.count(F.lit(1)).alias("queued"))


def day_places(capacity: DataFrame, lengths: DataFrame) -> DataFrame:
    """``capacity`` with the places served before and up to the end of each day."""
    so_far = F.sum("capacity").over(Window.partitionBy("disasterNumber").orderBy("day"))
    queued = F.coalesce("queued", F.lit(0))
    return (capacity.withColumn("_total", so_far).join(lengths, "disasterNumber", "left")
                    .select("disasterNumber", "day", "capacity", queued.alias("queued"),
                            F.least(F.col("_total") - F.col("capacity"), queued).alias("served_before"),
                            F.least("_total", queued).alias("served")))


def visit_plan(queued: DataFrame, days: DataFrame) -> DataFrame:
    """``disasterNumber, day, id, risk``: one row for each registration that is reached."""
    visits = (days.where("served > served_before")
                  .select("disasterNumber", "day",
                          F.explode(F.sequence(F.col("served_before") + 1, F.col("served"))).alias("place")))
    return queued.join(visits, ["disasterNumber", "place"]).select("disasterNumber", "day", "id", "risk")


def daily_report(days: DataFrame, plan: DataFrame) -> DataFrame:
    """Per disaster and day: capacity, registrations reached and left, and the lowest risk reached."""
    lowest = plan.groupBy("disasterNumber", "day").agg(F.min("risk").alias("lowest_risk"))
    return (days.join(lowest, ["disasterNumber", "day"], "left")
                .select("disasterNumber", "day", "capacity",
                        (F.col("served") - F.col("served_before")).alias("reached"),
                        (F.col("queued") - F.col("served")).alias("waiting"), "lowest_risk"))


def never_reached(lengths: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per disaster, the waiting registrations that its capacity never reaches."""
    total = capacity.groupBy("disasterNumber").agg(F.sum("capacity").alias("_total"))
    left = F.greatest(F.col("queued") - F.coalesce("_total", F.lit(0)), F.lit(0))
    return lengths.join(total, "disasterNumber", "left").select("disasterNumber", left.alias("never_reached"))
