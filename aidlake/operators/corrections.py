"""What later corrections of assessments change: repair decisions, losses and published rates.

Both analyses first reduce each registration's revisions to one row per day or month of the
calendar, so a registration with very many revisions is combined map-side or split by day and
never ordered as a whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidlake.functions.rounding import pct_half_up
from aidlake.operators.clean import labelled_condition
from aidlake.schema import LABEL, STATE


def _shared_value(name: str) -> Column:
    """The one value all rows of a group have; NULL if they differ or any is NULL."""
    same = (F.count(name) == F.count(F.lit(1))) & (F.min(name) == F.max(name))
    return F.when(same, F.min(name)).alias(name)


def revision_effects(registrations: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per source of revisions, how often they turn the repair decision and how far they move the loss.

    A revision is compared with the registration's previous one, in order of ``revised_at`` and
    ``revision_id``, and the first with the value that all its registration rows share. Copies of
    a revision count once. A decision or loss missing on one side is NULL there.
    """
    assessed = F.struct(LABEL, "rpfvl").alias("after")
    feed = (revisions.dropDuplicates(["revision_id"])
                     .select("id", F.to_date("revised_at").alias("day"), "revised_at", "revision_id",
                             "source", "action", assessed))
    original = registrations.groupBy("id").agg(_shared_value(LABEL), _shared_value("rpfvl"))
    last = feed.groupBy("id", "day").agg(F.max_by("after", F.struct("revised_at", "revision_id")).alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("id").orderBy("day"))
    # Each day starts with a row of what held before it, so that days are independent of each other.
    openings = (last.withColumn("earlier", earlier).join(original, "id", "left")
                    .select("id", "day", F.coalesce("earlier", F.struct(LABEL, "rpfvl")).alias("after")))
    within_day = Window.partitionBy("id", "day").orderBy(F.col("revision_id").isNotNull(), "revised_at",
                                                         "revision_id")
    compared = (feed.unionByName(openings, allowMissingColumns=True)
                    .withColumn("before", F.lag("after").over(within_day))
                    .where(F.col("revision_id").isNotNull()))
    withdrawn = F.col("action") == "withdraw"
    old, new = F.col(f"before.{LABEL}"), F.col(f"after.{LABEL}")
    change = F.when(~withdrawn, F.col("after.rpfvl") - F.col("before.rpfvl"))
    return compared.groupBy("source").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_if(withdrawn).alias("withdrawals"),
        F.count_if(~withdrawn & old.isNull() & new.isNotNull()).alias("first_decided"),
        F.count_if(~withdrawn & old.isNotNull() & new.isNull()).alias("undecided"),
        F.count_if(~withdrawn & (new > old)).alias("raised"),
        F.count_if(~withdrawn & (new < old)).alias("lowered"),
        F.count_if(~withdrawn & new.eqNullSafe(old)).alias("unchanged"),
        F.count(change).alias("loss_compared"),
        F.avg(change).alias("avg_loss_change"))


def _clean_under(winner: str) -> tuple[Column, Column]:
    """Clean rows and repairs of one registration and state while the revision ``winner`` holds."""
    action, label = F.col(f"{winner}.action"), F.col(f"{winner}.{LABEL}")
    cleaned = (F.col(f"{winner}.inspected") == 1) & label.isNotNull()
    rows = (F.when(action == "withdraw", 0)
             .when(action == "update", F.when(cleaned, F.col("usable")).otherwise(0))
             .otherwise(F.col("clean")))
    repairs = (F.when(action == "withdraw", 0)
                .when(action == "update", F.when(cleaned, F.col("usable") * label).otherwise(0))
                .otherwise(F.col("repairs")))
    return rows, repairs


VERSIONS = ("reported", "restated")


def restated_repair_rates(registrations: DataFrame, revisions: DataFrame) -> DataFrame:
    """Repair rates per state at each month's end: as known then, and as known today.

    The reported version knows revisions received by the month's end, the restated one all that
    took effect by then, whenever received. Months are those in which a revision was received.

    The registrations are counted once. Every revision that becomes the valid one adds the change it
    makes to its month, and running sums over a state's months give the counts, so the work doesn't
    grow with the number of months.
    """
    month = F.trunc("received_at", "month")
    months = [row.month for row in revisions.select(month.alias("month")).distinct().collect()]  # calendar months
    homes = (registrations.where(F.col(STATE).isNotNull()).groupBy("id", F.col(STATE).alias("state")).agg(
        F.count_if(F.col("id").isNotNull() & F.col("primaryResidence").isNotNull()).alias("usable"),
        F.count_if(labelled_condition()).alias("clean"),
        F.coalesce(F.sum(F.when(labelled_condition(), F.col(LABEL))), F.lit(0)).alias("repairs")))

    known = F.explode(F.array(
        F.struct(F.lit("reported").alias("version"),
                 F.trunc(F.greatest("revised_at", "received_at"), "month").alias("month")),
        F.struct(F.lit("restated").alias("version"), F.trunc("revised_at", "month").alias("month"))))
    newest = (revisions.select("id", known.alias("known"),
                               F.struct("revised_at", "revision_id", "action", "inspected", LABEL).alias("w"))
                       .groupBy("id", "known").agg(F.max("w").alias("w")))
    so_far = Window.partitionBy("id", "known.version").orderBy("known.month")
    winners = newest.select(
        "id", "known.*", F.max("w").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("now"),
        F.max("w").over(so_far.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    (rows_now, repairs_now), (rows_before, repairs_before) = _clean_under("now"), _clean_under("before")
    changes = (winners.where(~F.col("now").eqNullSafe(F.col("before"))).join(homes, "id")
                      .select("state", "month", "version", (rows_now - rows_before).alias("rows"),
                              (repairs_now - repairs_before).alias("repairs")))

    # NULL months hold the registrations' own values; the others make sure that every month has a row.
    dates = F.explode(F.array(F.lit(None).cast("date"), *[F.lit(m) for m in months]))
    starts = (homes.groupBy("state").agg(F.sum("clean").alias("rows"), F.sum("repairs").alias("repairs"))
                   .select("state", "rows", "repairs", dates.alias("month"))
                   .select("state", "month", F.explode(F.array(*map(F.lit, VERSIONS))).alias("version"),
                           *[F.when(F.col("month").isNull(), F.col(c)).otherwise(0).alias(c)
                             for c in ("rows", "repairs")]))
    monthly = starts.unionByName(changes).groupBy("state", "month").agg(*[
        F.sum(F.when(F.col("version") == v, F.col(c)).otherwise(0)).alias(f"{c}_{v}")
        for v in VERSIONS for c in ("rows", "repairs")])
    to_date = Window.partitionBy("state").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = monthly.select("state", "month", *[F.sum(f"{c}_{v}").over(to_date).cast("bigint").alias(f"{c}_{v}")
                                                for v in VERSIONS for c in ("rows", "repairs")])
    return (totals.where(F.col("month").isin(months) & (F.col("rows_reported") + F.col("rows_restated") > 0))
                  .select("month", "state", *[c for v in VERSIONS for c in (
                      F.col(f"rows_{v}"), F.col(f"repairs_{v}"),
                      pct_half_up(f"repairs_{v}", f"rows_{v}", 1).alias(f"rate_{v}"))]))
