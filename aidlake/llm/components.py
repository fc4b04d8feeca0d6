"""Connected components of a link table that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlake.llm.stored import settle


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("hi", "lo"), F.lit(1 << 31)))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``) that isn't its own root.

    ``root`` is the smallest node reachable. Alternating star contractions hang every node's
    neighbours on the smallest of them, so even long chains end after a few passes. Each pass
    combines rows before its shuffles and is written out; a hub's links are split by Spark's
    skew handling. Loops, repeated links and an empty table are allowed.
    """
    stars = settle(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct(), "components")
    before = _fingerprint(stars)
    while before[0]:
        both = stars.union(stars.select("lo", "hi")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
                 .distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        joined = large.join(least, "hi")
        small = joined.select("hi", F.col("m").alias("lo")).union(
            joined.where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))).distinct()
        stars = settle(small, "components")
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
