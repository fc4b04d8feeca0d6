"""Mixing sources to target weights by a low-discrepancy schedule of equal-sized blocks.

Every source's documents are put in a shuffled order and cut into blocks of equally many words.
The mix is a row of slots, each taking one block. Slot i's golden-ratio point falls into the
stretch of one source when the sources' slot counts are laid end to end, so every part of the mix,
however short, holds the sources in nearly their target shares. A source's slots, ranked in order,
take its blocks in turn and start over when they are used up.

With N slots the points are i * g mod N, where g is the whole number next to N over the golden
ratio that shares no factor with N: each of the N points is met exactly once, so every source gets
exactly the slots it is due.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidlake.llm.stored import settle

# Words of a block; smaller sources have at least LEAST_BLOCKS of fewer words.
BLOCK_WORDS = 4096
LEAST_BLOCKS = 256
# Rows ranked together; ranks across stretches come from their counts.
STRETCH = 65_536
# Documents of a source placed together.
GROUP_DOCS = 8_192

WHITE = r"[^\x20\x09-\x0D]+"


def words_in(text: Column) -> Column:
    """Number of words; a NULL text has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WHITE)), F.lit(0)).cast("long")


def number_documents(docs: DataFrame) -> DataFrame:
    """``docs`` stored once, with a unique ``node`` and its ``size`` in words for each row."""
    return settle(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("node"),
                              words_in(F.col("text")).alias("size")), "mix-documents")


def source_targets(sized: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """One row for each source: ``k, source, source_size, n_docs, target, block_words, blocks, slots``.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share all words. A target
    ends at ``most_repeats`` times its source's size; what is cut off goes to the others by weight.
    Below some level of words for each unit of weight all sources are cut, so one pass over the
    sources, ordered by the level at which they are cut, finds it.
    """
    totals = sized.groupBy(F.col("doc.source").alias("source")).agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    # one row for each source from here on
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("k") % len(weights) + 1).cast("int"))
    known = (totals.withColumn("k", F.row_number().over(by_name) - 1).withColumn("weight", weight)
             .withColumn("cap", F.col("source_size").cast("double") * most_repeats)
             .withColumn("cut_at", F.col("cap") / F.col("weight")))
    by_cut = Window.orderBy("cut_at", "k")
    below = by_cut.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(below), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(below), F.lit(0))))
    known = known.withColumn("level", level)
    level = F.min(F.when(F.col("level") <= F.col("cut_at") * (1 + 1e-12), F.struct("cut_at", "k", "level"))).over(every)
    target = F.least("cap", F.coalesce(level["level"] * F.col("weight"), F.col("cap")))
    words = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.col("source_size") / LEAST_BLOCKS)))
    return (known.withColumn("target", target).withColumn("block_words", words.cast("long"))
            .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_words")).cast("long"))
            .withColumn("slots", F.coalesce(F.round(F.try_divide(
                F.col("target") * F.col("blocks"), F.col("source_size"))), F.lit(0)).cast("long"))
            .select("k", "source", "source_size", "n_docs", "target", "block_words", "blocks", "slots"))


def golden_step(n: int) -> int:
    """The step nearest to n over the golden ratio that meets all n points."""
    near = round(n * (math.sqrt(5) - 1) / 2)
    return next(g for d in range(n + 1) for g in (near + d, near - d) if g > 0 and math.gcd(g, n) == 1)


def schedule(sources: DataFrame) -> DataFrame:
    """The mix: ``slot, k, epoch, block``, for sources as :func:`source_targets` gives them."""
    spark = sources.sparkSession
    n = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    g = golden_step(n) if n else 1
    point = (F.col("id").cast("decimal(19,0)") * F.lit(g).cast("decimal(19,0)")) % F.lit(max(1, n)).cast("decimal(19,0)")
    points = spark.range(n).select(F.col("id").alias("slot"), point.cast("long").alias("point"))
    points = points.withColumn("stretch", F.floor(F.col("point") / STRETCH))
    last = F.sum("slots").over(Window.orderBy("k"))
    laid = (sources.where("slots > 0").select("k", "blocks", (last - F.col("slots")).alias("low"), last.alias("high"))
            .withColumn("stretch", F.explode(F.sequence(
                F.floor(F.col("low") / STRETCH), F.floor((F.col("high") - 1) / STRETCH)))))
    given = (points.join(laid, "stretch").where("point >= low and point < high")
             .select("slot", "k", "blocks", F.floor(F.col("slot") / STRETCH).alias("stretch")))
    counts = given.groupBy("k", "stretch").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("k").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("k", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("k", "stretch").orderBy("slot")) - 1
    return (given.withColumn("rank", rank).join(counts, ["k", "stretch"])
            .withColumn("rank", F.col("rank") + F.col("before"))
            .select("slot", "k", F.floor(F.col("rank") / F.col("blocks")).alias("epoch"),
                    (F.col("rank") % F.col("blocks")).alias("block")))


def with_source(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """``sized`` with its source's columns; a NULL source matches the NULL source."""
    return sized.join(sources, sized["doc.source"].eqNullSafe(sources["source"]))


def block_parts(sized: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Which words of which documents make up each block: ``k, block, node, first, words``.

    Documents are ordered by a seeded hash. Their places come from sums over small groups of that
    order, so a source with most of the documents isn't summed in one task.
    """
    held = with_source(sized.where("size > 0"), sources).select(
        "node", "size", "doc.doc_id", "k", "n_docs", "block_words")
    held = (held.withColumn("h", F.xxhash64(F.lit(seed), "doc_id", "size"))
            .withColumn("group", F.pmod("h", F.floor(F.col("n_docs") / GROUP_DOCS) + 1)))
    sums = held.groupBy("k", "group").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("k").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("k", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = (Window.partitionBy("k", "group").orderBy("h", "doc_id", "size", "node")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (held.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(sums, ["k", "group"])
              .withColumn("at", F.col("inside") + F.col("before")))
    block, width = F.col("block"), F.col("block_words")
    first = F.greatest("at", block * width)
    return (placed.withColumn("block", F.explode(F.sequence(
                F.floor(F.col("at") / width), F.floor((F.col("at") + F.col("size") - 1) / width))))
            .select("k", "block", "node", (first - F.col("at")).alias("first"),
                    (F.least(F.col("at") + F.col("size"), (block + 1) * width) - first).alias("words")))


def mix(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3,
        seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Mix the documents of :func:`number_documents`.

    Returns the mix and its sources. The mix has a row for each part of a document that a slot takes:
    ``slot, k, epoch, block, node, first, words``. No document is taken more than ``most_repeats``
    times. Sources may be NULL; documents without words take no slot; repeated rows count each; an
    empty table gives an empty mix. The same rows and seed give the same mix.
    """
    sources = settle(source_targets(sized, weights, most_repeats), "mix-sources")
    return schedule(sources).join(block_parts(sized, sources, seed), ["k", "block"]), sources
