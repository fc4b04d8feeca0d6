"""Quality rules: one table of thresholds compiled into one Spark projection.

All measures are built-in expressions over the whole text, so a scan, the rules and a filter run
in one stage without user functions and without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common short words of English, German, French and Spanish prose.
STOP_WORDS = ["the", "of", "and", "to", "in", "that", "is", "der", "die", "und", "das", "von", "ist",
              "de", "la", "le", "les", "et", "que", "el", "en", "un", "los", "des"]


class Rule(NamedTuple):
    """A document passes if its measure lies within both bounds; None is no bound."""
    measure: str
    least: float | None
    most: float | None


# Bounds are wide: they reject text that is hardly prose, not text that is merely plain.
RULES = [
    Rule("n_words", 50, None),
    Rule("repeat_word_percent", None, 50),
    Rule("mean_word_chars", 2, 20),
    Rule("symbols_per_word", None, 1.5),
    Rule("duplicate_line_percent", None, 70),
    Rule("stop_words", 1, None),
]
# Rules that reject whatever the others say.
BASE_RULES = {"n_words", "repeat_word_percent"}

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"


def _windows(words: Column) -> Column:
    """Hashes of all runs of three words, in order."""
    return F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))).otherwise(
            F.array().cast("array<long>"))


def _repeated_words(windows: Column) -> Column:
    """Words that lie in a three-word window which the text holds more than once.

    Only where some window repeats are they sorted, with their places, so that equal ones are
    neighbours; a window counts if either neighbour equals it.
    """
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    same = F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)),
                      lambda x, y: F.when(x.h == y.h, F.array(x.at, y.at)))
    starts = F.array_distinct(F.flatten(F.filter(same, lambda x: x.isNotNull())))
    covered = F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows),
                  F.size(F.array_distinct(covered))).otherwise(F.lit(0)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Each row as struct ``doc``, beside struct ``quality`` with the measures that rules name.

    The two structs keep the measures apart from columns of ``docs``, whatever those are called.
    Words are runs without ASCII white space. A NULL text measures as an empty one; ratios of an
    empty text are 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    read = docs.select(F.struct("*").alias("doc"), F.struct(
        words.alias("words"), lines.alias("lines"), F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"))
        .alias("quality"))
    words, lines = F.col("quality.words"), F.col("quality.lines")
    read = read.withColumn("quality", F.struct("quality.*", _windows(words).alias("windows")))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    # as a generator's output, so that a filter on the measures isn't moved below them, where Spark
    # would work them out anew for every place that names them
    counts = read.select("doc", F.explode(F.array(F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.col("quality.n_symbols").cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("quality.windows")).alias("n_repeat_words"),
        F.size(F.array_intersect(words, stop)).alias("stop_words")))).alias("quality"))
    q = lambda name: F.col(f"quality.{name}")
    per = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return counts.withColumn("quality", F.struct(
        "quality.*", per(q("word_chars"), q("n_words")).alias("mean_word_chars"),
        per(q("n_symbols"), q("n_words")).alias("symbols_per_word"),
        per(100 * q("n_dup_lines"), q("n_lines")).alias("duplicate_line_percent"),
        per(100 * q("n_repeat_words"), q("n_words")).alias("repeat_word_percent")))


def failed(rules: list[Rule]) -> Column:
    """Whether a measured row breaks any of ``rules``."""
    broken = F.lit(False)
    for rule in rules:
        value = F.col(f"quality.{rule.measure}")
        if rule.least is not None:
            broken = broken | (value < rule.least)
        if rule.most is not None:
            broken = broken | (value > rule.most)
    return broken


def judge(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Each row as ``doc``, beside ``quality``: all measures, ``base_failed`` and ``kept``.

    Each row is judged on its own: repeated rows get the same verdict, rows without text fail by
    length, and an empty table gives an empty one.
    """
    rules = RULES if rules is None else rules
    base = [r for r in rules if r.measure in BASE_RULES]
    return measure(docs).withColumn("quality", F.struct(
        "quality.*", failed(base).alias("base_failed"), (~failed(rules)).alias("kept")))
