"""Exact-size seeded samples and train/test splits that do not depend on partitioning.

Each row gets a pseudo-random 64-bit key, a hash of the seed and the row's stable
identity (its content and its number among exact copies). Choosing the k rows with the smallest keys gives a
uniform sample of exactly k rows, the same for the same seed whatever the partitioning.

The k-th smallest key is found without sorting the table: a histogram of the key's top
16 bits (at most 65,536 counts) locates the bucket that holds it, and only that bucket,
about rows / 65,536 of them, is ordered to find the exact cut. Selection is then a
filter, and a split is a per-row flag, so neither moves rows between executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlake.schema import POSITION_COLUMNS

_KEY = "_sample_key"
_BUCKET = "_sample_bucket"
_BUCKET_BITS = 16


def with_sample_key(df: DataFrame, seed: int, position_cols: Sequence[str] = POSITION_COLUMNS,
                    salt: str = "sample") -> DataFrame:
    """Add the per-row key and its bucket (top bits, in key order)."""
    key = F.xxhash64(F.lit(f"{salt}:{seed}"), *[F.col(c) for c in position_cols])
    bucket = F.shiftright(key, 64 - _BUCKET_BITS) + (1 << (_BUCKET_BITS - 1))
    return df.withColumns({_KEY: key, _BUCKET: bucket})


def _order(position_cols: Sequence[str]) -> Column:
    return F.struct(F.col(_KEY), *[F.col(c) for c in position_cols])


def _histogram(keyed: DataFrame, stratum: Column | None) -> dict:
    """Row counts per stratum and key bucket: at most 65,536 numbers per stratum."""
    strat = stratum if stratum is not None else F.lit(0)
    rows = (keyed.groupBy(strat.alias("_s"), F.col(_BUCKET).alias("_b"))
                 .agg(F.count(F.lit(1)).alias("_n"))
                 .collect())
    hist: dict = {}
    for row in rows:
        hist.setdefault(row["_s"], []).append((row["_b"], row["_n"]))
    return hist


def _cuts(keyed: DataFrame, hist: dict, quotas: dict, stratum: Column | None,
          position_cols: Sequence[str]) -> dict:
    """For each stratum, where its quota-th smallest key lies: None (take nothing),
    "all", or the bucket and the key struct of that row."""
    strat = stratum if stratum is not None else F.lit(0)
    cuts = {}
    for s, want in quotas.items():
        if want <= 0:
            cuts[s] = None
            continue
        seen = 0
        for b, n in sorted(hist.get(s, [])):
            if seen + n >= want:
                rank = want - seen
                boundary = keyed.where((F.col(_BUCKET) == b) & strat.eqNullSafe(F.lit(s)))
                last = (boundary.select(_order(position_cols).alias("_o"))
                                .orderBy("_o").offset(rank - 1).limit(1).first())
                cuts[s] = (b, last["_o"])
                break
            seen += n
        else:
            cuts[s] = "all"
    return cuts


def _chosen(cut, position_cols: Sequence[str]) -> Column:
    if cut is None:
        return F.lit(False)
    if cut == "all":
        return F.lit(True)
    bucket, last = cut
    bound = F.struct(F.lit(last[0]).cast("bigint"),
                     *[F.lit(last[i + 1]).cast("bigint") for i in range(len(position_cols))])
    return (F.col(_BUCKET) < bucket) | ((F.col(_BUCKET) == bucket) & (_order(position_cols) <= bound))


def sample_exact(df: DataFrame, n: int, seed: int,
                 position_cols: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    """Uniform sample without replacement of exactly ``min(n, rows)`` rows.

    ``position_cols`` must identify rows uniquely and stably (see
    ``sources.registrations.with_position``). The output keeps ``df``'s columns.
    """
    keyed = with_sample_key(df, seed, position_cols)
    cut = _cuts(keyed, _histogram(keyed, None), {0: n}, None, position_cols)[0]
    return keyed.where(_chosen(cut, position_cols)).drop(_KEY, _BUCKET)


def _ceil_fraction(total: int, fraction: float) -> int:
    f = Fraction(fraction).limit_denominator(1_000_000)
    return math.ceil(total * f)


def stratum_quotas(counts: dict, test_fraction: float) -> dict:
    """Test rows per stratum: ceil(fraction x N) shared by largest remainder."""
    total = sum(counts.values())
    want = _ceil_fraction(total, test_fraction)
    base = {s: (want * n) // total for s, n in counts.items()} if total else {}
    rem = sorted(counts, key=lambda s: (-((want * counts[s]) % total) if total else 0, str(s)))
    extra = want - sum(base.values())
    for s in rem[:extra]:
        base[s] += 1
    return base


def split_exact(df: DataFrame, test_fraction: float, seed: int, strata_col: str | None = None,
                position_cols: Sequence[str] = POSITION_COLUMNS,
                flag_col: str = "is_test") -> DataFrame:
    """Flag exactly ceil(test_fraction x rows) rows as test, uniformly at random.

    With ``strata_col`` the test rows are shared between strata in proportion (largest
    remainder), which keeps the class balance of both parts. The hash salt differs from
    :func:`sample_exact`'s, so a split is independent of a sample with the same seed.
    """
    keyed = with_sample_key(df, seed, position_cols, salt="split")
    stratum = F.col(strata_col) if strata_col else None
    strat = stratum if stratum is not None else F.lit(0)
    hist = _histogram(keyed, stratum)
    counts = {s: sum(n for _, n in buckets) for s, buckets in hist.items()}
    quotas = stratum_quotas(counts, test_fraction)
    cuts = _cuts(keyed, hist, quotas, stratum, position_cols)
    flag = F.lit(False)
    for s, cut in cuts.items():
        flag = F.when(strat.eqNullSafe(F.lit(s)), _chosen(cut, position_cols)).otherwise(flag)
    return keyed.withColumn(flag_col, flag).drop(_KEY, _BUCKET)
