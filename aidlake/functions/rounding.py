"""Exact rounding, half away from zero.

Rates such as ``100 * repairs / total`` are ratios of whole numbers. Computing them in
floating point and rounding afterwards can land on the wrong side of a tie, so these
helpers round the exact rational in integer arithmetic and only then divide by a
power of ten.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(num: Column | str, den: Column | str, scale: int = 100,
                  digits: int = 1) -> Column:
    """``round(scale * num / den, digits)`` computed exactly, ties away from zero.

    ``num`` and ``den`` are whole numbers; ``den`` must be positive. Returns NULL when
    ``den`` is zero or NULL. The result is a double.
    """
    n = _col(num).cast("bigint")
    d = _col(den).cast("bigint")
    factor = 10 ** digits
    scaled = n * F.lit(scale * factor)
    # |x| rounded half away from zero is (2|x| + d) div 2d for x = scaled / d, d > 0.
    magnitude = F.call_function("div", F.abs(scaled) * 2 + d, d * 2)
    signed = F.when(scaled < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed.cast("double") / F.lit(float(factor)))


def pct_half_up(num: Column | str, den: Column | str, digits: int = 1) -> Column:
    """Percentage ``100 * num / den`` rounded exactly to ``digits`` decimals."""
    return ratio_half_up(num, den, 100, digits)


def round_half_up(x: Column | str, digits: int) -> Column:
    """Round a double half away from zero, judged on its shortest decimal form."""
    return F.round(_col(x).cast("double"), digits)
