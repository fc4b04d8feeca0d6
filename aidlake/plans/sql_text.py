"""Exact half-away-from-zero rounding of whole-number ratios in DuckDB statements."""

from __future__ import annotations


def pct_sql(num: str, den: str, digits: int = 1, scale: int = 100) -> str:
    """Exact ``round(scale * num / den, digits)``, ties away from zero, for num >= 0."""
    f = 10 ** digits
    return (f"(CASE WHEN ({den}) > 0 THEN ((2 * {scale * f} * CAST({num} AS BIGINT) + ({den})) "
            f"// (2 * ({den}))) / {float(f)} END)")


