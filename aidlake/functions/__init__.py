"""Column-level helpers built from Spark's built-in functions (no Python UDFs)."""

from aidlake.functions.rounding import pct_half_up, ratio_half_up, round_half_up

__all__ = ["pct_half_up", "ratio_half_up", "round_half_up"]
