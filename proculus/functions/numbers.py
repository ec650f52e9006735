"""Exact money sums and safe ratios.

Money and quantities are summed as decimals so that the result does not
depend on partition order, then returned as doubles at the surface.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: str | Column, scale: int = 10) -> Column:
    """Order-independent sum of a double column, returned as a decimal."""
    return F.sum(_c(c).cast(f"decimal(28,{scale})"))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num, F.when(den != 0, den))


def pct(num: Column, den: Column, digits: int = 2) -> Column:
    """``num * 100 / den`` as a double rounded to ``digits``; NULL on a zero denominator."""
    return F.round(safe_div(num.cast("double") * F.lit(100.0), den.cast("double")), digits)
