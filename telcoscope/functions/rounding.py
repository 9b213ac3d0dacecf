"""Exact half-up rounding of means, ratios and percentages.

Floating-point ``round(avg(x), 2)`` rounds ties differently across engines (the double
1.005 is slightly below 1.005).  Every rounded figure here is computed from an exact
numerator and denominator instead: integers or decimals, combined with an exact
integral division, so the result only depends on the data, never on partition order.

    rounded = sign(num) * ((2 * 10^p * |num| + den) div (2 * den)) / 10^p
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up(num, den, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` must be exact (integer or decimal with at most six decimals).
    Returns NULL when ``den`` is 0 or NULL, or when ``num`` is NULL.
    """
    scale = 10 ** places
    n = _col(num).cast(_EXACT)
    d = F.nullif(_col(den).cast(_EXACT), F.lit(0))
    q = F.call_function("div", F.lit(2 * scale) * F.abs(n) + d, F.lit(2) * d)
    return (F.signum(n) * q / F.lit(scale)).cast("double")


def mean_half_up(col, places: int) -> Column:
    """Aggregate: the mean of the non-NULL values of ``col``, exactly rounded half-up."""
    c = _col(col)
    return half_up(F.sum(c), F.count(c), places)


def pct_half_up(part, whole, places: int = 1) -> Column:
    """``100 * part / whole`` exactly rounded half-up; ``part`` and ``whole`` exact."""
    return half_up(F.lit(100) * _col(part).cast(_EXACT), whole, places)


def money(total, places: int = 2) -> Column:
    """An exact decimal sum rounded half-up to ``places`` decimals, as a double."""
    return F.round(_col(total), places).cast("double")
