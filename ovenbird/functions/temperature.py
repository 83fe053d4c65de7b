"""Temperature tests and conversions.

Spark orders NaN above every number, so ``NaN >= 100`` is true.  A NaN reading
is neither normal nor an anomaly: it counts as missing, like NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings strictly below this many degrees Celsius are normal; the rest are anomalies.
NORMAL_LIMIT_C = 100.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(t: Column | str) -> Column:
    """True for a NULL or NaN temperature."""
    t = _col(t)
    return t.isNull() | F.isnan(t)


def is_normal(t: Column | str, limit: float = NORMAL_LIMIT_C) -> Column:
    """True for a present temperature strictly below ``limit``; never NULL."""
    t = _col(t)
    return F.coalesce(~F.isnan(t) & (t < F.lit(float(limit))), F.lit(False))


def is_anomaly(t: Column | str, limit: float = NORMAL_LIMIT_C) -> Column:
    """True for a present temperature at or above ``limit``; never NULL."""
    t = _col(t)
    return F.coalesce(~F.isnan(t) & (t >= F.lit(float(limit))), F.lit(False))


def fahrenheit(c: Column | str) -> Column:
    """Celsius times 1.8 plus 32 in double precision, multiplication first, unrounded.

    ``c * 9 / 5 + 32`` rounds differently for many two-decimal inputs, so the factor
    is the double 1.8.
    """
    return _col(c).cast("double") * F.lit(1.8) + F.lit(32.0)


def to_float(c: Column | str) -> Column:
    """Narrow a double to the warehouse's 32-bit FLOAT (round to nearest)."""
    return _col(c).cast("float")
