"""Helpers for exact double literals and finiteness checks."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def double_sql(number: float) -> str:
    """Return a SQL expression for the exact double value. A plain literal would be parsed as a decimal."""
    return f"double('{float(number)!r}')"


def double_array(numbers: Iterable[float]) -> Column:
    """Build a constant array column of doubles without losing precision."""
    return expr(f"array({', '.join(map(double_sql, numbers))})")


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf
