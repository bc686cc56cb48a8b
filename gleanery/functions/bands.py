"""Tolerance band checks for sensor signals.

A *hit* is a value that is null or strictly outside its tolerance band. NaN is never a hit. Expressions use either
wide format (a ``values`` array per reading, starting with signal 1) or long format (``signal_no`` and ``value``).
"""

import math
import sys
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, col, element_at, expr, isnan

from gleanery.functions.numbers import double_array, double_sql

N_SIGNALS = 19
SIGNALS = range(1, N_SIGNALS + 1)
TOLERANCE_RATIO = 0.95


def all_finite() -> Column:
    """Check whether all values in a reading are finite."""
    return expr(
        " AND ".join(
            f"abs(get(values, {index})) < double('inf')" for index in range(N_SIGNALS)
        )
    )


def is_out_of_band(
    value: Column, nominal: Column, ratio: float = TOLERANCE_RATIO
) -> Column:
    """Check whether a value is strictly outside the tolerance band around a per-row nominal value."""
    tolerance = ratio * F.abs(nominal)
    return ~isnan(value) & (
        (value < nominal - tolerance) | (value > nominal + tolerance)
    )


@dataclass(frozen=True)
class ToleranceBands:
    """Per-signal tolerance bands, defined as ``nominal +/- ratio * abs(nominal)``.

    Signals without a nominal value are unbounded. With ``signed``, the tolerance keeps the sign of the nominal
    value, so a negative nominal value inverts the bounds and makes every number a hit.
    """

    nominal: Mapping[int, float]
    ratio: float = TOLERANCE_RATIO
    signed: bool = False

    def limits(self, signal_no: int) -> tuple[float, float]:
        """Return the inclusive lower and upper bounds for a signal."""
        nominal = self.nominal.get(signal_no, math.nan)
        if not math.isfinite(nominal):
            return -math.inf, math.inf
        tolerance = self.ratio * (nominal if self.signed else abs(nominal))
        return nominal - tolerance, nominal + tolerance

    def _limit(self, bound_index: int) -> Column:
        limits = double_array(
            self.limits(signal_no)[bound_index] for signal_no in SIGNALS
        )
        return element_at(limits, col("signal_no").cast("int"))

    def is_low(self) -> Column:
        """Check whether a signal's value is below its lower bound."""
        return col("value") < self._limit(0)

    def is_hit(self) -> Column:
        """Check whether a signal's value is null or outside its tolerance band."""
        value = col("value")
        return (
            value.isNull() | self.is_low() | ((value > self._limit(1)) & ~isnan(value))
        )

    def all_inside(self) -> Column:
        """Check whether all values in a reading are finite and within their tolerance bands."""
        checks = []
        for index, (low, high) in enumerate(map(self.limits, SIGNALS)):
            low = double_sql(max(low, -sys.float_info.max))
            high = double_sql(min(high, sys.float_info.max))
            checks.append(
                f"get(values, {index}) >= {low} AND get(values, {index}) <= {high}"
            )
        return expr(" AND ".join(checks))

    def hit_mask(self) -> Column:
        """Encode a reading's hits as a bitmask, which is cheap to shuffle. Bit ``k - 1`` represents signal ``k``."""
        bits = []
        for index, signal_no in enumerate(SIGNALS):
            low, high = map(double_sql, self.limits(signal_no))
            value = f"get(values, {index})"
            bits.append(
                f"if({value} >= {low} AND {value} <= {high} OR isnan({value}), 0, {1 << index})"
            )
        return expr(" | ".join(bits))


def has_signal(mask: Column, signal_no: Column) -> Column:
    """Check whether a signal's bit is set in a `ToleranceBands.hit_mask` bitmask."""
    return bit_get(mask, (signal_no - 1).cast("int")) == 1
