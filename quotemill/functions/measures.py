"""Validation and cleaning expressions for prices, market caps and volumes.

Spark orders NaN above infinity, so comparing with the largest finite double excludes both. This predicate can be
pushed down to Parquet and to SQL, which has no literal for infinity.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    get,
    isnan,
    least,
    lit,
    shiftright,
    signum,
    sort_array,
    when,
)

from quotemill.functions.binding import let

_MAX_DOUBLE = sys.float_info.max
_ZERO_TOLERANCE = 1e-9
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def decimal_or_null(text: Column) -> Column:
    """Parse a decimal string as a double, or return null. A cast would also accept 'NaN', '1d' or hexadecimal."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(value) <= _MAX_DOUBLE, value)


def is_positive(value: Column) -> Column:
    """Check whether the value is finite and positive."""
    return (value > 0) & (value <= _MAX_DOUBLE)


def is_non_negative(value: Column) -> Column:
    """Check whether the value is finite and non-negative."""
    return (value >= 0) & (value <= _MAX_DOUBLE)


def clip(value: Column, bound: float) -> Column:
    """Clip the value to `[-bound, bound]`, preserving nulls."""
    return signum(value) * least(F.abs(value), lit(bound))


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with zero."""
    return when(F.abs(value) <= _ZERO_TOLERANCE, 0.0).otherwise(value)


def array_median(values: Column) -> Column:
    """Return the median of an array's non-null values, or null if there are none.

    For an even count, the middle two values are averaged.
    """

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            get(sorted_values, shiftright(size - 1, 1)) / 2
            + get(sorted_values, shiftright(size, 1)) / 2
        )

    return let(sort_array(array_compact(values)), compute_median)
