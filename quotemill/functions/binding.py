"""Let-binding to avoid re-evaluating expensive column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it.

    Spark re-evaluates common subexpressions inside filters, generators and conditional branches, but
    evaluates a lambda's argument only once.
    """
    return transform(array(value), body)[0]
