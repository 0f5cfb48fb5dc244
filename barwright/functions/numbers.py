"""Predicates and aggregates for doubles that may be null, NaN or infinite.

Spark orders NaN above infinity, so a single comparison with infinity excludes both.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INT64_LIMIT = 2.0**63


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite. Nulls propagate."""
    return F.abs(value) < math.inf


def is_priced(column: str) -> Column:
    """Return whether the price is positive and finite, excluding zero fills. Nulls propagate."""
    return (F.col(column) > 0) & (F.col(column) < math.inf)


def fits_int64(value: Column) -> Column:
    """Return whether the double can be truncated to a signed 64-bit integer without overflow."""
    return (value >= -INT64_LIMIT) & (value < INT64_LIMIT)


def fill_zero(value: Column | str) -> Column:
    """Replace null and NaN with 0."""
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def root_mean_square(value: Column) -> Column:
    """Return an aggregate expression for the root mean square, ignoring nulls."""
    return F.sqrt(F.avg(value * value))
