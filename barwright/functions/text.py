"""String cleaning and number parsing for manually entered text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwright.functions.numbers import is_finite

# Unicode whitespace plus the four information separators, matching Python's `str.strip`.
OUTER_WHITESPACE_PATTERN = (
    r"\A[\p{IsWhite_Space}\x1C-\x1F]+|[\p{IsWhite_Space}\x1C-\x1F]+\z"
)
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` only removes U+0020."""
    return F.regexp_replace(text, OUTER_WHITESPACE_PATTERN, "")


def parse_double(text: Column) -> Column:
    """Parse a finite double or return null. Stricter than a cast, which accepts '1d' and ' 1'."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def label_if_true(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one column per condition, containing its label if true and null otherwise."""
    return [F.when(condition, label) for label, condition in conditions.items()]


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None
) -> Column:
    """Return the first label whose condition is true, or `default` if none match."""
    return F.coalesce(*label_if_true(conditions), F.lit(default))
