"""Exact arithmetic expressions that avoid floating-point rounding errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOW_BITS = 2**62


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts as an integer percentage, rounded half up; null when ``denominator`` is 0.

    Integer arithmetic keeps ties exact: 23 of 40 rounds to 58, whereas doubles give 57.
    """
    return F.expr(
        f"(200L * {numerator} + {denominator}) DIV (2L * nullif({denominator}, 0))"
    )


def loses_precision_as_double(column: str) -> Column:
    """Return whether an integer of up to 34 digits loses precision when cast to double.

    Casting the double back would use its shortest decimal representation rather than its exact value.
    Remainders are compared instead: they are exact in both types, and the rounding error is far below the modulus.
    """
    return F.expr(
        f"bigint({column} % {_LOW_BITS}) <> bigint(double({column}) % double({_LOW_BITS}))"
    )
