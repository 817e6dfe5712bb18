"""Parsers for the fields of a line. Each returns null for invalid input.

Spark's casts alone are too lenient (they accept `1.0d` as a number and `2025` as a timestamp), so
each field is validated with a regex before it is cast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, split, when

from lanewise.functions.numeric import finite_or_null
from lanewise.schemas import TIME

_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER_PATTERN = (
    rf"\A[ \t]*+[+-]?(?:{_DECIMAL_PATTERN}|(?i:nan|inf|infinity))[ \t]*+\z"
)
_INTEGER_PATTERN = r"\A[ \t]*+[+-]?[0-9]++[ \t]*+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def split_fields(line: Column, n_fields: int) -> Column:
    """Split a line into its first `n_fields` fields plus any unsplit remainder.

    Every comma is a delimiter, even inside quotes. Empty fields are kept, including trailing ones.
    """
    return split(line, ",", n_fields + 1)


def as_text(field: Column) -> Column:
    return field


def as_number(field: Column) -> Column:
    """Parse a double, accepting `nan`, `inf` and `infinity` (case-insensitive, optional sign)."""
    # A signed NaN is the only value that matches the pattern but fails the cast.
    return when(
        field.rlike(_NUMBER_PATTERN), coalesce(field.try_cast("double"), lit(math.nan))
    )


def as_finite_number(field: Column) -> Column:
    return when(field.rlike(_NUMBER_PATTERN), finite_or_null(field.try_cast("double")))


def as_integer(field: Column) -> Column:
    """Parse a 64-bit integer, accepting `+007` but not `7.0`."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def as_time(field: Column) -> Column:
    """Parse a timestamp in the exact format `YYYY-MM-DDTHH:MM:SS`, rejecting invalid dates."""
    return when(field.rlike(_TIMESTAMP_PATTERN), field.try_cast(TIME))
