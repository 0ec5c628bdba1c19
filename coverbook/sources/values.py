"""Strict value parsing and file-level error selection, shared by both feed formats.

Parsers return null for invalid input. A null result from non-null input distinguishes a malformed value from a
missing one.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import bool_or, coalesce, col, when

from coverbook.tables import DATE, MONEY


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast(DATE))


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal as ``MONEY``, rounding half away from zero to cents. Return null on overflow."""
    return when(text.rlike(r"^[+-]?\d++(?:\.\d++)?\z"), text.try_cast(MONEY))


def highest_priority_error(error_codes: Sequence[str]) -> Column:
    """Build an aggregate that returns the first of ``error_codes`` present in any row's ``fault`` column."""
    return coalesce(
        *[when(bool_or(col("fault") == code), code) for code in error_codes]
    )
