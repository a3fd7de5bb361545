"""Strict parsers for text fields. Malformed values become null and never fail a job.

Spark's casts alone are too lenient (they accept `2023-1-5` as a date), so a regex validates the
format and `try_cast` then rejects out-of-range values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"


def decode_utf8(column: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional sign and surrounding whitespace. Null on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict `yyyy-MM-dd` format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))
