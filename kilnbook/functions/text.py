"""Strict string parsing and validation. Spark's built-in casts also accept padding, suffixes and partial dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.0+)? *\z"
_DECIMAL_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_FILE_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def is_too_long(text: Column, max_length: int) -> Column:
    """Check whether ``text`` exceeds ``max_length`` characters. Returns false for null."""
    return text.isNotNull() & (F.length(text) > max_length)


def folded(key: Column) -> Column:
    """Trim and uppercase a key to detect misspellings. Jobs never use the result as a join key."""
    return F.upper(F.trim(key))


def is_whole_number(text: Column) -> Column:
    """Check for ASCII digits with an optional sign, zero fraction and surrounding spaces, such as `` +7200.0``."""
    return text.rlike(_WHOLE_NUMBER_PATTERN)


def parse_int(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, or return null if it is invalid."""
    return F.when(
        is_whole_number(text), F.substring_index(text, ".", 1).try_cast("int")
    )


def parse_finite(text: Column) -> Column:
    """Parse ``text`` as a finite double, or return null if it is invalid."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
    )


def parse_file_time(text: Column) -> Column:
    """Parse ``text`` as a ``yyyy-MM-dd HH:mm:ss`` timestamp, or return null if it is invalid."""
    return F.when(text.rlike(_FILE_TIME_PATTERN), text.try_cast("timestamp_ntz"))
