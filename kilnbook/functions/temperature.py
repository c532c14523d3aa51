"""Expressions that classify temperature readings as invalid, normal or anomalous."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Oven readings at or above this threshold, in degrees Celsius, are anomalies.
ANOMALY_LIMIT = 100.0


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def is_normal(celsius: Column, limit: float = ANOMALY_LIMIT) -> Column:
    """Check that a temperature is finite and strictly below ``limit``. Never returns null."""
    return celsius.isNotNull() & (celsius > float("-inf")) & (celsius < F.lit(limit))


def is_below_limit(celsius: Column) -> Column:
    """Like :func:`is_normal`, but accept negative infinity, since a finite JSON number can overflow a double."""
    return celsius.isNotNull() & (celsius < ANOMALY_LIMIT)


def is_anomaly(celsius: Column, limit: float = ANOMALY_LIMIT) -> Column:
    """Check that a temperature is finite and at or above ``limit``. Never returns null."""
    return celsius.isNotNull() & (celsius >= F.lit(limit)) & (celsius < float("inf"))


def to_fahrenheit(celsius: Column) -> Column:
    """Convert to Fahrenheit without rounding. Multiplying by 1.8 instead would change the last digits."""
    return celsius * 9 / 5 + 32
