"""Row-level transformations for the sensor ETL, and filters shared by the sensor reports."""

from collections.abc import Iterable
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnbook.functions.clock import to_seconds
from kilnbook.functions.temperature import (
    ANOMALY_LIMIT,
    to_fahrenheit,
    is_finite,
    is_normal,
)
from kilnbook.functions.text import is_too_long
from kilnbook.schemas import MAX_KEY_LENGTH


def filter_normal_readings(
    readings: DataFrame, limit: float = ANOMALY_LIMIT
) -> DataFrame:
    """Keep readings whose temperature is finite and strictly below ``limit``, regardless of status."""
    return readings.filter(is_normal(F.col("temperature"), limit))


def add_fahrenheit(readings: DataFrame) -> DataFrame:
    """Add ``temperature_f``, computed in double precision without rounding."""
    return readings.withColumn("temperature_f", to_fahrenheit(F.col("temperature")))


def to_load_schema(readings: DataFrame) -> DataFrame:
    """Project to the readings table schema, dropping status and casting both temperatures to 32-bit floats."""
    return readings.select(
        "sensor_id",
        "reading_time",
        F.col("temperature").cast("float").alias("temperature_c"),
        F.col("temperature_f").cast("float"),
        "ds",
    )


def has_long_sensor_id() -> Column:
    """Return true where the sensor id exceeds the readings table's maximum key length."""
    return is_too_long(F.col("sensor_id"), MAX_KEY_LENGTH)


def switch_state(status: Column) -> Column:
    """Parse ``status`` as true (on), false (off) or null (other), ignoring surrounding spaces and ASCII case."""
    trimmed = F.trim(status)
    return F.when(trimmed.isin(_case_variants("on")), True).when(
        trimmed.isin(_case_variants("off")), False
    )


def _case_variants(word: str) -> list[str]:
    return ["".join(letters) for letters in product(*zip(word.lower(), word.upper()))]


def filter_measured_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null sensor id and a finite temperature."""
    return readings.filter(
        F.col("sensor_id").isNotNull() & is_finite(F.col("temperature"))
    )


def filter_timestamped_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null sensor id, a non-null timestamp and a finite temperature."""
    return filter_measured_readings(readings).filter(F.col("reading_time").isNotNull())


def to_points(readings: DataFrame) -> DataFrame:
    """Return the maximum ``temperature`` per ``sensor_id`` and ``second``.

    Duplicates are combined before the shuffle, and each sensor has at most 86,400 points per day
    regardless of its sampling rate. This bounds the size of the time buckets in the sequence operators.
    """
    timestamped_df = filter_timestamped_readings(readings).withColumn(
        "second", to_seconds(F.col("reading_time"))
    )
    return timestamped_df.groupBy("sensor_id", "second").agg(
        F.max("temperature").alias("temperature")
    )


def to_states(readings: DataFrame) -> DataFrame:
    """Aggregate on/off readings as in :func:`to_points`. Off takes precedence if both occur in the same second."""
    finite_temperature = F.when(is_finite(F.col("temperature")), F.col("temperature"))
    return (
        readings.withColumn("is_on", switch_state(F.col("status")))
        .dropna(subset=["sensor_id", "reading_time", "is_on"])
        .groupBy("sensor_id", to_seconds(F.col("reading_time")).alias("second"))
        .agg(
            F.bool_and("is_on").alias("is_on"),
            F.max(finite_temperature).alias("temperature"),
        )
    )


def get_run_dates(df: DataFrame) -> list[date]:
    """Return the distinct run dates in ``df``, in ascending order."""
    return sorted(row.ds for row in df.select("ds").distinct().collect())


def get_latest_run_date(df: DataFrame) -> date | None:
    """Return the latest run date in ``df``, or None if it is empty."""
    return df.agg(F.max("ds")).first()[0]


def filter_by_run_dates(df: DataFrame, run_dates: Iterable[date]) -> DataFrame:
    """Keep rows whose ``ds`` is in ``run_dates``."""
    return df.filter(F.col("ds").isin(list(run_dates)))
