"""Per-sensor time series analysis: overheat episodes, work cycles, gaps, stuck values, spikes and hourly resampling.

Readings can be heavily skewed toward one sensor, so nothing here sorts a sensor's full history
in a single task; see :mod:`kilnbook.operators.sequences`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnbook.functions.clock import DAY, HOUR, from_seconds, period_index, to_seconds
from kilnbook.functions.temperature import to_fahrenheit, is_anomaly
from kilnbook.operators.readings import filter_normal_readings, to_points, to_states
from kilnbook.operators.sequences import (
    find_consecutive_runs,
    with_day_slices,
    with_next_within,
    with_trailing_stats,
)


def _run_columns() -> list[Column]:
    return [
        F.col("sensor_id"),
        from_seconds(F.col("started")).alias("started_at"),
        from_seconds(F.col("ended")).alias("ended_at"),
        F.col("points"),
    ]


def _terminating_point_time(max_gap: int) -> Column:
    """Return the timestamp of the point that ended a run, or null if none followed within ``max_gap`` seconds."""
    return F.when(
        F.col("followed") - F.col("ended") <= max_gap, from_seconds(F.col("followed"))
    )


def find_overheat_episodes(raw: DataFrame, max_gap: int = 2 * HOUR) -> DataFrame:
    """Find each sensor's runs of consecutive anomalous points at most ``max_gap`` seconds apart.

    ``recovered_at`` is the timestamp of the normal point that ended the episode, or null if it ended in a gap.
    """
    points = with_day_slices(to_points(raw))
    is_overheated = is_anomaly(F.col("temperature"))
    runs = find_consecutive_runs(
        points,
        "sensor_id",
        "second",
        is_overheated,
        "temperature",
        max_gap,
        keep=F.col("label"),
    )
    recovered_at = _terminating_point_time(max_gap).alias("recovered_at")
    return runs.select(*_run_columns(), F.col("peak").alias("peak_c"), recovered_at)


def find_work_cycles(raw: DataFrame, max_gap: int = 3 * HOUR) -> DataFrame:
    """Find the intervals when an oven was on, with their peak temperature. Wear is measured in these cycles.

    ``switched_off_at`` is null if the cycle ended in a reporting gap of more than ``max_gap`` seconds.
    """
    states = with_day_slices(to_states(raw))
    runs = find_consecutive_runs(
        states,
        "sensor_id",
        "second",
        F.col("is_on"),
        "temperature",
        max_gap,
        keep=F.col("label"),
    )
    switched_off_at = _terminating_point_time(max_gap).alias("switched_off_at")
    return runs.select(*_run_columns(), F.col("peak").alias("peak_c"), switched_off_at)


def find_stuck_values(raw: DataFrame, min_points: int = 5) -> DataFrame:
    """Find each sensor's runs of at least ``min_points`` consecutive identical temperatures.

    A working probe always fluctuates, so these runs indicate a stuck probe, which the anomaly threshold
    cannot detect. Only a different value ends a run; reporting gaps do not.
    """
    points = with_day_slices(to_points(raw))
    has_min_points = F.col("points") >= min_points
    runs = find_consecutive_runs(
        points, "sensor_id", "second", F.col("temperature"), keep=has_min_points
    )
    return runs.select(*_run_columns(), F.col("label").alias("temperature"))


def find_reporting_gaps(
    raw: DataFrame, last_run_date: date | None, max_gap: int = DAY
) -> DataFrame:
    """Find gaps longer than ``max_gap`` seconds, including those still open at the end of ``last_run_date``.

    Such a gap cannot fit inside a single ``max_gap``-second bucket, so only each bucket's first and last
    timestamps matter, and the readings are pre-aggregated to those before any shuffle.
    """
    second = to_seconds(F.col("reading_time"))
    buckets = (
        raw.dropna(subset=["sensor_id", "reading_time"])
        .groupBy("sensor_id", period_index(second, max_gap))
        .agg(F.min(second).alias("first"), F.max(second).alias("last"))
    )
    cutoff = (F.unix_date(F.lit(last_run_date).cast("date")).cast("long") + 1) * DAY
    with_next = buckets.withColumn(
        "resumed",
        F.lead("first").over(Window.partitionBy("sensor_id").orderBy("first")),
    )
    return with_next.select(
        "sensor_id",
        from_seconds(F.col("last")).alias("silent_from"),
        from_seconds(F.col("resumed")).alias("resumed_at"),
        (F.coalesce("resumed", cutoff) - F.col("last")).alias("gap_seconds"),
    ).filter(F.col("gap_seconds") > max_gap)


def status_durations(raw: DataFrame, max_duration: int = HOUR) -> DataFrame:
    """Compute the seconds spent on and off per sensor and day.

    A state lasts until the sensor's next state, capped at ``max_duration`` seconds, and is split at midnight.
    """
    start = F.col("second")
    end = F.col("end")
    day = F.col("day")
    daily_intervals = (
        with_next_within(to_states(raw), "sensor_id", [], max_duration)
        .withColumn("end", F.coalesce("next.second", start + max_duration))
        .withColumn(
            "day",
            F.explode(F.sequence(period_index(start, DAY), period_index(end - 1, DAY))),
        )
    )
    seconds = F.least(end, (day + 1) * DAY) - F.greatest(start, day * DAY)
    return daily_intervals.groupBy(
        "sensor_id", F.date_from_unix_date(day.cast("int")).alias("reading_date")
    ).agg(
        F.sum(F.when(F.col("is_on"), seconds).otherwise(0)).alias("on_seconds"),
        F.sum(F.when(F.col("is_on"), 0).otherwise(seconds)).alias("off_seconds"),
    )


def detect_spikes(
    raw: DataFrame,
    lookback: int = 2 * HOUR,
    threshold: float = 15.0,
    min_points: int = 3,
) -> DataFrame:
    """Find points more than ``threshold`` degrees above their sensor's maximum in the preceding ``lookback`` seconds.

    A spike is an early warning even below the anomaly threshold. The ``baseline_`` columns summarize
    the trailing window, which must contain at least ``min_points`` points.
    """
    points = with_trailing_stats(to_points(raw), "sensor_id", "temperature", lookback)
    is_spike = (F.col("trailing_count") >= min_points) & (
        F.col("temperature") - F.col("trailing_max") > threshold
    )
    return points.filter(is_spike).select(
        "sensor_id",
        from_seconds(F.col("second")).alias("reading_time"),
        "temperature",
        F.col("trailing_count").alias("baseline_points"),
        F.col("trailing_max").alias("baseline_max_c"),
        F.col("trailing_mean").alias("baseline_mean_c"),
    )


def resample_hourly(raw: DataFrame, max_gap: int = 3 * HOUR) -> DataFrame:
    """Resample normal temperatures hourly, interpolating linearly between points at most ``max_gap`` seconds apart.

    Each point is exploded into the whole hours up to the next point, so no empty time grid is materialized.
    """
    points = with_next_within(
        to_points(filter_normal_readings(raw)), "sensor_id", ["temperature"], max_gap
    )
    second = F.col("second")
    temperature = F.col("temperature")
    next_point = F.col("next")
    first_hour = period_index(second + HOUR - 1, HOUR)
    last_hour = period_index(F.coalesce(next_point["second"] - 1, second), HOUR)
    hours = points.filter(first_hour <= last_hour).withColumn(
        "hour", F.explode(F.sequence(first_hour, last_hour))
    )

    grid_second = F.col("hour") * HOUR
    weight = (grid_second - second) / (next_point["second"] - second)
    celsius = F.when(grid_second == second, temperature).otherwise(
        temperature + (next_point["temperature"] - temperature) * weight
    )
    return hours.select(
        "sensor_id",
        from_seconds(grid_second).alias("grid_time"),
        celsius.alias("temperature_c"),
        to_fahrenheit(celsius).alias("temperature_f"),
        (grid_second != second).alias("interpolated"),
    )
