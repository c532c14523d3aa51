"""Forecasts each sensor's hourly temperature from its daily seasonality and recent level."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnbook.functions.clock import HOUR, from_seconds, period_index, to_seconds
from kilnbook.operators.readings import (
    filter_normal_readings,
    filter_timestamped_readings,
    get_latest_run_date,
)

# An oven reading below room temperature indicates a sensor fault.
MIN_PLAUSIBLE_C = 20.0

_HOURS_PER_DAY = 24


def _hourly_means(readings: DataFrame) -> DataFrame:
    hour = period_index(to_seconds(F.col("reading_time")), HOUR).alias("hour")
    hourly_df = readings.groupBy("sensor_id", hour).agg(
        F.avg("temperature").alias("mean"), F.count("*").alias("readings")
    )
    return hourly_df.withColumn("hour_of_day", F.pmod("hour", F.lit(_HOURS_PER_DAY)))


def fit_daily_seasonality(
    readings: DataFrame, half_life_days: float = 2.0
) -> DataFrame:
    """Fit one model per sensor: ``by_hour`` forecasts, an ``other_hours`` fallback and the ``baseline_c`` mean.

    Median polish, which is robust to outliers, decomposes hourly means into an hour-of-day effect and a daily
    offset. Offsets are exponentially weighted by recency, so the forecast tracks drift and level shifts.
    Readings are pre-aggregated by hour, so each sensor contributes at most 24 rows per day to its partition.
    """
    sensor_window = Window.partitionBy("sensor_id")
    mean = F.col("mean")
    hourly_df = (
        _hourly_means(readings)
        .repartition("sensor_id")
        .withColumn("day", F.floor(F.col("hour") / _HOURS_PER_DAY))
        .withColumn(
            "usual", F.median(mean).over(Window.partitionBy("sensor_id", "hour_of_day"))
        )
        .withColumn(
            "offset",
            F.median(mean - F.col("usual")).over(
                Window.partitionBy("sensor_id", "day")
            ),
        )
        .withColumn(
            "weight",
            F.pow(
                0.5, (F.max("day").over(sensor_window) - F.col("day")) / half_life_days
            ),
        )
    )
    sum_exprs = {
        "weighted_offset": F.col("offset") * F.col("weight"),
        "weight": F.col("weight"),
        "degrees": mean * F.col("readings"),
        "readings": F.col("readings"),
    }
    seasonality_df = hourly_df.groupBy("sensor_id", "hour_of_day").agg(
        F.median(mean - F.col("offset")).alias("usual"),
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    models = seasonality_df.groupBy("sensor_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour_of_day", "usual"))).alias(
            "by_hour"
        ),
        F.median("usual").alias("other_hours"),
        (F.sum("weighted_offset") / F.sum("weight")).alias("level"),
        (F.sum("degrees") / F.sum("readings")).alias("baseline_c"),
    )
    return models.select(
        "sensor_id",
        F.transform_values(
            "by_hour", lambda _, seasonal: seasonal + F.col("level")
        ).alias("by_hour"),
        (F.col("other_hours") + F.col("level")).alias("other_hours"),
        "baseline_c",
    )


def backtest_forecast(raw_df: DataFrame, test_days: int = 3) -> DataFrame:
    """Backtest hourly forecasts over the last ``test_days``, training on data both measured and ingested earlier.

    Returns ``actual_c`` and ``forecast_c`` for each hour with readings from a sensor seen in training.
    ``baseline_c`` is the sensor's training mean, the naive baseline that a useful forecast must beat.
    """
    cutoff_date = F.lit(
        (get_latest_run_date(raw_df) or date.max) - timedelta(days=test_days - 1)
    )
    valid_df = filter_normal_readings(filter_timestamped_readings(raw_df)).filter(
        F.col("temperature") >= MIN_PLAUSIBLE_C
    )
    is_test = F.col("reading_time") >= cutoff_date.cast("timestamp_ntz")
    models = fit_daily_seasonality(
        valid_df.filter(~is_test & (F.col("ds") < cutoff_date))
    )
    return (
        _hourly_means(valid_df.filter(is_test))
        .join(models, "sensor_id")
        .select(
            "sensor_id",
            from_seconds(F.col("hour") * HOUR).alias("hour_start"),
            F.col("mean").alias("actual_c"),
            "baseline_c",
            F.coalesce(F.try_element_at("by_hour", "hour_of_day"), "other_hours").alias(
                "forecast_c"
            ),
        )
    )
