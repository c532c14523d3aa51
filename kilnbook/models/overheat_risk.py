"""Predicts from a sensor's earlier runs whether it will report overheating in its next one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnbook.functions.temperature import ANOMALY_LIMIT, is_anomaly, is_normal
from kilnbook.models.classifier import add_probability, fit_classifier
from kilnbook.operators.readings import filter_measured_readings, get_latest_run_date
from kilnbook.session import checkpointed

# Exponential decay scale of the proximity feature, in degrees below the anomaly limit.
_PROXIMITY_SCALE = 8.0

_FEATURES = (
    "ln((earlier_overheated + 1) / (earlier_runs - earlier_overheated + 2))",
    "coalesce(recent_share, 0)",
    "coalesce(recent_nearness, 0)",
    "earlier_runs = 0",
)


def predict_overheating(raw_df: DataFrame, test_days: int = 7) -> DataFrame:
    """Train on all but the last ``test_days`` and predict overheating per sensor and run in the holdout period.

    ``probability`` is the predicted probability of an anomaly in the run, and ``overheated`` is the actual
    label. The features capture the sensor's historical overheating rate and its recent proximity to the
    anomaly limit.
    """
    features_df = checkpointed(_build_history_features(raw_df))
    is_test = (
        F.datediff(F.lit(get_latest_run_date(raw_df)).cast("date"), "ds") < test_days
    )
    model = fit_classifier(features_df.filter(~is_test), _FEATURES, "overheated")
    return add_probability(features_df.filter(is_test), model).select(
        "sensor_id", "ds", "overheated", "probability"
    )


def _build_history_features(raw_df: DataFrame) -> DataFrame:
    """Build one feature row per sensor and run. Window frames exclude the current run to prevent target leakage."""
    temperature = F.col("temperature")
    proximity = F.when(
        is_normal(temperature), F.exp((temperature - ANOMALY_LIMIT) / _PROXIMITY_SCALE)
    ).otherwise(1.0)
    runs = (
        filter_measured_readings(raw_df)
        .groupBy("sensor_id", "ds")
        .agg(
            F.bool_or(is_anomaly(temperature)).alias("overheated"),
            F.avg(proximity).alias("nearness"),
        )
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("ds")
    history_window = sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = sensor_window.rowsBetween(-3, -1)
    return runs.select(
        "sensor_id",
        "ds",
        "overheated",
        F.count("*").over(history_window).alias("earlier_runs"),
        F.count_if("overheated").over(history_window).alias("earlier_overheated"),
        F.avg(F.col("overheated").cast("int"))
        .over(recent_window)
        .alias("recent_share"),
        F.avg("nearness").over(recent_window).alias("recent_nearness"),
    )
