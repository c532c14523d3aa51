"""Queries that train machine learning models on the data directory. The tests evaluate them on held-out rows."""

from pyspark.sql import DataFrame, SparkSession

from kilnbook.models.anomalies import detect_anomalies
from kilnbook.models.clusters import cluster_sensors
from kilnbook.models.default_risk import (
    compare_with_formula,
    split_train_test_by_time,
    train_default_model,
)
from kilnbook.models.forecast import backtest_forecast
from kilnbook.models.overheat_risk import predict_overheating
from kilnbook.models.scorecard import refresh_with_scorecard
from kilnbook.queries.rehearsal import create_customers_copy
from kilnbook.session import new_work_folder
from kilnbook.sources.datasets import read_dataset


def sensor_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading against its sensor's baseline for that stage of warm-up, operation or cool-down."""
    return detect_anomalies(
        read_dataset(spark, data_dir, "sensor_raw"), new_work_folder(spark)
    )


def sensor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the sensors into four clusters by thermal behaviour."""
    return cluster_sensors(read_dataset(spark, data_dir, "sensor_raw"))


def sensor_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an out-of-sample forecast against each sensor's hourly means for the last three days."""
    return backtest_forecast(read_dataset(spark, data_dir, "sensor_raw"))


def sensor_overheat_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of overheating for each sensor and run in the last week, based on earlier runs."""
    return predict_overheating(read_dataset(spark, data_dir, "sensor_raw"))


def credit_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a default risk model, and return its predictions for the last four weeks of loans."""
    return train_default_model(
        read_dataset(spark, data_dir, "loan_outcomes"), new_work_folder(spark)
    )


def credit_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default rates on recent loans under the scoring formula and a trained model, at equal approval rates."""
    loans = read_dataset(spark, data_dir, "loan_outcomes")
    model_dir = new_work_folder(spark)
    train_default_model(loans, model_dir)
    _, test_loans = split_train_test_by_time(loans)
    return compare_with_formula(test_loans, model_dir)


def credit_scorecard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unscored customers with a scorecard fitted to historical loans, and return their new scores."""
    work_dir = new_work_folder(spark)
    table = create_customers_copy(spark, data_dir, f"{work_dir}/customers")
    return refresh_with_scorecard(
        read_dataset(spark, data_dir, "loan_outcomes"), table, work_dir
    )
