"""Helpers for safe, reproducible dry runs of jobs: a fixed timestamp and working copies of the tables."""

from datetime import datetime

from pyspark.sql import SparkSession

from kilnbook.sources.database import Database
from kilnbook.sources.datasets import read_dataset
from kilnbook.sources.tables import (
    Table,
    get_customers_table,
    ensure_table,
    get_readings_table,
)

# Queries use a fixed timestamp so that their results are reproducible.
NOW = datetime(2026, 3, 30)


def create_readings_copy(
    spark: SparkSession, data_dir: str, location: str, database: Database | None = None
) -> Table:
    """Create a readings table seeded from ``sensor_readings``. The copied rows have no run date."""
    table = ensure_table(get_readings_table(spark, location, database))
    table.append(read_dataset(spark, data_dir, "sensor_readings"))
    return table


def create_customers_copy(
    spark: SparkSession, data_dir: str, location: str, database: Database | None = None
) -> Table:
    """Create a customers table seeded from ``credit_customers``."""
    table = ensure_table(get_customers_table(spark, location, database))
    table.append(read_dataset(spark, data_dir, "credit_customers"))
    return table
