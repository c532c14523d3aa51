"""Detects and backfills run dates that were skipped, failed or changed after loading."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnbook.functions.checks import first_matching_reason
from kilnbook.functions.temperature import is_normal
from kilnbook.operators.readings import has_long_sensor_id, get_run_dates
from kilnbook.plans.sensors.etl import SensorFolders, sensor_etl
from kilnbook.sources.tables import Table, ensure_table


def verify_loads(raw: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the expected row count, loaded row count and load ``state`` for each run date in ``raw``.

    A load is ``complete``, ``missing`` or ``different``. Both sides are aggregated to a count and a sum
    of row hashes before the join, which detects a single changed value without shuffling any readings.
    """
    is_expected = is_normal(F.col("temperature")) & ~has_long_sensor_id()
    expected = raw.groupBy("ds").agg(
        F.count_if(is_expected).alias("due_rows"),
        F.sum(F.when(is_expected, _row_hash("temperature"))).alias("due_sum"),
    )
    loaded = readings.groupBy("ds").agg(
        F.count("*").alias("loaded_rows"),
        F.sum(_row_hash("temperature_c")).alias("loaded_sum"),
    )
    state = first_matching_reason(
        complete=(F.col("due_rows") == F.col("loaded_rows"))
        & F.col("due_sum").eqNullSafe(F.col("loaded_sum")),
        missing=F.col("loaded_rows") == 0,
        different=F.lit(True),
    )
    comparison = expected.join(loaded, "ds", "left").fillna({"loaded_rows": 0})
    return comparison.select("ds", "due_rows", "loaded_rows", state.alias("state"))


def _row_hash(celsius_column: str) -> Column:
    """Hash a reading at the table's 32-bit precision. Null and empty ids match, as CSV turns empty ids into null."""
    sensor_id = F.coalesce("sensor_id", F.lit(""))
    return F.xxhash64(
        sensor_id, "reading_time", F.col(celsius_column).cast("float")
    ).cast("decimal(28, 0)")


def backfill_incomplete_loads(
    raw: DataFrame, folders: SensorFolders, table: Table, now: datetime | None = None
) -> list[date]:
    """Run the ETL for dates with incomplete loads and return those dates. Dates absent from ``raw`` are untouched."""
    loads = verify_loads(raw, ensure_table(table).read())
    run_dates = get_run_dates(loads.filter(F.col("state") != "complete"))
    if run_dates:
        sensor_etl(raw, folders, table, run_dates, now)
    return run_dates
