"""Limits the size of the readings table by rolling up expired readings into hourly aggregates per sensor."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilnbook.functions.clock import (
    HOUR,
    from_seconds,
    period_index,
    to_seconds,
    wall_clock_time,
)
from kilnbook.functions.temperature import is_finite
from kilnbook.session import checkpointed
from kilnbook.sources.folder_table import FileTable, partition_by_day
from kilnbook.sources.tables import LoadLedger, Table, delete_readings

_HOURLY_SCHEMA = "sensor_id string, hour timestamp_ntz, readings long, measured long, min_c float, max_c float, sum_c double"


def hourly_table(spark: SparkSession, path: str) -> FileTable:
    """Return the hourly per-sensor rollup table. It stores sums, not means, so late readings can be merged in."""
    return FileTable(
        spark, path, StructType.fromDDL(_HOURLY_SCHEMA), partition_by_day("hour")
    )


def get_hourly_stats(rollup_table: FileTable) -> DataFrame:
    """Return the reading count and the min, max and mean of finite temperatures per sensor and hour."""
    return (
        rollup_table.read()
        .withColumn("mean_c", F.try_divide("sum_c", "measured"))
        .drop("sum_c", "measured")
    )


def roll_up_expired_readings(
    table: Table, rollup_table: FileTable, cutoff: datetime
) -> None:
    """Merge readings before ``cutoff`` into ``rollup_table``, then delete them. Rows with no timestamp are kept.

    The processed ids are committed with the aggregates. If a run was interrupted before deleting them, those ids are
    deleted first, so readings that have arrived since are neither lost nor double-counted.
    """

    def apply_pending_deletes() -> LoadLedger:
        ledger = LoadLedger(
            rollup_table, f"{rollup_table.path}/_counted", "id long, ds date"
        )
        if not ledger.read().isEmpty():
            delete_readings(ledger.read(), table)
            ledger.clear()
        return ledger

    ledger = apply_pending_deletes()
    is_expired = F.col("reading_time") < wall_clock_time(cutoff)
    expired = checkpointed(
        table.read().filter(is_expired).drop("temperature_f", "created_at")
    )
    new_stats = _to_hourly_stats(expired)
    if partitions := rollup_table.partitions_of(new_stats):
        ledger.record(expired)
        combiners = {
            "readings": F.sum,
            "measured": F.sum,
            "min_c": F.min,
            "max_c": F.max,
            "sum_c": F.sum,
        }
        grouped = (
            rollup_table.read(partitions)
            .unionByName(new_stats)
            .groupBy("sensor_id", "hour")
        )
        merged = grouped.agg(
            *(combine(name).alias(name) for name, combine in combiners.items())
        )
        rollup_table.replace_partitions(
            merged, partitions, ledger.marks, gather=len(partitions) > 1
        )
        apply_pending_deletes()


def _to_hourly_stats(readings: DataFrame) -> DataFrame:
    is_measured = is_finite(F.col("temperature_c"))
    celsius = F.when(is_measured, F.col("temperature_c"))
    return readings.select(
        "sensor_id",
        from_seconds(
            HOUR * period_index(to_seconds(F.col("reading_time")), HOUR)
        ).alias("hour"),
        F.lit(1).alias("readings"),
        is_measured.cast("int").alias("measured"),
        *(celsius.alias(name) for name in ("min_c", "max_c", "sum_c")),
    )
