"""Approximate metrics from fixed-size sketches, for cases where an exact result would shuffle every reading."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnbook.operators.readings import filter_measured_readings
from kilnbook.operators.skew import frequent_items
from kilnbook.sources.tables import overwrite_run_date

# Relative rank error of 1/2,000.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50_c": 0.5, "p95_c": 0.95, "p99_c": 0.99}

# 2^14 registers: 16 KB per sketch and a standard error of 0.8 percent.
_DISTINCT_PRECISION = 14


def temperature_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate each sensor's median and upper percentile temperatures. Each is an observed value, not interpolated."""
    estimates = F.percentile_approx(
        "temperature", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    sensors = (
        filter_measured_readings(raw)
        .groupBy("sensor_id")
        .agg(F.count("*").alias("readings"), estimates.alias("estimates"))
    )
    quantile_columns = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return sensors.select("sensor_id", "readings", *quantile_columns)


def store_activity_sketches(
    raw: DataFrame, folder: str, run_dates: Iterable[date]
) -> DataFrame:
    """Write one row per run date with HLL sketches of its distinct sensors and readings; return all stored rows."""
    sketches = (
        raw.dropna(subset=["sensor_id", "reading_time"])
        .groupBy("ds")
        .agg(
            F.count("*").alias("raw_rows"),
            # Hash first, because the sketch would skip an empty sensor id.
            F.hll_sketch_agg(F.xxhash64("sensor_id"), _DISTINCT_PRECISION).alias(
                "sensors"
            ),
            F.hll_sketch_agg(
                F.xxhash64("sensor_id", "reading_time"), _DISTINCT_PRECISION
            ).alias("readings"),
        )
    )
    return overwrite_run_date(sketches, folder, run_dates, gather=False).read()


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors per run date, and distinct sensors and readings per trailing week, from sketches."""
    exploded = sketches.withColumn(
        "week_end", F.explode(F.sequence("ds", F.date_add("ds", 6)))
    )
    is_last_day = F.col("ds") == F.col("week_end")
    weeks = exploded.groupBy("week_end").agg(
        F.max(F.when(is_last_day, F.col("raw_rows"))).alias("raw_rows"),
        F.max(F.when(is_last_day, F.hll_sketch_estimate("sensors"))).alias(
            "day_sensors"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("week_sensors"),
        F.hll_sketch_estimate(F.hll_union_agg("readings")).alias("week_readings"),
    )
    return weeks.filter(F.col("raw_rows").isNotNull()).withColumnRenamed(
        "week_end", "ds"
    )


def find_heavy_hitters(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all sensors with more than ``share`` of a run's rows, and none with less than half that share.

    The cutoff is midway between the two bounds, and the estimation error is less than a sixth of ``share``.
    """
    runs = frequent_items(
        raw.dropna(subset=["sensor_id"]),
        F.col("sensor_id"),
        most=int(2 / share),
        per=["ds"],
    )
    sensors = runs.select(
        "ds",
        F.col("rows").alias("run_rows"),
        F.inline("top").alias("sensor_id", "estimated_rows"),
    )
    heavy_hitters = sensors.filter(
        F.col("estimated_rows") >= 0.75 * share * F.col("run_rows")
    )
    return heavy_hitters.select("ds", "sensor_id", "run_rows", "estimated_rows")
