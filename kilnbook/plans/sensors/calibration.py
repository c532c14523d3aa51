"""Per-sensor temperature baselines: normal range, drift and level shifts."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnbook.operators.readings import filter_measured_readings, filter_normal_readings
from kilnbook.operators.skew import (
    skew_aware_join,
    exact_medians,
    find_hot_keys,
    split_join,
)
from kilnbook.session import checkpointed

# Differences below this are ignored as floating-point noise.
_TOLERANCE = 1e-6

# Maximum number of distinct temperatures per sensor to sigma-clip in a single task.
MOST_VALUES_IN_TASK = 100_000

_CLIPPED_STATS_SCHEMA = "sensor_id string, readings long, kept long, rounds int, mean_c double, deviation double"
_SEGMENTS_SCHEMA = (
    "sensor_id string, first_ds date, last_ds date, run_dates long, level_c double"
)


def _run_medians(raw: DataFrame) -> DataFrame:
    return exact_medians(
        filter_normal_readings(filter_measured_readings(raw)),
        ["sensor_id", "ds"],
        "temperature",
    )


def estimate_drift_trend(raw: DataFrame, min_run_dates: int = 3) -> DataFrame:
    """Estimate each sensor's baseline drift rate for recalibration planning.

    A run's baseline is the exact median of its normal readings. ``level_c`` is the mean
    of these medians and ``slope_c_per_day`` is their least-squares slope, with all runs weighted
    equally.
    """
    trends = (
        _run_medians(raw)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("run_dates"),
            F.avg("median").alias("level_c"),
            F.regr_slope("median", F.unix_date("ds")).alias("slope_c_per_day"),
        )
    )
    return trends.where(F.col("run_dates") >= min_run_dates)


def detect_level_shifts(
    raw: DataFrame, min_shift: float = 5.0, min_segment_size: int = 3
) -> DataFrame:
    """Split each sensor's per-run medians into stable segments using binary segmentation.

    Each split minimises squared error with at least ``min_segment_size`` values on each side, and is
    accepted only if the two means differ by more than ``min_shift``. A series has one value per
    run date regardless of reading volume, so it is small enough to segment in a single task.
    """
    sorted_medians = F.sort_array(F.collect_list(F.struct("ds", "median")))
    series = _run_medians(raw).groupBy("sensor_id").agg(sorted_medians.alias("runs"))

    def segment_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                (
                    sensor_id,
                    run_dates[start],
                    run_dates[end - 1],
                    end - start,
                    medians[start:end].mean(),
                )
                for sensor_id, run_dates, medians in batch.itertuples(index=False)
                for start, end in _find_stable_segments(
                    medians, min_shift, min_segment_size
                )
            )

    return series.select("sensor_id", "runs.ds", "runs.median").mapInPandas(
        segment_batches, _SEGMENTS_SCHEMA
    )


def _find_stable_segments(
    values: np.ndarray, min_shift: float, min_segment_size: int
) -> Iterator[tuple[int, int]]:
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        split = _find_best_split(values[start:end], min_shift, min_segment_size)
        if split is None:
            yield start, end
        else:
            pending += [(start + split, end), (start, start + split)]


def _find_best_split(
    values: np.ndarray, min_shift: float, min_segment_size: int
) -> int | None:
    """Return the first split index that maximises explained variance, if its mean shift exceeds ``min_shift``."""
    size = len(values)
    splits = np.arange(min_segment_size, size - min_segment_size + 1)
    if not len(splits):
        return None
    cusum = np.cumsum(values - values.mean())[splits - 1]
    mean_shifts = cusum * size / (splits * (size - splits))
    gains = cusum * mean_shifts
    best_idx = np.argmax(gains >= gains.max() - _TOLERANCE)
    return (
        int(splits[best_idx])
        if abs(mean_shifts[best_idx]) > min_shift + _TOLERANCE
        else None
    )


def sigma_clipped_limits(
    raw: DataFrame, sigmas: float = 3.0, max_passes: int = 10, min_readings: int = 20
) -> DataFrame:
    """Estimate each sensor's normal range by iterative clipping at ``sigmas`` standard deviations from the mean.

    Readings are first counted per distinct temperature. A typical sensor's histogram is clipped
    in a single task; high-cardinality sensors are clipped with distributed aggregations.
    """
    counts = checkpointed(
        filter_measured_readings(raw).groupBy("sensor_id", "temperature").count()
    )
    cardinalities = counts.groupBy("sensor_id").count()
    large_sensors = checkpointed(
        cardinalities.where(F.col("count") > MOST_VALUES_IN_TASK).select("sensor_id")
    )
    if large_sensors.isEmpty():
        clipped = _sigma_clip_in_pandas(counts, sigmas, max_passes)
    else:
        small_histograms, large_histograms = (
            skew_aware_join(counts, large_sensors, ["sensor_id"], how)
            for how in ("left_anti", "left_semi")
        )
        distributed_stats = _sigma_clip_distributed(
            checkpointed(large_histograms), sigmas, max_passes
        )
        clipped = _sigma_clip_in_pandas(
            small_histograms, sigmas, max_passes
        ).unionByName(distributed_stats)
    mean = F.col("mean_c")
    margin = sigmas * F.col("deviation")
    limits = clipped.withColumns(
        {"low_c": mean - margin, "high_c": mean + margin}
    ).drop("deviation")
    return limits.where(F.col("readings") >= min_readings)


def _sigma_clip_in_pandas(
    counts: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    clip = partial(_sigma_clip, sigmas=sigmas, max_passes=max_passes)

    def clip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                (sensor_id, *clip(*histogram))
                for sensor_id, *histogram in batch.itertuples(index=False)
            )

    histograms = counts.groupBy("sensor_id").agg(
        F.collect_list(F.struct("temperature", "count")).alias("cells")
    )
    return histograms.select(
        "sensor_id", "cells.temperature", "cells.count"
    ).mapInPandas(clip_batches, _CLIPPED_STATS_SCHEMA)


def _sigma_clip(
    values: np.ndarray, counts: np.ndarray, sigmas: float, max_passes: int
) -> tuple[int, int, int, float, float]:
    total_count, passes = counts.sum(), 0
    while True:
        mean = np.average(values, weights=counts)
        stddev = np.sqrt(np.average((values - mean) ** 2, weights=counts))
        is_outlier = np.abs(values - mean) > sigmas * stddev + _TOLERANCE
        if passes == max_passes or not is_outlier.any():
            return total_count, counts.sum(), passes, mean, stddev
        values = values[~is_outlier]
        counts = counts[~is_outlier]
        passes = passes + 1


def _sigma_clip_distributed(
    counts: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    """Run the :func:`_sigma_clip` algorithm for sensors whose values span multiple partitions."""
    join_by_sensor = partial(
        split_join,
        keys=["sensor_id"],
        how="inner",
        is_hot=find_hot_keys(counts, ["sensor_id"]),
    )
    value = F.col("temperature")
    weight = F.col("count")
    mean = F.col("mean_c")
    state_columns = ["sensor_id", "readings", "rounds", "low", "high", "before"]
    state = counts.groupBy("sensor_id").agg(F.sum(weight).alias("readings"))
    state = state.withColumns(
        {
            "rounds": F.lit(0),
            "low": F.lit(float("-inf")),
            "high": F.lit(float("inf")),
            "kept": F.col("readings"),
        }
    )
    for completed_passes in range(max_passes + 1):
        bounds = state.withColumn("before", F.col("kept")).select(*state_columns)
        inliers = join_by_sensor(counts, bounds).where(
            value.between(F.col("low"), F.col("high"))
        )
        means = inliers.groupBy("sensor_id").agg(
            (F.sum(value * weight) / F.sum(weight)).alias("mean_c")
        )
        stddev = F.sqrt(F.sum((value - mean) ** 2 * weight) / F.sum(weight))
        margin = sigmas * F.col("deviation") + _TOLERANCE
        was_clipped = F.col("kept") < F.col("before")
        state = checkpointed(
            join_by_sensor(inliers, means)
            .groupBy(*state_columns, "mean_c")
            .agg(F.sum(weight).alias("kept"), stddev.alias("deviation"))
            .withColumn("rounds", F.col("rounds") + was_clipped.cast("int"))
            .withColumns(
                {
                    "low": F.greatest("low", mean - margin),
                    "high": F.least("high", mean + margin),
                }
            )
        )
        if completed_passes and state.where(was_clipped).isEmpty():
            break
    return state.drop("low", "high", "before")
