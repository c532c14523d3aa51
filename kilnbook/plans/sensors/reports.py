"""Run-level reports on delivered data and anomalous sensors.

Each report aggregates first, so its window functions process one row per date, delay or limit, never raw readings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnbook.functions.temperature import is_anomaly, is_finite, is_normal
from kilnbook.operators.readings import filter_measured_readings
from kilnbook.operators.sequences import fill_missing_dates
from kilnbook.operators.skew import aggregate_small_groups


def reconcile_runs(raw: DataFrame) -> DataFrame:
    """Count raw readings by category to account for the rows that the ETL drops.

    Returns one row per calendar date from the first run to the last, flagged ``missed`` if no data was
    delivered. Normal, anomalous and unreadable rows sum to ``raw_rows``. Late, ahead and
    untimed rows compare event time with the run date, and ``repeated_rows`` counts exact
    duplicates within the run.
    """
    temperature = F.col("temperature")
    event_date = F.col("reading_time").cast("date")
    run_date = F.col("ds")
    categories = {
        "raw_rows": F.lit(True),
        "normal_rows": is_normal(temperature),
        "anomaly_rows": is_anomaly(temperature),
        "unreadable_rows": ~is_finite(temperature),
        "late_rows": event_date < run_date,
        "ahead_rows": event_date > run_date,
        "untimed_rows": event_date.isNull(),
    }
    counts = {
        name: F.when(condition, F.col("count")).otherwise(0)
        for name, condition in categories.items()
    }
    counts["repeated_rows"] = F.col("count") - 1
    # Exclude temperature: Spark normalises floating-point grouping keys, which would cause a second shuffle.
    keys = raw.drop("temperature").columns
    distinct_rows = aggregate_small_groups(
        raw, keys, lambda df: df.groupBy(*raw.columns).count()
    )
    run_stats = distinct_rows.groupBy("ds").agg(
        *(F.sum(count).alias(name) for name, count in counts.items())
    )
    is_missed = F.col("absent")
    return fill_missing_dates(run_stats, [], "ds").select(
        "ds",
        *(F.when(is_missed, 0).otherwise(F.col(name)).alias(name) for name in counts),
        is_missed.alias("missed"),
    )


def delivery_delays(raw: DataFrame) -> DataFrame:
    """Count readings and sensors by delivery delay in days. The delay is negative if a sensor's clock is ahead.

    ``share_delivered`` is the cumulative fraction of timestamped readings delivered within each delay. It shows
    how long to wait before treating a day as complete, and what a streaming lateness threshold would exclude.
    """
    days_late = F.datediff("ds", F.col("reading_time").cast("date")).alias("days_late")
    delays = (
        raw.dropna(subset=["reading_time"])
        .groupBy(days_late)
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("sensor_id").alias("sensors"),
        )
    )
    running_window = Window.orderBy("days_late")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return delays.withColumn(
        "share_delivered",
        F.sum("readings").over(running_window) / F.sum("readings").over(total_window),
    )


def compare_with_earlier_run(raw: DataFrame, lag_days: int = 7) -> DataFrame:
    """Return each sensor's per-run metrics alongside those from exactly ``lag_days`` days earlier.

    Ovens follow a weekly shift pattern, so the default compares the same weekday. ``mean_c`` covers normal
    readings only. The ``prior_`` columns are null if the sensor had no run on that exact date.
    """
    temperature = F.col("temperature")
    metrics = {
        "readings": F.count("*"),
        "anomalies": F.count_if(is_anomaly(temperature)),
        "mean_c": F.avg(F.when(is_normal(temperature), temperature)),
    }
    run_stats = (
        filter_measured_readings(raw)
        .groupBy("sensor_id", "ds")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    lag_window = (
        Window.partitionBy("sensor_id")
        .orderBy("day")
        .rangeBetween(-lag_days, -lag_days)
    )
    prior_metrics = {f"prior_{name}": F.max(name).over(lag_window) for name in metrics}
    return (
        run_stats.withColumn("day", F.unix_date("ds"))
        .withColumns(prior_metrics)
        .drop("day")
    )


def top_overheating(raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` sensors by anomaly count in each run, to prioritise maintenance.

    Ties are broken by higher peak temperature, then lower id. Spark applies the ``top_n`` limit in each
    task before the final ranking, so no single task receives all of a run's sensors.
    """
    anomalies = filter_measured_readings(raw).filter(is_anomaly(F.col("temperature")))
    sensor_stats = anomalies.groupBy("ds", "sensor_id").agg(
        F.count("*").alias("anomalies"), F.max("temperature").alias("peak_c")
    )
    rank_window = Window.partitionBy("ds").orderBy(
        F.desc("anomalies"), F.desc("peak_c"), "sensor_id"
    )
    ranked = sensor_stats.select(
        "ds",
        F.row_number().over(rank_window).alias("place"),
        "sensor_id",
        "anomalies",
        "peak_c",
    )
    return ranked.filter(F.col("place") <= top_n)


def sweep_limits(
    raw: DataFrame, min_limit: int = 20, max_limit: int = 150, step: int = 5
) -> DataFrame:
    """Count the readings and sensors affected by each candidate anomaly limit in a single pass.

    Each reading is bucketed by the highest limit that drops it. A sensor loses some readings up to its
    highest bucket and all readings up to its lowest, so cumulative sums give the counts for every limit.
    """
    underflow_bucket = min_limit - step
    whole_degrees = F.floor(
        F.least(F.greatest("temperature", F.lit(underflow_bucket)), F.lit(max_limit))
    )
    limit = (whole_degrees - F.pmod(whole_degrees - min_limit, F.lit(step))).cast("int")
    histogram = (
        raw.filter(is_finite(F.col("temperature")))
        .groupBy("sensor_id", limit.alias("limit_c"))
        .count()
    )

    sensor_window = Window.partitionBy("sensor_id")
    has_sensor_id = F.col("sensor_id").isNotNull()
    flagged_buckets = histogram.select(
        "limit_c",
        "count",
        (has_sensor_id & (F.col("limit_c") == F.max("limit_c").over(sensor_window)))
        .cast("long")
        .alias("hottest"),
        (has_sensor_id & (F.col("limit_c") == F.min("limit_c").over(sensor_window)))
        .cast("long")
        .alias("coldest"),
    )
    limits = raw.sparkSession.range(underflow_bucket, max_limit + 1, step, 1).select(
        F.col("id").cast("int").alias("limit_c")
    )
    totals = (
        flagged_buckets.unionByName(limits, allowMissingColumns=True)
        .groupBy("limit_c")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("count", "hottest", "coldest")
            )
        )
    )
    below_window = Window.orderBy("limit_c").rowsBetween(Window.unboundedPreceding, -1)
    at_or_above_window = Window.orderBy("limit_c").rowsBetween(
        0, Window.unboundedFollowing
    )
    return totals.select(
        "limit_c",
        F.sum("count").over(below_window).alias("kept_rows"),
        F.sum("count").over(at_or_above_window).alias("dropped_rows"),
        F.sum("hottest").over(at_or_above_window).alias("sensors_affected"),
        F.sum("coldest").over(at_or_above_window).alias("sensors_silenced"),
    ).filter(F.col("limit_c") >= min_limit)
