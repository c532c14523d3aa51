"""Reports on sensor faults, not oven faults. The ETL loads these readings unchanged, so only these reports flag them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnbook.functions.clock import DAY, to_seconds
from kilnbook.functions.temperature import is_anomaly, is_normal
from kilnbook.functions.text import folded
from kilnbook.operators.readings import filter_timestamped_readings, switch_state
from kilnbook.operators.skew import aggregate_small_groups
from kilnbook.session import checkpointed


def find_clock_faults(raw: DataFrame, max_delay_days: int = 30) -> DataFrame:
    """Find sensors and runs with timestamps after the run's end, or too old to be late-arriving data.

    A run cannot contain events after its date, so ``ahead_by_at_least`` is a lower bound on clock skew in seconds.
    """
    seconds_after_run = (
        to_seconds(F.col("reading_time")) - (F.unix_date("ds").cast("long") + 1) * DAY
    )
    run_stats = (
        raw.dropna(subset=["sensor_id", "reading_time"])
        .groupBy("sensor_id", "ds")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(seconds_after_run >= 0).alias("ahead_readings"),
            F.max(F.when(seconds_after_run >= 0, seconds_after_run)).alias(
                "ahead_by_at_least"
            ),
            F.count_if(seconds_after_run < -(max_delay_days + 1) * DAY).alias(
                "reset_readings"
            ),
        )
    )
    return run_stats.filter(F.col("ahead_readings") + F.col("reset_readings") > 0)


def find_conflicting_readings(raw: DataFrame) -> DataFrame:
    """Find conflicting readings for the same sensor and second, as when two devices share an id.

    If ``straddles_limit`` is true, a normal reading is loaded for a second that also had an anomaly.
    """
    keys = ["sensor_id", "reading_time"]
    state = switch_state(F.col("status"))
    aggregations = (
        F.count("*").alias("readings"),
        F.min("temperature").alias("min_c"),
        F.max("temperature").alias("max_c"),
        (~F.bool_and(state).eqNullSafe(F.bool_or(state))).alias("on_and_off"),
    )
    stats = aggregate_small_groups(
        filter_timestamped_readings(raw),
        keys,
        lambda df: df.groupBy(*keys).agg(*aggregations),
    )
    min_c, max_c = F.col("min_c"), F.col("max_c")
    conflicts = stats.filter((min_c < max_c) | F.col("on_and_off"))
    return conflicts.withColumn("straddles_limit", is_normal(min_c) & is_anomaly(max_c))


def find_id_variants(raw: DataFrame) -> DataFrame:
    """Find ids that differ from a more common id only by case or surrounding spaces, splitting a sensor's history."""
    id_counts = checkpointed(
        raw.dropna(subset=["sensor_id"])
        .groupBy("sensor_id")
        .agg(F.count("*").alias("readings"))
        .withColumn("folded", folded(F.col("sensor_id")))
    )
    canonical_ids = id_counts.groupBy("folded").agg(
        F.min_by("sensor_id", F.struct(-F.col("readings"), "sensor_id")).alias(
            "usual_id"
        ),
        F.max("readings").alias("usual_readings"),
    )
    return (
        id_counts.join(canonical_ids, "folded")
        .filter(F.col("sensor_id") != F.col("usual_id"))
        .drop("folded")
    )
