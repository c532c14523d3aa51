"""Fit per-sensor temperature baselines for warm-up, steady state and cool-down, and score readings against them.

A single fixed threshold misses a low-temperature oven running forty degrees too hot, and raises false alarms for
an oven that normally operates just below it. Instead, each reading is assigned a cycle position: the time since
the oven was switched on or off or, in steady state, the hour of day. Quantiles per sensor and position estimate
the expected temperature and its spread, so no labels are needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnbook.functions.checks import first_matching_reason
from kilnbook.functions.clock import MINUTE, period_index, to_seconds
from kilnbook.functions.temperature import is_finite
from kilnbook.operators.readings import switch_state
from kilnbook.operators.skew import skew_aware_join, find_hot_keys, split_join
from kilnbook.operators.tuning import repartition_small_input
from kilnbook.session import checkpointed, stored
from kilnbook.sources.folder_table import FileTable, overwrite_table

# Cycles are bucketed into 10-minute steps until steady state. A gap longer than IDLE_MINUTES starts a new cycle.
STEP_MINUTES = 10
STEADY_STATE_STEP = 9
IDLE_MINUTES = 190
UNKNOWN_STEP = -1

# Minimum number of readings required to fit a sensor's profile for a step.
MIN_READINGS = 5
MIN_SPREAD_C = 1.5

# Faults raise the temperature, so only the lower half of the distribution is used. For normally
# distributed values, the first quantile is one standard deviation below the median.
_QUANTILES = [0.16, 0.25, 0.5]
_QUANTILE_ACCURACY = 1_000
_CYCLE_POSITION_KEYS = ["is_on", "step"]
_SENSOR_WEEK_KEYS = ["_week", "sensor_id", "slice"]
_MINUTES_PER_DAY = 24 * 60
_SLICE_MINUTES = 7 * _MINUTES_PER_DAY

# Above this row count, readings are materialised as Parquet, which is much faster to re-read than a checkpoint.
_MOST_CHECKPOINTED = 1_000_000


def with_cycle_position(raw_readings: DataFrame) -> DataFrame:
    """Add ``is_on`` and ``step``. Steps from ``STEADY_STATE_STEP`` onwards encode the hour of day.

    Readings with a null sensor ID or timestamp get ``UNKNOWN_STEP``. The rest are joined to the sessions of their
    sensor and week on a hashed key, which sorts much faster than an ID, then filtered to the matching session by
    sensor ID and time.
    """
    readings = raw_readings.withColumn(
        "minute", period_index(to_seconds(F.col("reading_time")), MINUTE)
    )
    sensor_id = F.col("sensor_id")
    minute = F.col("minute")
    session = F.col("_stretch")
    week_key = F.when(
        sensor_id.isNotNull() & minute.isNotNull(),
        _week_hash(period_index(minute, _SLICE_MINUTES)),
    )
    hot_keys = find_hot_keys(readings.withColumn("_week", week_key), ["_week"])
    weekly_sessions = stored(_sessionise_by_week(_build_state_intervals(readings)))

    in_session = minute.between(session["first"], session["last"]) & (
        sensor_id == F.col("_sensor")
    )
    elapsed_steps = F.floor((minute - session["switch"]) / STEP_MINUTES)
    hour_of_day = F.pmod(F.floor(minute / 60), F.lit(24))
    step = F.when(
        elapsed_steps >= STEADY_STATE_STEP, STEADY_STATE_STEP + hour_of_day
    ).otherwise(elapsed_steps)
    return (
        split_join(
            repartition_small_input(readings).withColumn("_week", week_key),
            weekly_sessions,
            ["_week"],
            "left",
            hot_keys,
        )
        .withColumn(
            "_stretch",
            F.explode_outer(
                F.try_element_at("_days", period_index(minute, _MINUTES_PER_DAY))
            ),
        )
        .filter(F.col("_week").isNull() | in_session)
        .select(*raw_readings.columns, "_stretch.is_on", step.alias("step"))
        .fillna({"is_on": True, "step": UNKNOWN_STEP})
    )


def _week_hash(week_index: Column) -> Column:
    return F.xxhash64("sensor_id", week_index)


def _build_state_intervals(readings: DataFrame) -> DataFrame:
    """Build ``is_on`` state intervals from ``minute`` to ``until``, partitioned by sensor and week.

    Minutes are packed into bitmasks and shuffled as one row per hour. An hour containing an off minute expands to one
    row per reported minute; any other hour stays a single row, since it cannot contain a state transition. A step
    depends only on the surrounding hours, so each weekly ``slice`` includes only that overlap from adjacent weeks.
    """
    state, minute_bit, hour_start, minute_offset, reported_mask, on_mask = map(
        F.col, ("state", "bit", "start", "past", "reported", "on")
    )
    on_bits, off_bits = (
        F.bit_or(F.when(condition, minute_bit).otherwise(0))
        for condition in (state, ~state)
    )
    first_slice = period_index(hour_start - IDLE_MINUTES, _SLICE_MINUTES)
    last_slice = period_index(
        hour_start + 59 + 2 * IDLE_MINUTES + STEADY_STATE_STEP * STEP_MINUTES,
        _SLICE_MINUTES,
    )
    first_offset = F.bit_count(reported_mask.bitwiseAND(-reported_mask) - 1)
    last_offset = F.length(F.bin(reported_mask)) - 1
    is_always_on = on_mask == reported_mask
    return (
        readings.dropna(subset=["sensor_id", "reading_time"])
        .withColumns(
            {
                "state": switch_state(F.col("status")),
                "bit": F.expr("shiftleft(1L, int(pmod(minute, 60)))"),
            }
        )
        .groupBy("sensor_id", (60 * period_index(F.col("minute"), 60)).alias("start"))
        .agg(
            F.bit_or(minute_bit).alias("reported"),
            on_bits.bitwiseOR(F.bit_or(minute_bit) - off_bits).alias("on"),
        )
        .withColumn("slice", F.explode(F.sequence(first_slice, last_slice)))
        .withColumn("_week", _week_hash(F.col("slice")))
        .repartition("_week")
        .withColumn(
            "past",
            F.explode(
                F.sequence(
                    first_offset,
                    F.when(is_always_on, first_offset).otherwise(last_offset),
                )
            ),
        )
        .filter(F.bit_get(reported_mask, minute_offset) == 1)
        .select(
            *_SENSOR_WEEK_KEYS,
            (hour_start + minute_offset).alias("minute"),
            (
                hour_start + F.when(is_always_on, last_offset).otherwise(minute_offset)
            ).alias("until"),
            (F.bit_get(on_mask, minute_offset) == 1).alias("is_on"),
        )
    )


def _sessionise_by_week(intervals: DataFrame) -> DataFrame:
    """Return one row per sensor and week, with a map from each day to its sessions.

    A session covers the minutes ``first`` to ``last`` following a ``switch``. An isolated off reading between on
    readings is treated as status noise rather than a transition. A sensor's sessions do not overlap, so their count
    per day is bounded by the number of minutes in a day.
    """
    week_window = Window.partitionBy(*_SENSOR_WEEK_KEYS).orderBy("minute")
    lag_lead_columns = {
        "earlier": F.lag("until", 2).over(week_window),
        "previous": F.lag("until").over(week_window),
        "following": F.lead("minute").over(week_window),
        "had_been_on": F.lag("is_on", 2).over(week_window),
        "was_on": F.lag("is_on").over(week_window),
        "will_be_on": F.lead("is_on").over(week_window),
    }
    prev2_end, prev_end, next_start, prev2_on, prev_on, next_on = map(
        F.col, lag_lead_columns
    )
    minute, interval_end, is_on, is_session_start = map(
        F.col, ("minute", "until", "is_on", "is_switch")
    )
    debounced_on = F.when(
        prev_on & next_on & (next_start - prev_end <= IDLE_MINUTES), True
    ).otherwise(is_on)
    prev_debounced_on = F.when(
        prev2_on & is_on & (minute - prev2_end <= IDLE_MINUTES), True
    ).otherwise(prev_on)
    is_same_session = (prev_debounced_on == debounced_on) & (
        minute - prev_end <= IDLE_MINUTES
    )

    session_end = F.coalesce(
        F.lead(F.when(is_session_start, prev_end).otherwise(interval_end)).over(
            week_window
        ),
        interval_end,
    )
    slice_start = F.col("slice") * _SLICE_MINUTES
    bounds = {
        "first": F.greatest(minute, slice_start),
        "last": F.least(session_end, slice_start + _SLICE_MINUTES - 1),
    }
    days = F.sequence(
        *(period_index(F.col(bound), _MINUTES_PER_DAY) for bound in bounds)
    )
    return (
        intervals.withColumns(lag_lead_columns)
        .withColumns(
            {"is_on": debounced_on, "is_switch": ~is_same_session.eqNullSafe(True)}
        )
        .filter(is_session_start | next_start.isNull())
        .withColumns(bounds)
        .filter(is_session_start & (F.col("first") <= F.col("last")))
        .withColumn("day", F.explode(days))
        .groupBy(*_SENSOR_WEEK_KEYS, "day")
        .agg(
            F.collect_list(F.struct(*bounds, minute.alias("switch"), is_on)).alias(
                "stretches"
            )
        )
        .groupBy(*_SENSOR_WEEK_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "stretches"))).alias(
                "_days"
            )
        )
        .select("_week", F.col("sensor_id").alias("_sensor"), "_days")
    )


def fit_profiles(positioned_readings: DataFrame) -> DataFrame:
    """Fit the expected range and spread per sensor and cycle position. Rows with a null sensor ID are plant-wide.

    To keep frequent overheating from contaminating the baseline, the spread is clamped to between one and two times
    the sensor's median spread, and the expected temperature is capped at two spreads above the lower quartile.

    The reading that marks a state transition is sometimes lost, which makes the computed step lag by one. To allow
    for this, each step's range spans its own expected temperature and that of the next step.
    """
    valid_readings = positioned_readings.filter(
        is_finite(F.col("temperature")) & (F.col("step") != UNKNOWN_STEP)
    )
    quantiles = F.percentile_approx(
        "temperature", _QUANTILES, _QUANTILE_ACCURACY
    ).alias("quantiles")
    sensor_stats = valid_readings.groupBy("sensor_id", *_CYCLE_POSITION_KEYS).agg(
        quantiles, F.count("*").alias("readings")
    )
    plant_stats = valid_readings.groupBy(*_CYCLE_POSITION_KEYS).agg(quantiles)
    all_stats = sensor_stats.filter(F.col("readings") >= MIN_READINGS).unionByName(
        plant_stats, allowMissingColumns=True
    )

    p16, p25, median = (F.col("quantiles")[i] for i in range(len(_QUANTILES)))
    median_spread = F.median(median - p16).over(Window.partitionBy("sensor_id"))
    next_expected = F.lead("expected_c").over(
        Window.partitionBy("sensor_id", "is_on").orderBy("step")
    )
    return (
        all_stats.withColumn(
            "spread_c",
            F.greatest(
                F.least(median - p16, 2 * median_spread),
                median_spread,
                F.lit(MIN_SPREAD_C),
            ),
        )
        .withColumn("expected_c", F.least(median, p25 + 2 * F.col("spread_c")))
        .withColumns(
            {
                "low_c": F.least("expected_c", next_expected),
                "high_c": F.greatest("expected_c", next_expected),
            }
        )
        .drop("quantiles", "readings")
    )


def score_readings(
    positioned_readings: DataFrame, profiles: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Add ``phase``, ``expected_c`` and ``anomaly_score``, the distance outside the expected range in units of spread.

    ``is_anomaly`` is true if the score exceeds ``threshold``. Readings without a finite temperature are also flagged,
    with a null score. If a sensor has too few readings at a cycle position, scoring falls back to its whole-cycle
    profile. Unseen sensors fall back to the plant-wide profile.
    """
    profiles = profiles.unionByName(_build_fallback_profiles(profiles))
    profile_struct = F.struct("expected_c", "low_c", "high_c", "spread_c")
    has_sensor_id = F.col("sensor_id").isNotNull()
    position_key = _encode_cycle_position(*map(F.col, _CYCLE_POSITION_KEYS))
    fallback_key = _encode_cycle_position(*_unknown_position_columns())

    # A cycle has at most 67 positions, which bounds the size of both the per-sensor map and the plant-wide broadcast.
    profile_map = F.map_from_entries(
        F.collect_list(F.struct(position_key, profile_struct))
    )
    sensor_profiles = (
        profiles.filter(has_sensor_id)
        .groupBy("sensor_id")
        .agg(profile_map.alias("own"))
    )
    plant_profiles = F.broadcast(
        profiles.filter(~has_sensor_id).select(
            *_CYCLE_POSITION_KEYS, profile_struct.alias("plant")
        )
    )
    joined = skew_aware_join(
        positioned_readings, sensor_profiles.hint("shuffle_hash"), ["sensor_id"], "left"
    ).join(plant_profiles, _CYCLE_POSITION_KEYS, "left")

    temperature = F.col("temperature")
    baseline = F.coalesce(
        F.try_element_at("own", position_key),
        F.try_element_at("own", fallback_key),
        "plant",
    )
    deviation = F.greatest(
        temperature - F.col("usual.high_c"),
        F.col("usual.low_c") - temperature,
        F.lit(0.0),
    )
    score = F.when(is_finite(temperature), deviation / F.col("usual.spread_c"))
    return joined.withColumn("usual", baseline).select(
        *positioned_readings.drop(*_CYCLE_POSITION_KEYS).columns,
        _phase().alias("phase"),
        "usual.expected_c",
        score.alias("anomaly_score"),
        (~is_finite(temperature) | (score > threshold)).alias("is_anomaly"),
    )


def detect_anomalies(
    raw_readings: DataFrame, folder: str, threshold: float = 4.0
) -> DataFrame:
    """Fit profiles on ``raw_readings``, save them to ``folder`` for later runs, and score every reading."""
    positioned_readings = _checkpoint_cycle_positions(raw_readings)
    return score_readings(
        positioned_readings,
        overwrite_table(fit_profiles(positioned_readings), folder).read(),
        threshold,
    )


def score_later_run(
    raw_readings: DataFrame, folder: str, threshold: float = 4.0
) -> DataFrame:
    """Score new readings against the profiles that :func:`detect_anomalies` stored in ``folder``."""
    profiles = FileTable(raw_readings.sparkSession, folder).read()
    return score_readings(
        _checkpoint_cycle_positions(raw_readings), profiles, threshold
    )


def _checkpoint_cycle_positions(raw_readings: DataFrame) -> DataFrame:
    """Materialise readings with their cycle positions for reuse. A checkpoint also preserves quantile merge order."""
    materialise = stored if raw_readings.count() > _MOST_CHECKPOINTED else checkpointed
    return materialise(with_cycle_position(raw_readings))


def _build_fallback_profiles(profiles: DataFrame) -> DataFrame:
    """Build profiles for readings with an unknown cycle position, using the expected range of the whole cycle."""
    return profiles.groupBy("sensor_id").agg(
        *_unknown_position_columns(),
        F.median("spread_c").alias("spread_c"),
        F.median("expected_c").alias("expected_c"),
        F.min("low_c").alias("low_c"),
        F.max("high_c").alias("high_c"),
    )


def _unknown_position_columns() -> list[Column]:
    return [F.lit(True).alias("is_on"), F.lit(UNKNOWN_STEP).cast("long").alias("step")]


def _encode_cycle_position(is_on: Column, step: Column) -> Column:
    return 2 * step + is_on.cast("long")


def _phase() -> Column:
    step = F.col("step")
    return first_matching_reason(
        unknown=step == UNKNOWN_STEP,
        cool_down=~F.col("is_on"),
        warm_up=step < STEADY_STATE_STEP,
        work=F.lit(True),
    )
