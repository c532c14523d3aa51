"""Reports and estimates on the raw sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from kilnbook.operators.readings import get_latest_run_date, get_run_dates
from kilnbook.plans.sensors import calibration, faults, reports, series, sketches
from kilnbook.queries.sql_parts import (
    ANOMALY_SQL,
    MEASURED_SQL,
    NORMAL_SQL,
    TIMESTAMPED_SQL,
)
from kilnbook.session import new_work_folder
from kilnbook.sources.datasets import read_dataset

_POINTS_SQL = f"""
SELECT sensor_id, reading_time, max(temperature) AS temperature FROM sensor_raw WHERE {TIMESTAMPED_SQL} GROUP BY ALL
"""
_STATES_SQL = """
SELECT sensor_id, reading_time, min(lower(trim(status, ' '))) AS state,
       max(temperature) FILTER (isfinite(temperature)) AS temperature
FROM sensor_raw
WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL AND lower(trim(status, ' ')) IN ('on', 'off') GROUP BY ALL
"""
_SENSOR_TIME_WINDOW_SQL = "(PARTITION BY sensor_id ORDER BY reading_time)"


def sensor_run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normal, anomalous, unreadable, late and duplicate rows per run date, and flag missed runs."""
    return reports.reconcile_runs(read_dataset(spark, data_dir, "sensor_raw"))


RUN_RECONCILIATION_SQL = f"""
WITH calendar AS (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS day FROM sensor_raw)
SELECT day AS ds, count(r.ds) AS raw_rows, count(*) FILTER ({NORMAL_SQL}) AS normal_rows,
       count(*) FILTER ({ANOMALY_SQL}) AS anomaly_rows,
       count(r.ds) FILTER (isfinite(temperature) IS NOT TRUE) AS unreadable_rows,
       count(*) FILTER (reading_time::DATE < day) AS late_rows,
       count(*) FILTER (reading_time::DATE > day) AS ahead_rows,
       count(r.ds) - count(reading_time) AS untimed_rows,
       count(*) - count(DISTINCT (sensor_id, reading_time, temperature, status)) AS repeated_rows,
       count(r.ds) = 0 AS missed
FROM calendar LEFT JOIN sensor_raw r ON r.ds = day GROUP BY day
"""


def sensor_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays in days, with the cumulative share of readings delivered."""
    return reports.delivery_delays(read_dataset(spark, data_dir, "sensor_raw"))


DELIVERY_DELAYS_SQL = """
SELECT days_late, count(*) AS readings, count(DISTINCT sensor_id) AS sensors, share_delivered
FROM (
    SELECT sensor_id, (ds - reading_time::DATE)::INT AS days_late,
           cume_dist() OVER (ORDER BY ds - reading_time::DATE) AS share_delivered
    FROM sensor_raw WHERE reading_time IS NOT NULL
)
GROUP BY ALL
"""


def sensor_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's metrics per run date with those from seven days earlier."""
    return reports.compare_with_earlier_run(read_dataset(spark, data_dir, "sensor_raw"))


WEEK_OVER_WEEK_SQL = f"""
WITH runs AS (
    SELECT sensor_id, ds, count(*) AS readings, count(*) FILTER (temperature >= 100) AS anomalies,
           avg(temperature) FILTER (temperature < 100) AS mean_c
    FROM sensor_raw WHERE {MEASURED_SQL} GROUP BY ALL
)
SELECT r.*, p.readings AS prior_readings, p.anomalies AS prior_anomalies, p.mean_c AS prior_mean_c
FROM runs r LEFT JOIN runs p ON p.sensor_id = r.sensor_id AND p.ds = r.ds - 7
"""


def sensor_top_overheating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sensors by anomaly count per run date, to prioritise maintenance."""
    return reports.top_overheating(read_dataset(spark, data_dir, "sensor_raw"))


TOP_OVERHEATING_SQL = f"""
SELECT ds, (row_number() OVER (PARTITION BY ds ORDER BY count(*) DESC, max(temperature) DESC, sensor_id))::INT AS place,
       sensor_id, count(*) AS anomalies, max(temperature) AS peak_c
FROM sensor_raw WHERE {MEASURED_SQL} AND temperature >= 100 GROUP BY ds, sensor_id QUALIFY place <= 10
"""


def sensor_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and sensors that each anomaly threshold from 20 to 150 degrees would affect."""
    return reports.sweep_limits(read_dataset(spark, data_dir, "sensor_raw"))


LIMIT_SWEEP_SQL = f"""
WITH finite AS (SELECT temperature FROM sensor_raw WHERE isfinite(temperature)),
sensors AS (
    SELECT min(temperature) AS low, max(temperature) AS high FROM sensor_raw WHERE {MEASURED_SQL} GROUP BY sensor_id
)
SELECT degrees::INT AS limit_c,
       (SELECT count(*) FROM finite WHERE temperature < degrees) AS kept_rows,
       (SELECT count(*) FROM finite WHERE temperature >= degrees) AS dropped_rows,
       (SELECT count(*) FROM sensors WHERE high >= degrees) AS sensors_affected,
       (SELECT count(*) FROM sensors WHERE low >= degrees) AS sensors_silenced
FROM generate_series(20, 150, 5) limits(degrees)
"""


def sensor_overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's overheating episodes, with start, end, peak temperature and recovery time."""
    return series.find_overheat_episodes(read_dataset(spark, data_dir, "sensor_raw"))


OVERHEAT_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, lag(temperature) OVER w >= 100 AND lag(reading_time) OVER w >= reading_time - INTERVAL 2 HOUR AS goes_on,
           lead(reading_time) OVER w AS next_time, lead(temperature) OVER w AS next_temperature
    FROM ({_POINTS_SQL}) WINDOW w AS {_SENSOR_TIME_WINDOW_SQL}
),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER {_SENSOR_TIME_WINDOW_SQL} AS episode
    FROM marked WHERE temperature >= 100
)
SELECT sensor_id, min(reading_time) AS started_at, max(reading_time) AS ended_at, count(*) AS points,
       max(temperature) AS peak_c,
       max(next_time) FILTER (next_temperature < 100 AND next_time <= reading_time + INTERVAL 2 HOUR) AS recovered_at
FROM numbered GROUP BY sensor_id, episode
"""


def sensor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a day in each sensor's readings."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    return series.find_reporting_gaps(raw, get_latest_run_date(raw))


REPORTING_GAPS_SQL = f"""
SELECT *, date_diff('second', silent_from, coalesce(resumed_at, (SELECT max(ds) + 1 FROM sensor_raw))) AS gap_seconds
FROM (
    SELECT sensor_id, reading_time AS silent_from, lead(reading_time) OVER {_SENSOR_TIME_WINDOW_SQL} AS resumed_at
    FROM sensor_raw WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL
)
WHERE gap_seconds > 86400
"""


def sensor_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's on and off durations per day."""
    return series.status_durations(read_dataset(spark, data_dir, "sensor_raw"))


STATUS_DURATIONS_SQL = f"""
WITH spans AS (
    SELECT *, least(lead(reading_time) OVER {_SENSOR_TIME_WINDOW_SQL}, reading_time + INTERVAL 1 HOUR) AS until,
           (reading_time::DATE + 1)::TIMESTAMP AS midnight
    FROM ({_STATES_SQL})
),
pieces AS (
    SELECT sensor_id, state, reading_time::DATE AS reading_date,
           date_diff('second', reading_time, least(until, midnight)) AS seconds FROM spans
    UNION ALL
    SELECT sensor_id, state, midnight::DATE, date_diff('second', midnight, until) FROM spans WHERE until > midnight
)
SELECT sensor_id, reading_date, coalesce(sum(seconds) FILTER (state = 'on'), 0)::BIGINT AS on_seconds,
       coalesce(sum(seconds) FILTER (state = 'off'), 0)::BIGINT AS off_seconds
FROM pieces GROUP BY ALL
"""


def sensor_work_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interval in which an oven was on, with its peak temperature and switch-off time."""
    return series.find_work_cycles(read_dataset(spark, data_dir, "sensor_raw"))


WORK_CYCLES_SQL = f"""
WITH marked AS (
    SELECT *, lag(state) OVER w = 'on' AND lag(reading_time) OVER w >= reading_time - INTERVAL 3 HOUR AS goes_on,
           lead(reading_time) OVER w AS next_time, lead(state) OVER w AS next_state
    FROM ({_STATES_SQL}) WINDOW w AS {_SENSOR_TIME_WINDOW_SQL}
),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER {_SENSOR_TIME_WINDOW_SQL} AS shift FROM marked WHERE state = 'on'
)
SELECT sensor_id, min(reading_time) AS started_at, max(reading_time) AS ended_at, count(*) AS points,
       max(temperature) AS peak_c,
       max(next_time) FILTER (next_state = 'off' AND next_time <= reading_time + INTERVAL 3 HOUR) AS switched_off_at
FROM numbered GROUP BY sensor_id, shift
"""


def sensor_stuck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of five or more consecutive data points with an identical temperature."""
    return series.find_stuck_values(read_dataset(spark, data_dir, "sensor_raw"))


STUCK_VALUES_SQL = f"""
SELECT sensor_id, min(reading_time) AS started_at, max(reading_time) AS ended_at, count(*) AS points, temperature
FROM (
    SELECT *, row_number() OVER {_SENSOR_TIME_WINDOW_SQL}
              - row_number() OVER (PARTITION BY sensor_id, temperature ORDER BY reading_time) AS stretch
    FROM ({_POINTS_SQL})
)
GROUP BY sensor_id, temperature, stretch HAVING count(*) >= 5
"""


def sensor_sudden_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data points more than 15 degrees above the sensor's maximum over the preceding two hours."""
    return series.detect_spikes(read_dataset(spark, data_dir, "sensor_raw"))


SUDDEN_SPIKES_SQL = f"""
SELECT *, count(*) OVER w AS baseline_points, max(temperature) OVER w AS baseline_max_c,
       avg(temperature) OVER w AS baseline_mean_c
FROM ({_POINTS_SQL})
WINDOW w AS (
    PARTITION BY sensor_id ORDER BY reading_time RANGE BETWEEN INTERVAL 2 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING
)
QUALIFY baseline_points >= 3 AND temperature - baseline_max_c > 15
"""


def sensor_resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's normal temperatures hourly, interpolating across gaps of up to three hours."""
    return series.resample_hourly(read_dataset(spark, data_dir, "sensor_raw"))


HOURLY_GRID_SQL = f"""
WITH points AS (
    SELECT sensor_id, reading_time AS time, max(temperature) AS degrees
    FROM sensor_raw WHERE {TIMESTAMPED_SQL} AND temperature < 100 GROUP BY ALL
),
grid AS (SELECT DISTINCT sensor_id, date_trunc('hour', time) + to_hours(unnest([0, 1, 2, 3])) AS grid_time FROM points),
filled AS (
    SELECT g.sensor_id, grid_time, b.time < grid_time AS interpolated,
           CASE WHEN b.time = grid_time THEN b.degrees
                ELSE b.degrees + (a.degrees - b.degrees) * epoch(grid_time - b.time) / epoch(a.time - b.time)
           END AS celsius
    FROM grid g
    ASOF JOIN points b ON b.sensor_id = g.sensor_id AND grid_time >= b.time
    ASOF JOIN points a ON a.sensor_id = g.sensor_id AND grid_time <= a.time
    WHERE epoch(a.time - b.time) <= 10800
)
SELECT sensor_id, grid_time, celsius AS temperature_c, celsius * 9 / 5 + 32 AS temperature_f, interpolated FROM filled
"""


def sensor_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs in which a sensor's clock was ahead or had been reset."""
    return faults.find_clock_faults(read_dataset(spark, data_dir, "sensor_raw"))


CLOCK_FAULTS_SQL = """
SELECT sensor_id, ds, count(*) AS readings, count(*) FILTER (reading_time::DATE > ds) AS ahead_readings,
       max(date_diff('second', ds + 1, reading_time)) FILTER (reading_time::DATE > ds) AS ahead_by_at_least,
       count(*) FILTER (ds - reading_time::DATE > 30) AS reset_readings
FROM sensor_raw WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL
GROUP BY sensor_id, ds HAVING ahead_readings + reset_readings > 0
"""


def sensor_conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the timestamps at which a sensor reported different temperatures, or both on and off."""
    return faults.find_conflicting_readings(read_dataset(spark, data_dir, "sensor_raw"))


CONFLICTING_READINGS_SQL = f"""
SELECT sensor_id, reading_time, count(*) AS readings, min(temperature) AS min_c, max(temperature) AS max_c,
       count(DISTINCT state) FILTER (state IN ('on', 'off')) = 2 AS on_and_off,
       count(DISTINCT temperature < 100) = 2 AS straddles_limit
FROM (SELECT *, lower(trim(status, ' ')) AS state FROM sensor_raw WHERE {TIMESTAMPED_SQL})
GROUP BY sensor_id, reading_time HAVING count(DISTINCT temperature) > 1 OR on_and_off
"""


def sensor_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor ids that differ from a more frequent id only by case or leading and trailing spaces."""
    return faults.find_id_variants(read_dataset(spark, data_dir, "sensor_raw"))


ID_VARIANTS_SQL = """
SELECT *, first(sensor_id) OVER w AS usual_id, first(readings) OVER w AS usual_readings
FROM (SELECT sensor_id, count(*) AS readings FROM sensor_raw WHERE sensor_id IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY upper(trim(sensor_id, ' ')) ORDER BY readings DESC, sensor_id)
QUALIFY sensor_id <> usual_id
"""


def sensor_drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's drift as the regression slope of its median temperature per run date."""
    return calibration.estimate_drift_trend(read_dataset(spark, data_dir, "sensor_raw"))


DRIFT_TREND_SQL = f"""
SELECT sensor_id, count(*) AS run_dates, avg(middle) AS level_c,
       regr_slope(middle, ds - DATE '1970-01-01') AS slope_c_per_day
FROM (
    SELECT sensor_id, ds, median(temperature) AS middle
    FROM sensor_raw WHERE {MEASURED_SQL} AND temperature < 100 GROUP BY ALL
)
GROUP BY sensor_id HAVING count(*) >= 3
"""


def sensor_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sensor's time series into segments of stable temperature."""
    return calibration.detect_level_shifts(read_dataset(spark, data_dir, "sensor_raw"))


def sensor_clipped_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's normal range after removing outliers by sigma clipping."""
    return calibration.sigma_clipped_limits(read_dataset(spark, data_dir, "sensor_raw"))


def sensor_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's approximate median, 95th and 99th percentile temperatures."""
    return sketches.temperature_quantiles(read_dataset(spark, data_dir, "sensor_raw"))


def sensor_approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per run date, and estimate distinct sensors and readings per day and week from the sketches."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    return sketches.estimate_active_counts(
        sketches.store_activity_sketches(
            raw, new_work_folder(spark), get_run_dates(raw)
        )
    )


def sensor_approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters (sensors that sent more than one percent of a run's rows) with approximate counts."""
    return sketches.find_heavy_hitters(read_dataset(spark, data_dir, "sensor_raw"))
