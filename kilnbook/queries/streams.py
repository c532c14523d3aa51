"""Streaming jobs that run until all available files in the data directory have been processed."""

from pyspark.sql import DataFrame, SparkSession

from kilnbook.queries.rehearsal import NOW, create_customers_copy
from kilnbook.queries.sql_parts import (
    VALIDATED_REQUESTS_SQL,
    FAHRENHEIT_SQL,
    VALID_ID_LENGTH_SQL,
    NOW_SQL,
    PARSED_JSON_SQL,
    SCORE_AND_GRADE_SQL,
    STORED_TEMPERATURES_SQL,
    TIMESTAMPED_SQL,
)
from kilnbook.session import new_work_folder
from kilnbook.sources.datasets import stream_dataset
from kilnbook.streaming import credit, sensors


def sensor_stream_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest normal readings from JSON files as they arrive and return the target table."""
    return sensors.load_new_files(
        stream_dataset(spark, data_dir, "sensor_files"), new_work_folder(spark)
    ).read()


READINGS_OF_CURRENT_FILES_SQL = f"""
WITH {PARSED_JSON_SQL}
SELECT file_path, ds, sensor_id, reading_time, {STORED_TEMPERATURES_SQL}
FROM json_elements JOIN json_writes USING (file_id) WHERE is_current AND temperature < 100 AND {VALID_ID_LENGTH_SQL}
"""


def sensor_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate normal readings that arrive on time and return the output."""
    return sensors.deduplicate_readings(
        stream_dataset(spark, data_dir, "sensor_raw"), new_work_folder(spark)
    ).read()


DISTINCT_ON_TIME_READINGS_SQL = f"""
SELECT DISTINCT sensor_id, reading_time, temperature, {FAHRENHEIT_SQL} AS temperature_f
FROM sensor_raw WHERE {TIMESTAMPED_SQL} AND temperature < 100 AND ds - reading_time::DATE BETWEEN -1 AND 2
"""


def sensor_stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plant metrics over one-hour windows sliding every 15 minutes and return the stored results."""
    return sensors.plant_windows(
        stream_dataset(spark, data_dir, "sensor_raw"), new_work_folder(spark)
    ).read()


SLIDING_WINDOWS_SQL = """
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
       count(*) FILTER (temperature >= 100) AS anomalies, max(temperature) AS max_c,
       avg(temperature) FILTER (temperature < 100) AS mean_normal_c
FROM (
    SELECT temperature,
           time_bucket(INTERVAL 15 MINUTE, reading_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM sensor_raw WHERE reading_time IS NOT NULL AND isfinite(temperature)
)
GROUP BY window_start
"""


def sensor_stream_overheat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per burst of anomalous readings and return the stored alerts."""
    return sensors.overheat_alerts(
        stream_dataset(spark, data_dir, "sensor_raw"), new_work_folder(spark)
    ).read()


OVERHEAT_ALERTS_SQL = f"""
WITH marked AS (
    SELECT *, lag(reading_time) OVER (PARTITION BY sensor_id ORDER BY reading_time)
              >= reading_time - INTERVAL 30 MINUTE AS goes_on
    FROM sensor_raw WHERE {TIMESTAMPED_SQL} AND temperature >= 100
),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY sensor_id ORDER BY reading_time) AS burst
    FROM marked
)
SELECT sensor_id, min(reading_time) AS started_at, max(reading_time) AS ended_at, count(*) AS anomalies,
       max(temperature) AS peak_c
FROM numbered GROUP BY sensor_id, burst HAVING count(*) >= 3
"""


def sensor_stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest reading and status of each sensor and return the state table."""
    return sensors.sensor_board(
        stream_dataset(spark, data_dir, "sensor_raw"), new_work_folder(spark)
    ).read()


SENSOR_BOARD_SQL = f"""
SELECT sensor_id, reading_time AS last_time, temperature, temperature >= 100 AS overheated,
       max(reading_time) FILTER (temperature >= 100) OVER (PARTITION BY sensor_id) AS last_anomaly_time,
       count(*) OVER (PARTITION BY sensor_id) AS readings
FROM sensor_raw WHERE {TIMESTAMPED_SQL}
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY reading_time DESC, temperature DESC) = 1
"""


def credit_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score requests as they arrive and return the stored responses."""
    return credit.score_requests(
        stream_dataset(spark, data_dir, "score_requests"), new_work_folder(spark)
    ).read()


RESPONSES_TO_VALID_REQUESTS_SQL = f"""
SELECT request_id, sent_at, user_id, income, loan_amt, {SCORE_AND_GRADE_SQL}
FROM ({VALIDATED_REQUESTS_SQL}) WHERE errors IS NULL
"""


def credit_stream_upsert_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from the stream of scoring responses and return the updated table."""
    work_dir = new_work_folder(spark)
    table = create_customers_copy(spark, data_dir, f"{work_dir}/customers")
    return credit.upsert_scores(
        stream_dataset(spark, data_dir, "score_responses"), table, work_dir, NOW
    ).read()


UPSERTED_CUSTOMERS_SQL = f"""
SELECT user_id, income, loan_amt, coalesce(r.credit_score, c.credit_score) AS credit_score,
       coalesce(r.grade, c.grade) AS grade, coalesce(created_at, {NOW_SQL}) AS created_at
FROM credit_customers c FULL JOIN (
    SELECT * FROM score_responses WHERE length(user_id) <= 50 AND credit_score IS NOT NULL AND grade IN ('A', 'B', 'C')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY scored_at DESC, response_id DESC) = 1
) r USING (user_id)
"""


def credit_stream_match_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request and response streams and return whether each request got a response within five minutes."""
    requests, responses = (
        stream_dataset(spark, data_dir, name)
        for name in ("score_requests", "score_responses")
    )
    return (
        credit.match_responses(requests, responses, new_work_folder(spark))
        .read()
        .drop("scored_at")
    )


REQUEST_OUTCOMES_SQL = """
SELECT q.request_id, batch_id, sent_at, response_id,
       (epoch_us(scored_at) - epoch_us(sent_at)) // 1000000 AS wait_seconds, response_id IS NULL AS timed_out
FROM score_requests q
LEFT JOIN score_responses r ON r.request_id = q.request_id AND scored_at BETWEEN sent_at AND sent_at + INTERVAL 5 MINUTE
QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY scored_at, response_id) = 1
"""
