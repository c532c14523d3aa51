"""Jobs that move sensor readings between files and tables.

The SQL omits generated ids and database insert timestamps, because any unique or non-null values are valid.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnbook.functions.clock import FILE_TIME_FORMAT, wall_clock_time
from kilnbook.operators.readings import (
    filter_normal_readings,
    get_latest_run_date,
    get_run_dates,
)
from kilnbook.plans.sensors import etl, intake, publishing, repair, retention, upkeep
from kilnbook.queries.rehearsal import NOW, create_readings_copy
from kilnbook.queries.sql_parts import (
    FAHRENHEIT_SQL,
    VALID_ID_LENGTH_SQL,
    NORMAL_SQL,
    NOW_SQL,
    PARSED_JSON_SQL,
    STORED_TEMPERATURES_SQL,
    TIMESTAMPED_SQL,
)
from kilnbook.session import new_work_folder
from kilnbook.sources.database import embedded_database
from kilnbook.sources.datasets import read_dataset
from kilnbook.sources.tables import (
    overwrite_run_date,
    read_run_date,
    get_readings_table,
)

RAW_COLUMNS = ("ds", "sensor_id", "reading_time", "temperature", "status")


def sensor_etl_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every run date into a new readings table via JSON landing and CSV staging, and return the table."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    work_dir = new_work_folder(spark)
    table = get_readings_table(spark, f"{work_dir}/readings")
    etl.sensor_etl(
        raw, etl.SensorFolders.under(work_dir), table, get_run_dates(raw), NOW
    )
    return table.read()


LOADED_THROUGH_FILES_SQL = f"""
SELECT nullif(sensor_id, '') AS sensor_id, reading_time, {STORED_TEMPERATURES_SQL}, ds
FROM sensor_raw WHERE {NORMAL_SQL} AND {VALID_ID_LENGTH_SQL}
"""
LOADED_BY_DAILY_JOB_SQL = f"SELECT * EXCLUDE (ds), {NOW_SQL} AS created_at, ds FROM ({LOADED_THROUGH_FILES_SQL})"


def sensor_etl_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run extract, transform and load separately, for the backlog and then the latest run; return the table."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    work_dir = new_work_folder(spark)
    folders = etl.SensorFolders.under(work_dir)
    table = get_readings_table(spark, f"{work_dir}/readings")
    run_dates = get_run_dates(raw)
    for batch_dates in (run_dates[:-1], run_dates[-1:]):
        etl.extract(raw, folders.landing, batch_dates)
        etl.transform(spark, folders.landing, folders.staging)
        etl.load(spark, folders.staging, table, folders.quarantine, NOW)
    return table.read().drop("created_at")


def sensor_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing or inconsistent loads, and return each run date's load state before and after."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    work_dir = new_work_folder(spark)
    existing = read_dataset(spark, data_dir, "dated_readings")
    table = get_readings_table(spark, f"{work_dir}/readings")
    table.append(existing)
    repair.backfill_incomplete_loads(raw, etl.SensorFolders.under(work_dir), table, NOW)
    before = repair.verify_loads(raw, existing).toDF(
        "ds", "due_rows", "rows_before", "state_before"
    )
    return before.join(repair.verify_loads(raw, table.read()).drop("due_rows"), "ds")


REPAIRED_LOADS_SQL = f"""
WITH due AS (
    SELECT ds, coalesce(sensor_id, ''), reading_time, temperature::FLOAT
    FROM sensor_raw WHERE {NORMAL_SQL} AND {VALID_ID_LENGTH_SQL}
),
held AS (SELECT ds, coalesce(sensor_id, ''), reading_time, temperature_c FROM dated_readings),
differences AS ((FROM due EXCEPT ALL FROM held) UNION ALL (FROM held EXCEPT ALL FROM due)),
counts AS (
    SELECT ds, (SELECT count(*) FROM due WHERE due.ds = runs.ds) AS due_rows,
           (SELECT count(*) FROM held WHERE held.ds = runs.ds) AS rows_before
    FROM (SELECT DISTINCT ds FROM sensor_raw) runs
)
SELECT *, CASE WHEN ds NOT IN (SELECT ds FROM differences) THEN 'complete' WHEN rows_before = 0 THEN 'missing'
               ELSE 'different' END AS state_before, due_rows AS loaded_rows, 'complete' AS state
FROM counts
"""


def sensor_publish_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily files, republish the first run with only 'on' rows and the last as empty; read them back."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    output_dir = f"{new_work_folder(spark)}/published"
    run_dates = get_run_dates(raw)
    publishing.publish_daily_files(raw, output_dir, run_dates)
    publishing.publish_daily_files(
        raw.filter(F.col("status") == "on"), output_dir, run_dates[:1]
    )
    publishing.publish_daily_files(raw.limit(0), output_dir, run_dates[-1:])
    return publishing.read_daily_files(spark, output_dir)


PUBLISHED_RECORDS_SQL = f"""
WITH published AS (FROM sensor_raw QUALIFY ds < max(ds) OVER () AND (ds > min(ds) OVER () OR status = 'on'))
SELECT 'json' AS file_kind, ds, sensor_id, reading_time,
       CASE WHEN isfinite(temperature) THEN temperature END AS temperature, status, NULL::DOUBLE AS temperature_f
FROM published
UNION ALL
SELECT 'csv', ds, nullif(sensor_id, ''), reading_time, temperature, nullif(status, ''), {FAHRENHEIT_SQL}
FROM published WHERE {NORMAL_SQL}
"""


def sensor_extract_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw readings to the landing folder as JSON arrays, and read the output files back."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    landing_dir = new_work_folder(spark)
    stage_output = etl.extract(raw, landing_dir, get_run_dates(raw))
    return (
        etl.landing_folder(spark, landing_dir).read(stage_output).select(*RAW_COLUMNS)
    )


LANDED_READINGS_SQL = """
SELECT ds, sensor_id, reading_time, CASE WHEN isfinite(temperature) THEN temperature END AS temperature, status
FROM sensor_raw
"""


def sensor_transform_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the normal readings from the sites' JSON files as CSV, and read the output files back."""
    file_versions = read_dataset(spark, data_dir, "sensor_files")
    work_dir = new_work_folder(spark)
    stage_output = intake.stage_landed_files(
        file_versions, f"{work_dir}/staging", f"{work_dir}/rejected"
    )
    return (
        etl.staging_folder(spark, f"{work_dir}/staging")
        .read(stage_output)
        .select(*RAW_COLUMNS, "temperature_f")
    )


STAGED_READINGS_SQL = f"""
WITH {PARSED_JSON_SQL}
SELECT ds, nullif(sensor_id, '') AS sensor_id, reading_time, temperature, nullif(status, '') AS status,
       {FAHRENHEIT_SQL} AS temperature_f
FROM json_elements JOIN json_writes USING (file_id) WHERE is_current AND temperature < 100
"""


def sensor_load_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sites' staged CSV files to the existing readings, and return the table."""
    work_dir = new_work_folder(spark)
    table = create_readings_copy(spark, data_dir, f"{work_dir}/readings")
    intake.load_staged_files(
        read_dataset(spark, data_dir, "staged_files"), table, work_dir, NOW
    )
    return table.read().drop("ds")


def sensor_load_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the normal readings into an embedded database seeded with the existing readings, and return the table."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    work_dir = new_work_folder(spark)
    table = create_readings_copy(
        spark,
        data_dir,
        "sensor_readings",
        embedded_database(spark, f"{work_dir}/database"),
    )
    etl.load_directly(raw, table, f"{work_dir}/quarantine", get_run_dates(raw))
    return table.read()


READINGS_AFTER_DIRECT_LOAD_SQL = f"""
SELECT sensor_id, reading_time, temperature_c, temperature_f, NULL::DATE AS ds FROM sensor_readings
UNION ALL
SELECT sensor_id, reading_time, {STORED_TEMPERATURES_SQL}, ds FROM sensor_raw WHERE {NORMAL_SQL} AND {VALID_ID_LENGTH_SQL}
"""


def sensor_load_existing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged CSV files to a database table with a ``timestamp`` column and no run date; read it back."""
    work_dir = new_work_folder(spark)
    column_mapping = {"reading_time": "timestamp", "ds": None}
    table = get_readings_table(
        spark,
        "sensor_readings",
        embedded_database(spark, f"{work_dir}/database"),
        column_mapping,
    )
    table.create(markers=False)
    table.append(read_dataset(spark, data_dir, "sensor_readings"))
    intake.load_staged_files(
        read_dataset(spark, data_dir, "staged_files"), table, work_dir
    )
    timestamp_casts = {
        name: F.col(name).cast("timestamp_ntz")
        for name in ("reading_time", "created_at")
    }
    stored_time = F.substring("reading_time", 1, len(FILE_TIME_FORMAT))
    readings = (
        table.read_with_times_as_text()
        .withColumn("stored_time", stored_time)
        .withColumns(timestamp_casts)
    )
    return readings.withColumnRenamed("reading_time", "timestamp")


def sensor_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result, reading counts and ``is_current`` flag for each version of a landed file."""
    return intake.audit_landed_files(read_dataset(spark, data_dir, "sensor_files"))


FILE_VERDICTS_SQL = f"""
WITH {PARSED_JSON_SQL}
SELECT file_id, file_path, ds, verdict,
       CASE WHEN verdict = 'good' THEN count(is_object) END AS readings,
       CASE WHEN verdict = 'good' THEN count(*) FILTER (temperature < 100) END AS normal_readings, is_current
FROM json_writes LEFT JOIN json_elements USING (file_id) GROUP BY file_id, file_path, ds, verdict, is_current
"""


def sensor_missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run dates for which a site's file is missing or invalid."""
    file_versions = read_dataset(spark, data_dir, "sensor_files")
    return intake.missing_deliveries(file_versions, get_latest_run_date(file_versions))


MISSING_DELIVERIES_SQL = f"""
WITH {PARSED_JSON_SQL},
writes AS (SELECT *, array_to_string(string_split(file_path, '/')[:-2], '/') AS site FROM json_writes),
calendar AS (
    SELECT site, unnest(generate_series(min(ds), (SELECT max(ds) FROM writes), INTERVAL 1 DAY))::DATE AS ds
    FROM writes GROUP BY site
)
SELECT site, ds,
       CASE WHEN count(file_id) = 0 THEN 'missing' WHEN NOT bool_or(verdict = 'good') THEN 'unreadable'
            WHEN arg_max(verdict, file_id) <> 'good' THEN 'broken_rewrite' END AS problem
FROM calendar LEFT JOIN writes USING (site, ds) GROUP BY site, ds HAVING problem IS NOT NULL
"""


def sensor_rerun_replace_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all partitions, overwrite the first with its normal readings and the last with no rows; read them back."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    base_path = new_work_folder(spark)
    run_dates = get_run_dates(raw)
    overwrite_run_date(raw, base_path, run_dates)
    overwrite_run_date(filter_normal_readings(raw), base_path, run_dates[:1])
    return (
        overwrite_run_date(raw.limit(0), base_path, run_dates[-1:])
        .read()
        .select(*RAW_COLUMNS)
    )


FOLDER_AFTER_RERUNS_SQL = f"""
SELECT ds, sensor_id, reading_time, temperature, status FROM sensor_raw
QUALIFY ds < max(ds) OVER () AND (ds > min(ds) OVER () OR {NORMAL_SQL})
"""


def sensor_read_week_earlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all runs partitioned by date, and read only the partition seven days before the latest."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    base_path = new_work_folder(spark)
    run_dates = get_run_dates(raw)
    overwrite_run_date(raw, base_path, run_dates)
    batch = read_run_date(
        spark, base_path, max(run_dates, default=date.max), offset_days=-7
    )
    return batch.select(
        *RAW_COLUMNS, F.date_format("ds", "yyyyMMdd").alias("ds_nodash")
    )


BATCH_A_WEEK_EARLIER_SQL = """
SELECT ds, sensor_id, reading_time, temperature, status, strftime(ds, '%Y%m%d') AS ds_nodash
FROM sensor_raw WHERE ds = (SELECT max(ds) - 7 FROM sensor_raw)
"""


def sensor_anomaly_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw readings into accepted and quarantined rows, and return the quarantined rows."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    work_dir = new_work_folder(spark)
    quarantined = upkeep.quarantine_anomalies(
        raw, f"{work_dir}/accepted", f"{work_dir}/quarantine", get_run_dates(raw)
    )
    return quarantined.select(*RAW_COLUMNS, "reason")


QUARANTINED_READINGS_SQL = """
SELECT ds, sensor_id, reading_time, temperature, status,
       CASE WHEN isfinite(temperature) IS NOT TRUE THEN 'no_temperature' WHEN temperature >= 100 THEN 'overheat'
            WHEN length(sensor_id) > 50 THEN 'long_sensor_id' END AS reason
FROM sensor_raw WHERE reason IS NOT NULL
"""


def sensor_readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by repeated loads from the readings table, and return the table."""
    table = create_readings_copy(spark, data_dir, new_work_folder(spark))
    upkeep.deduplicate_readings_table(table)
    return table.read().drop("ds")


DEDUPLICATED_LOADS_SQL = """
SELECT * FROM sensor_readings
QUALIFY created_at = min(created_at) OVER (PARTITION BY sensor_id, reading_time, temperature_c, temperature_f)
"""


def sensor_readings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the normal readings that are not already in the readings table, and return the table."""
    work_dir = new_work_folder(spark)
    table = create_readings_copy(spark, data_dir, f"{work_dir}/readings")
    upkeep.merge_readings(
        read_dataset(spark, data_dir, "sensor_raw"),
        table,
        f"{work_dir}/quarantine",
        NOW,
    )
    return table.read().drop("ds")


READINGS_AFTER_MERGE_SQL = f"""
SELECT * EXCLUDE (id) FROM sensor_readings
UNION ALL
SELECT sensor_id, reading_time, temperature_c, min(temperature_f), {NOW_SQL}
FROM (
    SELECT sensor_id, reading_time, {STORED_TEMPERATURES_SQL}
    FROM sensor_raw WHERE {TIMESTAMPED_SQL} AND {NORMAL_SQL} AND {VALID_ID_LENGTH_SQL}
) ANTI JOIN sensor_readings USING (sensor_id, reading_time, temperature_c)
GROUP BY sensor_id, reading_time, temperature_c
"""


def sensor_readings_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings loaded before the latest load date, then the full table; read the export back."""
    readings = read_dataset(spark, data_dir, "sensor_readings")
    export_dir = new_work_folder(spark)
    load_date = F.col("created_at").cast("date")
    latest_load_date = readings.agg(F.max(load_date)).first()[0]
    upkeep.export_readings(
        readings.filter(load_date < F.lit(latest_load_date)), export_dir
    )
    return upkeep.export_readings(readings, export_dir).read()


EXPORTED_READINGS_SQL = (
    "SELECT *, reading_time::DATE AS reading_date FROM sensor_readings"
)


def sensor_readings_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up expired readings on two consecutive days, appending late-arriving rows in between.

    Return the retained readings together with the hourly aggregates.
    """
    readings = read_dataset(spark, data_dir, "sensor_readings")
    work_dir = new_work_folder(spark)
    table = get_readings_table(spark, f"{work_dir}/readings")
    hourly = retention.hourly_table(spark, f"{work_dir}/hourly")
    first_cutoff = datetime(2026, 2, 27)
    second_cutoff = datetime(2026, 2, 28)
    is_first_batch = F.col("created_at") < wall_clock_time(first_cutoff)
    for batch_filter, cutoff in (
        (is_first_batch, first_cutoff),
        (~is_first_batch, second_cutoff),
    ):
        table.append(readings.filter(batch_filter))
        retention.roll_up_expired_readings(table, hourly, cutoff)
    retained = table.read().select(F.lit("reading").alias("kind"), *readings.columns)
    hourly_stats = (
        retention.get_hourly_stats(hourly)
        .withColumnRenamed("hour", "reading_time")
        .withColumn("kind", F.lit("hour"))
    )
    return retained.unionByName(hourly_stats, allowMissingColumns=True)


READINGS_AND_HOURS_SQL = """
SELECT 'reading' AS kind, * FROM sensor_readings WHERE (reading_time < '2026-02-28') IS NOT TRUE
UNION ALL BY NAME
SELECT 'hour' AS kind, sensor_id, date_trunc('hour', reading_time) AS reading_time, count(*) AS readings,
       min(celsius) AS min_c, max(celsius) AS max_c, avg(celsius) AS mean_c
FROM (SELECT *, CASE WHEN isfinite(temperature_c) THEN temperature_c END AS celsius FROM sensor_readings)
WHERE reading_time < '2026-02-28' GROUP BY ALL
"""


def sensor_daily_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog, then the latest run twice to exercise idempotency; return the summary per sensor and day."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    summary_dir = new_work_folder(spark)
    run_dates = get_run_dates(raw)
    upkeep.merge_daily_summary(raw, summary_dir, run_dates[:-1])
    upkeep.merge_daily_summary(raw, summary_dir, run_dates[-1:])
    return upkeep.merge_daily_summary(raw, summary_dir, run_dates[-1:])


DAILY_SUMMARY_SQL = f"""
SELECT sensor_id, reading_time::DATE AS reading_date, count(normal) AS normal_readings,
       count(*) - count(normal) AS anomalies, min(normal) AS min_c, max(normal) AS max_c, avg(normal) AS mean_c,
       avg(normal) * 9 / 5 + 32 AS mean_f, max(ds) AS last_ds
FROM (SELECT *, CASE WHEN temperature < 100 THEN temperature END AS normal FROM sensor_raw WHERE {TIMESTAMPED_SQL})
GROUP BY ALL
"""
