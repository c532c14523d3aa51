"""Queries that run individual operators, sources and sinks, and minimal pipelines that combine them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilnbook.functions.scoring import bounded_draw, credit_grade, credit_score
from kilnbook.operators.keyed import update_by_key
from kilnbook.operators.readings import (
    add_fahrenheit,
    has_long_sensor_id,
    filter_normal_readings,
    get_run_dates,
    to_load_schema,
)
from kilnbook.operators.scorers import make_formula_scorer
from kilnbook.operators.scoring import filter_scorable, score_customers, select_unscored
from kilnbook.operators.tuning import repartition_small_input
from kilnbook.operators.validation import require_rows, validate_records
from kilnbook.plans.credit.calls import score_and_insert_applicants
from kilnbook.plans.credit.refresh import refresh_credit_scores, get_latest_feed_records
from kilnbook.plans.sensors.etl import SensorFolders, sensor_etl
from kilnbook.queries.rehearsal import NOW, create_customers_copy, create_readings_copy
from kilnbook.queries.sql_parts import (
    LATEST_FEED_RECORDS_SQL,
    DRAW_SQL,
    FAHRENHEIT_SQL,
    VALID_ID_LENGTH_SQL,
    NORMAL_SQL,
    NOW_SQL,
    SCORABLE_SQL,
    SCORE_AND_GRADE_SQL,
    SCORE_SQL,
    STORED_TEMPERATURES_SQL,
    grade_sql,
)
from kilnbook.schemas import SCORE_COLUMNS, SCORE_RESPONSE_SCHEMA
from kilnbook.session import new_work_folder
from kilnbook.sources import formats, tables
from kilnbook.sources.datasets import (
    DATASET_SCHEMAS,
    read_dataset,
    get_stream_source_path,
)
from kilnbook.sources.folder_table import RUN_DATE_PARTITIONING, FileTable
from kilnbook.streaming.runner import process_new_files


def normal_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings below 100 degrees Celsius."""
    return filter_normal_readings(read_dataset(spark, data_dir, "sensor_raw"))


NORMAL_READINGS_SQL = f"SELECT * FROM sensor_raw WHERE {NORMAL_SQL}"


def readings_in_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normal readings with a Fahrenheit column added."""
    return add_fahrenheit(normal_readings(spark, data_dir))


READINGS_IN_FAHRENHEIT_SQL = (
    f"SELECT *, {FAHRENHEIT_SQL} AS temperature_f FROM ({NORMAL_READINGS_SQL})"
)


def readings_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the normal readings to the load schema of the readings table."""
    return to_load_schema(readings_in_fahrenheit(spark, data_dir))


READINGS_TO_LOAD_SQL = f"SELECT sensor_id, reading_time, {STORED_TEMPERATURES_SQL}, ds FROM ({NORMAL_READINGS_SQL})"


def readings_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw readings as unpartitioned JSON array files, and read them back."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    path = new_work_folder(spark)
    formats.write_json_batch(repartition_small_input(raw), path)
    return formats.read_json_batch(spark, path, raw.schema)


READINGS_FROM_JSON_SQL = """
SELECT * REPLACE (CASE WHEN isfinite(temperature) THEN temperature END AS temperature) FROM sensor_raw
"""


def normal_readings_as_dated_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normal readings as JSON array files partitioned by run date, and read them back."""
    readings = normal_readings(spark, data_dir)
    path = new_work_folder(spark)
    formats.write_json_batch(
        repartition_small_input(readings, "ds", "reading_time"), path, partition_by="ds"
    )
    return formats.read_json_batch(spark, path, readings.schema)


def readings_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw readings as unpartitioned CSV files, and read them back."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    path = new_work_folder(spark)
    formats.write_csv_stage(repartition_small_input(raw), path)
    return formats.read_csv_stage(spark, path, raw.schema)


_EMPTY_STRINGS_TO_NULL_SQL = "SELECT * REPLACE (nullif(sensor_id, '') AS sensor_id, nullif(status, '') AS status)"
READINGS_FROM_CSV_SQL = f"{_EMPTY_STRINGS_TO_NULL_SQL} FROM sensor_raw"


def normal_readings_as_dated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normal readings with Fahrenheit as CSV files partitioned by run date, and read them back."""
    readings = readings_in_fahrenheit(spark, data_dir)
    path = new_work_folder(spark)
    formats.write_csv_stage(
        repartition_small_input(readings, "ds", "reading_time"), path, partition_by="ds"
    )
    return formats.read_csv_stage(spark, path, readings.schema).select(
        *readings.columns
    )


NORMAL_READINGS_FROM_CSV_SQL = (
    f"{_EMPTY_STRINGS_TO_NULL_SQL} FROM ({READINGS_IN_FAHRENHEIT_SQL})"
)


def readings_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the normal readings whose sensor id is within the length limit, and return the readings table."""
    table = create_readings_copy(spark, data_dir, new_work_folder(spark))
    tables.append_readings(
        readings_to_load(spark, data_dir).filter(~has_long_sensor_id()), table, NOW
    )
    return table.read()


def _appended_sql(sensor_id_expr: str) -> str:
    return f"""
    SELECT * EXCLUDE (id), NULL::DATE AS ds FROM sensor_readings
    UNION ALL
    SELECT {sensor_id_expr}, reading_time, {STORED_TEMPERATURES_SQL}, {NOW_SQL}, ds
    FROM sensor_raw WHERE {NORMAL_SQL} AND {VALID_ID_LENGTH_SQL}
    """


READINGS_AFTER_APPEND_SQL = _appended_sql("sensor_id")


def readings_after_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ETL job for every run date, and return the readings table including its existing rows."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    work_dir = new_work_folder(spark)
    table = create_readings_copy(spark, data_dir, f"{work_dir}/readings")
    sensor_etl(raw, SensorFolders.under(work_dir), table, get_run_dates(raw), NOW)
    return table.read()


READINGS_AFTER_ETL_SQL = _appended_sql("nullif(sensor_id, '')")


def dated_folder_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all runs partitioned by date, then overwrite each partition in place with its normal readings."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    base_path = new_work_folder(spark)
    run_dates = get_run_dates(raw)
    table = tables.overwrite_run_date(raw, base_path, run_dates)
    return tables.overwrite_run_date(
        filter_normal_readings(table.read()), base_path, run_dates, gather=False
    ).read()


def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all runs partitioned by date, and read only the latest partition."""
    raw = read_dataset(spark, data_dir, "sensor_raw")
    base_path = new_work_folder(spark)
    run_dates = get_run_dates(raw)
    tables.overwrite_run_date(raw, base_path, run_dates)
    return tables.read_run_date(spark, base_path, max(run_dates, default=date.max))


LATEST_BATCH_SQL = (
    "SELECT * FROM sensor_raw WHERE ds = (SELECT max(ds) FROM sensor_raw)"
)


def readings_from_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process new raw files incrementally; a second run from the same checkpoint is a no-op."""
    source = get_stream_source_path(spark, data_dir, "sensor_raw")
    schema = DATASET_SCHEMAS["sensor_raw"]
    work_dir = new_work_folder(spark)
    sink = FileTable(
        spark,
        f"{work_dir}/readings",
        StructType.fromDDL(f"{schema}, temperature_f double"),
        RUN_DATE_PARTITIONING,
    )
    for _ in range(2):
        process_new_files(
            spark,
            source,
            "parquet",
            schema,
            lambda raw: add_fahrenheit(filter_normal_readings(raw)),
            sink,
            f"{work_dir}/checkpoint",
        )
    return sink.read()


def stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customers to a table, and read them back."""
    return tables.read_table(
        create_customers_copy(spark, data_dir, new_work_folder(spark))
    )


CUSTOMERS_SQL = "SELECT * FROM credit_customers"


def readings_after_second_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``ensure_table`` on an existing readings table, which is a no-op, and return the table."""
    location = new_work_folder(spark)
    create_readings_copy(spark, data_dir, location)
    return (
        tables.ensure_table(tables.get_readings_table(spark, location))
        .read()
        .drop("ds")
    )


EXISTING_READINGS_SQL = "SELECT * FROM sensor_readings"


def unscored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring inputs for customers who have no score."""
    return select_unscored(read_dataset(spark, data_dir, "credit_customers"))


UNSCORED_CUSTOMERS_SQL = (
    "SELECT user_id, income, loan_amt FROM credit_customers WHERE credit_score IS NULL"
)


def customer_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's pseudo-random base score, derived from a hash of the user id."""
    customers = read_dataset(spark, data_dir, "credit_customers")
    return customers.select("user_id", bounded_draw(F.col("user_id")).alias("draw"))


CUSTOMER_DRAWS_SQL = f"SELECT user_id, {DRAW_SQL} AS draw FROM credit_customers"


def customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's credit score, which is null when income is null."""
    score = credit_score(F.col("income"), bounded_draw(F.col("user_id")))
    return read_dataset(spark, data_dir, "credit_customers").select(
        "user_id", "income", score.alias("credit_score")
    )


CUSTOMER_SCORES_SQL = f"""
SELECT user_id, income, CASE WHEN income IS NOT NULL THEN {SCORE_SQL} END AS credit_score FROM credit_customers
"""


def customer_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer's stored credit score to a grade."""
    customers = read_dataset(spark, data_dir, "credit_customers")
    return customers.select(
        "user_id", "credit_score", credit_grade(F.col("credit_score")).alias("grade")
    )


CUSTOMER_GRADES_SQL = f"SELECT user_id, credit_score, {grade_sql('credit_score')} AS grade FROM credit_customers"


def scores_of_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score and grade for each unscored customer with a non-null income and loan amount."""
    return score_customers(filter_scorable(unscored_customers(spark, data_dir)))


def required_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unscored customers, raising an error if the result is empty."""
    return require_rows(
        scores_of_unscored(spark, data_dir), "There are no scoring results"
    )


SCORES_OF_UNSCORED_SQL = f"SELECT user_id, {SCORE_AND_GRADE_SQL} FROM ({UNSCORED_CUSTOMERS_SQL}) WHERE {SCORABLE_SQL}"


def customers_with_new_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with the new scores applied by key, without writing the result."""
    customers = read_dataset(spark, data_dir, "credit_customers")
    return update_by_key(
        customers, scores_of_unscored(spark, data_dir), "user_id", SCORE_COLUMNS
    )


def checked_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scoring response with its schema validation errors."""
    return validate_records(
        read_dataset(spark, data_dir, "score_responses"), SCORE_RESPONSE_SCHEMA
    )


CHECKED_RESPONSES_SQL = """
SELECT *, nullif(concat_ws(',',
    CASE WHEN user_id IS NULL THEN 'user_id:missing' WHEN length(user_id) > 50 THEN 'user_id:too_long' END,
    CASE WHEN credit_score IS NULL THEN 'credit_score:missing' END,
    CASE WHEN grade IS NULL THEN 'grade:missing' WHEN length(grade) > 10 THEN 'grade:too_long' END), '') AS errors
FROM score_responses
"""


def customers_after_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert scores for the feed's new, scorable customers, and return the customers table."""
    table = create_customers_copy(spark, data_dir, new_work_folder(spark))
    new_customers = get_latest_feed_records(
        read_dataset(spark, data_dir, "customer_feed")
    ).join(table.read(), "user_id", "left_anti")
    tables.insert_unique_rows(
        score_customers(filter_scorable(new_customers)), table, "user_id", NOW
    )
    return table.read()


CUSTOMERS_AFTER_INSERT_SQL = f"""
SELECT * FROM credit_customers
UNION ALL
SELECT user_id, NULL, NULL, {SCORE_AND_GRADE_SQL}, {NOW_SQL}
FROM ({LATEST_FEED_RECORDS_SQL}) ANTI JOIN credit_customers USING (user_id) WHERE {SCORABLE_SQL}
"""


def customers_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the customers table from the feed, leaving all rows unscored, and return the table."""
    table = create_customers_copy(spark, data_dir, new_work_folder(spark))
    tables.full_refresh(
        get_latest_feed_records(read_dataset(spark, data_dir, "customer_feed")),
        table,
        "user_id",
        NOW,
    )
    return table.read()


def customers_from_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new customers table by scoring and inserting the applicant batches."""
    work_dir = new_work_folder(spark)
    table = tables.get_customers_table(spark, f"{work_dir}/customers")
    score_and_insert_applicants(
        read_dataset(spark, data_dir, "score_requests"),
        table,
        f"{work_dir}/rejected",
        now=NOW,
    )
    return table.read()


def customers_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new customers table from the feed, scoring it with an explicitly supplied formula scorer."""
    feed = read_dataset(spark, data_dir, "customer_feed")
    work_dir = new_work_folder(spark)
    table = tables.get_customers_table(spark, f"{work_dir}/customers")
    refresh_credit_scores(
        table, work_dir, reload=feed, now=NOW, scorer=make_formula_scorer()
    )
    return table.read()
