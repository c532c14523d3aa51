"""Input datasets, each stored in the data directory as a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from kilnbook.sources.filesystem import Folder

# By default, the file stream source silently skips files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}

DATASET_SCHEMAS = {
    "sensor_raw": "sensor_id string, reading_time timestamp_ntz, temperature double, status string, ds date",
    "sensor_files": "file_id long, file_path string, ds date, written_at timestamp_ntz, body string",
    "staged_files": "stage_id long, file_path string, ds date, written_at timestamp_ntz, body string",
    "sensor_readings": (
        "id long, sensor_id string, reading_time timestamp_ntz, temperature_c float, temperature_f float, "
        "created_at timestamp_ntz"
    ),
    "dated_readings": (
        "id long, sensor_id string, reading_time timestamp_ntz, temperature_c float, temperature_f float, "
        "created_at timestamp_ntz, ds date"
    ),
    "credit_customers": (
        "user_id string, income int, loan_amt int, credit_score int, grade string, created_at timestamp_ntz"
    ),
    "customer_feed": "line_id long, user_id string, income int, loan_amt int",
    "score_requests": (
        "request_id long, batch_id long, sent_at timestamp_ntz, user_id string, income string, loan_amt string"
    ),
    "score_responses": (
        "response_id long, request_id long, scored_at timestamp_ntz, user_id string, credit_score int, grade string"
    ),
    "loan_outcomes": "loan_id long, user_id string, opened_at timestamp_ntz, income int, loan_amt int, defaulted int",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema to avoid a schema inference job."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def get_stream_source_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a dataset's streaming source path. Partition discovery needs a plain path; a single file needs a glob."""
    if Folder(spark, data_dir).has_folder(f"{name}.parquet"):
        return f"{data_dir}/{name}.parquet"
    return f"{data_dir}/{{{name}.parquet}}"


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 * 1024**3
) -> DataFrame:
    """Stream a dataset's existing and newly added files, limiting each micro-batch to about ``batch_bytes``."""
    reader = spark.readStream.schema(DATASET_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.options(**UNLIMITED_FILE_AGE_OPTIONS).parquet(
        get_stream_source_path(spark, data_dir, name)
    )
