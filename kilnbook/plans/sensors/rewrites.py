"""Incrementally loads a directory of JSON files that producers overwrite in place on reruns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilnbook.functions.checks import first_matching_reason
from kilnbook.operators.keyed import latest_per_key
from kilnbook.operators.readings import add_fahrenheit, has_long_sensor_id
from kilnbook.operators.skew import skew_aware_join
from kilnbook.session import checkpointed
from kilnbook.sources.deliveries import (
    GOOD,
    normal_elements,
    parse_json_writes,
    run_date_in_name,
)
from kilnbook.sources.file_tree import read_file_tree
from kilnbook.sources.folder_table import (
    RUN_DATE_PARTITIONING,
    FileTable,
    partition_by_column,
    get_compatible_table,
)
from kilnbook.sources.tables import LoadLedger

_FILE_READINGS_SCHEMA = (
    "file_path string, sensor_id string, reading_time timestamp_ntz, temperature_c double, temperature_f double, "
    "ds date"
)
_SEEN_FILES_SCHEMA = "file_path string, seen_digest string, good_digest string"


def file_readings_table(spark: SparkSession, path: str) -> FileTable:
    """Return a table of readings with their source file, partitioned by the run date in the file name, if any."""
    return FileTable(
        spark, path, StructType.fromDDL(_FILE_READINGS_SCHEMA), RUN_DATE_PARTITIONING
    )


def sync_changed_files(landing: str, staging: str, table: FileTable) -> DataFrame:
    """Sync ``table`` with the normal readings from the last valid version of each JSON file under ``landing``.

    Size and modification time can miss changes, so all files are hashed; only new content is parsed, staged and loaded.
    Returns the changed files with their ``outcome``: ``loaded``, ``rejected`` (existing rows are kept), or
    ``unchanged`` (reverted to the last valid version). Each load writes to ``staging`` the ``csv`` files, the
    ``rejected`` files with a reason, and a ``quarantine`` of readings whose sensor id is too long.
    """
    ledger = LoadLedger(table, f"{staging}/seen", _SEEN_FILES_SCHEMA)
    seen_files = latest_per_key(ledger.read(), ["file_path"], ["load"]).drop("load")
    files = read_file_tree(table.spark, landing, "json").withColumn(
        "digest", F.sha2("body", 256)
    )
    digest = F.col("digest")
    parse_status = F.col("verdict")
    changed_files = files.join(seen_files, "file_path", "left").filter(
        ~digest.eqNullSafe(F.col("seen_digest"))
    )
    outcome = first_matching_reason(
        rejected=parse_status != GOOD,
        unchanged=digest == F.col("good_digest"),
        loaded=F.lit(True),
    )
    parsed = checkpointed(
        parse_json_writes(changed_files).withColumn("outcome", outcome)
    )
    if not parsed.isEmpty():
        last_valid_digest = F.when(parse_status == GOOD, digest).otherwise(
            F.col("good_digest")
        )
        ledger.record(
            parsed.withColumns(
                {"seen_digest": digest, "good_digest": last_valid_digest}
            )
        )
        _stage_and_load(parsed, staging, table, ledger)
    return parsed.select("file_path", "outcome")


def _stage_and_load(
    parsed: DataFrame, staging: str, table: FileTable, ledger: LoadLedger
) -> None:
    def stage(df: DataFrame, name: str, file_format: str = "parquet") -> DataFrame:
        df = df.withColumn("load", F.lit(ledger.load))
        staging_table = get_compatible_table(
            df, f"{staging}/{name}", partition_by_column("load"), file_format
        )
        staging_table.replace_partitions(
            df, [ledger.load], gather=file_format == "parquet"
        )
        return staging_table.read([ledger.load]).drop("load")

    stage(
        parsed.filter("outcome = 'rejected'").selectExpr(
            "file_path", "modified", "verdict AS reason"
        ),
        "rejected",
    )
    accepted_files = parsed.filter("outcome = 'loaded'")
    normal_readings = add_fahrenheit(
        normal_elements(accepted_files, "file_path")
    ).withColumnRenamed("reading_time", "timestamp")
    staged = stage(normal_readings, "csv", "csv").withColumnRenamed(
        "timestamp", "reading_time"
    )
    stage(staged.filter(has_long_sensor_id()), "quarantine")

    run_date = run_date_in_name(F.col("file_path"))
    rows = staged.filter(~has_long_sensor_id()).withColumns(
        {"temperature_c": F.col("temperature"), "ds": run_date}
    )
    rewritten_files = accepted_files.filter(F.col("good_digest").isNotNull()).select(
        "file_path", run_date.alias("ds")
    )
    if stale_dates := table.partitions_of(rewritten_files):
        retained_rows = skew_aware_join(
            table.read(stale_dates), rewritten_files, ["file_path"], "left_anti"
        )
        rows = retained_rows.unionByName(rows.select(retained_rows.columns))
    table.replace_partitions(rows, stale_dates, ledger.marks, gather=True)
