"""Readers and writers for the jobs' file formats: JSON arrays for landing, CSV for staging and Parquet for tables.

Readers take an explicit schema and fail on files that do not match it. Writers require a path that
does not exist yet; to overwrite existing output, write through a ``FileTable``.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from kilnbook.functions.clock import FILE_TIME_FORMAT
from kilnbook.functions.temperature import is_finite
from kilnbook.sources.filesystem import Folder

Paths = str | Sequence[str]

# JSON array files are not splittable, so roll over to a new file at about this size.
JSON_FILE_BYTES = 32 * 1024 * 1024

# Multiline CSV is not splittable either. This many readings produce a file of about the same size.
CSV_FILE_ROWS = 500_000

# Limit on a task's buffered JSON, as a multiple of the target file size.
_MAX_BUFFERED_JSON_FILES = 4

# A task writes up to this many partitions concurrently, buffering one Parquet row group in memory for each.
_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 40
_ROW_GROUP_BYTES = 16 * 1024 * 1024

# Maps each writing session to its original value for that setting and its number of active writes.
_active_writes: dict[SparkSession, tuple[str, int]] = {}
_active_writes_lock = Lock()

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Readers omit the timestamp format because Spark's default parser also accepts ours and is faster.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
}
_JSON_READ_OPTIONS = {"multiLine": True, "mode": "FAILFAST"}


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep one file open per output partition, avoiding Spark's default sort before writing.

    The setting is shared across threads, and a write fails if it is reset between planning and execution.
    Overlapping writes are therefore reference-counted, and only the last to finish restores the original value.
    """
    with _active_writes_lock:
        original_value, write_count = _active_writes.get(spark) or (
            spark.conf.get(_CONCURRENT_WRITERS_KEY),
            0,
        )
        spark.conf.set(
            _CONCURRENT_WRITERS_KEY, int(original_value) or _MAX_CONCURRENT_WRITERS
        )
        _active_writes[spark] = original_value, write_count + 1
    try:
        yield
    finally:
        with _active_writes_lock:
            _, write_count = _active_writes.pop(spark)
            if write_count > 1:
                _active_writes[spark] = original_value, write_count - 1
            else:
                spark.conf.set(_CONCURRENT_WRITERS_KEY, original_value)


def read_json_batch(
    spark: SparkSession, paths: Paths, schema: StructType, **options: str
) -> DataFrame:
    """Read files that each contain one JSON array, returning one row per element."""
    return spark.read.load(paths, "json", schema, **_JSON_READ_OPTIONS, **options)


def write_json_batch(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    file_bytes: int = JSON_FILE_BYTES,
) -> None:
    """Write rows as files that each contain one standard JSON array. NaN and infinities become null.

    Each task packs its own rows into arrays of bounded size, so Spark needs no shuffle, sort or aggregation.
    Spark's text writer commits the files, which are then renamed with a ``.json`` extension.
    """
    columns = [
        (
            F.when(is_finite(F.col(field.name)), F.col(field.name)).alias(field.name)
            if isinstance(field.dataType, (DoubleType, FloatType))
            else F.col(field.name)
        )
        for field in rows.schema
        if field.name != partition_by
    ]
    json_df = rows.select(
        (F.col(partition_by) if partition_by else F.lit(None))
        .cast("string")
        .alias("folder"),
        F.to_json(
            F.struct(*columns),
            {"ignoreNullFields": "false", "timestampNTZFormat": FILE_TIME_FORMAT},
        ),
    )
    files_df = json_df.mapInArrow(
        partial(_pack_json_arrays, file_bytes=file_bytes), "folder string, body string"
    )
    if partition_by:
        writer = files_df.withColumnRenamed("folder", partition_by).write.partitionBy(
            partition_by
        )
    else:
        writer = files_df.select("body").write
    with _enable_concurrent_writers(rows.sparkSession):
        writer.option("maxRecordsPerFile", 1).text(path)
    output_dir = Folder(rows.sparkSession, path)
    for partition_dir in (
        output_dir.matching(f"{partition_by}=*") if partition_by else ["."]
    ):
        for file_name in output_dir.matching(f"{partition_dir}/part-*.txt"):
            output_dir.rename(
                f"{partition_dir}/{file_name}",
                f"{partition_dir}/{file_name.removesuffix('.txt')}.json",
            )


def _pack_json_arrays(
    batches: Iterator[pa.RecordBatch], file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack unordered (partition, JSON object) rows into one (partition, JSON array) row per output file.

    If the total buffered size exceeds the limit, the oldest buffer is flushed early.
    """
    buffers, buffered_bytes = {}, 0
    for partition, chunk in _concat_json_by_partition(batches):
        if partition in buffers and len(buffers[partition]) + len(chunk) > file_bytes:
            buffered_bytes -= len(buffers[partition])
            yield _build_json_file_row(partition, buffers.pop(partition))
        buffers.setdefault(partition, bytearray()).extend(chunk + b",")
        buffered_bytes += len(chunk) + 1
        while buffered_bytes > _MAX_BUFFERED_JSON_FILES * file_bytes:
            oldest_partition = next(iter(buffers))
            buffered_bytes -= len(buffers[oldest_partition])
            yield _build_json_file_row(oldest_partition, buffers.pop(oldest_partition))
    while buffers:
        yield _build_json_file_row(*buffers.popitem())


def _concat_json_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str | None, bytes]]:
    """Concatenate each batch's JSON objects by partition as UTF-8 bytes, using Arrow to avoid per-row Python work."""
    for batch in batches:
        sorted_batch = batch.take(
            pc.sort_indices(batch.column(0).dictionary_encode().indices)
        )
        runs = pc.run_end_encode(sorted_batch.column(0))
        objects = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], sorted_batch.column(1).cast(pa.binary())
        )
        yield from zip(
            runs.values.to_pylist(), pc.binary_join(objects, b",").to_pylist()
        )


def _build_json_file_row(folder: str | None, buffer: bytearray) -> pa.RecordBatch:
    """Build the row for one output file from a ``buffer`` of comma-terminated JSON objects."""
    body = b"[%b]" % memoryview(buffer)[:-1]
    return pa.record_batch(
        {
            "folder": pa.array([folder], pa.string()),
            "body": pa.array([body], pa.string()),
        }
    )


def read_csv_stage(
    spark: SparkSession, paths: Paths, schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files whose header matches ``schema``. Empty fields become null and whitespace is preserved.

    For files from external producers, which may have a different column order or malformed records, use
    :func:`kilnbook.sources.deliveries.parse_csv_writes` instead.
    """
    return spark.read.load(paths, "csv", schema, **_CSV_READ_OPTIONS, **options)


def write_csv_stage(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Write rows as CSV with a header and RFC 4180 quoting. Empty strings and nulls are written identically.

    Files are limited to ``CSV_FILE_ROWS`` rows unless the session sets its own limit.
    """
    session_limit = int(rows.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    max_records_per_file = session_limit if session_limit > 0 else CSV_FILE_ROWS
    writer = rows.write.options(
        **_CSV_DIALECT, emptyValue="", lineSep="\n", timestampNTZFormat=FILE_TIME_FORMAT
    )
    with _enable_concurrent_writers(rows.sparkSession):
        writer.save(
            path,
            format="csv",
            partitionBy=partition_by,
            maxRecordsPerFile=max_records_per_file,
        )


def _read_parquet(
    spark: SparkSession, paths: Paths, schema: StructType, **options: str
) -> DataFrame:
    return spark.read.load(paths, "parquet", schema, **options)


def _write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = (
        rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        if partition_by
        else rows.write
    )
    with _enable_concurrent_writers(rows.sparkSession):
        writer.parquet(path, partitionBy=partition_by)


class FileFormat(NamedTuple):
    """A reader and writer pair that round-trips data, plus the read options for streaming sources."""

    read: Callable[..., DataFrame]
    write: Callable[..., None]
    read_options: Mapping[str, str | bool]


FILE_FORMATS = {
    "parquet": FileFormat(_read_parquet, _write_parquet, {}),
    "json": FileFormat(read_json_batch, write_json_batch, _JSON_READ_OPTIONS),
    "csv": FileFormat(read_csv_stage, write_csv_stage, _CSV_READ_OPTIONS),
}
