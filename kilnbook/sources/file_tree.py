"""Distributed listing and reading of directory trees with very many small files.

Spark's file source keeps every path on the driver and launches a task for every few dozen files, however small.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnbook.session import checkpointed
from kilnbook.sources.deliveries import read_files
from kilnbook.sources.filesystem import Folder, resolve_file_system

_TASK_BYTES = 32 * 1024 * 1024
_BATCH_BYTES = 4 * 1024 * 1024
_LISTING_BATCH_SIZE = 10_000

# Estimated cost of opening a file, expressed as bytes read.
_FILE_OPEN_COST_BYTES = 2048

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_file": pa.bool_(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
)
_CONTENT_SCHEMA = pa.schema(
    {"file_path": pa.string(), "modified": pa.int64(), "body": pa.binary()}
)


def read_file_tree(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Recursively read all files with the given ``extension``, returning the same rows as :func:`read_files`.

    Directories are listed in parallel, level by level, and the files are repartitioned based on their total size.
    Falls back to Spark's file source for paths that Arrow cannot open as a directory, such as glob patterns.
    """
    base_dir = Folder(spark, folder)
    uri = base_dir.uri()
    if (root := _resolve_arrow_folder(uri)) is None:
        return read_files(spark, folder, f"*.{extension}")

    parallelism = spark.sparkContext.defaultParallelism
    is_file = F.col("is_file")
    list_entries = partial(_list_entries, uri, f".{extension}")
    dirs_df = spark.createDataFrame([(root,)], "path string")
    n_dirs = 1
    file_dfs = []
    total_bytes = 0
    while n_dirs:
        repartitioned_df = dirs_df.repartition(min(n_dirs, parallelism))
        entries_df = checkpointed(
            repartitioned_df.mapInArrow(
                list_entries, "path string, is_file boolean, size long, modified long"
            )
        )
        n_dirs, level_bytes = entries_df.agg(
            F.count_if(~is_file), F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)
        ).first()
        dirs_df = entries_df.filter(~is_file)
        total_bytes = total_bytes + (level_bytes or 0)
        file_dfs.append(entries_df.filter(is_file))

    files_df = reduce(DataFrame.union, file_dfs).repartition(
        max(parallelism, math.ceil(total_bytes / _TASK_BYTES)), "path"
    )
    read_contents = partial(_read_contents, uri, base_dir.full_name().rstrip("/"))
    contents_df = files_df.mapInArrow(
        read_contents, "file_path string, modified long, body binary"
    )
    return contents_df.withColumn("body", F.col("body").cast("string"))


def _resolve_arrow_folder(uri: str) -> str | None:
    """Return the Arrow filesystem path for ``uri``, or None if Arrow cannot resolve it to a directory."""
    try:
        filesystem, root = resolve_file_system(uri)
        return (
            root
            if filesystem.get_file_info(root).type == fs.FileType.Directory
            else None
        )
    except (pa.ArrowException, OSError):
        return None


def _should_include_entry(entry: fs.FileInfo, ending: str) -> bool:
    """Return whether ``entry`` is a directory or a file with suffix ``ending``, and Spark would not treat it as hidden."""
    name = entry.base_name
    if (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    ):
        return False
    return (
        name.endswith(ending) if entry.is_file else entry.type == fs.FileType.Directory
    )


def _list_entries(
    uri: str, ending: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, _ = resolve_file_system(uri)
    rows = (
        (
            entry.path,
            entry.is_file,
            entry.size,
            (entry.mtime_ns or 0) // 1_000_000 * 1000,
        )
        for batch in batches
        for dir_path in batch["path"].to_pylist()
        for entry in filesystem.get_file_info(fs.FileSelector(dir_path))
        if _should_include_entry(entry, ending)
    )
    for chunk in batched(rows, _LISTING_BATCH_SIZE):
        yield pa.record_batch(list(zip(*chunk)), schema=_ENTRY_SCHEMA)


def _read_contents(
    uri: str, full_name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_file_system(uri)
    for batch in batches:
        rows, buffered_bytes = [], 0
        for path, modified in zip(
            batch["path"].to_pylist(), batch["modified"].to_pylist()
        ):
            with filesystem.open_input_file(path) as file:
                body = file.read()
            rows.append(
                (full_name + path.removeprefix(root.rstrip("/")), modified, body)
            )
            buffered_bytes += len(body)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=_CONTENT_SCHEMA)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_CONTENT_SCHEMA)
