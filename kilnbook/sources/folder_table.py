"""File-based tables that commit partition data and job progress in one atomic operation.

Spark's overwrite mode deletes before it writes, so a job that fails, or that reads its own target, loses data. Here
Spark writes to a staging directory, which a single rename commits as the next table version::

    readings/_writes/write=00000002/ds=2026-03-02/part-....parquet
    readings/_writes/write=00000002/_state.json

If run dates are only ever overwritten, external readers find a date's files in its highest-numbered directory. A table
supports one writer at a time and requires atomic directory renames. Committed versions are never deleted.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence, Sized
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilnbook.operators.keyed import merge_by_key, update_by_key
from kilnbook.schemas import conform_to_schema, create_empty_df
from kilnbook.sources.filesystem import Folder
from kilnbook.sources.formats import FILE_FORMATS

log = logging.getLogger(__name__)

PartitionValue = date | int | str | None

# Spark's directory name for a null partition value. Also used as the only partition of an unpartitioned table.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark skips underscore-prefixed names, so reading the table root as plain files fails instead of returning stale rows.
_WRITES_DIR = "_writes"

# A full-sized task can write this many partitions concurrently and still produce files of several megabytes.
_PARTITIONS_PER_TASK = 32


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column ``name`` and the SQL ``expression`` that computes its value."""

    name: str
    expression: str


def partition_by_column(column: str) -> Partitioning:
    """Partition by the value of a date or numeric column."""
    return Partitioning(column, column)


def partition_by_day(column: str) -> Partitioning:
    """Partition by the calendar day of a timestamp column."""
    return Partitioning("day", f"CAST({column} AS DATE)")


RUN_DATE_PARTITIONING = partition_by_column("ds")


def needs_repartition(partitions: Sized) -> bool:
    """Return whether a bulk write to ``partitions`` needs a shuffle by partition to avoid small files."""
    return len(partitions) > _PARTITIONS_PER_TASK


@dataclass(frozen=True)
class TableSnapshot:
    """Table metadata as of ``version``. Its size grows with the number of partitions, not the number of commits.

    ``spans`` holds each partition's (first, last) range of live versions; first > last if the last commit
    cleared it. ``marks`` holds job progress markers. ``table_id`` stays the same if the table is moved.
    """

    table_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    version: int = 0
    layout: dict | None = None
    spans: dict[str, Sequence[int]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def changed_since(self, version: int) -> list[str]:
        """Return the partitions that were appended to, overwritten or cleared after ``version``."""
        return sorted(name for name, (_, last) in self.spans.items() if last > version)


def _partition_name(value: PartitionValue) -> str:
    return _HIVE_DEFAULT_PARTITION if value is None else str(value)


def _write_folder(version: int) -> str:
    return f"{_WRITES_DIR}/write={version:08d}"


class FileTable:
    """A versioned table in a directory. The arguments define a new table; an existing one keeps its stored layout."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partitioning: Partitioning | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._folder = Folder(spark, self.path)
        latest_dir = self._folder.last_matching(f"{_WRITES_DIR}/write=*")
        self._state = (
            self._read_state(int(latest_dir.removeprefix("write=")))
            if latest_dir
            else TableSnapshot()
        )
        if layout := self._state.layout:
            schema = StructType.fromJson(layout["schema"])
            file_format = layout["file_format"]
            partitioning = layout["partitioning"] and Partitioning(
                **layout["partitioning"]
            )
        elif schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        elif self._folder.last_matching("{part-*,*.parquet,*=*}"):
            raise FileExistsError(
                f"A new table at {self.path} would hide the data files that are already there"
            )
        self.schema = schema
        self.partitioning = partitioning
        self.file_format = file_format

    def latest(self) -> TableSnapshot:
        """Return the latest snapshot, which has version 0 if the table has not been created."""
        while self._folder.has(_write_folder(self._state.version + 1)):
            self._state = self._read_state(self._state.version + 1)
        return self._state

    def mark(self, name: str) -> int | None:
        """Return the last committed value of the progress marker ``name``."""
        return self.latest().marks.get(name)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if self.latest().version == 0:
            with self._folder.draft() as staging_dir:
                self._finish(staging_dir, {}, {}, self._state)

    def folders_of(self, snapshot: TableSnapshot, partition: str) -> list[str]:
        """Return the directories that hold a partition's committed files."""
        first, last = snapshot.spans.get(partition, (1, 0))
        names = [
            f"{_write_folder(version)}{self._leaf(partition)}"
            for version in range(first, last + 1)
        ]
        # Only intermediate versions can lack this partition, so skip the existence check for the first and last.
        return [
            f"{self.path}/{name}"
            for name in names
            if name in (names[0], names[-1]) or self._folder.has(name)
        ]

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories or files of this table."""
        if not paths:
            return create_empty_df(self.spark, self.schema)
        read = FILE_FORMATS[self.file_format].read
        return read(
            self.spark, list(paths), self.schema, basePath=f"{self.path}/{_WRITES_DIR}"
        ).select(self.schema.names)

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the current rows. If ``partitions`` is given, all others are pruned before file listing."""
        snapshot = self.latest()
        partition_names = sorted(
            snapshot.spans
            if partitions is None
            else set(map(_partition_name, partitions))
        )
        return self.read_folders(
            [
                path
                for name in partition_names
                for path in self.folders_of(snapshot, name)
            ]
        )

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Collect the distinct partition values of ``df``. There is at most one per calendar day or load."""
        return [
            row[0]
            for row in df.selectExpr(self.partitioning.expression).distinct().collect()
        ]

    def append(
        self,
        df: DataFrame,
        marks: Mapping[str, int] | None = None,
        gather: bool | None = None,
    ) -> None:
        """Append ``df`` to the table."""
        self.replace_partitions(df, [], marks, gather)

    def replace(self, df: DataFrame, gather: bool | None = None) -> None:
        """Overwrite the whole table. ``df`` may be derived from this table."""
        self.replace_partitions(df, self._state.spans, gather=gather)

    def update(
        self,
        updates_df: DataFrame,
        key: str,
        columns: Sequence[str],
        among: Column | None = None,
    ) -> None:
        """Rewrite the table with ``columns`` updated from ``updates_df``; see :func:`update_by_key`."""
        self.replace(update_by_key(self.read(), updates_df, key, columns, among))

    def merge(self, df: DataFrame, key: str, columns: Sequence[str]) -> None:
        """Upsert ``df``: like :meth:`update`, but rows with an unmatched key are inserted."""
        self.replace(merge_by_key(self.read(), df, key, columns))

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValue],
        marks: Mapping[str, int] | None = None,
        gather: bool | None = None,
    ) -> None:
        """Drop the rows in ``partitions`` and append ``df`` in a single commit.

        Each task writes its own rows, so a large partition is written in parallel. To avoid small
        files, ``gather`` first rebalances the rows by partition, splitting large partitions by size.
        Set it for sparse or unclustered input. By default it is enabled when many partitions are replaced.
        """
        snapshot = self._state
        dropped = set(map(_partition_name, partitions))
        version = snapshot.version + 1
        with self._folder.draft() as staging_dir:
            written = self._write_files(
                df,
                staging_dir,
                needs_repartition(dropped) if gather is None else gather,
            )
            version_ranges = snapshot.spans | dict.fromkeys(
                dropped, (version + 1, version)
            )
            for partition in written:
                first, last = version_ranges.get(partition, (version, version))
                version_ranges[partition] = (
                    first if first <= last else version,
                    version,
                )
            for partition in dropped.difference(written):
                self._folder.make_folder(f"{staging_dir}{self._leaf(partition)}")
            if dropped or written or marks or version == 1:
                self._finish(
                    staging_dir,
                    version_ranges,
                    snapshot.marks | dict(marks or {}),
                    snapshot,
                )

    def _leaf(self, partition: str) -> str:
        return f"/{self.partitioning.name}={partition}" if self.partitioning else ""

    def _write_files(self, df: DataFrame, staging_dir: str, gather: bool) -> list[str]:
        """Write ``df`` to the staging directory and return the partitions written."""
        write_files = FILE_FORMATS[self.file_format].write
        target_path = f"{self.path}/{staging_dir}"
        df = conform_to_schema(df, self.schema)
        if not self.partitioning:
            write_files(df.hint("rebalance") if gather else df, target_path)
            return [_HIVE_DEFAULT_PARTITION]
        column = self.partitioning.name
        df = df.withColumn(column, F.expr(self.partitioning.expression))
        write_files(df.hint("rebalance", column) if gather else df, target_path, column)
        return [
            dir_name.removeprefix(f"{column}=")
            for dir_name in self._folder.matching(f"{staging_dir}/{column}=*")
        ]

    def _read_state(self, version: int) -> TableSnapshot:
        return TableSnapshot(
            **json.loads(
                self._folder.read_text(f"{_write_folder(version)}/_state.json")
            )
        )

    def _finish(
        self,
        staging_dir: str,
        version_ranges: dict,
        marks: dict,
        base_snapshot: TableSnapshot,
    ) -> None:
        partitioning = self.partitioning and asdict(self.partitioning)
        layout = {
            "schema": self.schema.jsonValue(),
            "partitioning": partitioning,
            "file_format": self.file_format,
        }
        snapshot = TableSnapshot(
            base_snapshot.table_id,
            base_snapshot.version + 1,
            layout,
            version_ranges,
            marks,
        )
        self._folder.write_text(
            f"{staging_dir}/_state.json", json.dumps(asdict(snapshot))
        )
        self._folder.make_folder(_WRITES_DIR)
        self._folder.rename(staging_dir, _write_folder(snapshot.version))
        self._state = snapshot
        log.info("%s: finished write %d", self.path, snapshot.version)


def get_compatible_table(
    df: DataFrame,
    path: str,
    partitioning: Partitioning | None = None,
    file_format: str = "parquet",
) -> FileTable:
    """Return the table at ``path`` for writing ``df``. Raises ValueError if it exists with different columns."""
    table = FileTable(
        df.sparkSession, path, df.schema.toNullable(), partitioning, file_format
    )
    if set(table.schema.names) != set(df.columns):
        raise ValueError(
            f"The table at {table.path} has the columns {table.schema.names}, not {df.columns}"
        )
    return table


def overwrite_table(
    df: DataFrame,
    path: str,
    partitioning: Partitioning | None = None,
    gather: bool | None = None,
) -> FileTable:
    """Overwrite the table at ``path`` with ``df``, creating the table if it does not exist.

    Set ``gather`` after a highly selective filter on a large input; otherwise every task writes a small file.
    """
    table = get_compatible_table(df, path, partitioning)
    table.replace(df, gather)
    return table
