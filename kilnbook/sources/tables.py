"""The readings and customers tables, and the write operations that jobs use on them.

A ``Table`` is backed by either files or a database. Every write is atomic, and errors are
always raised rather than just logged.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilnbook.functions.clock import wall_clock_time
from kilnbook.operators.keyed import assert_unique_key
from kilnbook.operators.readings import filter_by_run_dates
from kilnbook.operators.validation import enforce_schema
from kilnbook.schemas import CUSTOMERS_SCHEMA, READINGS_SCHEMA
from kilnbook.sources.database import Database, DatabaseTable
from kilnbook.sources.folder_table import (
    RUN_DATE_PARTITIONING,
    FileTable,
    partition_by_column,
    get_compatible_table,
)

Table = FileTable | DatabaseTable

_MAX_ID_KEY = "highest id"
_MAX_ID_VERSION_KEY = "highest id as of version"
_ID_TASKS_PER_CORE = 16


def get_readings_table(
    spark: SparkSession,
    location: str,
    database: Database | None = None,
    col_map: Mapping[str, str | None] | None = None,
) -> Table:
    """Return the readings table: a file table partitioned by run date, or the table ``location`` in ``database``.

    ``col_map`` maps columns to their database names where they differ, or to None if the database table lacks them,
    e.g. ``{"reading_time": "timestamp", "ds": None}``. A table without ``ds`` supports appends but not run date loads.
    """
    if database:
        return DatabaseTable(
            database, location, READINGS_SCHEMA, "id", ("id", "created_at"), col_map
        )
    if col_map:
        raise ValueError("Only a table in a database can have other column names")
    return FileTable(spark, location, READINGS_SCHEMA, RUN_DATE_PARTITIONING)


def get_customers_table(
    spark: SparkSession, location: str, database: Database | None = None
) -> Table:
    """Return the customers table: a file table, or the table ``location`` in ``database``."""
    if database:
        return DatabaseTable(
            database,
            location,
            CUSTOMERS_SCHEMA,
            "user_id",
            generated_columns=("created_at",),
        )
    return FileTable(spark, location, CUSTOMERS_SCHEMA)


class LoadLedger:
    """Tracks what previous loads have written to a target table, in a separate file table.

    A job first records its entries and then commits ``marks`` with its data. Entries become visible only
    after that commit, so each input is loaded exactly once even if the job is interrupted.
    """

    def __init__(self, table: Table, path: str, fields_ddl: str):
        schema = StructType.fromDDL(f"{fields_ddl}, load long")
        self._entries = ensure_table(
            FileTable(table.spark, path, schema, partition_by_column("load"))
        )
        mark_key = f"loads of {self._entries.latest().table_id}"
        self.load = (ensure_table(table).mark(mark_key) or 0) + 1
        self.marks = {mark_key: self.load}

    def read(self) -> DataFrame:
        """Read the entries of all committed loads, each with its ``load`` number."""
        return self._entries.read(range(1, self.load))

    def record(self, entries_df: DataFrame) -> None:
        """Write the entries of this load, overwriting any left by an interrupted attempt."""
        self._entries.replace_partitions(
            entries_df.withColumn("load", F.lit(self.load)), [self.load]
        )

    def clear(self) -> None:
        """Remove all entries. Call this once they are no longer needed."""
        self._entries.replace(self._entries.read([]))


def ensure_table(table: Table) -> Table:
    """Create the table if it does not exist, and return it."""
    table.create()
    return table


def read_table(table: Table) -> DataFrame:
    """Read the table with its declared schema, even if it is empty."""
    return table.read()


def append_readings(
    readings_df: DataFrame,
    table: Table,
    now: datetime | None = None,
    marks: Mapping[str, int] | None = None,
    gather: bool = False,
) -> None:
    """Append readings without deduplicating, setting a new ``id`` and ``created_at`` (``now`` or the current time).

    For a file table, ``gather`` first rebalances the rows by run date. Set it when each task holds many dates.
    """
    df = _with_created_at(readings_df.drop("id"), table, now)
    if isinstance(table, DatabaseTable):
        table.append(df, marks)
    else:
        _write_with_ids(df, table, [], marks, gather)


def load_run_dates(
    readings_df: DataFrame,
    table: Table,
    run_dates: Iterable[date],
    now: datetime | None = None,
    marks: Mapping[str, int] | None = None,
    gather: bool = False,
) -> None:
    """Load readings like :func:`append_readings`, but overwrite the existing rows for ``run_dates``."""
    run_dates = list(run_dates)
    df = _with_created_at(
        filter_by_run_dates(readings_df, run_dates).drop("id"), table, now
    )
    if isinstance(table, DatabaseTable):
        table.replace_partitions(df, run_dates, marks)
    else:
        _write_with_ids(df, table, run_dates, marks, gather)


def delete_readings(readings_df: DataFrame, table: Table) -> None:
    """Delete the given readings by ``id`` in a single commit. A file table rewrites only the affected partitions."""
    if isinstance(table, DatabaseTable):
        table.delete(readings_df)
    elif run_dates := table.partitions_of(readings_df):
        remaining_df = table.read(run_dates).join(readings_df, "id", "left_anti")
        table.replace_partitions(
            remaining_df,
            run_dates,
            _get_id_high_water_mark(table),
            gather=len(run_dates) > 1,
        )


def insert_unique_rows(
    df: DataFrame,
    table: Table,
    key: str,
    now: datetime | None = None,
    marks: Mapping[str, int] | None = None,
) -> None:
    """Insert rows, leaving missing columns null. Any invalid, duplicate or existing key fails the whole insert."""
    conflicting_row = (
        table.read()
        .select(key)
        .join(df.select(key).distinct(), key, "left_semi")
        .first()
    )
    if conflicting_row:
        raise ValueError(f"The table already holds {key} {conflicting_row[key]!r}")
    table.append(_prepare_insert_rows(df, table, key, now), marks)


def full_refresh(
    df: DataFrame, table: Table, key: str, now: datetime | None = None
) -> None:
    """Overwrite the table with ``df``, leaving missing columns null."""
    table.replace(_prepare_insert_rows(df, table, key, now))


def write_changes(
    full_df: DataFrame, table: Table, key: str, columns: Sequence[str], changed: Column
) -> None:
    """Update the table to match ``full_df``, in which only the ``changed`` rows are new or differ in ``columns``.

    A database table upserts only those rows. A file table needs a full rewrite anyway, so it skips the merge join.
    """
    if isinstance(table, DatabaseTable):
        table.merge(full_df.filter(changed), key, columns)
    else:
        table.replace(full_df)


def overwrite_run_date(
    df: DataFrame,
    root: str,
    run_dates: date | Iterable[date],
    file_format: str = "parquet",
    gather: bool | None = None,
) -> FileTable:
    """Overwrite one or more run date partitions of the table at ``root`` with ``df``.

    Unlike dynamic partition overwrite, this clears a run date that has no input rows. Other
    partitions are left untouched, and input rows for other dates are ignored.
    """
    run_dates = [run_dates] if isinstance(run_dates, date) else list(run_dates)
    table = get_compatible_table(df, root, RUN_DATE_PARTITIONING, file_format)
    table.replace_partitions(
        filter_by_run_dates(df, run_dates), run_dates, gather=gather
    )
    return table


def read_run_date(
    spark: SparkSession, root: str, run_date: date, offset_days: int = 0
) -> DataFrame:
    """Read the partition ``offset_days`` after ``run_date`` (empty if missing), without listing or reading others."""
    return FileTable(spark, root).read([run_date + timedelta(days=offset_days)])


def _prepare_insert_rows(
    df: DataFrame, table: Table, key: str, now: datetime | None
) -> DataFrame:
    schema = StructType([field for field in table.schema if field.name in df.columns])
    return _with_created_at(
        assert_unique_key(enforce_schema(df.select(*schema.names), schema), key),
        table,
        now,
    )


def _with_created_at(df: DataFrame, table: Table, now: datetime | None) -> DataFrame:
    if now is None and isinstance(table, DatabaseTable):
        return df.drop("created_at")
    return df.withColumn("created_at", wall_clock_time(now))


def _write_with_ids(
    df: DataFrame,
    table: FileTable,
    overwrite_dates: list[date],
    marks: Mapping[str, int] | None,
    gather: bool,
) -> None:
    """Assign ids above the table's high-water mark and commit the rows.

    Ids are assigned after the last shuffle, with each of up to n tasks taking every n-th id. This keeps
    them unique without a count or sort pass, even if tasks are retried. A load consumes an id range
    of at most n times the row count of its largest task.
    """
    id_marks = _get_id_high_water_mark(table)
    n_tasks = _ID_TASKS_PER_CORE * table.spark.sparkContext.defaultParallelism
    df = (df.hint("rebalance", "ds") if gather else df).coalesce(n_tasks)
    row_in_task = F.monotonically_increasing_id() % (1 << 33)
    with_ids_df = df.withColumn(
        "id",
        row_in_task * n_tasks
        + F.spark_partition_id()
        + F.lit(id_marks[_MAX_ID_KEY] + 1),
    )
    table.replace_partitions(
        with_ids_df, overwrite_dates, {**(marks or {}), **id_marks}, gather=False
    )


def _get_id_high_water_mark(table: FileTable) -> dict[str, int]:
    """Return the highest id so far as progress markers, scanning only partitions changed since it was last computed."""
    changed_partitions = table.latest().changed_since(
        table.mark(_MAX_ID_VERSION_KEY) or 0
    )
    max_id = (
        table.read(changed_partitions).agg(F.max("id")).first()[0]
        if changed_partitions
        else None
    )
    return {
        _MAX_ID_KEY: max(table.mark(_MAX_ID_KEY) or 0, max_id or 0),
        _MAX_ID_VERSION_KEY: table.latest().version,
    }
