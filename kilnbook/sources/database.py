"""JDBC tables with parallel reads and writes and atomic commits.

Spark's JDBC writer commits once per task, so a failed job leaves a partial write and a retried
task inserts duplicates. To avoid this, tasks write to a private staging table, which is then
applied to the target by a set-based statement inside the database.

Timestamps are read and written as strings, because JDBC would convert them using the JVM's time zone.
"""

import logging
import math
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from kilnbook.operators.keyed import assert_unique_key
from kilnbook.schemas import RUN_DATE_FIELD, conform_to_schema, text_field
from kilnbook.session import checkpointed
from kilnbook.sources.dialects import Dialect, dialect_for

log = logging.getLogger(__name__)

_ROW_NUMBER_FIELD = StructField("staged_row", LongType())
_MAX_MARKER_NAME_LENGTH = 700
_JDBC_BATCH_SIZE = "10000"
_TIMESTAMP_STRING_LENGTH = 26

# SQL numeric types cannot hold NaN or infinity. These are stored as null, with a code in a marker column.
_NON_FINITE = {-1: -math.inf, 0: math.nan, 1: math.inf}

# Derby's defaults target single-row transactions. These settings tune it for bulk loads and keep its log file
# out of the working directory; errors still propagate to the caller.
_DERBY_SETTINGS = {
    "derby.storage.pageSize": "32768",
    "derby.storage.pageCacheSize": "2000",
    "derby.storage.logBufferSize": "1048576",
    "derby.storage.logSwitchInterval": "16777216",
    "derby.storage.checkpointInterval": "134217728",
    "derby.language.sequence.preallocator": "100000",
    "derby.stream.error.method": "java.io.Writer.nullWriter",
}


class Transaction:
    """An open JDBC connection for DDL and set-based statements. Not used to transfer table rows."""

    def __init__(self, connection: Any):
        self._connection = connection

    def execute(self, *statements: str) -> None:
        """Execute statements that return no rows."""
        for statement in statements:
            self._connection.createStatement().executeLargeUpdate(statement)

    def scalar(self, query: str) -> Any:
        """Return the first column of the query's first row, or None if there are no rows."""
        result_set = self._connection.createStatement().executeQuery(query)
        try:
            return result_set.getObject(1) if result_set.next() else None
        finally:
            result_set.close()

    def columns(self, quoted_table: str) -> set[str]:
        """Return the column names of a table."""
        result_set = self._connection.createStatement().executeQuery(
            f"SELECT * FROM {quoted_table} WHERE 1 = 0"
        )
        try:
            metadata = result_set.getMetaData()
            return {
                metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())
            }
        finally:
            result_set.close()

    def has_table(self, name: str) -> bool:
        """Return whether a table with exactly this name exists in the connection's current schema."""
        connection = self._connection
        tables = connection.getMetaData().getTables(
            connection.getCatalog(), connection.getSchema(), name, None
        )
        try:
            while tables.next():
                if tables.getString("TABLE_NAME") == name:
                    return True
            return False
        finally:
            tables.close()


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits the concurrent connections per read or write."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect inferred from the JDBC URL."""
        return dialect_for(self.url)

    @property
    def connection_properties(self) -> dict[str, str]:
        """The dialect's bulk transfer defaults merged with ``properties``, which take precedence."""
        return {**self.dialect.connection_defaults, **self.properties}

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back if the block raises."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.connection_properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            if not connection.isClosed():
                connection.rollback()
            raise
        finally:
            connection.close()


def embedded_database(spark: SparkSession, folder: str) -> Database:
    """Return a Derby database embedded in the driver JVM, for running the database jobs without a server.

    No other process can open it, so it only works in local mode. On a cluster, pass a server URL
    to :class:`Database` instead.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Separate executors cannot reach an embedded database; connect to a server instead"
        )
    system = spark._jvm.java.lang.System
    for name, value in _DERBY_SETTINGS.items():
        system.setProperty(name, system.getProperty(name, value))
    return Database(spark, f"jdbc:derby:{urlparse(folder).path};create=true")


class DatabaseTable:
    """A database table with the same read and write interface as ``FileTable``, so jobs accept either.

    The database populates ``generated_columns`` when the input omits them: the key with the next id,
    and any other column with the insert timestamp. ``column_mapping`` maps a schema column to its
    database name, or to None to exclude it. Reads and writes fail if any other column is missing
    from the table. Without marker columns, NaN and infinite values are stored as null.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType,
        key: str,
        generated_columns: Sequence[str] = (),
        column_mapping: Mapping[str, str | None] | None = None,
    ):
        self._names = {column: column for column in schema.names} | dict(
            column_mapping or {}
        )
        if len(self._names) > len(schema) or not self._names[key]:
            raise ValueError(
                f"Only the columns {schema.names} can be given names, and {key} is needed"
            )
        self.spark = database.spark
        self.database = database
        self.name = name
        self.schema = StructType(
            [column for column in schema if self._names[column.name]]
        )
        self.key = key
        self.generated_columns = tuple(generated_columns)
        self._dialect = database.dialect
        self._quote = database.dialect.quote
        self._marks_name = f"{name}_marks"

    def create(self, markers: bool = True) -> None:
        """Create the table with its key and defaults if missing. ``markers`` adds columns for non-finite values."""
        with self.database.transaction() as transaction:
            if not transaction.has_table(self.name):
                transaction.execute(*self.definition(markers))

    def definition(self, markers: bool = True) -> list[str]:
        """Return the DDL statements that create the table."""
        float_columns = [
            column.name
            for column in self.schema
            if markers and isinstance(column.dataType, FloatType)
        ]
        clauses = [
            *map(self._column_definition, self.schema),
            *(f"{self._quote(self._marker(name))} INT" for name in float_columns),
            *self._dialect.primary_key(self._stored_field(self.key)),
        ]
        statements = [f"CREATE TABLE {self._quote(self.name)} ({', '.join(clauses)})"]
        if RUN_DATE_FIELD.name in self.schema.names:
            statements.append(self._index(self.name, self._names[RUN_DATE_FIELD.name]))
        return statements

    def mark(self, name: str) -> int | None:
        """Return the last committed value of the progress marker ``name``, or None if it is unset."""
        with self.database.transaction() as transaction:
            if not transaction.has_table(self._marks_name):
                return None
            literal = self._dialect.text_literal(name)
            return transaction.scalar(
                f"SELECT reached FROM {self._quote(self._marks_name)} WHERE mark = {literal}"
            )

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by key range, with column pruning and predicate pushdown."""
        return conform_to_schema(self.read_with_times_as_text(), self.schema)

    def read_with_times_as_text(self) -> DataFrame:
        """Like :meth:`read`, but return timestamps as strings in the database's own format."""
        existing_columns = self._checked_columns()
        select_list = []
        output_columns = []
        for column in self.schema:
            column_sql = self._quote(self._names[column.name])
            value = F.col(column.name)
            if isinstance(column.dataType, TimestampNTZType):
                column_sql = f"CAST({column_sql} AS {self._dialect.time_text_type})"
            if self._marker(column.name) in existing_columns:
                select_list.append(self._quote(self._marker(column.name)))
                marker = F.col(self._marker(column.name))
                value = F.coalesce(
                    value,
                    *(
                        F.when(marker == code, number)
                        for code, number in _NON_FINITE.items()
                    ),
                )
            select_list.append(f"{column_sql} AS {self._quote(column.name)}")
            output_columns.append(value.alias(column.name))
        df = self.spark.read.option("fetchsize", _JDBC_BATCH_SIZE).jdbc(
            self.database.url,
            f"(SELECT {', '.join(select_list)} FROM {self._quote(self.name)}) t",
            predicates=self._key_ranges(),
            properties=self.database.connection_properties,
        )
        return df.select(output_columns)

    def append(self, df: DataFrame, marks: Mapping[str, int] | None = None) -> None:
        """Append rows and record the progress markers in ``marks`` in a single transaction."""
        progress_statements = self._mark_statements(marks)
        with self._staged(df) as (
            staging,
            exprs,
        ), self.database.transaction() as transaction:
            self._insert(transaction, staging, exprs)
            transaction.execute(*progress_statements)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table atomically. Avoids TRUNCATE, which would commit implicitly and expose an empty table."""
        with self._staged(df) as (
            staging,
            exprs,
        ), self.database.transaction() as transaction:
            transaction.execute(f"DELETE FROM {self._quote(self.name)}")
            self._insert(transaction, staging, exprs)

    def delete(self, df: DataFrame) -> None:
        """Delete rows whose key appears in ``df``, in a single transaction."""
        table = self._quote(self.name)
        key = self._quote(self._names[self.key])
        with self._staged(df.select(self.key)) as (
            staging,
            _,
        ), self.database.transaction() as transaction:
            transaction.execute(self._index(staging, self._names[self.key]))
            transaction.execute(
                f"DELETE FROM {table} WHERE {key} IN (SELECT {key} FROM {self._quote(staging)})"
            )

    def update(
        self,
        updates_df: DataFrame,
        key: str,
        columns: Sequence[str],
        among: Column | None = None,
    ) -> None:
        """Update ``columns`` for rows whose key appears in ``updates_df``, in a single transaction.

        The ``among`` hint is ignored because the database looks up matching rows by index.
        """
        changes_df = assert_unique_key(
            updates_df.select(key, *columns).dropna(subset=[key]), key
        )
        with self._staged(changes_df) as (
            staging,
            exprs,
        ), self.database.transaction() as transaction:
            self._update(transaction, staging, exprs, key, columns)

    def merge(self, df: DataFrame, key: str, columns: Sequence[str]) -> None:
        """Upsert ``df`` in a single transaction: update ``columns`` for matched keys and insert unmatched rows."""
        changes_df = assert_unique_key(df.dropna(subset=[key]), key)
        match_sql = f"SELECT 1 FROM {self._quote(self.name)} t WHERE {self._dialect.same_key(self._stored_field(key))}"
        with self._staged(changes_df) as (
            staging,
            exprs,
        ), self.database.transaction() as transaction:
            self._update(transaction, staging, exprs, key, columns)
            self._insert(
                transaction, staging, exprs, f" WHERE NOT EXISTS ({match_sql})"
            )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[date],
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the run dates in ``partitions``, one transaction per date, then record the progress markers."""
        if not (date_column := self._names.get(RUN_DATE_FIELD.name)):
            raise ValueError(
                f"The table {self.name} has no run date by which to replace rows"
            )
        progress_statements = self._mark_statements(marks)
        with self._staged(df, index=date_column if len(partitions) > 1 else None) as (
            staging,
            exprs,
        ):
            for run_date in partitions:
                date_predicate = (
                    f"{self._quote(date_column)} = '{run_date.isoformat()}'"
                )
                with self.database.transaction() as transaction:
                    transaction.execute(
                        f"DELETE FROM {self._quote(self.name)} WHERE {date_predicate}"
                    )
                    self._insert(
                        transaction, staging, exprs, f" WHERE s.{date_predicate}"
                    )
        with self.database.transaction() as transaction:
            transaction.execute(*progress_statements)

    def _marker(self, column: str) -> str:
        return f"{self._names[column]}_non_finite"

    def _stored_field(self, column: str) -> StructField:
        schema_field = self.schema[column]
        return StructField(
            self._names[column],
            schema_field.dataType,
            schema_field.nullable,
            schema_field.metadata,
        )

    def _checked_columns(self) -> set[str]:
        with self.database.transaction() as transaction:
            existing_columns = transaction.columns(self._quote(self.name))
        if missing := [
            name
            for name in self._names.values()
            if name and name not in existing_columns
        ]:
            raise ValueError(
                f"The table {self.name} lacks the columns {missing}; it has {sorted(existing_columns)}"
            )
        return existing_columns

    def _column_definition(self, column: StructField) -> str:
        parts = [
            self._quote(self._names[column.name]),
            self._dialect.column_type(column),
        ]
        if not column.nullable:
            parts.append("NOT NULL")
        if column.name in self.generated_columns:
            parts.append(
                self._dialect.identity
                if column.name == self.key
                else self._dialect.insert_time_default
            )
        return " ".join(parts)

    def _index(self, table: str, column: str) -> str:
        return f"CREATE INDEX {self._quote(f'{table}_{column}')} ON {self._quote(table)} ({self._quote(column)})"

    def _key_ranges(self) -> list[str]:
        """Return predicates that partition the table into one key range per connection."""
        key = self._quote(self.key)
        with self.database.transaction() as transaction:
            is_string_key = isinstance(self.schema[self.key].dataType, StringType)
            bounds = (
                self._text_cuts(transaction)
                if is_string_key
                else self._number_cuts(transaction)
            )
        if not bounds:
            return ["1 = 1"]
        inner_ranges = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return [f"{key} < {bounds[0]}", *inner_ranges, f"{key} >= {bounds[-1]}"]

    def _number_cuts(self, transaction: Transaction) -> list[str]:
        table = self._quote(self.name)
        key = self._quote(self._names[self.key])
        n_ranges = self.database.connections
        low, high = (
            transaction.scalar(f"SELECT {agg_func}({key}) FROM {table}")
            for agg_func in ("MIN", "MAX")
        )
        return (
            []
            if low is None
            else [str(low + (high - low) * i // n_ranges) for i in range(1, n_ranges)]
        )

    def _text_cuts(self, transaction: Transaction) -> list[str]:
        """Return evenly spaced string keys as partition bounds, using a single pass over the primary key index."""
        table = self._quote(self.name)
        key = self._quote(self._names[self.key])
        bounds = []
        stride = (
            transaction.scalar(f"SELECT COUNT(*) FROM {table}")
            // self.database.connections
        )
        while stride and len(bounds) < self.database.connections - 1:
            where = f"WHERE {key} >= {bounds[-1]}" if bounds else ""
            query = f"SELECT {key} FROM {table} {where} ORDER BY {key} {self._dialect.one_row_after(stride)}"
            bounds.append(self._dialect.text_literal(transaction.scalar(query)))
        return bounds

    def _insert(
        self,
        transaction: Transaction,
        staging: str,
        exprs: Mapping[str, str],
        where: str = "",
    ) -> None:
        table = self._quote(self.name)
        columns = ", ".join(map(self._quote, exprs))
        select_sql = (
            f"SELECT {', '.join(exprs.values())} FROM {self._quote(staging)} s{where}"
        )
        transaction.execute(f"INSERT INTO {table} ({columns}) {select_sql}")
        if (
            self.key in self.generated_columns
            and (key := self._names[self.key]) in exprs
        ):
            max_id = (
                transaction.scalar(f"SELECT MAX({self._quote(key)}) FROM {table}") or 0
            )
            transaction.execute(
                *self._dialect.continue_ids(self.name, key, max(max_id, 0) + 1)
            )

    def _update(
        self,
        transaction: Transaction,
        staging: str,
        exprs: Mapping[str, str],
        key: str,
        columns: Sequence[str],
    ) -> None:
        target_columns = [
            name
            for column in columns
            for name in (self._names[column], self._marker(column))
        ]
        assignments = {name: exprs[name] for name in target_columns if name in exprs}
        transaction.execute(
            self._dialect.update_from(
                self.name, staging, self._stored_field(key), assignments
            )
        )

    def _mark_statements(self, marks: Mapping[str, int] | None) -> list[str]:
        """Return statements that upsert progress markers. Creates their table now, since DDL ends a transaction."""
        if not marks:
            return []
        table = self._quote(self._marks_name)
        statements = []
        with self.database.transaction() as transaction:
            if not transaction.has_table(self._marks_name):
                name_type = self._dialect.text_type(_MAX_MARKER_NAME_LENGTH)
                transaction.execute(
                    f"CREATE TABLE {table} (mark {name_type} PRIMARY KEY, reached BIGINT NOT NULL)"
                )
        for name, value in marks.items():
            literal = self._dialect.text_literal(name)
            statements.append(f"DELETE FROM {table} WHERE mark = {literal}")
            statements.append(f"INSERT INTO {table} VALUES ({literal}, {value:d})")
        return statements

    @contextmanager
    def _staged(
        self, df: DataFrame, index: str | None = None
    ) -> Iterator[tuple[str, dict[str, str]]]:
        """Stage each row exactly once; yield the staging table name and per-column SQL expressions over alias ``s``.

        Spark retries a task if its executor is lost just after the commit. Rows are therefore assigned ids
        and checkpointed first, so retries write identical rows that the database can deduplicate.
        """
        df, schema, exprs = self._staging_form(df)
        numbered_df = checkpointed(
            conform_to_schema(
                df.withColumn(_ROW_NUMBER_FIELD.name, F.monotonically_increasing_id()),
                schema,
            )
        )
        options = {
            "numPartitions": str(self.database.connections),
            "batchsize": _JDBC_BATCH_SIZE,
        }
        with self._scratch_table(schema) as staging, self._scratch_table(
            schema
        ) as deduped_table:
            writer = numbered_df.write.options(**options).mode("append")
            writer.jdbc(
                self.database.url,
                self._quote(staging),
                properties=self.database.connection_properties,
            )
            expected_count = numbered_df.count()
            with self.database.transaction() as transaction:
                if (
                    transaction.scalar(f"SELECT COUNT(*) FROM {self._quote(staging)}")
                    > expected_count
                ):
                    dedup_sql = f"SELECT DISTINCT * FROM {self._quote(staging)}"
                    transaction.execute(
                        f"INSERT INTO {self._quote(deduped_table)} {dedup_sql}"
                    )
                    staging = deduped_table
                if index:
                    transaction.execute(self._index(staging, index))
            yield staging, exprs
        log.info("%s: applied %d staged row(s)", self.name, expected_count)

    def _staging_form(
        self, df: DataFrame
    ) -> tuple[DataFrame, StructType, dict[str, str]]:
        """Return ``df`` with database column names, the staging schema, and the SQL expression for each target column.

        Nullable strings are staged as a value and a null flag, because Spark binds them as CLOBs when null,
        which Derby rejects.
        """
        existing_columns = self._checked_columns()
        schema = StructType([_ROW_NUMBER_FIELD])
        projection = []
        exprs = {}

        def stage_column(column: StructField, value: Column) -> str:
            schema.add(column)
            projection.append(value.alias(column.name))
            return f"s.{self._quote(column.name)}"

        for name in (name for name in self.schema.names if name in df.columns):
            column = self._stored_field(name)
            value = F.col(name).cast(column.dataType)
            if isinstance(column.dataType, FloatType):
                marker = F.coalesce(
                    *(
                        F.when(value == number, code)
                        for code, number in _NON_FINITE.items()
                    )
                )
                exprs[column.name] = stage_column(
                    column, F.when(marker.isNull(), value)
                )
                if self._marker(name) in existing_columns:
                    exprs[self._marker(name)] = stage_column(
                        StructField(self._marker(name), IntegerType()), marker
                    )
            elif isinstance(column.dataType, (StringType, TimestampNTZType)):
                text = F.coalesce(value.cast("string"), F.lit(""))
                if isinstance(column.dataType, StringType):
                    sql = stage_column(column, text)
                else:
                    sql_type = self._dialect.column_type(column)
                    sql = f"CAST({stage_column(text_field(column.name, _TIMESTAMP_STRING_LENGTH), text)} AS {sql_type})"
                is_null = stage_column(
                    StructField(f"{column.name}_is_null", IntegerType()), value.isNull()
                )
                exprs[column.name] = f"CASE WHEN {is_null} = 0 THEN {sql} END"
            else:
                exprs[column.name] = stage_column(column, value)
        return df.select(projection), schema, exprs

    @contextmanager
    def _scratch_table(self, schema: StructType) -> Iterator[str]:
        name = f"staging_{uuid.uuid4().hex}"
        columns = ", ".join(
            f"{self._quote(column.name)} {self._dialect.column_type(column)}"
            for column in schema
        )
        with self.database.transaction() as transaction:
            transaction.execute(f"CREATE TABLE {self._quote(name)} ({columns})")
        try:
            yield name
        finally:
            with self.database.transaction() as transaction:
                transaction.execute(f"DROP TABLE {self._quote(name)}")
