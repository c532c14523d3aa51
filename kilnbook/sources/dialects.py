"""SQL dialects for the supported databases, MySQL and Apache Derby."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql.types import StringType, StructField

from kilnbook.schemas import get_max_length


class Dialect(ABC):
    """Generates database-specific SQL. Table and column names are passed unquoted."""

    quote_mark: str
    column_types: Mapping[str, str]
    identity: str
    insert_time_default: str
    time_text_type: str
    connection_defaults: Mapping[str, str] = {}

    def quote(self, name: str) -> str:
        """Return ``name`` as a quoted identifier."""
        return f"{self.quote_mark}{name.replace(self.quote_mark, self.quote_mark * 2)}{self.quote_mark}"

    def column_type(self, field: StructField) -> str:
        """Return the database column type for a Spark field."""
        if isinstance(field.dataType, StringType):
            if get_max_length(field) is None:
                raise ValueError(
                    f"The text column {field.name} needs a length limit to go into a database"
                )
            return self.text_type(get_max_length(field))
        return self.column_types[field.dataType.simpleString()]

    def primary_key(self, key: StructField) -> list[str]:
        """Return the DDL clauses that make ``key`` the primary key, with exact string comparison."""
        return [f"PRIMARY KEY ({self.quote(key.name)})"]

    def same_key(self, key: StructField) -> str:
        """Return the join condition for an exact key match between target row ``t`` and staging row ``s``."""
        return f"t.{self.quote(key.name)} = s.{self.quote(key.name)}"

    def continue_ids(self, table: str, column: str, next_id: int) -> list[str]:
        """Return statements that advance the identity sequence past explicitly inserted ids."""
        return []

    @abstractmethod
    def text_type(self, max_length: int) -> str:
        """Return the column type for strings of up to ``max_length`` Unicode characters."""

    @abstractmethod
    def text_literal(self, text: str) -> str:
        """Return ``text`` as a safely escaped SQL string literal."""

    @abstractmethod
    def one_row_after(self, offset: int) -> str:
        """Return the clause that selects the single row at ``offset`` in an ordered query."""

    @abstractmethod
    def update_from(
        self, table: str, staging: str, key: StructField, assignments: Mapping[str, str]
    ) -> str:
        """Return a statement that updates ``table`` with expressions over the staging row ``s``, joined on ``key``."""


class MySql(Dialect):
    """Dialect for MySQL 8."""

    quote_mark = "`"
    column_types = {
        "int": "INT",
        "bigint": "BIGINT",
        "float": "FLOAT",
        "double": "DOUBLE",
        "date": "DATE",
        "timestamp_ntz": "DATETIME(6)",
    }
    identity = "AUTO_INCREMENT"
    insert_time_default = "DEFAULT CURRENT_TIMESTAMP(6)"
    time_text_type = "CHAR(29)"
    # Without these, the MySQL JDBC driver sends batches row by row and buffers entire result sets in memory.
    connection_defaults = {"rewriteBatchedStatements": "true", "useCursorFetch": "true"}

    def text_type(self, max_length: int) -> str:
        # The default collation is case- and accent-insensitive, which would treat distinct keys as equal.
        return f"VARCHAR({max_length}) CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin"

    def text_literal(self, text: str) -> str:
        return f"_utf8mb4 X'{text.encode().hex()}'"

    def one_row_after(self, offset: int) -> str:
        return f"LIMIT 1 OFFSET {offset}"

    def update_from(
        self, table: str, staging: str, key: StructField, assignments: Mapping[str, str]
    ) -> str:
        set_clause = ", ".join(
            f"t.{self.quote(name)} = {expr}" for name, expr in assignments.items()
        )
        return f"UPDATE {self.quote(table)} t JOIN {self.quote(staging)} s ON {self.same_key(key)} SET {set_clause}"


class Derby(Dialect):
    """Dialect for Apache Derby, which ships with Spark.

    Derby ignores trailing spaces in comparisons, so string keys are also compared by length.
    """

    quote_mark = '"'
    column_types = {
        "int": "INT",
        "bigint": "BIGINT",
        "float": "REAL",
        "double": "DOUBLE",
        "date": "DATE",
        "timestamp_ntz": "TIMESTAMP",
    }
    identity = "GENERATED BY DEFAULT AS IDENTITY"
    insert_time_default = "DEFAULT CURRENT_TIMESTAMP"
    time_text_type = "VARCHAR(29)"

    def text_type(self, max_length: int) -> str:
        # Derby measures length in UTF-16 code units, and one character can take two.
        return f"VARCHAR({2 * max_length})"

    def text_literal(self, text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    def one_row_after(self, offset: int) -> str:
        return f"OFFSET {offset} ROWS FETCH NEXT 1 ROW ONLY"

    def primary_key(self, key: StructField) -> list[str]:
        if not isinstance(key.dataType, StringType):
            return super().primary_key(key)
        column = self.quote(key.name)
        length = self.quote(f"{key.name}_length")
        return [
            f"{length} INT NOT NULL GENERATED ALWAYS AS (LENGTH({column}))",
            f"PRIMARY KEY ({column}, {length})",
        ]

    def continue_ids(self, table: str, column: str, next_id: int) -> list[str]:
        return [
            f"ALTER TABLE {self.quote(table)} ALTER COLUMN {self.quote(column)} RESTART WITH {next_id}"
        ]

    def same_key(self, key: StructField) -> str:
        if not isinstance(key.dataType, StringType):
            return super().same_key(key)
        column = self.quote(key.name)
        return f"{super().same_key(key)} AND LENGTH(t.{column}) = LENGTH(s.{column})"

    def update_from(
        self, table: str, staging: str, key: StructField, assignments: Mapping[str, str]
    ) -> str:
        set_clause = ", ".join(
            f"{self.quote(name)} = {expr}" for name, expr in assignments.items()
        )
        return (
            f"MERGE INTO {self.quote(table)} t USING {self.quote(staging)} s ON {self.same_key(key)} "
            f"WHEN MATCHED THEN UPDATE SET {set_clause}"
        )


def dialect_for(url: str) -> Dialect:
    """Return the dialect for a JDBC URL."""
    for prefix, dialect_cls in (("jdbc:mysql:", MySql), ("jdbc:derby:", Derby)):
        if url.startswith(prefix):
            return dialect_cls()
    raise ValueError("Only jdbc:mysql: and jdbc:derby: connections are supported")
