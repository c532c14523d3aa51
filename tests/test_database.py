import math
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from kilnbook.operators.scoring import select_unscored
from kilnbook.schemas import CUSTOMERS_SCHEMA
from kilnbook.sources.database import Database
from kilnbook.sources.dialects import MySql, dialect_for
from kilnbook.sources.tables import append_readings, ensure_table, get_readings_table
from tests.support.frames import to_multiset, get_physical_plan

NOW = datetime(2026, 3, 30)
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


@pytest.fixture
def place(database, table_names):
    return next(table_names), database


def test_unscored_filter_is_pushed_down_to_partitioned_jdbc_read(frame, customers):
    rows = [(f"C{i}", i if i % 2 else None) for i in range(100)]
    ensure_table(customers).append(frame(rows, "user_id string, credit_score int"))
    unscored_df = select_unscored(customers.read())
    assert "PushedFilters: [*IsNull(credit_score)]" in get_physical_plan(unscored_df)
    assert "numPartitions=8" in get_physical_plan(unscored_df)
    assert to_multiset(unscored_df.select("user_id")) == to_multiset(
        (user_id,) for user_id, score in rows if score is None
    )


def test_replace_rolls_back_on_duplicate_key_violation(frame, customers, database):
    ensure_table(customers).append(frame([("kept",)], "user_id string"))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        customers.replace(frame([("a",), ("a",)], "user_id string"))
    assert [row.user_id for row in customers.read().collect()] == ["kept"]
    with database.transaction() as transaction:
        assert (
            transaction.scalar(
                "SELECT COUNT(*) FROM sys.systables WHERE tablename LIKE 'staging%'"
            )
            == 0
        )


def test_failed_partition_overwrite_preserves_existing_rows(frame, readings):
    schema = "id long, sensor_id string, ds date"
    ensure_table(readings).append(frame([(1, "a", MONDAY), (2, "b", TUESDAY)], schema))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        readings.replace_partitions(
            frame([(3, "c", MONDAY), (2, "d", MONDAY)], schema),
            [MONDAY],
            {"progress": 1},
        )
    assert to_multiset(readings.read().select("sensor_id")) == to_multiset(
        [("a",), ("b",)]
    )
    assert readings.mark("progress") is None


def test_task_retries_after_commit_do_not_duplicate_rows(frame, readings, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(*args, **kwargs):
        original_jdbc(*args, **kwargs)
        original_jdbc(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    append_readings(
        frame([("S1",), ("S1",), (None,)], "sensor_id string"),
        ensure_table(readings),
        NOW,
    )
    assert to_multiset(readings.read().select("sensor_id")) == {("S1",): 2, (None,): 1}


@pytest.fixture(params=["Asia/Seoul", "America/New_York"])
def jvm_zone(spark, request):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone(request.param))
    yield
    timezone_cls.setDefault(original_timezone)


@pytest.mark.usefixtures("jvm_zone")
def test_timestamps_are_stored_unchanged_regardless_of_jvm_timezone(
    frame, readings, database
):
    rows = [(datetime(2026, 3, 2, 2, 30, 0, 250_000),), (None,)]
    append_readings(
        frame(rows, "reading_time timestamp_ntz"), ensure_table(readings), NOW
    )
    with database.transaction() as transaction:
        stored_timestamp = transaction.scalar(
            f'SELECT MAX(CAST("reading_time" AS VARCHAR(29))) FROM "{readings.name}"'
        )
    assert stored_timestamp == "2026-03-02 02:30:00.25"
    assert to_multiset(readings.read().select("reading_time")) == to_multiset(rows)


def test_non_finite_floats_round_trip(frame, readings):
    rows = [(value, value) for value in (math.nan, math.inf, -math.inf, None, 1.5)]
    append_readings(
        frame(rows, "temperature_c float, temperature_f float"),
        ensure_table(readings),
        NOW,
    )
    assert to_multiset(
        readings.read().select("temperature_c", "temperature_f")
    ) == to_multiset(rows)


def test_existing_table_is_accessed_through_column_mapping(
    spark, frame, database, table_names
):
    table_name = next(table_names)
    with database.transaction() as transaction:
        transaction.execute(
            f'CREATE TABLE "{table_name}" ("id" INT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY, "sensor_id" VARCHAR(50), '
            '"timestamp" TIMESTAMP, "temperature_c" REAL, "temperature_f" REAL, '
            '"created_at" TIMESTAMP DEFAULT CURRENT_TIMESTAMP)'
        )
    df = frame(
        [(NOW, math.inf, MONDAY)],
        "reading_time timestamp_ntz, temperature_c float, ds date",
    )
    unmapped_table = ensure_table(get_readings_table(spark, table_name, database))
    for operation in (unmapped_table.read, lambda: append_readings(df, unmapped_table)):
        with pytest.raises(
            ValueError, match=r"lacks the columns \['reading_time', 'ds'\]"
        ):
            operation()

    table = get_readings_table(
        spark, table_name, database, {"reading_time": "timestamp", "ds": None}
    )
    append_readings(df, table)
    with pytest.raises(ValueError, match="no run date"):
        table.replace_partitions(df, [MONDAY])
    assert table.read().drop("created_at").collect() == [(1, None, NOW, None, None)]


def test_mysql_statements(spark):
    # The URL is a placeholder; no connection is opened.
    create_table_sql, create_index_sql = get_readings_table(
        spark, "readings", Database(spark, "jdbc:mysql://db.invalid/plant")
    ).definition()
    assert create_table_sql == (
        "CREATE TABLE `readings` (`id` BIGINT NOT NULL AUTO_INCREMENT, "
        "`sensor_id` VARCHAR(50) CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin, `reading_time` DATETIME(6), "
        "`temperature_c` FLOAT, `temperature_f` FLOAT, `created_at` DATETIME(6) NOT NULL DEFAULT CURRENT_TIMESTAMP(6), "
        "`ds` DATE, `temperature_c_non_finite` INT, `temperature_f_non_finite` INT, PRIMARY KEY (`id`))"
    )
    assert create_index_sql == "CREATE INDEX `readings_ds` ON `readings` (`ds`)"
    assert MySql().update_from(
        "odd`name", "staged", CUSTOMERS_SCHEMA["user_id"], {"grade": "s.`grade`"}
    ) == (
        "UPDATE `odd``name` t JOIN `staged` s ON t.`user_id` = s.`user_id` SET t.`grade` = s.`grade`"
    )
    assert MySql().text_literal("'\\") == "_utf8mb4 X'275c'"


def test_unsupported_dialect_is_rejected():
    with pytest.raises(ValueError, match="supported"):
        dialect_for("jdbc:other:plant")
