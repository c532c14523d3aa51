import json
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from kilnbook.sources.folder_table import (
    RUN_DATE_PARTITIONING,
    FileTable,
    partition_by_column,
    overwrite_table,
)
from kilnbook.sources.tables import overwrite_run_date, read_run_date
from tests.support.frames import to_multiset

DATED_SCHEMA = "value int, ds date"
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
NEXT_MONDAY = date(2026, 3, 9)


def test_self_overwrite_preserves_existing_reader_snapshot(frame, work):
    table = overwrite_table(frame([(1,), (2,)], "value int"), work)
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.col("value") * 10))
    assert (to_multiset(snapshot_df), to_multiset(table.read())) == (
        to_multiset([(1,), (2,)]),
        to_multiset([(10,), (20,)]),
    )


def test_failed_write_leaves_table_unchanged(spark, frame, work):
    table = overwrite_table(frame([(1,)], "value int"), work)
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('made to fail')) AS value"
            )
        )
    assert table.read().collect() == [(1,)]


def test_existing_table_keeps_schema_partitioning_and_format(spark, frame, work):
    overwrite_table(frame([(1, MONDAY)], DATED_SCHEMA), work, RUN_DATE_PARTITIONING)
    reopened = FileTable(
        spark,
        work,
        frame([], "other string").schema,
        partition_by_column("other"),
        "csv",
    )
    reopened.create()
    assert (reopened.partitioning, reopened.read().collect()) == (
        RUN_DATE_PARTITIONING,
        [(1, MONDAY)],
    )


def test_overwrite_rejects_schema_mismatch(frame, work):
    table = overwrite_table(frame([(1,)], "value int"), work)
    with pytest.raises(ValueError, match="has the columns"):
        overwrite_table(frame([("a",)], "other string"), work)
    assert table.read().collect() == [(1,)]


def test_open_table_sees_later_commits(spark, frame, work):
    reader = overwrite_table(frame([(1,)], "value int"), work)
    for value in (2, 3):
        FileTable(spark, work).append(frame([(value,)], "value int"))
    assert to_multiset(reader.read()) == to_multiset([(1,), (2,), (3,)])


@pytest.mark.parametrize("partitioning", [None, RUN_DATE_PARTITIONING])
def test_appends_keep_state_size_constant_and_can_be_compacted(
    frame, work, partitioning
):
    table = overwrite_table(
        frame([(1, MONDAY), (2, TUESDAY)], DATED_SCHEMA), work, partitioning
    )
    for batch_id in range(6):
        table.append(
            frame([(3, [MONDAY, TUESDAY][batch_id % 2])], DATED_SCHEMA),
            {"batch": batch_id},
        )
    assert (
        len(
            {
                state_file.stat().st_size
                for state_file in sorted(Path(work).glob("_writes/*/_state.json"))[1:]
            }
        )
        == 1
    )
    original_rows = to_multiset(table.read())
    assert original_rows.total() == 8
    table.replace(table.read(), gather=True)
    assert (to_multiset(table.read()), table.mark("batch")) == (original_rows, 5)
    assert len(table.read().inputFiles()) == (2 if partitioning else 1)


def test_opening_missing_table_without_schema_raises(spark, work):
    with pytest.raises(FileNotFoundError):
        FileTable(spark, f"{work}/nothing")


def test_overwrite_rejects_directory_with_unmanaged_files(frame, work):
    df = frame([(1,)], "value int")
    df.write.parquet(f"{work}/plain")
    with pytest.raises(FileExistsError, match="would hide"):
        overwrite_table(df, f"{work}/plain")


def test_long_backfill_writes_one_file_per_date_partition(frame, work):
    run_dates = [MONDAY + timedelta(days=offset) for offset in range(40)]
    table = overwrite_run_date(
        frame(enumerate(run_dates * 8), DATED_SCHEMA).repartition(8), work, run_dates
    )
    assert (table.read().count(), len(table.read().inputFiles())) == (320, 40)


@pytest.mark.parametrize("write", [FileTable.append, FileTable.replace])
def test_concurrent_write_conflict_fails_second_writer(spark, frame, work, write):
    table = overwrite_table(frame([(1,)], "value int"), work)
    stale_df = table.read()
    FileTable(spark, work).append(frame([(2,)], "value int"))
    with pytest.raises(FileExistsError, match="Another writer"):
        write(table, stale_df)
    assert to_multiset(FileTable(spark, work).read()) == to_multiset([(1,), (2,)])


def test_external_readers_find_overwritten_partition_in_its_latest_directory(
    spark, frame, work
):
    def read_partition_values(run_date):
        partition_dir = max(Path(work).glob(f"_writes/write=*/ds={run_date}"))
        return [
            record["value"]
            for file in partition_dir.glob("*.json")
            for record in json.loads(file.read_text())
        ]

    run_dates = [MONDAY, TUESDAY, NEXT_MONDAY]
    overwrite_run_date(
        frame(enumerate(run_dates), DATED_SCHEMA), work, run_dates, "json"
    )
    overwrite_run_date(frame([(7, MONDAY)], DATED_SCHEMA), work, MONDAY)
    overwrite_run_date(frame([], DATED_SCHEMA), work, TUESDAY)
    assert [read_partition_values(run_date) for run_date in run_dates] == [[7], [], [2]]
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.json(work)


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_rerun_overwrites_only_target_partition_even_with_empty_input(
    frame, work, file_format
):
    table = overwrite_run_date(
        frame([(1, MONDAY), (2, TUESDAY)], DATED_SCHEMA),
        work,
        [MONDAY, TUESDAY],
        file_format,
    )
    tuesday_files = table.read([TUESDAY]).inputFiles()
    overwrite_run_date(frame([(3, MONDAY), (4, TUESDAY)], DATED_SCHEMA), work, MONDAY)
    assert to_multiset(table.read()) == to_multiset([(3, MONDAY), (2, TUESDAY)])
    overwrite_run_date(frame([], DATED_SCHEMA), work, MONDAY)
    assert (table.read().collect(), table.read().inputFiles()) == (
        [(2, TUESDAY)],
        tuesday_files,
    )


def test_read_run_date_prunes_partitions_and_returns_empty_for_missing_date(
    spark, frame, work
):
    overwrite_run_date(
        frame([(1, MONDAY), (2, TUESDAY)], DATED_SCHEMA), work, [MONDAY, TUESDAY]
    )
    previous_week_df = read_run_date(spark, work, NEXT_MONDAY, -7)
    assert previous_week_df.collect() == [(1, MONDAY)]
    assert all("ds=2026-03-02" in file for file in previous_week_df.inputFiles())
    assert read_run_date(spark, work, NEXT_MONDAY, -5).collect() == []
