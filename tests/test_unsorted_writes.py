"""Writes partitioned by run date must not buffer a task's rows, or memory usage would grow with the input."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from threading import Event

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from kilnbook.sources import formats, tables

RUN_DATES = [date(2026, 3, 2), date(2026, 3, 3)]
BATCHES, BATCH_ROWS = 150, 1000


@pytest.fixture
def impatient(spark, work):
    """Synthetic readings with alternating run dates, in one task that fails if no output file exists by its last row."""
    n_batches, batch_rows = BATCHES, BATCH_ROWS

    def generate_batches(batches):
        for _ in batches:
            for _ in range(n_batches):
                yield pa.record_batch(
                    {"id": range(batch_rows), "status": ["x" * 1000] * batch_rows}
                )
            assert any(Path(work).glob("**/ds=*/part-*")), "all rows were held back"

    df = spark.range(0, 1, 1, 1).mapInArrow(generate_batches, "id long, status string")
    return df.select(
        F.lit("S").alias("sensor_id"),
        F.lit(None).cast("timestamp_ntz").alias("reading_time"),
        F.lit(20.0).alias("temperature"),
        "status",
        F.date_add(F.lit(RUN_DATES[0]), (F.col("id") % 2).cast("int")).alias("ds"),
    )


def assert_complete(df):
    assert dict(df.groupBy("ds").count().collect()) == dict.fromkeys(
        RUN_DATES, BATCHES * BATCH_ROWS // 2
    )


def test_load_run_dates_writes_incrementally(spark, impatient, work):
    table = tables.get_readings_table(spark, work)
    tables.load_run_dates(impatient, table, RUN_DATES)
    assert_complete(table.read())


def test_write_json_batch_writes_incrementally(spark, impatient, work):
    formats.write_json_batch(impatient, f"{work}/out", "ds")
    assert_complete(formats.read_json_batch(spark, f"{work}/out", impatient.schema))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_write_json_batch_partitions_rows_correctly_when_arrays_are_flushed_early(
    spark, work
):
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id", "nullif(int(id % 50), 7) AS part"
    )
    formats.write_json_batch(df, f"{work}/out", "part", file_bytes=20_000)
    assert (
        sorted(formats.read_json_batch(spark, f"{work}/out", df.schema).collect())
        == df.collect()
    )


def test_append_readings_writes_incrementally_to_partitioned_table(
    spark, impatient, work
):
    table = tables.get_readings_table(spark, work)
    tables.append_readings(impatient, table)
    assert_complete(table.read())


def test_overwrite_run_date_writes_incrementally(impatient, work):
    assert_complete(tables.overwrite_run_date(impatient, work, RUN_DATES).read())


def test_write_csv_stage_writes_incrementally(spark, impatient, work):
    formats.write_csv_stage(impatient, f"{work}/out", "ds")
    assert_complete(formats.read_csv_stage(spark, f"{work}/out", impatient.schema))


def test_finishing_write_does_not_affect_later_concurrent_write(
    spark, impatient, work, monkeypatch
):
    original_save = DataFrameWriter.save
    first_started = Event()
    second_started = Event()

    def save_in_order(writer, path, **options):
        if path.endswith("first"):
            first_started.set()
            assert second_started.wait(60)
        else:
            second_started.set()
            first_write.result()
        original_save(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_in_order)
    with ThreadPoolExecutor(1) as pool:
        first_write = pool.submit(
            formats.write_csv_stage, spark.range(1), f"{work}/first"
        )
        assert first_started.wait(60)
        formats.write_csv_stage(impatient, f"{work}/second", "ds")
    assert_complete(formats.read_csv_stage(spark, f"{work}/second", impatient.schema))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
