"""Tests for streaming jobs with multiple out-of-order input batches and interruptions after each write."""

import json
import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from kilnbook.queries import streams as expected
from kilnbook.queries.rehearsal import NOW, create_customers_copy
from kilnbook.queries.sql_parts import PARSED_JSON_SQL, TIMESTAMPED_SQL
from kilnbook.sources.datasets import read_dataset, stream_dataset
from kilnbook.sources.folder_table import FileTable
from kilnbook.streaming import credit, sensors
from tests.support.frames import (
    assert_matches_sql,
    to_multiset,
    read_dataset_rows,
    write_datasets,
)


@pytest.fixture
def inbox(work):
    return f"{work}/inbox"


def count_written_rows(work):
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(work).glob("*/_writes/**/*.parquet")
    )


@pytest.fixture
def feed(spark, odd_data, inbox, work, with_stops):
    """Return a function that writes datasets in three batches and restarts a job after each.

    The job is repeatedly interrupted during the second batch, and the third batch's files are backdated by 30 days.
    """

    def run_in_batches(job, *dataset_names):
        def run_job():
            return job(*(stream_dataset(spark, inbox, name) for name in dataset_names))

        for batch_index in range(3):
            write_datasets(
                inbox,
                {
                    name: read_dataset_rows(odd_data, name)[batch_index::3]
                    for name in dataset_names
                },
            )
            for path in Path(inbox).glob("*/part-2.parquet"):
                backdate_file(path)
            with_stops(run_job) if batch_index == 1 else run_job()
        existing_writes = set(Path(work).glob("*/_writes/*"))
        result = run_job()
        assert set(Path(work).glob("*/_writes/*")) == existing_writes
        return result.read()

    return run_in_batches


def backdate_file(path):
    os.utime(path, (path.stat().st_mtime - timedelta(days=30).total_seconds(),) * 2)


def test_loads_new_files_and_rejects_invalid_ones(spark, feed, odd_data, work):
    readings_df = feed(
        lambda writes_df: sensors.load_new_files(writes_df, work), "sensor_files"
    )
    assert_matches_sql(readings_df, expected.READINGS_OF_CURRENT_FILES_SQL, odd_data)
    rejected_sql = "SELECT file_id, file_path, ds, verdict AS reason FROM json_writes WHERE verdict <> 'good'"
    assert_matches_sql(
        FileTable(spark, f"{work}/rejected").read(),
        f"WITH {PARSED_JSON_SQL} {rejected_sql}",
        odd_data,
    )


def test_deduplication(spark, feed, odd_data, work):
    readings_df = feed(
        lambda raw_df: sensors.deduplicate_readings(raw_df, work), "sensor_raw"
    )
    assert_matches_sql(readings_df, expected.DISTINCT_ON_TIME_READINGS_SQL, odd_data)
    on_time_predicate = "ds - reading_time::DATE BETWEEN -1 AND 2"
    early_or_late_sql = f"FROM sensor_raw WHERE {TIMESTAMPED_SQL} AND temperature < 100 AND NOT ({on_time_predicate})"
    assert_matches_sql(
        FileTable(spark, f"{work}/set_aside").read(), early_or_late_sql, odd_data
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (sensors.plant_windows, expected.SLIDING_WINDOWS_SQL),
        (sensors.sensor_board, expected.SENSOR_BOARD_SQL),
        (sensors.overheat_alerts, expected.OVERHEAT_ALERTS_SQL),
    ],
    ids=["windows", "board", "alerts"],
)
def test_incremental_aggregations(feed, odd_data, work, job, sql):
    assert_matches_sql(
        feed(lambda raw_df: job(raw_df, work), "sensor_raw"), sql, odd_data
    )


def test_scoring(spark, feed, odd_data, work):
    responses_df = feed(
        lambda requests_df: credit.score_requests(requests_df, work), "score_requests"
    )
    assert_matches_sql(responses_df, expected.RESPONSES_TO_VALID_REQUESTS_SQL, odd_data)
    scored_ids = {row.request_id for row in responses_df.collect()}
    unscored_rows = [
        row
        for row in read_dataset_rows(odd_data, "score_requests")
        if row[0] not in scored_ids
    ]
    assert to_multiset(
        FileTable(spark, f"{work}/invalid").read().drop("reason")
    ) == to_multiset(unscored_rows)


def test_upserts(spark, feed, odd_data, work, with_stops):
    table = create_customers_copy(spark, odd_data, f"{work}/customers")
    customers_df = feed(
        lambda responses_df: credit.upsert_scores(responses_df, table, work, NOW),
        "score_responses",
    )
    assert_matches_sql(customers_df, expected.UPSERTED_CUSTOMERS_SQL, odd_data)
    with_stops(lambda: credit.merge_score_log(table, work))
    assert_matches_sql(table.read(), expected.UPSERTED_CUSTOMERS_SQL, odd_data)
    valid_predicate = "length(user_id) <= 50 AND credit_score IS NOT NULL AND grade IN ('A', 'B', 'C')"
    quarantine_df = FileTable(spark, f"{work}/quarantine").read().drop("reason")
    assert_matches_sql(
        quarantine_df,
        f"FROM score_responses WHERE ({valid_predicate}) IS NOT TRUE",
        odd_data,
    )


def test_upserts_into_database(
    spark, odd_data, database, table_names, work, with_stops
):
    table = create_customers_copy(spark, odd_data, next(table_names), database)
    with_stops(
        lambda: credit.upsert_scores(
            stream_dataset(spark, odd_data, "score_responses"), table, work, NOW
        )
    )
    assert_matches_sql(table.read(), expected.UPSERTED_CUSTOMERS_SQL, odd_data)


@pytest.mark.usefixtures("small_keys_are_hot")
def test_request_response_matching(spark, feed, odd_data, work):
    outcomes_df = feed(
        lambda *input_dfs: credit.match_responses(*input_dfs, work),
        "score_requests",
        "score_responses",
    )
    assert_matches_sql(
        outcomes_df.drop("scored_at"), expected.REQUEST_OUTCOMES_SQL, odd_data
    )
    assert -1 in {
        row.request_id for row in FileTable(spark, f"{work}/waiting").read().collect()
    }


@pytest.mark.parametrize("job", ["files", "board", "alerts", "upserts", "matching"])
def test_single_row_batch_has_bounded_write_amplification(
    spark, small_data, inbox, work, job
):
    file_row, request = (
        read_dataset_rows(small_data, name)[0]
        for name in ("sensor_files", "score_requests")
    )
    reading = ("SENSOR_417", datetime(2026, 3, 10, 12), 140.0, "on", date(2026, 3, 10))

    def upsert(responses_df, work_folder):
        credit.upsert_scores(
            responses_df, FileTable(spark, f"{work}/customers"), work_folder
        )

    run_job, dataset_names, row = {
        "files": (
            sensors.load_new_files,
            ["sensor_files"],
            (10**9, *file_row[1:4], '[{"temperature": 20}]'),
        ),
        "board": (sensors.sensor_board, ["sensor_raw"], reading),
        "alerts": (sensors.overheat_alerts, ["sensor_raw"], reading),
        "upserts": (upsert, ["score_responses"], (10**9, 1, NOW, "C1000000", 700, "B")),
        "matching": (
            credit.match_responses,
            ["score_requests", "score_responses"],
            (-5, *request[1:]),
        ),
    }[job]
    create_customers_copy(spark, small_data, f"{work}/customers")
    written_row_counts = []
    for batch in (
        {name: read_dataset_rows(small_data, name) for name in dataset_names},
        {dataset_names[0]: [row]},
    ):
        write_datasets(inbox, batch)
        run_job(*(stream_dataset(spark, inbox, name) for name in dataset_names), work)
        written_row_counts.append(count_written_rows(work))
    assert 1 <= written_row_counts[1] - written_row_counts[0] <= 4


def test_late_reading_merges_bursts_across_midnight_and_retracts_old_alerts(
    spark, inbox, work
):
    def run_batch(*timestamps):
        rows = [
            (
                "S1",
                datetime.fromisoformat(f"2026-03-{ts}"),
                120.0,
                "on",
                date(2026, 3, 4),
            )
            for ts in timestamps
        ]
        write_datasets(inbox, {"sensor_raw": rows})
        return to_multiset(
            sensors.overheat_alerts(stream_dataset(spark, inbox, "sensor_raw"), work)
            .read()
            .select("anomalies")
        )

    assert run_batch(*["02 08:00"] * 4, *["02 23:30"] * 3, *["03 00:30"] * 3) == {
        (4,): 1,
        (3,): 2,
    }
    assert run_batch("03 00:00") == {(4,): 1, (7,): 1}


def test_mid_burst_reading_and_clock_reset_do_not_rewrite_other_partitions(
    spark, inbox, work
):
    def run_batch(*timestamps):
        write_datasets(
            inbox,
            {
                "sensor_raw": [
                    ("S1", ts, 120.0, "on", date(2026, 3, 9)) for ts in timestamps
                ]
            },
        )
        return sensors.overheat_alerts(stream_dataset(spark, inbox, "sensor_raw"), work)

    three_day_burst = [
        datetime(2026, 3, 4) + timedelta(minutes=30 * step) for step in range(144)
    ]
    unaffected_files = (
        run_batch(*[datetime(2026, 3, 2, 8)] * 3, *three_day_burst)
        .read([date(2026, 3, 2)])
        .inputFiles()
    )
    alerts = run_batch(datetime(2026, 3, 4, 12, 1), datetime(2000, 1, 1))
    assert to_multiset(alerts.read().select("anomalies")) == {(3,): 1, (145,): 1}
    assert alerts.read([date(2026, 3, 2)]).inputFiles() == unaffected_files


def test_log_compaction_preserves_results_progress_and_unaffected_partitions(
    spark, inbox, work
):
    def run_batch(*timestamps):
        rows = [
            (
                "S1",
                datetime.fromisoformat(f"2026-03-{ts}"),
                120.0,
                "on",
                date(2026, 3, 6),
            )
            for ts in timestamps
        ]
        write_datasets(inbox, {"sensor_raw": rows})
        return sensors.overheat_alerts(stream_dataset(spark, inbox, "sensor_raw"), work)

    unaffected_files = (
        run_batch(*["01 08:00", "02 23:30", "03 00:30"] * 3)
        .read([date(2026, 3, 1)])
        .inputFiles()
    )
    alerts = run_batch("03 00:00")
    rows_before = to_multiset(alerts.read())
    progress_before = alerts.table.latest().marks
    assert alerts.table.read().count() == 5
    alerts.fold()
    compacted_snapshot = alerts.table.latest()
    alerts.fold()
    assert (
        to_multiset(alerts.read()),
        alerts.table.read().count(),
        alerts.table.latest(),
    ) == (rows_before, 2, compacted_snapshot)
    assert (
        compacted_snapshot.marks == progress_before
        and alerts.read([date(2026, 3, 1)]).inputFiles() == unaffected_files
    )
    assert to_multiset(run_batch("03 00:40").read().select("anomalies")) == {
        (3,): 1,
        (8,): 1,
    }


def test_stream_preserves_run_date_partition_column(spark, odd_data, inbox, work):
    read_dataset(spark, odd_data, "sensor_raw").write.parquet(
        f"{inbox}/sensor_raw.parquet", partitionBy="ds"
    )
    readings_df = sensors.deduplicate_readings(
        stream_dataset(spark, inbox, "sensor_raw"), work
    ).read()
    assert_matches_sql(readings_df, expected.DISTINCT_ON_TIME_READINGS_SQL, odd_data)


def test_empty_overwrite_supersedes_late_arriving_older_write(spark, inbox, work):
    def run_batch(file_id, *temperatures):
        body = json.dumps([{"temperature": celsius} for celsius in temperatures])
        write_datasets(
            inbox,
            {"sensor_files": [(file_id, "a.json", date(2026, 3, file_id), NOW, body)]},
        )
        table = sensors.load_new_files(
            stream_dataset(spark, inbox, "sensor_files"), work
        )
        return [row.temperature_c for row in table.read().collect()]

    assert [run_batch(1, 20), run_batch(3), run_batch(2, 30)] == [[20.0], [], []]


def test_compacting_loaded_files_drops_only_superseded_rows(spark, inbox, work):
    def run_batch(*writes):
        rows = [
            (
                file_id,
                path,
                date(2026, 3, day),
                NOW,
                json.dumps([{"temperature": file_id}]),
            )
            for file_id, path, day in writes
        ]
        write_datasets(inbox, {"sensor_files": rows})
        return sensors.load_new_files(
            stream_dataset(spark, inbox, "sensor_files"), work
        )

    def get_file_ids(table_name):
        return sorted(
            row.file_id
            for row in FileTable(spark, f"{work}/{table_name}").read().collect()
        )

    run_batch((1, "a.json", 1), (2, "b.json", 2), (3, "c.json", 2))
    loaded_files = run_batch((5, "b.json", 2))
    readings_table = FileTable(spark, f"{work}/readings")
    rows_before = to_multiset(loaded_files.read())
    unaffected_files = readings_table.read([date(2026, 3, 1)]).inputFiles()
    # A batch interrupted between its two appends leaves readings whose file_id is not yet in the files table.
    readings_table.append(
        readings_table.read().filter("file_id = 5").replace(5, 9, "file_id")
    )
    loaded_files.fold()
    compacted_snapshot = readings_table.latest()
    loaded_files.fold()
    assert (
        to_multiset(loaded_files.read()),
        get_file_ids("readings"),
        get_file_ids("files"),
    ) == (rows_before, [1, 3, 5, 9], [1, 3, 5])
    assert (
        readings_table.latest() == compacted_snapshot
        and readings_table.read([date(2026, 3, 1)]).inputFiles() == unaffected_files
    )
    assert to_multiset(run_batch((4, "b.json", 2)).read()) == rows_before
