"""Compare each query expressible in SQL with its reference SQL on typical, edge-case and empty data."""

import pytest

from kilnbook.queries import sensor_jobs, steps, streams
from tests.support.frames import assert_matches_sql, to_multiset, read_dataset_rows

EXPECTED_STREAM_SQL = {
    streams.sensor_stream_new_files: streams.READINGS_OF_CURRENT_FILES_SQL,
    streams.sensor_stream_dedup: streams.DISTINCT_ON_TIME_READINGS_SQL,
    streams.sensor_stream_hourly_windows: streams.SLIDING_WINDOWS_SQL,
    streams.sensor_stream_overheat_alerts: streams.OVERHEAT_ALERTS_SQL,
    streams.sensor_stream_latest_state: streams.SENSOR_BOARD_SQL,
    streams.credit_stream_scoring: streams.RESPONSES_TO_VALID_REQUESTS_SQL,
    streams.credit_stream_upsert_scores: streams.UPSERTED_CUSTOMERS_SQL,
    streams.credit_stream_match_responses: streams.REQUEST_OUTCOMES_SQL,
    steps.readings_from_new_files: steps.READINGS_IN_FAHRENHEIT_SQL,
}


@pytest.mark.parametrize("query", EXPECTED_STREAM_SQL, ids=lambda query: query.__name__)
def test_stream_matches_sql(spark, any_data, query):
    assert_matches_sql(query(spark, any_data), EXPECTED_STREAM_SQL[query], any_data)


@pytest.mark.parametrize(
    ("query", "sql", "generated", "starts_filled"),
    [
        (
            sensor_jobs.sensor_etl_daily,
            sensor_jobs.LOADED_BY_DAILY_JOB_SQL,
            ["id"],
            False,
        ),
        (
            sensor_jobs.sensor_etl_staged,
            sensor_jobs.LOADED_THROUGH_FILES_SQL,
            ["id"],
            False,
        ),
        (
            sensor_jobs.sensor_load_database,
            sensor_jobs.READINGS_AFTER_DIRECT_LOAD_SQL,
            ["id", "created_at"],
            True,
        ),
        (
            sensor_jobs.sensor_readings_merge,
            sensor_jobs.READINGS_AFTER_MERGE_SQL,
            ["id"],
            True,
        ),
        (steps.readings_after_append, steps.READINGS_AFTER_APPEND_SQL, ["id"], True),
        (steps.readings_after_etl, steps.READINGS_AFTER_ETL_SQL, ["id"], True),
    ],
    ids=["daily", "staged", "database", "merge", "append", "daily_with_history"],
)
def test_load_matches_sql_and_assigns_new_unique_ids(
    spark, any_data, query, sql, generated, starts_filled
):
    result_df = query(spark, any_data)
    assert_matches_sql(result_df.drop(*generated), sql, any_data)

    rows = result_df.collect()
    existing_rows = (
        read_dataset_rows(any_data, "sensor_readings") if starts_filled else []
    )
    max_existing_id = max((row[0] for row in existing_rows), default=0)
    assert len({row.id for row in rows}) == len(rows)
    assert to_multiset(
        row[:6] for row in rows if row.id <= max_existing_id
    ) == to_multiset(existing_rows)
    assert all(row[column] is not None for row in rows for column in generated)
