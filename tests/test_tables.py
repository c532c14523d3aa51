"""Contract tests shared by file-backed and database-backed tables."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from kilnbook.schemas import CUSTOMERS_SCHEMA, SCORE_COLUMNS
from kilnbook.sources.tables import (
    append_readings,
    ensure_table,
    full_refresh,
    insert_unique_rows,
    load_run_dates,
    read_table,
)
from tests.support.frames import to_multiset

NOW = datetime(2026, 3, 8, 2, 30)
LATER = datetime(2026, 4, 1)
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
SCORES_SCHEMA = "user_id string, credit_score int, grade string"
LOADS_SCHEMA = "sensor_id string, ds date"


def test_ensure_table_creates_empty_table_and_is_idempotent(frame, customers):
    empty_df = read_table(ensure_table(customers))
    assert (empty_df.dtypes, empty_df.collect()) == (
        [(f.name, f.dataType.simpleString()) for f in CUSTOMERS_SCHEMA],
        [],
    )
    insert_unique_rows(
        frame([("a", 700, "B")], SCORES_SCHEMA), customers, "user_id", NOW
    )
    assert read_table(ensure_table(customers)).collect() == [
        ("a", None, None, 700, "B", NOW)
    ]


@pytest.mark.parametrize("bad_key", ["stored", "new", None, "x" * 51])
def test_insert_fails_atomically_on_existing_duplicate_or_invalid_key(
    frame, customers, bad_key
):
    insert_unique_rows(
        frame([("stored", 700, "B")], SCORES_SCHEMA),
        ensure_table(customers),
        "user_id",
        NOW,
    )
    with pytest.raises((ValueError, SparkRuntimeException), match="user_id"):
        insert_unique_rows(
            frame([("new", 1, "C"), (bad_key, 2, "C")], SCORES_SCHEMA),
            customers,
            "user_id",
            NOW,
        )
    assert customers.read().count() == 1


def test_update_matches_keys_exactly_and_preserves_other_rows_and_columns(
    frame, customers
):
    keys = ["a", "a ", " a", "A", "", " ", "O'Hara", "🔥" * 50, "b", "c", "d"]
    insert_unique_rows(
        frame([(key, 1, "") for key in keys], SCORES_SCHEMA),
        ensure_table(customers),
        "user_id",
        NOW,
    )
    changes = {"a ": (800, "A"), "": (None, None), "unknown": (5, "C")}
    customers.update(
        frame([(key, *values) for key, values in changes.items()], SCORES_SCHEMA),
        "user_id",
        SCORE_COLUMNS,
    )
    assert to_multiset(customers.read()) == to_multiset(
        (key, None, None, *changes.get(key, (1, "")), NOW) for key in keys
    )


def test_merge_updates_existing_keys_and_inserts_new_keys(frame, customers):
    insert_unique_rows(
        frame([("a", 1, "C"), ("b", 2, "C")], SCORES_SCHEMA),
        ensure_table(customers),
        "user_id",
        NOW,
    )
    changes = [("a", None, "B", LATER), ("a ", 800, "A", LATER), (None, 5, "C", LATER)]
    for _ in range(2):
        customers.merge(
            frame(changes, f"{SCORES_SCHEMA}, created_at timestamp_ntz"),
            "user_id",
            SCORE_COLUMNS,
        )
    assert to_multiset(customers.read().drop("income", "loan_amt")) == to_multiset(
        [("a", None, "B", NOW), ("a ", 800, "A", LATER), ("b", 2, "C", NOW)]
    )


def test_full_refresh_replaces_all_rows_atomically(frame, customers):
    insert_unique_rows(
        frame([("a", 700, "B"), ("b", 500, "C")], SCORES_SCHEMA),
        ensure_table(customers),
        "user_id",
        NOW,
    )
    with pytest.raises(SparkRuntimeException, match="Repeated user_id"):
        full_refresh(
            frame([("a", 1), ("a", 2)], "user_id string, income int"),
            customers,
            "user_id",
            LATER,
        )
    assert customers.read().count() == 2
    full_refresh(
        frame([("a", 5000)], "user_id string, income int"), customers, "user_id", LATER
    )
    assert customers.read().collect() == [("a", 5000, None, None, None, LATER)]


def test_append_readings_keeps_duplicates_and_assigns_higher_ids_and_created_at(
    frame, readings
):
    ensure_table(readings).append(
        frame(
            [(500, "old", NOW)], "id long, sensor_id string, created_at timestamp_ntz"
        )
    )
    for _ in range(2):
        append_readings(
            frame(
                [("S1", MONDAY), ("S1", MONDAY), (None, TUESDAY), ("", None)],
                LOADS_SCHEMA,
            ),
            readings,
        )
    new_rows = readings.read().filter("id > 500").collect()
    assert len({row.id for row in new_rows if row.created_at}) == 8
    assert max(row.id for row in new_rows) < 1_000_000
    assert to_multiset((row.sensor_id,) for row in new_rows) == {
        ("S1",): 4,
        (None,): 2,
        ("",): 2,
    }


def test_reloading_run_date_overwrites_its_rows_without_reusing_ids(frame, readings):
    load_run_dates(
        frame([("a", MONDAY), ("b", TUESDAY)], LOADS_SCHEMA),
        ensure_table(readings),
        [MONDAY, TUESDAY],
        NOW,
    )
    initial_ids = {row.sensor_id: row.id for row in readings.read().collect()}
    load_run_dates(frame([], LOADS_SCHEMA), readings, [TUESDAY], NOW, {"progress": 3})
    assert [(row.sensor_id, row.id) for row in readings.read().collect()] == [
        ("a", initial_ids["a"])
    ]
    load_run_dates(
        frame([("c", MONDAY), ("ignored", TUESDAY)], LOADS_SCHEMA),
        readings,
        [MONDAY],
        NOW,
    )
    (row,) = readings.read().collect()
    assert (row.sensor_id, row.id > max(initial_ids.values())) == ("c", True)
    assert (readings.mark("progress"), readings.mark("other")) == (3, None)
