import pytest
from pyspark.errors import SparkRuntimeException

from kilnbook.operators.keyed import latest_per_key, update_by_key
from tests.support.frames import to_multiset

TARGET_SCHEMA = "key string, score int, note string"
UPDATES_SCHEMA = "key string, score int"


def test_update_writes_nulls_and_ignores_unmatched_keys(frame):
    target_df = frame([("a", 1, "x"), ("b", 2, "y"), ("c", 3, "z")], TARGET_SCHEMA)
    updates_df = frame(
        [("a", 10), ("b", None), ("c ", 30), (None, 40), (None, 50)], UPDATES_SCHEMA
    )
    result_df = update_by_key(target_df, updates_df, "key", ["score"])
    assert to_multiset(result_df) == to_multiset(
        [("a", 10, "x"), ("b", None, "y"), ("c", 3, "z")]
    )


def test_update_rejects_duplicate_keys(frame):
    result_df = update_by_key(
        frame([("a", 1, "x")], TARGET_SCHEMA),
        frame([("a", 2), ("a", 3)], UPDATES_SCHEMA),
        "key",
        ["score"],
    )
    with pytest.raises(SparkRuntimeException, match="Repeated key: a"):
        result_df.collect()


def test_latest_per_key_returns_entire_row_including_nulls(frame):
    df = frame([("a", 1, "old"), ("a", 2, None), ("b", 1, "only")], TARGET_SCHEMA)
    assert to_multiset(latest_per_key(df, ["key"], ["score"])) == to_multiset(
        [("a", 2, None), ("b", 1, "only")]
    )


def test_update_preserves_rows_where_filter_hint_is_false_or_null(frame):
    target_df = frame([("a", 1), ("b", 2), ("c", None)], "key string, value int")
    result_df = update_by_key(
        target_df,
        frame([("a", 9)], "key string, value int"),
        "key",
        ["value"],
        target_df.value == 1,
    )
    assert to_multiset(result_df) == to_multiset([("a", 9), ("b", 2), ("c", None)])
