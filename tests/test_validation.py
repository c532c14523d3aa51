import math

import pytest
from pyspark.errors import SparkRuntimeException

from kilnbook.operators.validation import enforce_schema, require_rows, validate_records
from kilnbook.schemas import SCORE_REQUEST_SCHEMA

RAW_REQUEST_SCHEMA = "user_id string, income string, loan_amt string"


def test_all_errors_are_listed_in_schema_order(frame):
    requests = [
        ("", " +7200.0 ", "1"),
        (None, "5000.5", None),
        ("x" * 51, "1", "2147483648"),
        ("🔥" * 50, "", "-0"),
    ]
    assert validate_records(
        frame(requests, RAW_REQUEST_SCHEMA), SCORE_REQUEST_SCHEMA
    ).collect() == [
        ("", 7200, 1, None),
        (None, None, None, "user_id:missing,income:not_integer,loan_amt:missing"),
        ("x" * 51, 1, None, "user_id:too_long,loan_amt:out_of_range"),
        ("🔥" * 50, None, 0, "income:not_integer"),
    ]


def test_other_numeric_types_must_be_integral_and_in_range(frame):
    requests = [
        ("a", 1e7, 5),
        ("b", 5000.5, 2**31),
        ("c", math.nan, 0),
        ("d", math.inf, 0),
    ]
    df = frame(requests, "user_id string, income double, loan_amt long")
    assert validate_records(df, SCORE_REQUEST_SCHEMA).collect() == [
        ("a", 10_000_000, 5, None),
        ("b", None, None, "income:not_integer,loan_amt:out_of_range"),
        ("c", None, 0, "income:not_integer"),
        ("d", None, 0, "income:not_integer"),
    ]


def test_reports_missing_and_mistyped_columns_and_preserves_extra_columns(frame):
    row = validate_records(
        frame([(7, 1, "kept")], "user_id int, income int, note string"),
        SCORE_REQUEST_SCHEMA,
    ).first()
    assert (row.errors, row.note) == ("user_id:wrong_type,loan_amt:missing", "kept")


def test_enforce_schema_fails_even_if_invalid_column_is_not_selected(frame):
    df = enforce_schema(
        frame([("a", "1", "1"), ("b", "abc", "1")], RAW_REQUEST_SCHEMA),
        SCORE_REQUEST_SCHEMA,
    )
    with pytest.raises(SparkRuntimeException, match="income:not_integer"):
        df.select("user_id").collect()


def test_require_rows(frame):
    df = frame([(1,)], "number int")
    assert require_rows(df, "none") is df
    with pytest.raises(ValueError, match="nothing there"):
        require_rows(df.filter("number > 1"), "nothing there")
