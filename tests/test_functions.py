import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kilnbook.functions.clock import from_seconds, seconds_between, to_seconds
from kilnbook.functions.scoring import bounded_draw, credit_grade, credit_score
from kilnbook.functions.text import parse_file_time, parse_finite, parse_int
from kilnbook.operators.readings import (
    add_fahrenheit,
    filter_normal_readings,
    switch_state,
)
from tests.support import by_hand
from tests.support.odd_data import INVALID_AMOUNT_STRINGS, VALID_AMOUNT_STRINGS


@pytest.fixture
def evaluate(frame):
    def apply_to_values(column_fn, values, data_type="string"):
        return [
            row[0]
            for row in frame(zip(values), f"value {data_type}")
            .select(column_fn(F.col("value")))
            .collect()
        ]

    return apply_to_values


def test_only_finite_temperatures_below_threshold_are_converted(frame):
    temperatures = [
        -40.0,
        20.0,
        36.6,
        99.99,
        100.0,
        150.0,
        None,
        math.nan,
        math.inf,
        -math.inf,
    ]
    converted_df = add_fahrenheit(
        filter_normal_readings(frame(zip(temperatures), "temperature double"))
    )
    assert [row.temperature_f for row in converted_df.collect()] == [
        -40.0,
        68.0,
        97.88000000000001,
        211.982,
    ]


def test_credit_score_and_grade_boundaries(frame):
    cases = [
        (300, 3000, 330, "C"),
        (549, 5000, 599, "C"),
        (550, 5000, 600, "B"),
        (599, 20000, 799, "B"),
        (600, 20000, 800, "A"),
        (600, 40000, 990, "A"),
        (300, 999, 300, "C"),
        (300, -1500, 280, "C"),
        (300, 2**31 - 1, 990, "A"),
        (300, -(2**31), -21_474_540, "C"),
        (300, None, None, None),
        (None, 5000, None, None),
    ]
    score = credit_score(F.col("income"), F.col("draw"))
    assert (
        frame(cases, "draw int, income int")
        .select("*", score, credit_grade(score))
        .collect()
        == cases
    )


def test_bounded_draw_is_deterministic_for_key_and_seed(evaluate):
    keys = ["C001", "C002", "C003", None]
    assert evaluate(bounded_draw, keys) == [520, 344, 574, None]
    assert evaluate(lambda key: bounded_draw(key, seed=43), keys) != [
        520,
        344,
        574,
        None,
    ]


def test_bounded_draw_is_uniformly_distributed(spark):
    counts = dict(
        spark.range(60_200)
        .groupBy(bounded_draw(F.col("id").cast("string")))
        .count()
        .collect()
    )
    assert sorted(counts) == list(range(300, 601))
    assert 140 < min(counts.values()) <= max(counts.values()) < 260


def test_bounded_draw_rejects_empty_range(spark):
    with pytest.raises(ValueError, match="empty range"):
        bounded_draw(F.lit("key"), 5, 4)


def test_integers_are_parsed_strictly(evaluate):
    assert evaluate(parse_int, VALID_AMOUNT_STRINGS) == [
        by_hand.amount(text) for text in VALID_AMOUNT_STRINGS
    ]
    assert set(evaluate(parse_int, INVALID_AMOUNT_STRINGS)) == {None}


def test_finite_floats_are_parsed_strictly(evaluate):
    assert evaluate(parse_finite, ["7", "-.5", "5.", "+1e-3"]) == [
        7.0,
        -0.5,
        5.0,
        0.001,
    ]
    assert set(
        evaluate(
            parse_finite, ["NaN", "inf", "1e999", "5d", " 5", "5\n", "0x10", "", None]
        )
    ) == {None}


def test_file_timestamps_are_parsed_strictly(evaluate):
    assert evaluate(parse_file_time, ["2026-03-08 02:30:00"]) == [
        datetime(2026, 3, 8, 2, 30)
    ]
    invalid_timestamps = [
        "2026-02-30 08:00:00",
        "2026-03-04 24:00:00",
        "2026-03-04 23:59:60",
        "2026-03-04",
        "2026-03-04T08:00:00",
    ]
    assert set(evaluate(parse_file_time, invalid_timestamps)) == {None}


def test_switch_state_ignores_only_surrounding_spaces_and_case(evaluate):
    assert evaluate(switch_state, [" oN ", "OFF", "\ton", "o n", "", None]) == [
        True,
        False,
        None,
        None,
        None,
        None,
    ]


def test_epoch_seconds_conversion_ignores_daylight_saving(evaluate):
    timestamps = [datetime(2026, 3, 8, hour, 30) for hour in (1, 2, 3)] + [
        datetime(1969, 12, 31, 23, 59, 59)
    ]
    assert evaluate(to_seconds, timestamps, "timestamp_ntz") == [
        1772933400,
        1772937000,
        1772940600,
        -1,
    ]
    assert (
        evaluate(
            lambda timestamp: from_seconds(to_seconds(timestamp)),
            timestamps,
            "timestamp_ntz",
        )
        == timestamps
    )


def test_seconds_between_floors_positive_and_negative_durations(frame):
    earlier = datetime(2026, 3, 8, 1, 59, 59, 500_000)
    later = datetime(2026, 3, 8, 3)
    intervals_df = frame(
        [(earlier, later), (later, earlier)], "start timestamp_ntz, end timestamp_ntz"
    )
    assert intervals_df.select(
        seconds_between(F.col("start"), F.col("end"))
    ).collect() == [(3600,), (-3601,)]
