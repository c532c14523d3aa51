from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from kilnbook.functions.clock import DAY
from kilnbook.operators import skew
from kilnbook.operators.sequences import (
    find_consecutive_runs,
    with_day_slices,
    with_range_slices,
    with_next_within,
    with_previous_value,
    with_trailing_stats,
)
from tests.support.frames import to_multiset

POINTS_SCHEMA = "key string, second long, value double"


@pytest.fixture(scope="module")
def points():
    """Return sorted points on a time grid aligned with slice boundaries, with runs spanning several slices."""
    rng = Random(3)
    grid = range(-2 * DAY, 6 * DAY, DAY // 12)
    constant_points = [("steady", second, 1.0) for second in grid]
    random_points = [
        (key, second + rng.choice([0, 0, 1]), rng.choice([1.0, 1.0, 1.0, 2.0]))
        for key, density in (("dense", 0.9), ("sparse", 0.15))
        for second in grid
        if rng.random() < density
    ]
    return sorted(constant_points + random_points)


@pytest.fixture
def many_slices(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(
    "slicer", [with_day_slices, lambda df: with_range_slices(df, "key", ["second"])]
)
def test_runs_continue_across_slices(frame, points, slicer):
    expected = []
    for (key, value), run in groupby(points, lambda point: (point[0], point[2])):
        seconds = [second for _, second, _ in run]
        next_run_start = min(
            (second for k, second, _ in points if k == key and second > seconds[-1]),
            default=None,
        )
        expected.append(
            (key, value, seconds[0], seconds[-1], len(seconds), value, next_run_start)
        )
    assert to_multiset(
        find_consecutive_runs(
            slicer(frame(points, POINTS_SCHEMA)),
            "key",
            "second",
            F.col("value"),
            "value",
        )
    ) == to_multiset(expected)


@pytest.mark.usefixtures("many_slices")
def test_range_slices_are_balanced_for_single_key_and_timestamp(spark):
    df = spark.range(8_000).withColumns({"key": F.lit("hot"), "second": F.lit(0)})
    slice_sizes = (
        with_range_slices(df, "key", ["second", "id"])
        .groupBy("slice")
        .count()
        .collect()
    )
    assert len(slice_sizes) == 8
    assert max(size for _, size in slice_sizes) < 2_000


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(
    "min_hot_rows", [0, skew.MIN_HOT_ROWS], ids=["sliced", "whole"]
)
def test_previous_value_skips_duplicates_and_nulls(
    frame, points, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", min_hot_rows)
    rows = [
        (key, second, float(i) if i % 70 == 5 else None)
        for i, (key, second, _) in enumerate(points)
    ]
    expected = [
        (
            *row,
            next(
                (
                    value
                    for key, _, value in reversed(rows[:i])
                    if key == row[0] and value is not None
                ),
                None,
            ),
        )
        for i, row in enumerate(rows)
    ]
    assert to_multiset(
        with_previous_value(frame(rows * 2, POINTS_SCHEMA), "key", ["second"], "value")
    ) == to_multiset(expected)


@pytest.mark.parametrize("reach", [DAY // 12, 2 * DAY])
def test_next_point_is_found_across_slices(frame, points, reach):
    expected = [
        (
            key,
            second,
            min(
                (s for k, s, _ in points if k == key and second < s <= second + reach),
                default=None,
            ),
        )
        for key, second, _ in points
    ]
    result_df = with_next_within(frame(points, POINTS_SCHEMA), "key", [], reach)
    assert to_multiset(result_df.select("key", "second", "next.second")) == to_multiset(
        expected
    )


def test_trailing_stats_include_window_start_and_exclude_current_row(frame, points):
    span, expected = DAY // 4, []
    for key, second, value in points:
        window = [v for k, s, v in points if k == key and second - span <= s < second]
        mean = sum(window) / len(window) if window else None
        expected.append(
            (key, second, value, len(window), max(window, default=None), mean)
        )
    assert to_multiset(
        with_trailing_stats(frame(points, POINTS_SCHEMA), "key", "value", span)
    ) == to_multiset(expected)


@pytest.mark.parametrize("span", [1, DAY // 12, 25_000, DAY, 3 * DAY])
def test_trailing_stats_cross_slices_and_handle_nulls_for_any_window_size(
    frame, points, span
):
    rows = [
        (
            None if key == "dense" else key,
            second,
            None if i % 7 == 0 else float(i % 11),
            "kept",
        )
        for i, (key, second, _) in enumerate(points)
    ]
    expected = []
    for row in rows:
        window = [
            v
            for k, s, v, _ in rows
            if k == row[0] and row[1] - span <= s < row[1] and v is not None
        ]
        expected.append(
            (
                *row,
                len(window),
                max(window, default=None),
                sum(window) / len(window) if window else None,
            )
        )
    null_time_row = ("steady", None, 1.0, "kept")
    result_df = with_trailing_stats(
        frame([*rows, null_time_row], f"{POINTS_SCHEMA}, slice string"),
        "key",
        "value",
        span,
    )
    assert to_multiset(result_df.dropna(subset="second")) == to_multiset(expected)
    assert [row[:4] for row in result_df.filter("second IS NULL").collect()] == [
        null_time_row
    ]
