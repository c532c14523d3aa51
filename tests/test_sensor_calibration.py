from datetime import date, timedelta
from random import Random
from statistics import median

import pytest

from kilnbook.plans.sensors.calibration import sigma_clipped_limits, detect_level_shifts
from kilnbook.queries.sensor_reports import sensor_clipped_limits, sensor_level_shifts
from tests.support.by_hand import clip, group_by_key, measured, stretches
from tests.support.frames import read_dataset_rows

START_DATE = date(2026, 3, 1)


def assert_close(actual, expected):
    actual = sorted(actual.collect())
    expected = sorted(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert list(row) == [
            pytest.approx(value, abs=1e-9) if isinstance(value, float) else value
            for value in expected_row
        ]


def reference_clipped_stats(raw_rows):
    temps_by_sensor = group_by_key(
        (sensor, celsius) for sensor, _, celsius in measured(raw_rows)
    )
    return [
        (sensor, *clip(values))
        for sensor, values in temps_by_sensor.items()
        if len(values) >= 20
    ]


def reference_segments(raw_rows):
    daily_temps = group_by_key(
        ((sensor, day), celsius)
        for sensor, day, celsius in measured(raw_rows)
        if celsius < 100
    )
    daily_medians = group_by_key(
        (sensor, (day, median(values)))
        for (sensor, day), values in sorted(daily_temps.items())
    )
    return [
        (sensor, *segment)
        for sensor, medians in daily_medians.items()
        for segment in stretches(medians)
    ]


def test_clipped_limits_match_reference(spark, any_data):
    assert_close(
        sensor_clipped_limits(spark, any_data),
        reference_clipped_stats(read_dataset_rows(any_data, "sensor_raw")),
    )


@pytest.mark.parametrize("as_hot_sensors", [False, True])
def test_clipping_stops_after_ten_iterations_or_on_convergence(
    frame, request, monkeypatch, as_hot_sensors
):
    if as_hot_sensors:
        request.getfixturevalue("small_keys_are_hot")
        monkeypatch.setattr(
            "kilnbook.plans.sensors.calibration.MOST_VALUES_IN_TASK", 10
        )
    rng = Random(2)
    temps_by_sensor = {
        "endless": [rng.gauss(60, 1) for _ in range(60)]
        + [70 + 4.0**power for power in range(13)],
        "settling": [rng.gauss(60, 5) for _ in range(90)] + [-999.0, 150.0, 150.0],
        "constant": [0.1] * 30,
        "too few": [1.0] * 19,
    }
    raw_rows = [
        (sensor, None, celsius, None, START_DATE)
        for sensor, values in temps_by_sensor.items()
        for celsius in values
    ]
    limits_df = sigma_clipped_limits(frame(raw_rows, "sensor_raw"))
    assert_close(limits_df, reference_clipped_stats(raw_rows))
    assert limits_df.filter("sensor_id = 'endless'").first().rounds == 10


def test_level_shifts_match_brute_force_reference(spark, any_data):
    assert_close(
        sensor_level_shifts(spark, any_data),
        reference_segments(read_dataset_rows(any_data, "sensor_raw")),
    )


def test_level_shifts_handle_ties_and_threshold_boundaries(frame):
    temps_by_sensor = {
        "tie": [50.0] * 3 + [70.0] * 3 + [50.0] * 3,
        "exactly five": [50.0] * 3 + [55.0] * 3,
        "just over": [50.0] * 3 + [55.01] * 3,
        "too short": [50.0] * 3 + [90.0] * 2,
    }
    raw_rows = [
        (sensor, None, celsius, None, START_DATE + timedelta(days=2 * i))
        for sensor, values in temps_by_sensor.items()
        for i, celsius in enumerate(values)
    ]
    segments_df = detect_level_shifts(frame(raw_rows, "sensor_raw"))
    assert_close(segments_df, reference_segments(raw_rows))
    segment_counts = dict(segments_df.groupBy("sensor_id").count().collect())
    assert segment_counts == {
        "tie": 3,
        "exactly five": 1,
        "just over": 2,
        "too short": 1,
    }
