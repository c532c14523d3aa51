from collections import Counter

from kilnbook.plans.sensors.sketches import find_heavy_hitters
from kilnbook.queries import sensor_reports
from tests.support.by_hand import group_by_key, measured
from tests.support.frames import read_dataset_rows, run_sql


def test_approx_quantiles_are_observed_values_within_rank_error(spark, any_data):
    raw_rows = read_dataset_rows(any_data, "sensor_raw")
    temps_by_sensor = group_by_key(
        (sensor, celsius) for sensor, _, celsius in measured(raw_rows)
    )
    rows = sensor_reports.sensor_approx_quantiles(spark, any_data).collect()
    assert {row.sensor_id: row.readings for row in rows} == {
        sensor: len(values) for sensor, values in temps_by_sensor.items()
    }
    for sensor, num_readings, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in temps_by_sensor[sensor]
            assert (
                sum(value < estimate for value in temps_by_sensor[sensor])
                <= (quantile + 0.005) * num_readings
            )
            assert (
                sum(value <= estimate for value in temps_by_sensor[sensor])
                >= (quantile - 0.005) * num_readings
            )


def test_active_counts_are_within_five_percent(spark, any_data):
    exact_sql = """
    WITH used AS (SELECT * FROM sensor_raw WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL)
    SELECT day, count(*) FILTER (ds = day), count(DISTINCT sensor_id) FILTER (ds = day), count(DISTINCT sensor_id),
           count(DISTINCT (sensor_id, reading_time))
    FROM (SELECT DISTINCT ds AS day FROM used) JOIN used ON ds BETWEEN day - 6 AND day GROUP BY day ORDER BY day
    """
    exact_rows = [
        tuple(row.values()) for row in run_sql(exact_sql, any_data).to_pylist()
    ]
    approx_rows = sorted(
        sensor_reports.sensor_approx_active_counts(spark, any_data).collect()
    )
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert all(
            abs(approx - exact) <= max(0.05 * exact, 2)
            for approx, exact in zip(approx_row[2:], exact_row[2:])
        )


def test_heavy_hitters_include_all_frequent_sensors_and_exclude_infrequent_ones(
    spark, any_data
):
    counts = Counter(
        (day, sensor)
        for sensor, *_, day in read_dataset_rows(any_data, "sensor_raw")
        if sensor is not None
    )
    daily_totals = Counter(day for day, _ in counts.elements())
    heavy_hitters = sensor_reports.sensor_approx_heavy_reporters(
        spark, any_data
    ).collect()
    assert {row[:2] for row in heavy_hitters} >= {
        key for key, count in counts.items() if count > 0.01 * daily_totals[key[0]]
    }
    for day, sensor, total, estimate in heavy_hitters:
        assert total == daily_totals[day]
        assert counts[day, sensor] >= 0.005 * total
        assert abs(estimate - counts[day, sensor]) <= 0.0025 * total


def test_sketches_stay_within_error_bounds_at_capacity(spark, work):
    spark.range(400_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 99 = 1 THEN 'barely' ELSE string(id) END AS sensor_id",
        "double(id * 7919 % 400000) AS temperature",
        "DATE '2026-03-02' AS ds",
    ).write.parquet(f"{work}/sensor_raw.parquet")
    heavy_hitters_df = sensor_reports.sensor_approx_heavy_reporters(spark, work)
    estimated_counts = {
        row.sensor_id: row.estimated_rows for row in heavy_hitters_df.collect()
    }
    assert estimated_counts.keys() == {"hot", "barely"}
    assert (
        abs(estimated_counts["hot"] - 133_334) <= 1_000
        and abs(estimated_counts["barely"] - 4_041) <= 1_000
    )
    hot_row = (
        sensor_reports.sensor_approx_quantiles(spark, work)
        .filter("sensor_id = 'hot'")
        .first()
    )
    assert all(
        abs(estimate / 400_000 - quantile) < 0.005
        for estimate, quantile in zip(hot_row[2:], (0.5, 0.95, 0.99))
    )


def test_finds_heavy_hitters_across_one_year_of_run_dates(spark):
    raw_df = spark.range(365 * 600).selectExpr(
        "if(id % 600 < 200, 'hot', string(id)) AS sensor_id",
        "date_add(DATE '2025-03-02', int(id / 600)) AS ds",
    )
    heavy_hitters = find_heavy_hitters(raw_df.repartition(4)).collect()
    assert Counter(row[1:] for row in heavy_hitters) == {("hot", 600, 200): 365}
