import math
from datetime import datetime, timedelta
from itertools import product
from random import Random
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from kilnbook.models import anomalies
from kilnbook.models.anomalies import detect_anomalies, score_later_run
from kilnbook.models.clusters import cluster_sensors
from kilnbook.models.default_risk import (
    compare_with_formula,
    predict_default,
    split_train_test_by_time,
    train_default_model,
)
from kilnbook.models.forecast import backtest_forecast
from kilnbook.models.overheat_risk import predict_overheating
from kilnbook.models.scorecard import (
    NoUniqueFitError,
    Scorecard,
    fit_scorecard,
    refresh_with_scorecard,
)
from kilnbook.queries import learned
from kilnbook.queries.rehearsal import create_customers_copy
from kilnbook.queries.sql_parts import MEASURED_SQL, SCORABLE_SQL, TIMESTAMPED_SQL
from kilnbook.sources.datasets import read_dataset
from kilnbook.sources.folder_table import FileTable
from tests.support.by_hand import group_by_key, is_finite, measured, score_and_grade
from tests.support.frames import (
    assert_matches_sql,
    to_multiset,
    read_dataset_rows,
    get_physical_plan,
    run_sql,
)

LOANS_SQL = f"""
SELECT *, opened_at::DATE > (SELECT max(opened_at)::DATE - 28 FROM loan_outcomes) AS is_test
FROM loan_outcomes WHERE {SCORABLE_SQL} AND defaulted IN (0, 1)
"""
RUNS_SQL = f"""
SELECT sensor_id, ds, max(temperature) >= 100 AS overheated, ds > (SELECT max(ds) - 7 FROM sensor_raw) AS is_test
FROM sensor_raw WHERE {MEASURED_SQL} GROUP BY sensor_id, ds
"""
FORECAST_HOURS_SQL = f"""
WITH used AS (
    SELECT *, (SELECT max(ds) - 2 FROM sensor_raw) AS cut
    FROM sensor_raw WHERE {TIMESTAMPED_SQL} AND temperature >= 20 AND temperature < 100
)
SELECT sensor_id, date_trunc('hour', reading_time) AS hour_start, avg(temperature) AS actual_c, baseline_c
FROM used JOIN (
    SELECT sensor_id, avg(temperature) AS baseline_c FROM used WHERE ds < cut AND reading_time < cut GROUP BY ALL
) USING (sensor_id)
WHERE reading_time >= cut GROUP BY ALL
"""


def scalar(sql, data_dir):
    return run_sql(sql, data_dir)[0][0].as_py()


def test_default_model_predicts_each_test_loan(spark, any_data):
    predictions_df = learned.credit_default_model(spark, any_data)
    test_loans_sql = f"SELECT loan_id, defaulted FROM ({LOANS_SQL}) WHERE is_test"
    assert_matches_sql(predictions_df.drop("probability"), test_loans_sql, any_data)
    assert all(0 <= row.probability <= 1 for row in predictions_df.collect())


def test_default_model_beats_base_rate_and_is_saved_with_metrics(
    spark, medium_data, work
):
    loans_df = read_dataset(spark, medium_data, "loan_outcomes")
    predictions_df = train_default_model(loans_df, work)
    _, labels, probabilities = np.array(predictions_df.collect()).T
    base_rate = scalar(
        f"SELECT avg(defaulted) FROM ({LOANS_SQL}) WHERE NOT is_test", medium_data
    )
    auc = (
        np.sign(
            np.subtract.outer(probabilities[labels == 1], probabilities[labels == 0])
        ).mean()
        + 1
    ) / 2
    brier_score = ((labels - probabilities) ** 2).mean()
    baseline_brier_score = ((labels - base_rate) ** 2).mean()
    assert auc >= 0.80 and brier_score <= 0.85 * baseline_brier_score
    metrics = FileTable(spark, f"{work}/figures").read().drop("model").first()
    assert tuple(metrics) == pytest.approx(
        (len(labels), auc, brier_score, baseline_brier_score), abs=1e-4
    )
    inference_df = predict_default(
        loans_df.join(predictions_df, "loan_id", "left_semi").drop("defaulted"), work
    )
    assert to_multiset(inference_df.select("loan_id", "probability")) == to_multiset(
        predictions_df.drop("defaulted")
    )


def test_retraining_in_same_directory_replaces_served_model(spark, small_data, work):
    loans_df = read_dataset(spark, small_data, "loan_outcomes")
    train_default_model(loans_df, work)
    retrained_df = train_default_model(
        loans_df.withColumn("defaulted", 1 - loans_df.defaulted), work
    )
    inference_df = predict_default(split_train_test_by_time(loans_df)[1], work)
    assert to_multiset(inference_df.select("loan_id", "probability")) == to_multiset(
        retrained_df.drop("defaulted")
    )


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_approval_comparison_matches_reference_implementation(
    spark, request, work, data
):
    loans_df = read_dataset(spark, request.getfixturevalue(data), "loan_outcomes")
    probability_by_loan = {
        row.loan_id: row.probability
        for row in train_default_model(loans_df, work).collect()
    }
    _, test_df = split_train_test_by_time(loans_df)
    loans_with_user_id = [
        loan for loan in test_df.collect() if loan.user_id is not None
    ]
    scores_by_scorer = {
        "formula": [
            score_and_grade(loan.user_id, loan.income)[0] for loan in loans_with_user_id
        ],
        "model": [
            math.floor(990 - 690 * probability_by_loan[loan.loan_id] + 0.5)
            for loan in loans_with_user_id
        ],
    }
    expected = []
    for (scorer, scores), approval_pct in product(
        scores_by_scorer.items(), range(10, 101, 10)
    ):
        cutoff = sorted(scores, reverse=True)[
            math.ceil(approval_pct * len(scores) / 100) - 1
        ]
        outcomes = [
            loan.defaulted
            for loan, score in zip(loans_with_user_id, scores)
            if score >= cutoff
        ]
        expected.append(
            (scorer, approval_pct, cutoff, len(outcomes), sum(outcomes) / len(outcomes))
        )
    assert to_multiset(compare_with_formula(test_df, work)) == to_multiset(expected)


def test_negative_income_produces_negative_cutoff(spark, frame, small_data, work):
    train_default_model(read_dataset(spark, small_data, "loan_outcomes"), work)
    loans_df = frame([(1, "a", datetime(2026, 3, 2), -100_000, 1, 1)], "loan_outcomes")
    cutoffs_df = (
        compare_with_formula(loans_df, work)
        .where("scorer = 'formula'")
        .select("cutoff")
        .distinct()
    )
    assert cutoffs_df.collect() == [score_and_grade("a", -100_000)[:1]]
    assert cutoffs_df.first().cutoff <= -400


def test_model_has_lower_default_rate_than_formula(spark, medium_data):
    comparison_df = learned.credit_model_comparison(spark, medium_data).where(
        "approval_pct = 50"
    )
    default_rates = dict(comparison_df.select("scorer", "default_rate").collect())
    assert default_rates["model"] < default_rates["formula"]


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_scorecard_matches_maximum_likelihood_fit(spark, request, data):
    def build_design_matrix(income, loan_amt):
        return np.column_stack(
            [np.ones(len(income)), *np.log1p(np.maximum([income, loan_amt], 0.0))]
        )

    data_dir = request.getfixturevalue(data)
    loans_pdf = run_sql(LOANS_SQL, data_dir).to_pandas()
    weights = np.zeros(3)
    features = build_design_matrix(loans_pdf.income, loans_pdf.loan_amt)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            (features.T * probabilities * (1 - probabilities)) @ features,
            features.T @ (loans_pdf.defaulted - probabilities),
        )
    unscored_pdf = run_sql(
        f"FROM credit_customers WHERE credit_score IS NULL AND {SCORABLE_SQL}", data_dir
    ).to_pandas()
    expected_probabilities = 1 / (
        1
        + np.exp(
            -build_design_matrix(unscored_pdf.income, unscored_pdf.loan_amt) @ weights
        )
    )

    scores = learned.credit_scorecard_refresh(spark, data_dir).collect()
    assert {row[0]: row[1] for row in scores} == pytest.approx(
        dict(zip(unscored_pdf.user_id, expected_probabilities)), abs=1e-9
    )
    assert all(
        row.credit_score == math.floor(990 - 690 * row.probability + 0.5)
        for row in scores
    )


def test_scorecard_is_saved_and_only_scores_and_grades_change(spark, odd_data, work):
    table = create_customers_copy(spark, odd_data, f"{work}/customers")
    scores_df = refresh_with_scorecard(
        read_dataset(spark, odd_data, "loan_outcomes"), table, work
    )
    updates_by_user = {row.user_id: row[2:] for row in scores_df.collect()}
    original_rows = read_dataset_rows(odd_data, "credit_customers")
    assert to_multiset(table.read()) == to_multiset(
        (*row[:3], *updates_by_user.get(row[0], row[3:5]), row[5])
        for row in original_rows
    )
    loaded_scorecard = Scorecard.load(spark, f"{work}/scorecard")
    assert to_multiset(
        loaded_scorecard.score(table.read().join(scores_df, "user_id", "left_semi"))
    ) == to_multiset(scores_df)


@pytest.mark.parametrize(
    "loans",
    [
        [],
        [(income, loan_amt, 0) for income in (1, 20, 300) for loan_amt in (5, 70)],
        [(amount, amount, outcome) for amount in (1, 20, 300) for outcome in (0, 1)],
        [(income, 7, outcome) for income in (1, 20, 300) for outcome in (0, 1)],
        [
            (income, loan_amt, int(loan_amt > income))
            for income in (1, 20, 300)
            for loan_amt in (5, 70)
        ],
        [
            (income, loan_amt, outcome)
            for income in (1, 20, 300)
            for loan_amt, outcome in ((5, 0), (70, 0), (70, 1), (900, 1))
        ],
    ],
    ids=[
        "no loans",
        "one outcome",
        "on a line",
        "constant",
        "separated",
        "separated but for the boundary",
    ],
)
def test_scorecard_fails_without_a_unique_fit(frame, loans):
    with pytest.raises(NoUniqueFitError):
        fit_scorecard(
            frame(loans, "income int, loan_amt int, defaulted int").coalesce(1)
        )


def test_overheating_is_predicted_for_each_test_run(spark, any_data):
    predictions_df = learned.sensor_overheat_prediction(spark, any_data)
    test_runs_sql = f"SELECT * EXCLUDE (is_test) FROM ({RUNS_SQL}) WHERE is_test"
    assert_matches_sql(predictions_df.drop("probability"), test_runs_sql, any_data)
    assert all(0 <= row.probability <= 1 for row in predictions_df.collect())


def test_overheat_prediction_beats_base_rate_without_data_leakage(spark, medium_data):
    raw_df = read_dataset(spark, medium_data, "sensor_raw")
    rows = predict_overheating(raw_df).collect()
    base_rate = scalar(
        f"SELECT avg(overheated::INT) FROM ({RUNS_SQL}) WHERE NOT is_test", medium_data
    )
    brier_score = fmean((row.overheated - row.probability) ** 2 for row in rows)
    assert brier_score <= 0.95 * fmean(
        (row.overheated - base_rate) ** 2 for row in rows
    )

    last_run_date = max(row.ds for row in rows)
    perturbed_temperature = raw_df.temperature + F.when(
        raw_df.ds == last_run_date, 60
    ).otherwise(0)
    perturbed_df = predict_overheating(
        raw_df.withColumn("temperature", perturbed_temperature)
    )
    assert {row[:2]: row[3] for row in perturbed_df.collect()} == pytest.approx(
        {row[:2]: row[3] for row in rows}
    )


def test_forecast_covers_each_test_hour(spark, any_data):
    forecast_df = learned.sensor_temperature_forecast(spark, any_data)
    assert_matches_sql(forecast_df.drop("forecast_c"), FORECAST_HOURS_SQL, any_data)
    assert all(is_finite(row.forecast_c) for row in forecast_df.collect())


def test_forecast_beats_mean_baseline_without_data_leakage(spark, medium_data):
    raw_df = read_dataset(spark, medium_data, "sensor_raw")
    rows = backtest_forecast(raw_df).collect()
    mae = fmean(abs(row.forecast_c - row.actual_c) for row in rows)
    assert mae <= 0.6 * fmean(abs(row.baseline_c - row.actual_c) for row in rows)

    cutoff_date = scalar("SELECT max(ds) - 2 FROM sensor_raw", medium_data)
    is_test = (raw_df.ds >= cutoff_date) | (
        raw_df.reading_time.cast("date") >= cutoff_date
    )
    perturbed_df = backtest_forecast(
        raw_df.withColumn(
            "temperature", F.when(is_test, 21.0).otherwise(raw_df.temperature)
        )
    )
    forecasts = {row[:2]: row.forecast_c for row in perturbed_df.collect()}
    assert [forecasts[row[:2]] for row in rows] == pytest.approx(
        [row.forecast_c for row in rows]
    )


def test_cluster_features_match_per_sensor_statistics(spark, any_data):
    readings = measured(read_dataset_rows(any_data, "sensor_raw"))
    temperatures_by_sensor = group_by_key(
        (sensor_id, celsius)
        for sensor_id, _, celsius in readings
        if 20 <= celsius <= 150
    )
    assert {
        row[0]: row[1:4] for row in learned.sensor_clusters(spark, any_data).collect()
    } == {
        sensor_id: pytest.approx(
            (
                fmean(values),
                pstdev(values),
                100 * fmean(value >= 100 for value in values),
            )
        )
        for sensor_id, values in temperatures_by_sensor.items()
        if len(values) >= 20
    }


def test_clusters_are_converged_compact_and_independent_of_partitioning(
    spark, medium_data
):
    raw_df = read_dataset(spark, medium_data, "sensor_raw")
    rows = cluster_sensors(raw_df).collect()
    features = np.array([row[1:4] for row in rows])
    cluster_ids = np.array([row.cluster_id for row in rows])
    assert set(cluster_ids) == {0, 1, 2, 3}
    squared_distances = np.stack(
        [
            ((features - features[cluster_ids == cluster_id].mean(0)) ** 2).sum(1)
            for cluster_id in range(4)
        ],
        1,
    )
    assert (squared_distances.argmin(1) == cluster_ids).mean() >= 0.98
    quartiles = np.array_split(features[features[:, 0].argsort()], 4)
    assert squared_distances[np.arange(len(cluster_ids)), cluster_ids].sum() <= sum(
        ((quartile - quartile.mean(0)) ** 2).sum() for quartile in quartiles
    )
    reclustered_df = cluster_sensors(raw_df.repartition(5)).select(
        "sensor_id", "cluster_id"
    )
    assert to_multiset(reclustered_df) == to_multiset(
        (row.sensor_id, row.cluster_id) for row in rows
    )


@pytest.mark.parametrize("spreads", [[0], [0, 0, 1], [0, 0, 0, 0, 0, 1, 2, 3]])
def test_up_to_four_distinct_points_form_separate_clusters_despite_equal_means(
    frame, spreads
):
    raw_rows = [
        (str(sensor_id), 50.0 + sign * spread)
        for sensor_id, spread in enumerate(spreads)
        for sign in (-1, 1) * 10
    ]
    assignments = cluster_sensors(
        frame(raw_rows, "sensor_id string, temperature double")
    ).collect()
    assert len({row.cluster_id for row in assignments}) == len(set(spreads))


def test_clustering_raises_if_not_converged(spark, small_data):
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_sensors(read_dataset(spark, small_data, "sensor_raw"), max_steps=1)


def test_cycle_positions_are_independent_of_time_slice_size(
    spark, odd_data, monkeypatch
):
    results = []
    for slice_minutes in (100, 10**9):
        monkeypatch.setattr(anomalies, "_SLICE_MINUTES", slice_minutes)
        results.append(
            to_multiset(
                anomalies.with_cycle_position(
                    read_dataset(spark, odd_data, "sensor_raw")
                )
            )
        )
    assert results[0] == results[1]


def generate_irregular_readings():
    """Generate readings spanning the Unix epoch, with status glitches, gaps near the idle threshold and duplicate timestamps."""
    rng, raw_rows = Random(6), []
    for sensor_id, off_probability in (("A", 0.05), ("B", 0.3), ("", 0.8)):
        timestamp = datetime(1969, 12, 20)
        for _ in range(600):
            timestamp += timedelta(
                minutes=rng.choice([0, 1, 1, 7, 15, 15, 59, 95, 190, 191])
            )
            status = rng.choice(
                [" OFF", "off"]
                if rng.random() < off_probability
                else ["on", "On", "idle", None]
            )
            raw_rows.append(
                (sensor_id, timestamp, rng.gauss(60, 5), status, timestamp.date())
            )
    return [
        *raw_rows,
        (None, timestamp, 60.0, "off", timestamp.date()),
        ("A", None, 60.0, "off", timestamp.date()),
    ]


def reference_step_positions(raw_rows):
    idle_threshold = timedelta(minutes=anomalies.IDLE_MINUTES)
    positions = {}
    for sensor_id in {row[0] for row in raw_rows} - {None}:
        status_events = {
            (timestamp, (status or "").strip().lower())
            for row_sensor_id, timestamp, _, status, _ in raw_rows
            if row_sensor_id == sensor_id and timestamp
        }
        timestamps = sorted({timestamp for timestamp, _ in status_events})
        states = [
            (timestamp, "on") in status_events
            or (timestamp, "off") not in status_events
            for timestamp in timestamps
        ]
        for i, timestamp in enumerate(timestamps):
            has_close_neighbors = (
                0 < i < len(timestamps) - 1
                and timestamps[i + 1] - timestamps[i - 1] <= idle_threshold
            )
            is_on = states[i] or (
                has_close_neighbors and states[i - 1] and states[i + 1]
            )
            if (
                i == 0
                or is_on != positions[sensor_id, timestamps[i - 1]][0]
                or timestamp - timestamps[i - 1] > idle_threshold
            ):
                transition_time = timestamp
            step = (timestamp - transition_time) // timedelta(
                minutes=anomalies.STEP_MINUTES
            )
            positions[sensor_id, timestamp] = is_on, (
                step
                if step < anomalies.STEADY_STATE_STEP
                else anomalies.STEADY_STATE_STEP + timestamp.hour
            )
    return [
        (*row, *positions.get(row[:2], (True, anomalies.UNKNOWN_STEP)))
        for row in raw_rows
    ]


@pytest.mark.usefixtures("small_keys_are_hot")
def test_cycle_positions_match_reference_for_irregular_readings(frame):
    raw_rows = generate_irregular_readings()
    assert to_multiset(
        anomalies.with_cycle_position(frame(raw_rows, "sensor_raw"))
    ) == to_multiset(reference_step_positions(raw_rows))


def test_week_hash_collisions_do_not_affect_cycle_positions(frame, monkeypatch):
    monkeypatch.setattr(
        anomalies, "_week_hash", lambda time_slice: F.pmod(time_slice, F.lit(2))
    )
    raw_rows = generate_irregular_readings()
    assert to_multiset(
        anomalies.with_cycle_position(frame(raw_rows, "sensor_raw"))
    ) == to_multiset(reference_step_positions(raw_rows))


def test_anomaly_scoring_avoids_per_minute_and_sort_merge_joins(spark, frame, work):
    raw_df = frame(generate_irregular_readings(), "sensor_raw")
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    try:
        position_plan = get_physical_plan(anomalies.with_cycle_position(raw_df))
        scoring_plan = get_physical_plan(detect_anomalies(raw_df, work))
    finally:
        spark.conf.set(conf_key, original_threshold)
    assert not [
        line
        for line in position_plan.splitlines()
        if "Join" in line and "minute" in line
    ]
    assert "SortMergeJoin" not in scoring_plan


def test_input_above_checkpoint_limit_is_materialized_as_parquet_with_same_scores(
    frame, work, monkeypatch
):
    raw_df = frame(generate_irregular_readings(), "sensor_raw")
    checkpointed_df = detect_anomalies(raw_df, f"{work}/few")
    monkeypatch.setattr(anomalies, "_MOST_CHECKPOINTED", 0)
    parquet_df = detect_anomalies(raw_df, f"{work}/many")
    assert "ExistingRDD" not in get_physical_plan(parquet_df)
    assert to_multiset(parquet_df) == to_multiset(checkpointed_df)


def test_every_reading_is_scored(spark, any_data):
    scored_rows = learned.sensor_anomaly_model(spark, any_data).collect()
    assert to_multiset(row[:5] for row in scored_rows) == to_multiset(
        read_dataset_rows(any_data, "sensor_raw")
    )
    assert all(
        is_finite(row.anomaly_score) if is_finite(row.temperature) else row.is_anomaly
        for row in scored_rows
    )


def test_anomaly_thresholds_depend_on_sensor_and_phase(frame, work):
    rng, raw_rows = Random(4), []
    injected_anomalies = {
        ("cool", 3, 12): 85.0,
        ("cool", 5, 14): 26.0,
        ("hot", 7, 0): 135.0,
        ("hot", 9, 19): 104.0,
    }
    for sensor_id, baseline in (("cool", 55), ("hot", 105)):
        for day in range(15):
            start = datetime(2026, 3, 1 + day, rng.randrange(4, 12))
            cycle = (
                [25, 0.6 * baseline, 0.9 * baseline]
                + [baseline] * 15
                + [0.7 * baseline, 0.4 * baseline]
            )
            for step, nominal_celsius in enumerate(cycle):
                celsius = injected_anomalies.get(
                    (sensor_id, day, step), nominal_celsius + rng.gauss(0, 1)
                )
                if (day, step) != (11, 0):
                    timestamp = start + timedelta(minutes=15 * step)
                    status = "on" if step < 18 else "off"
                    raw_rows.append(
                        (sensor_id, timestamp, celsius, status, timestamp.date())
                    )
    scored_df = detect_anomalies(frame(raw_rows, "sensor_raw"), work)
    assert to_multiset(
        scored_df.where("is_anomaly").select("temperature", "phase")
    ) == to_multiset(
        [(85.0, "work"), (26.0, "work"), (135.0, "warm_up"), (104.0, "cool_down")]
    )


def test_frequent_overheating_is_still_flagged_as_anomalous(frame, work):
    rng, start = Random(5), datetime(2026, 3, 1)
    timestamps = [start + timedelta(minutes=10 * step) for step in range(1_440)]
    raw_rows = [
        (
            "S1",
            timestamp,
            rng.gauss(90 if timestamp.day % 5 < 2 else 45, 1),
            "on",
            timestamp.date(),
        )
        for timestamp in timestamps
    ]
    raw_rows += [("S1", None, celsius, "on", start.date()) for celsius in (45.0, 90.0)]
    scored_df = detect_anomalies(frame(raw_rows, "sensor_raw"), work).where(
        "phase <> 'warm_up'"
    )
    assert all(row.is_anomaly == (row.temperature > 70) for row in scored_df.collect())


def test_saved_profiles_detect_overheating_in_unseen_runs(spark, medium_data, work):
    raw_df = read_dataset(spark, medium_data, "sensor_raw")
    cutoff_date = scalar("SELECT max(ds) - 5 FROM sensor_raw", medium_data)
    detect_anomalies(raw_df.where(raw_df.ds <= cutoff_date), work)
    scored_pdf = (
        score_later_run(raw_df.where(raw_df.ds > cutoff_date), work)
        .toPandas()
        .dropna(subset=["sensor_id", "temperature"])
    )
    baseline = (
        scored_pdf.temperature.where(scored_pdf.temperature < 100)
        .groupby(scored_pdf.sensor_id)
        .transform("median")
    )
    is_overheated = (scored_pdf.temperature >= 100) & (
        scored_pdf.temperature > baseline + 25
    )
    is_normal = (scored_pdf.temperature < 100) & (
        scored_pdf.temperature < baseline + 10
    )
    assert scored_pdf.is_anomaly[is_overheated].mean() >= 0.9
    assert scored_pdf.is_anomaly[is_normal].mean() <= 0.05


def test_overheat_prediction_works_after_session_uses_observation(spark, frame):
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    timestamps = [datetime(2026, 3, day) for day in range(1, 11)]
    rows = [
        (sensor_id, timestamp, celsius, "on", timestamp.date())
        for timestamp in timestamps
        for sensor_id, celsius in (("A", 50.0), ("B", 120.0))
    ]
    predictions = predict_overheating(frame(rows, "sensor_raw"), test_days=1).collect()
    assert {row.sensor_id: row.probability > 0.5 for row in predictions} == {
        "A": False,
        "B": True,
    }
