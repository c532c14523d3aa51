"""Tests for physical plan properties that only matter at scale."""

import re

import pytest

from kilnbook.plans.credit.history import build_grade_periods
from kilnbook.queries import credit_reports, sensor_reports, steps
from kilnbook.sources.datasets import read_dataset
from tests.support.frames import get_physical_plan


@pytest.fixture
def plan(spark, small_data):
    return lambda query: get_physical_plan(query(spark, small_data))


def test_sensor_transform_prunes_columns_and_pushes_down_filter_without_shuffle(plan):
    physical_plan = plan(steps.readings_to_load)
    assert "LessThan(temperature,100.0)" in physical_plan
    assert "Exchange" not in physical_plan and "status" not in physical_plan


def test_builtin_scoring_avoids_shuffles_and_python_udfs(plan):
    physical_plan = plan(steps.scores_of_unscored)
    assert "IsNull(credit_score)" in physical_plan
    assert not re.search("Exchange|Python|Pandas|Arrow", physical_plan)


def test_top_overheating_applies_group_limit_before_final_shuffle(plan):
    assert re.search(
        "WindowGroupLimit.*Partial", plan(sensor_reports.sensor_top_overheating)
    )


@pytest.mark.parametrize(
    "query",
    [
        sensor_reports.sensor_overheat_episodes,
        sensor_reports.sensor_stuck_values,
        sensor_reports.sensor_sudden_spikes,
        sensor_reports.sensor_status_durations,
        sensor_reports.sensor_resample_hourly,
        sensor_reports.sensor_work_cycles,
        credit_reports.credit_grade_migration,
        credit_reports.credit_score_at_loan_opening,
        credit_reports.credit_income_jumps,
    ],
    ids=lambda query: query.__name__,
)
@pytest.mark.usefixtures("small_keys_are_hot")
def test_hot_keys_are_partitioned_by_slice_without_cross_joins_or_udfs(
    spark, hot_data, query
):
    physical_plan = get_physical_plan(query(spark, hot_data))
    assert re.search(
        r"hashpartitioning\((sensor|user)_id#\d+, (slice|_block)#", physical_plan
    )
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", physical_plan)


def test_unskewed_customer_histories_are_shuffled_once(spark, plan, small_data):
    periods_df = build_grade_periods(read_dataset(spark, small_data, "score_responses"))
    assert get_physical_plan(periods_df).count("Exchange") == 1
    assert plan(credit_reports.credit_score_at_loan_opening).count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        sensor_reports.sensor_limit_sweep,
        sensor_reports.sensor_run_reconciliation,
        sensor_reports.sensor_week_over_week,
        sensor_reports.sensor_reporting_gaps,
        credit_reports.credit_score_drift,
        credit_reports.credit_portfolio_totals,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_use_single_scan_and_no_joins(plan, query):
    physical_plan = plan(query)
    assert physical_plan.count("FileScan") == 1 and "Join" not in physical_plan
