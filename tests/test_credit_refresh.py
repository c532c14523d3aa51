import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from kilnbook.operators.scorers import make_formula_scorer
from kilnbook.plans.credit import refresh
from kilnbook.sources.folder_table import FileTable
from kilnbook.sources.tables import get_customers_table, ensure_table
from tests.support.by_hand import score_and_grade
from tests.support.frames import to_multiset, get_physical_plan

THEN = datetime(2025, 1, 1)
NOW = datetime(2026, 3, 30)
EXISTING_CUSTOMERS = [
    ("scored", 1000, 1, 5000, "odd", THEN),
    ("unscored", -1500, 1, None, "stale", THEN),
    ("no income", None, 1, None, None, THEN),
]


@pytest.fixture
def stored(frame, customers):
    ensure_table(customers).append(frame(EXISTING_CUSTOMERS, "credit_customers"))
    return customers


def read_table_rows(spark, folder, *columns):
    return to_multiset(FileTable(spark, folder).read().select(*columns))


def test_refresh_scores_only_eligible_customers_and_is_idempotent(spark, stored, work):
    expected = to_multiset(
        [
            EXISTING_CUSTOMERS[0],
            ("unscored", -1500, 1, *score_and_grade("unscored", -1500), THEN),
            EXISTING_CUSTOMERS[2],
        ]
    )
    for seed in (42, 43):
        refresh.refresh_credit_scores(stored, work, seed)
        assert to_multiset(stored.read()) == expected
    assert read_table_rows(spark, f"{work}/unscorable", "user_id", "errors") == {
        ("no income", "income:missing"): 1
    }


def test_scorer_failure_leaves_table_unchanged(stored, work):
    with pytest.raises(PySparkException, match="answers"):
        refresh.refresh_credit_scores(stored, work, scorer=lambda batch: batch.iloc[:0])
    assert to_multiset(stored.read()) == to_multiset(EXISTING_CUSTOMERS)


def test_refresh_completes_after_restart_between_reload_and_update(
    spark, frame, stored, work
):
    feed_df = frame(
        [(1, "new", 1, 1), (2, "new", 9000, 1), (3, None, 1, 1), (4, "x" * 51, 1, 1)],
        "customer_feed",
    )
    refresh.reload_customers(feed_df, stored, work, NOW)
    assert stored.read().collect() == [("new", 9000, 1, None, None, NOW)]
    refresh.refresh_credit_scores(stored, work)
    assert stored.read().collect() == [
        ("new", 9000, 1, *score_and_grade("new", 9000), NOW)
    ]
    assert read_table_rows(
        spark, f"{work}/quarantined_lines", "line_id", "reason"
    ) == to_multiset([(3, "missing_key"), (4, "long_key")])


def test_rescore_updates_due_customers_and_reports_unscorable(
    spark, frame, customers, work
):
    rows = [
        (user_id, income, 1, 1, "C", THEN)
        for user_id, income in [("due", 1), ("fresh", 1), ("no income", None)]
    ]
    ensure_table(customers).append(frame(rows, "credit_customers"))
    cutoff = NOW - timedelta(days=90)
    responses = [
        (1, 1, cutoff, "due", 1, "C"),
        (2, 2, cutoff + timedelta(microseconds=1), "fresh", 1, "C"),
    ]
    report_df = refresh.rescore_due(
        customers, frame(responses, "score_responses"), work, NOW
    )
    assert report_df.collect() == [
        ("due", "due", cutoff, 1, *score_and_grade("due", 1))
    ]
    assert to_multiset(customers.read()) == to_multiset(
        [("due", 1, 1, *score_and_grade("due", 1), THEN), *rows[1:]]
    )
    assert read_table_rows(spark, f"{work}/unscorable", "user_id", "reason") == {
        ("no income", "due"): 1
    }
    assert refresh.rescore_due(
        customers, frame(responses, "score_responses"), work, NOW
    ).isEmpty()


def test_persisted_scores_are_stable_with_nondeterministic_scorer(frame, work):
    def random_scorer(batch):
        return batch.assign(credit_score=uuid.uuid4().int % 10**9, grade="A")

    scores_df = refresh.score_with_custom_scorer(
        frame(EXISTING_CUSTOMERS, "credit_customers"), work, random_scorer
    )
    assert to_multiset(scores_df) == to_multiset(scores_df.select("*"))


def test_overlong_grade_is_quarantined_before_selecting_latest_response(
    spark, frame, stored, work
):
    responses_df = frame(
        [(1, 1, THEN, "scored", None, None), (2, 1, NOW, "scored", 1, "x" * 11)],
        "score_responses",
    )
    refresh.apply_responses(responses_df, stored, work)
    assert to_multiset(stored.read()) == to_multiset(
        [("scored", 1000, 1, None, None, THEN), *EXISTING_CUSTOMERS[1:]]
    )
    assert read_table_rows(spark, f"{work}/quarantined_responses", "response_id") == {
        (2,): 1
    }


def test_apply_responses_rejects_empty_input_before_writing(spark, frame, work):
    with pytest.raises(ValueError, match="no scoring results"):
        refresh.apply_responses(
            frame([], "score_responses"),
            get_customers_table(spark, f"{work}/customers"),
            work,
        )
    assert not any(Path(work).iterdir())


def test_merge_feed_is_idempotent(frame, stored, work):
    feed_df = frame(
        [(1, "scored", None, 1), (2, "no income", None, 1), (3, "new", 5, 5)],
        "customer_feed",
    )
    merged_df = refresh.merge_feed(feed_df, stored, work, NOW)
    assert to_multiset(stored.read()) == to_multiset(merged_df.drop("outcome"))
    assert to_multiset(merged_df.select("outcome")) == {
        ("updated",): 1,
        ("inserted",): 1,
        ("unchanged",): 2,
    }
    assert to_multiset(refresh.merge_feed(feed_df, stored, work).select("outcome")) == {
        ("unchanged",): 4
    }
    assert to_multiset(stored.read()) == to_multiset(merged_df.drop("outcome"))


def test_scores_exceeding_broadcast_threshold_are_not_broadcast(
    spark, work, monkeypatch
):
    feed_df = spark.range(20_000).selectExpr(
        "id AS line_id", "md5(string(id)) AS user_id", "1 AS income", "1 AS loan_amt"
    )
    table = get_customers_table(spark, f"{work}/customers")
    plans = []
    refresh.reload_customers(feed_df, table, work, NOW)
    original_replace = table.replace

    def record_plan(df):
        plans.append(get_physical_plan(df))
        original_replace(df)

    monkeypatch.setattr(table, "replace", record_plan)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    try:
        refresh.refresh_credit_scores(table, work, scorer=make_formula_scorer())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 1 and "Broadcast" not in plans[0]
    assert table.read().filter("credit_score IS NOT NULL").count() == 20_000
