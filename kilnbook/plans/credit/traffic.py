"""Reports on scorer traffic: response latency, score shopping and jumps in stated income."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnbook.functions.clock import DAY, seconds_between
from kilnbook.functions.scoring import (
    MAX_BASE_SCORE,
    MIN_BASE_SCORE,
    credit_grade,
    credit_score,
)
from kilnbook.operators.sequences import with_previous_value
from kilnbook.operators.skew import skew_aware_join
from kilnbook.operators.validation import filter_valid_records, validate_records
from kilnbook.schemas import SCORE_REQUEST_SCHEMA

_PERCENTILES = (50, 95, 99)


def scorer_latency(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute daily counts of sent and answered requests, and exact percentiles of first-response latency.

    Latencies are pre-aggregated into one-second buckets to avoid sorting all of a busy day's requests.
    """
    first_responses = responses.groupBy("request_id").agg(
        F.min("scored_at").alias("answered_at")
    )
    sent_on = F.col("sent_at").cast("date").alias("sent_on")
    latency = seconds_between(F.col("sent_at"), F.col("answered_at")).alias("wait")
    histogram = (
        requests.join(first_responses, "request_id", "left")
        .groupBy(sent_on, latency)
        .agg(F.count("*").alias("requests"), F.count("answered_at").alias("answered"))
    )
    day_window = Window.partitionBy("sent_on")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("answered").over(day_window.orderBy("wait")),
            "total": F.sum("answered").over(day_window),
        }
    )
    percentiles = (
        F.min(
            F.when(100 * F.col("reached") >= percent * F.col("total"), F.col("wait"))
        ).alias(f"p{percent}_seconds")
        for percent in _PERCENTILES
    )
    return cumulative_counts.groupBy("sent_on").agg(
        F.sum("requests").alias("requests"),
        F.sum("answered").alias("answered"),
        *percentiles,
    )


def detect_score_shopping(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Find days on which a customer was rescored with the same stated income and improved on their first grade.

    The scorer's random component rewards retries; this shows how often they succeeded. A response counts
    only if it matches a valid request from the same customer and its score is in range for that income.
    """
    valid_requests = filter_valid_records(
        validate_records(requests, SCORE_REQUEST_SCHEMA)
    ).select("request_id", "user_id", "income")
    min_score, max_score = (
        credit_score(F.col("income"), F.lit(base))
        for base in (MIN_BASE_SCORE, MAX_BASE_SCORE)
    )
    daily_scores = (
        skew_aware_join(responses, valid_requests, ["request_id", "user_id"], "inner")
        .filter(F.col("credit_score").between(min_score, max_score))
        .groupBy(
            "user_id", F.col("scored_at").cast("date").alias("scored_on"), "income"
        )
        .agg(
            F.count_distinct("response_id").alias("scorings"),
            F.min_by("credit_score", F.struct("scored_at", "response_id")).alias(
                "first_score"
            ),
            F.max("credit_score").alias("best_score"),
        )
    )
    graded = daily_scores.withColumns(
        {
            "first_grade": credit_grade(F.col("first_score")),
            "best_grade": credit_grade(F.col("best_score")),
        }
    )
    return graded.filter(F.col("best_grade") != F.col("first_grade"))


def detect_income_jumps(
    requests: DataFrame, factor: float = 1.5, max_gap_seconds: int = 30 * DAY
) -> DataFrame:
    """Find valid requests stating at least ``factor`` times the income in the customer's previous valid request.

    Income is the only input that raises a score, and the scorer does not verify it. Only consecutive
    requests at most ``max_gap_seconds`` apart are compared.
    """
    valid_requests = filter_valid_records(
        validate_records(requests, SCORE_REQUEST_SCHEMA)
    ).select(
        "request_id",
        "user_id",
        "sent_at",
        "income",
        F.struct("request_id", "sent_at", "income").alias("statement"),
    )
    request_pairs = with_previous_value(
        valid_requests, "user_id", ["sent_at", "request_id"], "statement"
    ).select(
        "request_id",
        "user_id",
        "income",
        F.col("preceding.request_id").alias("earlier_request_id"),
        F.col("preceding.income").alias("earlier_income"),
        seconds_between(F.col("preceding.sent_at"), F.col("sent_at")).alias(
            "seconds_later"
        ),
    )
    prev_income = F.col("earlier_income")
    return request_pairs.filter(
        (prev_income > 0)
        & (F.col("income") >= factor * prev_income)
        & (F.col("seconds_later") <= max_gap_seconds)
    )
