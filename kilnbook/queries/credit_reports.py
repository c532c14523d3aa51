"""Audits and reports on customers, scoring responses and loans."""

from pyspark.sql import DataFrame, SparkSession

from kilnbook.plans.credit import audits, history, portfolio, traffic
from kilnbook.queries.sql_parts import (
    VALIDATED_REQUESTS_SQL,
    SCORABLE_SQL,
    SCORE_SQL,
    grade_sql,
)
from kilnbook.session import new_work_folder
from kilnbook.sources.datasets import read_dataset

_GRADE_SQL = grade_sql("credit_score")
_RESPONSES_SQL = "(SELECT DISTINCT * FROM score_responses)"


def credit_response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scoring responses that violate the schema or scoring rules, or do not match their request."""
    responses, requests = (
        read_dataset(spark, data_dir, name)
        for name in ("score_responses", "score_requests")
    )
    return audits.find_invalid_responses(responses, requests)


INVALID_RESPONSES_SQL = f"""
SELECT response_id, r.request_id, r.user_id, credit_score, grade,
       CASE WHEN r.user_id IS NULL OR credit_score IS NULL OR grade IS NULL THEN 'missing_field'
            WHEN length(r.user_id) > 50 OR length(grade) > 10 THEN 'too_long'
            WHEN credit_score > 990 THEN 'above_cap'
            WHEN grade <> {_GRADE_SQL} THEN 'wrong_grade'
            WHEN q.request_id IS NULL THEN 'unknown_request'
            WHEN q.user_id IS DISTINCT FROM r.user_id THEN 'wrong_user' END AS fault
FROM {_RESPONSES_SQL} r LEFT JOIN score_requests q ON q.request_id = r.request_id WHERE fault IS NOT NULL
"""


def credit_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report response completeness, repeated responses and maximum latency for each scoring call."""
    requests, responses = (
        read_dataset(spark, data_dir, name)
        for name in ("score_requests", "score_responses")
    )
    return audits.reconcile_calls(requests, responses)


CALL_OUTCOMES_SQL = """
SELECT batch_id, count(*) AS requests, count(wait) AS answered, count(*) FILTER (answers > 1) AS answered_again,
       CASE count(wait) WHEN 0 THEN 'none' WHEN count(*) THEN 'complete' ELSE 'partial' END AS outcome,
       max(wait) AS max_wait_seconds
FROM (
    SELECT batch_id, count(DISTINCT response_id) AS answers,
           floor((epoch_us(min(scored_at)) - epoch_us(sent_at)) / 1000000)::BIGINT AS wait
    FROM score_requests LEFT JOIN score_responses USING (request_id) GROUP BY request_id, batch_id, sent_at
)
GROUP BY batch_id
"""


def credit_scorer_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scorer's total requests, answered requests and latency percentiles per day."""
    requests, responses = (
        read_dataset(spark, data_dir, name)
        for name in ("score_requests", "score_responses")
    )
    return traffic.scorer_latency(requests, responses)


SCORER_LATENCY_SQL = """
WITH waits AS (
    SELECT sent_at::DATE AS sent_on, floor((epoch_us(min(scored_at)) - epoch_us(sent_at)) / 1000000)::BIGINT AS wait
    FROM score_requests LEFT JOIN score_responses USING (request_id) GROUP BY request_id, sent_at
),
days AS (
    SELECT sent_on, count(*) AS requests, count(wait) AS answered, list(wait ORDER BY wait NULLS LAST) AS ascending
    FROM waits GROUP BY sent_on
)
SELECT sent_on, requests, answered, ascending[(50 * answered + 99) // 100] AS p50_seconds,
       ascending[(95 * answered + 99) // 100] AS p95_seconds, ascending[(99 * answered + 99) // 100] AS p99_seconds
FROM days
"""


def credit_score_shopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a customer's grade improved through rescoring alone."""
    requests, responses = (
        read_dataset(spark, data_dir, name)
        for name in ("score_requests", "score_responses")
    )
    return traffic.detect_score_shopping(requests, responses)


IMPROVED_GRADES_SQL = f"""
SELECT *, {grade_sql("first_score")} AS first_grade, {grade_sql("best_score")} AS best_grade
FROM (
    SELECT user_id, scored_at::DATE AS scored_on, income, count(*) AS scorings,
           first(credit_score ORDER BY scored_at, response_id) AS first_score, max(credit_score) AS best_score
    FROM {_RESPONSES_SQL} JOIN ({VALIDATED_REQUESTS_SQL}) USING (request_id, user_id)
    WHERE errors IS NULL AND credit_score
        BETWEEN least(990, 300 + 10 * floor(income / 1000)) AND least(990, 600 + 10 * floor(income / 1000))
    GROUP BY ALL
)
WHERE best_grade < first_grade
"""


def credit_income_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose stated income is at least 50% above that of the customer's previous one within 30 days."""
    return traffic.detect_income_jumps(read_dataset(spark, data_dir, "score_requests"))


INCOME_JUMPS_SQL = f"""
SELECT request_id, user_id, income, lag(request_id) OVER w AS earlier_request_id, lag(income) OVER w AS earlier_income,
       (epoch_us(sent_at) - epoch_us(lag(sent_at) OVER w)) // 1000000 AS seconds_later
FROM ({VALIDATED_REQUESTS_SQL}) WHERE errors IS NULL
WINDOW w AS (PARTITION BY user_id ORDER BY sent_at, request_id)
QUALIFY earlier_income > 0 AND 2 * income::BIGINT >= 3 * earlier_income::BIGINT AND seconds_later <= 30 * 86400
"""


def credit_resent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scoring calls that duplicate an earlier call under a new batch id."""
    return audits.find_duplicate_calls(read_dataset(spark, data_dir, "score_requests"))


DUPLICATE_CALLS_SQL = """
SELECT batch_id, first(batch_id) OVER w AS original_batch_id, len(records) AS requests,
       (epoch_us(sent_at) - epoch_us(first(sent_at) OVER w)) // 1000000 AS seconds_later
FROM (
    SELECT batch_id, min(sent_at) AS sent_at, list_sort(list([user_id, income, loan_amt])) AS records
    FROM score_requests GROUP BY batch_id
)
WINDOW w AS (PARTITION BY records ORDER BY sent_at, batch_id) QUALIFY batch_id <> original_batch_id
"""


def credit_misspelled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user ids in scoring responses that match a customer only after trimming spaces and ignoring case."""
    responses, customers = (
        read_dataset(spark, data_dir, name)
        for name in ("score_responses", "credit_customers")
    )
    return audits.find_misspelled_keys(responses, customers)


MISSPELLED_KEYS_SQL = """
SELECT r.user_id, count(DISTINCT response_id) AS responses, min(c.user_id) AS customer_id,
       count(DISTINCT c.user_id) AS candidates
FROM (FROM score_responses ANTI JOIN credit_customers USING (user_id)) r
JOIN credit_customers c ON upper(trim(c.user_id, ' ')) = upper(trim(r.user_id, ' ')) GROUP BY r.user_id
"""


def credit_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored customers who have an invalid score or grade, or who cannot be scored."""
    return audits.audit_customers(read_dataset(spark, data_dir, "credit_customers"))


FLAGGED_CUSTOMERS_SQL = f"""
SELECT user_id, income, credit_score, grade, {_GRADE_SQL} AS expected_grade,
       grade IS DISTINCT FROM {_GRADE_SQL} AS wrong_grade,
       credit_score IS NOT NULL AND (credit_score > 990 OR income IS NOT NULL
           AND credit_score NOT BETWEEN least(990, 300 + bonus) AND least(990, 600 + bonus)) AS impossible_score,
       credit_score IS NULL AND NOT ({SCORABLE_SQL}) AS unscorable
FROM (SELECT *, 10 * floor(income / 1000) AS bonus FROM credit_customers)
WHERE wrong_grade OR impossible_score OR unscorable
"""


def credit_portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count, loan total and mean score by grade and income band, with subtotals."""
    return portfolio.portfolio_totals(read_dataset(spark, data_dir, "credit_customers"))


PORTFOLIO_TOTALS_SQL = f"""
SELECT coalesce(graded, 'all') AS grade, coalesce(band, 'all') AS income_band, count(*) AS customers,
       coalesce(sum(loan_amt), 0)::BIGINT AS loan_total, avg(credit_score) AS mean_score
FROM (
    SELECT loan_amt, credit_score, coalesce({_GRADE_SQL}, 'unscored') AS graded,
           CASE WHEN income < 3000 THEN 'low' WHEN income <= 10000 THEN 'middle' WHEN income > 10000 THEN 'high'
                ELSE 'unknown' END AS band
    FROM credit_customers
)
GROUP BY CUBE (graded, band)
"""


def credit_grade_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's grade probabilities over the random component of the score."""
    return portfolio.grade_odds(read_dataset(spark, data_dir, "credit_customers"))


GRADE_ODDS_SQL = """
SELECT user_id, min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       avg((score >= 800)::INT) AS chance_a, avg((score BETWEEN 600 AND 799)::INT) AS chance_b,
       avg((score < 600)::INT) AS chance_c
FROM (
    SELECT user_id, least(990, unnest(generate_series(300, 600)) + 10 * floor(income / 1000))::INT AS score
    FROM credit_customers WHERE income IS NOT NULL
)
GROUP BY user_id
"""


def credit_score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scored customer's rank, percentile and decile across the portfolio."""
    return portfolio.score_ranks(read_dataset(spark, data_dir, "credit_customers"))


SCORE_RANKS_SQL = """
SELECT user_id, credit_score, rank() OVER (ORDER BY credit_score DESC) AS score_rank,
       cume_dist() OVER (ORDER BY credit_score) AS share_at_or_below,
       ceil(10 * count(*) OVER (ORDER BY credit_score) / count(*) OVER ())::INT AS decile
FROM credit_customers WHERE credit_score IS NOT NULL
"""


def credit_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 2% random sample of customers, stratified by grade."""
    return portfolio.review_sample(read_dataset(spark, data_dir, "credit_customers"))


def credit_cutoff_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each approval cutoff on historical loans, reporting approvals, defaults and defaults avoided."""
    return portfolio.cutoff_backtest(read_dataset(spark, data_dir, "loan_outcomes"))


CUTOFF_BACKTEST_SQL = f"""
SELECT DISTINCT cutoff, count(*) OVER w AS approved, (sum(loan_amt) OVER w)::BIGINT AS approved_amount,
       (sum(defaulted) OVER w)::BIGINT AS approved_defaults, avg(defaulted) OVER w AS default_rate,
       1 - sum(defaulted) OVER w / nullif(sum(defaulted) OVER (), 0) AS defaults_avoided
FROM (
    SELECT *, {SCORE_SQL} AS cutoff
    FROM loan_outcomes WHERE user_id IS NOT NULL AND {SCORABLE_SQL} AND defaulted IN (0, 1)
)
WINDOW w AS (ORDER BY cutoff DESC)
"""


def credit_grade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of each customer's grade as an SCD Type 2 table."""
    return history.write_grade_history(
        read_dataset(spark, data_dir, "score_responses"), new_work_folder(spark)
    )


GRADE_PERIODS_SQL = """
WITH counted AS (
    SELECT user_id, scored_at, arg_max(grade, response_id) AS grade
    FROM score_responses WHERE user_id IS NOT NULL AND grade IN ('A', 'B', 'C') GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY scored_at)
              - row_number() OVER (PARTITION BY user_id, grade ORDER BY scored_at) AS period
    FROM counted
)
SELECT user_id, min(scored_at) AS valid_from,
       lead(min(scored_at)) OVER (PARTITION BY user_id ORDER BY min(scored_at)) AS valid_to,
       grade, count(*) AS responses
FROM numbered GROUP BY user_id, grade, period
"""


def credit_grade_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer grade transitions per month."""
    return history.grade_migration(read_dataset(spark, data_dir, "score_responses"))


GRADE_MIGRATION_SQL = f"""
SELECT month_start, from_grade, to_grade, count(*) AS moves, count(DISTINCT user_id) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start, from_grade) AS move_share
FROM (
    SELECT user_id, date_trunc('month', scored_at)::DATE AS month_start, {_GRADE_SQL} AS to_grade,
           lag({_GRADE_SQL}) OVER (PARTITION BY user_id ORDER BY scored_at, response_id) AS from_grade
    FROM {_RESPONSES_SQL} WHERE user_id IS NOT NULL AND credit_score IS NOT NULL
)
WHERE from_grade IS NOT NULL GROUP BY month_start, from_grade, to_grade
"""


def credit_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly score drift as the population stability index (PSI) against the first week."""
    return history.score_drift(read_dataset(spark, data_dir, "score_responses"))


SCORE_DRIFT_SQL = f"""
WITH scores AS (
    SELECT date_trunc('week', scored_at)::DATE AS week_start, credit_score,
           least(greatest(floor(credit_score / 50), 6), 19) AS bin
    FROM {_RESPONSES_SQL} WHERE credit_score IS NOT NULL
),
bins AS (
    SELECT week_start, count(*) AS responses, avg(credit_score) AS mean_score, unnest(generate_series(6, 19)) AS bin
    FROM scores GROUP BY week_start
),
shares AS (
    SELECT *, first(p) OVER (PARTITION BY bin ORDER BY week_start) AS q
    FROM (
        SELECT week_start, responses, mean_score, bin, (count(credit_score) + 0.5) / (responses + 7) AS p
        FROM bins LEFT JOIN scores USING (week_start, bin) GROUP BY week_start, responses, mean_score, bin
    )
)
SELECT week_start, responses, mean_score, sum((p - q) * ln(p / q)) AS stability_index FROM shares GROUP BY ALL
"""


def credit_score_at_loan_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loan to its customer's score as of the time the loan was opened."""
    loans, responses = (
        read_dataset(spark, data_dir, name)
        for name in ("loan_outcomes", "score_responses")
    )
    return history.score_at_loan_opening(loans, responses)


SCORES_AT_OPENING_SQL = """
SELECT loan_id, l.user_id, opened_at, defaulted, response_id, scored_at, credit_score, grade
FROM loan_outcomes l
LEFT JOIN score_responses r ON r.user_id = l.user_id AND scored_at <= opened_at AND credit_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY scored_at DESC, response_id DESC) = 1
"""


def credit_grade_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by the customer's grade at loan opening."""
    loans, responses = (
        read_dataset(spark, data_dir, name)
        for name in ("loan_outcomes", "score_responses")
    )
    return history.default_rates_by_grade(loans, responses)


GRADE_DEFAULT_RATES_SQL = f"""
SELECT grade, n AS loans, defaults, p AS default_rate,
       (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS rate_low,
       (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS rate_high
FROM (
    SELECT coalesce({_GRADE_SQL}, 'unscored') AS grade, count(*) AS n, sum(defaulted)::BIGINT AS defaults,
           avg(defaulted) AS p, 1.96::DOUBLE AS z
    FROM ({SCORES_AT_OPENING_SQL}) WHERE defaulted IN (0, 1) GROUP BY 1
)
"""
