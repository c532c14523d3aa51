"""Data quality audits that detect silent scoring failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnbook.functions.checks import first_matching_reason
from kilnbook.functions.clock import seconds_between
from kilnbook.functions.scoring import (
    MAX_BASE_SCORE,
    MIN_BASE_SCORE,
    SCORE_CAP,
    credit_grade,
    credit_score,
)
from kilnbook.functions.text import folded, is_too_long
from kilnbook.operators.skew import skew_aware_join
from kilnbook.schemas import (
    MAX_GRADE_LENGTH,
    MAX_KEY_LENGTH,
    SCORE_REQUEST_SCHEMA,
    SCORE_RESPONSE_SCHEMA,
)
from kilnbook.session import checkpointed


def find_invalid_responses(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct responses that should not be written to the customers table.

    Each response is validated against the response schema, then the score cap and grade thresholds, and
    then the request it references. ``fault`` is the first failed check. Low scores and multiple responses
    to one request are not errors.
    """
    columns = ["response_id", "request_id", *SCORE_RESPONSE_SCHEMA.names]
    request_lookup = requests.select("request_id", F.struct("user_id").alias("asked"))
    joined = skew_aware_join(
        responses.select(*columns), request_lookup, ["request_id"], "left"
    )

    user_id, score, grade = map(F.col, SCORE_RESPONSE_SCHEMA.names)
    error = first_matching_reason(
        missing_field=user_id.isNull() | score.isNull() | grade.isNull(),
        too_long=is_too_long(user_id, MAX_KEY_LENGTH)
        | is_too_long(grade, MAX_GRADE_LENGTH),
        above_cap=score > SCORE_CAP,
        wrong_grade=grade != credit_grade(score),
        unknown_request=F.col("asked").isNull(),
        wrong_user=~F.col("asked.user_id").eqNullSafe(user_id),
    )
    return (
        joined.select(*columns, error.alias("fault"))
        .dropna(subset=["fault"])
        .distinct()
    )


def reconcile_calls(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Reconcile each call's requests with their responses to detect silent failures.

    ``outcome`` is ``none``, ``partial`` or ``complete``. ``answered_again`` counts requests with
    multiple distinct responses, and ``max_wait_seconds`` is the maximum time to first response.
    """
    response_stats = responses.groupBy("request_id").agg(
        F.min("scored_at").alias("answered_at"),
        (F.min("response_id") < F.max("response_id")).alias("again"),
    )
    calls = (
        requests.join(response_stats, "request_id", "left")
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("requests"),
            F.count("answered_at").alias("answered"),
            F.count_if("again").alias("answered_again"),
            F.max(seconds_between(F.col("sent_at"), F.col("answered_at"))).alias(
                "max_wait_seconds"
            ),
        )
    )
    answered = F.col("answered")
    outcome = first_matching_reason(
        none=answered == 0, complete=answered == F.col("requests"), partial=F.lit(True)
    )
    return calls.select(
        "batch_id",
        "requests",
        "answered",
        "answered_again",
        outcome.alias("outcome"),
        "max_wait_seconds",
    )


def find_duplicate_calls(requests: DataFrame) -> DataFrame:
    """Find calls that duplicate an earlier call's records, in any order, under a new ``batch_id``.

    Each call is fingerprinted by its row count and the sums of two independent record hashes. Sums are
    order-independent and support partial aggregation, so no task has to collect or compare entire calls.
    """
    record_json = F.to_json(F.struct(*SCORE_REQUEST_SCHEMA.names))
    hashes = {
        "first_sum": F.xxhash64(record_json),
        "second_sum": F.conv(F.substring(F.md5(record_json), 1, 16), 16, 10),
    }
    fingerprint_cols = ["requests", *hashes]
    calls = checkpointed(
        requests.groupBy("batch_id").agg(
            F.min("sent_at").alias("sent_at"),
            F.count("*").alias("requests"),
            *(
                F.sum(value.cast("decimal(28, 0)")).alias(name)
                for name, value in hashes.items()
            ),
        )
    )
    originals = (
        calls.groupBy(*fingerprint_cols)
        .agg(
            F.min(F.struct("sent_at", "batch_id")).alias("original"),
            F.count("*").alias("sendings"),
        )
        .filter(F.col("sendings") > 1)
    )
    joined = skew_aware_join(calls, originals, fingerprint_cols, "inner")
    return joined.filter(F.col("batch_id") != F.col("original.batch_id")).select(
        "batch_id",
        F.col("original.batch_id").alias("original_batch_id"),
        "requests",
        seconds_between(F.col("original.sent_at"), F.col("sent_at")).alias(
            "seconds_later"
        ),
    )


def find_misspelled_keys(responses: DataFrame, customers: DataFrame) -> DataFrame:
    """Find response keys that match a customer only after trimming and case folding.

    Updates ignore responses with these keys. ``candidates`` is the number of matching customers, and
    ``customer_id`` is the first match in byte order.
    """
    response_counts = responses.groupBy("user_id").agg(
        F.count_distinct("response_id").alias("responses")
    )
    unmatched = response_counts.join(customers, "user_id", "left_anti").withColumn(
        "folded", folded(F.col("user_id"))
    )
    customer_lookup = customers.groupBy(folded(F.col("user_id")).alias("folded")).agg(
        F.min("user_id").alias("customer_id"), F.count("*").alias("candidates")
    )
    return unmatched.join(customer_lookup, "folded").drop("folded")


def audit_customers(customers: DataFrame) -> DataFrame:
    """Return the customers that fail a data quality check, with one flag per check.

    ``wrong_grade``: the grade does not match the score. ``impossible_score``: the score is outside the
    possible range for the income. ``unscorable``: the score is null, and a missing amount prevents any
    refresh from computing it.
    """
    score = F.col("credit_score")
    income = F.col("income")
    in_range = score.between(
        credit_score(income, F.lit(MIN_BASE_SCORE)),
        credit_score(income, F.lit(MAX_BASE_SCORE)),
    )
    flags = {
        "wrong_grade": ~F.col("grade").eqNullSafe(credit_grade(score)),
        "impossible_score": F.coalesce((score > SCORE_CAP) | ~in_range, F.lit(False)),
        "unscorable": score.isNull() & (income.isNull() | F.col("loan_amt").isNull()),
    }
    flagged = customers.select(
        "user_id",
        "income",
        "credit_score",
        "grade",
        credit_grade(score).alias("expected_grade"),
        *(flag.alias(name) for name, flag in flags.items()),
    )
    return flagged.filter(F.greatest(*flags))
