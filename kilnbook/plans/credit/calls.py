"""Jobs that process scoring calls: batches of raw requests whose amounts are still strings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnbook.functions.checks import first_matching_reason
from kilnbook.functions.scoring import DEFAULT_SEED
from kilnbook.operators.admission import find_rejected_batches
from kilnbook.operators.scoring import Scorer, add_scores, score_customers
from kilnbook.operators.skew import skew_aware_join, find_hot_keys, split_join
from kilnbook.operators.validation import (
    enforce_schema,
    filter_invalid_records,
    require_rows,
    filter_valid_records,
    validate_records,
)
from kilnbook.schemas import AMOUNT_COLUMNS, SCORE_REQUEST_SCHEMA, SCORE_RESPONSE_SCHEMA
from kilnbook.session import checkpointed
from kilnbook.sources.folder_table import overwrite_table, get_compatible_table
from kilnbook.sources.tables import LoadLedger, Table, ensure_table, insert_unique_rows


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate requests, preserving the raw amounts in ``sent`` for troubleshooting."""
    return validate_records(
        requests.withColumn("sent", F.struct(*AMOUNT_COLUMNS)), SCORE_REQUEST_SCHEMA
    )


def restore_original_amounts(invalid_requests: DataFrame) -> DataFrame:
    """Restore raw amounts on requests that failed :func:`validate_requests`, and rename ``errors`` to ``reason``."""
    restored = invalid_requests.withColumns(
        {name: F.col("sent")[name] for name in AMOUNT_COLUMNS}
    )
    return restored.drop("sent").withColumnRenamed("errors", "reason")


def _rejected_calls(validated: DataFrame) -> DataFrame:
    """Return each rejected call with its invalid request count and the first invalid request's id and errors."""
    return (
        filter_invalid_records(validated)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("invalid_requests"),
            F.min("request_id").alias("first_invalid_request"),
            F.min_by("errors", "request_id").alias("reason"),
        )
    )


def validate_calls(requests: DataFrame) -> DataFrame:
    """Report validation errors for each request without scoring it.

    Returns every request with its parsed amounts and ``errors``; see :func:`validate_records`.
    ``batch_ok`` is false for every row of a call that contains an invalid request, since the
    entire call is rejected.
    """
    validated = validate_records(requests, SCORE_REQUEST_SCHEMA)
    invalid_batches = (
        filter_invalid_records(validated)
        .select("batch_id")
        .distinct()
        .withColumn("faulty", F.lit(True))
    )
    flagged = split_join(
        validated,
        invalid_batches,
        ["batch_id"],
        "left",
        find_hot_keys(requests, ["batch_id"]),
    )
    batch_ok = F.col("faulty").isNull().alias("batch_ok")
    return flagged.select(
        "request_id", "batch_id", *SCORE_REQUEST_SCHEMA.names, "errors", batch_ok
    )


def score_calls(
    requests: DataFrame, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score all requests in valid calls and return the responses. One invalid request rejects its entire call.

    Overwrites the ``responses`` and ``rejected`` tables in ``folder``.
    """
    validated = validate_records(requests, SCORE_REQUEST_SCHEMA)
    rejected = overwrite_table(_rejected_calls(validated), f"{folder}/rejected").read()
    is_hot = find_hot_keys(requests, ["batch_id"])
    accepted = split_join(
        filter_valid_records(validated), rejected, ["batch_id"], "left_anti", is_hot
    )
    responses = add_scores(accepted, seed).select(
        "request_id", "batch_id", "user_id", "draw", "credit_score", "grade"
    )
    return overwrite_table(
        enforce_schema(responses, SCORE_RESPONSE_SCHEMA), f"{folder}/responses"
    ).read()


def score_and_insert_applicants(
    requests: DataFrame,
    table: Table,
    rejected_path: str,
    seed: int = DEFAULT_SEED,
    now: datetime | None = None,
    scorer: Scorer | None = None,
) -> None:
    """Score batches of applicants and insert them as new customers, as if sequentially in ``batch_id`` order.

    Each batch is either inserted in full or recorded at ``rejected_path`` with a reason: ``invalid_request``,
    ``repeated_user`` (duplicate user in the batch), ``stored_user`` (user already in the table), or
    ``earlier_batch`` (user inserted by an earlier batch in this run). If no batch is valid, there is
    nothing to score and the job raises ValueError before writing anything.

    Reruns are idempotent: batches inserted or rejected by a previous run are skipped and keep their status.
    """
    applicants = checkpointed(
        validate_records(requests, SCORE_REQUEST_SCHEMA)
        .groupBy("batch_id", "user_id")
        .agg(
            F.bool_or(F.col("errors").isNotNull()).alias("invalid"),
            (F.count("*") > 1).alias("repeated"),
            *(F.max(amount).alias(amount) for amount in AMOUNT_COLUMNS),
        )
    )
    valid_batches = (
        applicants.groupBy("batch_id")
        .agg(F.bool_or("invalid").alias("invalid"))
        .filter("NOT invalid")
    )
    require_rows(
        valid_batches, "There are no scores to insert: no batch of requests is valid"
    )

    ledger = LoadLedger(table, f"{rejected_path}/_inserted", "batch_id long")
    rejected_table = get_compatible_table(
        applicants.select("batch_id", F.lit("").alias("reason")), rejected_path
    )
    is_hot = find_hot_keys(applicants, ["batch_id"])
    processed_batches = (
        ledger.read().select("batch_id").union(rejected_table.read().select("batch_id"))
    )
    pending = split_join(
        applicants, processed_batches, ["batch_id"], "left_anti", is_hot
    )

    invalid_batches = checkpointed(_find_invalid_batches(pending, table.read()))
    candidates = checkpointed(
        split_join(pending, invalid_batches, ["batch_id"], "left_anti", is_hot)
    )
    conflicts = find_rejected_batches(candidates, "batch_id", "user_id").withColumn(
        "reason", F.lit("earlier_batch")
    )
    rejected_table.append(invalid_batches.unionByName(conflicts))

    accepted = split_join(
        candidates, rejected_table.read(), ["batch_id"], "left_anti", is_hot
    )
    scores = checkpointed(score_customers(accepted, seed, scorer))
    if not scores.isEmpty():
        ledger.record(accepted.select("batch_id").distinct())
        insert_unique_rows(scores, table, "user_id", now, ledger.marks)


def _find_invalid_batches(applicants: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the batches that are rejected independently of other batches, each with its ``reason``."""
    existing_users = customers.select("user_id", F.lit(True).alias("stored"))
    reason = first_matching_reason(
        invalid_request=F.bool_or("invalid"),
        repeated_user=F.bool_or("repeated"),
        stored_user=F.bool_or("stored"),
    )
    flagged = skew_aware_join(applicants, existing_users, ["user_id"], "left")
    return (
        flagged.groupBy("batch_id")
        .agg(reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def score_pending_requests(
    requests: DataFrame, responses: DataFrame, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Backfill scores for valid unscored requests and return all responses backfilled so far.

    Requests are validated individually rather than per call. Writes two tables in ``folder``:
    ``answers``, whose requests are skipped by later runs, and ``quarantined_requests``.
    """

    def build_responses(validated: DataFrame) -> DataFrame:
        return add_scores(filter_valid_records(validated), seed).select(
            "request_id", "batch_id", *SCORE_RESPONSE_SCHEMA.names
        )

    backfill_table = get_compatible_table(
        build_responses(validate_requests(requests)), f"{folder}/answers"
    )
    scored_ids = responses.filter(F.col("credit_score").isNotNull()).select(
        "request_id"
    )
    processed_ids = scored_ids.union(
        ensure_table(backfill_table).read().select("request_id")
    ).distinct()
    pending = checkpointed(
        validate_requests(requests.join(processed_ids, "request_id", "left_anti"))
    )
    overwrite_table(
        restore_original_amounts(filter_invalid_records(pending)),
        f"{folder}/quarantined_requests",
        gather=True,
    )
    if not filter_valid_records(pending).isEmpty():
        backfill_table.append(build_responses(pending))
    return backfill_table.read()
