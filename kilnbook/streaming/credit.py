"""Streaming jobs for scoring requests and responses. Results do not depend on arrival order, batching or restarts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnbook.functions.checks import first_matching_reason
from kilnbook.functions.clock import MINUTE, seconds_between, wall_clock_time
from kilnbook.functions.scoring import DEFAULT_SEED, GRADES
from kilnbook.functions.text import is_too_long
from kilnbook.operators.keyed import latest_per_key, merge_by_key
from kilnbook.operators.scoring import add_scores
from kilnbook.operators.skew import skew_aware_join
from kilnbook.operators.validation import filter_invalid_records, filter_valid_records
from kilnbook.plans.credit.calls import restore_original_amounts, validate_requests
from kilnbook.schemas import MAX_KEY_LENGTH, SCORE_COLUMNS, SCORE_REQUEST_SCHEMA
from kilnbook.session import checkpointed
from kilnbook.sources.folder_table import FileTable, partition_by_day
from kilnbook.sources.tables import Table
from kilnbook.streaming.change_log import ChangeLog, View
from kilnbook.streaming.runner import MicroBatch, output_table, run_stream


def score_requests(
    requests: DataFrame, folder: str, seed: int = DEFAULT_SEED, every: str | None = None
) -> FileTable:
    """Score requests as they arrive, with exactly-once semantics.

    Valid requests are scored and written to ``answers``. Invalid ones go to ``invalid`` unchanged, with a
    ``reason``. Requests from the same call may arrive separately, so here an invalid one does not block the rest.
    """

    def build_responses(df: DataFrame) -> DataFrame:
        scored_df = add_scores(filter_valid_records(df), seed)
        return scored_df.select(
            "request_id", "sent_at", *SCORE_REQUEST_SCHEMA.names, *SCORE_COLUMNS
        )

    validated_df = validate_requests(requests)
    responses_table = output_table(build_responses(validated_df), f"{folder}/answers")
    invalid_table = output_table(
        restore_original_amounts(validated_df), f"{folder}/invalid"
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.set_aside(
            invalid_table, restore_original_amounts(filter_invalid_records(batch.rows))
        )
        batch.append_to(responses_table, build_responses(batch.rows))

    run_stream(validated_df, process_batch, f"{folder}/checkpoint", every)
    return responses_table


def upsert_scores(
    responses: DataFrame,
    table: Table,
    folder: str,
    now: datetime | None = None,
    every: str | None = None,
) -> View:
    """Upsert each customer's score from their latest valid response.

    The state store holds the latest response per customer, so an older one that arrives late has no
    effect. Invalid responses are tagged with a ``reason`` and routed to ``quarantine`` by the same query.

    A database table upserts only the keys in each batch. A file table cannot, so changes are appended to the
    ``scores`` change log. The returned view applies that log on read until :func:`merge_score_log` merges it in.
    """
    user_id = F.col("user_id")
    reason = first_matching_reason(
        missing_key=user_id.isNull(),
        long_key=is_too_long(user_id, MAX_KEY_LENGTH),
        missing_score=F.col("credit_score").isNull(),
        unknown_grade=F.col("grade").isNull() | ~F.col("grade").isin(*GRADES),
    )
    invalid_df = responses.filter(reason.isNotNull()).withColumn("reason", reason)
    latest_df = latest_per_key(
        responses.filter(reason.isNull()), ["user_id"], ["scored_at", "response_id"]
    )
    quarantine_table = output_table(invalid_df, f"{folder}/quarantine")
    table.create()

    def select_scores(df: DataFrame) -> DataFrame:
        return df.select(
            "user_id", *SCORE_COLUMNS, wall_clock_time(now).alias("created_at")
        )

    log = (
        ChangeLog(select_scores(responses), f"{folder}/scores", ["user_id"])
        if isinstance(table, FileTable)
        else None
    )

    def process_batch(batch: MicroBatch) -> None:
        scores_df = select_scores(batch.rows.filter(F.col("reason").isNull()))
        if log:
            log.record(batch, scores_df)
        elif not scores_df.isEmpty():
            table.merge(scores_df, "user_id", SCORE_COLUMNS)
        batch.set_aside(
            quarantine_table, batch.rows.filter(F.col("reason").isNotNull())
        )

    def merge_on_read() -> DataFrame:
        scores_df = _read_latest_scores(log.table)
        return merge_by_key(table.read(), scores_df, "user_id", SCORE_COLUMNS)

    run_stream(
        latest_df.unionByName(invalid_df, allowMissingColumns=True),
        process_batch,
        f"{folder}/checkpoint",
        every,
        "update",
    )
    return View(merge_on_read if log else table.read)


def merge_score_log(table: FileTable, folder: str) -> None:
    """Merge the scores logged by :func:`upsert_scores` into the customers table, then truncate the change log.

    Run this while the stream is stopped and before any batch job on the table. It is idempotent.
    """
    log_table = FileTable(table.spark, f"{folder}/scores")
    if not log_table.read().isEmpty():
        table.merge(_read_latest_scores(log_table), "user_id", SCORE_COLUMNS)
        log_table.replace(log_table.read([]))


def _read_latest_scores(log_table: FileTable) -> DataFrame:
    latest_values = (F.max_by(name, "revision").alias(name) for name in SCORE_COLUMNS)
    return (
        log_table.read()
        .groupBy("user_id")
        .agg(*latest_values, F.min("created_at").alias("created_at"))
    )


def match_responses(
    requests: DataFrame,
    responses: DataFrame,
    folder: str,
    patience: int = 5 * MINUTE,
    every: str | None = None,
) -> ChangeLog:
    """Maintain one row per request in ``outcomes``, with its earliest response within ``patience`` seconds of sending.

    A request is marked as timed out until such a response arrives, however late it is ingested. Unmatched
    responses are stored in ``waiting``. Both tables are partitioned by day and matches fall within ``patience``,
    so each batch looks up only its own ids in the relevant partitions and records only changed rows.
    """
    requests_df = requests.select("request_id", "batch_id", "sent_at")
    responses_df = responses.filter(F.col("request_id").isNotNull()).select(
        "request_id", "response_id", "scored_at"
    )
    events_df = requests_df.unionByName(responses_df, allowMissingColumns=True)
    outcomes = ChangeLog(
        _with_wait_times(events_df),
        f"{folder}/outcomes",
        ["request_id"],
        partition_by_day("sent_at"),
    )
    unmatched_table = output_table(
        responses_df, f"{folder}/waiting", partition_by_day("scored_at")
    )
    sent_at = F.col("sent_at")
    scored_at = F.col("scored_at")
    timeout = F.make_dt_interval(secs=F.lit(patience))
    response = F.when(scored_at.isNotNull(), F.struct("scored_at", "response_id"))

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(outcomes.table):
            return
        new_requests_df = batch.rows.filter(sent_at.isNotNull())
        new_responses_df = batch.rows.filter(scored_at.isNotNull()).select(
            responses_df.columns
        )
        request_dates = _days(new_responses_df, scored_at - timeout, scored_at)
        existing_df = outcomes.read(
            request_dates, matching=new_responses_df.select("request_id")
        )
        request_state_df = checkpointed(
            existing_df.unionByName(new_requests_df, allowMissingColumns=True)
            .groupBy("request_id")
            .agg(
                *(F.min(name).alias(name) for name in ("batch_id", "sent_at")),
                F.min(response).alias("recorded"),
                (F.count("timed_out") == 0).alias("is_new"),
            )
        )
        unmatched_df = unmatched_table.read(
            _days(new_requests_df, sent_at, sent_at + timeout)
        )
        candidates_df = new_responses_df.withColumn("fresh", F.lit(True)).unionByName(
            unmatched_df, allowMissingColumns=True
        )
        joined_df = skew_aware_join(
            candidates_df, request_state_df, ["request_id"], "left"
        )
        batch.set_aside(
            unmatched_table,
            joined_df.filter(F.col("fresh") & sent_at.isNull()).distinct(),
        )

        earliest_df = (
            joined_df.filter(_is_within_timeout(patience))
            .groupBy("request_id")
            .agg(F.min(response).alias("first"))
        )
        is_new_earliest = F.coalesce(
            F.col("first") < F.col("recorded"), F.col("first").isNotNull()
        )
        changed_df = request_state_df.join(earliest_df, "request_id", "left").filter(
            F.col("is_new") | is_new_earliest
        )
        outcomes.record(
            batch, _with_wait_times(changed_df.select(*requests_df.columns, "first.*"))
        )

    run_stream(events_df, process_batch, f"{folder}/checkpoint", every)
    return outcomes


def _days(df: DataFrame, start: Column, end: Column) -> list[str]:
    """Collect the distinct dates covered by any row's interval from ``start`` to ``end``, inclusive."""
    start_day, end_day = (
        F.unix_date(timestamp.cast("date")) for timestamp in (start, end)
    )
    days_df = df.select(F.explode(F.sequence(start_day, end_day)).alias("day"))
    return [
        day
        for (day,) in days_df.distinct()
        .select(F.date_from_unix_date("day").cast("string"))
        .collect()
    ]


def _is_within_timeout(patience: int) -> Column:
    deadline = F.col("sent_at") + F.make_dt_interval(secs=F.lit(patience))
    return F.col("scored_at").between(F.col("sent_at"), deadline)


def _with_wait_times(matched_df: DataFrame) -> DataFrame:
    wait_seconds = seconds_between(F.col("sent_at"), F.col("scored_at"))
    return matched_df.withColumns(
        {"wait_seconds": wait_seconds, "timed_out": F.col("response_id").isNull()}
    )
