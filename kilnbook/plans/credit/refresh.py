"""Jobs that write to the customers table: full refreshes, upserts, scoring runs and updates by key."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnbook.functions.checks import first_matching_reason
from kilnbook.functions.clock import wall_clock_time
from kilnbook.functions.scoring import DEFAULT_SEED
from kilnbook.functions.text import is_too_long
from kilnbook.operators.keyed import latest_per_key
from kilnbook.operators.scoring import (
    DEFAULT_BATCH_SIZE,
    Scorer,
    is_unscored,
    filter_scorable,
    score_customers,
    select_unscored,
)
from kilnbook.operators.validation import (
    filter_invalid_records,
    require_rows,
    filter_valid_records,
    validate_records,
)
from kilnbook.schemas import (
    AMOUNT_COLUMNS,
    MAX_GRADE_LENGTH,
    MAX_KEY_LENGTH,
    SCORE_COLUMNS,
    SCORE_REQUEST_SCHEMA,
)
from kilnbook.session import checkpointed, stored
from kilnbook.sources.folder_table import overwrite_table, get_compatible_table
from kilnbook.sources.tables import Table, ensure_table, full_refresh, write_changes


def _key_error_reason() -> Column:
    key = F.col("user_id")
    return first_matching_reason(
        missing_key=key.isNull(), long_key=is_too_long(key, MAX_KEY_LENGTH)
    )


def get_latest_feed_records(feed: DataFrame) -> DataFrame:
    """Return the latest record for each valid key in a customer feed."""
    return latest_per_key(
        feed.filter(_key_error_reason().isNull()), ["user_id"], ["line_id"]
    ).select(*SCORE_REQUEST_SCHEMA.names)


def _quarantine_invalid_records(feed: DataFrame, folder: str) -> None:
    invalid_records = feed.withColumn("reason", _key_error_reason()).dropna(
        subset=["reason"]
    )
    overwrite_table(invalid_records, f"{folder}/quarantined_lines", gather=True)


def reload_customers(
    feed: DataFrame, table: Table, folder: str, now: datetime | None = None
) -> None:
    """Fully refresh customers from a feed, without scores. Records with invalid keys go to ``quarantined_lines``."""
    _quarantine_invalid_records(feed, folder)
    full_refresh(get_latest_feed_records(feed), ensure_table(table), "user_id", now)


def refresh_credit_scores(
    table: Table,
    folder: str,
    seed: int = DEFAULT_SEED,
    reload: DataFrame | None = None,
    now: datetime | None = None,
    scorer: Scorer | None = None,
) -> None:
    """Score unscored customers and update them by key, after a full refresh from ``reload`` if provided.

    Customers with a missing amount are written to ``unscorable`` under ``folder``. Pending work is read from
    the table itself, so the job is safe to rerun after an interruption and updates nothing if none is left.
    """
    if reload is not None:
        reload_customers(reload, table, folder, now)
    _score_and_update(
        select_unscored(ensure_table(table).read()),
        table,
        folder,
        seed,
        scorer,
        among=is_unscored(),
    )


def _score_and_update(
    customers: DataFrame,
    table: Table,
    folder: str,
    seed: int,
    scorer: Scorer | None,
    among: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Score valid customers, update the table, and return their pre-update rows and new scores.

    Spark greatly underestimates the size of validated rows, even after a checkpoint, and would broadcast millions
    of scores. Materialising them with ``stored`` gives accurate size statistics.
    """
    validated = stored(validate_records(customers, SCORE_REQUEST_SCHEMA))
    overwrite_table(
        filter_invalid_records(validated), f"{folder}/unscorable", gather=True
    )
    scorable = filter_valid_records(validated)
    scores = score_customers(scorable, seed, scorer)
    if scorer is not None:
        scores = stored(scores)
    if not scorable.isEmpty():
        table.update(scores, "user_id", SCORE_COLUMNS, among)
    return scorable, scores


def rescore_due(
    table: Table,
    responses: DataFrame,
    folder: str,
    now: datetime,
    renew_after: timedelta = timedelta(days=90),
    seed: int = DEFAULT_SEED,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Score customers who are ``unscored`` or ``due`` for renewal, and return them with old and new scores.

    Score age is measured from the customer's latest scored response or renewal by this job, falling
    back to ``created_at``. Renewals are logged to ``renewals`` under ``folder``.
    """
    response_times = responses.dropna(subset=["credit_score"]).select(
        "user_id", "scored_at"
    )
    renewals = get_compatible_table(response_times, f"{folder}/renewals")
    last_scored = (
        response_times.unionByName(renewals.read())
        .groupBy("user_id")
        .agg(F.max("scored_at").alias("scored_at"))
    )
    last_scored_at = F.coalesce("scored_at", "created_at")
    reason = first_matching_reason(
        unscored=is_unscored(), due=last_scored_at <= wall_clock_time(now - renew_after)
    )
    candidates = (
        table.read()
        .join(last_scored, "user_id", "left")
        .select(
            *SCORE_REQUEST_SCHEMA.names,
            reason.alias("reason"),
            last_scored_at.alias("last_scored_at"),
            F.col("credit_score").alias("old_score"),
        )
        .dropna(subset=["reason"])
    )
    rescored, scores = _score_and_update(candidates, table, folder, seed, scorer)
    renewals.append(rescored.select("user_id", wall_clock_time(now).alias("scored_at")))
    return rescored.drop("income", "loan_amt").join(scores, "user_id")


def score_with_custom_scorer(
    customers: DataFrame,
    folder: str,
    scorer: Scorer,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Run ``scorer`` once on all scorable customers and persist the results so that reads are consistent."""
    return overwrite_table(
        score_customers(
            filter_scorable(customers), scorer=scorer, batch_size=batch_size
        ),
        folder,
    ).read()


def apply_responses(responses: DataFrame, table: Table, folder: str) -> None:
    """Update each existing customer's score and grade from their latest response. No rows are inserted.

    Responses whose grade is too long go to ``quarantined_responses``. Raises ValueError
    before writing anything if ``responses`` is empty.
    """
    require_rows(responses, "There are no scoring results to apply")
    has_long_grade = is_too_long(F.col("grade"), MAX_GRADE_LENGTH)
    overwrite_table(
        responses.filter(has_long_grade), f"{folder}/quarantined_responses", gather=True
    )
    valid_responses = responses.filter(~has_long_grade).select(
        "user_id", "scored_at", "response_id", *SCORE_COLUMNS
    )
    table.update(
        latest_per_key(valid_responses, ["user_id"], ["scored_at", "response_id"]),
        "user_id",
        SCORE_COLUMNS,
    )


def _compare_with_feed(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Full outer join customers to the feed, adding its amounts as ``line`` and any change type as ``difference``."""
    feed_records = get_latest_feed_records(feed).select(
        "user_id", F.struct(*AMOUNT_COLUMNS).alias("line")
    )
    change_type = first_matching_reason(
        added=F.col("created_at").isNull(),
        removed=F.col("line").isNull(),
        changed=F.col("line") != F.struct(*AMOUNT_COLUMNS),
    )
    return customers.join(feed_records, "user_id", "full").withColumn(
        "difference", change_type
    )


def reload_diff(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the customers that a reload from ``feed`` would add, remove or change, with their current scores."""
    changes = _compare_with_feed(customers, feed).dropna(subset=["difference"])
    return changes.select(
        "user_id",
        "difference",
        F.col("income").alias("old_income"),
        F.col("line.income").alias("new_income"),
        F.col("loan_amt").alias("old_loan_amt"),
        F.col("line.loan_amt").alias("new_loan_amt"),
        F.col("credit_score").alias("old_score"),
    )


def merge_feed(
    feed: DataFrame, table: Table, folder: str, now: datetime | None = None
) -> DataFrame:
    """Upsert a feed: insert new customers, and update those whose amounts changed, clearing their scores.

    Unlike a reload, this preserves scores that are still valid and customers missing from the feed.
    Returns the merged table with each row's ``outcome``.
    """
    _quarantine_invalid_records(feed, folder)
    change_type = F.col("difference")
    needs_upsert = change_type.isin("added", "changed")
    outcome = first_matching_reason(
        inserted=change_type == "added",
        updated=change_type == "changed",
        unchanged=F.lit(True),
    )
    merged = checkpointed(
        _compare_with_feed(ensure_table(table).read(), feed).select(
            "user_id",
            *(
                F.when(needs_upsert, F.col("line")[name])
                .otherwise(F.col(name))
                .alias(name)
                for name in AMOUNT_COLUMNS
            ),
            *(
                F.when(needs_upsert, None).otherwise(F.col(name)).alias(name)
                for name in SCORE_COLUMNS
            ),
            F.coalesce("created_at", wall_clock_time(now)).alias("created_at"),
            outcome.alias("outcome"),
        )
    )
    write_changes(
        merged,
        table,
        "user_id",
        AMOUNT_COLUMNS + SCORE_COLUMNS,
        changed=F.col("outcome") != "unchanged",
    )
    return merged
