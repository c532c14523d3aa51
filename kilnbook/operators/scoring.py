"""Customer credit scoring with the built-in formula or a custom scorer."""

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnbook.functions.scoring import (
    DEFAULT_SEED,
    bounded_draw,
    credit_grade,
    credit_score,
)
from kilnbook.operators.validation import enforce_schema
from kilnbook.schemas import SCORE_REQUEST_SCHEMA, SCORE_RESPONSE_SCHEMA

# Takes user_id, income and loan_amt; returns user_id, credit_score and grade for each input row, in any order.
Scorer = Callable[[pd.DataFrame], pd.DataFrame]

DEFAULT_BATCH_SIZE = 1_000

_RESPONSE_TYPES = {"user_id": "string", "credit_score": "integer", "grade": "string"}


class ScorerError(RuntimeError):
    """A custom scorer failed twice on the same batch or returned an invalid response."""


def is_unscored() -> Column:
    """Return true for customers who have no score yet."""
    return F.col("credit_score").isNull()


def select_unscored(customers: DataFrame) -> DataFrame:
    """Select scoring inputs for unscored customers. The filter and projection are pushed down to the source."""
    return customers.where(is_unscored()).select(*SCORE_REQUEST_SCHEMA.names)


def filter_scorable(customers: DataFrame) -> DataFrame:
    """Keep the rows that have both an income and a loan amount."""
    return customers.where(F.col("income").isNotNull() & F.col("loan_amt").isNotNull())


def filter_labelled(loans: DataFrame) -> DataFrame:
    """Keep the loans that have an income, a loan amount and a ``defaulted`` label of 0 or 1."""
    return filter_scorable(loans).where(F.col("defaulted").isin(0, 1))


def add_scores(requests: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``draw``, ``credit_score`` and ``grade`` using the built-in formula, evaluated entirely in the JVM."""
    return (
        requests.withColumn("draw", bounded_draw(F.col("user_id"), seed=seed))
        .withColumn("credit_score", credit_score(F.col("income"), F.col("draw")))
        .withColumn("grade", credit_grade(F.col("credit_score")))
    )


def score_customers(
    requests: DataFrame,
    seed: int = DEFAULT_SEED,
    scorer: Scorer | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    retry_pause: float = 1.0,
) -> DataFrame:
    """Return ``user_id``, ``credit_score`` and ``grade`` for each valid request.

    A custom ``scorer``, such as a model or service client, replaces the formula. Each task calls
    it with at most ``batch_size`` records at a time and retries a failed call once after
    ``retry_pause`` seconds. Missing, extra, mistyped or null responses fail the job. A scorer may be
    non-deterministic, so write or checkpoint the result before reading it twice.
    """
    if scorer is None:
        return add_scores(requests, seed).select(*SCORE_RESPONSE_SCHEMA.names)
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    responses = requests.select(*SCORE_REQUEST_SCHEMA.names).mapInPandas(
        partial(
            _score_in_batches,
            scorer=scorer,
            batch_size=batch_size,
            retry_pause=retry_pause,
        ),
        "user_id string, credit_score long, grade string",
    )
    return enforce_schema(responses, SCORE_RESPONSE_SCHEMA)


def _score_in_batches(
    frames: Iterator[pd.DataFrame], scorer: Scorer, batch_size: int, retry_pause: float
) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for start in range(0, len(frame), batch_size):
            batch = frame.iloc[start : start + batch_size].reset_index(drop=True)
            yield _validate_responses(
                batch, _call_with_one_retry(scorer, batch, retry_pause)
            )


def _call_with_one_retry(
    scorer: Scorer, batch: pd.DataFrame, retry_pause: float
) -> pd.DataFrame:
    try:
        return scorer(batch.copy())
    except Exception:
        time.sleep(retry_pause)
    try:
        return scorer(batch.copy())
    except Exception as error:
        raise ScorerError(
            f"The scorer failed twice on a batch of {len(batch)} records: {error!r}"
        ) from error


def _validate_responses(
    batch: pd.DataFrame, raw_responses: pd.DataFrame
) -> pd.DataFrame:
    responses = pd.DataFrame(raw_responses).reindex(columns=list(_RESPONSE_TYPES))
    if len(responses) != len(batch):
        raise ScorerError(
            f"The scorer gave {len(responses)} answers to {len(batch)} records"
        )
    for column, expected_type in _RESPONSE_TYPES.items():
        if responses[column].isna().any():
            raise ScorerError(f"The scorer left {column} absent or null")
        if pd.api.types.infer_dtype(responses[column].astype(object)) != expected_type:
            raise ScorerError(f"The scorer's {column} is not of type {expected_type}")
    if Counter(responses["user_id"]) != Counter(batch["user_id"]):
        raise ScorerError("The scorer answered for other customers than it was sent")
    return responses.astype(
        {"user_id": object, "credit_score": "int64", "grade": object}
    )
