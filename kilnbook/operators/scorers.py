"""Built-in scorers for the ``scorer`` argument of the credit jobs. Each runs on executors, one batch at a time."""

import hashlib
import json
import urllib.request

import numpy as np
import pandas as pd

from kilnbook.functions import scoring as rules
from kilnbook.operators.scoring import Scorer


def make_http_scorer(url: str, timeout: float = 30.0) -> Scorer:
    """Create a scorer that POSTs each batch to ``url``. Requests and responses are JSON arrays of objects.

    A call fails on an HTTP error status or after ``timeout`` seconds without a response. Each running task
    has one request in flight, so the job's core count limits concurrent requests to the service.
    """

    def score(batch: pd.DataFrame) -> pd.DataFrame:
        body = batch.to_json(orient="records").encode()
        request = urllib.request.Request(
            url, body, {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return pd.DataFrame(json.load(response))

    return score


def make_formula_scorer(seed: int = rules.DEFAULT_SEED) -> Scorer:
    """Create a scorer from the built-in formula, as a template for custom scorers and to test their code path."""
    prefix = rules.seed_prefix(seed)
    base_score_range = rules.MAX_BASE_SCORE - rules.MIN_BASE_SCORE + 1

    def score(batch: pd.DataFrame) -> pd.DataFrame:
        digests = (
            hashlib.md5(f"{prefix}{user_id}".encode(), usedforsecurity=False)
            for user_id in batch["user_id"]
        )
        base_scores = (
            np.array([int(digest.hexdigest()[:8], 16) for digest in digests])
            % base_score_range
            + rules.MIN_BASE_SCORE
        )
        income_bonus = (
            batch["income"].to_numpy("int64")
            // rules.INCOME_STEP
            * rules.POINTS_PER_STEP
        )
        scores = np.minimum(base_scores + income_bonus, rules.SCORE_CAP)
        grades = np.select(
            [scores >= rules.GRADE_A_MIN_SCORE, scores >= rules.GRADE_B_MIN_SCORE],
            ["A", "B"],
            "C",
        )
        return pd.DataFrame(
            {"user_id": batch["user_id"], "credit_score": scores, "grade": grades}
        )

    return score
