import io
import json
import urllib.request
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from kilnbook.operators.scorers import make_formula_scorer, make_http_scorer
from kilnbook.operators.scoring import score_customers
from tests.support.frames import to_multiset

REQUEST_SCHEMA = "user_id string, income int, loan_amt int"


@pytest.fixture
def applicants(frame):
    return frame(
        [("C001", 5000, 2000), ("C002", 4000, 5000), ("C003", 8000, 1000)],
        REQUEST_SCHEMA,
    ).coalesce(1)


def test_known_applicants(applicants):
    assert score_customers(applicants).collect() == [
        ("C001", 570, "C"),
        ("C002", 384, "C"),
        ("C003", 654, "B"),
    ]


@pytest.mark.parametrize("batch_size", [1, 7, 1000])
def test_supplied_formula_agrees_with_the_built_in_one(frame, batch_size):
    requests = frame(
        [(f"고객{number % 40}", number * 997 - 9000, 1) for number in range(90)],
        REQUEST_SCHEMA,
    )
    supplied = score_customers(
        requests, scorer=make_formula_scorer(seed=5), batch_size=batch_size
    )
    assert to_multiset(supplied) == to_multiset(score_customers(requests, seed=5))


def test_scorer_never_gets_more_than_a_batch(frame):
    def report_size(batch):
        return batch.assign(credit_score=len(batch), grade="C")

    requests = frame(
        [(str(number), 1, 1) for number in range(25)], REQUEST_SCHEMA
    ).coalesce(1)
    sizes = score_customers(requests, scorer=report_size, batch_size=10).select(
        "credit_score"
    )
    assert to_multiset(sizes) == {(10,): 20, (5,): 5}


def test_a_service_is_sent_a_json_array_with_a_time_limit(monkeypatch):
    # The address and the customer are made up; no connection is opened.
    sent = {"user_id": "고객/1", "income": 5000, "loan_amt": 1}
    answer = {"user_id": "고객/1", "credit_score": 570}

    def service(request, timeout):
        assert (request.get_method(), request.get_header("Content-type"), timeout) == (
            "POST",
            "application/json",
            5,
        )
        assert json.loads(request.data) == [sent]
        return io.BytesIO(json.dumps([answer]).encode())

    monkeypatch.setattr(urllib.request, "urlopen", service)
    answers = make_http_scorer("http://scoring.invalid/score", timeout=5)(
        pd.DataFrame([sent])
    )
    assert answers.to_dict("records") == [answer]


def test_the_answers_of_a_service_come_back_through_the_tasks(applicants):
    # A data URL stands in for the service: it always gives the same answers.
    answers = [
        {"user_id": user, "credit_score": 800, "grade": "A"}
        for user in ("C003", "C001", "C002")
    ]
    scored = score_customers(
        applicants,
        scorer=make_http_scorer(f"data:application/json,{json.dumps(answers)}"),
    )
    assert [row.asDict() for row in scored.collect()] == answers


def make_flaky_scorer(log: Path, failures: int):
    def score(batch):
        with log.open("a") as calls:
            calls.write("x")
        if len(log.read_text()) <= failures:
            batch.drop(batch.index, inplace=True)
            raise ConnectionError("no answer")
        return make_formula_scorer()(batch)

    return score


def test_a_failed_batch_is_sent_once_more_unchanged(applicants, tmp_path):
    answers = score_customers(
        applicants, scorer=make_flaky_scorer(tmp_path / "calls", 1), retry_pause=0
    )
    assert to_multiset(answers) == to_multiset(score_customers(applicants))


def test_a_second_failure_fails_the_job(applicants, tmp_path):
    with pytest.raises(PySparkException, match="failed twice"):
        score_customers(
            applicants, scorer=make_flaky_scorer(tmp_path / "calls", 2), retry_pause=0
        ).collect()
    assert (tmp_path / "calls").read_text() == "xx"


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda answers: answers.iloc[1:], "2 answers to 3"),
        (lambda answers: answers.iloc[[0, 1, 2, 2]], "4 answers to 3"),
        (lambda answers: answers.iloc[[0, 1, 1]], "other customers"),
        (lambda answers: None, "0 answers to 3"),
        (lambda answers: answers.drop(columns="grade"), "grade absent or null"),
        (
            lambda answers: answers.assign(credit_score=[1, None, 3]),
            "credit_score absent or null",
        ),
        (lambda answers: answers.assign(credit_score=570.5), "not of type integer"),
        (lambda answers: answers.assign(credit_score="570"), "not of type integer"),
        (lambda answers: answers.assign(credit_score=True), "not of type integer"),
        (lambda answers: answers.assign(grade=1), "not of type string"),
        (
            lambda answers: answers.assign(credit_score=2**31),
            "credit_score:out_of_range",
        ),
        (lambda answers: answers.assign(grade="much too long"), "grade:too_long"),
    ],
)
def test_bad_answers_fail_the_job(applicants, spoil, complaint):
    with pytest.raises(PySparkException, match=complaint):
        score_customers(
            applicants, scorer=lambda batch: spoil(make_formula_scorer()(batch))
        ).collect()
