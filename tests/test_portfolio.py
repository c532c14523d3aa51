import math

import numpy as np
import pytest

from kilnbook.plans.credit.portfolio import review_sample, score_ranks
from kilnbook.queries.credit_reports import SCORE_RANKS_SQL, credit_review_sample
from kilnbook.sources.datasets import read_dataset
from tests.support.by_hand import group_by_key
from tests.support.frames import assert_matches_sql, to_multiset, read_dataset_rows


@pytest.mark.usefixtures("small_keys_are_hot")
def test_score_ranks_match_sql_above_broadcast_threshold(spark, odd_data):
    ranks_df = score_ranks(
        read_dataset(spark, odd_data, "credit_customers"), max_broadcast_scores=0
    )
    assert_matches_sql(ranks_df, SCORE_RANKS_SQL, odd_data)


def test_sample_takes_two_percent_of_each_grade_rounded_up(spark, any_data):
    scored_rows = [
        row[:4]
        for row in read_dataset_rows(any_data, "credit_customers")
        if row[3] is not None
    ]
    rows_by_grade = group_by_key(
        ("CBA"[(row[3] >= 600) + (row[3] >= 800)], row) for row in scored_rows
    )
    sample = credit_review_sample(spark, any_data).collect()
    expected_sizes = {
        (grade, len(rows)): math.ceil(len(rows) / 50)
        for grade, rows in rows_by_grade.items()
    }
    assert to_multiset(row[4:] for row in sample) == expected_sizes
    assert len({row.user_id for row in sample}) == len(sample)
    assert all(row[:4] in rows_by_grade[row.grade] for row in sample)


def test_sample_is_uniform_and_depends_on_seed_not_partitioning(spark):
    customers_df = spark.range(200_001).selectExpr(
        "format_string('C%06d', id) AS user_id",
        "int(id) AS income",
        "0 AS loan_amt",
        "700 AS credit_score",
    )
    sample = sorted(row.income for row in review_sample(customers_df).collect())
    assert len(sample) == 4_001
    assert np.abs(
        np.array(sample) / 200_001 - np.arange(4_001) / 4_001
    ).max() < 2.5 / math.sqrt(4_001)
    assert (
        sorted(
            row.income for row in review_sample(customers_df.repartition(3)).collect()
        )
        == sample
    )
    assert (
        sorted(row.income for row in review_sample(customers_df, seed=1).collect())
        != sample
    )
