"""Portfolio-level reports. None of them requires a single-partition sort of all customers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnbook.functions import scoring as rules
from kilnbook.functions.checks import first_matching_reason
from kilnbook.functions.scoring import (
    DEFAULT_SEED,
    credit_grade,
    credit_score,
    income_bonus,
)
from kilnbook.operators.scoring import add_scores, filter_labelled
from kilnbook.operators.skew import skew_aware_join, with_descending_cumulative_sums
from kilnbook.schemas import create_single_row_df
from kilnbook.session import checkpointed

# Inclusive bounds of the middle income band.
MIDDLE_INCOME = (3_000, 10_000)

# Broadcast threshold in rows. Rank rows have a fixed width of about 40 bytes.
MAX_BROADCAST_SCORES = 250_000


def portfolio_totals(customers: DataFrame) -> DataFrame:
    """Aggregate customer count, loan total and mean score by grade and income band, with ``all`` subtotals.

    Stored grades may be stale or misspelled, so the grade is derived from the score. A null score
    maps to the grade ``unscored`` and a null income to the band ``unknown``.
    """
    income = F.col("income")
    score = F.col("credit_score")
    band = first_matching_reason(
        unknown=income.isNull(),
        low=income < MIDDLE_INCOME[0],
        middle=income <= MIDDLE_INCOME[1],
        high=F.lit(True),
    )
    grade = F.coalesce(credit_grade(score), F.lit("unscored"))
    group_totals = customers.groupBy(
        grade.alias("grade"), band.alias("income_band")
    ).agg(
        F.count("*").alias("customers"),
        F.sum("loan_amt").alias("loan_total"),
        F.count(score).alias("scored"),
        F.sum(score).alias("points"),
    )

    dimensions = ["grade", "income_band"]
    for dimension in dimensions:
        group_totals = group_totals.withColumn(
            dimension, F.explode(F.array(dimension, F.lit("all")))
        )
    # Spark's cube returns no rows for empty input, but the report must always include the grand total.
    grand_total = create_single_row_df(
        customers.sparkSession, grade="all", income_band="all"
    )
    return (
        group_totals.unionByName(grand_total, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("customers", "loan_total")
            ),
            F.try_divide(F.sum("points"), F.sum("scored")).alias("mean_score"),
        )
    )


def grade_odds(customers: DataFrame) -> DataFrame:
    """Compute each customer's score range, expected score and grade probabilities in closed form."""
    income = F.col("income")
    num_draws = rules.MAX_BASE_SCORE - rules.MIN_BASE_SCORE + 1
    min_uncapped = income_bonus(income) + rules.MIN_BASE_SCORE

    def count_draws_below(score: int) -> Column:
        return F.least(F.greatest(score - min_uncapped, F.lit(0)), F.lit(num_draws))

    below_cap = count_draws_below(rules.SCORE_CAP)
    score_sum = (
        below_cap * min_uncapped
        + below_cap * (below_cap - 1) / 2
        + (num_draws - below_cap) * rules.SCORE_CAP
    )
    below_a = count_draws_below(rules.GRADE_A_MIN_SCORE)
    below_b = count_draws_below(rules.GRADE_B_MIN_SCORE)
    return customers.filter(income.isNotNull()).select(
        "user_id",
        credit_score(income, F.lit(rules.MIN_BASE_SCORE)).alias("min_score"),
        credit_score(income, F.lit(rules.MAX_BASE_SCORE)).alias("max_score"),
        (score_sum / num_draws).alias("mean_score"),
        ((num_draws - below_a) / num_draws).alias("chance_a"),
        ((below_a - below_b) / num_draws).alias("chance_b"),
        (below_b / num_draws).alias("chance_c"),
    )


def score_ranks(
    customers: DataFrame, max_broadcast_scores: int = MAX_BROADCAST_SCORES
) -> DataFrame:
    """Rank scored customers across the portfolio. Rank 1 and decile 10 are the best; ties share both.

    Ranks are computed per distinct score and joined back, using a broadcast join for up to
    ``max_broadcast_scores`` distinct scores and a skew-aware join otherwise.
    """
    scored = customers.filter(F.col("credit_score").isNotNull()).select(
        "user_id", "credit_score"
    )
    histogram = checkpointed(scored.groupBy("credit_score").count())
    higher_count = F.col("reached") - F.col("count")
    total_count = F.col("reached_overall")
    ranks = with_descending_cumulative_sums(
        histogram, "credit_score", {"reached": "count"}
    ).select(
        "credit_score",
        (higher_count + 1).alias("score_rank"),
        ((total_count - higher_count) / total_count).alias("share_at_or_below"),
        F.ceil(10 * (total_count - higher_count) / total_count)
        .cast("int")
        .alias("decile"),
    )
    if histogram.count() <= max_broadcast_scores:
        ranked = scored.join(F.broadcast(ranks), "credit_score")
    else:
        ranked = skew_aware_join(scored, ranks, ["credit_score"], "inner")
    return ranked.select("user_id", *ranks.columns)


def review_sample(
    customers: DataFrame, one_in: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a stratified sample of exactly one in ``one_in`` customers per grade, rounded up.

    Selects the customers with the lowest seeded hashes. Counting by grade and leading 16 hash bits gives at most
    196,608 counts to broadcast. Only the hash buckets that overlap the sample are then sorted, each independently.
    """
    scored = customers.filter(F.col("credit_score").isNotNull()).select(
        "user_id",
        "income",
        "loan_amt",
        "credit_score",
        credit_grade(F.col("credit_score")).alias("grade"),
    )
    sample_hash = F.xxhash64(F.lit(f"{seed}:review"), "user_id")
    hashed = scored.withColumns(
        {"ticket": sample_hash, "bucket": F.shiftright(sample_hash, 48)}
    )
    grade_window = Window.partitionBy("grade")
    sample_size = F.ceil(F.col("grade_customers") / one_in)
    buckets = (
        hashed.groupBy("grade", "bucket")
        .count()
        .withColumn(
            "ahead",
            F.sum("count").over(grade_window.orderBy("bucket")) - F.col("count"),
        )
        .withColumn("grade_customers", F.sum("count").over(grade_window))
        .filter(F.col("ahead") < sample_size)
    )
    rank = F.col("ahead") + F.row_number().over(
        Window.partitionBy("grade", "bucket").orderBy("ticket", "user_id")
    )
    ranked = hashed.join(F.broadcast(buckets), ["grade", "bucket"]).withColumn(
        "place", rank
    )
    return ranked.filter(F.col("place") <= sample_size).select(
        *scored.columns, "grade_customers"
    )


def cutoff_backtest(loans: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Backtest the scoring formula on labelled loans to help choose an approval threshold.

    Each distinct score is a ``cutoff``. Its row holds the count, amount and defaults of the loans
    at or above it. ``defaults_avoided`` is the fraction of all defaults below it.
    """
    scored = add_scores(
        filter_labelled(loans).filter(F.col("user_id").isNotNull()), seed
    )
    histogram = checkpointed(
        scored.groupBy(F.col("credit_score").alias("cutoff")).agg(
            F.count("*").alias("loans"),
            F.sum("loan_amt").alias("amount"),
            F.sum("defaulted").alias("defaults"),
        )
    )
    cumulative_columns = {
        "approved": "loans",
        "approved_amount": "amount",
        "approved_defaults": "defaults",
    }
    approved_defaults = F.col("approved_defaults")
    total_defaults = F.col("approved_defaults_overall")
    return with_descending_cumulative_sums(
        histogram, "cutoff", cumulative_columns
    ).select(
        "cutoff",
        *cumulative_columns,
        (approved_defaults / F.col("approved")).alias("default_rate"),
        F.try_divide(total_defaults - approved_defaults, total_defaults).alias(
            "defaults_avoided"
        ),
    )
