"""Reports that use the scoring response log to reconstruct history that in-place updates overwrite."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnbook.functions.scoring import GRADES, credit_grade
from kilnbook.operators.keyed import latest_per_key
from kilnbook.operators.sequences import (
    find_consecutive_runs,
    with_range_slices,
    with_previous_value,
)
from kilnbook.operators.skew import route_by_key_size
from kilnbook.sources.folder_table import overwrite_table

# Scores use 50-point bins; out-of-range scores are clamped to the first (300) or last (950) bin.
_BIN_WIDTH = 50
_BINS = range(6, 20)
_BIN_SMOOTHING = 0.5

_NORMAL_95_PERCENT = 1.96


def build_grade_periods(responses: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 grade history. Periods are contiguous, and the last is open-ended.

    If a customer has multiple responses with the same timestamp, the highest ``response_id`` is kept.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["user_id", "scored_at"], ["response_id"]).drop(
            "response_id"
        )

    def find_grade_runs(sliced: DataFrame) -> DataFrame:
        return find_consecutive_runs(sliced, "user_id", "scored_at", F.col("grade"))

    valid_responses = responses.filter(
        F.col("user_id").isNotNull() & F.col("grade").isin(*GRADES)
    )
    runs = route_by_key_size(
        valid_responses.select("user_id", "scored_at", "response_id", "grade"),
        ["user_id"],
        ordinary=lambda df: find_grade_runs(
            deduplicate(df.repartition("user_id")).withColumn("slice", F.lit(0))
        ),
        hot=lambda df: find_grade_runs(
            with_range_slices(deduplicate(df), "user_id", ["scored_at"])
        ),
    )
    return runs.select(
        "user_id",
        F.col("started").alias("valid_from"),
        F.col("followed").alias("valid_to"),
        F.col("label").alias("grade"),
        F.col("points").alias("responses"),
    )


def write_grade_history(responses: DataFrame, folder: str) -> DataFrame:
    """Overwrite the history table in ``folder`` with the output of :func:`build_grade_periods`, and return it."""
    return overwrite_table(build_grade_periods(responses), folder).read()


def grade_migration(responses: DataFrame) -> DataFrame:
    """Count monthly grade transitions between customers' consecutive scores, including unchanged grades.

    Grades are derived from the scores, and each transition is assigned to the month of the later score.
    ``move_share`` is a transition's share of that month's transitions from the same grade, which
    indicates grade stability.
    """
    grades = responses.dropna(subset=["user_id", "credit_score"]).select(
        "user_id",
        "scored_at",
        "response_id",
        credit_grade(F.col("credit_score")).alias("to_grade"),
    )
    transitions = with_previous_value(
        grades, "user_id", ["scored_at", "response_id"], "to_grade"
    ).dropna(subset=["preceding"])
    month = F.trunc(F.col("scored_at").cast("date"), "month")
    counts = transitions.groupBy(
        month.alias("month_start"), F.col("preceding").alias("from_grade"), "to_grade"
    ).agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("customers"))
    from_grade_total = F.sum("moves").over(
        Window.partitionBy("month_start", "from_grade")
    )
    return counts.withColumn("move_share", F.col("moves") / from_grade_total)


def score_drift(responses: DataFrame) -> DataFrame:
    """Measure weekly score drift against the earliest week to detect changes in the scorer.

    ``stability_index`` is the population stability index (PSI) over 50-point bins. It is zero for an
    unchanged distribution, and 0.1 is the conventional threshold for investigation. Weeks start on Monday.
    """
    week = F.trunc(F.col("scored_at").cast("date"), "week").alias("week_start")
    scores = (
        responses.dropna(subset=["credit_score"])
        .select("response_id", week, "credit_score")
        .distinct()
    )
    score_bin = F.least(
        F.greatest(F.floor(F.col("credit_score") / _BIN_WIDTH), F.lit(_BINS[0])),
        F.lit(_BINS[-1]),
    )
    smoothed_total = F.count("*") + _BIN_SMOOTHING * len(_BINS)
    shares = F.array(
        *(
            (F.count_if(F.col("bin") == bin_id) + _BIN_SMOOTHING) / smoothed_total
            for bin_id in _BINS
        )
    )
    weekly_stats = (
        scores.withColumn("bin", score_bin)
        .groupBy("week_start")
        .agg(
            F.count("*").alias("responses"),
            F.avg("credit_score").alias("mean_score"),
            shares.alias("shares"),
        )
        .withColumn("earliest", F.first("shares").over(Window.orderBy("week_start")))
    )
    psi_terms = F.zip_with(
        "shares",
        "earliest",
        lambda actual, expected: (actual - expected) * F.ln(actual / expected),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    return weekly_stats.select(
        "week_start", "responses", "mean_score", psi.alias("stability_index")
    )


def score_at_loan_opening(loans: DataFrame, responses: DataFrame) -> DataFrame:
    """As-of join each loan to its customer's latest score at the time the loan was opened.

    A regular join would produce every loan-score pair per customer. Instead, both are unioned into one
    timeline and each loan takes the preceding score. Scores sort before loans with the same timestamp.
    """
    score_events = responses.dropna(subset=["user_id", "credit_score"]).select(
        "user_id",
        F.col("scored_at").alias("time"),
        F.lit(False).alias("is_loan"),
        F.col("response_id").alias("id"),
        F.struct("response_id", "scored_at", "credit_score", "grade").alias("score"),
    )
    loan_events = loans.select(
        "user_id",
        F.col("opened_at").alias("time"),
        F.lit(True).alias("is_loan"),
        F.col("loan_id").alias("id"),
        "defaulted",
    )
    timeline = score_events.unionByName(loan_events, allowMissingColumns=True)
    scored_loans = with_previous_value(
        timeline, "user_id", ["time", "is_loan", "id"], "score"
    ).filter("is_loan")
    return scored_loans.select(
        F.col("id").alias("loan_id"),
        "user_id",
        F.col("time").alias("opened_at"),
        "defaulted",
        "preceding.*",
    )


def default_rates_by_grade(loans: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute default rates by the grade derived from each loan's opening score, to assess predictive power.

    ``rate_low`` and ``rate_high`` bound the 95% Wilson score interval, which is reliable for small samples.
    """
    scored_loans = score_at_loan_opening(
        loans.filter(F.col("defaulted").isin(0, 1)), responses
    )
    grade = F.coalesce(credit_grade(F.col("credit_score")), F.lit("unscored"))
    grade_stats = scored_loans.groupBy(grade.alias("grade")).agg(
        F.count("*").alias("loans"),
        F.sum("defaulted").alias("defaults"),
        F.avg("defaulted").alias("default_rate"),
    )
    num_loans = F.col("loans")
    num_defaults = F.col("defaults")
    z = _NORMAL_95_PERCENT
    centre = (num_defaults + z**2 / 2) / (num_loans + z**2)
    half_width = (
        z
        * F.sqrt(num_defaults * (1 - F.col("default_rate")) + z**2 / 4)
        / (num_loans + z**2)
    )
    return grade_stats.withColumns(
        {"rate_low": centre - half_width, "rate_high": centre + half_width}
    )
