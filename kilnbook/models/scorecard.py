"""A three-coefficient logistic scorecard that maps income and loan amount to a probability of default and a score."""

from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnbook.functions.scoring import credit_grade, score_from_risk
from kilnbook.operators.scoring import (
    is_unscored,
    filter_labelled,
    filter_scorable,
    select_unscored,
)
from kilnbook.schemas import SCORE_COLUMNS, create_single_row_df
from kilnbook.session import checkpointed
from kilnbook.sources.folder_table import FileTable, overwrite_table
from kilnbook.sources.tables import Table

# Newton's method converges in about ten iterations if a solution exists, and never converges otherwise.
_MAX_ITERATIONS = 40
_STEP_TOLERANCE = 1e-8
_EPSILON = 1e-10


class NoUniqueFitError(ValueError):
    """The training data does not uniquely determine the scorecard coefficients."""


def _log_amount(column: str) -> Column:
    return F.log1p(F.greatest(F.col(column), F.lit(0)))


class Scorecard(NamedTuple):
    """Coefficients for the log-odds of default: an ``intercept`` and weights for log income and log loan amount."""

    intercept: float
    income: float
    loan_amt: float

    def probability(self) -> Column:
        """Return the probability of default given a row's ``income`` and ``loan_amt``."""
        log_odds = (
            self.intercept
            + self.income * _log_amount("income")
            + self.loan_amt * _log_amount("loan_amt")
        )
        return 1 / (1 + F.exp(-log_odds))

    def score(self, customers: DataFrame) -> DataFrame:
        """Return each customer's ``probability`` of default, credit score and grade."""
        return (
            customers.select("user_id", self.probability().alias("probability"))
            .withColumn("credit_score", score_from_risk(F.col("probability")))
            .withColumn("grade", credit_grade(F.col("credit_score")))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the coefficients as a single-row table."""
        overwrite_table(create_single_row_df(spark, **self._asdict()), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        """Load the scorecard last saved at ``path``."""
        return cls(*FileTable(spark, path).read().first())


def fit_scorecard(loans: DataFrame) -> Scorecard:
    """Fit a scorecard by unpenalised maximum likelihood.

    Raises :class:`NoUniqueFitError` if the features are collinear or the classes are linearly separable.
    """
    train_df = checkpointed(
        filter_labelled(loans).select("defaulted", "income", "loan_amt")
    )
    _check_identifiability(train_df, F.lit(1.0))
    features_df = train_df.withColumns(
        {column: _log_amount(column) for column in ("income", "loan_amt")}
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        labelCol="defaulted",
        maxIter=_MAX_ITERATIONS,
        tol=_STEP_TOLERANCE,
    ).fit(
        VectorAssembler(
            inputCols=["income", "loan_amt"], outputCol="features"
        ).transform(features_df)
    )
    if model.summary.numIterations >= _MAX_ITERATIONS:
        raise NoUniqueFitError(
            "The amounts separate repaid from defaulted loans, so the coefficients grow without end"
        )
    scorecard = Scorecard(model.intercept, *map(float, model.coefficients))
    _check_identifiability(
        train_df, scorecard.probability() * (1 - scorecard.probability())
    )
    return scorecard


def _check_identifiability(train_df: DataFrame, outcome_variance: Column) -> None:
    """Check that loans with non-negligible outcome variance include both classes and have non-collinear features."""
    log_income = _log_amount("income")
    log_loan_amt = _log_amount("loan_amt")
    variance_product = F.var_pop(log_income) * F.var_pop(log_loan_amt)
    is_full_rank = (
        variance_product - F.covar_pop(log_income, log_loan_amt) ** 2
        > _EPSILON * variance_product
    )
    informative_df = train_df.filter(outcome_variance > _EPSILON)
    if not informative_df.agg(
        is_full_rank & (F.min("defaulted") < F.max("defaulted"))
    ).first()[0]:
        raise NoUniqueFitError(
            "The loans are too few or too alike to determine three coefficients"
        )


def refresh_with_scorecard(loans: DataFrame, table: Table, folder: str) -> DataFrame:
    """Fit and save a ``scorecard``, update the unscored customers with it, and return their new scores."""
    scorecard = fit_scorecard(loans)
    scorecard.save(loans.sparkSession, f"{folder}/scorecard")
    scores = checkpointed(
        scorecard.score(filter_scorable(select_unscored(table.read())))
    )
    table.update(scores, "user_id", SCORE_COLUMNS, among=is_unscored())
    return scores
