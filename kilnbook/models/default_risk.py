"""Loan default prediction model, intended to replace the placeholder formula."""

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnbook.functions.scoring import DEFAULT_SEED, score_from_risk
from kilnbook.models.classifier import (
    add_probability,
    evaluate_predictions,
    fit_classifier,
)
from kilnbook.operators.scoring import add_scores, filter_labelled
from kilnbook.operators.skew import with_descending_cumulative_sums
from kilnbook.session import checkpointed
from kilnbook.sources.folder_table import FileTable, overwrite_table

log = logging.getLogger(__name__)

TEST_DAYS = 28

_LOG_INCOME = "log1p(greatest(income, 0))"
_LOG_LOAN_AMOUNT = "log1p(greatest(loan_amt, 0))"

# Risk depends on the loan-to-income ratio. Clamp the ratio so that zero amounts and outliers cannot
# flatten the fit for the remaining loans.
_FEATURES = (
    _LOG_INCOME,
    _LOG_LOAN_AMOUNT,
    f"least(greatest({_LOG_LOAN_AMOUNT} - {_LOG_INCOME}, -3), 2)",
)


def split_train_test_by_time(
    loans: DataFrame, test_days: int = TEST_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split labelled loans with an income and loan amount into (train, test), holding out the last ``test_days``."""
    opened_date = F.col("opened_at").cast("date")
    latest_date = loans.agg(F.max(opened_date)).first()[0]
    is_test = F.datediff(F.lit(latest_date).cast("date"), opened_date) < test_days
    return filter_labelled(loans).filter(~is_test), filter_labelled(loans).filter(
        is_test
    )


def train_default_model(
    loans: DataFrame, folder: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Train on all but the last ``test_days`` of loans and return predictions for the holdout set.

    Each model is saved in ``folder`` under a unique name. It becomes active once its name and test metrics
    are written to the ``figures`` table, so a failed training run leaves the previous model in use.
    Predictions use the reloaded model, so the evaluated model is the one that will be served.
    """
    train_df, test_df = split_train_test_by_time(loans, test_days)
    model_name = f"model-{uuid.uuid4().hex}"
    fit_classifier(train_df, _FEATURES, "defaulted").save(f"{folder}/{model_name}")
    predictions = add_probability(test_df, PipelineModel.load(f"{folder}/{model_name}"))

    base_rate = train_df.agg(F.avg("defaulted")).first()[0] or 0.0
    metrics_table = overwrite_table(
        evaluate_predictions(predictions, "defaulted", base_rate).withColumn(
            "model", F.lit(model_name)
        ),
        f"{folder}/figures",
    )
    log.info("Trained a default model: %s", metrics_table.read().first().asDict())
    return predictions.select("loan_id", "defaulted", "probability")


def predict_default(applicants: DataFrame, folder: str) -> DataFrame:
    """Add the ``probability`` of default using the active model in ``folder``. Rows need an income and loan amount."""
    model_name = (
        FileTable(applicants.sparkSession, f"{folder}/figures").read().first()["model"]
    )
    return add_probability(applicants, PipelineModel.load(f"{folder}/{model_name}"))


def compare_with_formula(
    test_loans: DataFrame, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare the default rates of loans approved by the model in ``folder`` and by the formula.

    For each ``scorer`` and target approval rate (10% to 100%, in steps of 10), return the highest ``cutoff``
    that meets the target and the ``default_rate`` of the approved loans. The formula has no lower bound,
    so its cutoffs may be negative.
    """
    scored_df = add_scores(
        predict_default(test_loans.dropna(subset=["user_id"]), folder), seed
    ).select(
        "defaulted",
        F.col("credit_score").alias("formula"),
        score_from_risk(F.col("probability")).alias("model"),
    )
    histogram = checkpointed(
        scored_df.unpivot("defaulted", ["formula", "model"], "scorer", "cutoff")
        .groupBy("scorer", "cutoff")
        .agg(F.count("*").alias("loans"), F.sum("defaulted").alias("defaults"))
    )
    cumulative_cols = {"approved": "loans", "approved_defaults": "defaults"}
    formula_cutoffs, model_cutoffs = (
        with_descending_cumulative_sums(
            histogram.filter(F.col("scorer") == name), "cutoff", cumulative_cols
        )
        for name in ("formula", "model")
    )
    cutoffs = formula_cutoffs.unionByName(model_cutoffs)
    return (
        cutoffs.withColumn("approval_pct", F.explode(F.lit(list(range(10, 101, 10)))))
        .filter(
            100 * F.col("approved") >= F.col("approval_pct") * F.col("approved_overall")
        )
        .groupBy("scorer", "approval_pct")
        .agg(
            F.max("cutoff").alias("cutoff"),
            F.min("approved").alias("approved"),
            (F.min("approved_defaults") / F.min("approved")).alias("default_rate"),
        )
    )
