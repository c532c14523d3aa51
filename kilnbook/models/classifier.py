"""Shared training and evaluation helpers for binary classifiers."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnbook.session import new_work_folder

# Probabilities are rounded to the nearest 1/100,000 when computing ROC AUC.
_PROBABILITY_BINS = 100_000


def fit_classifier(
    train_df: DataFrame, feature_exprs: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression pipeline. The SQL expressions in ``feature_exprs`` are saved with the model.

    One all-zero example per class is added, as in Laplace smoothing, so that training succeeds
    even when the data is empty or contains only one class.
    """
    feature_cols = [f"feature_{i}" for i in range(len(feature_exprs))]
    feature_sql = ", ".join(
        f"CAST({expr} AS DOUBLE) AS {name}"
        for expr, name in zip(feature_exprs, feature_cols)
    )
    transformer = SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__")
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")

    features_df = transformer.transform(train_df).select(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    )
    smoothing_df = train_df.sparkSession.range(0, 2, 1, 1).select(
        *(F.lit(0.0) for _ in feature_cols), F.col("id").cast("double")
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-5).fit(
        assembler.transform(features_df.union(smoothing_df))
    )
    # Save and reload the model to drop its training summary. The summary references the SparkSession,
    # which cannot be serialised for tasks once it has created an Observation.
    model_path = new_work_folder(train_df.sparkSession)
    model.save(model_path)
    return PipelineModel(
        [transformer, assembler, LogisticRegressionModel.load(model_path)]
    )


def add_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted ``probability`` of the positive class."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def evaluate_predictions(
    predictions: DataFrame, label_col: str, base_rate: float
) -> DataFrame:
    """Return one row of metrics: row count, ROC AUC, MSE and the baseline MSE of always predicting ``base_rate``."""
    label = F.col(label_col).cast("double")
    probability = F.col("probability")
    bins = predictions.groupBy(
        F.round(probability * _PROBABILITY_BINS).alias("step")
    ).agg(
        F.count("*").alias("cases"),
        F.sum(label).alias("yes"),
        F.sum(1 - label).alias("no"),
        F.sum((label - probability) ** 2).alias("error"),
        F.sum((label - base_rate) ** 2).alias("base_error"),
    )
    negatives_below = F.sum("no").over(Window.orderBy("step")) - F.col("no") / 2
    return bins.withColumn("right_pairs", F.col("yes") * negatives_below).agg(
        F.coalesce(F.sum("cases"), F.lit(0)).alias("test_cases"),
        F.try_divide(F.sum("right_pairs"), F.sum("yes") * F.sum("no")).alias(
            "area_under_roc"
        ),
        (F.sum("error") / F.sum("cases")).alias("mean_squared_error"),
        (F.sum("base_error") / F.sum("cases")).alias("base_rate_squared_error"),
    )
