"""Document quality scoring using kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel. This reduces training to a fixed-size
linear system whose terms are aggregated per partition.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnbook.llm.arrays import to_list_array
from kilnbook.llm.tasks import batch_udf, summed
from kilnbook.llm.text_statistics import features, clean_quality_labels
from kilnbook.session import stored

FOLDS = 5
CALIBRATION_STEPS = 1000
ROWS_PER_BATCH = 2048
MIN_DEVIATION = 0.05


@dataclass(frozen=True)
class FourierFeatureMap:
    """Maps input vectors to random Fourier features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, vectors: pa.Array) -> np.ndarray:
        inputs = vectors.flatten().to_numpy().reshape(-1, len(self.frequencies))
        return np.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, with an isotonic curve mapping scores to the probability of label 1."""

    waves: FourierFeatureMap
    weights: np.ndarray
    ridge_scores: np.ndarray
    chances: np.ndarray

    def __call__(self, vectors: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(
                self.waves(vectors) @ self.weights, self.ridge_scores, self.chances
            )
        )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_components: int = 384,
    bandwidth: float = 3,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit to all rows of ``statistics`` (see ``with_statistics``) whose ``doc_id`` has a ``quality`` in ``labels``.

    ``bandwidth`` is the kernel width in standard deviations of each feature. The normal equations are summed per
    fold, so calibration uses out-of-fold scores; duplicates are assigned to the same fold. If all labels are
    identical, every score equals that label. With no labels, every score is 0.5.
    """
    vectors = statistics.select("doc_id", _feature_vector().alias("vector")).join(
        clean_quality_labels(labels), "doc_id"
    )
    examples = stored(
        vectors.select(
            "vector",
            "quality",
            F.pmod(F.xxhash64("vector"), F.lit(FOLDS)).alias("fold"),
        )
    )
    stddev_exprs = [
        F.greatest(F.stddev_pop(F.col("vector")[i]), F.lit(MIN_DEVIATION))
        for i in range(len(features()))
    ]
    prior, *stddevs = examples.agg(F.avg("quality"), *stddev_exprs).first()

    rng = np.random.default_rng(seed)
    frequencies = rng.standard_normal((len(stddevs), n_components)) / (
        bandwidth * np.array(stddevs)[:, None]
    )
    feature_map = FourierFeatureMap(
        frequencies, rng.uniform(0, 2 * np.pi, n_components)
    )
    if prior is None:
        return QualityModel(
            feature_map, np.zeros(n_components), np.zeros(1), np.array([0.5])
        )

    def accumulate_normal_equations(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for fold in range(FOLDS):
            rows = batch.filter(batch["fold"].to_numpy() == fold)
            design = feature_map(rows["vector"])
            acc[fold] += design.T @ np.column_stack(
                [design, rows["quality"].to_numpy() - prior]
            )

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + l2_penalty * np.eye(n_components), equations[:, -1]
        )

    equations_by_fold = summed(
        examples, accumulate_normal_equations, (FOLDS, n_components, n_components + 1)
    )
    total_equations = equations_by_fold.sum(axis=0)
    out_of_fold_weights = np.column_stack(
        [solve_ridge(total_equations - held_out) for held_out in equations_by_fold]
    )
    return QualityModel(
        feature_map,
        solve_ridge(total_equations),
        *_fit_calibration_curve(examples, feature_map, out_of_fold_weights)
    )


def with_quality_scores(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] that depends only on the text. Null and empty texts are scored on zero statistics."""
    score_udf = batch_udf(model, "double", ROWS_PER_BATCH * len(features()))
    return statistics.withColumn("score", score_udf(_feature_vector()))


def pool_adjacent_violators(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to ``means`` (isotonic regression)."""
    blocks = []
    for mean, weight in zip(means, weights):
        total, length = mean * weight, 1
        while blocks and blocks[-1][0] / blocks[-1][1] > total / weight:
            total, weight, length = (
                curr + prev for curr, prev in zip((total, weight, length), blocks.pop())
            )
        blocks.append((total, weight, length))
    return np.concatenate(
        [np.full(length, total / weight) for total, weight, length in blocks]
    )


def _feature_vector() -> Column:
    return F.array(*features().values())


def _fit_calibration_curve(
    examples: DataFrame, feature_map: FourierFeatureMap, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to all out-of-fold scores, after aggregating them into a histogram in Spark."""

    def predict_all_folds(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            FOLDS * np.arange(len(vectors) + 1),
            (feature_map(vectors) @ out_of_fold_weights).ravel(),
        )

    predict_udf = batch_udf(
        predict_all_folds, "array<double>", ROWS_PER_BATCH * len(features())
    )
    scored = examples.select(
        "quality", predict_udf("vector")[F.col("fold")].alias("score")
    )
    bins = scored.groupBy(F.floor(F.tanh("score") * CALIBRATION_STEPS))
    histogram = bins.agg(F.avg("score"), F.avg("quality"), F.count("*")).collect()
    _, ridge_scores, means, counts = np.array(sorted(histogram)).T
    return ridge_scores, pool_adjacent_violators(means, counts)
