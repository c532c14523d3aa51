"""A decision list that rejects low-quality documents, learned by sequential covering and applied as a CASE expression.

Rules are grown and pruned as in incremental reduced error pruning (Fürnkranz and Widmer 1994; Cohen 1995).
"""

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnbook.llm.text_statistics import features, clean_quality_labels, with_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is set, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(
        self, feature_values: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        """Evaluate the condition on a pandas DataFrame, or build the equivalent Spark expression."""
        value = feature_values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """Rejects the documents that meet all of its conditions."""

    conditions: tuple[Condition, ...]

    def covers(
        self, feature_values: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        """Evaluate the rule on a pandas DataFrame, or build the equivalent Spark expression."""
        return reduce(
            operator.and_,
            (condition.holds(feature_values) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    min_support: int = 3,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that reject low-quality documents (``quality`` 0 in ``labels``) not caught by the fixed rules.

    Samples at most ``max_examples`` labelled documents by a hash of their id; duplicate rows count once.
    Training stops at the first rule that covers fewer than ``min_support`` low-quality examples or whose precision on
    the pruning set is below ``min_precision``. Returns no rules unless both classes are present.
    """
    sample_order = F.xxhash64("doc_id")
    sampled_labels = (
        clean_quality_labels(labels).orderBy(sample_order).limit(max_examples)
    )
    labelled = with_statistics(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    feature_cols = [value.alias(name) for name, value in features().items()]
    is_poor = (F.col("quality") == 0).alias("poor")
    examples = labelled.where(_fixed_rule_rejection_reason().isNull()).select(
        "doc_id", is_poor, *feature_cols
    )
    sample = (
        examples.distinct()
        .orderBy(sample_order, *features())
        .limit(max_examples)
        .drop("doc_id")
    )
    return run_sequential_covering(
        sample.toArrow().to_pandas(), min_support, min_precision
    )


def with_quality_verdicts(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``rejected_by`` (the first matching rule, as text) and ``kept``.

    Two fixed rules run before the learned ones and set ``base_failed``: fewer than 10 words, and over 20 percent of
    words in repeated windows. Null and empty texts are therefore rejected. Each row is evaluated independently on its
    full text, regardless of id, so duplicate rows get the same verdict.
    """
    feature_values = features()
    reason = _fixed_rule_rejection_reason()
    for rule in rules:
        reason = reason.when(rule.covers(feature_values), str(rule))
    verdicts = {
        "base_failed": _fixed_rule_rejection_reason().isNotNull(),
        "rejected_by": reason,
        "kept": reason.isNull(),
    }
    return with_statistics(docs).withColumns(verdicts)


def run_sequential_covering(
    examples: pd.DataFrame, min_support: int, min_precision: float
) -> list[Rule]:
    """Learn rules one at a time, each from the examples not covered by earlier rules.

    ``examples`` has the boolean label column ``poor``; all other columns are features. Every third example of each
    class is held out to prune and validate the rule grown on the rest.
    """
    rules = []
    while examples.poor.any():
        is_holdout = examples.groupby("poor").cumcount() % 3 == 2
        conditions = _grow_rule(examples[~is_holdout])
        if not conditions:
            break
        rule = _prune_rule(conditions, examples[is_holdout])
        is_covered = rule.covers(examples)
        holdout_labels = examples.poor[is_covered & is_holdout]
        if (
            examples.poor[is_covered].sum() < min_support
            or holdout_labels.empty
            or holdout_labels.mean() < min_precision
        ):
            break
        rules.append(rule)
        examples = examples[~is_covered]
    return rules


def _fixed_rule_rejection_reason() -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return F.when(F.col("n_words") < MIN_WORDS, "too few words").when(
        is_repetitive, "too many repeated words"
    )


def _grow_rule(examples: pd.DataFrame) -> list[Condition]:
    """Greedily add the highest-gain condition until only low-quality examples are covered or no split has any gain."""
    conditions = []
    while not examples.poor.all():
        splits = [
            split
            for feature in examples.columns.drop("poor")
            for split in _find_best_splits(examples, feature)
        ]
        if not splits:
            break
        conditions.append(max(splits, key=operator.itemgetter(0))[1])
        examples = examples[conditions[-1].holds(examples)]
    return conditions


def _find_best_splits(
    examples: pd.DataFrame, feature: str
) -> Iterator[tuple[tuple[float, float], Condition]]:
    """Yield a feature's best split in each direction, scored by FOIL gain with the normalised margin as tie-breaker."""
    values, inverse, counts = np.unique(
        examples[feature], return_inverse=True, return_counts=True
    )
    if len(values) < 2:
        return
    n_below = np.cumsum(counts)[:-1]
    n_poor_below = np.cumsum(np.bincount(inverse, examples.poor))[:-1]
    coverage = {
        False: (n_poor_below, n_below),
        True: (examples.poor.sum() - n_poor_below, len(examples) - n_below),
    }
    for above, (n_poor, n_covered) in coverage.items():
        gains = n_poor * np.log2(
            np.maximum(n_poor, 1) / n_covered / examples.poor.mean()
        )
        low, high = values[gains.argmax() :][:2]
        if gains.max() > 0:
            score = gains.max(), (high - low) / examples[feature].std()
            yield score, Condition(
                feature, above, float(min((low + high) / 2, np.nextafter(high, low)))
            )


def _prune_rule(conditions: list[Condition], examples: pd.DataFrame) -> Rule:
    """Return the shortest prefix of ``conditions`` that maximises true positives minus false positives."""

    def score_rule(rule: Rule) -> int:
        covered_labels = examples.poor[rule.covers(examples)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))),
        key=score_rule,
    )
