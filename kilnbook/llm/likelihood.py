"""Compute document log-likelihoods under language models of any size.

The log probabilities of a model's most frequent events, up to a fixed limit, are broadcast to the tasks. These cover
nearly all of a typical text. The remaining events are scored with a join, so the limit does not affect the result.
"""

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnbook.llm.arrays import GOLDEN_GAMMA, TextBatch, to_list_array, to_struct_array
from kilnbook.llm.language_models import EventExtractor, LanguageModel
from kilnbook.llm.tasks import batch_udf, broadcast_to_tasks
from kilnbook.operators.tuning import unique_column_name
from kilnbook.session import stored

MAX_COMMON_EVENTS = 500_000
PARTIAL_SCORE_SCHEMA = (
    "struct<n_events long, n_known long, log10_p double, rare array<long>>"
)


def with_likelihoods(
    docs: DataFrame,
    models: Mapping[str, LanguageModel],
    max_common_events: int = MAX_COMMON_EVENTS,
) -> DataFrame:
    """Score the texts in a single pass, replacing ``text`` with one struct column per model, named after the model.

    Each struct holds the event count (``n_events``), the number of those events seen in training (``n_known``) and the
    log-likelihood (``log10_p``); the code length in bits is ``-log10_p / log10(2)``. Null texts are scored as empty.
    Rows are scored independently, so ids and duplicates do not affect the result.
    """
    spark, names = docs.sparkSession, list(models)
    lookups = [
        (model.events, _collect_common_log_probs(model, max_common_events))
        for model in models.values()
    ]
    scorers = broadcast_to_tasks(
        spark, lookups, lambda payload: [_CommonEventScorer(*args) for args in payload]
    )

    def score_batch(batch: pa.Array) -> pa.Array:
        return to_struct_array(
            **{
                name: scorer(TextBatch.of(batch))
                for name, scorer in zip(names, scorers())
            }
        )

    id_col, partial_col, rare_col = (
        unique_column_name(docs, prefix) for prefix in ("_row", "_sums", "_rest")
    )
    partial_scores = batch_udf(
        score_batch, ", ".join(f"`{name}` {PARTIAL_SCORE_SCHEMA}" for name in names)
    )("text")
    scored = stored(
        docs.withColumns(
            {partial_col: partial_scores, id_col: F.monotonically_increasing_id()}
        ).drop("text")
    )

    def add_rare_scores(df: DataFrame, name: str) -> DataFrame:
        partial = F.col(partial_col)[name]
        rare = scored.select(id_col, F.explode(partial["rare"]).alias("event"))
        log_probs = stored(models[name].price(rare.select("event").distinct()))
        totals = F.struct(
            F.count_if("known").alias("n_known"), F.sum("log10_p").alias("log10_p")
        )
        joined = df.join(
            rare.join(log_probs, "event").groupBy(id_col).agg(totals.alias(rare_col)),
            id_col,
            "left",
        )
        merged_fields = (
            (partial[key] + F.coalesce(F.col(rare_col)[key], F.lit(0))).alias(key)
            for key in ("n_known", "log10_p")
        )
        return joined.withColumn(
            name, F.struct(partial["n_events"].alias("n_events"), *merged_fields)
        ).drop(rare_col)

    return reduce(add_rare_scores, names, scored).drop(id_col, partial_col)


def _collect_common_log_probs(model: LanguageModel, limit: int) -> pa.Table:
    """Collect log probabilities for up to ``limit`` of the most frequent events, selected using a count histogram."""
    bucket = F.floor(8 * F.log2("n"))
    histogram = sorted(model.counts.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        b
        for (b, _), total in zip(histogram, np.cumsum([size for _, size in histogram]))
        if total <= limit
    ]
    common_events = model.counts.where(
        bucket >= top_buckets[-1] if top_buckets else F.lit(False)
    )
    return (
        model.price(common_events.select("event"))
        .drop("known")
        .toArrow()
        .combine_chunks()
    )


class _CommonEventScorer:
    """Sums the log probabilities of each text's common events and returns its rare events for later scoring."""

    def __init__(self, extract_events: EventExtractor, log_probs: pa.Table):
        self._events = extract_events
        self._index = pd.Index(
            log_probs["event"].to_numpy().view(np.uint64) * GOLDEN_GAMMA
        )
        self._prices = np.append(log_probs["log10_p"].to_numpy(), 0)

    def __call__(self, texts: TextBatch) -> pa.Array:
        events, offsets = self._events(texts)
        lookup_idx = self._index.get_indexer(events.view(np.uint64) * GOLDEN_GAMMA)
        rare_positions = np.flatnonzero(lookup_idx < 0)
        rare_offsets = np.searchsorted(rare_positions, offsets)
        return to_struct_array(
            n_events=np.diff(offsets),
            n_known=np.diff(offsets - rare_offsets),
            log10_p=np.add.reduceat(self._prices[lookup_idx], offsets[:-1]),
            rare=to_list_array(rare_offsets, events[rare_positions]),
        )
