"""Resolves key conflicts between batches inserted sequentially into a table with a unique key.

A batch is accepted unless it shares a key with an earlier accepted batch. Rejected batches do not block
later ones, so decisions can form dependency chains that a single join cannot resolve.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnbook.operators.components import connected_components, relabel_nodes
from kilnbook.operators.skew import skew_aware_join, find_hot_keys, split_join
from kilnbook.session import checkpointed

# Approximate limit on the claims (batch-key pairs) per conflict group in one sequential pass.
CHAIN_STEP_MAX_CLAIMS = 200_000

# Repeat the parallel pass as long as it leaves at most this fraction of the conflicting rows.
_REPEAT_PASS_THRESHOLD = 0.75


def find_rejected_batches(
    batch_keys: DataFrame, batch: str, key: str, chain_step: int = CHAIN_STEP_MAX_CLAIMS
) -> DataFrame:
    """Return the ids of batches that share a key with an earlier accepted batch.

    ``batch_keys`` has one row per batch and key, and is read several times. Rejected batches are removed until
    all keys are unique. A parallel pass rejects batches that conflict with one that is earliest on all of its
    keys. Each pass shortens a dependency chain by only two batches, so once progress slows, the remaining
    batches are split into groups with disjoint keys, and each group is resolved sequentially in one task.
    For groups with more than ``chain_step`` rows, only the earliest batches are processed per pass.
    """
    batch_keys = batch_keys.select(F.col(batch).alias("batch"), F.col(key).alias("key"))
    hot_keys = find_hot_keys(batch_keys, ["key"])
    rejected_df = batch_keys.select("batch").limit(0)
    previous_count = math.inf
    while conflict_count := (
        conflicts := checkpointed(_find_conflicting_claims(batch_keys, hot_keys))
    ).count():
        if chain_step < conflict_count <= _REPEAT_PASS_THRESHOLD * previous_count:
            newly_rejected_df = _find_conflicts_with_accepted(conflicts)
            previous_count = conflict_count
        else:
            grouped_df = _assign_conflict_groups(conflicts)
            truncated_df = (
                _truncate_large_groups(grouped_df, chain_step)
                if conflict_count > chain_step
                else None
            )
            if truncated_df is None:
                rejected_df = rejected_df.union(
                    _resolve_conflicts_sequentially(grouped_df)
                )
                break
            newly_rejected_df = _resolve_conflicts_sequentially(truncated_df)
            previous_count = math.inf
        newly_rejected_df = checkpointed(newly_rejected_df)
        rejected_df = rejected_df.union(newly_rejected_df)
        batch_keys = skew_aware_join(
            conflicts.drop("leader"), newly_rejected_df, ["batch"], "left_anti"
        )
    return rejected_df.withColumnRenamed("batch", batch)


def _find_conflicting_claims(
    batch_keys: DataFrame, hot_keys: Column | None
) -> DataFrame:
    """Return rows whose key appears in multiple batches, with the key's earliest batch as ``leader``."""
    key_stats = batch_keys.groupBy("key").agg(
        F.min("batch").alias("leader"), F.count("*").alias("claims")
    )
    duplicate_keys = key_stats.filter(F.col("claims") > 1).drop("claims")
    return split_join(batch_keys, duplicate_keys, ["key"], "inner", hot_keys)


def _find_conflicts_with_accepted(conflicts: DataFrame) -> DataFrame:
    """Return batches that conflict with a batch that is earliest on all of its keys.

    The join on ``leader`` can be skewed, because even a small batch may conflict with many others.
    """
    later_df = conflicts.filter(F.col("batch") != F.col("leader"))
    unresolved_df = later_df.select(F.col("batch").alias("leader")).distinct()
    return (
        skew_aware_join(later_df, unresolved_df, ["leader"], "left_anti")
        .select("batch")
        .distinct()
    )


def _assign_conflict_groups(conflicts: DataFrame) -> DataFrame:
    """Add each row's connected component as ``group``, so that batches in different groups share no key."""
    edges = conflicts.filter("batch != leader").selectExpr("batch AS a", "leader AS b")
    return relabel_nodes(
        conflicts.selectExpr("batch", "key", "batch AS group"),
        "group",
        connected_components(edges),
    )


def _truncate_large_groups(grouped_df: DataFrame, max_rows: int) -> DataFrame | None:
    """Truncate oversized groups to their earliest complete batches, which later batches cannot affect.

    Returns None if no group exceeds ``max_rows``.
    """
    largest_size = grouped_df.groupBy("group").count().agg(F.max("count")).first()[0]
    if largest_size <= max_rows:
        return None
    cutoff = F.percentile_approx(
        "batch", max_rows / largest_size, 10 * math.ceil(largest_size / max_rows)
    )
    cutoffs = grouped_df.groupBy("group").agg(
        F.when(F.count("*") > max_rows, cutoff).alias("cut")
    )
    joined_df = skew_aware_join(grouped_df, cutoffs, ["group"], "inner")
    return joined_df.filter(F.col("cut").isNull() | (F.col("batch") < F.col("cut")))


def _resolve_conflicts_sequentially(grouped_df: DataFrame) -> DataFrame:
    """Find rejected batches by simulating sequential inserts within each group. Group sizes must be bounded."""

    def resolve_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rejected_ids = []
        rows = (
            row
            for record_batch in record_batches
            for row in zip(*record_batch.to_pydict().values())
        )
        for _, group_rows in groupby(rows, itemgetter(0)):
            accepted_keys = set()
            for batch_id, batch_rows in groupby(group_rows, itemgetter(1)):
                keys = [key for *_, key in batch_rows]
                if accepted_keys.isdisjoint(keys):
                    accepted_keys.update(keys)
                else:
                    rejected_ids.append(batch_id)
        yield pa.record_batch({"batch": pa.array(rejected_ids, pa.int64())})

    sorted_df = (
        grouped_df.select("group", "batch", "key")
        .repartition("group")
        .sortWithinPartitions("group", "batch")
    )
    return sorted_df.mapInArrow(resolve_partition, "batch long")
