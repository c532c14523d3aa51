"""Deduplication, updates and upserts by key, implemented as joins and aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnbook.functions.checks import fail_unless


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values.

    Uses an aggregation rather than a window, so each task shuffles only one row per key, even for hot keys.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def assert_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Return ``df`` with a lazy uniqueness check: a duplicate key fails the action that evaluates it."""
    value_aggs = [
        F.first(column).alias(column) for column in df.columns if column != key
    ]
    counts_df = df.groupBy(key).agg(F.count("*").alias("_rows"), *value_aggs)
    return counts_df.filter(
        fail_unless(F.col("_rows") == 1, f"Repeated {key}: ", F.col(key))
    ).select(*df.columns)


def update_by_key(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    columns: Sequence[str],
    target_filter: Column | None = None,
) -> DataFrame:
    """Return ``target`` with ``columns`` overwritten from ``updates`` on matching keys, including null values.

    Null and unmatched keys in ``updates`` are ignored: nothing is inserted. Duplicate keys in ``updates``
    fail the query, because rows are unordered; deduplicate them first with :func:`latest_per_key`.

    If all rows to be updated satisfy a known predicate, pass it as ``target_filter`` to avoid shuffling the rest.
    """
    if target_filter is not None:
        unchanged_df = target.filter(target_filter.isNull() | ~target_filter)
        return update_by_key(
            target.filter(target_filter), updates, key, columns
        ).unionByName(unchanged_df)
    joined_df = target.join(
        _pack_updates(updates.select(key, *columns), key), key, "left"
    )
    return joined_df.withColumns(
        _conditional_update_exprs(F.col("_new").isNotNull(), columns)
    ).select(*target.columns)


def merge_by_key(
    target: DataFrame, source: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Upsert ``source``: update matching rows as in :func:`update_by_key` and insert new keys with all their columns."""
    insert_only_cols = [
        column
        for column in source.columns
        if column not in (key, *columns) and column in target.columns
    ]
    joined_df = target.withColumn("_stored", F.lit(True)).join(
        _pack_updates(source, key), key, "full"
    )
    merge_exprs = _conditional_update_exprs(
        F.col("_new").isNotNull(), columns
    ) | _conditional_update_exprs(F.col("_stored").isNull(), insert_only_cols)
    return joined_df.withColumns(merge_exprs).select(*target.columns)


def _pack_updates(updates: DataFrame, key: str) -> DataFrame:
    """Pack non-key columns into a ``_new`` struct, to distinguish a null update from no match after a join."""
    valid_df = assert_unique_key(updates.filter(F.col(key).isNotNull()), key)
    return valid_df.select(key, F.struct(*valid_df.drop(key).columns).alias("_new"))


def _conditional_update_exprs(
    condition: Column, columns: Sequence[str]
) -> dict[str, Column]:
    return {
        column: F.when(condition, F.col("_new")[column]).otherwise(F.col(column))
        for column in columns
    }
