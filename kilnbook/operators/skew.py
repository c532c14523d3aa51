"""Skew-aware joins and aggregations.

Most of these operators detect hot keys first and process them separately. They scan their input
more than once, so checkpoint inputs that are expensive or non-deterministic.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnbook.session import get_shuffle_partitions

# A key with fewer rows than this is never worth splitting.
MIN_HOT_ROWS = 20_000

# Target rows per task for aggregations with nearly one group per row.
GROUPS_PER_TASK = 400_000

# Spark's frequent-items sketch supports at most one million counters.
_MAX_HOT_KEYS = 100_000
_COUNTERS_PER_ITEM = 10

_QUANTILE_ACCURACY = 10_000


def frequent_items(
    rows: DataFrame, item: Column, most: int, per: Sequence[str] = ()
) -> DataFrame:
    """Estimate the top-k items (k = ``most``) and their counts, grouped by ``per``.

    Returns the group's row count as ``rows`` and the items as ``top``. Each count's error is less than
    a third of ``rows / most``. Only sketches are shuffled, and they are merged in two stages because a
    single task could not handle a sketch from every task of a large scan.
    """
    num_counters = max(most * _COUNTERS_PER_ITEM, 1_000)
    merge_bucket = F.spark_partition_id() % math.isqrt(
        get_shuffle_partitions(rows.sparkSession)
    )
    # The constant grouping key makes empty input return no rows instead of one row without a sketch.
    return (
        rows.select(*per, item.alias("item"), merge_bucket.alias("merger"))
        .groupBy(*per, "merger")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(item, {num_counters})").alias("sketch"),
        )
        .groupBy(*per, F.lit(True))
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
        .select(
            *per, "rows", F.expr(f"approx_top_k_estimate(sketch, {most})").alias("top")
        )
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys in ``rows``, or None if there are none.

    A key is hot if its row count exceeds both ``MIN_HOT_ROWS`` and half the average shuffle partition
    size, so there are at most twice as many hot keys as shuffle partitions. Detection takes one pass
    over the key columns. The predicate only selects between exact algorithms, so estimation error
    never affects results.
    """
    key_hash = F.xxhash64(*keys)
    max_hot_keys = min(2 * get_shuffle_partitions(rows.sparkSession), _MAX_HOT_KEYS)
    hot_hashes = [
        hash_value
        for total, top in frequent_items(rows, key_hash, max_hot_keys).collect()
        for hash_value, count in top
        if count > max(total / max_hot_keys, MIN_HOT_ROWS)
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def route_by_key_size(
    rows: DataFrame,
    keys: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``hot`` to hot keys and the equivalent ``ordinary`` transform to the rest, then union the results.

    ``ordinary`` may process all of a key's rows in one task. ``hot`` must not, which costs extra
    passes, so it is applied only to the keys that need it.
    """
    is_hot = find_hot_keys(rows, keys)
    if is_hot is None:
        return ordinary(rows)
    return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))


def aggregate_small_groups(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which must group by at least ``keys``, to data with mostly single-row groups.

    Map-side aggregation does not reduce such data and holds an entire input split in memory, so the rows are
    repartitioned first, with a partition count based on the row count. Only hot keys are pre-aggregated.
    """
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / GROUPS_PER_TASK),
    )
    return route_by_key_size(
        rows,
        keys,
        lambda df: aggregate(df.repartition(num_partitions, *keys)),
        aggregate,
    )


def split_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key. ``how`` is inner, left, left_semi or left_anti.

    Hot keys use a broadcast join to avoid shuffling their rows. The broadcast holds one lookup row
    per hot key, and :func:`find_hot_keys` bounds the number of hot keys.
    """
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            "Both sides need keys of the same types, or they would disagree on which keys are hot"
        )
    if is_hot is None:
        return rows.join(lookup, list(keys), how)
    ordinary_joined = rows.filter(~is_hot).join(lookup, list(keys), how)
    hot_joined = rows.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), list(keys), how
    )
    return ordinary_joined.unionByName(hot_joined)


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Detect hot keys in ``rows`` and join to ``lookup`` using :func:`split_join`."""
    return split_join(rows, lookup, keys, how, find_hot_keys(rows, keys))


def exact_medians(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` per group. Keys and values must be non-null.

    Spark's built-in median holds all of a group's distinct values in one task, so it is used only for
    non-hot groups. Hot groups are first clamped to a narrow range around the median.
    """
    return route_by_key_size(
        rows,
        keys,
        ordinary=lambda df: df.groupBy(*keys).agg(F.median(value_col).alias("median")),
        hot=lambda df: _bracketed_medians(df, keys, value_col),
    )


def _bracketed_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Clamp each group to bounds guaranteed to contain its median, then find it using cumulative counts.

    Clamping never moves a value across the median, so the result stays exact while cardinality drops
    by a factor of about 1,000. There is one row of bounds per hot group, so they can be broadcast.
    """
    margin = 4 / _QUANTILE_ACCURACY
    bounds = rows.groupBy(*keys).agg(
        F.percentile_approx(
            value_col, [0.5 - margin, 0.5 + margin], _QUANTILE_ACCURACY
        ).alias("bracket")
    )
    clamped = F.least(
        F.greatest(F.col(value_col), F.col("bracket")[0]), F.col("bracket")[1]
    )
    counts = (
        rows.join(F.broadcast(bounds), list(keys))
        .groupBy(*keys, clamped.alias("value"))
        .count()
    )
    window = Window.partitionBy(*keys)
    cumulative_counts = counts.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("value")),
            "total": F.sum("count").over(window),
        }
    )
    lower = F.min(F.when(2 * F.col("reached") >= F.col("total"), F.col("value")))
    upper = F.min(F.when(2 * F.col("reached") > F.col("total"), F.col("value")))
    return cumulative_counts.groupBy(*keys).agg((lower / 2 + upper / 2).alias("median"))


def with_descending_cumulative_sums(
    histogram: DataFrame, value_col: str, sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums in descending order of ``value_col``, along with grand totals.

    ``histogram`` must have one row per distinct 32-bit value. ``sum_cols`` maps each cumulative sum's
    name to its source column; the grand total is named ``<name>_overall``. Sums are computed within
    blocks of values that share their upper 16 bits and then across blocks, so no window partition or
    broadcast exceeds 65,536 rows.
    """
    bucketed = histogram.withColumn("_block", F.shiftright(value_col, 16))
    block_totals = bucketed.groupBy("_block").agg(
        *(F.sum(column).alias(name) for name, column in sum_cols.items())
    )
    cumulative_window = Window.orderBy(F.desc("_block"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = block_totals.select(
        "_block",
        *(
            (F.sum(name).over(cumulative_window) - F.col(name)).alias(name)
            for name in sum_cols
        ),
        *(F.sum(name).over(total_window).alias(f"{name}_overall") for name in sum_cols),
    )
    block_window = Window.partitionBy("_block").orderBy(F.desc(value_col))
    cumulative_sums = {
        name: F.col(name) + F.sum(column).over(block_window)
        for name, column in sum_cols.items()
    }
    return (
        bucketed.join(F.broadcast(offsets), "_block")
        .withColumns(cumulative_sums)
        .drop("_block")
    )
