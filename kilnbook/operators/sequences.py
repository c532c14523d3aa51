"""Ordered per-key computations that avoid processing a hot key's full history in one task.

A window over ``PARTITION BY key ORDER BY time`` sorts a hot key's rows in a single task. These
operators split each key's history into slices, process the slices independently, and propagate
only boundary state between them.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kilnbook.functions.clock import DAY, period_index
from kilnbook.operators.skew import route_by_key_size
from kilnbook.operators.tuning import unique_column_name
from kilnbook.session import checkpointed, get_shuffle_partitions


def with_day_slices(points: DataFrame) -> DataFrame:
    """Add ``slice``, the day index of ``second``. Intended for rows that are unique per key and second."""
    return points.withColumn("slice", period_index(F.col("second"), DAY))


def with_range_slices(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``key`` and ``order``, and add the partition id as ``slice``.

    Slices are evenly sized even for skewed data. Range boundaries are sampled, so the result is
    checkpointed to keep slice assignments stable.
    """
    return checkpointed(
        rows.repartitionByRange(key, *order).withColumn("slice", F.spark_partition_id())
    )


def fill_missing_dates(
    rows: DataFrame, keys: Sequence[str], date_col: str, end_date: date | None = None
) -> DataFrame:
    """Forward-fill missing dates per key, from its first date to the later of its last date and ``end_date``.

    ``rows`` must have one row per key and date. Added rows copy the previous row and have ``absent`` set to true.
    """
    day_before_next = F.date_sub(
        F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col)), 1
    )
    spans = rows.withColumn(
        "_last",
        F.coalesce(day_before_next, F.greatest(date_col, F.lit(end_date).cast("date"))),
    )
    filled = spans.withColumn("_day", F.explode(F.sequence(date_col, "_last")))
    return filled.withColumns(
        {"absent": F.col("_day") != F.col(date_col), date_col: F.col("_day")}
    ).drop("_last", "_day")


def with_previous_value(
    rows: DataFrame, key: str, order: Sequence[str], value_col: str
) -> DataFrame:
    """Deduplicate ``rows`` and add ``preceding``, the last non-null ``value_col`` in the key's earlier rows.

    Equivalent to ``lag`` when there are no nulls, and to an as-of join over the union of two inputs.
    For non-hot keys, deduplication and the window share a single shuffle.
    """

    def process_ordinary_keys(df: DataFrame) -> DataFrame:
        return (
            df.repartition(key)
            .distinct()
            .withColumn("preceding", _last_non_null_before(value_col, [key], order))
        )

    def process_hot_keys(df: DataFrame) -> DataFrame:
        return _previous_value_across_slices(
            with_range_slices(df.distinct(), key, order), key, order, value_col
        )

    return route_by_key_size(
        rows, [key], ordinary=process_ordinary_keys, hot=process_hot_keys
    )


def _last_non_null_before(
    value_col: str, partition_cols: Sequence[str], order: Sequence[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(value_col, ignorenulls=True).over(preceding_window)


def _previous_value_across_slices(
    sliced: DataFrame, key: str, order: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``preceding``, carrying the last non-null value forward across slice boundaries.

    Each slice contributes one row, so the broadcast is bounded by the number of shuffle partitions.
    """
    sort_key = F.when(F.col(value_col).isNotNull(), F.struct(key, *order))
    last_per_slice = sliced.groupBy("slice").agg(
        F.max_by(F.struct(key, value_col), sort_key).alias("tail")
    )
    carryover = last_per_slice.select(
        "slice", _last_non_null_before("tail", [], ["slice"]).alias("_carried")
    )
    carried_value = F.when(
        F.col("_carried")[key].eqNullSafe(F.col(key)), F.col("_carried")[value_col]
    )
    return (
        sliced.withColumn(
            "preceding", _last_non_null_before(value_col, [key, "slice"], order)
        )
        .join(F.broadcast(carryover), "slice")
        .withColumn("preceding", F.coalesce("preceding", carried_value))
        .drop("slice", "_carried")
    )


def with_next_within(
    points: DataFrame, key: str, columns: Sequence[str], max_gap: int
) -> DataFrame:
    """Add ``next``, a struct of ``second`` and ``columns`` from the key's next point within ``max_gap`` seconds.

    Points near the start of a slice are replicated into the previous slice, so one window suffices.
    """
    second = F.col("second")
    slice_size = max(DAY, max_gap)
    slice_id = period_index(second, slice_size)
    slices = F.when(
        F.pmod(second, F.lit(slice_size)) < max_gap, F.array(slice_id, slice_id - 1)
    ).otherwise(F.array(slice_id))
    next_point = F.lead(F.struct("second", *columns)).over(
        Window.partitionBy(key, "slice").orderBy("second")
    )
    return (
        points.withColumn("slice", F.explode(slices))
        .withColumn("next", next_point)
        .filter(F.col("slice") == slice_id)
        .withColumn(
            "next", F.when(F.col("next.second") - second <= max_gap, F.col("next"))
        )
        .drop("slice")
    )


def with_trailing_stats(
    points: DataFrame, key: str, value_col: str, window_seconds: int
) -> DataFrame:
    """Add ``trailing_count``, ``trailing_max`` and ``trailing_mean`` over the ``window_seconds`` before each point.

    The window includes its start and excludes the current point. Spark recomputes a sliding frame for
    every row, which is quadratic in a hot key's event rate. Instead, time is bucketed into window-sized
    blocks. Each frame is then a suffix of the previous block plus a prefix of the current block, and
    both are cumulative aggregates.

    Each point therefore contributes to two blocks. A day's blocks are shuffled together as one slice, so
    only points in its last block are shuffled twice. The rest are replicated within the task, and the
    replicas are dropped after aggregation. The partition count is explicit because Spark would otherwise
    coalesce partitions based on their size before replication.
    """
    second = F.col("second")
    is_original = F.col("_own")
    slice_col = unique_column_name(points, "slice")
    block_id = period_index(second, window_seconds)
    blocks_per_slice = max(DAY // window_seconds, 1)
    slices = F.sequence(
        period_index(block_id, blocks_per_slice),
        period_index(block_id + 1, blocks_per_slice),
    )
    replicated = (
        points.withColumn(slice_col, F.explode_outer(slices))
        .repartition(get_shuffle_partitions(points.sparkSession), key, slice_col)
        .withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumns(
            {
                "_block": block_id + F.when(is_original, 0).otherwise(1),
                "_offset": F.pmod(second, F.lit(window_seconds)),
            }
        )
        .filter(
            period_index(F.col("_block"), blocks_per_slice).eqNullSafe(F.col(slice_col))
        )
    )
    window = Window.partitionBy(key, slice_col, "_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partial_stats = (
        replicated.withColumn(
            "_tail",
            _window_stats(
                F.when(~is_original, F.col(value_col)),
                window.orderBy(F.desc("_offset"), is_original),
            ),
        )
        .filter(is_original)
        .withColumn("_head", _window_stats(F.col(value_col), window.orderBy(second)))
    )
    count = F.col("_head.count") + F.col("_tail.count")
    return partial_stats.select(
        *points.columns,
        count.alias("trailing_count"),
        F.greatest("_head.max", "_tail.max").alias("trailing_max"),
        F.try_divide(F.col("_head.sum") + F.col("_tail.sum"), count).alias(
            "trailing_mean"
        ),
    )


def _window_stats(value: Column, window: WindowSpec) -> Column:
    return F.struct(
        F.count(value).over(window).alias("count"),
        F.max(value).over(window).alias("max"),
        F.coalesce(F.sum(value).over(window), F.lit(0.0)).alias("sum"),
    )


def find_consecutive_runs(
    sliced: DataFrame,
    key: str,
    time_col: str,
    label: Column,
    peak_col: str | None = None,
    max_gap: int | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Find each key's maximal runs of consecutive points with the same ``label``, at most ``max_gap`` apart.

    ``sliced`` must have one row per key and time, and a ``slice`` column. Each run has the key, ``label``,
    ``started``, ``ended``, ``points``, ``peak``, and ``followed`` (the time of the key's next point).
    Gaps-and-islands detection runs per slice, and only each slice's first and last runs are then merged
    across slices. ``keep`` is a filter on completed runs, applied as early as possible.
    """
    run_filter = F.lit(True) if keep is None else keep
    points = sliced.select(
        key,
        "slice",
        label.alias("label"),
        F.col(time_col).alias("started"),
        F.col(time_col).alias("ended"),
        F.lit(1).alias("points"),
        (F.col(peak_col) if peak_col else F.lit(None).cast("double")).alias("peak"),
        F.lit(None).cast(sliced.schema[time_col].dataType).alias("followed"),
    )
    is_boundary = (F.col("run") == 1) | F.col("followed").isNull()
    segments = _merge_adjacent_segments(points, key, max_gap).filter(
        is_boundary | run_filter
    )
    regrouped = segments.withColumn("slice", F.when(~is_boundary, F.col("slice")))
    return (
        _merge_adjacent_segments(regrouped, key, max_gap)
        .filter(run_filter)
        .drop("slice", "run")
    )


def _merge_adjacent_segments(
    segments: DataFrame, key: str, max_gap: int | None
) -> DataFrame:
    """Merge adjacent segments within each slice. A segment with a non-null ``followed`` already ends its run."""
    window = Window.partitionBy(key, "slice").orderBy("started")
    same_run = F.lag("followed").over(window).isNull() & (
        F.lag("label").over(window) == F.col("label")
    )
    if max_gap is not None:
        same_run &= F.col("started") - F.lag("ended").over(window) <= max_gap
    flagged = segments.withColumns(
        {
            "opens": F.when(same_run, 0).otherwise(1),
            "after": F.coalesce("followed", F.lead("started").over(window)),
        }
    )
    numbered = flagged.withColumn(
        "run", F.sum("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(key, "slice", "run", "label").agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("points").alias("points"),
        F.max("peak").alias("peak"),
        F.max_by("after", "ended").alias("followed"),
    )
