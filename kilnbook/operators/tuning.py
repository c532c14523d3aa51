"""Performance helpers for expensive per-row operations such as parsing and validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(rows: DataFrame, name: str = "_work") -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    The optimizer inlines a column's expression into every filter and lambda that references it.
    It does not inline through generators, so a single-row ``explode`` acts as an optimization barrier.
    """
    packed = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    temp_col = unique_column_name(rows, "_once")
    exploded = rows.withColumn(temp_col, F.explode(F.array(packed)))
    return exploded.withColumns({name: F.col(temp_col)[name] for name in columns}).drop(
        temp_col
    )


def repartition_small_input(rows: DataFrame, *order: str) -> DataFrame:
    """Repartition a newly read input if it has too few splits to use the available cores.

    Uses range partitioning if ``order`` is given. Large inputs are returned unchanged, without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if 2 * rows.rdd.getNumPartitions() > parallelism:
        return rows
    return (
        rows.repartitionByRange(parallelism, *order)
        if order
        else rows.repartition(parallelism)
    )
