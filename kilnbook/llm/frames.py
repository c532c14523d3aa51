"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnbook.operators.tuning import unique_column_name

FieldBuilder = Callable[[Column], dict[str, Column]]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Return a composite document key that tolerates null or non-unique ids. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def with_derived_columns(
    df: DataFrame, expr: Column, build_fields: FieldBuilder
) -> DataFrame:
    """Add the columns that ``build_fields`` derives from ``expr``."""
    temp_col = unique_column_name(df)
    return (
        df.withColumn(temp_col, expr)
        .withColumns(build_fields(F.col(temp_col)))
        .drop(temp_col)
    )


def with_lookup_columns(
    docs: DataFrame, lookup: DataFrame, build_fields: FieldBuilder
) -> DataFrame:
    """Left join ``docs`` to ``lookup`` and add the columns that ``build_fields`` derives from the matched row.

    The row is null for unmatched documents. The ``key`` column of ``lookup`` must hold unique :func:`row_key` values.
    """
    key_col = unique_column_name(docs, "_key")
    row_col = unique_column_name(docs)
    # A separate join key column keeps the text out of the shuffle unless it is needed downstream.
    keyed = docs.withColumn(key_col, row_key())
    joined = keyed.join(
        lookup.select(F.struct("*").alias(row_col)),
        F.col(key_col) == F.col(row_col)["key"],
        "left",
    )
    return joined.withColumns(build_fields(F.col(row_col))).drop(key_col, row_col)


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once even if ``func`` uses it for every element of an array."""
    return F.transform(F.array(expr), lambda x: func(x))[0]
