"""Row validation expressions that return a rejection reason or fail the query."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_reason(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none match."""
    (name, condition), *remaining = conditions.items()
    reason = F.when(condition, name)
    for name, condition in remaining:
        reason = reason.when(condition, name)
    return reason


def fail_unless(condition: Column, message: str, detail: Column) -> Column:
    """Return a predicate that is true where ``condition`` holds and otherwise raises ``message`` with ``detail``."""
    return F.when(condition, True).otherwise(
        F.raise_error(F.concat_ws("", F.lit(message), detail.cast("string")))
    )
