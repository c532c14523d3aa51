"""Arithmetic on wall-clock timestamps.

Spark's standard time functions convert through the session time zone, which shifts or merges timestamps
around a daylight saving transition. These expressions use ``timestamp_ntz`` throughout.
"""

import operator
from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Timestamp format used in landing and staging files.
FILE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_EPOCH = datetime(1970, 1, 1)
_MAX_RANGES = 32


def wall_clock_time(timestamp: datetime | None) -> Column:
    """Return ``timestamp`` as a literal, or the session's current wall-clock time if it is None."""
    if timestamp is None:
        return F.localtimestamp()
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_seconds(time: Column) -> Column:
    """Convert a wall-clock timestamp to whole seconds since the epoch."""
    return (time - wall_clock_time(_EPOCH)).cast("long")


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a wall-clock timestamp. Inverse of :func:`to_seconds`."""
    return wall_clock_time(_EPOCH) + F.expr("INTERVAL '1' SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded towards negative infinity."""
    return F.floor((end - start).cast("decimal(18, 6)")).cast("long")


def period_index(seconds: Column, length: int) -> Column:
    """Return the index of the epoch-aligned window of ``length`` seconds that contains ``seconds``."""
    return F.floor(seconds / length)


def day_range_filter(time: Column, days: Iterable[date | None]) -> Column:
    """Build a pushdown predicate that matches all timestamps on ``days``. A None entry matches null timestamps.

    Consecutive days form one range. Above ``_MAX_RANGES``, the closest ranges are merged, so extra days may match.
    """
    days = set(days)
    dates = sorted(days - {None})
    gaps = sorted(
        ((after - before).days, before, after) for before, after in pairwise(dates)
    )[1 - _MAX_RANGES :]
    bounds = sorted(
        [
            *dates[:1],
            *(day for width, *endpoints in gaps if width > 1 for day in endpoints),
            *dates[-1:],
        ]
    )
    range_filters = (
        time.between(
            F.lit(f"{first}").cast("timestamp_ntz"),
            F.lit(f"{last} 23:59:59.999999").cast("timestamp_ntz"),
        )
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return reduce(
        operator.or_, range_filters, time.isNull() if None in days else F.lit(False)
    )
