"""Built-in Spark expressions over text spans: arrays of structs with ``start`` and ``end`` in code points.

Their cost is roughly linear in the text length, regardless of the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilnbook.llm.frames import bind_once

BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers, doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return bind_once(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of ``start``, ``end`` and ``value``.

    ``pattern`` must not match the empty string.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def encode_utf32(text: Column) -> Column:
    """Encode text at four bytes per code point, so :func:`slice_utf32` can slice it without scanning from the start."""
    return F.encode(text, "UTF-32")


def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
    """Decode the code points in ``[start, end)`` of a text encoded by :func:`encode_utf32`."""
    return F.decode(
        F.concat(
            F.lit(BYTE_ORDER_MARK),
            F.substring(encoded, 4 * start + 1, 4 * (end - start)),
        ),
        "UTF-32",
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each of ``spans``, which must be sorted by start, with ``replacement(span, n)``.

    ``n`` is the number of the span's code points not covered by an earlier span. Fully covered spans are skipped.
    """

    def rebuild_text(encoded: Column, ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(ends, i - 1), F.lit(0))
            start = F.greatest(prev_end, span["start"])
            gap_and_span = F.concat(
                slice_utf32(encoded, prev_end, start),
                replacement(span, span["end"] - start),
            )
            return F.when(span["end"] > prev_end, gap_and_span)

        tail = slice_utf32(encoded, F.array_max(ends), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    max_ends = prefix_scan(spans["end"], F.greatest)
    rebuilt = bind_once(
        encode_utf32(text),
        lambda encoded: bind_once(max_ends, lambda ends: rebuild_text(encoded, ends)),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)
