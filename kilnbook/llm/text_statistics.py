"""Per-document text statistics and the ratio features derived from them for quality classification."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnbook.llm.arrays import (
    Spans,
    TextBatch,
    run_start_mask,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
    to_struct_array,
    window_hashes,
)
from kilnbook.llm.frames import with_derived_columns
from kilnbook.llm.tasks import batch_udf

REPEAT_WINDOW = 5
SEGMENT_WORDS = 50
SHORT_WORD_BYTES = 3
SYMBOLS = "#*$%&|<>"

# Byte values included in each count. A UTF-8 code point is counted once, by its leading byte.
BYTE_CLASSES = {
    "word_chars": [
        byte
        for byte in range(256)
        if byte not in b" \t\n\v\f\r" and not 0x80 <= byte < 0xC0
    ],
    "n_symbols": list(SYMBOLS.encode()),
    "n_punctuation": [ord(char) for char in string.punctuation if char not in SYMBOLS],
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
}
COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *BYTE_CLASSES,
)

RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, computed in a single pass over the full texts without a shuffle.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an
    earlier line; ``n_repeat_words`` counts words covered by 5-grams that occur at least twice in the text.
    ``n_distinct_words`` is summed over 50-word segments, so that long texts are not biased towards low lexical
    diversity. Words, n-grams and lines are compared by 64-bit hash. All counts are zero for a null or empty text.
    """
    statistics_udf = batch_udf(
        _compute_batch_statistics, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    return with_derived_columns(
        docs,
        statistics_udf("text"),
        lambda counts: {name: counts[name] for name in COUNT_COLUMNS},
    )


def features() -> dict[str, Column]:
    """Return named feature expressions over the :func:`with_statistics` columns. Values are finite and non-null."""
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIO_FEATURES.items()
    }
    return {**ratios, "log_words": F.log1p("n_words"), "log_lines": F.log1p("n_lines")}


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels to the lowest ``quality`` per ``doc_id``, ignoring nulls and labels other than 0 or 1."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))


def _compute_batch_statistics(batch: pa.Array) -> pa.Array:
    texts = TextBatch.of(batch)
    words = texts.words()
    hashes = texts.hashes(words)
    word_text_ids = offsets_to_group_ids(words.offsets)
    segment_ids = (
        words.offsets[word_text_ids] + concat_ranges(0, words.counts) // SEGMENT_WORDS
    )

    lines = texts.runs(texts.data != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_text_ids = offsets_to_group_ids(lines.offsets)[has_words]

    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(texts))

    bin_indices = (
        np.repeat(256 * np.arange(len(texts)), np.diff(texts.offsets)) + texts.data
    )
    histogram = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    return to_struct_array(
        n_words=words.counts,
        n_distinct_words=words.counts
        - count_per_text(
            word_text_ids[_find_duplicate_hash_pairs(hashes, segment_ids)[1]]
        ),
        n_short_words=count_per_text(
            word_text_ids[words.ends - words.starts <= SHORT_WORD_BYTES]
        ),
        n_repeat_words=count_per_text(
            word_text_ids[_in_repeated_window(words, hashes, word_text_ids)]
        ),
        n_lines=count_per_text(line_text_ids),
        n_dup_lines=count_per_text(
            line_text_ids[
                _find_duplicate_hash_pairs(
                    texts.hashes(lines)[has_words], line_text_ids
                )[1]
            ]
        ),
        **{
            name: histogram[:, byte_values].sum(axis=1)
            for name, byte_values in BYTE_CLASSES.items()
        },
    )


def _find_duplicate_hash_pairs(
    hashes: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that link duplicate hashes within each group. A hash seen n times yields n - 1 pairs."""
    keys = hashes + mix64(group_ids)
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(~run_start_mask(keys[order]))
    return order[duplicate_positions - 1], order[duplicate_positions]


def _in_repeated_window(
    words: Spans, hashes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    )
    repeated_starts = starts[
        np.concatenate(
            _find_duplicate_hash_pairs(
                window_hashes(hashes, REPEAT_WINDOW)[starts], text_ids[starts]
            )
        )
    ]
    is_covered = np.zeros(len(hashes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeated_starts + shift] = True
    return is_covered
