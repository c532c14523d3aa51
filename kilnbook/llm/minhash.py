"""Shingle sets and MinHash half-keys for tensored LSH banding (Andoni and Indyk, E2LSH).

Standard banding needs independent minhashes per table. Here each document gets m half-keys of three minhashes, and each
pair of half-keys is the key for one table, so L = m(m - 1)/2 tables need about 3 sqrt(2L) minhashes instead of 6L.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kilnbook.llm.arrays import (
    GOLDEN_GAMMA,
    TextBatch,
    run_start_mask,
    to_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    to_struct_array,
    window_hashes,
)
from kilnbook.llm.tasks import batch_udf

HASHES_PER_HALF_KEY = 3


def half_keys_needed(similarity: float, false_negative_rate: float) -> int:
    """Return the minimum number of half-keys that meets ``false_negative_rate`` at the given Jaccard similarity."""
    match_prob = similarity**HASHES_PER_HALF_KEY
    return next(
        m
        for m in count(2)
        if (1 - match_prob) ** (m - 1) * (1 - match_prob + m * match_prob)
        <= false_negative_rate
    )


def shingles(text: Column | str, width: int) -> Column:
    """Return the distinct 64-bit hashes of a text's ``width``-word shingles. A shorter text is a single shingle."""
    return batch_udf(
        lambda batch: to_list_array(*_build_shingle_sets(batch, width)), "array<long>"
    )(text)


def fingerprint(text: Column | str, width: int, n_half_keys: int) -> Column:
    """Return the ``size``, 128-bit ``digest`` and half-keys (``halves``) of a text's set of :func:`shingles`."""
    schema = "size long, digest binary, halves array<long>"
    return batch_udf(
        lambda batch: _compute_fingerprints(batch, width, n_half_keys), schema
    )(text)


def lsh_bucket_keys(half_keys: Column) -> Column:
    """Return a bucket key for each pair of half-keys. Half-keys are seeded by position, which keeps tables separate."""

    def xor_with_preceding(half_key: Column, index: Column) -> Column:
        return F.transform(
            F.slice(half_keys, 1, index), lambda other: half_key.bitwiseXOR(other)
        )

    return F.flatten(F.transform(half_keys, xor_with_preceding))


def _build_shingle_sets(batch: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    texts = TextBatch.of(batch).lower()
    words = texts.words()
    padded_offsets = words.offsets + width * np.arange(len(texts) + 1)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = texts.hashes(
        words
    )
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = window_hashes(padded_hashes, width)[
        concat_ranges(padded_offsets[:-1], counts)
    ].view(np.int64)
    offsets = counts_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return counts_to_offsets(distinct_mask)[offsets], hashes[distinct_mask]


def _compute_fingerprints(batch: pa.Array, width: int, n_half_keys: int) -> pa.Array:
    offsets, hashes = _build_shingle_sets(batch, width)
    sizes = np.diff(offsets)
    non_empty = sizes > 0
    starts = offsets[:-1][sizes > 0]
    digests = np.zeros((len(sizes), 2), np.uint64)
    digests[non_empty] = np.column_stack(
        [
            np.add.reduceat(part, starts)
            for part in (hashes.view(np.uint64), mix64(hashes))
        ]
    )

    seeds = mix64(np.arange(1, n_half_keys * HASHES_PER_HALF_KEY + 1)).reshape(
        n_half_keys, HASHES_PER_HALF_KEY
    )
    hashes32 = hashes.astype(np.uint32)
    half_keys = np.zeros((len(sizes), n_half_keys), np.uint64)
    for index, key_seeds in enumerate(seeds):
        key = np.full(len(starts), key_seeds[0])
        for multiplier in key_seeds.astype(np.uint32) | 1:
            key = mix64(
                key * GOLDEN_GAMMA + np.minimum.reduceat(hashes32 * multiplier, starts)
            )
        half_keys[non_empty, index] = key
    row_offsets = np.arange(len(sizes) + 1)
    return to_struct_array(
        size=sizes,
        digest=TextBatch(digests.view(np.uint8).ravel(), 16 * row_offsets)
        .to_arrow()
        .cast(pa.binary()),
        halves=to_list_array(
            n_half_keys * row_offsets, half_keys.view(np.int64).ravel()
        ),
    )
