"""Exact substring deduplication: uses suffix arrays to remove every long byte string that is repeated in a corpus.

A single suffix array cannot span a cluster, so the corpus is partitioned into collections that co-locate equal windows:

1. A window's anchor (minimizer) is the minimum hash of its substrings of a shorter length. Equal windows share it.
2. Consecutive windows with one anchor form a fragment. If no other fragment has that anchor, its windows are unique.
3. Fragments are counted and deduplicated. Distinct fragments with the same anchor go to the same collection.
4. Each collection is indexed column by column (see ``collection_bwt``). A window is repeated if the longest common
   prefix (LCP) of its suffix and an adjacent suffix is at least the window length.

Step 4 is quadratic in the number of columns. Since equal windows have their anchor at the same offset, fragments can
be packed into seven-byte symbols, aligned to the anchor, without losing a match.

Hashes are only used for partitioning; windows are always compared by their bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnbook.llm.arrays import (
    GOLDEN_GAMMA,
    TextBatch,
    pack_byte_windows,
    run_start_mask,
    to_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    to_struct_array,
)
from kilnbook.llm.collection_bwt import build_index
from kilnbook.llm.frames import bind_once, row_key, text_or_empty, with_lookup_columns
from kilnbook.llm.tasks import batch_udf
from kilnbook.session import new_work_folder, get_shuffle_partitions, stored

SLAB_BYTES = 1 << 15
CHUNK_BYTES = 1 << 18
SYMBOL_BYTES = 7
COLLECTION_STRINGS = 768
MAX_ANCHOR_STRINGS = 8192


def with_repeats_removed(
    docs: DataFrame, length: int = 200, max_anchor_strings: int = MAX_ANCHOR_STRINGS
) -> DataFrame:
    """Add ``removed``, the maximal runs of repeated UTF-8 bytes (``start``, ``end``), and ``kept_bytes``, the rest.

    A byte is removed if it lies in a substring of ``length`` bytes (at least 8) that also occurs at another position
    in the same or another document. All occurrences are removed, so duplicate rows are emptied regardless of their ids.
    Nothing is removed from null, empty or shorter texts. A run may end mid-character, so ``kept_bytes`` is binary.

    An anchor with more than ``max_anchor_strings`` distinct fragments is too skewed for one collection. Its fragments
    are split again, with each window as its own anchor; this does not affect the result.
    """
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long")
    content = text_or_empty().cast("binary")
    texts = docs.select(row_key().alias("key"), content.alias("bytes"))
    spans = _find_repeated_spans(texts, length, max(8, length // 2), max_anchor_strings)

    def build_output_columns(row: Column) -> dict[str, Column]:
        removed = F.coalesce(row["runs"], F.array())
        return {
            "removed": removed,
            "kept_bytes": bind_once(
                content, lambda data: _remove_byte_ranges(data, removed)
            ),
        }

    return with_lookup_columns(docs, stored(_merge_spans(spans)), build_output_columns)


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_length: int, max_strings: int
) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) that together cover exactly the repeated windows of ``texts``."""
    spark = texts.sparkSession
    fragments = _fragments_with_shared_anchors(texts, length, anchor_length)
    deduplicated = stored(
        fragments.groupBy("anchor", "lead", "bytes").agg(
            (F.count("*") > 1).alias("copied")
        )
    )
    anchor_stats = deduplicated.groupBy("anchor").agg(
        F.count("*").alias("strings"), F.min("copied").alias("all_copied")
    )
    candidate_anchors = stored(anchor_stats.filter("strings > 1 and not all_copied"))
    is_skewed = (
        F.col("strings") > max_strings if anchor_length < length else F.lit(False)
    )

    hashed = deduplicated.withColumn("fragment", _fragment_digest(F.col("bytes")))
    repeats = hashed.filter("copied").select(
        "fragment", F.lit(0).alias("start"), F.length("bytes").alias("end")
    )
    collections = hashed.join(
        candidate_anchors.filter(~is_skewed), "anchor", "semi"
    ).drop("copied")
    collections = collections.repartition(
        get_shuffle_partitions(spark), F.xxhash64("anchor")
    ).sortWithinPartitions("anchor")
    search = partial(_search_collections, length=length, folder=new_work_folder(spark))
    repeats = repeats.union(
        collections.mapInArrow(search, "fragment binary, start int, end int")
    )
    if not candidate_anchors.filter(is_skewed).isEmpty():
        skewed = hashed.join(
            candidate_anchors.filter(is_skewed), "anchor", "semi"
        ).selectExpr("fragment as key", "bytes")
        repeats = repeats.union(
            _find_repeated_spans(stored(skewed), length, length, max_strings)
        )

    occurrences = fragments.select(
        "key", "offset", "echo", _fragment_digest(F.col("bytes")).alias("fragment")
    )
    spans = occurrences.join(stored(repeats), "fragment")
    return spans.selectExpr(
        "key", "offset + start as start", "offset + end + echo as end"
    )


def _fragment_digest(fragment: Column) -> Column:
    return F.substring(F.unhex(F.sha2(fragment, 256)), 1, 16)


def _fragments_with_shared_anchors(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the ``bytes`` and ``offset`` of each fragment with a non-unique ``anchor``. No others are materialised."""
    schema = "array<struct<anchor long, lead int, offset int, size int, echo int>>"
    split_udf = batch_udf(
        partial(_split_into_fragments, length=length, anchor_length=anchor_length),
        schema,
    )
    fragments = stored(
        texts.select("key", split_udf("bytes").alias("all")).select(
            "key", F.inline("all")
        )
    )
    shared_anchors = stored(
        fragments.groupBy("anchor").count().filter("count > 1").drop("count")
    )
    locations = F.collect_set(F.struct("offset", "size", "anchor", "lead", "echo"))
    # Fragments overlap, so extract them from a long text one chunk at a time to keep rows small.
    by_chunk = fragments.join(shared_anchors, "anchor", "semi").groupBy(
        "key", F.floor(F.col("offset") / CHUNK_BYTES)
    )
    chunks = stored(
        by_chunk.agg(F.sort_array(locations).alias("places")).select("key", "places")
    )

    def extract_fragments(data: Column) -> Column:
        return F.transform(
            "places",
            lambda loc: loc.withField(
                "bytes", F.substring(data, loc["offset"] + 1, loc["size"])
            ),
        )

    return stored(
        texts.join(chunks, "key")
        .select("key", F.inline_outer(bind_once(F.col("bytes"), extract_fragments)))
        .drop("size")
    )


def _split_into_fragments(batch: pa.Array, length: int, anchor_length: int) -> pa.Array:
    """Split each text into fragments: runs of windows anchored on the same occurrence of a substring.

    ``lead`` is the anchor's byte offset within the fragment. For ``echo``, see :func:`_collapse_periodic_fragments`.
    """
    texts = TextBatch.of(batch)
    n_candidates = length - anchor_length + 1
    n_windows = max(0, len(texts.data) - length + 1)
    starts, anchor_offsets, anchors = (
        [np.zeros(0, dtype)] for dtype in (np.int64, np.int32, np.uint64)
    )
    is_text_start = np.zeros(len(texts.data) + 1, bool)
    is_text_start[texts.offsets] = True
    for slab_start in range(0, n_windows, SLAB_BYTES):
        read_start = max(0, slab_start - 1)
        hashes = mix64(
            pack_byte_windows(
                texts.data[read_start : slab_start + SLAB_BYTES + length - 1]
            )
        )[:-7]
        hashes = _widen_by_doubling(
            hashes,
            8,
            anchor_length,
            lambda left, right: (left ^ left >> 29) * GOLDEN_GAMMA + right,
        )
        min_hashes = _widen_by_doubling(hashes, 1, n_candidates, np.minimum)
        is_start = (
            run_start_mask(min_hashes)
            | is_text_start[read_start : read_start + len(min_hashes)]
        )
        is_start[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        is_start[0] = slab_start == 0
        starts.append(read_start + np.flatnonzero(is_start))
        anchor_offsets.append(
            sliding_window_view(hashes, n_candidates)[is_start]
            .argmin(axis=1)
            .astype(np.int32)
        )
        anchors.append(min_hashes[is_start])

    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors).view(np.int64)
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    sizes = np.minimum(
        np.diff(starts, append=n_windows) + length - 1,
        texts.offsets[text_idx + 1] - starts,
    )
    maybe_duplicate = ~(
        run_start_mask(anchors) | run_start_mask(sizes) | run_start_mask(text_idx)
    )
    keep_mask, extra_bytes = _collapse_periodic_fragments(
        texts.data, starts, sizes, maybe_duplicate, length
    )
    offsets = (starts - texts.offsets[text_idx]).astype(np.int32)
    sizes = sizes.astype(np.int32)
    locations = to_struct_array(
        anchor=anchors,
        lead=np.concatenate(anchor_offsets),
        offset=offsets,
        size=sizes,
        echo=extra_bytes,
    )
    return to_list_array(
        np.searchsorted(starts[keep_mask], texts.offsets), locations.filter(keep_mask)
    )


def _collapse_periodic_fragments(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    maybe_duplicate: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the fragments to keep and each fragment's ``echo``, the extra bytes that it represents.

    ``maybe_duplicate`` marks fragments that may equal their predecessor. A periodic region yields the same fragment
    once per period, inflating its size by up to a factor of ``length``. Two copies prove that it is repeated, so the
    rest are dropped, and the second copy's ``echo`` is the number of bytes by which they extend it.
    """
    keep_mask = sizes >= length
    extra_bytes = np.zeros(len(starts), np.int32)
    is_duplicate = np.zeros(len(starts), bool)
    for first, last in _find_long_runs(maybe_duplicate & keep_mask):
        region = data[starts[first] : starts[last] + sizes[last]]
        period = starts[first + 1] - starts[first]
        mismatches = starts[first] + np.flatnonzero(region[period:] != region[:-period])
        prev_starts = starts[first:last]
        is_duplicate[first + 1 : last + 1] = np.searchsorted(
            mismatches, prev_starts
        ) == np.searchsorted(mismatches, prev_starts + sizes[first])
    for first, last in _find_long_runs(is_duplicate):
        keep_mask[first + 2 : last + 1], extra_bytes[first + 1] = (
            False,
            starts[last] - starts[first + 1],
        )
    return keep_mask, extra_bytes


def _find_long_runs(continues_run: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the first and last index of each run of three or more elements, given a run-continuation mask."""
    first_indices = np.flatnonzero(~continues_run)
    last_indices = np.append(first_indices, len(continues_run))[1:] - 1
    is_long = last_indices - first_indices > 1
    return zip(first_indices[is_long], last_indices[is_long])


def _widen_by_doubling(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend a sliding-window aggregate from ``width`` to ``target_width`` elements by repeated doubling."""
    while width < target_width:
        shift = min(width, target_width - width)
        values = combine(values[:-shift], values[shift:])
        width = width + shift
    return values


def _search_collections(
    batches: Iterator[pa.RecordBatch], length: int, folder: str
) -> Iterator[pa.RecordBatch]:
    for collection in _rebatch_by_anchor(batches):
        strings = TextBatch.of(collection["bytes"])
        runs = strings.runs(
            _mark_repeated_windows(
                strings, collection["lead"].to_numpy(), length, folder
            )
        )
        string_idx = np.repeat(np.arange(len(strings)), runs.counts)
        start, end = (
            (pos - strings.offsets[string_idx]).astype(np.int32)
            for pos in (runs.starts, runs.ends + length - 1)
        )
        yield pa.record_batch(
            {
                "fragment": collection["fragment"].take(string_idx),
                "start": start,
                "end": end,
            }
        )


def _mark_repeated_windows(
    strings: TextBatch, anchor_offsets: np.ndarray, length: int, folder: str
) -> np.ndarray:
    """Return a mask of the byte positions in a collection at which a repeated window starts.

    A window that starts before a symbol boundary is repeated if one of the neighbouring suffixes that match the rest
    of the window is also preceded by the same bytes.
    """
    positions, bytes_before, lcp = _sort_suffixes(
        strings, anchor_offsets, length, folder
    )
    packed = pack_byte_windows(strings.data)
    is_repeated = np.zeros(len(strings.data), bool)
    for prefix_length in range(SYMBOL_BYTES):
        continues_run = lcp >= length - prefix_length
        rows = np.flatnonzero(
            (continues_run | np.roll(continues_run, -1))
            & (bytes_before >= prefix_length)
        )
        starts = positions[rows] - prefix_length
        run_ids = np.cumsum(~continues_run)[rows]
        prefixes = packed[starts] & np.uint64((1 << 8 * prefix_length) - 1)
        order = np.argsort(prefixes, kind="stable")
        duplicate_idx = np.flatnonzero(
            ~run_start_mask(prefixes[order]) & ~run_start_mask(run_ids[order])
        )
        is_repeated[starts[order[duplicate_idx]]] = is_repeated[
            starts[order[duplicate_idx - 1]]
        ] = True
    return is_repeated


def _sort_suffixes(
    strings: TextBatch, anchor_offsets: np.ndarray, length: int, folder: str
) -> tuple[np.ndarray, ...]:
    """Sort the symbol-aligned suffixes; return their positions, in-string offsets and LCP bytes with the previous one."""
    aligned_starts = strings.offsets[:-1] + anchor_offsets % SYMBOL_BYTES
    symbol_counts = -((aligned_starts - strings.offsets[1:]) // SYMBOL_BYTES)
    string_idx = np.repeat(np.arange(len(strings)), symbol_counts)
    positions = aligned_starts[string_idx] + SYMBOL_BYTES * concat_ranges(
        0, symbol_counts
    )
    bytes_left = strings.offsets[string_idx + 1] - positions
    # A symbol packs its bytes followed by its length, so a short final symbol sorts before those it is a prefix of.
    sizes = np.minimum(bytes_left, SYMBOL_BYTES).astype(np.uint64)
    symbols = (
        pack_byte_windows(strings.data, ">u8")[positions]
        >> 64 - 8 * sizes
        << 64 - 8 * sizes
        | sizes
    )

    index = build_index(
        TextBatch(symbols, counts_to_offsets(symbol_counts)),
        length // SYMBOL_BYTES,
        folder,
    )
    order = index.suffix_array()[len(strings) :]
    symbol_lcp = index.common[len(strings) :].astype(np.int64)
    previous = np.roll(order, 1)
    diff_bits = symbols.take(order + symbol_lcp, mode="clip") ^ symbols.take(
        previous + symbol_lcp, mode="clip"
    )
    partial_bytes = sum(
        diff_bits < 1 << 64 - 8 * n_bytes for n_bytes in range(1, SYMBOL_BYTES + 1)
    )
    lcp = np.minimum(
        SYMBOL_BYTES * symbol_lcp + partial_bytes,
        np.minimum(bytes_left[order], bytes_left[previous]),
    )
    lcp[0] = 0
    return positions[order], (positions - strings.offsets[string_idx])[order], lcp


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor into collections of similar size, keeping each anchor's rows together."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > COLLECTION_STRINGS:
            anchors = buffer["anchor"].to_numpy()
            end = np.searchsorted(anchors, anchors[COLLECTION_STRINGS - 1], "right")
            if end == len(buffer):
                break
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer is not None:
        yield buffer


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted ``runs`` array per ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.distinct().withColumn(
        "opens", (F.col("start") > F.coalesce(prev_max_end, F.lit(-1))).cast("int")
    )
    numbered = flagged.withColumn("run", F.sum("opens").over(window))
    runs = numbered.groupBy("key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs")
    )


def _remove_byte_ranges(content: Column, runs: Column) -> Column:
    """Return the bytes outside ``runs``. Joining them as strings copies them only once and does not alter them."""
    starts = F.array_prepend(runs["end"], 0)
    ends = F.array_append(runs["start"], F.length(content))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")
