"""Detect verbatim and paraphrased benchmark items in a corpus.

Every document passage is embedded in a latent semantic space and compared with the benchmark passages by cosine
similarity. An n-gram hash index adds pairs that share an exact n-gram, regardless of similarity. For each candidate
pair, the item is aligned with the surrounding document text using a word-level longest common subsequence (LCS). Words
are weighted by inverse document frequency (IDF), so stop words alone are insufficient. The corpus is not shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from kilnbook.llm.arrays import (
    run_start_mask,
    mix64,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    window_hashes,
)
from kilnbook.llm.frames import with_derived_columns
from kilnbook.llm.latent_space import (
    STRIDE,
    LatentSpace,
    Passages,
    to_feature_indices,
    fit_latent_space,
)
from kilnbook.llm.tasks import batch_bounds, batch_udf, broadcast_to_tasks
from kilnbook.session import stored

MATCH_FIELDS = {
    "item_id": pa.int64(),
    "cosine": pa.float64(),
    "overlap": pa.float64(),
    "verbatim": pa.bool_(),
    "answer_found": pa.bool_(),
}
MATCHES_TYPE = pa.list_(pa.struct(MATCH_FIELDS))
QUERIES_PER_BATCH = 4096
WORDS_PER_BATCH = 500_000
MARGIN_WORDS = 2 * STRIDE
SAMPLE_EXCERPTS = 2000
BASELINE_COSINE = 0.3


@dataclass(frozen=True)
class SearchConfig:
    """Settings for candidate generation and verification.

    The latent space has ``rank`` dimensions and is fitted on all items and the full corpus. The corpus has the same
    total weight as the items, capped at ``fit_passages`` item passages. A passage pair is a candidate if its cosine
    similarity is at least ``min_cosine``. Excerpts become harder to distinguish from surrounding text as the benchmark
    grows, so the threshold is lowered to reach the target ``recall`` on sampled excerpts. It is never lowered below
    0.3, which many unrelated passages reach. Verbatim copies are always candidates. A candidate is confirmed if any of
    the following holds:

    - the document contains ``verbatim_words`` consecutive words of the item, or the entire item if it is shorter;
    - the LCS weight is at least ``min_evidence`` nats and at least ``min_overlap`` of the item's total weight;
    - the LCS meets ``min_evidence`` and ``min_overlap_with_answer``, and the item's answer appears nearby.

    An item without an answer is treated as a completion task whose answer is its last ``answer_words`` words. Items
    shorter than ``min_words`` words never match, because they could occur by chance.
    """

    rank: int = 128
    fit_passages: int = 20_000
    min_cosine: float = 0.5
    recall: float = 0.97
    verbatim_words: int = 13
    min_evidence: float = 40
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.35
    answer_words: int = 4
    min_words: int = 5
    block_bytes: int = 8 * 1024**2


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``matches`` (the best match per benchmark item found, sorted by item id) and a ``contaminated`` flag.

    ``benchmark`` has the columns ``item_id``, ``text`` and optionally ``answer``. It is deduplicated and broadcast in
    blocks of about ``config.block_bytes``, and each block is compared with every passage of the untruncated documents.
    Case and punctuation are ignored. Null and empty texts on either side never match, ids may be null, and duplicate
    documents get identical matches.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    string_cols = {"text": F.col("text"), "answer": answer.cast("string")}
    utf8_cols = [
        F.make_valid_utf8(col).alias(name) for name, col in string_cols.items()
    ]
    items = benchmark.select(F.col("item_id").cast("long"), *utf8_cols).where(
        "text != ''"
    )
    items = stored(items.distinct().hint("rebalance"))
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws("", *string_cols)) + 64)).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / config.block_bytes)
    space = fit_latent_space(docs, items, config.rank, config.fit_passages).levelled()

    docs = docs.withColumn("matches", F.array().cast(from_arrow_type(MATCHES_TYPE)))
    for block_id in range(n_blocks):
        block = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)) == block_id
        ).toArrow()
        matcher = broadcast_to_tasks(
            docs.sparkSession, (block, space, config), lambda args: _Matcher(*args)
        )
        match_udf = batch_udf(
            partial(_match_batch, matcher), from_arrow_type(MATCHES_TYPE)
        )
        previous = stored(docs) if block_id else docs
        docs = with_derived_columns(
            previous,
            match_udf(F.make_valid_utf8("text")),
            lambda new: {"matches": F.concat("matches", new)},
        )
    return docs.withColumns(
        {"matches": F.sort_array("matches"), "contaminated": F.size("matches") > 0}
    )


def common_subsequence_weight(
    item: np.ndarray, weights: np.ndarray, text: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of ``item`` and ``text``."""
    is_match = item[:, None] == text[np.isin(text, item)]
    dp = np.zeros(is_match.shape[1] + 1)
    for i in np.flatnonzero(is_match.any(axis=1)):
        dp[1:] = np.maximum.accumulate(
            np.maximum(dp[1:], dp[:-1] + weights[i] * is_match[i])
        )
    return float(dp[-1])


def _match_batch(matcher: Callable[[], "_Matcher"], batch: pa.Array) -> pa.Array:
    return matcher().matches(batch)


class _VerbatimNgramIndex:
    """Hash index of the items' n-grams of ``verbatim_words`` words. Shorter items are indexed as a single n-gram."""

    def __init__(self, items: Passages, config: SearchConfig):
        lengths = np.diff(items.offsets)
        widths = np.where(
            lengths >= config.min_words, np.minimum(lengths, config.verbatim_words), 0
        )
        self._widths = np.unique(widths[widths > 0])
        self._n_queries = len(items.text)
        hashes = [np.empty(0, np.uint64)]
        queries = [np.empty(0, np.int64)]
        for width in self._widths:
            starts = concat_ranges(
                items.offsets[:-1], np.where(widths == width, lengths - width + 1, 0)
            )
            hashes.append(window_hashes(items.words, width)[starts])
            queries.append(items.holding(starts))
        ngrams, ngram_ids = np.unique(np.concatenate(hashes), return_inverse=True)
        self._runs, self._holders = pd.Index(ngrams), np.unique(
            ngram_ids * self._n_queries + np.concatenate(queries)
        )

    def found_in(self, passages: Passages) -> np.ndarray:
        """Return n-gram hits as two rows: the passage where each hit starts (sorted) and its n-gram id."""
        hits = [np.empty((2, 0), np.int64)]
        for width in self._widths:
            ngram_ids = self._runs.get_indexer(window_hashes(passages.words, width))
            starts = np.flatnonzero(ngram_ids >= 0)
            passage_idx = passages.holding(starts)
            within_text = (
                starts + width <= passages.offsets[passages.text[passage_idx] + 1]
            )
            hits.append(np.stack([passage_idx, ngram_ids[starts]])[:, within_text])
        return np.unique(np.hstack(hits), axis=1)

    def pairs(
        self, hits: np.ndarray, passages: range, queries: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (passage, query) pairs that share an n-gram in ``hits``, as indices relative to the ranges."""
        passage_idx, ngram_ids = hits[
            :, slice(*np.searchsorted(hits[0], [passages.start, passages.stop]))
        ]
        start, end = np.searchsorted(
            self._holders,
            ngram_ids * self._n_queries + [[queries.start], [queries.stop]],
        )
        for lo, hi in batch_bounds(end - start, WORDS_PER_BATCH):
            counts = (end - start)[lo:hi]
            query_idx = (
                self._holders[concat_ranges(start[lo:hi], counts)] % self._n_queries
            )
            yield np.repeat(
                passage_idx[lo:hi], counts
            ) - passages.start, query_idx - queries.start


class _Matcher:
    """Matches documents against one block of benchmark items."""

    def __init__(self, block: pa.Table, space: LatentSpace, config: SearchConfig):
        block = block.sort_by("text")
        self._space = space
        self._search = config
        self._ids = block["item_id"].to_pylist()
        self._items, self._answers = (
            Passages.of(block[name].combine_chunks()) for name in ("text", "answer")
        )
        self._queries = space.embed_all(self._items)
        words = self._items.words
        offsets = self._items.offsets
        self._lengths = np.diff(offsets)
        word_to_item = offsets_to_group_ids(offsets)
        self._weights = space.idf[to_feature_indices(words)].astype(np.float64)
        self._totals = np.bincount(word_to_item, self._weights, len(self._ids))

        vocab_keys, vocab_idx = np.unique(
            words + mix64(word_to_item), return_inverse=True
        )
        self._vocabulary, self._vocabulary_weights = pd.Index(vocab_keys), np.bincount(
            vocab_idx, self._weights
        )
        starts = concat_ranges(
            offsets[:-1], np.maximum(self._lengths - config.verbatim_words + 1, 0)
        )
        self._runs = pd.Index(
            np.unique(
                (window_hashes(words, config.verbatim_words) + mix64(word_to_item))[
                    starts
                ]
            )
        )
        self._min_cosine = min(
            config.min_cosine,
            max(BASELINE_COSINE, self._excerpt_cosine(starts, word_to_item)),
        )
        self._verbatim = _VerbatimNgramIndex(self._items, config)

    def matches(self, batch: pa.Array) -> pa.Array:
        """Return the best confirmed match per item for each text in the batch."""
        passages = Passages.of(batch)
        best = [{} for _ in range(len(batch))]
        for doc, item, start, end, cosine in self._regions(passages):
            for lo, hi in batch_bounds(end - start, WORDS_PER_BATCH):
                chunk = slice(lo, hi)
                may_match, verbatim = self._screen(
                    passages.words, item[chunk], start[chunk], end[chunk]
                )
                for i in lo + np.flatnonzero(may_match):
                    match = self._confirm(
                        item[i],
                        passages.words[start[i] : end[i]],
                        bool(verbatim[i - lo]),
                    )
                    if match:
                        previous = best[doc[i]].get(item[i], ())
                        best[doc[i]][item[i]] = max(
                            previous, (*match, min(1.0, round(float(cosine[i]), 4)))
                        )
        rows = [
            [
                (self._ids[item], cosine, *match)
                for item, (*match, cosine) in by_item.items()
            ]
            for by_item in best
        ]
        return pa.array(rows, MATCHES_TYPE)

    def _excerpt_cosine(self, starts: np.ndarray, word_to_item: np.ndarray) -> float:
        """Estimate the cosine threshold that achieves the target recall.

        Excerpts are sampled from ``starts``, surrounded with random words and compared with their source items.
        """
        if not len(starts):
            return 1.0
        rng = np.random.default_rng(0)
        width = self._search.verbatim_words
        starts = rng.choice(starts, SAMPLE_EXCERPTS)[:, None]
        synthetic_docs = self._space.random_words(
            rng, (SAMPLE_EXCERPTS, width + 4 * STRIDE)
        )
        positions = rng.integers(STRIDE, 2 * STRIDE, starts.shape) + np.arange(width)
        np.put_along_axis(
            synthetic_docs,
            positions,
            self._items.words[starts + np.arange(width)],
            axis=1,
        )
        passages = Passages.of_words(
            synthetic_docs.ravel(),
            synthetic_docs.shape[1] * np.arange(SAMPLE_EXCERPTS + 1),
        )
        embeddings = self._space.embed_all(passages).reshape(
            SAMPLE_EXCERPTS, -1, self._queries.shape[1]
        )

        item = word_to_item[starts]
        lo, hi = (
            np.searchsorted(self._items.text, item, side) for side in ("left", "right")
        )
        nearby_queries = (
            lo
            + (starts - self._items.offsets[item]) // STRIDE
            + np.arange(-1, width // STRIDE + 2)
        )
        cosines = embeddings @ self._queries[
            np.clip(nearby_queries, lo, hi - 1)
        ].swapaxes(1, 2)
        return (
            math.floor(
                100 * np.quantile(cosines.max(axis=(1, 2)), 1 - self._search.recall)
            )
            / 100
        )

    def _regions(self, passages: Passages) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate regions as arrays of document index, item index, start and end word offsets, and cosine."""
        ngram_hits = self._verbatim.found_in(passages)
        for offset, embeddings in self._space.embed(passages):
            for query_offset in range(0, len(self._queries), QUERIES_PER_BATCH):
                cosines = (
                    embeddings
                    @ self._queries[query_offset : query_offset + QUERIES_PER_BATCH].T
                )
                is_candidate = cosines >= self._min_cosine
                rows = range(offset, offset + len(embeddings))
                cols = range(query_offset, query_offset + cosines.shape[1])
                for row, col in self._verbatim.pairs(ngram_hits, rows, cols):
                    is_candidate[row, col] = True
                row, col = np.divmod(np.flatnonzero(is_candidate), cosines.shape[1])
                passage_idx = offset + row
                query_idx = query_offset + col
                doc = passages.text[passage_idx]
                item = self._items.text[query_idx]
                aligned_start = (
                    passages.offsets[doc]
                    + passages.position[passage_idx]
                    - self._items.position[query_idx]
                )
                margin = MARGIN_WORDS + self._lengths[item] // 4
                extent = (
                    self._lengths[item] + np.diff(self._answers.offsets)[item] + margin
                )
                start = np.maximum(aligned_start - margin, passages.offsets[doc])
                yield doc, item, start, np.minimum(
                    aligned_start + extent, passages.offsets[doc + 1]
                ), cosines[row, col]

    def _screen(
        self, words: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prefilter candidate regions, returning masks of those that may match and those with a verbatim n-gram.

        The total weight of the shared words, ignoring order, is an upper bound on the LCS weight.
        """
        region_ids = offsets_to_group_ids(counts_to_offsets(end - start))
        positions = concat_ranges(start, end - start)
        region_words = words[positions]
        salt = mix64(item)[region_ids]
        vocab_idx = self._vocabulary.get_indexer(region_words + salt)
        in_vocab = vocab_idx >= 0
        pairs = np.sort(
            region_ids[in_vocab] * len(self._vocabulary) + vocab_idx[in_vocab]
        )
        pair_regions, vocab_idx = np.divmod(
            pairs[run_start_mask(pairs)], len(self._vocabulary)
        )
        upper_bound = np.bincount(
            pair_regions, self._vocabulary_weights[vocab_idx], len(item)
        )
        min_weight = np.maximum(
            self._search.min_evidence,
            self._search.min_overlap_with_answer * self._totals[item],
        )

        width = self._search.verbatim_words
        in_vocab_cumsum = counts_to_offsets(in_vocab)
        ngram_starts = np.flatnonzero(
            in_vocab_cumsum[width:] - in_vocab_cumsum[:-width] == width
        )
        verbatim = np.zeros(len(item), bool)
        if len(
            ngram_starts := ngram_starts[
                region_ids[ngram_starts] == region_ids[ngram_starts + width - 1]
            ]
        ):
            is_hit = (
                self._runs.get_indexer(
                    window_hashes(region_words, width)[ngram_starts]
                    + salt[ngram_starts]
                )
                >= 0
            )
            verbatim[region_ids[ngram_starts[is_hit]]] = True
        may_match = verbatim | (
            upper_bound + 1e-6 >= np.minimum(min_weight, self._totals[item])
        )
        return may_match & (self._lengths[item] >= self._search.min_words), verbatim

    def _confirm(
        self, item: int, region: np.ndarray, verbatim: bool
    ) -> tuple[float, bool, bool] | None:
        """Return ``(overlap, verbatim, answer_found)`` if the region matches the item, otherwise ``None``."""
        config = self._search
        span = slice(*self._items.offsets[item : item + 2])
        words = self._items.words[span]
        answer = self._answers.words[slice(*self._answers.offsets[item : item + 2])]
        exact_match = _contains_sequence(region, words)
        evidence = (
            self._totals[item]
            if exact_match
            else common_subsequence_weight(words, self._weights[span], region)
        )
        overlap = round(float(evidence / self._totals[item]), 4)
        answer_found = _contains_sequence(
            region, answer if len(answer) else words[-config.answer_words :]
        )
        min_overlap = (
            config.min_overlap_with_answer if answer_found else config.min_overlap
        )
        confirmed = (
            verbatim
            or exact_match
            or (evidence >= config.min_evidence and overlap >= min_overlap)
        )
        return (overlap, verbatim or exact_match, answer_found) if confirmed else None


def _contains_sequence(text: np.ndarray, words: np.ndarray) -> bool:
    if len(words) > len(text):
        return False
    windows = sliding_window_view(text, len(words))
    return any(
        np.array_equal(windows[i], words)
        for i in np.flatnonzero(windows[:, 0] == words[0])
    )
