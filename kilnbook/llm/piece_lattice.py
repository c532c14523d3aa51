"""Segments concatenated words into pieces using a suffix array.

Each vocabulary piece is binary-searched in the suffix array, which returns all of its occurrences as one range.
The occurrences form the edges of a lattice over byte positions. Edges are sorted by position and relaxed one position
at a time, vectorised across all words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from kilnbook.llm.arrays import (
    GOLDEN_GAMMA,
    TextBatch,
    pack_byte_windows,
    run_start_mask,
    counts_to_offsets,
    concat_ranges,
)
from kilnbook.llm.piece_model import PieceModel

CACHE_BITS = 21


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of ``data`` by prefix doubling, sorting on at least the first ``depth`` bytes."""
    keys = pack_byte_windows(data, ">u8").astype(np.uint64)
    width = 8
    order = np.argsort(keys)
    while width < depth:
        ranks = np.zeros(len(data) + width, np.int64)
        ranks[order] = np.cumsum(run_start_mask(keys[order]))
        keys = ranks[:-width] << 32 | ranks[width:]
        width = 2 * width
        order = np.argsort(keys)
    return order


@dataclass(frozen=True)
class Edges:
    """Lattice edges: occurrences of pieces with their start and end byte offsets."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Edges":
        return Edges(self.start[index], self.end[index], self.piece[index])


class Segmenter:
    """Encodes words with a given model, caching which pairs of pieces can be adjacent."""

    def __init__(self, model: PieceModel):
        self.model = model
        pieces = model.surfaces.take(model.searched).to_pylist()
        self._depth = max(map(len, pieces))
        self._lowest = np.array(pieces, f"S{self._depth}")
        self._highest = np.array(
            [piece.ljust(self._depth, b"\xff") for piece in pieces]
        )
        self._lengths = np.array([len(piece) for piece in pieces], np.int32)
        self._one_character = np.array([len(piece.decode()) == 1 for piece in pieces])
        self._memo = np.full(1 << CACHE_BITS, -1)

    def encode(self, words: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids of ``words`` and each word's offset into them. Words must be non-empty."""
        edges = self._edges(words)
        size = len(words.data) + 1
        span_counts = np.cumsum(
            np.bincount(edges.start + 1, minlength=size)
            - np.bincount(edges.end, minlength=size)
        )
        is_boundary = span_counts == 0
        relax = self._relax_by_merges if self.model.merges else self._relax_by_scores
        last_piece = np.full(size, self.model.unknown, np.int32)
        backpointers = np.zeros(size, np.int32)
        for best_edges in relax(
            _group_edges_by_position(edges, is_boundary), is_boundary, last_piece
        ):
            last_piece[best_edges.end], backpointers[best_edges.end] = (
                best_edges.piece,
                best_edges.start,
            )

        on_path = np.zeros(size, bool)
        ends = np.flatnonzero(is_boundary)[1:]
        while len(ends):
            on_path[ends] = True
            ends = backpointers[ends]
            ends = ends[~is_boundary[ends]]
        ends = np.flatnonzero(on_path)
        return self._spell_out_unknown(
            Edges(backpointers[ends], ends, last_piece[ends]), words
        )

    def _edges(self, words: TextBatch) -> Edges:
        """Find all piece occurrences within each word, adding an unknown edge per out-of-vocabulary character."""
        data = words.data
        order = suffix_array(data, self._depth)
        padded = np.concatenate([data, np.zeros(self._depth, np.uint8)])
        suffixes = np.ndarray(len(data), f"S{self._depth}", padded, strides=(1,))
        lower_bounds = np.searchsorted(suffixes, self._lowest, "left", order)
        counts = np.searchsorted(suffixes, self._highest, "right", order) - lower_bounds
        start = order[concat_ranges(lower_bounds, counts)].astype(np.int32)
        matches = Edges(
            start,
            start + np.repeat(self._lengths, counts),
            np.repeat(self.model.searched, counts),
        )

        in_vocab = np.zeros(len(data), bool)
        in_vocab[start[np.repeat(self._one_character, counts)]] = True
        char_offsets = np.flatnonzero(padded[: len(data) + 1] & 0xC0 != 0x80).astype(
            np.int32
        )
        unknown_chars = np.flatnonzero(~in_vocab[char_offsets[:-1]])
        matches = matches[
            matches.end
            <= np.repeat(words.offsets[1:].astype(np.int32), np.diff(words.offsets))[
                start
            ]
        ]
        return Edges(
            np.concatenate([matches.start, char_offsets[unknown_chars]]),
            np.concatenate([matches.end, char_offsets[unknown_chars + 1]]),
            np.concatenate(
                [
                    matches.piece,
                    np.full(len(unknown_chars), self.model.unknown, np.int32),
                ]
            ),
        )

    def _relax_by_merges(
        self,
        edge_groups: Iterator[Edges],
        is_boundary: np.ndarray,
        last_piece: np.ndarray,
    ) -> Iterator[Edges]:
        """For BPE, select the unique edge into each position that is compatible with the preceding piece.

        A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is compatible,
        meaning that it re-encodes to the same two pieces.
        """
        for edges in edge_groups:
            prev_piece = np.where(
                is_boundary[edges.start], self.model.unknown, last_piece[edges.start]
            )
            pair_keys = (
                prev_piece.astype(np.int64) * len(self.model.scores) + edges.piece
            )
            slots = (pair_keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - CACHE_BITS).view(
                np.int64
            )
            cache_entries = self._memo[slots]
            if len(cache_misses := np.flatnonzero(cache_entries >> 1 != pair_keys)):
                unique_keys, inverse = np.unique(
                    pair_keys[cache_misses], return_inverse=True
                )
                compatible = self.model.merges.stay_apart(
                    *np.divmod(unique_keys, len(self.model.scores))
                )
                self._memo[slots[cache_misses]] = cache_entries[cache_misses] = (
                    unique_keys << 1 | compatible
                )[inverse]
            yield edges[np.flatnonzero(cache_entries & 1)]

    def _relax_by_scores(
        self,
        edge_groups: Iterator[Edges],
        is_boundary: np.ndarray,
        last_piece: np.ndarray,
    ) -> Iterator[Edges]:
        """For unigram models, select the edge on the highest-scoring path (Viterbi), preferring the longest on ties."""
        scores = self.model.scores.astype(np.float64)
        best_scores = np.zeros(len(last_piece))
        scores[self.model.unknown] = scores.min() - 10
        for edges in edge_groups:
            path_scores = (
                np.where(is_boundary[edges.start], 0, best_scores[edges.start])
                + scores[edges.piece]
            )
            order = np.lexsort((edges.start, -path_scores, edges.end))
            best_indices = order[run_start_mask(edges.end[order])]
            best_scores[edges.end[best_indices]] = path_scores[best_indices]
            yield edges[best_indices]

    def _spell_out_unknown(
        self, path: Edges, words: TextBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters or, if it is disabled, collapse each run into one unknown piece."""
        is_unknown = path.piece == self.model.unknown
        if self.model.byte_ids is None:
            counts = (
                ~is_unknown
                | run_start_mask(path.piece)
                | np.isin(path.start, words.offsets)
            ).astype(np.int64)
            ids = np.repeat(path.piece, counts)
        else:
            counts = np.where(is_unknown, path.end - path.start, 1)
            ids = np.repeat(path.piece, counts)
            unknown_bytes = words.data[
                concat_ranges(path.start[is_unknown], counts[is_unknown])
            ]
            ids[np.repeat(is_unknown, counts)] = self.model.byte_ids[unknown_bytes]
        return (
            ids,
            counts_to_offsets(counts)[np.searchsorted(path.start, words.offsets)],
        )


def _group_edges_by_position(edges: Edges, is_boundary: np.ndarray) -> Iterator[Edges]:
    """Group edges by their end offset from the previous boundary, a position that no edge spans."""
    prev_boundary = np.maximum.accumulate(
        np.where(is_boundary, np.arange(len(is_boundary), dtype=np.int32), 0)
    )
    distance = edges.end - prev_boundary[edges.start]
    edges = edges[
        np.argsort(distance.astype(np.min_scalar_type(distance.max())), kind="stable")
    ]
    for start, end in pairwise(counts_to_offsets(np.bincount(distance)).tolist()):
        if start < end:
            yield edges[start:end]
