"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements the column-wise algorithm of Bauer, Cox and Rosone (2013), with the LCP extension by Cox, Garofalo, Rosone
and Sciortino (2016). Step j inserts every string's suffix of length j, adding one symbol per string. The partial BWT
is stored in a file, which each step reads and rewrites in one sequential pass, block by block. Only a few integers per
string are kept in memory between steps. Symbols may be any integers.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kilnbook.llm.arrays import TextBatch, counts_to_offsets
from kilnbook.sources.filesystem import resolve_file_system

BLOCK_ROWS = 1 << 15


@dataclass(frozen=True)
class CollectionIndex:
    """BWT and LCP arrays, one row per sorted suffix. The ``n_strings`` empty suffixes lead, longest string first.

    ``symbols`` holds the rank of the symbol preceding each suffix, or ``start_mark`` for a whole string. ``common``
    holds each suffix's LCP length with the previous row, limited to the cap set at build time.
    """

    symbols: np.ndarray
    common: np.ndarray
    start_mark: int
    string_ends: np.ndarray

    def suffix_array(self) -> np.ndarray:
        """Return each suffix's offset in the concatenated strings, following the LF mapping from each string's end."""
        lf_map = np.empty(len(self.symbols), np.int32)
        lf_map[np.argsort(self.symbols, kind="stable")] = np.arange(
            len(lf_map), dtype=np.int32
        ) + len(self.string_ends)
        positions = np.empty(len(lf_map), np.int32)
        rows = np.arange(len(self.string_ends))
        offsets = self.string_ends
        while len(rows):
            positions[rows] = offsets
            is_active = self.symbols[rows] != self.start_mark
            rows = lf_map[rows[is_active]]
            offsets = offsets[is_active] - 1
        return positions


def build_index(
    strings: TextBatch, max_lcp: int, folder: str, block_rows: int = BLOCK_ROWS
) -> CollectionIndex:
    """Build the index for one or more strings. Two temporary files are created in ``folder`` and deleted afterwards."""
    alphabet, ranks = np.unique(strings.data, return_inverse=True)
    start_mark = len(alphabet)
    dtype = np.min_scalar_type(max(start_mark, max_lcp))
    codes = np.append(ranks, 0).astype(dtype)
    longest_first = np.argsort(-np.diff(strings.offsets), kind="stable")
    lengths = np.diff(strings.offsets)[longest_first]
    ends = strings.offsets[1:][longest_first]

    fs, path = resolve_file_system(folder)
    fs.create_dir(path)
    read_path, write_path = (f"{path}/{uuid.uuid4().hex}" for _ in range(2))
    for temp_path in (read_path, write_path):
        fs.open_output_stream(temp_path).close()
    try:
        string_ids, rows = np.arange(len(strings)), np.arange(len(strings))
        lcp_above, lcp_below = np.zeros((2, len(strings)), dtype)
        n_rows = 0
        for length in range(lengths[0] + 1):
            symbols = np.where(
                lengths[string_ids] > length,
                codes[ends[string_ids] - length - 1],
                dtype.type(start_mark),
            )
            step, n_rows = _InsertionStep(
                rows, symbols, lcp_above, lcp_below, start_mark
            ), n_rows + len(rows)
            with fs.open_input_stream(read_path) as source, fs.open_output_stream(
                write_path
            ) as sink:
                for block in step.merge(source, n_rows, block_rows):
                    sink.write(block)
            read_path, write_path = write_path, read_path
            order, rows, lcp_above, lcp_below = step.extended(len(strings), max_lcp)
            string_ids = string_ids[order]
        with fs.open_input_stream(read_path) as source:
            symbols, lcp = np.frombuffer(source.read(), dtype).reshape(-1, 2).T
    finally:
        for temp_path in (read_path, write_path):
            fs.delete_file(temp_path)
    return CollectionIndex(symbols.copy(), lcp.copy(), start_mark, ends)


class _InsertionStep:
    """Inserts one suffix per string and collects the ranks and LCP values needed by the next step.

    ``rows`` holds the ascending positions of the new suffixes, and ``lcp_above`` and ``lcp_below`` their LCPs with the
    adjacent rows. Prepending the BWT symbol c preserves the order of suffixes with that symbol, so an extended suffix
    takes the rank of its c. Its LCPs are the range minima to the previous and next occurrences of c, plus one.
    """

    def __init__(
        self,
        rows: np.ndarray,
        symbols: np.ndarray,
        lcp_above: np.ndarray,
        lcp_below: np.ndarray,
        start_mark: int,
    ):
        self._rows = rows
        self._symbols = symbols
        self._above = lcp_above
        self._below = lcp_below
        self._start_mark = start_mark
        self._seen = np.zeros(start_mark + 1, np.int64)
        self._ranks = np.zeros(len(rows), np.int64)
        self._to_previous, self._to_next = np.full((2, len(rows)), -1)
        # State carried between blocks: the last row for each symbol, and which of those rows are new suffixes.
        self._summary = np.zeros((0, 2), symbols.dtype)
        self._waiting_rows = self._waiting = np.zeros(0, np.int64)

    def merge(
        self, source: pa.NativeFile, n_rows: int, block_rows: int
    ) -> Iterator[np.ndarray]:
        """Yield blocks of ``source`` with the new rows inserted. Each row is a (symbol, LCP) pair."""
        dtype = self._symbols.dtype
        row_type = np.dtype(f"u{2 * dtype.itemsize}")
        for start in range(0, n_rows, block_rows):
            size = min(block_rows, n_rows - start)
            new_ids = np.arange(*np.searchsorted(self._rows, (start, start + size)))
            predecessors = slice(
                *np.searchsorted(self._rows, (start - 1, start + size - 1))
            )
            positions = self._rows[new_ids] - start
            is_existing = np.ones(size, bool)
            packed = np.empty(size, row_type)
            is_existing[positions] = False
            packed[is_existing] = np.frombuffer(
                source.read((size - len(new_ids)) * row_type.itemsize), row_type
            )
            block = packed.view(dtype).reshape(-1, 2)
            block[self._rows[predecessors] + 1 - start, 1] = self._below[predecessors]
            block[positions, 0], block[positions, 1] = (
                self._symbols[new_ids],
                self._above[new_ids],
            )
            self._rank_new_rows(
                block, positions, new_ids, is_last=start + size == n_rows
            )
            yield packed

    def extended(
        self, n_strings: int, max_lcp: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the suffixes to extend, in their new order, with their rows and LCPs above and below."""
        order = np.argsort(self._symbols, kind="stable")[
            : np.count_nonzero(self._symbols != self._start_mark)
        ]
        rows = (
            n_strings
            + counts_to_offsets(self._seen)[self._symbols[order]]
            + self._ranks[order]
        )
        lcps = (
            np.minimum(min_lcp[order] + 1, max_lcp)
            for min_lcp in (self._to_previous, self._to_next)
        )
        return order, rows, *(values.astype(self._symbols.dtype) for values in lcps)

    def _rank_new_rows(
        self,
        block: np.ndarray,
        positions: np.ndarray,
        new_ids: np.ndarray,
        is_last: bool,
    ) -> None:
        symbols, lcp = (
            np.concatenate([self._summary[:, col], block[:, col]]) for col in (0, 1)
        )
        positions = np.concatenate([self._waiting_rows, positions + len(self._summary)])
        suffix_ids = np.concatenate([self._waiting, new_ids])
        is_new = np.zeros(len(symbols), bool)
        is_new[positions] = True

        by_symbol = np.argsort(symbols, kind="stable")
        bounds = counts_to_offsets(np.bincount(symbols, minlength=len(self._seen)))
        new_symbols = symbols[positions].astype(np.intp)
        slots = np.empty(len(positions), np.intp)
        slots[np.argsort(symbols[positions], kind="stable")] = np.flatnonzero(
            is_new.take(by_symbol)
        )

        self._seen[self._summary[:, 0]] -= 1
        self._ranks[new_ids] = (self._seen[new_symbols] + slots - bounds[new_symbols])[
            len(self._waiting) :
        ]
        self._seen += np.diff(bounds)
        matched = np.flatnonzero(slots > bounds[new_symbols])
        self._to_previous[suffix_ids[matched]] = _range_min_lcp(
            lcp, by_symbol[slots[matched] - 1], positions[matched]
        )
        matched = np.flatnonzero(slots + 1 < bounds[new_symbols + 1])
        self._to_next[suffix_ids[matched]] = _range_min_lcp(
            lcp, positions[matched], by_symbol[slots[matched] + 1]
        )

        if is_last:
            return
        last_rows = np.sort(by_symbol[bounds[1:][np.diff(bounds) > 0] - 1])
        self._summary = np.column_stack(
            [
                symbols[last_rows],
                np.minimum.reduceat(lcp, np.append(0, last_rows[:-1] + 1)),
            ]
        )
        self._waiting_rows = np.flatnonzero(is_new[last_rows])
        self._waiting = suffix_ids[
            np.searchsorted(positions, last_rows[self._waiting_rows])
        ]


def _range_min_lcp(lcp: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the LCP of each pair of rows: the minimum of ``lcp`` over ``(start, end]``.

    Pairs must be in ascending order. They are reduced in reverse so that ``reduceat`` skips the gaps between them.
    """
    min_lcp = np.minimum(lcp[starts + 1], lcp[ends])
    long_ranges = np.flatnonzero(ends - starts > 2)[::-1]
    if len(long_ranges):
        bounds = np.column_stack([starts[long_ranges] + 2, ends[long_ranges]]).ravel()
        min_lcp[long_ranges] = np.minimum(
            min_lcp[long_ranges], np.minimum.reduceat(lcp, bounds)[::2]
        )
    return min_lcp
