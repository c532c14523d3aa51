"""Apply a SentencePiece model's normalisation rules, such as NFKC, to a batch of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from kilnbook.llm.arrays import TextBatch, counts_to_offsets, concat_ranges

# Bit masks for a unit of the double-array trie in the model file.
LABEL = 0x800000FF
HAS_RULE = 0x100
WIDE_OFFSET = 0x200
VALUE = 0x7FFFFFFF


@dataclass(frozen=True)
class CharacterMap:
    """A trie of the byte strings to replace, whose leaves point to null-terminated strings in ``replacements``."""

    units: np.ndarray
    replacements: np.ndarray

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a serialised character map: the trie size, the trie, then the replacements."""
        trie_size = int.from_bytes(content[:4], "little")
        return cls(
            np.frombuffer(content, "<u4", trie_size // 4, 4),
            np.frombuffer(content, np.uint8, offset=4 + trie_size),
        )

    def apply(self, texts: TextBatch) -> TextBatch:
        """Normalise each text using leftmost-longest rule matching."""
        lengths, values = self._longest_rules(texts)
        starts = np.flatnonzero(lengths)
        starts = starts[
            _leftmost_non_overlapping_mask(starts, starts + lengths[starts])
        ]
        terminators = np.flatnonzero(self.replacements == 0)

        # Map each input byte to a slice of the concatenated input and replacements: itself, a replacement or nothing.
        source_offsets = np.arange(len(texts.data))
        counts = np.ones(len(texts.data), np.int32)
        counts[concat_ranges(starts, lengths[starts])] = 0
        counts[starts] = (
            terminators[np.searchsorted(terminators, values[starts])] - values[starts]
        )
        source_offsets[starts] = len(texts.data) + values[starts]
        data = np.concatenate([texts.data, self.replacements])[
            concat_ranges(source_offsets, counts)
        ]
        return TextBatch(data, counts_to_offsets(counts)[texts.offsets])

    def _longest_rules(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the length (zero if none) and replacement offset of the longest match starting at each byte."""
        lengths, values = np.zeros((2, len(texts.data)), np.int32)
        is_text_end = np.zeros(len(texts.data) + 1, bool)
        is_text_end[texts.offsets] = True
        starts = np.flatnonzero(texts.data & 0xC0 != 0x80)
        depth = 0
        bases = np.repeat(self._children(np.zeros(1, np.uint32)), len(starts))
        while len(starts):
            labels = texts.data[starts + depth]
            is_match = self.units[bases ^ labels] & LABEL == labels
            starts = starts[is_match]
            nodes = (bases ^ labels)[is_match]
            depth = depth + 1
            bases = self._children(nodes)
            has_rule = self.units[nodes] & HAS_RULE > 0
            lengths[starts[has_rule]], values[starts[has_rule]] = (
                depth,
                self.units[bases[has_rule]] & VALUE,
            )
            is_active = ~is_text_end[starts + depth]
            starts = starts[is_active]
            bases = bases[is_active]
        return lengths, values

    def _children(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's base index. Its leaf is at ``base`` and its child for a byte is at ``base ^ byte``."""
        units = self.units[nodes]
        return nodes ^ np.where(units & WIDE_OFFSET, units >> 10 << 8, units >> 10)


def _leftmost_non_overlapping_mask(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask that greedily selects non-overlapping ranges from the left. The loop only visits overlaps."""
    selected, last_end = np.ones(len(starts), bool), 0
    selected[1:] = starts[1:] >= np.maximum.accumulate(ends)[:-1]
    for i in np.flatnonzero(~selected):
        if selected[i - 1]:
            last_end = ends[i - 1]
        selected[i] = starts[i] >= last_end
    return selected
