"""Loads a pretrained SentencePiece model file into arrays, without depending on the SentencePiece library."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from kilnbook.llm.character_map import CharacterMap

# Enum values for model types and piece types in the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "
DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 32 * 1024**2


@dataclass(frozen=True)
class Merges:
    """The sequence of BPE merges that builds each piece from its characters.

    Before step ``s``, piece ``p`` begins with the symbol ``left[p, s]`` and ends with ``right[p, s]``. The merge at
    that step has priority ``score[p, s]``, which is ``-inf`` once the piece is fully merged.
    """

    score: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether the text of each pair of adjacent pieces re-encodes to the same two pieces.

        Replays both pieces' merges in priority order, leftmost first, to check if a cross-boundary merge applies.
        """
        compatible = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        i, j = np.zeros((2, len(left_ids)), np.int64)
        while len(pending):
            left_score = self.score[left_ids, i]
            right_score = self.score[right_ids, j]
            boundary_pair = (
                self.right[left_ids, i].astype(np.int64) * len(self.score)
                + self.left[right_ids, j]
            )
            index = np.searchsorted(self.pairs, boundary_pair)
            boundary_score = np.where(
                self.pairs[index] == boundary_pair, self.pair_scores[index], -np.inf
            )
            merged = (boundary_score > left_score) & (boundary_score >= right_score)
            compatible[pending[merged]] = False
            active = np.flatnonzero(
                ~merged & (np.maximum(left_score, right_score) > -np.inf)
            )
            i = (i + (left_score >= right_score))[active]
            j = (j + (left_score < right_score))[active]
            left_ids = left_ids[active]
            right_ids = right_ids[active]
            pending = pending[active]
        return compatible


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary indexed by id. ``surfaces`` holds decoded bytes; ``searched`` holds reachable ids in byte order."""

    surfaces: pa.Array
    scores: np.ndarray
    kinds: np.ndarray
    searched: np.ndarray
    unknown: int
    byte_ids: np.ndarray | None
    merges: Merges | None
    spans_words: bool
    character_map: CharacterMap | None
    adds_space: bool
    squeezes_spaces: bool


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model of at most 32 MB from any path Spark can read. Defaults to the model in ``TOKENIZER_DIR``."""
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).open(
        hadoop_path
    )
    try:
        content = bytes(stream.readNBytes(MAX_MODEL_BYTES + 1))
    finally:
        stream.close()
    if len(content) > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to be sent to every task")
    return parse_piece_model(content)


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Raises ValueError for whitespace-as-suffix and user-defined or unused pieces."""
    fields = list(_iter_protobuf_fields(content))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == 1
    ]
    trainer, normaliser = (
        dict(_iter_protobuf_fields(b"".join(v for n, v in fields if n == field_number)))
        for field_number in (2, 3)
    )
    tokens = [piece[1].decode().replace(SPACE_MARK, " ") for piece in pieces]
    scores = [struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces]
    piece_types = [piece.get(3, NORMAL) for piece in pieces]

    model_type = trainer.get(3, UNIGRAM)
    space_as_suffix = trainer.get(24)
    byte_fallback = trainer.get(35)
    character_map = normaliser.get(2)
    add_dummy_prefix = normaliser.get(3, 1)
    remove_extra_whitespaces = normaliser.get(4, 1)
    if model_type not in (UNIGRAM, BPE) or space_as_suffix or not normaliser.get(5, 1):
        raise ValueError(
            "Only unigram and BPE models with leading spaces are supported"
        )
    if set(piece_types) - {NORMAL, UNKNOWN, CONTROL, BYTE}:
        raise ValueError("User-defined and unused pieces are not supported")

    vocab = {
        token: piece_id
        for piece_id, (token, piece_type) in enumerate(zip(tokens, piece_types))
        if piece_type == NORMAL
    }
    merges, reachable = (
        _replay_merges(vocab, scores) if model_type == BPE else (None, vocab.values())
    )
    surfaces = [
        _surface_bytes(token, piece_type)
        for token, piece_type in zip(tokens, piece_types)
    ]
    byte_ids = sorted(
        (
            piece_id
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == BYTE
        ),
        key=surfaces.__getitem__,
    )
    return PieceModel(
        surfaces=pa.array(surfaces, pa.large_binary()),
        scores=np.array(scores, np.float32),
        kinds=np.array(piece_types, np.int8),
        searched=np.array(sorted(reachable, key=surfaces.__getitem__), np.int32),
        unknown=piece_types.index(UNKNOWN),
        byte_ids=np.array(byte_ids, np.int32) if byte_fallback else None,
        merges=merges,
        spans_words=any(" " in token.lstrip(" ") for token in vocab),
        character_map=CharacterMap.parse(character_map) if character_map else None,
        adds_space=bool(add_dummy_prefix),
        squeezes_spaces=bool(remove_extra_whitespaces),
    )


def _surface_bytes(token: str, piece_type: int) -> bytes:
    if piece_type == BYTE:
        return bytes([int(token[1:-1], 16)])
    return {NORMAL: token, UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}[piece_type].encode()


def _replay_merges(
    vocab: dict[str, int], scores: list[float]
) -> tuple[Merges, list[int]]:
    """Run BPE on each piece's text. Return the merge tables and the ids of pieces that BPE can produce."""
    shape = len(scores), max(map(len, vocab))
    merge_scores, (left, right) = np.full(shape, -np.inf, np.float32), np.zeros(
        (2, *shape), np.int32
    )
    left[:, 0] = right[:, 0] = np.arange(len(scores))
    pair_scores = {len(scores) ** 2: -np.inf}
    reachable = []
    for token, piece_id in vocab.items():
        if not all(character in vocab for character in token):
            continue
        for split in range(1, len(token)):
            if token[:split] in vocab and token[split:] in vocab:
                pair_scores[
                    vocab[token[:split]] * len(scores) + vocab[token[split:]]
                ] = scores[piece_id]
        symbols = list(token)
        for step in range(len(token)):
            left[piece_id, step], right[piece_id, step] = (
                vocab[symbols[0]],
                vocab[symbols[-1]],
            )
            candidates = {
                pos: scores[vocab[a + b]]
                for pos, (a, b) in enumerate(pairwise(symbols))
                if a + b in vocab
            }
            if not candidates:
                break
            pos = max(candidates, key=candidates.get)
            merge_scores[piece_id, step] = candidates[pos]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(symbols) == 1:
            reachable.append(piece_id)
    keys = sorted(pair_scores)
    return (
        Merges(
            merge_scores,
            left,
            right,
            np.array(keys),
            np.array([pair_scores[key] for key in keys], np.float32),
        ),
        reachable,
    )


def _iter_protobuf_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    offset = 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(data, offset)
        else:
            size, offset = (
                _read_varint(data, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = data[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("The file is not a whole SentencePiece model")
