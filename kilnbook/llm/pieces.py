"""SentencePiece encoding and decoding of whole texts, without a shuffle."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnbook.llm.arrays import TextBatch, to_list_array, to_struct_array
from kilnbook.llm.frames import text_or_empty, with_derived_columns
from kilnbook.llm.piece_lattice import Segmenter
from kilnbook.llm.piece_model import CONTROL, NORMAL, SPACE_MARK, PieceModel
from kilnbook.llm.tasks import batch_udf, broadcast_to_tasks, split_into_batches

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ENCODE_BATCH_BYTES = 8 * 1024**2
INDEX_BATCH_BYTES = 384 * 1024
DECODE_BATCH_IDS = 512 * 1024

# Decode each invalid UTF-8 byte as the replacement character.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def with_piece_ids(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids``, the SentencePiece encoding of ``text``, without BOS or EOS tokens.

    Texts are normalised using the model's rules. Each distinct word in a batch is indexed in the suffix array once, or
    each distinct text if the model has pieces that span words. Null and empty texts produce no ids. Rows are encoded
    independently, so document ids and duplicate rows do not affect the result.

    Ids use more memory than their text, so this caps the session's Arrow batches at 8 MB unless a limit is already set.
    """
    get_segmenter = _broadcast_segmenter(docs.sparkSession, model)
    encode_udf = batch_udf(
        lambda batch: _encode_batch(batch, get_segmenter()),
        "array<int>",
        ENCODE_BATCH_BYTES,
    )
    return docs.withColumn("ids", encode_udf(_valid_utf8_text()))


def with_decoded_text(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``text``, decoded from ``ids``. The result is the normalised text, with each U+2581 replaced by a space.

    A null list is treated as empty. Null and out-of-vocabulary ids decode as the unknown piece, control pieces as
    an empty string, and byte pieces that form invalid UTF-8 as U+FFFD.
    """
    get_model = broadcast_to_tasks(df.sparkSession, model)
    return df.withColumn(
        "text",
        batch_udf(
            lambda batch: _decode_batch(batch, get_model()), "string", DECODE_BATCH_IDS
        )("ids"),
    )


def with_round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids`` (see :func:`with_piece_ids`) and their ``decoded`` text (see :func:`with_decoded_text`).

    Both steps run in one UDF, so each task needs one Python worker instead of two and the ids are transferred once.
    """
    get_segmenter = _broadcast_segmenter(docs.sparkSession, model)

    def encode_and_decode(batch: pa.Array) -> pa.Array:
        ids = _encode_batch(batch, get_segmenter())
        texts = [
            _decode_batch(chunk, get_segmenter().model)
            for chunk in split_into_batches(ids, DECODE_BATCH_IDS)
        ]
        return to_struct_array(ids=ids, decoded=pa.concat_arrays(texts))

    round_trip = batch_udf(
        encode_and_decode, "ids array<int>, decoded string", ENCODE_BATCH_BYTES
    )(_valid_utf8_text())
    return with_derived_columns(
        docs,
        round_trip,
        lambda result: {name: result[name] for name in ("ids", "decoded")},
    )


def _broadcast_segmenter(
    spark: SparkSession, model: PieceModel
) -> Callable[[], Segmenter]:
    spark.conf.set(
        ARROW_BATCH_SETTING,
        spark.conf.get(ARROW_BATCH_SETTING, str(ENCODE_BATCH_BYTES)),
    )
    return broadcast_to_tasks(spark, model, Segmenter)


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _normalise_batch(batch: pa.Array, model: PieceModel) -> pa.Array:
    """Apply the model's normalisation rules and replace each U+2581 with a plain space."""
    is_empty = pc.equal(batch, "")
    if model.character_map:
        chunks = [
            model.character_map.apply(TextBatch.of(chunk)).to_arrow()
            for chunk in split_into_batches(batch)
        ]
        batch = pa.concat_arrays(chunks).cast(pa.large_string())
    if model.squeezes_spaces:
        trimmed = pc.utf8_rtrim(pc.utf8_ltrim(batch, " "), f" {SPACE_MARK}")
        batch, is_empty = pc.replace_substring_regex(trimmed, "  +", " "), pc.equal(
            trimmed, ""
        )
    if model.adds_space:
        batch = pc.if_else(is_empty, batch, pc.binary_replace_slice(batch, 0, 0, " "))
    return pc.replace_substring(batch, SPACE_MARK, " ")


def _encode_batch(batch: pa.Array, segmenter: Segmenter) -> pa.Array:
    texts = TextBatch.of(_normalise_batch(batch, segmenter.model))
    is_word_start = np.zeros(len(texts.data) + 1, bool)
    if not segmenter.model.spans_words:
        is_space = texts.data == ord(" ")
        is_word_start[1:-1] = is_space[1:] > is_space[:-1]
    is_word_start[texts.offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = TextBatch(texts.data, word_offsets).to_arrow().dictionary_encode()

    encoded_chunks = [pa.array([], pa.list_(pa.int32()))]
    for distinct_words in split_into_batches(words.dictionary, INDEX_BATCH_BYTES):
        ids, offsets = segmenter.encode(TextBatch.of(distinct_words))
        encoded_chunks.append(to_list_array(offsets, ids))
    encoded_words = pa.concat_arrays(encoded_chunks).take(words.indices)
    return to_list_array(
        encoded_words.offsets.to_numpy()[np.searchsorted(word_offsets, texts.offsets)],
        encoded_words.values,
    )


def _decode_batch(batch: pa.ListArray, model: PieceModel) -> pa.Array:
    ids = batch.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.scores)), ids, model.unknown)
    pieces = TextBatch.of(model.surfaces.take(ids))
    ends = pieces.offsets[
        np.cumsum(batch.value_lengths().fill_null(0).to_numpy())
    ].tolist()
    starts = [0, *ends[:-1]]
    first_indices = (np.searchsorted(pieces.offsets, starts, "right") - 1).tolist()
    control_offsets = pieces.offsets[np.flatnonzero(model.kinds[ids] == CONTROL)]

    def decode_row(start: int, end: int, first_index: int) -> str:
        # Byte pieces on either side of a control piece never form one character.
        boundaries = [
            start,
            *control_offsets[slice(*np.searchsorted(control_offsets, (start, end)))],
            end,
        ]
        decoded = "".join(
            _decode_utf8(pieces.data[left:right].tobytes())
            for left, right in pairwise(boundaries)
        )
        has_prefix = (
            decoded
            and (model.adds_space or model.squeezes_spaces)
            and model.kinds[ids[first_index]] == NORMAL
        )
        return decoded.removeprefix(" ") if has_prefix else decoded

    return pa.array(map(decode_row, starts, ends, first_indices), pa.string())


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            INVALID_BYTE_REPLACEMENTS
        )
