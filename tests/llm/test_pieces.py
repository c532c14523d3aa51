import os
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from kilnbook.llm import queries
from kilnbook.llm.piece_lattice import suffix_array
from kilnbook.llm.piece_model import (
    BPE,
    DEFAULT_MODEL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    load_piece_model,
    parse_piece_model,
)
from kilnbook.llm.pieces import with_decoded_text, with_piece_ids, with_round_trip
from tests.llm.prose import EDGE_CASE_TEXTS, generate_prose, read_dataset_columns


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def model(spark):
    return load_piece_model(spark)


def field(field_number, payload):
    """Encode a protobuf field with a five-byte varint length. A later field with the same number merges into an earlier one."""
    length_varint = [len(payload) >> 7 * i & 0x7F | 0x80 * (i < 4) for i in range(5)]
    return bytes([8 * field_number + 2, *length_varint]) + payload


def build_tokenizer_model(model_type, scores, kind=NORMAL):
    """Build a serialized SentencePiece model that has no byte fallback pieces and removes extra whitespace."""

    def encode_piece(piece, score, kind):
        return field(
            1,
            field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )

    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(piece, score, kind) for piece, score in scores.items()),
    ]
    return (
        b"".join(pieces)
        + field(2, bytes([0x18, model_type]))
        + field(3, field(1, b"identity"))
    )


def test_suffix_array_is_sorted():
    data = bytes(random.Random(1).choices(b"aab", k=500)) + b"a" * 60
    offsets = suffix_array(np.frombuffer(data, np.uint8), 20)
    assert [data[i : i + 20] for i in offsets] == sorted(
        data[i : i + 20] for i in range(len(data))
    )


def test_token_ids_match_sentencepiece(documents, model, library, medium_data):
    rng = random.Random(2)
    vocabulary = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for (text,) in read_dataset_columns(medium_data, "documents", "text")),
        *("".join(rng.choices(vocabulary, k=30)) for _ in range(2000)),
        *(f"a{char * n}b{char * n}" for char in " =-.\n▁" for n in range(1, 70)),
        "<s> </s> <unk> <0x41>",
        generate_prose(3, 200_000),
    ]
    actual = dict(
        with_piece_ids(documents(enumerate(texts)), model)
        .select("doc_id", "ids")
        .collect()
    )
    assert [
        text
        for doc_id, text in enumerate(texts)
        if actual[doc_id] != library.encode(text or "")
    ] == []


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_small_models_with_tied_scores_and_unknown_characters(documents, model_type):
    rng = random.Random(model_type)
    pieces = {
        "▁",
        *"abc",
        *(
            rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
            for _ in range(60)
        ),
    }
    model_proto = build_tokenizer_model(
        model_type, {piece: -rng.randint(1, 6) for piece in sorted(pieces)}
    )
    texts = [
        "".join(rng.choices("aaabbbcc é?", k=rng.randint(0, 60))) for _ in range(500)
    ]
    actual = dict(
        with_piece_ids(documents(enumerate(texts)), parse_piece_model(model_proto))
        .select("doc_id", "ids")
        .collect()
    )
    assert [actual[doc_id] for doc_id in range(len(texts))] == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)


@pytest.mark.parametrize(
    "rules, squeezes_spaces", [("nmt_nfkc", True), ("nmt_nfkc_cf", False)]
)
def test_normalization_matches_sentencepiece(
    documents, library, rules, squeezes_spaces
):
    normalizer = SentencePieceNormalizer(rule_name=rules)
    rng = random.Random(rules)
    normalizer_flags = bytes([0x18, True, 0x20, squeezes_spaces, 0x28, True])
    model_proto = library.serialized_model_proto() + field(
        3, normalizer.serialized_normalizer_spec() + normalizer_flags
    )
    # Cover composition (accents, Hangul jamo, voicing marks), compatibility expansion, whitespace and control characters.
    alphabet = "aeAU\u0301\u0308\u0304\u1100\u1161\u11a8ｶﾞﬁ①™¨ﷺ🙂  \t\n\0\x01\u00a0\u200b\u3000▁"
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(3000)),
        "".join(map(chr, range(1, 0xD800))),
    ]
    docs = documents(enumerate(texts))
    actual = dict(
        with_piece_ids(docs, parse_piece_model(model_proto))
        .select("doc_id", "ids")
        .collect()
    )
    expected = SentencePieceProcessor(model_proto=model_proto).encode(
        [text or "" for text in texts]
    )
    assert [
        text for doc_id, text in enumerate(texts) if actual[doc_id] != expected[doc_id]
    ] == []


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_pieces_can_span_word_boundaries(documents, model_type):
    model_proto = build_tokenizer_model(
        model_type,
        {"▁": -4, "a": -4, "b": -4, "▁a": -3, "▁b": -2, "▁a▁b": -1, "b▁": -1.5},
    )
    texts = ["a b", "b a b b a", "ab ba a bb", ""]
    result = (
        with_piece_ids(documents(enumerate(texts)), parse_piece_model(model_proto))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in result] == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="User-defined"):
        parse_piece_model(build_tokenizer_model(BPE, {"a": 0}, kind=4))
    with pytest.raises(ValueError, match="unigram and BPE"):
        parse_piece_model(build_tokenizer_model(3, {"a": 0}))


def test_decoding_random_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(4)
    rows = [
        ([rng.randrange(rng.choice([300, 32000])) for _ in range(rng.randrange(12))],)
        for _ in range(2000)
    ]
    for ids, text in with_decoded_text(
        spark.createDataFrame(rows, "ids array<int>"), model
    ).collect():
        assert text == library.decode(ids)


def test_decodes_null_and_out_of_range_ids(spark, model):
    decoded = with_decoded_text(
        spark.createDataFrame([(None,), ([None],), ([-1, 32000],)], "ids array<int>"),
        model,
    )
    assert [row.text for row in decoded.collect()] == ["", " ⁇ ", " ⁇  ⁇ "]


def test_all_documents_round_trip(spark, text_data):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "  two  spaces "),
        (None, "  two  spaces "),
    ]
    result = queries.encoded_documents(spark, text_data(documents=rows)).collect()
    assert len(result) == len(rows)
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in result)


def test_single_pass_round_trip_matches_sentencepiece(documents, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁mark",
        generate_prose(5, 300_000),
        generate_prose(6, 20),
    ]
    result = with_round_trip(documents(enumerate(texts)).coalesce(1), model).collect()
    assert [row.ids for row in result] == library.encode([text or "" for text in texts])
    assert [row.decoded for row in result] == [
        library.decode(row.ids) for row in result
    ]
