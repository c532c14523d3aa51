import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from kilnbook.llm import queries
from kilnbook.llm.arrays import TextBatch
from kilnbook.llm.collection_bwt import build_index
from kilnbook.llm.repeats import _split_into_fragments, with_repeats_removed
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_prose,
    read_dataset_columns,
)


def reference_remove_repeats(texts, length):
    """Yield the removed byte spans and remaining bytes of each text, by counting every window of `length` bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        yield [match.span() for match in re.finditer(b"x+", removal_mask)], bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
@pytest.mark.parametrize("alphabet", [b"ab", b"\0a\xff", bytes(range(256))])
def test_index_matches_naive_suffix_sort(tmp_path, block_rows, alphabet):
    rng = random.Random(block_rows)
    strings = [
        alphabet,
        b"",
        b"aaaaaaaaaa",
        b"aaaaaaaaaa",
        *(bytes(rng.choices(alphabet, k=n)) for n in range(14)),
    ]
    strings = strings if block_rows > 1 else strings[1:]
    texts = TextBatch.of(pa.array(strings))
    index = build_index(texts, 6, str(tmp_path), block_rows)
    rows = sorted(
        (string[i:], -len(string), start + i, string[i - 1 : i])
        for start, string in zip(texts.offsets, strings)
        for i in range(len(string) + 1)
    )
    symbols = [*(bytes([byte]) for byte in sorted({*b"".join(strings)})), b""]
    assert index.suffix_array().tolist() == [row[2] for row in rows]
    assert [symbols[code] for code in index.symbols] == [row[3] for row in rows]
    assert index.common.tolist() == [
        0,
        *(
            min(6, len(os.path.commonprefix([a[0], b[0]])))
            for a, b in zip(rows, rows[1:])
        ),
    ]
    assert list(tmp_path.iterdir()) == []


def test_repeat_removal_matches_reference(spark, text_data, small_data):
    passage = generate_prose(1, 80)
    ascii_text = generate_prose(2, 200).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_prose(seed, seed % 50)}{passage}{generate_prose(-seed, seed % 7)}"
            for seed in range(100, 160)
        ),
        *(replace_random_words(generate_prose(3, 300), seed, 3) for seed in range(400)),
        *(
            f"<{ascii_text[:199]}>",
            f"[{ascii_text[:199]}]",
            f"<{ascii_text[300:500]}>",
            f"[{ascii_text[300:500]}]",
        ),
        *(
            ascii_text[600:750],
            ascii_text[750:900],
            ascii_text[600:900],
            f"{generate_prose(4, 60)}é",
            f"{generate_prose(4, 60)}è",
        ),
        f"{generate_prose(5, 50)} {generate_prose(6, 30_000)} {generate_prose(5, 50)}",
        f"start {'again ' * 60_000}end",
    ]
    rows = [
        *enumerate(texts),
        *read_dataset_columns(small_data, "documents", "doc_id", "text"),
        *[(None, generate_prose(7, 70)), (3, "x")] * 2,
    ]
    expected = Counter(
        (
            doc_id,
            size := len((text or "").encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, reference_remove_repeats([text for _, text in rows], 200)
        )
    )
    assert (
        Counter(
            map(
                tuple,
                queries.removed_repeats(spark, text_data(documents=rows)).collect(),
            )
        )
        == expected
    )


def test_splitting_skewed_anchors_preserves_result(documents):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(300)]
    result_df = with_repeats_removed(
        documents(enumerate(texts)), length=19, max_anchor_strings=10
    ).orderBy("doc_id")
    assert [(row.removed, row.kept_bytes) for row in result_df.collect()] == list(
        reference_remove_repeats(texts, 19)
    )


@pytest.mark.parametrize("length", [19, 200])
def test_periodic_runs_with_interruptions_and_padding_match_reference(
    documents, length
):
    rng = random.Random(length)

    def generate_string(max_length):
        return "".join(rng.choices("abcdefghé", k=rng.randint(1, max_length)))

    def generate_periodic_runs(pattern):
        sizes = (rng.randrange(5 * length) for _ in range(rng.randint(1, 3)))
        return generate_string(2).join((pattern * size)[:size] for size in sizes)

    patterns = [
        generate_string(rng.choice([4, length // 2, length])) for _ in range(400)
    ]
    texts = [
        generate_string(length)[1:]
        + generate_periodic_runs(pattern)
        + rng.choice(["", generate_string(length)])
        for pattern in patterns
    ]
    result_df = with_repeats_removed(documents(enumerate(texts)), length).orderBy(
        "doc_id"
    )
    assert [(row.removed, row.kept_bytes) for row in result_df.collect()] == list(
        reference_remove_repeats(texts, length)
    )


def test_fragment_count_is_bounded_for_long_periodic_texts():
    texts = pa.array([b"=" * 1_000_000, b"start " + b"again " * 100_000 + b"end"])
    assert max(_split_into_fragments(texts, 200, 100).value_lengths().to_pylist()) < 20
