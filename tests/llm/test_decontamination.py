import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from kilnbook.llm import queries
from kilnbook.llm.decontamination import (
    SearchConfig,
    common_subsequence_weight,
    with_benchmark_matches,
)
from kilnbook.llm.latent_space import N_FEATURES, Passages, fit_latent_space
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_prose,
    read_dataset_columns,
)


def test_common_subsequence_weight_matches_recursive_reference():
    rng = np.random.default_rng(1)
    for _ in range(50):
        item, text, weights = (
            rng.integers(6, size=12),
            rng.integers(8, size=rng.integers(20)),
            rng.random(12),
        )

        @cache
        def max_weight(i, j):
            diagonal = (
                i
                and j
                and max_weight(i - 1, j - 1)
                + weights[i - 1] * (item[i - 1] == text[j - 1])
            )
            return i and j and max(max_weight(i - 1, j), max_weight(i, j - 1), diagonal)

        assert common_subsequence_weight(item, weights, text) == pytest.approx(
            max_weight(len(item), len(text))
        )


def test_randomized_svd_matches_exact_singular_values(documents):
    texts = [
        replace_random_words(generate_prose(seed % 8, 30), seed, 6)
        for seed in range(120)
    ]
    space = fit_latent_space(
        documents([]), documents(enumerate(texts)), rank=8, fit_passages=0
    )
    matrix = np.zeros((len(texts), N_FEATURES + 1))
    for row, features in zip(
        matrix, Passages.of(pa.array(texts)).blocks.reshape(len(texts), -1)
    ):
        np.add.at(row, features, 1)
    norms = np.linalg.norm(matrix * space.idf, axis=1, keepdims=True)
    expected = np.linalg.svd(matrix * space.idf / norms, compute_uv=False)[:8]
    assert np.linalg.norm(matrix / norms @ space.vectors, axis=0) == pytest.approx(
        expected, rel=0.01
    )


def test_svd_includes_every_corpus_passage(documents):
    texts = [
        replace_random_words(generate_prose(seed % 6, 20 + seed), seed, 6)
        for seed in range(60)
    ]
    items = [generate_prose(9, 32), generate_prose(10, 32)]
    docs = documents(enumerate([None, *texts, "", "?!"]))
    space = fit_latent_space(docs, documents(enumerate(items)), rank=8, fit_passages=4)
    passages = Passages.of(pa.array(texts + items))
    matrix = np.zeros((len(passages.block), N_FEATURES + 1))
    for row, block in zip(matrix, passages.block):
        np.add.at(row, passages.blocks[block : block + 2].ravel(), 1)
    weights = np.where(
        passages.text < len(texts), 4 / len(Passages.of(pa.array(texts)).blocks), 1
    )
    matrix *= (np.sqrt(weights) / np.linalg.norm(matrix * space.idf, axis=1))[:, None]
    expected = np.linalg.svd(matrix * space.idf, compute_uv=False)[:8]
    assert np.linalg.norm(matrix @ space.vectors, axis=0) == pytest.approx(
        expected, rel=0.05
    )
    assert space.vectors[np.setdiff1d(passages.blocks, N_FEATURES)].any(axis=1).all()


def test_detects_copies_and_paraphrases_without_false_positives(
    spark, text_data, medium_data
):
    items = dict(read_dataset_columns(medium_data, "benchmark", "item_id", "text"))
    docs = dict(read_dataset_columns(medium_data, "documents", "doc_id", "text"))
    rng = random.Random(2)
    expected = set()

    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    for doc_id, text in docs.items():
        text = normalize(text)
        expected |= {
            (doc_id, item_id)
            for item_id, item in items.items()
            if normalize(item) in text
        }
    verbatim_matches = set(expected)
    for doc_id in range(200):
        item_id, doc_words = doc_id % len(items), docs[doc_id].split(" ")
        paraphrase = replace_random_words(
            normalize(items[item_id]), doc_id, len(items[item_id].split()) // 5
        ).split()
        paraphrase.insert(len(paraphrase) // 2, "— THAT IS TO SAY —")
        doc_words.insert(
            rng.randrange(len(doc_words) + 1), " ".join(paraphrase).title()
        )
        docs[doc_id] = " ".join(doc_words)
        expected.add((doc_id, item_id))

    result = queries.benchmark_leaks(
        spark, text_data(documents=docs.items(), benchmark=items.items())
    ).collect()
    actual = {(row.doc_id, item_id) for row in result for item_id in row.item_ids}
    assert len(result) == len(docs) and all(
        row.contaminated == bool(row.item_ids) for row in result
    )
    assert verbatim_matches and verbatim_matches <= actual <= expected
    assert len(actual) >= 0.95 * len(expected)


def test_short_excerpt_recall_is_close_to_exhaustive_ngram_search(
    spark, text_data, medium_data
):
    ngram_size = SearchConfig().verbatim_words
    rng = random.Random(3)

    def extract_ngrams(text):
        tokens = re.findall(r"\w+", text.lower())
        return [
            " ".join(tokens[i : i + ngram_size])
            for i in range(len(tokens) - ngram_size + 1)
        ]

    items = read_dataset_columns(medium_data, "benchmark", "item_id", "text")
    item_id_by_ngram = {
        ngram: item_id for item_id, text in items for ngram in extract_ngrams(text)
    }
    docs = dict(read_dataset_columns(medium_data, "documents", "doc_id", "text"))
    for doc_id, excerpt in enumerate(rng.sample(list(item_id_by_ngram), 300)):
        doc_words = docs[doc_id].split(" ")
        doc_words.insert(rng.randrange(len(doc_words) + 1), excerpt)
        docs[doc_id] = " ".join(doc_words)

    expected = {
        (doc_id, item_id_by_ngram[ngram])
        for doc_id, text in docs.items()
        for ngram in extract_ngrams(text)
        if ngram in item_id_by_ngram
    }
    result = queries.benchmark_leaks(
        spark, text_data(documents=docs.items(), benchmark=items)
    ).collect()
    actual = {(row.doc_id, item_id) for row in result for item_id in row.item_ids}
    assert actual <= expected and len(actual) >= 0.95 * len(expected)


def test_short_excerpt_recall_with_large_benchmark(spark, text_data, medium_data):
    ngram_size = SearchConfig().verbatim_words
    rng = random.Random(4)
    tokenized_docs = [
        re.findall(r"[a-z]+", text.lower())
        for (text,) in read_dataset_columns(medium_data, "documents", "text")
    ]
    corpus_words = [word for doc_words in tokenized_docs for word in doc_words]
    items = [rng.choices(corpus_words, k=rng.randint(25, 60)) for _ in range(10_000)]
    for doc_words, item in zip(tokenized_docs[:600], items):
        start = rng.randint(0, len(item) - ngram_size)
        insert_at = rng.randint(0, len(doc_words))
        doc_words[insert_at:insert_at] = item[start : start + ngram_size]

    data_dir = text_data(
        documents=enumerate(map(" ".join, tokenized_docs)),
        benchmark=enumerate(map(" ".join, items)),
    )
    actual = {
        (row.doc_id, item_id)
        for row in queries.benchmark_leaks(spark, data_dir).collect()
        for item_id in row.item_ids
    }
    assert actual <= {(i, i) for i in range(600)}
    assert len(actual) >= 0.9 * 600


def test_detects_all_verbatim_copies_of_short_items_and_excerpts(
    spark, text_data, medium_data
):
    ngram_size = SearchConfig().verbatim_words
    rng = random.Random(5)
    tokenized_docs = [
        re.findall(r"[a-z]+", text.lower())
        for (text,) in read_dataset_columns(medium_data, "documents", "text")
    ]
    corpus_words = [word for doc_words in tokenized_docs for word in doc_words]
    items = [
        rng.choices(corpus_words, k=5 + i % 8 if i < 600 else rng.randint(25, 60))
        for i in range(3000)
    ]
    for doc_words, item in zip(tokenized_docs[:900], items):
        start = rng.randint(0, max(len(item) - ngram_size, 0))
        insert_at = rng.randint(0, len(doc_words))
        doc_words[insert_at:insert_at] = item[start : start + ngram_size]

    data_dir = text_data(
        documents=enumerate(map(" ".join, tokenized_docs)),
        benchmark=enumerate(map(" ".join, items)),
    )
    actual = {
        (row.doc_id, item_id)
        for row in queries.benchmark_leaks(spark, data_dir).collect()
        for item_id in row.item_ids
    }
    short_item_matches = {(i, i) for i in range(600)}
    excerpt_matches = {(i, i) for i in range(600, 900)}
    assert (
        len(actual & short_item_matches),
        len(actual & excerpt_matches),
        len(actual - short_item_matches - excerpt_matches),
    ) == (600, 300, 0)


def test_multi_block_benchmark_handles_answers_excerpts_and_edge_cases(
    documents, frame
):
    question = generate_prose(1, 40)
    long_item = generate_prose(2, 600)
    short_item = generate_prose(3, 7)
    items = [
        (1, question, "Port Zindle"),
        (2, long_item, None),
        (2, long_item, None),
        (None, short_item, ""),
        (4, "the", None),
    ]
    benchmark = frame(
        [*items, (5, None, "x"), (6, "", None), (7, "?!", None)],
        "item_id long, text string, answer string",
    )
    paraphrase = replace_random_words(question, 0, 19)
    excerpt = " ".join(long_item.split()[300:330])
    cases = {
        f"{generate_prose(4, 50)} {paraphrase}? It is Port Zindle.": [(1, False, True)],
        f"{generate_prose(4, 50)} {paraphrase}? Nobody knows.": [],
        f"{generate_prose(5, 100_000)} “{excerpt}”": [(2, True, False)],
        f"{generate_prose(6, 40)} {short_item}. {generate_prose(7, 40)}": [
            (None, True, True)
        ],
        " ".join(reversed(question.split())): [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    docs = documents([(None, text) for text in cases] * 2)
    result = with_benchmark_matches(
        docs, benchmark, SearchConfig(block_bytes=2000)
    ).collect()
    assert len(result) == 2 * len(cases)
    for row in result:
        assert [
            (match.item_id, match.verbatim, match.answer_found) for match in row.matches
        ] == cases[row.text]
