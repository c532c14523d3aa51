import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from kilnbook.llm import queries
from kilnbook.llm.datasets import read_text_dataset
from kilnbook.llm.quality_classifier import FourierFeatureMap, pool_adjacent_violators
from kilnbook.llm.quality_rules import (
    Condition,
    Rule,
    run_sequential_covering,
    learn_rules,
    with_quality_verdicts,
)
from tests.llm.prose import EDGE_CASE_TEXTS, generate_prose, read_dataset_columns, words


def reference_quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * repeated > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_counts_and_base_rules_match_reference(spark, text_data, small_data):
    boundary_texts = [
        f"p q r s t {generate_prose(1, n)} p q r s t" for n in (39, 40)
    ] + [generate_prose(2, 9), generate_prose(2, 10)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a a a a a a",
        "l\n \n \nl\nl\r\nL\nl",
        "<#> é|",
        generate_prose(3, 150_000),
    ]
    rows = [
        *enumerate(texts),
        *read_dataset_columns(small_data, "documents", "doc_id", "text"),
        *[(None, generate_prose(4, 20))] * 2,
    ]
    actual = queries.quality_verdicts(spark, text_data(documents=rows)).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    )
    assert all(row.kept != row.base_failed for row in actual)


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(1)
    examples = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (examples.a > 0.9) | ((examples.b > 0.6) & (examples.c <= 0.3))
    rules = run_sequential_covering(
        examples.assign(poor=true_labels ^ (rng.random(6000) < 0.02))[:3000],
        min_support=10,
        min_precision=0.8,
    )
    rejected = np.any([rule.covers(examples) for rule in rules], axis=0)
    assert len(rules) <= 4
    assert (rejected == true_labels)[3000:].mean() > 0.985


@pytest.mark.parametrize("poor", [[], [True] * 9, [False] * 9, [True, False] * 5])
def test_learns_no_rules_from_constant_features(poor):
    assert (
        run_sequential_covering(
            pd.DataFrame({"poor": pd.Series(poor, dtype=bool), "a": 1.0}), 1, 0.8
        )
        == []
    )


def test_rejected_by_reports_first_matching_rule(documents):
    rules = [
        Rule((Condition("digit_share", True, 0.5),)),
        Rule((Condition("word_length", False, 2),)),
    ]
    texts = [
        "1 2",
        " ".join("0123456789"),
        " ".join("abcdefghij"),
        generate_prose(1, 20),
    ]
    reasons = [
        row.rejected_by
        for row in with_quality_verdicts(documents(enumerate(texts)), rules).collect()
    ]
    assert reasons == ["too few words", "digit_share > 0.5", "word_length <= 2", None]


def test_learned_rules_generalise_to_held_out_documents(spark, medium_data):
    docs_df, labels_df = (
        read_text_dataset(spark, medium_data, name) for name in ("documents", "labels")
    )
    verdicts_df = with_quality_verdicts(
        docs_df,
        learn_rules(docs_df, labels_df.where("doc_id % 3 > 0"), max_examples=250),
    )
    held_out_df = (
        verdicts_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .where("not base_failed")
        .select("kept", "quality")
    )
    confusion_matrix = Counter(map(tuple, held_out_df.collect()))
    assert confusion_matrix[False, 0] > 5
    assert confusion_matrix[True, 0] + confusion_matrix[False, 1] <= 1


def test_learned_word_repetition_rule_keeps_long_clean_texts(documents, frame):
    clean = [generate_prose(seed, 20 + seed) for seed in range(20)]
    repetitive = [
        " ".join(f"{word} {word}" for word in generate_prose(seed, seed // 2).split())
        for seed in range(20, 40)
    ]
    docs_df = documents(enumerate([*clean, *repetitive, generate_prose(0, 50_000)]))
    rules = learn_rules(
        docs_df,
        frame(
            [(doc_id, int(doc_id < 20)) for doc_id in range(40)],
            "doc_id long, quality int",
        ),
    )
    assert [row.kept for row in with_quality_verdicts(docs_df, rules).collect()] == [
        True
    ] * 20 + [False] * 20 + [True]


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((20, 3))
    features = FourierFeatureMap(
        rng.standard_normal((3, 20_000)), rng.uniform(0, 2 * np.pi, 20_000)
    )(pa.array(points.tolist()))
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2), abs=0.04
    )


def test_isotonic_regression_pools_by_weight():
    fitted = pool_adjacent_violators(
        np.array([0.1, 0.6, 0.8, 0.1, 0.9, 0.9]), np.array([1, 1, 1, 2, 1, 5])
    )
    assert fitted == pytest.approx([0.1, 0.4, 0.4, 0.4, 0.9, 0.9])


def test_scores_held_out_documents_accurately_without_label_leakage(
    spark, text_data, medium_data
):
    labels = dict(read_dataset_columns(medium_data, "labels", "doc_id", "quality"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in labels.items()
    ]
    data_dir = text_data(
        documents=read_dataset_columns(medium_data, "documents", "doc_id", "text"),
        labels=flipped_labels,
    )
    rows = [
        row
        for row in queries.quality_scores(spark, data_dir).collect()
        if row.doc_id in labels and row.held_out
    ]
    assert {row.doc_id for row in rows} == held_out_ids
    assert np.mean([row.predicted == labels[row.doc_id] for row in rows]) >= 0.97
    assert np.mean([(row.score - labels[row.doc_id]) ** 2 for row in rows]) < 0.02


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1), (3, None), (None, 0), (4, 7)], 1.0), ([(1, 1), (1, 0)], 0.0)],
)
def test_scores_edge_case_texts_with_few_or_no_labels(spark, text_data, labels, score):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    actual = queries.quality_scores(
        spark, text_data(documents=rows, labels=labels)
    ).collect()
    assert [(row.score, row.predicted) for row in actual] == [
        (score, score >= 0.3)
    ] * len(rows)
