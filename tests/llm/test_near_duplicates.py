import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kilnbook.llm import minhash, queries
from kilnbook.llm.near_duplicates import with_duplicate_groups, deduplicate_documents
from kilnbook.operators.components import connected_components
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    lower,
    generate_prose,
    read_dataset_columns,
    words,
)


def shingle_set(text):
    tokens = words(lower(text))
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def cluster_by_brute_force(texts, threshold_percent):
    shingles, labels = [shingle_set(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and 100 * overlap
            >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
            and labels[a] != labels[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def test_duplicate_groups_match_brute_force_clustering(spark, text_data, small_data):
    original = generate_prose(1, 150)
    omitted_original = generate_prose(2, 130)
    shared_prefix = generate_prose(3, 120)
    edit_chain = [generate_prose(4, 200)]
    for step in range(30):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(text for (text,) in read_dataset_columns(small_data, "documents", "text")),
        *(replace_random_words(original, seed, seed % 5) for seed in range(150)),
        *(replace_random_words(omitted_original, seed, 2) for seed in range(150)),
        *(
            f"{shared_prefix} {generate_prose(seed, 5 + seed % 40)}"
            for seed in range(100, 220)
        ),
        *(
            replace_random_words(generate_prose(seed // 2, 125), seed, seed % 2 * 2)
            for seed in range(1000, 1080)
        ),
        *edit_chain,
        *(generate_prose(5, length) for length in (104, 89, 75)),
        *(
            replace_random_words(generate_prose(6, 30_000), 0, n_edits)
            for n_edits in (0, 300)
        ),
        *("One two", "one\tTWO", "one two three", "É", "é"),
    ]
    random.Random(0).shuffle(texts)
    result = queries.duplicate_groups(spark, text_data(documents=enumerate(texts)))
    assert sorted(map(tuple, result.collect())) == cluster_by_brute_force(texts, 85)


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(documents):
    first, second, third = (generate_prose(seed, 100) for seed in range(3))
    rows = [
        (None, first),
        (5, first + " end"),
        (5, first + " end"),
        (5, second),
        (None, third),
        (8, ""),
        (9, ""),
    ]
    result = with_duplicate_groups(documents(rows)).select(
        "doc_id", "component_id", "kept"
    )
    expected = [
        (None, 5, False),
        *[(5, 5, True)] * 3,
        (None, None, True),
        (8, 8, True),
        (9, 9, True),
    ]
    assert Counter(map(tuple, result.collect())) == Counter(expected)
    assert Counter(
        map(tuple, deduplicate_documents(documents(rows)).collect())
    ) == Counter(rows[2:])


def test_half_key_collision_rate_matches_theory(documents):
    pairs = [
        (
            generate_prose(seed, 300),
            replace_random_words(generate_prose(seed, 300), seed, 6),
        )
        for seed in range(300)
    ]
    docs = documents(enumerate(text for pair in pairs for text in pair))
    half_keys = dict(
        docs.select("doc_id", minhash.fingerprint("text", 5, 20)["halves"]).collect()
    )
    n_collisions = sum(
        len({*half_keys[2 * i]} & {*half_keys[2 * i + 1]}) for i in range(len(pairs))
    )
    expected = sum(
        20
        * (len(shingle_set(a) & shingle_set(b)) / len(shingle_set(a) | shingle_set(b)))
        ** 3
        for a, b in pairs
    )
    assert n_collisions == pytest.approx(expected, rel=0.04)


def test_lsh_table_count_is_quadratic_in_minhash_count(spark):
    assert minhash.half_keys_needed(0.85, 1e-7) == 21
    keys = (
        spark.range(1)
        .select(minhash.lsh_bucket_keys(F.lit([1 << bit for bit in range(21)])))
        .first()[0]
    )
    assert len(set(keys)) == len(keys) == 210


def test_connected_components_merge_across_partitions(frame):
    path_edges = [(node, node + 1) for node in range(120)]
    star_edges = [(1000, node) for node in range(1001, 1080)]
    components = defaultdict(set)
    for row in connected_components(
        frame([*path_edges, *star_edges, (-1, -2)], "a long, b long"), links_per_task=50
    ).collect():
        components[row.label].add(row.node)
    assert sorted(components.values(), key=min) == [
        {-1, -2},
        set(range(121)),
        set(range(1000, 1080)),
    ]
