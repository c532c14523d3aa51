import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from kilnbook.llm import latent_space, queries
from kilnbook.llm.datasets import read_text_dataset
from kilnbook.llm.language_models import train_word_model
from kilnbook.llm.likelihood import with_likelihoods
from kilnbook.llm.near_duplicates import with_duplicate_groups
from kilnbook.llm.piece_model import DEFAULT_MODEL
from kilnbook.llm.quality_classifier import fit_quality_model, with_quality_scores
from kilnbook.llm.repeats import with_repeats_removed
from kilnbook.llm.text_statistics import with_statistics
from tests.llm.prose import EDGE_CASE_TEXTS, replace_random_words, generate_prose

CONFLICTING_COLUMNS = [
    "_work",
    "_once",
    "_row",
    "_found",
    "key",
    "size",
    "KEPT",
    "spans",
    "matches",
    "others",
    "quality",
    "score",
    "a.b",
]


def with_conflicting_columns(docs):
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def test_pipeline_applies_every_stage(spark, text_data):
    clean_docs = {doc_id: generate_prose(doc_id, 200) for doc_id in range(40)}
    benchmark_item = generate_prose(100, 40)
    low_quality_docs = {
        doc_id: generate_prose(doc_id, 200).replace(" ", "### ")
        for doc_id in range(40, 55)
    }
    # The email address is synthetic test data.
    injected_docs = {
        60: clean_docs[1],
        61: replace_random_words(clean_docs[2], 0, 1),
        62: f"{generate_prose(62, 90)} {benchmark_item}",
        63: f"{generate_prose(63, 90)} ann@mail.example",
    }
    labels = [(doc_id, int(doc_id in clean_docs)) for doc_id in range(20, 50)]
    rows = [
        *(clean_docs | low_quality_docs | injected_docs).items(),
        (3, clean_docs[3]),
        (70, None),
        (71, ""),
    ]
    result = corpus_pipeline.run(
        spark, text_data(documents=rows, labels=labels, benchmark=[(1, benchmark_item)])
    )
    tokenizer = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    decoded = sorted(
        (row.doc_id, tokenizer.decode(row.ids)) for row in result.collect()
    )
    assert decoded == [*clean_docs.items(), (63, f"{generate_prose(63, 90)} [EMAIL]")]


def test_cli_writes_token_ids_and_reports_stage_counts(spark, text_data, work, capsys):
    benchmark_item = generate_prose(100, 40)
    texts = [
        generate_prose(1, 80),
        generate_prose(2, 80),
        generate_prose(2, 80),
        f"{generate_prose(3, 80)} {benchmark_item}",
        "too short",
    ]
    data_dir = text_data(documents=enumerate(texts), benchmark=[(1, benchmark_item)])
    corpus_pipeline.main(["--data", data_dir, "--output", f"{work}/ids"])
    expected_lines = [
        f"{name}: {row_count}"
        for (name, _), row_count in zip(corpus_pipeline.STAGES, (4, 3, 2, 2, 2))
    ]
    assert capsys.readouterr().out.splitlines() == expected_lines
    assert sorted(
        row.doc_id for row in spark.read.parquet(f"{work}/ids").collect()
    ) == [0, 1]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, text_data, name, stage
):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, generate_prose(1, 50))] * 2]
    data_dir = text_data(documents=rows)
    docs = with_conflicting_columns(read_text_dataset(spark, data_dir, "documents"))
    input_rows = docs.collect()
    result = stage(spark, docs, data_dir)
    if name == "sentencepiece":
        assert Counter(
            (row.doc_id, row.n_tokens > 0) for row in result.collect()
        ) == Counter((doc_id, bool(text)) for doc_id, text in rows)
    else:
        assert result.dtypes == docs.dtypes
        assert Counter(result.collect()) == Counter(
            {"quality_rules": input_rows[-2:], "near_duplicates": input_rows[:-1]}.get(
                name, input_rows
            )
        )


def test_operators_overwrite_only_their_output_columns(documents, frame):
    docs = with_conflicting_columns(documents([(1, generate_prose(1, 50))]))
    statistics = with_statistics(docs)
    model = fit_quality_model(statistics, frame([(1, 1)], "doc_id long, quality int"))
    for result, overwritten_column in [
        (with_quality_scores(statistics, model), "score"),
        (with_duplicate_groups(docs), "KEPT"),
        (with_repeats_removed(docs), None),
        (with_likelihoods(docs, {"size": train_word_model(docs)}), "size"),
    ]:
        (row,) = result.collect()
        assert [
            name for name in CONFLICTING_COLUMNS if row.asDict().get(name) != name
        ] == [overwritten_column] * bool(overwritten_column)


@pytest.mark.parametrize(
    "query",
    [
        queries.encoded_documents,
        queries.archived_pages,
        queries.url_verdicts,
        queries.personal_data,
        queries.duplicate_groups,
        queries.benchmark_leaks,
        queries.quality_verdicts,
        queries.removed_repeats,
        queries.text_likelihoods,
        queries.quality_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, text_data, query):
    assert query(spark, text_data()).collect() == []


def test_decontamination_fits_latent_space_on_all_documents(
    spark, text_data, monkeypatch
):
    benchmark_item = generate_prose(1000, 40)
    texts = [generate_prose(seed, 2000) for seed in range(300)]
    data_dir = text_data(
        documents=enumerate([f"{texts[0]} {benchmark_item}", *texts[1:]]),
        benchmark=[(1, benchmark_item)],
    )
    original_gram_product = latent_space._gram_product
    rows_per_pass = []

    def gram_product_spy(df, *args):
        rows_per_pass.append(df.count())
        return original_gram_product(df, *args)

    monkeypatch.setattr(latent_space, "_gram_product", gram_product_spy)
    decontaminated = corpus_pipeline.drop_benchmark_leaks(
        spark, read_text_dataset(spark, data_dir, "documents"), data_dir
    )
    assert sorted(
        row.doc_id for row in decontaminated.select("doc_id").collect()
    ) == list(range(1, len(texts)))
    assert rows_per_pass == [len(texts) + 1] * latent_space.POWER_ITERATIONS
