"""Queries that run each corpus operator on a full dataset from a data directory, with production parameters."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnbook.llm.datasets import read_text_dataset
from kilnbook.llm.decontamination import with_benchmark_matches
from kilnbook.llm.frames import text_or_empty
from kilnbook.llm.identifiers import IDENTIFIER_TYPES
from kilnbook.llm.language_models import train_ppm_model, train_word_model
from kilnbook.llm.likelihood import with_likelihoods
from kilnbook.llm.near_duplicates import SimilarityConfig, with_duplicate_groups
from kilnbook.llm.piece_model import load_piece_model
from kilnbook.llm.pieces import with_round_trip
from kilnbook.llm.quality_classifier import fit_quality_model, with_quality_scores
from kilnbook.llm.quality_rules import learn_rules, with_quality_verdicts
from kilnbook.llm.repeats import with_repeats_removed
from kilnbook.llm.sanitisation import with_sanitised_text
from kilnbook.llm.text_statistics import with_statistics
from kilnbook.llm.url_filter import build_rule_index, with_url_verdicts
from kilnbook.llm.web_archives import read_index, read_records, write_packages
from kilnbook.operators.tuning import repartition_small_input
from kilnbook.session import new_work_folder, stored

URL_RULES_SQL = """
    SELECT * FROM (VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    ) AS rules(host, path, verdict)
"""
MIN_GOOD_SCORE = 0.3


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document into SentencePiece ids and check that decoding them reproduces the text."""
    encoded = with_round_trip(_read_documents(spark, data_dir), load_piece_model(spark))
    round_trip = (F.col("decoded") == text_or_empty()).alias("round_trip")
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), round_trip)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as ZIP-packaged WARC files, then read them back and return each record's metadata."""
    packages = write_packages(
        read_text_dataset(spark, data_dir, "pages"), new_work_folder(spark)
    )
    records = read_records(read_index(packages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule; unmatched URLs are allowed."""
    index = build_rule_index(spark.sql(URL_RULES_SQL), new_work_folder(spark))
    verdicts = with_url_verdicts(
        read_text_dataset(spark, data_dir, "pages").select("page_id", "url"), index
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
    WITH parts AS (
        SELECT row_number() OVER () AS line, page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
    FROM parts p LEFT JOIN ({URL_RULES_SQL}) r
        ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY length(r.host || r.path) DESC) = 1
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a checksum of the identifier spans, and all sanitised spans."""
    kinds = [kind.name for kind in IDENTIFIER_TYPES]

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kind_names))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return with_sanitised_text(read_text_dataset(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, at 85 percent similarity of five-word shingles."""
    groups = with_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matching benchmark items and the largest fraction of any one item that it contains."""
    matched = with_benchmark_matches(
        _read_documents(spark, data_dir),
        read_text_dataset(spark, data_dir, "benchmark"),
    )
    overlap = F.coalesce(F.array_max("matches.overlap"), F.lit(0.0)).alias("overlap")
    return matched.select(
        "doc_id", "contaminated", F.col("matches.item_id").alias("item_ids"), overlap
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the fixed rules, then against a decision list learned from the labels."""
    docs = _read_documents(spark, data_dir)
    verdicts = with_quality_verdicts(
        docs, learn_rules(docs, read_text_dataset(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings; return each document's removal counts and a checksum of what remains."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return with_repeats_removed(_read_documents(spark, data_dir), length=200).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        F.aggregate(
            "removed",
            F.lit(0).cast("long"),
            lambda acc, run: acc + run["end"] - run["start"],
        ).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a PPM model and a word-count model, both trained with one of seven folds held out."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=7))
    train_docs = docs.filter(~F.col("held_out"))
    word_model = train_word_model(train_docs)
    return with_likelihoods(
        docs, {"words": word_model, "bytes": train_ppm_model(train_docs)}
    ).select(
        "doc_id",
        "held_out",
        F.col("words.n_events").alias("n_tokens"),
        "words.n_known",
        F.lit(word_model.total).cast("long").alias("train_tokens"),
        F.col("words.log10_p").alias("base_score"),
        F.col("bytes.log10_p").alias("score"),
        (-F.col("bytes.log10_p") / math.log10(2) / F.col("bytes.n_events")).alias(
            "bits_per_byte"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained with the labels of one of five folds held out."""
    held_out = _in_fold(0, of=5)
    statistics = stored(with_statistics(_read_documents(spark, data_dir)).drop("text"))
    model = fit_quality_model(
        statistics, read_text_dataset(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int")
    scored = with_quality_scores(statistics, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_text_dataset(spark, data_dir, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
