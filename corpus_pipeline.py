"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes the session, the previous stage's output and the data directory, from which it may read ``labels`` or
``benchmark``. Every stage except the last preserves the input columns.
"""

import argparse
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnbook.llm.datasets import read_text_dataset
from kilnbook.llm.decontamination import with_benchmark_matches
from kilnbook.llm.near_duplicates import deduplicate_documents
from kilnbook.llm.piece_model import load_piece_model
from kilnbook.llm.pieces import with_piece_ids
from kilnbook.llm.quality_rules import learn_rules, with_quality_verdicts
from kilnbook.llm.sanitisation import with_sanitised_text
from kilnbook.session import build_session, stored


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the fixed quality rules and those learned from ``labels``, dropping null and empty texts."""
    rules = learn_rules(docs, read_text_dataset(spark, sf_dir, "labels"))
    return _unpack_columns(
        with_quality_verdicts(_pack_columns(docs), rules).filter("kept"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles, keeping the smallest id per group.

    Texts that are null or have no words never match and are kept. Exact duplicate rows are reduced to one.
    """
    return deduplicate_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    matched_df = with_benchmark_matches(
        _pack_columns(docs), read_text_dataset(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(matched_df.filter(~F.col("contaminated")), docs)


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal data and the terms that reveal it. No rows are dropped, and null texts stay null."""
    is_redacted = F.size("spans") > 0
    n_chars = F.when(is_redacted, F.length("sanitised")).otherwise(
        F.col("others.n_chars")
    )
    return _unpack_columns(
        with_sanitised_text(_pack_columns(docs)),
        docs,
        text=F.col("sanitised"),
        n_chars=n_chars,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the SentencePiece ``ids`` and ``n_tokens`` for each row. Null and empty texts have no ids."""
    encoded_df = with_piece_ids(docs.select("doc_id", "text"), load_piece_model(spark))
    return encoded_df.select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", sanitise),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the token ids."""
    *_, (_, encoded_df) = run_stages(spark, sf_dir)
    return encoded_df


def run_stages(spark: SparkSession, sf_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """Yield each stage's name and output, materialised as Parquet in the shared directory."""
    docs = read_text_dataset(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
        yield name, docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a folder of documents into token ids, and print how many documents each stage keeps."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token ids as Parquet"
    )
    options = parser.parse_args(arguments)
    for name, result_df in run_stages(
        SparkSession.getActiveSession() or build_session(), options.data
    ):
        print(f"{name}: {result_df.count()}", flush=True)
    result_df.write.parquet(options.output)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack every column except ``text`` into a struct so that operator outputs cannot overwrite them."""
    passthrough_cols = [
        docs[f"`{name.replace('`', '``')}`"] for name in docs.columns if name != "text"
    ]
    return docs.select("doc_id", "text", F.struct(*passthrough_cols).alias("others"))


def _unpack_columns(
    packed_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns of ``docs`` from ``packed_df``, applying any ``overrides``."""
    overrides = {"text": F.col("text")} | overrides
    return packed_df.select(
        [
            overrides.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


if __name__ == "__main__":
    main()
