"""Count-based language models backed by Spark DataFrames, so they scale with the training corpus.

A model converts a text into events, encoded as 64-bit integers, and assigns each a log probability. Both models
lowercase ASCII letters and append an end-of-text event, so a null or empty text consists of that event alone.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnbook.llm.arrays import TextBatch, pack_byte_windows, run_start_mask
from kilnbook.llm.tasks import split_into_batches
from kilnbook.session import stored

# This byte never occurs in UTF-8, so it is safe to use as padding before and after a text.
BOUNDARY_SYMBOL = 0xFF
N_SYMBOLS = 256
MAX_ORDER = 6
END_OF_TEXT_EVENT = 0
COUNT_BATCH_BYTES = 2 * 1024**2
MAX_COUNTS_IN_MEMORY = 2_000_000

EventExtractor = Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``events`` extracts the events from a batch of texts, along with each text's start offset. ``counts`` holds the
    training count ``n`` of each ``event``, and ``total`` is the sum of those counts. ``price`` scores a DataFrame of
    distinct events, including unseen ones, by adding the ``log10_p`` and ``known`` columns.
    """

    events: EventExtractor
    counts: DataFrame
    total: int
    price: Callable[[DataFrame], DataFrame]


def train_word_model(docs: DataFrame) -> LanguageModel:
    """Train a unigram baseline with add-one smoothing, (c + 1) / (N + V + 1). Words are keyed by 64-bit hash."""
    counts = _count_events(docs, _extract_word_events)
    total, vocab_size = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()

    def score_events(events: DataFrame) -> DataFrame:
        log10_p = F.log10((F.coalesce("n", F.lit(0)) + 1) / (total + vocab_size + 1))
        joined = events.join(counts, "event", "left")
        return joined.select(
            "event", log10_p.alias("log10_p"), F.col("n").isNotNull().alias("known")
        )

    return LanguageModel(_extract_word_events, counts, total, score_events)


def train_ppm_model(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Train a prediction by partial matching (PPM) model (Cleary and Witten 1984).

    Each byte is predicted from up to ``order`` preceding bytes, using Moffat's escape method C with symbol exclusion.
    In a context seen t times with d distinct next bytes, a byte seen c times has probability c / (t + d). The remaining
    mass escapes to the next shorter context, where bytes seen in the longer context are excluded. Escaping from the
    empty context falls back to a uniform distribution over the remaining bytes.

    The context trie is stored unpruned as a node table and an edge table. A node id packs the context bytes into an
    integer after a leading 1 bit; an edge id is its node id with one more byte appended.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    extract_events = partial(_extract_byte_events, order=order)
    counts = _count_events(docs, extract_events)
    paths = counts.select(
        F.posexplode(_path(F.col("event"), order)).alias("depth", "edge"), "n"
    )
    edges = stored(paths.groupBy("depth", "edge").agg(F.sum("n").alias("n")))

    top_bit = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * F.col("depth"))
    suffix_links = edges.withColumn("shorter", F.col("edge") % top_bit + top_bit)
    suffix_links = suffix_links.join(
        edges.selectExpr("edge as shorter", "n as n_shorter"), "shorter", "left"
    )
    nodes = stored(
        suffix_links.groupBy(F.shiftright("edge", 8).alias("node")).agg(
            F.sum("n").alias("total"),
            F.count("*").alias("kinds"),
            F.sum("n_shorter").alias("shadow"),
        )
    )
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return LanguageModel(
        extract_events,
        counts,
        total,
        partial(_score_ppm_events, nodes=nodes, edges=edges, order=order),
    )


def _score_ppm_events(
    events: DataFrame, nodes: DataFrame, edges: DataFrame, order: int
) -> DataFrame:
    """Score each event by backing off from its longest context to the first one in which its byte was seen.

    The bytes seen in a longer context are a subset of those seen in a shorter one. Exclusion after an escape therefore
    needs only the previous node's ``kinds`` (its number of distinct bytes) and ``shadow`` (their total count in the
    next shorter context).
    """
    path = _path(F.col("event"), order)
    leaf_edges = edges.filter(F.col("depth") == order).select(
        F.col("edge").alias("longest"), F.lit(True).alias("known")
    )
    flagged = (
        events.withColumn("longest", path[order])
        .join(leaf_edges, "longest", "left")
        .fillna(False, "known")
    )
    edge_ids = F.when(F.col("known"), F.array("longest")).otherwise(path)
    steps = flagged.select(
        "event", "known", F.explode(edge_ids).alias("edge")
    ).withColumn("node", F.shiftright("edge", 8))
    steps = (
        steps.join(nodes, "node", "left")
        .join(edges.drop("depth"), "edge", "left")
        .fillna(0)
    )
    step = F.struct("edge", "n", "total", "kinds", "shadow")
    backoff_paths = steps.groupBy("event", "known").agg(
        F.sort_array(F.collect_list(step), asc=False).alias("walk")
    )

    def make_state(
        p: Column, done: bool, n_distinct: Column, excluded_count: Column
    ) -> Column:
        return F.struct(
            p.alias("p"),
            F.lit(done).alias("done"),
            n_distinct.alias("kinds"),
            excluded_count.alias("shadow"),
        )

    def back_off(acc: Column, node: Column) -> Column:
        escape_count = node["kinds"] - acc["kinds"]
        denominator = node["total"] - acc["shadow"] + escape_count
        # No escape probability is needed if all possible bytes were seen in this context.
        denominator = F.when(
            node["kinds"] == N_SYMBOLS, denominator - escape_count
        ).otherwise(denominator)
        matched = make_state(
            acc["p"] * node["n"] / denominator, True, node["kinds"], node["shadow"]
        )
        escaped = make_state(
            acc["p"] * escape_count / denominator, False, node["kinds"], node["shadow"]
        )
        skipped = make_state(acc["p"], False, node["kinds"], node["shadow"])
        return (
            F.when(acc["done"], acc)
            .when(node["n"] > 0, matched)
            .when(escape_count > 0, escaped)
            .otherwise(skipped)
        )

    def to_log_prob(acc: Column) -> Column:
        return F.log10(
            F.when(acc["done"], acc["p"]).otherwise(
                acc["p"] / (N_SYMBOLS - acc["kinds"])
            )
        )

    zero = F.lit(0).cast("long")
    log10_p = F.aggregate(
        "walk", make_state(F.lit(1.0), False, zero, zero), back_off, to_log_prob
    )
    return backoff_paths.select("event", log10_p.alias("log10_p"), "known")


def _path(event: Column, order: int) -> Column:
    """Return the trie edge ids for an event's last byte, ordered from the empty context to the longest."""
    top_bits = (1 << 8 * (depth + 1) for depth in range(order + 1))
    return F.array(*(event % top_bit + top_bit for top_bit in top_bits))


def _extract_byte_events(texts: TextBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and end-of-text marker with its ``order`` preceding bytes. Return the events and text offsets."""
    pad_positions = np.repeat(texts.offsets, order + 1)
    padded = np.insert(texts.lower().data, pad_positions, BOUNDARY_SYMBOL)
    ngrams = pack_byte_windows(padded, ">u8") >> np.uint64(8 * (7 - order))
    is_event = np.ones(len(padded), bool)
    ends = texts.offsets[1:] + (order + 1) * np.arange(1, len(texts) + 1)
    is_event[ends[:, None] - np.arange(order)] = is_event[0] = is_event[
        ends[-1] + 1 :
    ] = False
    return ngrams[is_event].view(np.int64), texts.offsets + np.arange(len(texts) + 1)


def _extract_word_events(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    events = np.insert(
        texts.lower().hashes(words).view(np.int64), words.offsets[1:], END_OF_TEXT_EVENT
    )
    return events, words.offsets + np.arange(len(texts) + 1)


def _count_events(docs: DataFrame, events: EventExtractor) -> DataFrame:
    """Count events across all texts. Each task pre-aggregates within a fixed memory budget before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = empty = np.zeros(0, np.int64)
        for batch in batches:
            for chunk in split_into_batches(batch["text"], COUNT_BATCH_BYTES):
                chunk_keys, chunk_counts = np.unique(
                    events(TextBatch.of(chunk))[0], return_counts=True
                )
                keys = np.concatenate([keys, chunk_keys])
                counts = np.concatenate([counts, chunk_counts])
                sort_idx = np.argsort(keys, kind="stable")
                group_starts = np.flatnonzero(run_start_mask(keys[sort_idx]))
                keys = keys[sort_idx[group_starts]]
                counts = np.add.reduceat(counts[sort_idx], group_starts)
                if len(keys) >= MAX_COUNTS_IN_MEMORY:
                    yield pa.record_batch({"event": keys, "n": counts})
                    keys = counts = empty
        yield pa.record_batch({"event": keys, "n": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "event long, n long"
    )
    return stored(partial_counts.groupBy("event").agg(F.sum("n").alias("n")))
