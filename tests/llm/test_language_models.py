import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kilnbook.llm import queries
from kilnbook.llm.language_models import train_ppm_model, train_word_model
from kilnbook.llm.likelihood import with_likelihoods
from tests.llm.prose import EDGE_CASE_TEXTS, lower, generate_prose, words


class ReferencePPM:
    """Pure-Python reference PPM model that uses dictionaries for counts and sets for symbol exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for contexts, byte in self.steps(text):
                for context in contexts:
                    self.followers[context][byte] += 1

    def steps(self, text):
        padded = b"\xff" * self.order + lower(text).encode() + b"\xff"
        for i in range(self.order, len(padded)):
            yield [
                padded[i - depth : i] for depth in range(self.order, -1, -1)
            ], padded[i]

    def chance(self, contexts, byte):
        probability, excluded = 1, set()
        for context in contexts:
            counts = {
                symbol: n
                for symbol, n in self.followers[context].items()
                if symbol not in excluded
            }
            if counts:
                probability *= counts.get(byte, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if byte in counts:
                return probability
            excluded |= counts.keys()
        return probability / (256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.chance(*step)) for step in self.steps(text))


def test_word_and_ppm_scores_match_reference_models(spark, text_data):
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *(generate_prose(seed, 40).title() + chr(200 + seed) for seed in range(60)),
        generate_prose(99, 20_000),
    ]
    docs = {**dict(enumerate(texts)), None: "Twice told"}
    rows = [*docs.items(), (None, "Twice told")]
    held_out = {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in docs
    }
    train_texts = [text for doc_id, text in rows if not held_out[doc_id]]
    counts = Counter(
        token for text in train_texts for token in [*words(lower(text)), None]
    )
    reference = ReferencePPM(train_texts, 4)

    result = queries.text_likelihoods(spark, text_data(documents=rows)).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in result:
        token_counts = [
            counts[token] for token in [*words(lower(docs[row.doc_id])), None]
        ]
        assert row[1:5] == (
            held_out[row.doc_id],
            len(token_counts),
            sum(n > 0 for n in token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((n + 1) / (counts.total() + len(counts) + 1))
                for n in token_counts
            )
        )
        assert row.score == pytest.approx(reference.score(docs[row.doc_id]))


@pytest.mark.parametrize(("order", "common_events"), [(0, 0), (6, 20)])
def test_scores_are_independent_of_broadcast_event_count(
    documents, order, common_events
):
    train_texts = [generate_prose(seed, 60) for seed in range(20)]
    texts = [generate_prose(0, 60), generate_prose(50, 60), "QXZ", None]
    model = train_ppm_model(documents(enumerate(train_texts)), order)
    reference = ReferencePPM(train_texts, order)
    result = (
        with_likelihoods(documents(enumerate(texts)), {"model": model}, common_events)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.model.log10_p for row in result] == pytest.approx(
        [reference.score(text) for text in texts]
    )
    assert result[0].model.n_known == result[0].model.n_events


def test_probabilities_sum_to_one_per_context(documents, frame):
    model = train_ppm_model(documents([(1, "abracadabra"), (2, "a cab")]), order=2)
    events = [
        (int.from_bytes(context) << 8 | byte,)
        for context in (b"ab", b"ra", b"za", b"zz")
        for byte in range(256)
    ]
    sums = (
        model.price(frame(events, "event long"))
        .groupBy(F.shiftright("event", 8))
        .agg(F.sum(10 ** F.col("log10_p")))
    )
    assert [total for _, total in sums.collect()] == pytest.approx([1] * 4)


def test_models_trained_on_empty_corpus(documents):
    models = {
        "words": train_word_model(documents([])),
        "bytes": train_ppm_model(documents([])),
    }
    row = with_likelihoods(documents([(1, "a b")]), models).first()
    assert row.words == (3, 0, 0.0)
    assert row.bytes == (4, 0, pytest.approx(-4 * math.log10(256)))
