"""Latent semantic analysis of passages using hashed TF-IDF vectors and a distributed randomised SVD.

The SVD uses subspace iteration (Halko, Martinsson and Tropp 2011). The passage matrix A is never materialised: each
partition multiplies its passages by the current basis, and Spark sums the partial products.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnbook.llm.arrays import (
    TextBatch,
    run_start_mask,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)
from kilnbook.llm.tasks import batch_udf, split_into_batches, summed
from kilnbook.session import stored

N_FEATURES = 1 << 15
PADDING_FEATURE = N_FEATURES
STRIDE = 16
OVERSAMPLING = 10
POWER_ITERATIONS = 3
MIN_PASSAGES_PER_TASK = 8_000
MAX_PASSAGES_PER_TASK = 1_000_000
ROWS_PER_BATCH = 512
WHITENING_STRENGTH = 0.75

IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])


@dataclass(frozen=True)
class Passages:
    """A tokenised batch of texts, split into overlapping passages of two adjacent ``STRIDE``-word blocks.

    ``words`` holds the word hashes, ``offsets`` the text boundaries and ``blocks`` the feature indices. Passage ``i``
    starts at row ``block[i]`` of ``blocks``, which corresponds to word ``position[i]`` of text ``text[i]``.
    """

    words: np.ndarray
    offsets: np.ndarray
    blocks: np.ndarray
    block: np.ndarray
    text: np.ndarray
    position: np.ndarray

    @classmethod
    def of(cls, batch: pa.Array) -> Self:
        """Lowercase and tokenise texts, splitting on whitespace and on ASCII, Latin-1 and general punctuation."""
        texts = TextBatch.of(pc.utf8_lower(batch))
        word_mask = IS_WORD_BYTE[texts.data]
        latin1_starts = np.flatnonzero(texts.data == 0xC2)
        symbol_starts = np.flatnonzero(texts.data == 0xE2)
        word_mask[latin1_starts[:, None] + np.arange(2)] = False
        word_mask[
            symbol_starts[texts.data[symbol_starts + 1] <= 0x81][:, None] + np.arange(3)
        ] = False
        spans = texts.runs(word_mask)
        return cls.of_words(texts.hashes(spans), spans.offsets)

    @classmethod
    def of_words(cls, words: np.ndarray, offsets: np.ndarray) -> Self:
        """Build passages from word hashes and text offsets."""
        word_counts = np.diff(offsets)
        n_passages = np.maximum(-(-word_counts // STRIDE) - 1, word_counts > 0)
        block_offsets = counts_to_offsets(n_passages + (n_passages > 0))
        features = np.full(STRIDE * block_offsets[-1], PADDING_FEATURE, np.int32)
        features[concat_ranges(STRIDE * block_offsets[:-1], word_counts)] = (
            to_feature_indices(words)
        )
        return cls(
            words,
            offsets,
            features.reshape(-1, STRIDE),
            concat_ranges(block_offsets[:-1], n_passages),
            offsets_to_group_ids(counts_to_offsets(n_passages)),
            STRIDE * concat_ranges(0, n_passages),
        )

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last passage that contains each of the given positions in ``words``."""
        return (
            np.searchsorted(self.offsets[self.text] + self.position, positions, "right")
            - 1
        )


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: each feature's inverse document frequency (IDF) in nats and IDF-weighted latent vector."""

    idf: np.ndarray
    vectors: np.ndarray

    def embed(self, passages: Passages) -> Iterator[tuple[int, np.ndarray]]:
        """Yield L2-normalised passage embeddings in batches, each with the index of its first passage."""
        for start in range(0, len(passages.block), ROWS_PER_BATCH):
            block_idx = passages.block[start : start + ROWS_PER_BATCH]
            columns = passages.blocks[block_idx[0] : block_idx[-1] + 2].T
            block_sums = self.vectors.take(columns[0], axis=0)
            for column in columns[1:]:
                block_sums += self.vectors.take(column, axis=0)
            embeddings = (
                block_sums[block_idx - block_idx[0]]
                + block_sums[block_idx - block_idx[0] + 1]
            )
            yield start, embeddings / np.sqrt(
                np.maximum(np.einsum("ij,ij->i", embeddings, embeddings), 1e-20)
            )[:, None]

    def embed_all(self, passages: Passages) -> np.ndarray:
        """Return the embeddings from :meth:`embed` as a single matrix."""
        return np.vstack(
            [self.vectors[:0], *(embeddings for _, embeddings in self.embed(passages))]
        )

    def levelled(self) -> Self:
        """Return a copy with each word vector's norm rescaled towards its IDF weight, preserving its direction.

        SVD truncation shrinks the vectors of rare words the most, even though they are the most discriminative.
        Without rescaling, similarity on a large benchmark would be dominated by common words.
        """
        norms = np.linalg.norm(self.vectors, axis=1)
        return type(self)(
            self.idf,
            self.vectors
            * ((self.idf / np.maximum(norms, 1e-9)) ** WHITENING_STRENGTH)[:, None],
        )

    def random_words(
        self, rng: np.random.Generator, shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sample word hashes whose feature frequencies approximate those of the corpus."""
        frequencies = 1 / np.expm1(self.idf[:PADDING_FEATURE].astype(np.float64))
        return rng.choice(N_FEATURES, shape, p=frequencies / frequencies.sum()).astype(
            np.uint64
        )


def to_feature_indices(words: np.ndarray) -> np.ndarray:
    """Map word hashes to TF-IDF feature indices."""
    return (words % N_FEATURES).astype(np.int32)


def fit_latent_space(
    docs: DataFrame, queries: DataFrame, rank: int, fit_passages: int, seed: int = 0
) -> LatentSpace:
    """Fit a latent space for comparing passages from the ``text`` columns of ``docs`` and ``queries``.

    Document frequencies are counted over the blocks of all documents, and the SVD uses every passage of both inputs.
    The corpus is downweighted to the total weight of the queries, capped at ``fit_passages`` query passages, so the
    words that distinguish the queries are preserved at any corpus size. Texts are tokenised once; each SVD iteration
    reads the materialised features, which take two bytes per word.
    """
    text = F.make_valid_utf8("text")
    packed = batch_udf(_pack_blocks, "binary")(text).alias("blocks")
    corpus = stored(docs.select(packed))
    frequencies = summed(corpus, _accumulate_frequencies, (N_FEATURES + 1,))
    n_blocks = frequencies[PADDING_FEATURE]
    idf = np.log1p((n_blocks + 1) / (frequencies + 1)).astype(np.float32)
    idf[PADDING_FEATURE] = 0

    n_words = F.regexp_count(text, F.lit(r"\S+"))
    n_queries = queries.agg(F.sum(F.ceil(n_words / STRIDE))).first()[0] or 1
    corpus_weight = float(min(n_blocks, n_queries, fit_passages) / max(n_blocks, 1))
    query_weight = F.lit(1.0).alias("weight")
    combined = corpus.withColumn("weight", F.lit(corpus_weight)).union(
        stored(queries.select(packed, query_weight))
    )
    # Each task emits a full-size product matrix, so use only as many tasks as the core count or data size requires.
    n_passages = int(n_blocks + n_queries)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(n_cores, n_passages // MIN_PASSAGES_PER_TASK + 1),
        n_passages // MAX_PASSAGES_PER_TASK,
    )
    training_data = combined.coalesce(n_tasks)

    product = np.random.default_rng(seed).standard_normal(
        (N_FEATURES + 1, rank + OVERSAMPLING), np.float32
    )
    for _ in range(POWER_ITERATIONS):
        basis = _orthonormalise(product)
        product = _gram_product(training_data, idf, basis)
    eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
    top_components = np.argsort(-eigvals)[:rank]
    return LatentSpace(idf, idf[:, None] * (basis @ eigvecs[:, top_components]))


def _pack_blocks(texts: pa.Array) -> pa.Array:
    """Serialise each text's blocks as 16-bit feature indices."""
    passages = Passages.of(texts)
    n_passages = np.bincount(passages.text, minlength=len(texts))
    blocks = passages.blocks.astype(np.uint16)
    offsets = counts_to_offsets(n_passages + (n_passages > 0))
    return pa.array(
        [blocks[start:end].tobytes() for start, end in pairwise(offsets.tolist())],
        pa.binary(),
    )


def _unpack_blocks(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint16).reshape(-1, STRIDE)


def _sum_selected_rows(rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows selected by each column of ``indices``, using a dot product with a ones vector for speed."""
    terms = rows.take(indices, axis=0).reshape(len(indices), -1)
    sums = np.ones(len(indices), rows.dtype).dot(terms) if len(indices) > 1 else terms
    return sums.reshape(-1, rows.shape[1])


def _sum_block_vectors(vectors: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Sum the feature vectors of each block."""
    sums = np.empty((len(blocks), vectors.shape[1]), vectors.dtype)
    step = ROWS_PER_BATCH // STRIDE
    for start in range(0, len(blocks), step):
        sums[start : start + step] = _sum_selected_rows(
            vectors, blocks[start : start + step].T
        )
    return sums


def _accumulate_frequencies(total: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add the number of blocks containing each feature to ``total``. The padding slot holds the total block count."""
    for packed in split_into_batches(batch["blocks"]):
        blocks = np.sort(_unpack_blocks(packed).astype(np.int32), axis=1)
        is_run_start = run_start_mask(blocks.ravel())
        is_run_start[::STRIDE] = True
        total[:PADDING_FEATURE] += np.bincount(
            blocks.ravel()[is_run_start], minlength=N_FEATURES + 1
        )[:PADDING_FEATURE]
        total[PADDING_FEATURE] += len(blocks)


def _orthonormalise(columns: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, padded with zero columns if the input is rank-deficient."""
    eigvals, eigvecs = np.linalg.eigh((columns.T @ columns).astype(np.float64))
    above_tolerance = eigvals > 1e-6 * eigvals[-1]
    return columns @ (
        eigvecs * above_tolerance / np.sqrt(np.where(above_tolerance, eigvals, 1))
    ).astype(np.float32)


def _gram_product(texts: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where the rows of A are the weighted, L2-normalised TF-IDF passage vectors."""
    broadcast_basis = texts.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(idf[:, None] * basis)
    )

    def accumulate_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        text_weights = batch["weight"].to_numpy()
        for packed in split_into_batches(batch["blocks"]):
            _accumulate_gram_product(
                total, packed, text_weights[: len(packed)], idf, broadcast_basis.value
            )
            text_weights = text_weights[len(packed) :]

    product = idf[:, None] * summed(texts, accumulate_batch, basis.shape, np.float32)
    broadcast_basis.destroy()
    return product


def _accumulate_gram_product(
    total: np.ndarray,
    packed: pa.Array,
    weights: np.ndarray,
    idf: np.ndarray,
    vectors: np.ndarray,
) -> None:
    """Project each passage onto ``vectors`` and add the result to the row of ``total`` for each of its words.

    Both steps operate on blocks, so each word is processed once even though it belongs to two passages.
    """
    blocks = _unpack_blocks(packed)
    n_blocks = pc.binary_length(packed).to_numpy() // (STRIDE * blocks.itemsize)
    n_passages = np.maximum(n_blocks - 1, 0)
    if not n_passages.any():
        return
    start_blocks = concat_ranges(counts_to_offsets(n_blocks)[:-1], n_passages)
    scale = np.zeros((len(blocks) - 1, 1), np.float32)
    scale[start_blocks, 0] = np.repeat(weights, n_passages) / _squared_norms(
        blocks, start_blocks, idf
    )

    block_sums = _sum_block_vectors(vectors, blocks)
    projections = block_sums[:-1] + block_sums[1:]
    projections *= scale
    block_sums[0], block_sums[-1] = projections[0], projections[-1]
    np.add(projections[:-1], projections[1:], out=block_sums[1:-1])
    _scatter_add_to_features(total, blocks, block_sums)


def _squared_norms(
    blocks: np.ndarray, first: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return the squared L2 norms of the TF-IDF vectors of the passages starting at the block indices ``first``."""
    features = np.sort(
        np.hstack([blocks[first], blocks[first + 1]], dtype=np.int32), axis=1
    ).ravel()
    is_run_start = run_start_mask(features)
    is_run_start[:: 2 * STRIDE] = True
    starts = np.flatnonzero(is_run_start)
    tfidf = np.zeros((len(first), 2 * STRIDE), np.float32)
    tfidf.ravel()[starts] = np.diff(starts, append=len(features))
    tfidf *= idf.take(features).reshape(tfidf.shape)
    return np.einsum("ij,ij->i", tfidf, tfidf)


def _scatter_add_to_features(
    total: np.ndarray, blocks: np.ndarray, rows: np.ndarray
) -> None:
    """Add each block's row to ``total`` for each of its features. Features with equal counts are batched together."""
    block_idx = np.argsort(blocks.ravel(), kind="stable") // STRIDE
    counts = np.bincount(blocks.ravel())[:PADDING_FEATURE]
    starts = counts_to_offsets(counts)
    active_features = np.flatnonzero(counts)
    active_features = active_features[np.argsort(counts[active_features])]
    for group in np.split(
        active_features, np.flatnonzero(np.diff(counts[active_features])) + 1
    ):
        occurrence_idx = np.arange(counts[group[0]])[:, None]
        step = ROWS_PER_BATCH // (len(occurrence_idx) + 2) + 1
        for i in range(0, len(group), step):
            features = group[i : i + step]
            sums = _sum_selected_rows(
                rows, block_idx.take(starts[features] + occurrence_idx)
            )
            sums += total.take(features, axis=0)
            total[features] = sums
