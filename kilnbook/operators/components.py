"""Connected components by iterative per-partition graph contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnbook.session import stored

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the connected component ``label`` of each ``node`` in ``edges`` (columns ``a`` and ``b``).

    Each task contracts a bounded partition of the edges. Every node is then assigned one of its candidate labels,
    and edges between different labels form the next, smaller graph. Labels have random priorities, so even a long
    path shrinks by a constant factor per iteration. Edges are hash-partitioned on both endpoints to avoid skew
    from high-degree nodes. ``edges`` is read several times.
    """
    label_maps = []
    while num_partitions := math.ceil(edges.count() / links_per_task):
        partition_id = F.pmod(F.xxhash64("a", "b"), F.lit(num_partitions))
        partitioned_df = edges.select("a", "b").repartitionById(
            num_partitions, partition_id.cast("int")
        )
        candidates = partitioned_df.mapInArrow(
            partial(_contract_partition, seed=len(label_maps)),
            "node long, label long, draw long",
        )
        label_maps.append(
            stored(
                candidates.groupBy("node").agg(F.min_by("label", "draw").alias("label"))
            )
        )
        if num_partitions == 1:
            break
        contracted_df = relabel_nodes(
            relabel_nodes(edges, "a", label_maps[-1]), "b", label_maps[-1]
        ).where("a != b")
        edges = stored(
            contracted_df.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )

    labels = (
        label_maps.pop()
        if label_maps
        else edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    )
    while label_maps:
        labels = stored(relabel_nodes(label_maps.pop(), "label", labels))
    return labels


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their labels. Unlabelled nodes keep their id."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("label").alias("new_label")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("new_label", column))
        .drop("new_label")
    )


def _contract_partition(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield a candidate label per node: the node with the lowest seeded hash in its partition-local component."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes = hash_array(hash_array(endpoints) + np.uint64(seed)).view(np.int64)
    unique_hashes, first_indices, ranks = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    a, b = ranks.reshape(2, -1)
    root = np.arange(len(unique_hashes))
    while (a != b).any():
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
    yield pa.record_batch(
        {
            "node": endpoints[first_indices],
            "label": endpoints[first_indices][root],
            "draw": unique_hashes[root],
        }
    )
