"""Near-duplicate detection using MinHash LSH with tensored banding, verified by exact Jaccard similarity.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that share two half-keys hash to the same bucket in that pair's LSH table.
3. Large duplicate groups and common passages skew some buckets. Their members are re-bucketed by their rarest
   shingles instead. This is prefix filtering, as used in similarity joins, and misses no matches among them.
4. Members are compared with their buckets' pivots: the best pivot first, then progressively more. Pairs that are
   already connected or cannot reach the threshold are skipped. A duplicate group therefore costs about one
   comparison per member, and no bucket is truncated or collected into a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnbook.llm import minhash
from kilnbook.llm.frames import row_key, with_lookup_columns
from kilnbook.operators.components import connected_components, relabel_nodes
from kilnbook.operators.tuning import unique_column_name
from kilnbook.session import stored

LARGE_BUCKET_THRESHOLD = 8
PIVOT_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``shingle_words``-word shingles have at least ``percent``% Jaccard similarity.

    ``miss_chance`` bounds the probability that a pair exactly at the threshold shares no LSH bucket.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_chance: float = 1e-7

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and self.shingle_words > 0 and self.miss_chance > 0
        ):
            raise ValueError(
                f"{self} needs a percentage from 1 to 100 and positive values otherwise"
            )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with ``overlap`` common elements meet the Jaccard threshold."""
        return (100 + self.percent) * overlap.cast("long") >= self.percent * (
            size + other_size
        )


def with_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component) and ``kept``.

    The full text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width has one
    shingle; a null or blank text has none and matches nothing. ``kept`` is true when ``doc_id`` equals
    ``component_id``, so duplicate rows get the same value. A null id represents its group only if the group has no
    other id. Rows with the same id but different texts are separate documents.
    """

    def build_columns(row: Column) -> dict[str, Column]:
        component_id = row["leader"]["doc_id"]
        return {
            "n_shingles": row["size"],
            "component_id": component_id,
            "kept": F.col("doc_id").eqNullSafe(component_id),
        }

    return with_lookup_columns(
        docs, _find_group_representatives(docs, config), build_columns
    )


def deduplicate_documents(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`with_duplicate_groups` group, even if its representative row is duplicated."""
    key_col = unique_column_name(docs)
    representatives = (
        _find_group_representatives(docs, config)
        .filter("key = leader")
        .select(F.col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, row_key())
        .join(representatives, key_col, "semi")
        .dropDuplicates([key_col])
        .select(docs["*"])
    )


def _find_group_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row ``key`` with its shingle set ``size`` and the key of its group's representative (``leader``)."""
    n_half_keys = minhash.half_keys_needed(config.percent / 100, config.miss_chance)
    fingerprint = minhash.fingerprint("text", config.shingle_words, n_half_keys)
    fingerprints = stored(
        docs.select(row_key().alias("key"), fingerprint.alias("print")).select(
            "key", "print.*"
        )
    )
    nulls_last = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    by_digest = fingerprints.filter("size > 0").groupBy("digest", "size")
    distinct_sets = by_digest.agg(
        F.min(nulls_last).alias("first"), F.first("halves").alias("halves")
    )
    nodes = stored(distinct_sets.withColumn("node", F.monotonically_increasing_id()))

    labels = _label_components(docs, nodes, config)
    members = relabel_nodes(
        nodes.select("digest", "first", F.col("node").alias("group")), "group", labels
    )
    groups = stored(members.groupBy("group").agg(F.min("first")["key"].alias("leader")))
    assignments = fingerprints.select("key", "size", "digest").join(
        members.join(groups, "group"), "digest", "left"
    )
    return stored(
        assignments.select(
            "key", "size", F.coalesce("leader", "key").alias("leader")
        ).distinct()
    )


def _label_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return connected component labels for the nodes that have a verified match."""
    lsh_entries = _build_lsh_entries(nodes)
    skew_flags = lsh_entries.groupBy("node").agg(
        (F.max("members") > LARGE_BUCKET_THRESHOLD).alias("crowded")
    )
    candidate_nodes = stored(
        nodes.join(skew_flags, "node").select("first.key", "node", "size", "crowded")
    )
    # Use a shuffle hash join to stream the corpus; a sort-merge join would sort all of its texts first.
    texts = (
        docs.select(row_key().alias("key"), "text")
        .join(candidate_nodes.hint("shuffle_hash"), "key")
        .dropDuplicates(["key"])
    )
    shingle_sets = stored(
        texts.withColumn(
            "shingles", minhash.shingles("text", config.shingle_words)
        ).drop("key", "text")
    )

    small_buckets = lsh_entries.filter(F.col("members") <= LARGE_BUCKET_THRESHOLD).join(
        candidate_nodes.select("node", "crowded"), "node"
    )
    small_buckets = small_buckets.selectExpr(
        "bucket",
        "node",
        "size",
        "size as rest",
        "true as pivot",
        "crowded as met_elsewhere",
    )
    entries = stored(
        small_buckets.unionByName(
            _build_prefix_entries(shingle_sets.filter("crowded"), config)
        )
    )
    entries = _with_best_pivots(entries, config)

    candidates = entries.filter(
        _is_candidate_pair(F.struct("*"), F.col("best"), config)
    )
    best_pivots = candidates.groupBy("node").agg(F.max("best").alias("best"))
    edges = _verify_pairs(
        best_pivots.selectExpr("node as a", "best.node as b"), shingle_sets, config
    )
    labels = connected_components(edges)
    pivot_start = 0
    while True:
        entries = entries.filter(F.col("pivots") > pivot_start)
        if (
            entries.isEmpty()
            or (entries := _filter_unresolved_buckets(entries, labels)).isEmpty()
        ):
            return labels
        pivot_end = max(1, pivot_start) * PIVOT_GROWTH_FACTOR
        pairs = stored(
            _pairs_across_components(entries, pivot_start, pivot_end, config)
        )
        if (
            not pairs.isEmpty()
            and not (new_edges := _verify_pairs(pairs, shingle_sets, config)).isEmpty()
        ):
            edges = edges.union(new_edges)
            labels = connected_components(edges)
        pivot_start = pivot_end


def _build_lsh_entries(nodes: DataFrame) -> DataFrame:
    """Return the nodes in each ``bucket`` with multiple ``members``, ignoring half-keys unique to one node."""
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    singletons = (
        half_keys.groupBy("half")
        .agg(F.count("*").alias("n"), F.min("node").alias("node"))
        .filter("n = 1")
    )
    singletons_by_node = singletons.groupBy("node").agg(
        F.collect_list("half").alias("lonely")
    )
    shared_half_keys = F.array_except("halves", F.coalesce("lonely", F.array())).alias(
        "shared"
    )
    candidate_nodes = (
        nodes.join(singletons_by_node, "node", "left")
        .select("node", "size", shared_half_keys)
        .filter(F.size("shared") > 1)
    )
    entries = stored(
        candidate_nodes.select(
            "node",
            "size",
            F.explode(minhash.lsh_bucket_keys(F.col("shared"))).alias("bucket"),
        )
    )
    buckets = stored(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return stored(entries.join(buckets, "bucket"))


def _build_prefix_entries(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Apply prefix filtering: bucket each set by every shingle that could be the rarest it shares with a match.

    ``rest`` counts the set's shingles that are no rarer than the bucket's, an upper bound on such a pair's overlap.
    The smaller of two matching sets is always a ``pivot`` in that bucket.
    """
    postings = shingle_sets.select(
        "node", "size", F.explode("shingles").alias("bucket")
    )
    shared_shingles = stored(postings.groupBy("bucket").count().filter("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    ranked = postings.join(shared_shingles, "bucket").withColumn(
        "rest", F.row_number().over(frequency_window).cast("long")
    )
    max_overlap, size = F.col("rest"), F.col("size")
    flags = {
        "pivot": config.reached(max_overlap, size, size),
        "met_elsewhere": F.lit(False),
    }
    return (
        ranked.filter(config.reached(max_overlap, size, max_overlap))
        .withColumns(flags)
        .drop("count")
    )


def _with_best_pivots(entries: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add each bucket's pivot count (``pivots``) and ``best`` pivot, and drop entries that cannot match any pivot."""
    pivot_priority = F.struct(
        (F.col("rest") / F.col("size")).alias("share"),
        "node",
        "size",
        "rest",
        "met_elsewhere",
    )
    buckets = entries.filter("pivot").groupBy("bucket")
    bucket_stats = stored(
        buckets.agg(
            F.count("*").alias("pivots"),
            F.max(pivot_priority).alias("best"),
            F.min("size").alias("least"),
        )
    )
    can_match = config.reached(F.col("rest"), F.col("size"), F.col("least"))
    return stored(entries.join(bucket_stats, "bucket").filter(can_match).drop("least"))


def _is_candidate_pair(left: Column, right: Column, config: SimilarityConfig) -> Column:
    can_match = config.reached(
        F.least(left["rest"], right["rest"]), left["size"], right["size"]
    )
    return (
        can_match
        & (left["node"] != right["node"])
        & ~(left["met_elsewhere"] & right["met_elsewhere"])
    )


def _filter_unresolved_buckets(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep buckets that span multiple components, flagging entries in the best pivot's component as ``inside``."""
    labelled = relabel_nodes(
        entries.drop("inside").withColumn("group", F.col("node")), "group", labels
    )
    main_component = F.max(
        F.when(F.col("node") == F.col("best.node"), F.col("group"))
    ).alias("main")
    buckets = labelled.groupBy("bucket").agg(
        main_component, (F.min("group") < F.max("group")).alias("mixed")
    )
    unresolved = labelled.join(stored(buckets.filter("mixed").drop("mixed")), "bucket")
    return stored(
        unresolved.withColumn("inside", F.col("group") == F.col("main")).drop("main")
    )


def _pairs_across_components(
    entries: DataFrame, start: int, end: int, config: SimilarityConfig
) -> DataFrame:
    """Pair pivots whose hash slot is in ``[start, end)`` with bucket members from other components.

    ``inside`` is part of the join key, so members of a bucket's main component are never joined to each other.
    """
    slot = F.pmod(F.xxhash64("node"), F.col("pivots"))
    inside_keys = F.when(F.col("inside"), F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True))
    )
    entry = F.struct("node", "group", "size", "rest", "met_elsewhere")
    selected = entries.filter(F.col("pivot") & (slot >= start) & (slot < end))
    pivots = selected.select(
        "bucket", F.explode(inside_keys).alias("inside"), entry.alias("b")
    )
    pairs = entries.select("bucket", "inside", entry.alias("a")).join(
        pivots, ["bucket", "inside"]
    )
    candidates = pairs.filter(
        (F.col("a.group") != F.col("b.group"))
        & _is_candidate_pair(F.col("a"), F.col("b"), config)
    )
    return candidates.select(
        F.least("a.node", "b.node").alias("a"),
        F.greatest("a.node", "b.node").alias("b"),
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    for side in "ab":
        pairs = pairs.join(
            shingle_sets.selectExpr(
                f"node as {side}", f"size as size_{side}", f"shingles as set_{side}"
            ),
            side,
        )
    overlap = F.size(F.array_intersect("set_a", "set_b"))
    return stored(
        pairs.filter(config.reached(overlap, F.col("size_a"), F.col("size_b"))).select(
            "a", "b"
        )
    )
