"""Cluster near-duplicates with an LSH forest (Bawa, Condie and Ganesan 2005) over MinHash signatures.

Documents with identical shingle sets collapse into one *node*. Each tree sorts the nodes by its own
slice of the signature, the *path*. A node's bucket (``region``) is the shortest prefix of its path
shared by at most ``region_size`` nodes, so the depth is adaptive: shallow for sparse data, deep for
near-duplicates and boilerplate. A node's candidates are the other nodes in its bucket, plus the first
node of its longest oversized prefix, if any. Candidates are verified against the full shingle sets.

Splitting an oversized bucket can separate similar nodes. Nodes in such buckets therefore also go
through an exact similarity join with prefix filtering on their rarest shingles (Xiao et al. 2008),
restricted to pairs that are still in different components.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from apronworks.llm.arrays import to_binary_array, split_batches
from apronworks.llm.components import connected_components
from apronworks.llm.minhash import (
    SIGNATURE_DTYPE,
    PARITY_WORDS,
    compute_parity_bitmaps,
    build_shingle_sets,
    compute_signatures,
)
from apronworks.llm.work import (
    ROW_KEY,
    Materializer,
    with_join_hint,
    sanitized_text,
    row_key,
    stored,
    row_struct,
    workspace,
)


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at
    least ``percent`` percent. A pair with similarity ``s`` is missed only if it shares no prefix of
    ``min_depth`` hash values in any tree, with probability ``(1 - s ** min_depth) ** trees``: by
    default 3e-6 at 0.8 and 2e-8 at 0.85. ``max_depth``, ``region_size`` and ``task_links`` (the maximum
    number of edges per task) only affect performance.
    """

    percent: int = 80
    shingle_words: int = 5
    trees: int = 24
    min_depth: int = 4
    max_depth: int = 8
    region_size: int = 8
    task_links: int = 500_000
    seed: int = 0


def cluster_near_duplicates(
    documents: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    A cluster is a connected component of matches, identified by its smallest id. ``kept`` marks its
    representative. Null texts and texts without words match nothing. Null ids sort last, ties on id
    are broken by text hash, and duplicate rows get the same result. Empty input returns no rows.
    """
    return _assign_clusters(documents, config).drop(*ROW_KEY)


def drop_near_duplicates(
    documents: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from :func:`cluster_near_duplicates`."""
    representatives = _assign_clusters(documents, config).filter("kept")
    # Spark also applies this window limit before the shuffle, so a heavily duplicated row is not a hot key.
    row_number = F.row_number().over(Window.partitionBy(ROW_KEY).orderBy(ROW_KEY))
    deduplicated = (
        documents.select(*row_key(), row_struct(documents))
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return deduplicated.join(
        representatives.select(ROW_KEY).distinct(), ROW_KEY, "left_semi"
    ).select("row.*")


def _assign_clusters(documents: DataFrame, config: LSHForestConfig) -> DataFrame:
    texts = documents.select(col("doc_id").cast("long"), *row_key(), sanitized_text())
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)
    with workspace(documents.sparkSession, "near-duplicates") as materialize:
        sketches = materialize(_compute_sketches(texts, config))
        nodes = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min(sort_key).alias("best"), first("signature").alias("signature"))
            .withColumn("node", monotonically_increasing_id())
        )
        clustered = nodes.join(
            _find_components(texts, nodes, config, materialize), "node"
        )
        clustered = materialize(clustered.select("digest", "best", "component"))
        representatives = clustered.groupBy("component").agg(
            F.min("best").alias("winner")
        )
        representative_by_digest = (
            nodes.select("digest", "best")
            .join(
                clustered.join(representatives, "component").select("digest", "winner"),
                "digest",
                "left",
            )
            .select("digest", coalesce("winner", "best").alias("winner"))
        )
        # Materialize this side so Spark can split skewed join partitions when a text has many duplicates.
        members = sketches.join(materialize(representative_by_digest), "digest", "left")
        representative = coalesce("winner", sort_key)
        cluster_cols = [
            representative["doc_id"].alias("component_id"),
            (representative == sort_key).alias("kept"),
        ]
        return stored(members.select("doc_id", *ROW_KEY, "n_shingles", *cluster_cols))


def _find_components(
    texts: DataFrame,
    nodes: DataFrame,
    config: LSHForestConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return the ``component`` of every node with at least one edge.

    Candidates are verified in passes, cheapest first. Each pass skips pairs that are already
    connected, so a cluster of near-duplicates costs about one comparison per member.
    """
    buckets = _assign_lsh_buckets(nodes, config, materialize)
    candidates = materialize(_sorted_neighbour_pairs(buckets))
    node_keys = nodes.join(buckets, "node", "left_semi").select(
        "node", "best.id_key", "best.text_key"
    )
    shingle_sets = materialize(
        _build_shingle_sets(
            texts.join(with_join_hint(node_keys), ROW_KEY), config
        ).dropDuplicates(["node"])
    )
    overflow_nodes = buckets.filter("pivot IS NOT NULL").select("node").distinct()
    rare_shingles = materialize(
        _prefix_filter_shingles(
            shingle_sets.join(overflow_nodes, "node"), config.percent
        )
    )
    centres = rare_shingles.groupBy("shingle").agg(
        F.min(struct("position", "node", "size", "rest")).alias("centre")
    )
    centres = materialize(
        centres.select("shingle", "centre.node", "centre.size", "centre.rest")
    )

    edges = materialize(
        _verify_pairs(
            candidates.groupBy("b").agg(F.min("a").alias("a")),
            shingle_sets,
            config.percent,
        )
    )
    components = connected_components(edges, materialize, config.task_links)

    def verify_and_merge(pairs: DataFrame) -> None:
        nonlocal edges, components
        labelled_pairs = _with_component(
            _with_component(pairs, components, "a", "of_a"), components, "b", "of_b"
        )
        unconnected = materialize(
            labelled_pairs.filter("of_a != of_b").select("a", "b")
        )
        new_edges = (
            unconnected
            if unconnected.isEmpty()
            else materialize(_verify_pairs(unconnected, shingle_sets, config.percent))
        )
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            components = connected_components(edges, materialize, config.task_links)

    verify_and_merge(
        candidates.union(
            _join_on_shared_shingles(
                rare_shingles, centres, config.percent, expr("x.node != y.node")
            )
        ).distinct()
    )

    # If two unconnected nodes share a shingle, at least one is outside the component of that shingle's centre.
    postings = materialize(_with_component(rare_shingles, components))
    centre_components = _with_component(centres, components).select(
        "shingle", "component"
    )
    unmatched = materialize(
        postings.join(centre_components, ["shingle", "component"], "left_anti")
    )
    if not unmatched.isEmpty():
        join_inputs = (
            materialize(df.join(shingle_sets.select("node", "parity"), "node"))
            for df in (postings, unmatched)
        )
        candidate_filter = expr("x.component != y.component") & _passes_parity_filter(
            config.percent
        )
        verify_and_merge(
            _join_on_shared_shingles(
                *join_inputs, config.percent, candidate_filter
            ).distinct()
        )
    return components


def _compute_sketches(texts: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Compute each document's shingle count, shingle set digest and MinHash signature."""
    signature_length = config.trees * config.max_depth

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], config.shingle_words)
            signatures = compute_signatures(
                shingles, offsets, signature_length, config.seed
            )
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", *ROW_KEY)}
                | {
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_set)
                        for shingle_set in np.split(shingles, offsets[1:-1])
                    ],
                    "signature": to_binary_array(
                        signatures.ravel(), np.arange(len(offsets)) * signature_length
                    ),
                }
            )

    schema = "doc_id long, id_key long, text_key long, n_shingles long, digest binary, signature binary"
    return texts.mapInArrow(sketch_batches, schema)


def _build_shingle_sets(texts: DataFrame, config: LSHForestConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], config.shingle_words)
            shingle_lists = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": shingle_lists,
                    "parity": [*compute_parity_bitmaps(shingles, offsets)],
                }
            )

    return texts.select("node", "text").mapInArrow(
        shingle_batches, "node long, shingles array<long>, parity array<long>"
    )


def _assign_lsh_buckets(
    nodes: DataFrame, config: LSHForestConfig, materialize: Materializer
) -> DataFrame:
    """Return each node's bucket (``region``) and the ``pivot`` of its longest oversized prefix, per tree.

    ``region`` is null if the prefix is oversized at every depth, and ``pivot`` is null if it never is.
    Nodes with a unique prefix at ``min_depth``, the common case, have no row for that tree.
    """
    path_bytes = config.max_depth * SIGNATURE_DTYPE.itemsize

    def hash_prefix(depth: Column) -> Column:
        return xxhash64("tree", substring("path", 1, depth * SIGNATURE_DTYPE.itemsize))

    paths = array(
        *(
            substring("signature", 1 + tree * path_bytes, path_bytes)
            for tree in range(config.trees)
        )
    )
    entries = nodes.select("node", posexplode(paths).alias("tree", "path"))
    entries = entries.withColumn("root", hash_prefix(lit(config.min_depth)))
    is_oversized = col("count") > config.region_size
    depths = sequence(
        lit(config.min_depth),
        when(is_oversized, config.max_depth).otherwise(config.min_depth),
    )
    prefixes = materialize(
        entries.join(
            entries.groupBy("root").count().filter("count > 1").hint("rebalance"),
            "root",
        )
        .select("node", "tree", "path", explode(depths).alias("depth"))
        .withColumn("prefix", hash_prefix(col("depth")))
    )
    prefix_stats = materialize(
        prefixes.groupBy("prefix").agg(
            count("*").alias("count"), F.min("node").alias("first")
        )
    )
    return materialize(
        prefixes.join(prefix_stats, "prefix")
        .groupBy("node", "tree", "path")
        .agg(
            min_by("prefix", when(~is_oversized, col("depth"))).alias("region"),
            max_by("first", when(is_oversized, col("depth"))).alias("pivot"),
        )
    )


def _sorted_neighbour_pairs(buckets: DataFrame) -> DataFrame:
    """Pair each node with the preceding nodes in its sorted buckets, and with its pivots."""
    window = (
        Window.partitionBy("region")
        .orderBy("path", "node")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    neighbours = buckets.filter("region IS NOT NULL").withColumn(
        "others", collect_list("node").over(window)
    )
    pivots = buckets.filter("pivot != node").select("node", "pivot")
    pairs = neighbours.select("node", explode("others").alias("other")).union(pivots)
    return pairs.select(*_canonical_pair("node", "other")).distinct()


def _prefix_filter_shingles(
    shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Apply prefix filtering: keep shingles that could be the rarest one shared with a similar set.

    ``position`` is the number of rarer shingles in the set, and ``rest`` is the resulting upper bound on overlap.
    """
    postings = shingle_sets.select(
        "node",
        size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("count"), F.min("size").alias("smallest")
    )
    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    return (
        postings.join(shingle_stats.filter("count > 1").hint("rebalance"), "shingle")
        .withColumn("rest", max_overlap)
        .filter(100 * col("rest") >= threshold_percent * col("size"))
        .filter(
            _meets_jaccard_threshold(
                col("rest"), col("size"), col("smallest"), threshold_percent
            )
        )
        .select(
            "shingle",
            "node",
            "size",
            "rest",
            (col("size") - col("rest")).alias("position"),
        )
    )


def _join_on_shared_shingles(
    left: DataFrame, right: DataFrame, threshold_percent: int, condition: Column
) -> DataFrame:
    """Join ``x`` (left) to ``y`` (right) on shingle, keeping pairs that pass the positional filter and ``condition``."""
    positional_filter = _meets_jaccard_threshold(
        least("x.rest", "y.rest"), col("x.size"), col("y.size"), threshold_percent
    )
    joined = left.alias("x").join(right.alias("y"), "shingle")
    return joined.filter(positional_filter & condition).select(
        *_canonical_pair("x.node", "y.node")
    )


def _passes_parity_filter(threshold_percent: int) -> Column:
    """Build a predicate that prunes dissimilar ``x``/``y`` pairs inside the join, with no false negatives."""
    left_parity = col("x.parity")
    right_parity = col("y.parity")
    hamming_distance = sum(
        bit_count(left_parity[i].bitwiseXOR(right_parity[i]))
        for i in range(PARITY_WORDS)
    )
    return (100 + threshold_percent) * hamming_distance <= (100 - threshold_percent) * (
        col("x.size") + col("y.size")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    shingle_sets = shingle_sets.select("node", "shingles")
    joined = pairs.join(shingle_sets.toDF("b", "of_b"), "b").join(
        shingle_sets.toDF("a", "of_a"), "a"
    )
    sizes = (
        size(shingles).cast("long")
        for shingles in (array_intersect("of_a", "of_b"), "of_a", "of_b")
    )
    return joined.filter(_meets_jaccard_threshold(*sizes, threshold_percent)).select(
        "a", "b"
    )


def _meets_jaccard_threshold(
    overlap: Column, left_size: Column, right_size: Column, threshold_percent: int
) -> Column:
    return 100 * overlap >= threshold_percent * (left_size + right_size - overlap)


def _canonical_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        least(left_col, right_col).alias("a"),
        greatest(left_col, right_col).alias("b"),
    ]


def _with_component(
    df: DataFrame,
    components: DataFrame,
    node_col: str = "node",
    name: str = "component",
) -> DataFrame:
    return df.join(components.toDF(node_col, name), node_col, "left").withColumn(
        name, coalesce(name, node_col)
    )
