"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from apronworks.llm.work import Materializer


def connected_components(
    edges_df: DataFrame, materialize: Materializer, max_task_edges: int, level: int = 0
) -> DataFrame:
    """Label each ``node`` of a materialized edge list (``a``, ``b``) with its ``component``.

    A component is identified by one of its nodes. Each round contracts every node into its minimum-hash
    neighbour, which shrinks the graph by a constant factor regardless of topology
    (Łącki, Mirrokni and Włodarczyk 2018). High-degree nodes appear only in aggregations and
    joins that Spark can split. Once at most ``max_task_edges`` edges remain, a single task finishes.
    """
    if edges_df.count() <= max_task_edges:
        return materialize(
            edges_df.coalesce(1).mapInArrow(
                _label_components, "node long, component long"
            )
        )

    endpoints = ("a", "b")
    min_hash_endpoint = least(
        *(
            struct(xxhash64(lit(level), endpoint), col(endpoint).alias("end"))
            for endpoint in endpoints
        )
    )
    leaders_df = materialize(
        edges_df.select(
            explode(array(*endpoints)).alias("node"), min_hash_endpoint.alias("choice")
        )
        .groupBy("node")
        .agg(F.min("choice")["end"].alias("leader"))
    )
    leader_edges_df = (
        edges_df.join(leaders_df.toDF("a", "x"), "a")
        .join(leaders_df.toDF("b", "y"), "b")
        .filter("x != y")
    )
    contracted_df = leader_edges_df.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()
    components_df = connected_components(
        materialize(contracted_df), materialize, max_task_edges, level + 1
    ).toDF("leader", "component")
    labelled_df = leaders_df.join(components_df, "leader", "left")
    return materialize(
        labelled_df.select("node", coalesce("component", "leader").alias("component"))
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_batches:
        return
    nodes, edges = np.unique(np.concatenate(edge_batches), return_inverse=True)
    edges = edges.reshape(-1, 2)
    parents = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        edges = parents[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parents]})
