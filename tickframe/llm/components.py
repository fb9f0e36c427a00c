"""Distributed connected components for graphs too large for one machine.

The algorithm alternates large-star and small-star steps (Kiveris et al., 2014). Each is a partial
aggregation followed by a join. The aggregate is checkpointed because adaptive query execution
cannot otherwise split the skewed join on high-degree nodes. Between steps, each task compacts its
local edges, which greatly reduces the number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, struct, when

from tickframe.operators.batches import as_numpy
from tickframe.workspace import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its connected component.

    Input edges must satisfy `node > root`. A component's root has no output row of its own.
    """

    def compact_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            (as_numpy(batch["node"]), as_numpy(batch["root"])) for batch in batches
        )
        return compact_edges(edge_batches, 2 * links_per_task)

    while True:
        edges = materialize(edges.distinct())
        n_partitions = max(1, -(-edges.count() // links_per_task))
        edges = materialize(
            edges.coalesce(n_partitions).mapInArrow(compact_partition, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def compact_edges(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]],
    max_edges: int = EDGES_PER_TASK,
) -> Iterator[pa.RecordBatch]:
    """Reduce the edge count while preserving connectivity, buffering about `max_edges` at once."""
    buffer, count = [], 0
    for batch in edge_batches:
        buffer.append(np.stack(batch))
        count += len(batch[0])
        if count >= max_edges:
            yield _build_star_edges(np.concatenate(buffer, axis=1))
            buffer, count = [], 0
    if count:
        yield _build_star_edges(np.concatenate(buffer, axis=1))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), _min_root())
    )
    return (
        degrees_df.filter((col("smallest") < col("node")) & (col("degree") > 1)).count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `root` with that node's own smallest root, if it has one."""
    min_roots_df = materialize(
        edges.groupBy(col("node").alias("lower")).agg(_min_root())
    )
    joined_df = edges.join(min_roots_df, col("root") == col("lower"), "left")
    return joined_df.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined_df = edges.join(materialize(edges.groupBy("node").agg(_min_root())), "node")
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined_df.select(new_node.alias("node"), col("smallest").alias("root"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("root").alias("node"), col("node").alias("root"))
    return edges.select(inline(array(struct("node", "root"), reversed_edge)))


def _min_root() -> Column:
    return F.min("root").alias("smallest")
