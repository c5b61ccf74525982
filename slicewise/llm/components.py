"""Connected components over a distributed edge list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.sources.storage import materialize

EDGE_SCHEMA = "node bigint, parent bigint"
LINKS_IN_MEMORY = 1 << 19


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Connect each node directly to its component's smallest node using union-find. The result is sorted by node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def contract_edges(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edge arrays, each of shape ``(2, n)``, into fewer edges with the same connectivity.

    When the buffer is full, all edges except that of the largest node are flushed. If the stream is sorted by
    node, all edges of a node are therefore merged.
    """
    buffer = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for batch in edge_batches:
        buffer.append(batch)
        n_buffered += batch.shape[1]
        if n_buffered > LINKS_IN_MEMORY:
            star_edges = _build_star_edges(np.hstack(buffer))
            if 2 * star_edges.shape[1] > LINKS_IN_MEMORY:
                yield pa.record_batch(
                    list(star_edges[:, :-1]), names=["node", "parent"]
                )
                star_edges = star_edges[:, -1:]
            buffer = [star_edges]
            n_buffered = star_edges.shape[1]
    yield pa.record_batch(
        list(_build_star_edges(np.hstack(buffer))), names=["node", "parent"]
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n_links")
    )
    return degrees.filter("is_child = 1 AND n_links > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots themselves are omitted.

    Input edges must point from a ``node`` to a smaller ``parent``. Each iteration redirects every edge to its
    parent's smallest parent (pointer jumping) and then contracts the edges within each partition, so long chains
    shrink geometrically. The children of a high-degree parent are only co-located in a join whose skewed
    partitions Spark can split. Every iteration is materialized to shared storage.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        lookup = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        rewired = edges.join(lookup, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
        partitioned = rewired.repartition("node").sortWithinPartitions("node")
        edges = materialize(partitioned.mapInArrow(_contract_partition, EDGE_SCHEMA))
    return edges.withColumnRenamed("parent", "root")
