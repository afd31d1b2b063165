"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from liftledger.scaling import salted_join, written_copy

# Contract the graph to at most this many edges, then run union-find in a single task.
TASK_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID reachable from it.

    Only nodes with an edge (``a``, ``b``) to a different node are returned. Each iteration merges
    every node into the neighbour with the smallest hash, itself included. This shrinks any graph
    by a constant factor on average, so long chains and large stars both converge in a logarithmic
    number of iterations.
    """
    return _contract_components(edges, step=0)


def _contract_components(edges: DataFrame, step: int) -> DataFrame:
    edges = written_copy(edges.filter("a != b"))
    if edges.count() <= TASK_EDGES:
        return written_copy(
            edges.coalesce(1).mapInArrow(_union_find, "node long, component long")
        )

    adjacency = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    hub = min_by("neighbour", xxhash64(lit(step), "neighbour"))
    hubs = written_copy(adjacency.groupBy("node").agg(hub.alias("hub")))
    for endpoint in ("a", "b"):
        joined = salted_join(
            edges, hubs.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges = written_copy(joined.drop(endpoint).withColumnRenamed("hub", endpoint))
    contracted = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()

    hub_components = _contract_components(contracted, step + 1).toDF("hub", "group")
    grouped = salted_join(hubs, hub_components, ["hub"], "left")
    grouped = written_copy(
        grouped.select("node", coalesce("group", "hub").alias("group"))
    )
    component_ids = grouped.groupBy("group").agg(F.min("node").alias("component"))
    return written_copy(
        salted_join(grouped, component_ids, ["group"], "inner").drop("group")
    )


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorised union-find, linking each edge's larger root to the smaller until converged."""
    pairs = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not pairs:
        return
    nodes, endpoints = np.unique(np.hstack(pairs).ravel(), return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
