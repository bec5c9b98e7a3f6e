"""Distributed connected components, using alternating large-star and small-star steps.

An edge is a row (node, parent) with ``parent < node``. Each step preserves connectivity and points
edges at smaller nodes, until every component is a star rooted at its smallest node.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.tasks import Batches, map_groups
from millrace.operators.skew import salted_join
from millrace.sources.scratch import materialize, staging

EDGE_SCHEMA = "node long, parent long"


def find_connected_components(edges: DataFrame, node_count: int) -> DataFrame:
    """Return (node, parent) for each non-root node, where parent is its component's smallest node."""
    with staging("components") as stage:
        edges = stage(_small_star(edges, node_count))
        while not _is_star_forest(edges):
            edges = stage(_small_star(_large_star(edges), node_count))
        return materialize(edges, "components")


def build_local_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a star forest that links each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    has_parent = parent != np.arange(len(nodes))
    return nodes[has_parent], nodes[parent[has_parent]]


def _small_star(edges: DataFrame, node_count: int) -> DataFrame:
    """Link each node and all its parents to the smallest node reachable within the task's edges."""

    def reduce_to_stars(local_edges: pa.Table) -> Batches:
        stars = build_local_stars(
            local_edges["node"].to_numpy(), local_edges["parent"].to_numpy()
        )
        yield pa.record_batch(list(stars), ["node", "parent"])

    return map_groups(edges, ["node"], reduce_to_stars, EDGE_SCHEMA, node_count)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("above")
    )
    joined = salted_join(edges, grandparents, ["parent"], "left")
    return joined.select("node", F.coalesce("above", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("n")
    )
    return not degrees.filter((F.col("has_parent") == 1) & (F.col("n") > 1)).count()
