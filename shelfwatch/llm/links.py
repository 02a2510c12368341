"""Cluster near-duplicates from the links found by a similarity join, without materializing a row per link.

A cluster of g near-duplicates has O(g^2) links, so tasks count them locally and emit only a spanning forest.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.components import connected_components
from shelfwatch.llm.frames import stored

LINK_COUNTS_SCHEMA = "node bigint, leader bigint, n_links bigint"


class LinkCounter:
    """Link counts and union-find state for one tile's ``nodes``, each weighted by its number of exact ``copies``."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        self._nodes, self._copies = nodes, copies
        self._counts = np.zeros(len(nodes), np.int64)
        self._leaders = np.arange(len(nodes))

    def add(self, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray) -> None:
        """Add the links in a boolean adjacency matrix. ``rows`` and ``columns`` are indices into ``nodes``."""
        row_mask = adjacency.any(axis=1)
        column_mask = adjacency.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        adjacency = adjacency[row_mask][:, column_mask]
        self._counts[rows] += adjacency @ self._copies[columns]
        self._counts[columns] += self._copies[rows] @ adjacency
        while (
            adjacency := adjacency
            & (self._leaders[rows, None] != self._leaders[columns])
        ).any():
            row_mask = adjacency.any(axis=1)
            column_mask = adjacency.any(axis=0)
            self._unite(rows[row_mask], columns[adjacency.argmax(axis=1)[row_mask]])
            self._unite(
                columns[column_mask], rows[adjacency.argmax(axis=0)[column_mask]]
            )

    def batch(self) -> pa.RecordBatch:
        linked_indices = np.flatnonzero(self._counts)
        roots = self._nodes[self._leaders[linked_indices]]
        return pa.record_batch(
            {
                "node": self._nodes[linked_indices],
                "leader": roots,
                "n_links": self._counts[linked_indices],
            }
        )

    def _unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while ((a := self._leaders[a]) != (b := self._leaders[b])).any():
            np.minimum.at(self._leaders, np.maximum(a, b), np.minimum(a, b))
            while (
                (grandparents := self._leaders[self._leaders]) != self._leaders
            ).any():
                self._leaders = grandparents


def assign_components(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``is_first`` to a DataFrame of ``(node, copies, first_id)``.

    A node's exact duplicates count as links. ``component_id`` is the component's smallest ``first_id``, or null if
    all are null. Exactly one node per component has ``is_first`` set.
    """
    link_counts = stored(link_counts)
    roots = connected_components(link_counts.selectExpr("node AS a", "leader AS b"))
    representative = F.min(
        F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "node")
    ).alias("earliest")
    components = stored(nodes.join(roots, "node").groupBy("leader").agg(representative))
    totals = link_counts.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    linked_nodes = roots.join(components, "leader").join(totals, "node")
    return nodes.join(linked_nodes, "node", "left").select(
        *nodes.columns,
        (F.coalesce("n_others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("earliest.first_id", "first_id").alias("component_id"),
        (F.coalesce("earliest.node", "node") == F.col("node")).alias("is_first"),
    )
