"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packetflow.session import discard, new_run_folder, store

#: Up to so many nodes, a value for each is sent to all tasks; above, joins shuffle.
BROADCAST_NODES = 500_000


def _pairs(*pairs: tuple[str, str]) -> F.Column:
    """One row (a, b) for each of these pairs of columns."""
    return F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs)))


def connected_components(edges: DataFrame, run_folder: str | None = None, name: str = "components") -> DataFrame:
    """(node, root) for every node of the edges (a, b): the smallest node it can reach.

    Each step points all neighbours of a node at the smallest of them, first the larger
    neighbours, then the smaller ones, until every node is a root or knows only its root.
    A node's edges are only aggregated and joined, never gathered. Each step is stored as a
    table below ``name`` in the run folder and replaces the one before it; the caller may
    discard the last one once the result is used.
    """
    run_folder = run_folder or new_run_folder(edges.sparkSession, "components")

    def table(kind: str) -> str:
        return os.path.join(name, f"{kind}-{step}")

    step = 0
    edges = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), run_folder, table("edges"))
    while True:
        # A node with a smaller neighbour and any other one is not settled yet.
        nodes = store(edges.select(_pairs(("a", "b"), ("b", "a"))).groupBy(F.col("a").alias("node")).agg(
            F.least("node", F.min("b")).alias("root"), ((F.min("b") < F.col("node")) & (F.min("b") != F.max("b"))).alias("open")), run_folder, table("nodes"))
        count, unsettled = nodes.agg(F.count("*"), F.max("open")).first()
        if not unsettled:
            discard(nodes.sparkSession, run_folder, table("edges"))
            return nodes.select("node", "root")
        sent = F.broadcast if count <= BROADCAST_NODES else lambda rows: rows
        large = edges.join(sent(nodes.select(F.col("node").alias("b"), "root")), "b").select("a", F.col("root").alias("b"))
        small = large.join(sent(large.groupBy("a").agg(F.min("b").alias("least"))), "a")
        old = table("edges"), table("nodes")
        step += 1
        edges = store(small.select(_pairs(("a", "least"), ("b", "least"))).where("a != b").distinct(), run_folder, table("edges"))
        discard(edges.sparkSession, run_folder, *old)
