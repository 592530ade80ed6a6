"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnilens.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``, long) with its component.

    Returns ``(node, root)``, one row per node that has an edge to another
    node; ``root`` is the smallest node of the component.  Each round points
    every node at its smallest neighbour, follows the pointers one step
    further, and replaces the edges by those between different groups.  Every
    node that is not the smallest of its neighbourhood disappears, so the
    number of rounds grows with the logarithm of the graph.  Neighbourhoods are
    reduced by ``min`` before they are shuffled; no component meets in one task.
    """
    edges = stored(
        edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
        "edges",
    )
    labels = None
    while not edges.isEmpty():
        down = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("up"))
        down = stored(down, "pointers")
        twice = down.select(F.col("node").alias("up"), F.col("up").alias("up2"))
        step = stored(
            down.join(twice, "up", "left").select("node", F.coalesce("up2", "up").alias("root")), "roots"
        )
        if labels is None:
            ends = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
            labels = ends.select("node", F.col("node").alias("root"))
        move = step.select(F.col("node").alias("root"), F.col("root").alias("to"))
        labels = stored(
            labels.join(move, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "labels"
        )
        a, b = (step.select(F.col("node").alias(c), F.col("root").alias(f"{c}2")) for c in "ab")
        edges = (
            edges.join(a, "a", "left")
            .join(b, "b", "left")
            .select(F.coalesce("a2", "a").alias("x"), F.coalesce("b2", "b").alias("y"))
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        edges = stored(edges, "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels
