"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.lineage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``, integers) that isn't its component's smallest.

    Each round points every node at its smallest lower neighbour, follows these
    pointers to their ends by doubling, and contracts the edges to the ends.
    Rounds grow with the logarithm of the graph's size; aggregates are combined
    before each shuffle, so a node with very many edges is one row per task.
    """
    roots = None
    edges = _contracted(edges)
    while not edges.isEmpty():
        steps = checkpointed(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")))
        while True:
            above = steps.select(F.col("node").alias("root"), F.col("root").alias("next"))
            further = steps.join(above, "root", "left")
            moved = further.where("next IS NOT NULL").limit(1)
            if moved.isEmpty():
                break
            steps = checkpointed(further.select("node", F.coalesce("next", "root").alias("root")))
        if roots is None:
            roots = steps
        else:
            above = steps.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = checkpointed(
                roots.join(above, "root", "left").select("node", F.coalesce("next", "root").alias("root")).unionByName(steps)
            )
        left = steps.select(F.col("node").alias("a"), F.col("root").alias("left"))
        right = steps.select(F.col("node").alias("b"), F.col("root").alias("right"))
        edges = _contracted(
            edges.join(left, "a", "left").join(right, "b", "left").select(F.coalesce("left", "a").alias("a"), F.coalesce("right", "b").alias("b"))
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots


def _contracted(edges: DataFrame) -> DataFrame:
    """Distinct edges between different nodes, from the larger to the smaller."""
    return checkpointed(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
