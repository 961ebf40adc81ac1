"""Connected components of an undirected graph, per partition key, with DataFrames.

Labels start as each vertex's smallest neighbour or own name.  In every
round a vertex takes the smallest of its own label, its label's label
(pointer jumping), its neighbours' labels, and the labels that reached the
vertices carrying its name.  The last rule moves a whole group at once when
one edge joins it to a group with a smaller name, so the rounds grow with
the logarithm of the longest chain: a chain of 100,000 vertices settles in
20 to 30.  At the fixed point every vertex carries the smallest vertex of
its component, however many rounds it takes.  Each round's labels are
materialised in a shared folder (see :func:`geotally.session.cut_lineage`)
so that the plan does not grow with the rounds and a lost executor only
repeats one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.session import cut_lineage


def connected_components(edges: DataFrame, keys: Sequence[str], src: str, dst: str) -> DataFrame:
    """``(keys..., vertex, component)`` for every vertex with at least one edge.

    ``component`` is the smallest vertex (in binary order) connected to it
    within the same ``keys``.  Edges are undirected; self-loops are ignored.
    """
    keys = list(keys)
    e = edges.select(*keys, F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = e.unionByName(e.select(*keys, F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = cut_lineage(both)
    labels = cut_lineage(
        both.groupBy(*keys, "a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "vertex")
    )
    while True:
        # Smallest label among the neighbours of each vertex.
        from_neighbours = (
            both.join(labels.withColumnRenamed("vertex", "b"), [*keys, "b"])
            .groupBy(*keys, "a")
            .agg(F.min("label").alias("low"))
            .withColumnRenamed("a", "vertex")
        )
        # It is offered to the vertex and to the vertex whose name it carries.
        met = labels.join(from_neighbours, [*keys, "vertex"])
        offers = (
            met.select(*keys, F.explode(F.array("vertex", "label")).alias("vertex"), "low")
            .groupBy(*keys, "vertex")
            .agg(F.min("low").alias("low"))
        )
        jumped = labels.join(
            labels.select(*keys, F.col("vertex").alias("label"), F.col("label").alias("j_label")), [*keys, "label"]
        )
        step = cut_lineage(
            jumped.join(offers, [*keys, "vertex"]).select(
                *keys, "vertex", F.col("label").alias("old"), F.least("label", "j_label", "low").alias("label")
            )
        )
        labels = step.drop("old")
        if step.where(F.col("label") != F.col("old")).isEmpty():
            return labels.withColumnRenamed("label", "component")
