"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.staging import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two long columns); a
    component is named by its least node.

    Alternates two steps that only ever point nodes to smaller ones: every node
    sends its larger neighbours to the least node that it knows, then its smaller
    ones. The number of rounds grows with the logarithm of the graph's size. Edges
    of a busy node are never gathered: its least neighbour is an aggregate.
    """
    edges = checkpointed(edges.toDF("a", "b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a > b").distinct())
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("to"))
        edges = both.join(least, "a").where("b > a").selectExpr("b AS a", "to AS b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("to"))
        moved = edges.join(least, "a").selectExpr("inline(array(struct(a, to AS b), struct(b AS a, to AS b)))")
        edges = checkpointed(moved.where("a > b").distinct())
    roots = edges.select("b").distinct().selectExpr("b AS node", "b AS component")
    return edges.selectExpr("a AS node", "b AS component").unionByName(roots)


def state(edges: DataFrame) -> tuple:
    """Changes whenever the set of edges does."""
    return tuple(edges.selectExpr("count(*)", "bit_xor(xxhash64(a, b))", "sum(CAST(b AS DECIMAL(38, 0)))").first())
