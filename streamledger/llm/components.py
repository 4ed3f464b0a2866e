"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.llm.common import gathered, written


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the smallest id reachable.

    Each round joins every node to the smallest of its neighbours, first
    among the larger ones and then among the smaller ones, until each
    component is a star around its smallest node. The number of rounds grows
    with the logarithm of the longest path. Minima are combined before the
    shuffle, so a node with very many neighbours is no burden. Self-links and
    repeated edges are allowed; rows with a null end are ignored. A small
    graph is worked on in one task.
    """
    tree = written(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        "components",
    )
    state, rows = None, tree.count()
    while True:
        tree = gathered(tree, rows)
        both = gathered(tree.union(tree.select("v", "u")), rows)
        nearest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        upper = (
            tree.select(F.col("v").alias("u"), F.col("u").alias("far"))
            .join(nearest, "u")
            .select(F.col("far").alias("u"), F.col("m").alias("v"))
            .union(nearest.where("u <> m"))
        )
        upper = gathered(upper, rows).distinct()
        lowest = upper.groupBy("u").agg(F.min("v").alias("m"))
        lower = (
            upper.join(lowest, "u")
            .where("v <> m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(lowest)
        )
        tree = written(gathered(lower, rows).distinct(), "components")
        last, state = state, tree.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if state == last:
            break
        rows = state[0]
    return tree.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        tree.select("v", "v").distinct()
    )
