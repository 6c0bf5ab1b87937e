"""Connected components in a logarithmic number of rounds.

Each round rewires the graph with two star steps: first every node hands its larger
neighbours to the smallest node it sees, then its smaller ones. Paths shorten by a
constant factor per round, so a long chain takes a handful of rounds, and the loop
ends only when a round changes nothing. At that point every node points straight at
the smallest id of its component.

The smallest neighbour per node is a partial aggregate that is materialised before it
is joined back, so the planner can split the rows of a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.session import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Hand each node's larger neighbours to the smallest node it sees, itself included."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = saved(both.groupBy("node").agg(F.min("other").alias("least"))
                   .select("node", F.least("node", "least").alias("least")))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hand each node's smaller neighbours, and the node itself, to the smallest of them."""
    least = saved(links.groupBy("high").agg(F.min("low").alias("least")))
    rewired = (links.join(least, "high").where("low <> least")
               .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return rewired.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def component_roots(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, root)`` for every node of ``links``; ``root`` is its component's smallest node.

    Rows with a null end are ignored; a node linked only to itself is its own root.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where(
        "a is not null and b is not null")
    ends = saved(ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .distinct())
    state = ends.where("high <> low")
    seen = None
    while True:
        state = saved(_small_star(saved(_large_star(state))))
        # An order-free summary of the links; equal summaries mean nothing moved.
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")),
                        F.sum(F.col("low").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = state.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    alone = (ends.where("high = low").select(F.col("high").alias("node"), F.col("low").alias("root"))
             .join(state.select(F.col("high").alias("node"))
                   .unionByName(state.select(F.col("low").alias("node"))), "node", "left_anti"))
    return (state.select(F.col("high").alias("node"), F.col("low").alias("root"))
            .unionByName(roots).unionByName(alone))
