"""Connected components of a graph too large for one machine.

Alternating star contraction: every node hands its larger neighbours to its
smallest one, then its smaller neighbours, until each component is one star
around its smallest node. The neighbourhoods are only ever reduced to a minimum
and joined back, never gathered, so a node with a third of all links is no
larger a task than any other after Spark has split the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flumen.llm.common import checkpointed


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """One round over links (a, b) with a > b."""
    if larger:
        around = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    else:
        around = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = around.join(least, "u")
    if larger:
        moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    return moved.where("a > b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest reachable node for every linked node.

    ``links`` has one row per undirected link; rows with a null end, loops and
    repeats change nothing, and an empty table gives an empty result. Returns
    ``node`` and ``component``; a component's smallest node is included.
    """
    ends = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"), F.col(left).isNotNull().alias("x"), F.col(right).isNotNull().alias("y"))
    stars = checkpointed(ends.where("x and y and a > b").select("a", "b").distinct())
    before = _state(stars)
    while before[0]:
        stars = checkpointed(_contract(_contract(stars, larger=True), larger=False))
        now = _state(stars)
        if now == before:
            break
        before = now
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(stars.select("b", "b").distinct())
