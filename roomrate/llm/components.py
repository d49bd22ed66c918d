"""Connected components of a link table by alternating large-star and small-star.

Every round rewires links towards the smallest neighbour with partial
aggregates and joins, so no component is ever gathered in one task. A long chain
takes a number of rounds that grows with the logarithm of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrate.session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    smaller = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that occurs in ``links`` (two id columns).

    ``component`` is the smallest node reachable. Links to itself and repeated
    links do no harm; rows with a null end are ignored. No links: no rows.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns[:2]
    edges = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .distinct().checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == seen:
            break
        seen = state
        edges = _small_star(_large_star(edges)).checkpoint()
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(edges.select("b", "b").distinct())
