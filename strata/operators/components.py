"""Connected components of an undirected graph held as an edge DataFrame.

Alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014). Each step is one aggregate (the
smallest neighbour of every node, combined map-side) and one join; after each
round the edge set is checkpointed to cut the lineage. At the fixed point every
component is a star whose centre is its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("m")).withColumn("m", F.least("m", "src"))
    return (
        both.join(smallest, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from its larger to its smaller node.
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where(
        F.col("src") != F.col("dst"))
    smallest = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    to_min = oriented.join(smallest, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    centre = smallest.select(F.col("src"), F.col("m").alias("dst"))
    return to_min.unionByName(centre).where(F.col("src") != F.col("dst")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free hash sum of an edge set."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a column ``node``; without it, the result holds the nodes that have an edge.
    ``edges`` has ``src`` and ``dst`` of the same type (ordering defines "smallest"). Returns
    ``node`` and ``component``. Rounds go on until one changes nothing; their number grows with the
    logarithm of the longest path.
    """
    current = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint(eager=True)
    )
    before = _fingerprint(current)
    while True:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    # At the fixed point each non-centre node has exactly one edge, to its centre.
    centres = current.groupBy("src").agg(F.min("dst").alias("component")).withColumnRenamed("src", "node")
    if nodes is None:
        return centres.unionByName(current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
    return (
        nodes.select("node").distinct()
        .join(centres, "node", "left")
        .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
    )
