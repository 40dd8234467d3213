"""Iterative graph jobs on edge DataFrames: connected components and breadth-first hops.

Both loops keep every intermediate on the cluster and cut the lineage at each
round with a reliable checkpoint, so a lost executor re-reads the last round
instead of replaying all of them.  Components use the alternating large-star /
small-star rounds (Kiveris et al., 2014), which converge in a logarithmic
number of rounds on paths and grids rather than one round per hop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both(e: DataFrame) -> DataFrame:
    return e.select("src", "dst").unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(e: DataFrame) -> DataFrame:
    d = _both(e)
    m = d.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    return (
        d.filter(F.col("dst") > F.col("src"))
        .join(m, "src")
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    d = _both(e).filter(F.col("dst") < F.col("src"))
    m = d.groupBy("src").agg(F.min("dst").alias("m"))
    j = d.join(m, "src")
    moved = j.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = m.select("src", F.col("m").alias("dst"))
    return moved.unionByName(own).filter(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node (column ``node``) with the smallest node of its component.

    ``edges`` has ``src``, ``dst`` of the same type as ``node``.  Returns
    ``node, component``.
    """
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    while True:
        nxt = _small_star(_large_star(e)).checkpoint(eager=True)
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    lab = _both(e).groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("component"))
    return nodes.select("node").distinct().join(lab.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def bfs_hops(edges: DataFrame, source) -> DataFrame:
    """Fewest hops from ``source`` to every reachable node (columns node, hops)."""
    d = _both(edges).distinct().checkpoint(eager=True)
    spark = edges.sparkSession
    seen = spark.createDataFrame([(source, 0)], "node string, hops int").checkpoint(eager=True)
    frontier = seen
    k = 0
    while True:
        k += 1
        nxt = (
            frontier.join(d, frontier.node == d.src)
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(seen, "node", "left_anti")
            .withColumn("hops", F.lit(k))
            .checkpoint(eager=True)
        )
        if nxt.limit(1).count() == 0:
            break
        seen = seen.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt
    return seen
