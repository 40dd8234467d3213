"""Shared-edge topology of the coverage: edges, owners, node degrees, triple points,
the villages meeting there, adjacency pairs, centroids and the village graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borderweave.functions.rings import with_centroid
from borderweave.operators.noding import with_canonical

VOID = "void"  # owner name of the uncovered side of a border
EDGE = ["ax", "ay", "bx", "by"]


def noded_edges(directed: DataFrame, ring: str = "shape_id") -> DataFrame:
    """Distinct elementary segments with the number of distinct rings running along each."""
    return (
        with_canonical(directed)
        .groupBy(*EDGE)
        .agg(F.first("len").alias("len"), F.countDistinct(ring).cast("int").alias("n_rings"))
    )


def edges(directed: DataFrame) -> DataFrame:
    """Elementary segments with ring count, the two owners and length, from one aggregation."""
    g = (
        with_canonical(directed)
        .groupBy(*EDGE)
        .agg(
            F.min("village").alias("vmin"),
            F.max("village").alias("vmax"),
            F.countDistinct("shape_id").alias("n_shapes"),
            F.first("len").alias("len"),
        )
    )
    single = (F.col("vmin") == F.col("vmax")) & (F.col("n_shapes") == 1)
    o1 = F.when(single, F.least("vmin", F.lit(VOID))).otherwise(F.col("vmin"))
    o2 = F.when(single, F.greatest("vmax", F.lit(VOID))).otherwise(F.col("vmax"))
    return g.select(*EDGE, "len", F.col("n_shapes").cast("int").alias("n_rings"), o1.alias("owner1"), o2.alias("owner2"))


def edge_owners(directed: DataFrame) -> DataFrame:
    """The two areas beside each elementary segment, ordered by code point; 'void' for no village.

    Two parts of one village on both sides give the village twice.
    """
    g = (
        with_canonical(directed)
        .groupBy(*EDGE)
        .agg(
            F.min("village").alias("vmin"),
            F.max("village").alias("vmax"),
            F.countDistinct("shape_id").alias("n_shapes"),
            F.first("len").alias("len"),
        )
    )
    single = (F.col("vmin") == F.col("vmax")) & (F.col("n_shapes") == 1)
    o1 = F.when(single, F.least("vmin", F.lit(VOID))).otherwise(F.col("vmin"))
    o2 = F.when(single, F.greatest("vmax", F.lit(VOID))).otherwise(F.col("vmax"))
    return g.select(*EDGE, o1.alias("owner1"), o2.alias("owner2"), "len")


def node_ends(edges: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Both ends of every segment as rows (x, y, *extra)."""
    extra = extra or []
    return edges.select(F.col("ax").alias("x"), F.col("ay").alias("y"), *extra).unionByName(
        edges.select(F.col("bx").alias("x"), F.col("by").alias("y"), *extra)
    )


def nodes_with_degree(edges: DataFrame) -> DataFrame:
    """Every segment end with the number of distinct segments meeting there."""
    return node_ends(edges).groupBy("x", "y").agg(F.count(F.lit(1)).alias("degree"))


def triple_points(nodes: DataFrame) -> DataFrame:
    """Nodes where exactly three segments meet (four or more is not a triple point)."""
    return nodes.filter(F.col("degree") == 3)


def node_owners(owners: DataFrame) -> DataFrame:
    """Per node: sorted distinct owners of its segments ('void' included)."""
    ends = node_ends(owners, ["owner1", "owner2"])
    names = ends.select("x", "y", F.explode(F.array("owner1", "owner2")).alias("owner"))
    return names.groupBy("x", "y").agg(F.array_sort(F.collect_set("owner")).alias("owners"))


def triple_point_villages(tps: DataFrame, owners: DataFrame) -> DataFrame:
    """Villages meeting at each triple point; with 3 or 2 of them they are named in code-point order."""
    o = tps.select("x", "y").join(node_owners(owners), ["x", "y"])
    n = F.size("owners").cast("long")
    return o.select(
        "x",
        "y",
        n.alias("n_villages"),
        F.when(n.isin(2, 3), F.col("owners")[0]).alias("village1"),
        F.when(n.isin(2, 3), F.col("owners")[1]).alias("village2"),
        F.when(n == 3, F.col("owners")[2]).alias("village3"),
        "owners",
    )


def triple_point_pairs(tpv: DataFrame) -> DataFrame:
    """(x, y, village1, village2): the pairs of villages meeting at each labelled triple point."""
    p = F.when(
        F.col("n_villages") == 3,
        F.array(
            F.struct(F.col("village1").alias("a"), F.col("village2").alias("b")),
            F.struct(F.col("village1").alias("a"), F.col("village3").alias("b")),
            F.struct(F.col("village2").alias("a"), F.col("village3").alias("b")),
        ),
    ).when(F.col("n_villages") == 2, F.array(F.struct(F.col("village1").alias("a"), F.col("village2").alias("b"))))
    return (
        tpv.filter(F.col("n_villages").isin(2, 3))
        .select("x", "y", F.explode(p).alias("p"))
        .select("x", "y", F.col("p.a").alias("village1"), F.col("p.b").alias("village2"))
    )


def adjacent_pairs(tpv: DataFrame) -> DataFrame:
    """Distinct adjacent pairs (village1 < village2), 'void' included, from triple points only."""
    return triple_point_pairs(tpv).select("village1", "village2").distinct()


def village_centroids(clean_cov: DataFrame) -> DataFrame:
    """Area and area centroid per village over its parts, plus 'void' for the whole coverage."""
    parts = with_centroid(clean_cov.filter("valid")).select("village", "area_sqm", "cx", "cy")
    agg = [
        F.sum("area_sqm").alias("area_sqm"),
        (F.sum(F.col("area_sqm") * F.col("cx")) / F.sum("area_sqm")).alias("cx"),
        (F.sum(F.col("area_sqm") * F.col("cy")) / F.sum("area_sqm")).alias("cy"),
    ]
    per_village = parts.groupBy("village").agg(*agg)
    whole = parts.agg(*agg).select(F.lit(VOID).alias("village"), "area_sqm", "cx", "cy")
    return per_village.unionByName(whole)


def village_multigraph(tpv: DataFrame, centroids: DataFrame) -> DataFrame:
    """One centroid-to-centroid edge per (triple point, pair)."""
    c1 = centroids.select(F.col("village").alias("village1"), F.col("cx").alias("x1"), F.col("cy").alias("y1"))
    c2 = centroids.select(F.col("village").alias("village2"), F.col("cx").alias("x2"), F.col("cy").alias("y2"))
    return (
        triple_point_pairs(tpv)
        .withColumnRenamed("x", "node_x")
        .withColumnRenamed("y", "node_y")
        .join(c1, "village1", "left")
        .join(c2, "village2", "left")
        .select("node_x", "node_y", "village1", "village2", "x1", "y1", "x2", "y2")
    )


def village_graph(multigraph: DataFrame) -> DataFrame:
    """The simple graph: one edge per adjacent pair with its centroid distance and triple-point count."""
    return (
        multigraph.groupBy("village1", "village2")
        .agg(
            F.first("x1").alias("x1"),
            F.first("y1").alias("y1"),
            F.first("x2").alias("x2"),
            F.first("y2").alias("y2"),
            F.count(F.lit(1)).alias("n_triple_points"),
        )
        .withColumn("length_m", F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")))
        .select("village1", "village2", "x1", "y1", "x2", "y2", "length_m", "n_triple_points")
    )
