"""One-sided and two-sided labels of pair midlines, as measure intervals.

The two-sided overlay is a sweep: every side span contributes +1/-1 events to
one of four counters (narrow or plot, on village1's or village2's side); a
running sum over the events of one chain gives the state of each elementary
stretch, which is labelled and merged with equal neighbours.  No pairwise
span-by-span join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderweave.operators.chains import PAIR_CHAIN
from borderweave.operators.intervals import complement, merge_intervals
from borderweave.operators.matching import both_sides
from borderweave.operators.projection import closest_points
from borderweave.operators.topology import VOID

PLOT = "plot"  # survey_no given to stretches with no narrow face


def projected_narrow_spans(strings: DataFrame, chain_segs: DataFrame) -> DataFrame:
    """Each narrow string's two ends projected onto the pair midline; span = [min, max] measure."""
    key = [*PAIR_CHAIN, "village", "boundary_id", "from_m", "face_id", "survey_no"]
    ends = strings.select(*key, F.explode(F.array(
        F.struct(F.lit(0).alias("end"), F.col("lo_x").alias("px"), F.col("lo_y").alias("py")),
        F.struct(F.lit(1).alias("end"), F.col("hi_x").alias("px"), F.col("hi_y").alias("py")),
    )).alias("e")).select(*key, "e.*")
    segs = chain_segs.select(*PAIR_CHAIN, "x1", "y1", "x2", "y2", "len", "m0")
    feet = closest_points(ends, segs, PAIR_CHAIN, [c for c in key if c not in PAIR_CHAIN] + ["end"])
    spans = feet.groupBy(*key).agg(F.min("foot_m").alias("m_lo"), F.max("foot_m").alias("m_hi"))
    return spans.filter(F.col("m_hi") > F.col("m_lo")).select(
        *PAIR_CHAIN, "village", "face_id", "survey_no", "m_lo", "m_hi"
    )


def plot_spans(pair_chains: DataFrame, spans: DataFrame, widen: float = 0.01) -> DataFrame:
    """Stretches of the usable chain with no narrow span (widened by ``widen``) on each village's side."""
    key = [*PAIR_CHAIN, "village"]
    ranges = both_sides(pair_chains.select(*PAIR_CHAIN, "u_lo", "u_hi")).select(
        *key, F.col("u_lo").alias("r_lo"), F.col("u_hi").alias("r_hi")
    )
    wide = spans.select(*key, (F.col("m_lo") - widen).alias("lo"), (F.col("m_hi") + widen).alias("hi"))
    islands = merge_intervals(wide, key)
    gaps = complement(islands, ranges, key)
    return gaps.select(*key, F.col("lo").alias("m_lo"), F.col("hi").alias("m_hi"))


def side_spans(pair_chains: DataFrame, spans: DataFrame, plots: DataFrame) -> DataFrame:
    """Narrow spans (clipped to the usable chain) and plot spans of every side, each once."""
    u = pair_chains.select(*PAIR_CHAIN, "u_lo", "u_hi")
    narrow = (
        spans.join(u, PAIR_CHAIN)
        .select(
            *PAIR_CHAIN,
            "village",
            "survey_no",
            F.greatest("m_lo", "u_lo").alias("m_lo"),
            F.least("m_hi", "u_hi").alias("m_hi"),
        )
    )
    plot = plots.select(*PAIR_CHAIN, "village", F.lit(PLOT).alias("survey_no"), "m_lo", "m_hi")
    return narrow.unionByName(plot).filter(F.col("m_hi") > F.col("m_lo")).distinct()


def labelled_midlines(sides: DataFrame) -> DataFrame:
    """Two-sided labels: s-s both plot, r-r both narrow, r-s one narrow; only where both sides are covered."""
    is_plot = F.col("survey_no") == F.lit(PLOT)
    side1 = F.col("village") == F.col("village1")
    cat = F.when(side1 & ~is_plot, "n1").when(side1, "p1").when(~is_plot, "n2").otherwise("p2")
    s = sides.withColumn("cat", cat)
    ev = s.select(*PAIR_CHAIN, "cat", F.explode(F.array(
        F.struct(F.col("m_lo").alias("pos"), F.lit(1).alias("d")),
        F.struct(F.col("m_hi").alias("pos"), F.lit(-1).alias("d")),
    )).alias("e")).select(*PAIR_CHAIN, "cat", "e.*")
    g = ev.groupBy(*PAIR_CHAIN, "pos").agg(
        *[F.sum(F.when(F.col("cat") == c, F.col("d")).otherwise(0)).alias(c) for c in ("n1", "p1", "n2", "p2")]
    )
    w = Window.partitionBy(*PAIR_CHAIN).orderBy("pos")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    for c in ("n1", "p1", "n2", "p2"):
        g = g.withColumn(c, F.sum(c).over(run))
    g = g.withColumn("next", F.lead("pos").over(w))
    both = (F.col("n1") + F.col("p1") > 0) & (F.col("n2") + F.col("p2") > 0)
    label = (
        F.when((F.col("n1") > 0) & (F.col("n2") > 0), "r-r")
        .when((F.col("n1") == 0) & (F.col("n2") == 0), "s-s")
        .otherwise("r-s")
    )
    el = g.filter(F.col("next").isNotNull() & both & (F.col("next") > F.col("pos"))).select(
        *PAIR_CHAIN, F.col("pos").alias("lo"), F.col("next").alias("hi"), label.alias("label")
    )
    wl = Window.partitionBy(*PAIR_CHAIN).orderBy("lo")
    el = (
        el.withColumn("_ph", F.lag("hi").over(wl))
        .withColumn("_pl", F.lag("label").over(wl))
        .withColumn("_new", F.when((F.col("_ph") == F.col("lo")) & (F.col("_pl") == F.col("label")), 0).otherwise(1))
        .withColumn("_isl", F.sum("_new").over(wl.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return el.groupBy(*PAIR_CHAIN, "_isl", "label").agg(F.min("lo").alias("m_lo"), F.max("hi").alias("m_hi")).select(
        *PAIR_CHAIN, "m_lo", "m_hi", "label"
    )


def void_labelled_midlines(void_chains: DataFrame, trim: float = 0.01) -> DataFrame:
    """Chains between a village and void, labelled 'void' over their usable range."""
    other = F.when(F.col("village1") == VOID, F.col("village2")).otherwise(F.col("village1"))
    lo = F.when((~F.col("is_loop")) & (F.col("from_degree") == 3), F.lit(trim)).otherwise(0.0)
    hi = F.col("length_m") - F.when((~F.col("is_loop")) & (F.col("to_degree") == 3), F.lit(trim)).otherwise(0.0)
    return void_chains.select(
        other.alias("village"), "village1", "village2", "from_x", "from_y", "to_x", "to_y",
        lo.alias("m_lo"), hi.alias("m_hi"), F.lit("void").alias("label"),
    )


def label_length_summary(labels: DataFrame, void_labels: DataFrame) -> DataFrame:
    rows = labels.select("village1", "village2", "label", "m_lo", "m_hi").unionByName(
        void_labels.select("village1", "village2", "label", "m_lo", "m_hi")
    )
    return rows.groupBy("village1", "village2", "label").agg(
        F.count(F.lit(1)).alias("n_stretches"), F.sum(F.col("m_hi") - F.col("m_lo")).alias("length_m")
    )


def label_share_by_village(summary: DataFrame) -> DataFrame:
    s = summary.filter((F.col("village1") != VOID) & (F.col("village2") != VOID))
    per = both_sides(s).groupBy("village", "label").agg(F.sum("length_m").alias("length_m"))
    tot = per.groupBy("village").agg(F.sum("length_m").alias("_t"))
    return per.join(tot, "village").filter(F.col("length_m") > 0).select(
        "village", "label", "length_m", (F.col("length_m") / F.col("_t")).alias("share")
    )


def span_segments(labels: DataFrame, chain_segs: DataFrame) -> DataFrame:
    """Each labelled stretch as the sub-line of its chain between m_lo and m_hi."""
    segs = chain_segs.select(*PAIR_CHAIN, "seq", "x1", "y1", "x2", "y2", "len", "m0")
    j = labels.select(*PAIR_CHAIN, "label", "m_lo", "m_hi").join(segs, PAIR_CHAIN).filter(
        (F.col("m0") <= F.col("m_hi")) & (F.col("m0") + F.col("len") >= F.col("m_lo"))
    )

    def at(m):
        f = F.when(F.col("len") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (m - F.col("m0")) / F.col("len")))).otherwise(0.0)
        return F.struct(
            (F.col("x1") + f * (F.col("x2") - F.col("x1"))).alias("x"), (F.col("y1") + f * (F.col("y2") - F.col("y1"))).alias("y")
        )

    starts_in = (F.col("m0") <= F.col("m_lo")) & (F.col("m_lo") <= F.col("m0") + F.col("len"))
    ends_in = (F.col("m0") <= F.col("m_hi")) & (F.col("m_hi") <= F.col("m0") + F.col("len"))
    g = j.groupBy(*PAIR_CHAIN, "label", "m_lo", "m_hi").agg(
        F.min_by(F.when(starts_in, at(F.col("m_lo"))), F.when(starts_in, F.col("seq"))).alias("s"),
        F.max_by(F.when(ends_in, at(F.col("m_hi"))), F.when(ends_in, F.col("seq"))).alias("e"),
        F.sum(F.when((F.col("m0") > F.col("m_lo")) & (F.col("m0") < F.col("m_hi")), 1).otherwise(0)).alias("_inner"),
    )
    return g.select(
        "village1", "village2", "label", "m_lo",
        F.col("s.x").alias("start_x"), F.col("s.y").alias("start_y"),
        F.col("e.x").alias("end_x"), F.col("e.y").alias("end_y"),
        (F.col("_inner") + 2).cast("int").alias("n_points"),
        (F.col("m_hi") - F.col("m_lo")).alias("length_m"),
    )
