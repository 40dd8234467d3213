"""Data-quality and summary reports over the inputs and the derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderweave.functions.rings import signed_area2
from borderweave.operators.ingest import ROAD, is_narrow
from borderweave.operators.topology import VOID


def ring_defects(raw: DataFrame, source: str, id_col: str) -> DataFrame:
    """Per distinct stored row: ring defect flags and the number of identical copies."""
    g = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    opened = "IF(size(ring) > 1 AND ring[size(ring) - 1] <=> ring[0], slice(ring, 1, size(ring) - 1), ring)"
    g = g.withColumn("_o", F.expr(opened))
    return g.select(
        F.lit(source).alias("source"),
        F.col(id_col).alias("row_id"),
        F.expr("size(ring) > 0 AND NOT (ring[size(ring) - 1] <=> ring[0])").alias("unclosed"),
        (signed_area2("ring") < 0).alias("clockwise"),
        F.expr("exists(sequence(1, greatest(size(_o) - 1, 1)), i -> i < size(_o) AND _o[i] <=> _o[i - 1])").alias("repeated_vertex"),
        (F.expr("size(array_distinct(ring))") < 3).alias("too_few"),
        "copies",
    ).filter(F.col("unclosed") | F.col("clockwise") | F.col("repeated_vertex") | F.col("too_few") | (F.col("copies") > 1))


def ring_quality_report(coverage: DataFrame, originals: DataFrame, faces: DataFrame) -> DataFrame:
    return (
        ring_defects(coverage, "coverage", "shape_id")
        .unionByName(ring_defects(originals, "original", "boundary_id"))
        .unionByName(ring_defects(faces, "face", "face_id"))
    )


def village_list_reconciliation(listed: DataFrame, clean_cov: DataFrame, clean_orig: DataFrame) -> DataFrame:
    cov = clean_cov.select("village").distinct().withColumn("in_coverage", F.lit(True))
    org = clean_orig.select("village").distinct().withColumn("in_original", F.lit(True))
    lst = listed.withColumn("in_list", F.lit(True))
    names = lst.select("village").unionByName(cov.select("village")).distinct()
    t = (
        names.join(lst, "village", "left")
        .join(cov, "village", "left")
        .join(org, "village", "left")
        .select(
            "village",
            *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("in_list", "in_coverage", "in_original")],
        )
    )
    low = cov.select(F.lower("village").alias("_low"), F.col("village").alias("_cand")).groupBy("_low").agg(F.min("_cand").alias("_cand"))
    t = t.join(low, F.lower(t.village) == low._low, "left").withColumn(
        "near_match", F.when(F.col("in_list") & ~F.col("in_coverage"), F.col("_cand"))
    )
    return t.filter(~(F.col("in_list") & F.col("in_coverage") & F.col("in_original"))).select(
        "village", "in_list", "in_coverage", "in_original", "near_match"
    )


def missing_original_boundaries(clean_cov: DataFrame, clean_orig: DataFrame) -> DataFrame:
    """Coverage villages without any original boundary row: their parts and cleaned area."""
    parts = clean_cov.groupBy("village").agg(F.countDistinct("shape_id").alias("n_parts"), F.sum("area_sqm").alias("area_sqm"))
    return parts.join(clean_orig.select("village"), "village", "left_anti")


def survey_no_anomalies(clean_faces: DataFrame) -> DataFrame:
    s = F.col("survey_no")
    stripped = F.regexp_replace(s, r"^\s+|\s+$", "")
    issue = (
        F.when(s.isNull(), "null")
        .when((stripped == F.lit(ROAD)) & (s != F.lit(ROAD)), "padded_road")
        .when(stripped.rlike(r"^s[0-9]*$"), "lower_stream")
        .when(s.rlike(r"^\s+S"), "padded_stream")
    )
    return clean_faces.select("face_id", "village", "survey_no", issue.alias("issue")).filter(F.col("issue").isNotNull())


def face_area_check(clean_faces: DataFrame, max_rel: float = 0.05) -> DataFrame:
    f = clean_faces.filter(F.col("stated_area_sqm").isNotNull()).select(
        "face_id", "village", F.col("stated_area_sqm").alias("stated_sqm"), F.col("area_sqm").alias("ring_sqm")
    )
    rel = F.when(F.col("ring_sqm") == 0, F.lit(None).cast("double")).otherwise(
        F.abs(F.col("stated_sqm") - F.col("ring_sqm")) / F.col("ring_sqm")
    )
    f = f.withColumn("rel_diff", rel)
    return f.filter(F.col("rel_diff").isNull() | (F.col("rel_diff") > max_rel))


def multipart_villages(clean_cov: DataFrame) -> DataFrame:
    """Villages with two or more distinct parts; a part whose ring encloses nothing adds no area."""
    g = clean_cov.groupBy("village").agg(
        F.countDistinct("shape_id").alias("n_parts"), F.sum("area_sqm").alias("area_sqm"), F.max("area_sqm").alias("_max")
    )
    return g.filter(F.col("n_parts") >= 2).select("village", "n_parts", "area_sqm", (F.col("_max") / F.col("area_sqm")).alias("largest_share"))


def shared_border_length(owners: DataFrame) -> DataFrame:
    return owners.groupBy("owner1", "owner2").agg(F.sum("len").alias("length_m"), F.count(F.lit(1)).alias("n_segments"))


def pairs_from_edges(shared: DataFrame, pairs: DataFrame) -> DataFrame:
    p = pairs.select(F.col("village1").alias("owner1"), F.col("village2").alias("owner2"), F.lit(True).alias("_in"))
    return (
        shared.filter((F.col("owner1") != F.col("owner2")) & (F.col("length_m") > 0))
        .join(p, ["owner1", "owner2"], "left")
        .select(
            F.col("owner1").alias("village1"),
            F.col("owner2").alias("village2"),
            "length_m",
            F.coalesce("_in", F.lit(False)).alias("via_triple_point"),
        )
    )


def degree_histogram(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("degree").agg(F.count(F.lit(1)).alias("n_nodes"))


def high_degree_nodes(nodes: DataFrame, node_owner_lists: DataFrame) -> DataFrame:
    return nodes.filter(F.col("degree") >= 4).join(node_owner_lists, ["x", "y"]).select("x", "y", "degree", "owners")


def unlabelled_triple_points(tpv: DataFrame) -> DataFrame:
    return tpv.filter(~F.col("n_villages").isin(2, 3)).select("x", "y", "n_villages", "owners")


def foot_distance_stats(feet: DataFrame) -> DataFrame:
    return feet.groupBy("village").agg(
        F.count(F.lit(1)).alias("n_feet"), F.max("distance").alias("max_distance"), F.avg("distance").alias("mean_distance")
    )


def village_area_comparison(clean_cov: DataFrame, clean_orig: DataFrame) -> DataFrame:
    m = clean_cov.filter("valid").groupBy("village").agg(F.sum("area_sqm").alias("midline_sqm"))
    o = clean_orig.filter("valid").groupBy("village").agg(F.sum("area_sqm").alias("original_sqm"))
    return m.join(o, "village").withColumn("rel_diff", (F.col("original_sqm") - F.col("midline_sqm")) / F.col("midline_sqm"))


def village_perimeters(clean_cov: DataFrame, clean_orig: DataFrame, owners: DataFrame) -> DataFrame:
    m = clean_cov.filter("valid").groupBy("village").agg(F.sum("perimeter_m").alias("midline_m"))
    allv = clean_cov.select("village").distinct()
    o = clean_orig.filter("valid").groupBy("village").agg(F.sum("perimeter_m").alias("original_m"))
    vd = void_edges(owners).groupBy("village").agg(F.sum("len").alias("void_m"))
    return (
        allv.join(m, "village", "left")
        .join(o, "village", "left")
        .join(vd, "village", "left")
        .select("village", F.coalesce("midline_m", F.lit(0.0)).alias("midline_m"), "original_m", F.coalesce("void_m", F.lit(0.0)).alias("void_m"))
    )


def void_edges(owners: DataFrame) -> DataFrame:
    """Segments between a village and void, with the village named."""
    v = owners.filter((F.col("owner1") == VOID) | (F.col("owner2") == VOID))
    return v.select(
        "ax", "ay", "bx", "by",
        F.when(F.col("owner1") == VOID, F.col("owner2")).otherwise(F.col("owner1")).alias("village"),
        "len",
    )


def narrow_length_by_village(spans: DataFrame, clean_orig: DataFrame) -> DataFrame:
    """Per village and kind, the length of the union of its narrow stretches over its rings."""
    from borderweave.operators.intervals import merge_intervals

    k = spans.withColumn("kind", F.when(F.col("survey_no") == F.lit(ROAD), "road").otherwise("stream"))
    isl = merge_intervals(k.select("boundary_id", "village", "kind", F.col("m_lo").alias("lo"), F.col("m_hi").alias("hi")), ["boundary_id", "village", "kind"])
    per = isl.groupBy("village", "kind").agg(F.sum(F.col("hi") - F.col("lo")).alias("length_m"))
    tot = clean_orig.filter("valid").groupBy("village").agg(F.sum("perimeter_m").alias("_p"))
    return per.join(tot, "village").filter(F.col("length_m") > 0).select(
        "village", "kind", "length_m", (F.col("length_m") / F.col("_p")).alias("share")
    )


def late_face_arrivals(clean_faces: DataFrame, cutoff: str = "2024-06-30 00:00:00") -> DataFrame:
    late = clean_faces.filter(F.col("recorded_at") > F.to_timestamp(F.lit(f"{cutoff}+00:00")))
    return late.groupBy("village").agg(
        F.count(F.lit(1)).alias("n_late"),
        F.sum(is_narrow("survey_no").cast("long")).alias("n_late_narrow"),
        F.min("recorded_at").alias("first_late"),
        F.max("recorded_at").alias("last_late"),
    )


def top_disagreeing_pairs(disagreement: DataFrame, k: int = 100) -> DataFrame:
    """The k pairs with the largest deviation; the ranking is a global top-k by design."""
    worst = disagreement.groupBy("village1", "village2").agg(F.max("max_dev_m").alias("worst"))
    w = Window.orderBy(F.desc("worst"), "village1", "village2")
    top = worst.orderBy(F.desc("worst"), "village1", "village2").limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def approx_survey_numbers(clean_faces: DataFrame, lg_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct survey numbers per village, with a standard error of about 1 % at 2^14 registers.

    The sketches hold single values until these outgrow the registers, so a village takes no more memory than it needs.
    """
    # Hashed, as sketches leave out empty strings.
    number = F.when(F.col("survey_no").isNotNull(), F.xxhash64("survey_no"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(number, lg_size))
    return clean_faces.groupBy("village").agg(F.coalesce(estimate, F.lit(0)).cast("long").alias("est_distinct"))


QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]  # reported quantiles of midline lengths


def approx_chain_length_quantiles(pair_midlines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style approximate quantiles of midline lengths (rank error 1/accuracy)."""
    q = pair_midlines.agg(F.percentile_approx("length_m", QUANTILES, accuracy).alias("v"))
    return q.select(F.posexplode("v").alias("i", "length_m")).select(
        F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("q"), "length_m"
    )


# Late faces per village in DuckDB SQL (checks late_face_arrivals with its default cutoff).
LATE_FACE_ARRIVALS_SQL = """
SELECT village, count(*) AS n_late,
       sum(CASE WHEN survey_no = 'रस्ता' OR substr(survey_no, 1, 1) = 'S' THEN 1 ELSE 0 END) AS n_late_narrow,
       min(recorded_at) AS first_late, max(recorded_at) AS last_late
FROM (SELECT DISTINCT face_id, village, survey_no, recorded_at FROM survey_faces)
WHERE recorded_at > TIMESTAMPTZ '2024-06-30 00:00:00+00'
GROUP BY village
"""

# Survey-number anomalies in DuckDB SQL (checks survey_no_anomalies).
SURVEY_NO_ANOMALIES_SQL = r"""
SELECT face_id, village, survey_no, issue FROM (
  SELECT DISTINCT face_id, village, survey_no,
    CASE WHEN survey_no IS NULL THEN 'null'
         WHEN trim(survey_no, E' \t\r\n') = 'रस्ता' AND survey_no <> 'रस्ता' THEN 'padded_road'
         WHEN regexp_full_match(trim(survey_no, E' \t\r\n'), 's[0-9]*') THEN 'lower_stream'
         WHEN regexp_matches(survey_no, '^\s+S') THEN 'padded_stream'
    END AS issue
  FROM survey_faces
) WHERE issue IS NOT NULL
"""

# Villages with several coverage parts, in DuckDB SQL (checks multipart_villages).
MULTIPART_VILLAGES_SQL = """
WITH parts AS (
  SELECT DISTINCT shape_id, village, ring FROM midline_coverage
), areas AS (
  SELECT shape_id, village,
    abs(list_sum(list_transform(range(1, len(ring) + 1), lambda i:
      (ring[i].x - ring[1].x) * (ring[i % len(ring) + 1].y - ring[1].y)
      - (ring[i % len(ring) + 1].x - ring[1].x) * (ring[i].y - ring[1].y)))) / 2 AS area
  FROM parts
)
SELECT village, count(DISTINCT shape_id) AS n_parts, sum(area) AS area_sqm, max(area) / sum(area) AS largest_share
FROM areas GROUP BY village HAVING count(DISTINCT shape_id) >= 2
"""

# Coverage villages with no original boundary row, in DuckDB SQL (checks missing_original_boundaries).
MISSING_ORIGINAL_BOUNDARIES_SQL = """
WITH parts AS (
  SELECT DISTINCT shape_id, village, ring FROM midline_coverage
), areas AS (
  SELECT shape_id, village,
    abs(list_sum(list_transform(range(1, len(ring) + 1), lambda i:
      (ring[i].x - ring[1].x) * (ring[i % len(ring) + 1].y - ring[1].y)
      - (ring[i % len(ring) + 1].x - ring[1].x) * (ring[i].y - ring[1].y)))) / 2 AS area
  FROM parts
)
SELECT village, count(DISTINCT shape_id) AS n_parts, sum(area) AS area_sqm
FROM areas WHERE village NOT IN (SELECT village FROM original_boundaries)
GROUP BY village
"""

# Faces whose stated area strays from their ring's area, in DuckDB SQL (checks face_area_check, max_rel 0.05).
FACE_AREA_CHECK_SQL = """
WITH f AS (
  SELECT DISTINCT face_id, village, area_sqm, ring FROM survey_faces WHERE area_sqm IS NOT NULL
), a AS (
  SELECT face_id, village, area_sqm AS stated_sqm,
    abs(list_sum(list_transform(range(1, len(ring) + 1), lambda i:
      (ring[i].x - ring[1].x) * (ring[i % len(ring) + 1].y - ring[1].y)
      - (ring[i % len(ring) + 1].x - ring[1].x) * (ring[i].y - ring[1].y)))) / 2 AS ring_sqm
  FROM f
)
SELECT face_id, village, stated_sqm, ring_sqm,
  CASE WHEN ring_sqm = 0 THEN NULL ELSE abs(stated_sqm - ring_sqm) / ring_sqm END AS rel_diff
FROM a
WHERE ring_sqm = 0 OR abs(stated_sqm - ring_sqm) / ring_sqm > 0.05
"""
