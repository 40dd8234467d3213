"""Validation and cleaning of the raw polygon tables and the village list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borderweave.functions.rings import with_clean_ring
from borderweave.session import stored
from borderweave.sources.buckets import with_keys

ROAD = "रस्ता"  # survey number that marks a road plot, compared exactly


#: Up to so many repeated keys go to every task, so that the rows they are looked up for stay where they are.
FEW_KEYS = 2_000_000


def latest_per_key(df: DataFrame, key: str, ts: str) -> DataFrame:
    """One row per ``key``: exact repeats collapse; among differing rows the latest ``ts`` wins,
    then the ring with more points, then the larger village name.

    One hash aggregation: partial ``max_by`` on the map side keeps a single row
    per key and partition before the shuffle, so repeats never cross the network twice.
    """
    others = [c for c in df.columns if c != key]
    win = F.max_by(F.struct(*others), F.struct(F.col(ts), F.size("ring"), F.col("village")))
    return df.groupBy(key).agg(win.alias("_w")).select(key, "_w.*")


def latest_of_repeats(df: DataFrame, key: str, ts: str) -> DataFrame:
    """What :func:`latest_per_key` gives, for large tables in which few keys repeat.

    Keys are counted first, without the rings; then only the rows of repeated keys are grouped,
    and all others stay where they are.
    """
    repeated = stored(df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(key))
    if repeated.count() <= FEW_KEYS:
        repeated = F.broadcast(repeated)
    again = latest_per_key(with_keys(df, repeated, [key], "left_semi"), key, ts)
    return with_keys(df, repeated, [key], "left_anti").unionByName(again)


def clean_coverage(coverage: DataFrame) -> DataFrame:
    """Deduplicated coverage parts with cleaned ring ``v`` and ring measures; ``valid`` flags usable parts."""
    return with_clean_ring(latest_per_key(coverage, "shape_id", "digitized_at"))


def clean_originals(originals: DataFrame) -> DataFrame:
    """Deduplicated original boundary parts with cleaned ring ``v``; collinear vertices are kept."""
    return with_clean_ring(latest_per_key(originals, "boundary_id", "surveyed_on"))


def face_kind(survey_no) -> F.Column:
    """'road' for the exact road value, 'stream' for a leading upper-case S, else 'plot' (NULL too)."""
    s = F.col(survey_no) if isinstance(survey_no, str) else survey_no
    return (
        F.when(s == F.lit(ROAD), F.lit("road"))
        .when(F.substring(s, 1, 1) == F.lit("S"), F.lit("stream"))
        .otherwise(F.lit("plot"))
    )


def is_narrow(survey_no) -> F.Column:
    """Narrow faces decide labels: the exact road value or a leading upper-case S; NULL is not narrow."""
    s = F.col(survey_no) if isinstance(survey_no, str) else survey_no
    return F.coalesce((s == F.lit(ROAD)) | (F.substring(s, 1, 1) == F.lit("S")), F.lit(False))


def clean_faces(faces: DataFrame) -> DataFrame:
    """Deduplicated faces with cleaned ring ``v``, ``kind`` and the stated area kept as ``stated_area_sqm``."""
    f = latest_of_repeats(faces, "face_id", "recorded_at").withColumnRenamed("area_sqm", "stated_area_sqm")
    return with_clean_ring(f).withColumn("kind", face_kind("survey_no"))


def face_records(faces: DataFrame) -> DataFrame:
    """One row per face without its ring: village, survey number and time of recording, the latest winning."""
    cols = ["recorded_at", "village", "survey_no"]
    return faces.groupBy("face_id").agg(F.max(F.struct(*cols)).alias("_w")).select("face_id", "_w.*")


def coverage_rows(clean: DataFrame) -> DataFrame:
    return clean.filter("valid").select(
        "shape_id", "village", "part_no", "n_vertices", "area_sqm", "perimeter_m", "digitized_at"
    )


def original_rows(clean: DataFrame) -> DataFrame:
    return clean.filter("valid").select(
        "boundary_id", "village", "part_no", "n_vertices", "area_sqm", "perimeter_m", "surveyed_on"
    )


def face_rows(clean: DataFrame) -> DataFrame:
    return clean.filter("valid").select(
        "face_id", "village", "survey_no", "kind", "area_sqm", "stated_area_sqm", "recorded_at"
    )


def quarantine(clean: DataFrame, key: str) -> DataFrame:
    """Parts rejected by cleaning, with the reason."""
    return clean.filter(~F.col("valid")).select(
        key,
        "village",
        F.when(F.col("n_vertices") < 3, F.lit("fewer than 3 distinct vertices"))
        .otherwise(F.lit("zero area"))
        .alias("reason"),
        "ring",
    )


def village_names(village_list: DataFrame) -> DataFrame:
    """Distinct listed names, stripped of surrounding spaces, tabs, CR and LF; case is kept."""
    name = F.regexp_replace(F.col("line"), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return village_list.select(name.alias("village")).filter(F.col("village") != "").distinct()


# Distinct stripped names of the village list, in DuckDB SQL (checks village_names).
VILLAGE_NAMES_SQL = r"""
SELECT DISTINCT v AS village FROM (
  SELECT regexp_replace(regexp_replace(line, '^[ \t\r\n]+', ''), '[ \t\r\n]+$', '') AS v FROM village_list
) WHERE v <> ''
"""
