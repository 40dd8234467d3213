"""What keeps the work on large face tables in proportion to them (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from helpers import T0, inputs, rect
from pyspark.sql import functions as F
from borderweave.operators.ingest import clean_faces
from borderweave.operators.narrow import boundary_surveys, face_rings
from borderweave.operators.overlay import intersection_area
from borderweave.operators.repair import face_noded_edges, repaired_face_edges
from borderweave.operators.reports import approx_survey_numbers
from borderweave.operators.segments import ring_segments
from borderweave.session import ALL_KEYS, stored, stored_by
from borderweave.sources.tables import FACES_SCHEMA


def test_faces_that_do_not_repeat_are_not_sorted(spark):
    later = T0 + dt.timedelta(days=1)
    ring = rect(0, 0, 5, 5)
    faces = spark.createDataFrame(
        [(1, "a", "7", ring, None, T0), (2, "a", "old", ring, None, T0), (2, "a", "new", ring, None, later), (3, "b", None, ring, 25.0, T0), (3, "b", None, ring, 25.0, T0)],
        FACES_SCHEMA,
    )
    clean = clean_faces(faces)
    assert sorted((r.face_id, r.survey_no or "") for r in clean.collect()) == [(1, "7"), (2, "new"), (3, "")]
    assert "LeftAnti" in clean._jdf.queryExecution().optimizedPlan().toString()


def test_few_survey_numbers_take_small_exact_sketches(spark):
    rows = spark.range(1000).select(F.lit("a").alias("village"), F.col("id").cast("string").alias("survey_no"))
    rows = rows.unionByName(spark.createDataFrame([("b", ""), ("b", "7"), ("b", None), ("c", None)], "village string, survey_no string"))
    assert {r.village: r.est_distinct for r in approx_survey_numbers(rows).collect()} == {"a": 1000, "b": 2, "c": 0}


def _shuffles(df) -> int:
    """How often ``df`` shuffles rows when it is stored in place."""
    conf = df.sparkSession.conf
    conf.set(ALL_KEYS, "false")
    conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    finally:
        conf.unset(ALL_KEYS)
        conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _strip(spark):
    """Village a: three plots in a row, the middle one cut by a vertex of none; village b: one plot in the same place."""
    rings = [("a", rect(0, 0, 40, 40)), ("a", rect(40, 0, 80, 20)), ("a", rect(40, 20, 80, 40)), ("b", rect(0, 0, 40, 40))]
    return stored(clean_faces(spark.createDataFrame([(i, v, str(i), r, None, T0) for i, (v, r) in enumerate(rings)], FACES_SCHEMA)))


def test_plots_meet_their_village_boundary_after_one_shuffle(spark):
    segs = stored(spark.createDataFrame([("a", 80.0, 0.0, 80.0, 40.0), ("b", 41.0, 0.0, 41.0, 40.0)], "village string, x1 double, y1 double, x2 double, y2 double"))
    found = boundary_surveys(face_rings(_strip(spark)), segs, 50.0, 0.01, 3)
    assert _shuffles(found) == 2  # the plots and the boundaries
    assert sorted(r.face_id for r in stored(found, in_place=True).collect()) == [1, 2]
    assert spark.conf.get(ALL_KEYS, None) is None


def test_plots_are_noded_where_their_village_is(spark):
    sides = ring_segments(_strip(spark).repartition(3, "village"), "face_id", ["village"], measure=False)
    edges = face_noded_edges(sides)
    assert "Exchange hashpartitioning(village" in edges._jdf.queryExecution().executedPlan().toString()
    sides = ring_segments(_strip(spark).repartition(3, "village"), "face_id", ["village"], measure=False)
    assert _shuffles(face_noded_edges(sides)) <= 5  # whole plots for each step that reads them, never their noded sides
    rows = stored(edges, in_place=True).filter("village = 'a' and ax = 40 and bx = 40").collect()
    assert sorted((r.ay, r["by"], r.n_faces) for r in rows) == [(0.0, 20.0, 2), (20.0, 40.0, 2)]


def test_overlay_areas_do_not_repeat_the_noding_in_their_plan(spark):
    ring = [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0)]
    rows = [(k, k, i, ring[i][0] + 4 * k, ring[i][1], ring[(i + 1) % 4][0] + 4 * k, ring[(i + 1) % 4][1]) for k in (0, 1) for i in range(4)]
    segs = spark.createDataFrame(rows, "k long, ring long, seq int, x1 double, y1 double, x2 double, y2 double")
    pairs = spark.createDataFrame([(0, 1, 0.0, 0.0)], "ka long, kb long, ox double, oy double")
    area = intersection_area(segs.withColumnRenamed("k", "ka"), segs.withColumnRenamed("k", "kb"), pairs)
    assert _shuffles(area) < 15
    assert [round(r.area, 6) for r in area.collect()] == [60.0]


def test_feet_come_to_the_plot_edges(spark):
    faces = stored_by(_strip(spark), "village", 8)
    edges = stored_by(face_noded_edges(ring_segments(faces, "face_id", ["village"], measure=False)), "village", 8)
    feet = stored(spark.createDataFrame([("a", 80.0, 10.0), ("a", 80.0, 20.01), ("b", 40.0, 5.0)], "village string, foot_x double, foot_y double"))
    with_feet = repaired_face_edges(feet, edges)
    conf = spark.conf
    conf.set(ALL_KEYS, "false")
    conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = with_feet._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.unset(ALL_KEYS)
        conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scans = [line for line in plan.splitlines() if "FileScan" in line and "[village" in line and ",ax" in line]
    assert scans and all("Bucketed: true" in line for line in scans)
    rows = stored(with_feet, in_place=True).collect()
    assert {(r.village, r.ax, r.ay, r.by): (r.n_new, r.n_reused) for r in rows} == {
        ("a", 80.0, 0.0, 20.0): (1, 0), ("a", 80.0, 20.0, 40.0): (0, 1), ("b", 40.0, 0.0, 40.0): (1, 0)
    }


def test_few_repeated_faces_move_no_others(spark):
    faces = stored(spark.createDataFrame([(i, "a", "7", rect(0, 0, 5, 5), None, T0) for i in (1, 2, 2)], FACES_SCHEMA))
    clean = clean_faces(faces)
    assert _shuffles(clean) == 1  # the repeated ones
    assert sorted(r.face_id for r in clean.collect()) == [1, 2]
