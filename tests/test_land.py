"""Land laid over land through whole jobs; all villages and plots are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from borderweave.plans import catalog
from tests.helpers import inputs, rect


def tables(spark, folder, *args, **kw):
    made = inputs(spark, *args, **kw)
    made.coverage.write.parquet(f"{folder}/midline_coverage.parquet")
    made.originals.write.parquet(f"{folder}/original_boundaries.parquet")
    made.faces.write.parquet(f"{folder}/survey_faces.parquet")
    made.village_list.write.parquet(f"{folder}/village_list.parquet")
    return str(folder)


def near(rows):
    return {k: pytest.approx(v, abs=1e-4) for k, v in rows.items()}


COVERAGE = [(1, "a", rect(0, 0, 10, 10)), (2, "b", rect(10, 0, 20, 10, extra=[(15, 0)])), (3, "c", rect(0, 10, 20, 20))]


def test_land_transfer(spark, tmp_path):
    # a's two original parts overlap by 2 x 10, b's reaches 1 into a's midline land, and c has none.
    originals = [(1, "a", rect(0, 0, 6, 10)), (4, "a", rect(4, 0, 9, 10)), (2, "b", rect(9, 0, 22, 10)), (2, "b", rect(9, 0, 22, 10))]
    got = catalog.land_transfer(spark, tables(spark, tmp_path, COVERAGE, originals)).collect()
    assert {(r.original_village, r.midline_village): r.area_sqm for r in got} == near(
        {("a", "a"): 90, ("b", "a"): 10, ("b", "b"): 100, ("b", "void"): 20, ("void", "c"): 200}
    )


def test_original_overlaps_of_overlapping_parts(spark, tmp_path):
    originals = [(1, "a", rect(0, 0, 8, 13)), (4, "a", rect(4, 0, 13, 13)), (2, "b", rect(10, 0, 20, 10)), (3, "c", rect(0, 13, 20, 20))]
    got = catalog.original_overlaps(spark, tables(spark, tmp_path, COVERAGE, originals)).collect()
    assert {(r.village1, r.village2): r.overlap_sqm for r in got} == near({("a", "b"): 30, ("a", "c"): 0, ("b", "c"): 0})


def test_plots_crossing_midline(spark, tmp_path):
    wide = [(1, "a", rect(0, 0, 1000, 1000)), (2, "b", rect(1000, 0, 2000, 1000))]
    faces = [
        (11, "a", "1", rect(900, 100, 1000, 200)),  # touches the midline only
        (12, "a", None, rect(990, 300, 1030, 310)),
        (13, "b", "3", rect(400, 400, 450, 450)),  # whole in the other village, far from any midline
        (14, "b", "रस्ता", rect(1980, 10, 2020, 20)),
        (15, "a", "5", rect(3000, 3000, 3010, 3010)),
        (16, "a", "6", rect(500, 500, 520, 520)),
        (12, "a", None, rect(990, 300, 1030, 310)),
    ]
    folder = tables(spark, tmp_path, wide, faces=faces)
    got = catalog.plots_crossing_midline(spark, folder).collect()
    assert {(r.face_id, r.midline_village): (r.village, r.survey_no, r.area_sqm, r.share) for r in got} == {
        (12, "a"): ("a", None, pytest.approx(100), pytest.approx(0.25)),
        (12, "b"): ("a", None, pytest.approx(300), pytest.approx(0.75)),
        (13, "a"): ("b", "3", pytest.approx(2500), pytest.approx(1)),
        (14, "b"): ("b", "रस्ता", pytest.approx(200), pytest.approx(0.5)),
        (14, "void"): ("b", "रस्ता", pytest.approx(200), pytest.approx(0.5)),
        (15, "void"): ("a", "5", pytest.approx(100), pytest.approx(1)),
    }


def test_double_recorded_plots(spark, tmp_path):
    faces = [
        (9, "a", "1", rect(0, 0, 20, 10)),
        (10, "b", None, rect(18, 0, 38, 10)),
        (11, "b", "2", rect(0, 5, 19, 8)),
        (12, "a", "3", rect(10, 0, 20, 10)),  # shares land with a plot of its own village
        (13, "c", "4", rect(38, 0, 48, 10)),  # touches
        (14, "c", "5", rect(37.999, 20, 48, 30)),
        (15, "b", "6", rect(30, 20, 38, 30)),  # a sliver of a hundredth of a square metre
    ]
    got = catalog.double_recorded_plots(spark, tables(spark, tmp_path, COVERAGE, faces=faces)).collect()
    assert {(r.face_a, r.face_b): (r.village_a, r.survey_no_b, r.shared_sqm, r.share_b) for r in got} == {
        (9, 10): ("a", None, pytest.approx(20), pytest.approx(0.1)),
        (9, 11): ("a", "2", pytest.approx(57), pytest.approx(1)),
        (10, 12): ("b", "3", pytest.approx(20), pytest.approx(0.2)),
        (11, 12): ("b", "3", pytest.approx(27), pytest.approx(0.27)),
    }


def test_gaps_end_at_islands(spark, tmp_path):
    # A frame of four villages around a hole of 30 x 30; an island in it has a hole of its own, with an island again.
    frame = [(1, "n", rect(0, 40, 50, 50)), (2, "s", rect(0, 0, 50, 10)), (3, "w", rect(0, 10, 10, 40)), (4, "e", rect(40, 10, 50, 40))]
    ring = [(5, "i", rect(15, 15, 35, 18)), (6, "i", rect(15, 32, 35, 35)), (7, "j", rect(15, 18, 18, 32)), (8, "j", rect(32, 18, 35, 32))]
    island = [(9, "k", rect(22, 22, 25, 25))]
    got = catalog.coverage_gaps(spark, tables(spark, tmp_path, frame + ring + island)).collect()
    assert sorted((round(r.area_sqm, 6), round(r.perimeter_m, 6), r.n_villages) for r in got) == [(187.0, 68.0, 3), (500.0, 200.0, 6)]


def test_land_of_the_tables_adds_up(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    m = catalog.model(spark, folder)
    own = dict(m.clean_originals.filter("valid").groupBy("village").agg(F.sum("area_sqm")).collect())
    moved = catalog.land_transfer(spark, folder).filter("original_village != 'void'").groupBy("original_village").agg(F.sum("area_sqm"))
    assert dict(moved.collect()) == {village: pytest.approx(area, abs=0.02) for village, area in own.items()}
    shares = catalog.plots_crossing_midline(spark, folder).groupBy("face_id").agg(F.sum("share").alias("share"))
    assert shares.count() > 0 and shares.filter("abs(share - 1) > 1e-4").count() == 0
