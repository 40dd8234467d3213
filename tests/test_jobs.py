"""Whole jobs on the smallest table set: restart, streaming and incremental runs equal one clean run."""

import os

import pytest

from borderweave.plans import catalog, jobs
from borderweave.session import new_run_dir


def _rows(df):
    return sorted(
        (r.village1, r.village2, round(r.from_x, 3), round(r.from_y, 3), round(r.m_lo, 4), round(r.m_hi, 4), r.label)
        for r in df.collect()
    )


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def clean_run(spark, small):
    return _rows(jobs.label_run(spark, small))


def test_label_run_has_labels(clean_run):
    labels = {r[-1] for r in clean_run}
    assert labels <= {"r-r", "r-s", "s-s", "void"}
    assert "void" in labels and len(clean_run) > 10
    assert len(set(clean_run)) == len(clean_run)


def test_restart_equals_clean_run(spark, small, clean_run):
    assert _rows(jobs.labelling_restart(spark, small, stop_after_batches=1)) == clean_run


def test_restart_with_batches_by_count_equals_clean_run(spark, small, clean_run):
    assert _rows(jobs.labelling_restart(spark, small, stop_after_batches=2, n_batches=5)) == clean_run


def test_incremental_relabel_equals_clean_run(spark, small, clean_run):
    assert _rows(jobs.incremental_relabel(spark, small)) == clean_run


def test_a_stopped_run_goes_on_where_it_ended(spark, small, clean_run):
    m = catalog.model(spark, small)
    pairs = m.adjacent_pairs.checkpoint()
    run_dir = new_run_dir(spark, "test-labels")
    assert jobs.run_labels(m, pairs, run_dir, stop_after_batches=1, n_batches=2) is None
    first = {r.village for r in spark.read.parquet(f"{run_dir}/finished").collect()}
    listed = {r.village for r in m.listed.collect()}
    assert first and first < listed
    assert "side_spans" not in m.__dict__  # only the first batch's own model was labelled
    assert _rows(jobs.run_labels(m, pairs, run_dir)) == clean_run
    ledger = [r.village for r in spark.read.parquet(f"{run_dir}/finished").collect()]
    assert sorted(ledger) == sorted(listed)  # no village was labelled twice


def test_primal_run_consistent(spark, small):
    p = jobs.primal_run(spark, small).collect()
    pairs = {(r.village1, r.village2) for r in catalog.adjacent_pairs(spark, small).collect()}
    assert {(r.village1, r.village2) for r in p} == pairs
    assert all(r.n_triple_points >= 1 for r in p)


def test_late_faces_change_labels_and_a_late_cutoff_shows_none(spark, small):
    changed = catalog.pair_label_changes(spark, small).collect()
    assert all(r.m_lo < r.m_hi and r.old_label != r.new_label for r in changed)
    assert catalog.pair_label_changes(spark, small, "2100-01-01 00:00:00").count() == 0


def test_repaired_pair_keeps_all_old_vertices(spark, small):
    rows = jobs.repair_pair(spark, small).collect()
    chains = catalog.pair_midlines(spark, small).collect()
    ends = {(r.from_x, r.from_y, r.to_x, r.to_y) for r in rows if r.line == "midline"}
    old = {(c.from_x, c.from_y, c.to_x, c.to_y): c.n_segments + 1 for c in chains}
    assert ends and ends <= set(old)
    for end in ends:
        line = [r for r in rows if (r.from_x, r.from_y, r.to_x, r.to_y) == end]
        assert sorted(r.seq for r in line) == list(range(len(line)))
        assert sum(not r.inserted for r in line) == old[end]
