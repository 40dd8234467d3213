"""Bucket tables: batches rewrite only the buckets they change, and repeats change nothing."""

import datetime as dt
import os

from borderweave.plans.jobs import upsert_coverage
from borderweave.session import new_run_dir
from borderweave.sources.buckets import BucketTable
from borderweave.sources.tables import COVERAGE_SCHEMA
from tests.helpers import T0, rect


def files(table):
    """The data files of every bucket."""
    root = table.path.removeprefix("file:")
    found = {}
    for folder in os.listdir(root):
        if folder.startswith("bucket="):
            found[int(folder[7:])] = {f for f in os.listdir(f"{root}/{folder}") if f.endswith(".parquet")}
    return found


def test_a_batch_leaves_other_buckets_alone(spark):
    table = BucketTable(spark, f"{new_run_dir(spark, 'test')}/coverage", COVERAGE_SCHEMA, ["shape_id"], n_buckets=8)
    rows = [(i, f"v{i}", 1, rect(0, 0, 1, 1), T0) for i in range(40)] + [(None, "no id", 1, rect(0, 0, 1, 1), T0)]
    assert len(upsert_coverage(table, spark.createDataFrame(rows, COVERAGE_SCHEMA))) > 4
    before = files(table)
    newer = spark.createDataFrame([(7, "renamed", 1, rect(0, 0, 2, 2), T0 + dt.timedelta(days=1)), rows[3]], COVERAGE_SCHEMA)
    (bucket,) = upsert_coverage(table, newer)
    after = files(table)
    assert {b for b in before if before[b] != after[b]} == {bucket}
    stored = {r.shape_id: r.village for r in table.read().collect()}
    assert stored == {**{r[0]: r[1] for r in rows}, 7: "renamed"} and table.read().count() == 41
    assert upsert_coverage(table, spark.createDataFrame(rows, COVERAGE_SCHEMA)) == []
    assert files(table) == after
