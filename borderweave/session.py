"""Session helpers: a tuned SparkSession and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_KEY = "spark.checkpoint.dir"
#: Whether joins shuffle tables that are partitioned by some of the join's keys only.
ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "borderweave", driver_memory: str = "8g"
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster pass the cluster's master and a shuffle partition count sized so
    that one partition of the largest shuffle (face segments) stays near 128 MB.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write their tables and checkpoints to.

    It is the cluster's ``spark.checkpoint.dir`` (or a checkpoint folder already
    set on the context).  On a cluster the folder must be on storage every
    executor can reach, so a job refuses to run without it rather than fall back
    to a machine-local folder.  Only a ``local[...]`` session, where driver and
    executors share one machine, gets a fresh scratch folder of its own.
    """
    path = spark.conf.get(WORK_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {WORK_DIR_KEY} to a shared folder before running jobs that write tables")
        path = tempfile.mkdtemp(prefix="borderweave-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the work folder; never reused, never deleted."""
    return f"{work_dir(spark)}/borderweave/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def rows_in_place(spark: SparkSession, on: bool = True) -> Iterator[None]:
    """Within it, rows that are dealt to tasks by some of the keys of a join meet where they are."""
    before = spark.conf.get(ALL_KEYS, None)
    if on:
        spark.conf.set(ALL_KEYS, "false")
    try:
        yield
    finally:
        if on:
            spark.conf.unset(ALL_KEYS) if before is None else spark.conf.set(ALL_KEYS, before)


def stored(df: DataFrame, in_place: bool = False) -> DataFrame:
    """Compute ``df`` once, into a fresh Parquet table under the work folder, and return that table.

    For tables that several later steps read.  The rows are computed a single time, each reader
    takes only the columns it needs, and the planner knows the table's size.

    ``in_place`` is for tables dealt to tasks by a key (``repartition`` or :func:`stored_by`) whose joins are on
    that key and more columns: the rows then meet where they are, while Spark would otherwise shuffle them for each join.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stored")
    with rows_in_place(spark, in_place):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, n_tasks: int) -> DataFrame:
    """Like :func:`stored`, in ``n_tasks`` buckets by ``key``.

    Every reader gets all rows of a key in one task, so steps that keep to the key and are
    stored ``in_place`` never shuffle the table again.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stored")
    name = f"borderweave_{uuid.uuid4().hex}"
    with rows_in_place(spark):
        df.repartition(n_tasks, key).write.bucketBy(n_tasks, key).option("path", path).saveAsTable(name)
    return spark.table(name)
