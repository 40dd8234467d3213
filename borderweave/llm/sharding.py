"""Balanced contiguous shards from global prefix sums of row sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderweave.session import new_run_dir

PART, POSITION, START, RANK = "_shard_part", "_shard_position", "_shard_start", "_shard_rank"


def assign_shards(rows: DataFrame, n_shards: int, size_col: str) -> DataFrame:
    """Cut ``rows`` into ``n_shards`` contiguous shards of near-equal total size.

    The rows keep the order in which they are stored.  Each partition's total
    gives the partitions' global offsets, a running sum inside each partition
    gives every row's own offset, and a row belongs to the shard in whose equal
    share of the total its middle lies.  Shards therefore differ from the mean
    by less than one row at either end.

    ``size_col`` holds non-negative integers; null counts as 0.  Adds ``shard``
    (0 to n_shards - 1) and ``slot`` (gapless from 0 in each shard), replacing
    columns of these names.  Rows that repeat are placed one by one; an empty
    table gives an empty result; if all sizes are 0, all rows go to shard 0.

    The rows are written once to the shared work folder, so that the totals and
    the running sums see the same partitions even if an executor is lost.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, "shards")
    rows.withColumns({PART: F.spark_partition_id(), POSITION: F.monotonically_increasing_id()}).write.parquet(path)
    placed = spark.read.parquet(path)
    size = F.coalesce(F.col(size_col).cast("long"), F.lit(0))

    # One row for each input partition.
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = (
        placed.groupBy(PART)
        .agg(F.sum(size).alias("part_size"), F.count(F.lit(1)).alias("part_rows"))
        .select(
            PART,
            F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("_shard_size_before"),
            F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("_shard_rows_before"),
            F.sum("part_size").over(everything).alias("_shard_total"),
        )
    )

    within = Window.partitionBy(PART).orderBy(POSITION)
    middle = 2 * F.col(START) + size
    sharded = (
        placed.withColumns({START: F.sum(size).over(within) - size, RANK: F.row_number().over(within) - 1})
        .join(offsets, PART)
        .withColumns(
            {START: F.col(START) + F.col("_shard_size_before"), RANK: F.col(RANK) + F.col("_shard_rows_before")}
        )
        .withColumn(
            "shard",
            F.when(F.col("_shard_total") == 0, 0)
            .otherwise(F.least(F.lit(n_shards - 1), F.floor(middle * (n_shards / 2.0) / F.col("_shard_total"))))
            .cast("int"),
        )
    )
    firsts = sharded.groupBy("shard").agg(F.min(RANK).alias("_shard_first"))
    return (
        sharded.join(F.broadcast(firsts), "shard")  # one row for each shard
        .withColumn("slot", (F.col(RANK) - F.col("_shard_first")).cast("long"))
        .select(*[c for c in rows.columns if c not in ("shard", "slot")], "shard", "slot")
    )
