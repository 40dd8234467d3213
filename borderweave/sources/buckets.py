"""Parquet tables in hash buckets, so that a batch rewrites only the buckets with rows it changes.

A table's folder holds one partition folder for each bucket.  Replacing rows
writes the new content of their buckets next to the old one and then swaps these
folders; all other files stay as they are.  Lost executors cost nothing but time,
as the swap starts once all files are written.  The swap itself is not atomic: if
the Spark driver dies between the removal of an old folder and the move of the
new one, that bucket's rows are left in the ``.spark-staging-*`` folder of the
table and must be moved from there by hand.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``; any other trouble with reading it is an error."""
    try:
        spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def with_keys(rows: DataFrame, keys: DataFrame, on: list[str], how: str) -> DataFrame:
    """``rows`` joined with ``keys`` as ``left_semi`` or ``left_anti``; NULLs in the key are equal to each other."""
    same = [F.col(f"_rows.{c}").eqNullSafe(F.col(f"_keys.{c}")) for c in on]
    return rows.alias("_rows").join(keys.select(*on).alias("_keys"), same, how)


class BucketTable:
    """A table at ``path`` whose rows lie in ``n_buckets`` buckets by a hash of their ``key``.

    A bucket is written as one file, so size ``n_buckets`` for files of some
    hundred megabytes.  The number must stay the same for the life of the table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: list[str], n_buckets: int = 16):
        self.spark, self.path, self.schema, self.key, self.n_buckets = spark, path, schema, key, n_buckets

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(*self.key), F.lit(self.n_buckets)).cast("int"))

    def _stored(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())])
        if not table_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self) -> DataFrame:
        return self._stored().drop(BUCKET)

    def replace(self, keys: DataFrame, rows: DataFrame) -> list[int]:
        """Put ``rows`` in place of all stored rows with one of ``keys``; returns the buckets written.

        ``rows`` hold rows of ``keys`` alone, and a key once stored keeps at
        least one row, so no bucket ever becomes empty.
        """
        keys = keys.select(*self.key).distinct()
        # At most n_buckets rows.
        touched = sorted(r[0] for r in self.with_bucket(keys).select(BUCKET).distinct().collect())
        if touched:
            columns = [*self.schema.names, BUCKET]
            kept = self._stored().filter(F.col(BUCKET).isin(touched))
            (
                with_keys(kept, keys, self.key, "left_anti")
                .select(*columns)
                .unionByName(self.with_bucket(rows).select(*columns))
                .repartition(BUCKET)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BUCKET)
                .parquet(self.path)
            )
        return touched
