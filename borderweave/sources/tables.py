"""Fixed-schema readers of the four input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)

COVERAGE_SCHEMA = T.StructType(
    [
        T.StructField("shape_id", T.LongType()),
        T.StructField("village", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("ring", RING),
        T.StructField("digitized_at", T.TimestampType()),
    ]
)

ORIGINAL_SCHEMA = T.StructType(
    [
        T.StructField("boundary_id", T.LongType()),
        T.StructField("village", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("ring", RING),
        T.StructField("surveyed_on", T.DateType()),
    ]
)

FACES_SCHEMA = T.StructType(
    [
        T.StructField("face_id", T.LongType()),
        T.StructField("village", T.StringType()),
        T.StructField("survey_no", T.StringType()),
        T.StructField("ring", RING),
        T.StructField("area_sqm", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

VILLAGE_LIST_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

COVER_SCHEMA = T.StructType(
    [
        T.StructField("face_id", T.LongType()),
        T.StructField("paved_pct", T.IntegerType()),
        T.StructField("water_pct", T.IntegerType()),
        T.StructField("crop_pct", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "midline_coverage": COVERAGE_SCHEMA,
    "original_boundaries": ORIGINAL_SCHEMA,
    "survey_faces": FACES_SCHEMA,
    "village_list": VILLAGE_LIST_SCHEMA,
    "face_cover": COVER_SCHEMA,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table ``{base_dir}/{name}.parquet`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The raw input tables of one area (or many areas side by side)."""

    coverage: DataFrame
    originals: DataFrame
    faces: DataFrame
    village_list: DataFrame


def read_inputs(spark: SparkSession, base_dir: str) -> Inputs:
    """Read all four input tables from a folder holding ``<table>.parquet`` files."""
    return Inputs(
        coverage=read_table(spark, base_dir, "midline_coverage"),
        originals=read_table(spark, base_dir, "original_boundaries"),
        faces=read_table(spark, base_dir, "survey_faces"),
        village_list=read_table(spark, base_dir, "village_list"),
    )
