"""Parquet readers with declared schemas.

Declaring the schema keeps types stable across files and lets Catalyst prune
columns and push filters into the scan without sampling the data first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulsefold import schemas


def read_table(spark: SparkSession, folder: str, name: str,
               schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_recordings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recordings", schemas.RECORDINGS)


def read_grouped_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "grouped_samples", schemas.GROUPED_SAMPLES)


def read_flat_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flat_samples", schemas.FLAT_SAMPLES)


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files", schemas.LANDING_FILES)
