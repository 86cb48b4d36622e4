"""Exported documents read back into one minute table.

An archive is a folder of JSON documents, of either layout, whose tables may
be long gone.  Files that an interrupted write left incomplete go to a
quarantine table and never stop the import.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.numeric import nan_to_null
from pulsefold.session import fresh_dir, use_utc
from pulsefold.sinks.files import list_named_files, read_named_files

# Whole numbers are read as text, so that a NaN in their place is a missing value and not a damaged file.
DOCUMENT = ("pwid string, deviceid string, data array<struct<timestamp:string,heart_rate:string,step_count:string,"
            "acceleration:struct<x:double,y:double,z:double>>>, _damaged string")
MINUTE_COLS = ["layout", "path", "minute", "device", "heart_rate", "step_count", "x", "y", "z"]


def whole(text: Column) -> Column:
    """A JSON number without fraction as a long; null for NaN and null."""
    return text.try_cast("decimal(38,3)").cast("long")


def parsed_documents(files: DataFrame) -> DataFrame:
    """(path, layout, device, data) of each file (name, text); layout is null for a damaged one.

    A document names its watch under ``pwid`` (grouped) or ``deviceid`` (flat) and
    has an array of records, which may be empty.
    """
    doc = F.from_json("text", DOCUMENT, {"columnNameOfCorruptRecord": "_damaged", "allowNonNumericNumbers": "true"})
    layout = (F.when(F.col("d._damaged").isNotNull() | F.col("d.data").isNull(), None)
              .when(F.col("d.pwid").isNotNull(), "grouped").when(F.col("d.deviceid").isNotNull(), "flat"))
    return files.select(F.col("name").alias("path"), doc.alias("d")).select(
        "path", layout.alias("layout"), F.coalesce("d.pwid", "d.deviceid").alias("device"), "d.data")


def document_minutes(documents: DataFrame) -> DataFrame:
    """One row per record of every complete document."""
    r = F.col("r")
    return (documents.filter(F.col("layout").isNotNull()).select("layout", "path", "device", F.explode("data").alias("r"))
            .select("layout", "path", F.to_timestamp(r["timestamp"], "yyyy-MM-dd'T'HH:mm:ssX").alias("minute"), "device",
                    whole(r["heart_rate"]).alias("heart_rate"), whole(r["step_count"]).alias("step_count"),
                    *[nan_to_null(r["acceleration"][axis]).alias(axis) for axis in "xyz"]))


def import_archive(spark: SparkSession, archives: list[str], table: str | None = None) -> DataFrame:
    """Load the documents under each folder of ``archives``; returns the minute table.

    ``<table>/minutes`` holds the minutes and ``<table>/quarantine`` the paths of
    damaged files.  Paths are relative to their archive.  Documents are not
    merged: two of the same recording give their minutes twice.
    """
    use_utc(spark)
    table = table or fresh_dir(spark, "archive-import")
    for number, root in enumerate(archives):
        # Spread by name: a task then reads its share of the files, wherever they lie.
        names = list_named_files(spark, root).repartition(F.col("name"))
        parsed_documents(read_named_files(names, root)).write.mode("overwrite").parquet(f"{table}/documents/archive={number}")
    documents = spark.read.parquet(f"{table}/documents")
    (documents.filter(F.col("layout").isNull()).select("archive", "path")
     .write.mode("overwrite").parquet(f"{table}/quarantine"))
    document_minutes(documents).select(*MINUTE_COLS).write.mode("overwrite").parquet(f"{table}/minutes")
    return spark.read.parquet(f"{table}/minutes")
