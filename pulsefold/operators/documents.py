"""Nested per-recording documents and their JSON text.

A document nests all minute records of one recording, so its size is
bounded by the recording's minutes: at most 527,041 records for the grouped
layout, whose timelines are capped at 366 days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.time import iso_minute

# Constant envelope fields: the watch-model label, the document version and
# the unit labels of each layout (neither layout converts units).
DEVICE_LABEL = "Pixel Watch"
DOC_VERSION = "1.0"
HEART_RATE_UNIT = "bpm"
STEP_UNIT = "count"
GROUPED_ACC_UNIT = "mg"
FLAT_ACC_UNIT = "m/s2"


def name_uses(path: str, valid: Column, row_id: str, *run: str) -> Column:
    """How many valid rows (of one ``run``) would write a row's path.

    Invalid rows have no path; their id keeps them from meeting in one task.
    """
    same = Window.partitionBy(path, *run, F.when(~valid, F.col(row_id)))
    return F.count(F.when(valid, F.lit(1))).over(same)


def metadata(acceleration_unit: str) -> Column:
    return F.struct(
        F.lit(DOC_VERSION).alias("version"),
        F.struct(F.lit(HEART_RATE_UNIT).alias("heartRate"),
                 F.lit(STEP_UNIT).alias("stepCount"),
                 F.lit(acceleration_unit).alias("acceleration")).alias("units"),
    )


def with_text(manifest: DataFrame, texts: DataFrame) -> DataFrame:
    """Manifest rows with their number of minutes and the document text of each success."""
    return (manifest.join(texts, "recording_id", "left")
            .withColumn("text", F.when(F.col("result") == "success", F.col("text"))))


def grouped_documents_from_minutes(minutes: DataFrame) -> DataFrame:
    """Documents from minute rows that carry their recording's pwid.

    Every valid grouped recording has at least one timeline minute, so the
    minute rows alone give one document per valid recording.
    """
    recs = F.sort_array(F.collect_list(F.struct("minute", "heart_rate", "step_count")))
    return minutes.groupBy("recording_id", "pwid").agg(recs.alias("recs")).select(
        "recording_id", "pwid", F.lit(DEVICE_LABEL).alias("device"),
        metadata(GROUPED_ACC_UNIT).alias("metadata"), grouped_records(F.col("recs")).alias("data"))


def grouped_records(recs: Column) -> Column:
    """Sorted (minute, heart_rate, step_count) structs as document records."""
    return F.transform(recs, lambda r: F.struct(
        iso_minute(r["minute"]).alias("timestamp"),
        r["heart_rate"].alias("heart_rate"),
        r["step_count"].alias("step_count")))


def flat_records(recs: Column) -> Column:
    return F.transform(recs, lambda r: F.struct(
        iso_minute(r["minute"]).alias("timestamp"),
        r["heart_rate"].alias("heart_rate"),
        F.struct(r["x"].alias("x"), r["y"].alias("y"), r["z"].alias("z")).alias("acceleration"),
        r["step_count"].alias("step_count")))


def grouped_document_text(pwid: Column, recs: Column) -> Column:
    return document_json(F.struct(pwid.alias("pwid"), F.lit(DEVICE_LABEL).alias("device"),
                                  metadata(GROUPED_ACC_UNIT).alias("metadata"),
                                  grouped_records(recs).alias("data")))


def flat_document_text(device_id: Column, recs: Column) -> Column:
    return document_json(F.struct(device_id.alias("deviceid"), F.lit(DEVICE_LABEL).alias("device"),
                                  metadata(FLAT_ACC_UNIT).alias("metadata"),
                                  flat_records(recs).alias("data")))


def document_json(doc: Column) -> Column:
    """JSON text of a document with missing values written as explicit null."""
    return F.to_json(doc, {"ignoreNullFields": "false"})
