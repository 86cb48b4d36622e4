"""Declared schemas of the input tables and of the produced tables."""

from pyspark.sql import types as T

RECORDINGS = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("root_group", T.StringType()),
    T.StructField("attr_kind", T.StringType()),
    T.StructField("attr_text", T.StringType()),
    T.StructField("groups", T.ArrayType(T.StringType())),
    T.StructField("datasets", T.ArrayType(T.StringType())),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("decode_error", T.StringType()),
])

GROUPED_SAMPLES = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("t", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("synced_at", T.TimestampType()),
])

FLAT_SAMPLES = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("timestamps", T.DoubleType()),
    T.StructField("HR", T.DoubleType()),
    T.StructField("Steps", T.DoubleType()),
    T.StructField("X", T.DoubleType()),
    T.StructField("Y", T.DoubleType()),
    T.StructField("Z", T.DoubleType()),
    T.StructField("synced_at", T.TimestampType()),
])

LANDING_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
])

METADATA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("units", T.StructType([
        T.StructField("heartRate", T.StringType()),
        T.StructField("stepCount", T.StringType()),
        T.StructField("acceleration", T.StringType()),
    ])),
])

GROUPED_RECORD = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("heart_rate", T.LongType()),
    T.StructField("step_count", T.LongType()),
])

FLAT_RECORD = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("heart_rate", T.LongType()),
    T.StructField("acceleration", T.StructType([
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ])),
    T.StructField("step_count", T.LongType()),
])
