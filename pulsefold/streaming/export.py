"""Continuous export: documents written as recordings are uploaded.

Uploads arrive as a stream of header files.  Each micro-batch runs both
jobs on its own recordings, writes one document per success
and appends its manifest rows under the batch id.  A path written before is
only rewritten by a later upload (by uploaded_at, then recording_id), so the
file ends up holding the latest upload's document.  A replayed batch after a
restart rewrites the same batch folders and the same files.

The sample tables are static.  Where ``bucket_samples`` stored them, a batch
reads only the buckets that hold its own recordings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.plans.flat import FlatJob
from pulsefold.plans.grouped import GroupedJob
from pulsefold.schemas import RECORDINGS
from pulsefold.session import path_exists
from pulsefold.sinks.files import ensure_registered, write_named_files

OUT = "out"
BUCKETS = 256  # folders that the samples of all recordings are dealt to


def sample_bucket() -> Column:
    return F.pmod(F.xxhash64("recording_id"), F.lit(BUCKETS)).cast("int")


def bucket_samples(samples: DataFrame, folder: str) -> DataFrame:
    """Stores samples by bucket of their recording; a long recording is spread over several files."""
    (samples.withColumn("bucket", sample_bucket()).repartition("bucket", F.floor(F.col("pos") / 1_000_000))
     .write.mode("overwrite").partitionBy("bucket").parquet(folder))
    return samples.sparkSession.read.schema(f"{samples.schema.toDDL()}, bucket int").parquet(folder)


def samples_of(samples: DataFrame, batch: DataFrame) -> DataFrame:
    """The samples of the batch's recordings, read from their buckets alone if there are any."""
    if "bucket" in samples.columns:
        wanted = [r.bucket for r in batch.select(sample_bucket().alias("bucket")).distinct().collect()]
        samples = samples.filter(F.col("bucket").isin(wanted)).drop("bucket")
    return samples.join(batch.select("recording_id"), "recording_id", "left_semi")


def _batch_rows(batch: DataFrame, grouped_samples: DataFrame,
                flat_samples: DataFrame) -> DataFrame:
    g = GroupedJob(batch, samples_of(grouped_samples, batch), out_dir=OUT)
    f = FlatJob(batch, samples_of(flat_samples, batch), out_dir=OUT)
    gr = g.export_rows(flag_duplicates=False).select(
        "recording_id", F.lit("grouped").alias("layout"), "result",
        F.col("pwid").alias("device"), "path", "reason", "text")
    fr = f.export_rows(flag_duplicates=False).select(
        "recording_id", F.lit("flat").alias("layout"), "result",
        F.col("device_id").alias("device"), "path", "reason", "text")
    rank = batch.select("recording_id", "uploaded_at")
    return gr.unionByName(fr).join(rank, "recording_id")


def _exporter(spark: SparkSession, grouped_samples: DataFrame, flat_samples: DataFrame,
              state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows_path = f"{state}/rows/batch_id={batch_id}"
        _batch_rows(batch, grouped_samples, flat_samples).write.mode("overwrite").parquet(rows_path)
        rows = spark.read.parquet(rows_path)
        ok = rows.filter(F.col("result") == "success")
        # Latest upload per path in this batch ...
        best = ok.groupBy("path").agg(
            F.max(F.struct("uploaded_at", "recording_id")).alias("w"))
        winners = ok.join(best, "path").filter(
            F.col("recording_id") == F.col("w.recording_id")).drop("w")
        # ... unless an earlier batch already wrote a later upload there.
        written_dir = f"{state}/written"
        if path_exists(spark, written_dir):
            earlier = (spark.read.parquet(written_dir).filter(F.col("batch_id") < batch_id)
                       .groupBy("path").agg(F.max(F.struct("uploaded_at", "recording_id")).alias("e")))
            winners = winners.join(earlier, "path", "left").filter(
                F.col("e").isNull() | (F.struct("uploaded_at", "recording_id") > F.col("e"))
            ).drop("e")
        winners = winners.select("path", "recording_id", "uploaded_at", "text")
        failed = write_named_files(spark, winners.select(F.col("path").alias("name"), "text"),
                                   f"{state}/files").select(F.col("name").alias("path"),
                                                            F.lit(True).alias("_failed"))
        winners = winners.join(failed, "path", "left_anti")
        rows = rows.join(failed, "path", "left").withColumn(
            "reason", F.when(F.col("_failed") & (F.col("result") == "success"),
                             F.lit("write_failed")).otherwise(F.col("reason"))).withColumn(
            "result", F.when(F.col("reason") == "write_failed", F.lit("error"))
            .otherwise(F.col("result"))).drop("_failed")
        (winners.select("path", "recording_id", "uploaded_at").write.mode("overwrite")
         .parquet(f"{written_dir}/batch_id={batch_id}"))
        (rows.drop("text", "uploaded_at").write.mode("overwrite")
         .parquet(f"{state}/manifest/batch_id={batch_id}"))
    return handle


def stream_export(spark: SparkSession, uploads_dir: str, grouped_samples: DataFrame,
                  flat_samples: DataFrame, state: str, files_per_batch: int = 1) -> DataFrame:
    """Drain the header files landed in ``uploads_dir``; documents go to
    ``<state>/files/out``.  Returns the manifest of every upload so far."""
    # Batches run in a clone of this session taken at start, so the file
    # writer must be registered before the stream starts.
    ensure_registered(spark)
    uploads = (spark.readStream.schema(RECORDINGS)
               .option("maxFilesPerTrigger", files_per_batch).parquet(uploads_dir))
    q = (uploads.writeStream.option("checkpointLocation", f"{state}/progress")
         .foreachBatch(_exporter(spark, grouped_samples, flat_samples, state))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    cols = ["recording_id", "layout", "result", "device", "path", "reason"]
    return spark.read.parquet(f"{state}/manifest").select(*cols)
