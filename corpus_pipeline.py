"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsefold.llm import stages
from pulsefold.llm.common import stored, table

STAGES = [
    ("quality rules", stages.drop_low_quality),
    ("exact duplicates", stages.drop_copies),
    ("near duplicates", stages.drop_near_copies),
    ("source mix", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each one's result is stored as Parquet and read by the next."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
