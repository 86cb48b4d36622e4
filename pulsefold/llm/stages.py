"""Operators as corpus stages: each takes documents and returns those that go on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm.common import marked, stored
from pulsefold.llm.exact import exact_groups
from pulsefold.llm.mixing import mix_plan, sized, with_copies
from pulsefold.llm.near import near_groups
from pulsefold.llm.packing import pack, tokenizer_path
from pulsefold.llm.quality import judge


def _keyed(docs: DataFrame) -> DataFrame:
    """(row, doc, text, source): each row's columns as one value, beside a number that tells it apart.

    The number is doc_id.  Only if that is null or repeated somewhere are rows stored once more, with new numbers.
    """
    rows = docs.select(F.struct("*").alias("doc"), "text", "source")
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return rows.withColumn("row", F.col("doc.doc_id").cast("long"))
    return stored(rows.select("doc", F.monotonically_increasing_id().alias("row"))).select("row", "doc", "doc.text", "doc.source")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose number is not in ``dropped``; only rows that may be dropped are shuffled."""
    dropped = stored(dropped)
    rows = marked(rows.select("row", "doc"), "row", dropped)
    doubtful = rows.where("marked").join(dropped, "row", "left_anti")
    return rows.where("not marked").select("doc.*").unionAll(doubtful.select("doc.*"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = _keyed(docs)
    return _without(rows, judge(rows, key="row").where(~F.col("kept")).select("row"))


def _place() -> Column:
    """Which document of a group stands for it: the least key, null keys last, then the least row."""
    return F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of equal texts."""
    rows = _keyed(docs)
    groups = exact_groups(rows.withColumn("first", _place()), key="first")
    return _without(rows, groups.where(~F.col("kept")).select("first.row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    rows = _keyed(docs)
    groups = stored(near_groups(rows, key="row").select("row", "component_id"))
    shared = groups.where("row != component_id").select("component_id").distinct()
    places = rows.select("row", _place().alias("place"))
    members = stored(groups.join(shared, "component_id", "left_semi").join(places, "row"))
    first = members.groupBy("component_id").agg(F.min("place").alias("first")).select("first.row")
    return _without(rows, members.join(first, "row", "left_anti").select("row"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    # Documents without a key are told apart by their texts.
    rows = sized(docs.select(F.struct("*").alias("doc"), "text", "source", F.coalesce("doc_id", F.xxhash64("text")).alias("key")),
                 "text", "source", "key").drop("text", "source", "key")
    copies = with_copies(rows, mix_plan(stored(rows.drop("doc")))).where("copies > 0")
    return copies.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: the pieces of all documents and their places."""
    return pack(docs, tokenizer_path())
