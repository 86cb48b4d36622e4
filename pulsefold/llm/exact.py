"""Exact duplicates found by comparing lists of chunk identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm.common import WHITE, stored, table

# A chunk ends after a word whose last letters match, but spans 512 to 8,192 characters.
CHUNK = r"(?s).{512,8191}?[aeiou]\W? (?=[b-n])|.{1,8192}"


def chunks(text: Column) -> Column:
    """Cuts a text where its own content says so; joined, the chunks give the text back.

    Equal passages are therefore cut alike wherever they stand in a document.
    """
    return F.regexp_extract_all(text, F.lit(CHUNK), 0)


def recipes(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, text_sha256, recipe): each document as the ordered identifiers of its chunks.

    An identifier is the place where the corpus first holds the chunk. Chunks
    are matched by SHA-256 and length, so only digests are ever moved.
    """
    body = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE, " ")
    digest = lambda c: F.struct(F.unhex(F.sha2(c, 256)).alias("sha"), F.length(c).alias("len"))
    cut = stored(docs.select(F.col(key), F.monotonically_increasing_id().alias("row"), body.alias("body"))
                      .select(key, "row", F.sha2("body", 256).alias("text_sha256"),
                              F.transform(chunks(F.col("body")), digest).alias("parts")))
    parts = cut.select("row", F.posexplode("parts").alias("pos", "part")).select("row", "pos", "part.*")
    known = parts.groupBy("sha", "len").agg(F.min(F.struct("row", "pos")).alias("chunk_id"))
    lists = (parts.join(known, ["sha", "len"]).groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("pos", "chunk_id"))).alias("list"))
             .select("row", F.transform("list", lambda x: x.chunk_id).alias("recipe")))
    nothing = F.array().cast("array<struct<row:bigint,pos:int>>")
    return cut.select(key, "row", "text_sha256").join(lists, "row", "left").select(
        key, "text_sha256", F.coalesce("recipe", nothing).alias("recipe"))


def exact_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: the document that stands for its group of equal texts.

    Texts are equal if they are identical once every run of white space is
    one space; a null text counts as empty.  The smallest key of a group stays.
    Rows that repeat a key are counted each in ``group_size``, and a null key
    stays only where its whole group has none.  An empty table gives no rows.
    """
    listed = stored(recipes(docs, text, key))
    groups = listed.groupBy("recipe").agg(F.min(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return listed.join(groups, "recipe").select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over every row of ``documents``."""
    return exact_groups(table(spark, folder, "documents"))
