"""Column helpers and table access that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.session import fresh_dir

# Runs of ASCII white space; everything between them is a word.
WHITE = r"[\x20\x09-\x0D]+"
BITMAP = 1 << 27  # bits


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read from there.

    A lost executor then costs no recomputation, and each reader takes only
    the columns it needs.  The table has to outlive the returned frame, so it
    stays in its own folder under ``spark.checkpoint.dir``.
    """
    path = fresh_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def marked(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Adds ``marked`` to ``rows``: true wherever ``ids`` (one column) holds the key, and for few other rows.

    The keys are hashed into a bitmap of fixed size, 16 MB at most, that every task gets.  So rows
    that a join would drop, or leave as they are, need not be shuffled for it.
    """
    part = 1 << 15  # bits in one row of the bitmap
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(BITMAP))
    bits = (ids.select(place(ids.columns[0]).alias("_place"))
            .select(F.floor(F.col("_place") / part).alias("_part"), (F.col("_place") % part).alias("_bit"))
            .repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    bit = (place(key) % part).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_part", F.floor(place(key) / part)).join(F.broadcast(stored(bits)), "_part", "left")
            .withColumn("marked", F.coalesce(F.bit_get(byte, bit % 8) == 1, F.lit(False)))
            .drop("_part", "_bits"))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE), lambda w: w != "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often body uses it."""
    return F.transform(F.array(value), body).getItem(0)


def with_rank(df: DataFrame, keys: list[str], order: list[str], out: str) -> DataFrame:
    """Adds ``out``: the gapless rank from 0 of each row within its ``keys``, by ``order``.

    Rows are cut into ranges of ``order``, ranked inside each range, and moved
    on by the row counts of the ranges before, so one huge key spreads over
    all tasks.  Keys must not be null.  The ranges are stored once, because
    ranks and counts have to see the same ones.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = (ranged.groupBy("_range", *keys).agg(F.count(F.lit(1)).alias("_n"))
              .select("_range", *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("_range", *keys).orderBy(*order)
    return (ranged.withColumn("_rank", F.row_number().over(inside) - 1)
            .join(counts, ["_range", *keys])
            .withColumn(out, F.col("_rank") + F.col("_before"))
            .drop("_range", "_rank", "_before"))
