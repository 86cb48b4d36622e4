"""Order-dependent per-series computations that stay balanced under skew.

A window partitioned by series alone would put a whole series, possibly a
third of all rows, into one task.  These helpers cut each series into blocks
of consecutive order values, run the window inside each block, and carry
what earlier blocks contribute through a small block-level table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order values per block; a block is the unit one window task sorts.
BLOCK = 1 << 20


def _blocked(df: DataFrame, order: str | list[str], block: int | Column) -> DataFrame:
    b = block if isinstance(block, Column) else F.floor(F.col(order) / F.lit(block))
    return df.withColumn("_blk", b)


def with_prev_max(df: DataFrame, keys: list[str], order: str | list[str], value: str,
                  out: str, block: int | Column = BLOCK) -> DataFrame:
    """Adds ``out``: the greatest non-null ``value`` of earlier rows by ``order``."""
    d = _blocked(df, order, block)
    blk = d.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blk = blk.select(*keys, "_blk", F.max("_bmax").over(before).alias("_before"))
    inside = (Window.partitionBy(*keys, "_blk").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (d.join(blk, [*keys, "_blk"], "left")
            .withColumn(out, F.greatest(F.max(value).over(inside), F.col("_before")))
            .drop("_blk", "_before"))


def with_prev_value(df: DataFrame, keys: list[str], order: str | list[str], value: str,
                    out: str, block: int | Column = BLOCK) -> DataFrame:
    """Adds ``out``: ``value`` of the nearest earlier row (by ``order``) that has one."""
    d = _blocked(df, order, block)
    blk = d.filter(F.col(value).isNotNull()).groupBy(*keys, "_blk").agg(
        F.max_by(value, order).alias("_blast"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blk = blk.select(*keys, "_blk", F.last("_blast", ignorenulls=True).over(before).alias("_before"))
    inside = (Window.partitionBy(*keys, "_blk").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (d.join(blk, [*keys, "_blk"], "left")
            .withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(inside),
                                        F.col("_before")))
            .drop("_blk", "_before"))


def with_running_count(df: DataFrame, keys: list[str], order: str | list[str], flag: str,
                       out: str, block: int | Column = BLOCK) -> DataFrame:
    """Adds ``out``: the number of true ``flag`` rows up to and including this row."""
    d = _blocked(df, order, block)
    one = F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0))
    blk = d.groupBy(*keys, "_blk").agg(F.sum(one).alias("_bn"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blk = blk.select(*keys, "_blk", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_before"))
    inside = (Window.partitionBy(*keys, "_blk").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (d.join(blk, [*keys, "_blk"], "left")
            .withColumn(out, F.sum(one).over(inside) + F.col("_before"))
            .drop("_blk", "_before"))
