"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the (a, b) ``edges``; root is the component's least node.

    Each round hangs every node and its neighbours onto the least of them, so
    paths shrink by more than half and a few rounds suffice.  Edges without
    both ends are ignored.
    """
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(ends.where(edges["a"].isNotNull() & edges["b"].isNotNull()).distinct())
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == state:
            break
        state = tuple(seen)
        both = links.unionAll(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        hung = both.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = stored(hung.where("a > b").distinct())
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        roots.select("b", F.col("b")))
