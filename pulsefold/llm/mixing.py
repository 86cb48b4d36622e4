"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.llm.common import stored, table, with_rank, words

WEIGHTS = (5.0, 2.0, 1.0)  # repeated over the sources in order of their names
TOTAL_SHARE = 1.5          # words in the mix per word of the corpus
MOST_COPIES = 2            # no document is taken more often
NEWTON_STEPS = 60
BINS = 1 << 12
FILL_ROUNDS = 3


def source_targets(sizes: DataFrame, total_share: float = TOTAL_SHARE) -> DataFrame:
    """Adds ``target`` to (source, source_size): weighted shares, capped, excess dealt again.

    Sources are weighted in order of their names' code points, a null name last.
    """
    named = sizes.withColumn("unnamed", F.col("source").isNull()).withColumn("name", F.coalesce("source", F.lit("")))
    ranked = stored(with_rank(named.withColumn("all", F.lit(0)), ["all"], ["unnamed", "name"], "place")
                    .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)),
                                                       (F.col("place") % len(WEIGHTS) + 1).cast("int"))))
    cap = (F.col("source_size") * MOST_COPIES).cast("double")
    words_wanted = total_share * float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    # A source is full once its share reaches its cap; what it cannot take raises the others' share.
    unit, full = 0.0, -1
    while True:
        is_full = F.col("weight") * F.lit(unit) >= cap
        n, taken, weight = ranked.agg(F.count_if(is_full), F.sum(F.when(is_full, cap)),
                                      F.sum(F.when(~is_full, F.col("weight")))).first()
        if n == full or not weight:
            break
        full, unit = n, (words_wanted - (taken or 0.0)) / weight
    share = F.when(F.lit(not weight), cap).otherwise(F.least(cap, F.col("weight") * F.lit(unit)))
    return ranked.select("source", "unnamed", "name", "source_size", share.alias("target"))


IDS = ["unnamed", "name"]  # a source, without nulls


def rate_of(size: Column, tilt: Column) -> Column:
    """Copies of a document before rounding: exponential in its size, up to the limit on copies."""
    return F.least(F.exp(F.least(tilt * size, F.lit(1.0))), F.lit(float(MOST_COPIES)))


def tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``tilt`` to each source of ``targets``: the multiplier that makes its documents meet the target.

    Among all rates that do, those of the form ``exp(tilt * size)`` stay closest, in relative
    entropy, to taking each document once.  The convex dual has one unknown per source.
    Every Newton step sums gradient and curvature over all documents of all sources at once;
    ``sizes`` counts them by source and size.  A step that leaves the interval known to hold
    the solution is replaced by its middle.
    """
    full = F.col("target") >= MOST_COPIES * F.col("source_size")  # every document at its limit
    start = F.when(full, 1.0).otherwise(F.log(F.col("target") / F.col("source_size")) * F.col("docs") / F.col("source_size"))
    state = stored(targets.join(sizes.where("size > 0").groupBy(*IDS).agg(F.sum("docs").alias("docs")), IDS, "left")
                   .withColumn("tilt", F.coalesce(start, F.lit(0.0)))
                   .withColumn("low", F.lit(-50.0)).withColumn("high", F.lit(1.0)).withColumn("gap", F.lit(None).cast("double")))
    size, tilt, gap = F.col("size"), F.col("tilt"), F.col("gap")
    rate = rate_of(size, tilt)
    near = F.abs(gap) <= F.greatest(F.lit(0.5), F.col("target") * 1e-7)
    for _ in range(NEWTON_STEPS):
        sums = sizes.join(state.select(*IDS, "tilt"), IDS).groupBy(*IDS).agg(
            F.sum(F.col("docs") * size * rate).alias("words"),
            F.sum(F.when(rate < MOST_COPIES, F.col("docs") * size * size * rate)).alias("slope"))
        # On logarithms, in which a source of equal documents takes one step; rounded, so that reruns agree.
        newton = F.round(tilt - F.log(F.col("words") / F.col("target")) * F.col("words") / F.col("slope"), 12)
        state = stored(
            state.join(sums, IDS).withColumn("gap", F.col("words") - F.col("target"))
            .withColumn("low", F.when(gap < 0, tilt).otherwise(F.col("low")))
            .withColumn("high", F.when(gap > 0, tilt).otherwise(F.col("high")))
            .withColumn("tilt", F.when(near, tilt).when((newton > F.col("low")) & (newton < F.col("high")), newton)
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .select(*state.columns))
        if state.where(~near).isEmpty():
            break
    return state.select(*targets.columns, "tilt")


def sized(docs: DataFrame, text: str, source: str, key: str) -> DataFrame:
    """``docs`` with the columns that the mix decides on: size, source, and a place in a fixed random order."""
    return (docs.withColumn("size", F.size(words(F.col(text))).cast("long"))
            .withColumn("unnamed", F.col(source).isNull()).withColumn("name", F.coalesce(F.col(source), F.lit("")))
            .withColumn("luck", (F.pmod(F.xxhash64(F.lit("mix"), key), F.lit(1 << 40)) + 0.5) / (1 << 40)))


def placed(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds each row's rate, its whole copies, and where it stands in its source's line for one more.

    The larger the rest of a rate, the further ahead: about those rows whose
    luck is below their rest come before the middle.
    """
    whole = F.floor(F.col("rate") + 1e-9)  # a rate a rounding error below a whole number is that number
    rest = F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0))
    return (rows.join(sources, IDS).withColumn("rate", rate_of(F.col("size"), F.col("tilt"))).withColumn("whole", whole)
            .withColumn("at", F.floor(F.col("luck") / (F.col("luck") + rest) * (1 << 40)))
            .withColumn("bin", F.floor(F.col("at") / ((1 << 40) // BINS))))


def mix_plan(rows: DataFrame) -> DataFrame:
    """One row per source of ``rows`` (see ``sized``): all that is needed to decide on each of its documents."""
    sizes = stored(rows.groupBy(*IDS, "size").agg(F.count(F.lit(1)).alias("docs")))
    source = F.when(~F.col("unnamed"), F.col("name"))
    totals = sizes.groupBy(*IDS).agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = stored(source_targets(totals.withColumn("source", source)).drop("source"))
    sources = tilts(sizes, targets)
    lined = stored(placed(rows, sources).select(*IDS, "bin", "at", "size", "whole"))
    sure = lined.groupBy(*IDS).agg(F.sum(F.col("whole") * F.col("size")).alias("sure"))
    return _extra_copies(lined, stored(sources.join(sure, IDS).withColumn(
        "more", F.greatest(F.col("target") - F.col("sure"), F.lit(0.0)))))


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``copies`` to rows, each decided on its own by the plan for its source."""
    ahead = (F.col("bin") < F.col("edge_bin")) | ((F.col("bin") == F.col("edge_bin")) & (F.col("at") <= F.col("edge_at")))
    copies = F.col("whole") + ((ahead | F.array_contains("fill", F.col("at"))) & (F.col("whole") < MOST_COPIES)).cast("long")
    return placed(rows, plan).withColumn("copies", F.when(F.col("size") == 0, F.lit(1)).otherwise(copies))


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """One row per document: how often (``copies``) and with how many words (``taken``) the mix uses it.

    A document's ``rate`` is exponential in its size, with a tilt that makes its
    source meet its target (see ``tilts``).  Rates become copies: each document gets the whole part
    of its rate, and one more goes to the first in line until the target is
    reached.  The last gap is filled by the documents that fit it best, so a source misses its target
    by less than its shortest documents, or by one document if it has few.

    A null text has no words and one free copy; documents without a source form
    a source of their own.  Rows that repeat a key are treated alike, and an
    empty table gives no rows.  The same input always gives the same mix.
    """
    rows = stored(sized(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(text).alias("text")),
                        "text", "source", "key").drop("text"))
    return with_copies(rows, mix_plan(rows)).select(
        F.col("key").alias(key), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "copies", "rate", "source")


def _extra_copies(lined: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds to each source how far down its line one more copy is taken, and what fills the gap."""
    upto = Window.partitionBy(*IDS).orderBy("bin")
    bins = (lined.groupBy(*IDS, "bin").agg(F.sum("size").alias("n")).withColumn("sum", F.sum("n").over(upto))
            .join(sources.select(*IDS, "more"), IDS))
    # The first bin that would pass the target; its documents are looked at one by one.
    edge = stored(bins.groupBy(*IDS, "more").agg(
        F.coalesce(F.min(F.when(F.col("sum") > F.col("more"), F.col("bin"))), F.lit(BINS)).alias("edge_bin"),
        F.coalesce(F.max(F.when(F.col("sum") <= F.col("more"), F.col("sum"))), F.lit(0)).alias("before")))
    within = Window.partitionBy(*IDS).orderBy("at")
    inside = (lined.join(edge, IDS).where(F.col("bin") == F.col("edge_bin"))
              .withColumn("sum", F.col("before") + F.sum("size").over(within)).where(F.col("sum") <= F.col("more"))
              .groupBy(*IDS).agg(F.max("at").alias("edge_at"), F.max("sum").alias("sum")))
    state = stored(edge.join(inside, IDS, "left").select(
        *IDS, "edge_bin", F.coalesce("edge_at", F.lit(-1)).alias("edge_at"),
        (F.col("more") - F.coalesce("sum", "before")).alias("gap"), F.array().cast("array<bigint>").alias("fill")))
    for _ in range(FILL_ROUNDS):
        free = (lined.join(state, IDS).where(F.col("whole") < MOST_COPIES)
                .where((F.col("bin") > F.col("edge_bin")) | ((F.col("bin") == F.col("edge_bin")) & (F.col("at") > F.col("edge_at"))))
                .where((F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")) & ~F.array_contains("fill", F.col("at"))))
        best = free.groupBy(*IDS).agg(F.min(F.struct(F.abs(F.col("gap") - F.col("size")).alias("miss"), "at", "size")).alias("b"))
        state = stored(state.join(best, IDS, "left").select(
            *IDS, "edge_bin", "edge_at", (F.col("gap") - F.coalesce("b.size", F.lit(0))).alias("gap"),
            F.when(F.col("b").isNull(), F.col("fill")).otherwise(F.array_append("fill", F.col("b.at"))).alias("fill")))
    return stored(sources.join(state.drop("gap"), IDS))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of every row of ``documents`` in a mix of its sources."""
    return mix(table(spark, folder, "documents"))
