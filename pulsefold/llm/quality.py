"""Quality rules for documents, judged with the record of the host they come from."""

from __future__ import annotations

from math import asin, pi, sin, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm.common import bind, stored, table, words

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8  # words in a window that counts as repeated text

OUTLYING = 1.0  # standard deviations of the hosts' prior from which a host is trusted or suspect


def repeated_words(tokens: Column, size: int = WINDOW) -> Column:
    """How many words lie in a window of ``size`` words that the array holds twice or more."""
    def longer(by: int):
        # From hashes of spans, those of the spans that are ``by`` words longer.
        return lambda hashes: F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - by, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get(hashes, i + by)))

    hashes, span = F.transform(tokens, lambda w: F.xxhash64(w)), 1
    while span < size:
        by = min(span, size - span)
        hashes, span = bind(hashes, longer(by)), span + by

    def starts(hashes: Column) -> Column:
        # Sorting brings equal windows together; each compares with its neighbours.
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        def twice(s: Column) -> Column:
            return F.filter(s, lambda x, k: F.coalesce(x.h == F.get(s, k - 1).h, F.lit(False))
                            | F.coalesce(x.h == F.get(s, k + 1).h, F.lit(False)))
        return F.sort_array(F.transform(bind(placed, twice), lambda x: x.i))

    def covered(at: Column) -> Column:
        # Overlapping windows share words: each adds only what lies past the one before.
        first = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(at, first, lambda a, s: F.struct(
            (a.n + s + size - F.greatest(a.end, s)).alias("n"), (s + size).alias("end")), lambda a: a.n)

    return bind(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(starts(h))))


def measures(docs: DataFrame, text: str = "text", host: str = "source", key: str = "doc_id") -> DataFrame:
    """One narrow row per document: its counts and which rules it breaks."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        F.col(key), F.col(host).alias("host"), words(F.col(text)).alias("w"), lines.alias("l"),
        (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    counted = counted.select(
        key, "host", "n_symbols",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
        F.size("l").alias("n_lines"),
        repeated_words(F.col("w")).cast("long").alias("n_repeat_words"),
        bind(F.col("w"), lambda w: F.size(F.filter(
            w, lambda x, i: F.coalesce(x == F.get(w, i - 1), F.lit(False))))).alias("n_stutter"))
    n = F.col("n_words")
    return (counted
            .withColumn("base_failed", (n < 20) | (100 * F.col("n_repeat_words") > 30 * n))
            .withColumn("faulty", (10 * F.col("n_symbols") > n) | (5 * F.col("n_stutter") > n))
            .withColumn("repetitive", 10 * F.col("n_dup_lines") > 3 * F.col("n_lines")))


def host_verdicts(rows: DataFrame) -> DataFrame:
    """(host, fault_rate, verdict) from per-document rows.

    A host's share of failing documents is shrunk towards the corpus by a beta
    prior fitted to all hosts by its first two moments, so that three bad
    pages out of three do not condemn a host as surely as 3,000 out of 3,000.
    The same prior says which shares are unusual: a host far below most others is
    trusted, one far above is suspect, and where all hosts are alike, none is either.
    """
    failed = (F.col("base_failed") | F.col("faulty")).cast("double")
    hosts = stored(rows.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(failed).alias("bad")))
    share = F.col("bad") / F.col("n")
    seen = hosts.agg(F.sum("bad") / F.sum("n"), F.avg(share), F.var_pop(share), F.avg(1 / F.col("n"))).first()
    mean, middle, spread, inverse = (float(x or 0.0) for x in seen)
    # Part of the spread between hosts is only the noise of small hosts.
    noise = middle * (1 - middle) * inverse
    true_spread = max(spread - noise, 1e-6)
    strength = max(middle * (1 - middle) / true_spread - 1, 1.0)
    rate = (F.col("bad") + mean * strength) / (F.col("n") + strength)
    # On the arcsine scale, a beta distribution spreads alike around any mean.
    centre, reach = asin(sqrt(mean)), OUTLYING / (2 * sqrt(strength + 1))
    low, high = (sin(min(max(x, 0.0), pi / 2)) ** 2 for x in (centre - reach, centre + reach))
    return hosts.select("host", rate.alias("fault_rate")).withColumn(
        "verdict", F.when(F.col("fault_rate") < low, "trusted")
        .when(F.col("fault_rate") > high, "suspect").otherwise("ordinary"))


def judge(docs: DataFrame, text: str = "text", host: str = "source", key: str = "doc_id") -> DataFrame:
    """One row per document with its counts, its host's verdict and ``kept``.

    The base rules (under 20 words, or over 30 % of words in repeated
    windows) always reject.  Symbol-laden and stuttering documents are
    rejected too, unless the host is trusted.  At a suspect host, many repeated
    lines also reject.  A document that breaks no rule stays, whatever its host.

    A null text has no words and fails.  Documents without a host are judged
    together as one host.  Repeated rows are judged each, an empty table gives
    no rows, and other columns of ``docs`` are ignored.
    """
    rows = stored(measures(docs, text, host, key))
    verdicts = host_verdicts(rows)
    # A null host joins through a flag and a text, so that the join keeps plain equality.
    named = lambda df: df.withColumn("_none", F.col("host").isNull()).withColumn("_host", F.coalesce("host", F.lit("")))
    joined = named(rows).join(named(verdicts).drop("host"), ["_none", "_host"], "left")
    rejected = (F.col("base_failed")
                | (F.col("faulty") & (F.col("verdict") != "trusted"))
                | (F.col("repetitive") & (F.col("verdict") == "suspect")))
    return joined.select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~rejected).alias("kept"), "host", "fault_rate", "verdict")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every row of ``documents``."""
    return judge(table(spark, folder, "documents"))
