"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order.  A document's virtual
finish time is the number of words its source has served up to its end, divided
by the source's weight; serving in that order gives every source its share at
any moment.  A source may be served several times over.  The queue stops when
the budget is spent: at that virtual time a source has been served
``weight * time`` words, or all it may give.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.columns import carried
from tillwise.session import stored

ROWS_PER_BUCKET = 10_000
_WORD = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"


def word_count(text: str):
    """Number of runs of anything but ASCII white space in a column; null has none."""
    marks = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), _WORD, "x")
    return F.length(F.btrim(marks, F.lit(" \t\n\x0b\x0c\r"))).cast("long")


_ADDED = ("size", "source_size", "target", "taken", "finish_time", "round_time")


def _in_order(served: DataFrame) -> DataFrame:
    order = [F.col("finish_time").asc_nulls_last(), F.col("doc_id")]
    return served.repartitionByRange(*order).sortWithinPartitions(*order)


def _stop_time(sources: DataFrame, budget: float) -> float:
    """The virtual time at which the sources have together been served ``budget`` words."""
    time, full = -1.0, -1
    while True:
        done = F.col("_limit") <= F.col("_weight") * F.lit(time)
        spent, rate, now = sources.agg(
            F.sum(F.when(done, F.col("_limit")).otherwise(0.0)), F.sum(F.when(done, 0.0).otherwise(F.col("_weight"))), F.count(F.when(done, 1))
        ).first()
        if not rate:
            return math.inf
        if now == full:
            return time
        time, full = max(time, (budget - (spent or 0.0)) / rate), now


def mix_sources(
    docs: DataFrame, weights: DataFrame, repeats: int = 3, share: float = 1.0, seed: int = 17, keep: list[str] | None = None
) -> DataFrame:
    """One row per document, in order of virtual finish time, with what the mix takes of it.

    ``docs`` needs doc_id, text and source, ``weights`` source and weight (above
    0; null is a source too, a source without a weight gives nothing).  The
    budget is ``share`` of all words; no document is taken more than ``repeats``
    times.  Added columns: size (words), source_size, target (the words its
    source shall give), taken (words taken, repeats counted; the document that
    a source is serving when the budget is spent is taken in part),
    finish_time and round_time (what each repeat adds to it).  Columns of these names are replaced.  Null and empty texts
    have size 0 and nothing taken.  ``keep`` names the columns of ``docs`` to
    return besides (default: all).  The order depends on ``seed`` and on the
    rows alone, so reruns agree.
    """
    keep = carried(docs, _ADDED, keep)
    sized = docs.select(*dict.fromkeys([*keep, "doc_id", "source"]), word_count("text").alias("size"))
    sized = sized.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "size"))
    sized = sized.withColumn("_name", F.coalesce("source", F.lit(""))).withColumn("_unnamed", F.col("source").isNull())
    buckets = max(1, math.ceil(docs.count() / ROWS_PER_BUCKET))
    sized = sized.withColumn("_bucket", F.floor((F.shiftright("_order", 11) / F.lit(2.0**53) + 0.5) * buckets))
    if "text" not in keep:
        sized = stored(sized)  # narrow rows, so that the texts are read once
    by_source = ["_name", "_unnamed"]
    parts = stored(sized.groupBy(*by_source, "_bucket").agg(F.sum("size").alias("_words")))
    weights = weights.select(F.coalesce("source", F.lit("")).alias("_name"), F.col("source").isNull().alias("_unnamed"), F.col("weight").cast("double").alias("_weight"))
    sources = stored(
        parts.groupBy(*by_source).agg(F.sum("_words").alias("source_size")).join(weights, by_source, "left")
        .fillna(0.0, "_weight").withColumn("_limit", F.when(F.col("_weight") > 0, F.col("source_size") * float(repeats)).otherwise(0.0))
    )
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    sources = sources.withColumn("target", F.least("_limit", F.when(F.col("_weight") > 0, F.col("_weight") * F.lit(_stop_time(sources, budget))).otherwise(0.0)))
    earlier = Window.partitionBy(*by_source).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).drop("_words").join(sources, by_source)
    within = Window.partitionBy(*by_source, "_bucket").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queued = sized.withColumn("_end", F.sum("size").over(within)).join(parts, [*by_source, "_bucket"])
    queued = queued.withColumn("_end", F.col("_end") + F.col("_before"))
    left = F.round("target").cast("long") - (F.col("_end") - F.col("size"))
    taken = sum((F.least("size", F.greatest(F.lit(0), left - F.col("source_size") * n)) for n in range(repeats)), F.lit(0))
    return _in_order(
        queued.withColumn("taken", taken.cast("long"))
        .withColumn("finish_time", F.when(F.col("_weight") > 0, F.col("_end") / F.col("_weight")))
        .withColumn("round_time", F.when(F.col("_weight") > 0, F.col("source_size") / F.col("_weight")))
        .select(*dict.fromkeys([*keep, "doc_id"]), "size", "source_size", "target", "taken", "finish_time", "round_time")
    )


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """(source, weight): the sources in code-point order, null last, weigh what ``cycle`` says in turn."""
    ordered = docs.select("source").distinct().orderBy(F.col("source").asc_nulls_last())
    ranked = ordered.rdd.zipWithIndex().map(lambda x: (x[0][0], float(cycle[x[1] % len(cycle)])))
    return docs.sparkSession.createDataFrame(ranked, "source string, weight double")


def mixture(docs: DataFrame, weights: DataFrame, repeats: int = 3, share: float = 1.0, seed: int = 17) -> DataFrame:
    """The mix itself: a row of ``docs`` for every time it is served, in serving order.

    Added to the columns of ``mix_sources``: copy (0 for the first time) and
    words, how many words of this copy count: all, but for the document that a
    source is serving when the budget is spent.
    """
    served = mix_sources(docs.drop("copy", "words"), weights, repeats, share, seed).where("taken > 0")
    served = served.withColumn("copy", F.explode(F.expr("sequence(0, cast(ceil(taken / size) as int) - 1)")))
    served = served.withColumn("words", F.least("size", F.col("taken") - F.col("copy") * F.col("size")))
    return _in_order(served.withColumn("finish_time", F.col("finish_time") + F.col("copy") * F.col("round_time")).drop("round_time"))
