"""Market-basket mining: frequent itemsets and pair association rules.

Baskets are sets of distinct codes per invoice.  Item supports prune the
candidate pairs first (a pair cannot be more frequent than either item), so
only items that can still qualify are paired.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise import schema as S
from tillwise.operators.pair_counts import count_pairs
from tillwise.session import share_package, stored


def invoice_item_sets(clean: DataFrame) -> DataFrame:
    """(invoice, stock_code) with each code once per invoice."""
    return clean.select(S.INVOICE, S.STOCK_CODE).distinct()


def association_rules(clean: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Rules A -> B over pairs of different codes with support b(A,B)/N >= ``min_support``."""
    return rules_between_items(stored(invoice_item_sets(clean)), min_support)


def rules_between_items(items: DataFrame, min_support: float) -> DataFrame:
    """:func:`association_rules` from stored :func:`invoice_item_sets`."""
    n = items.select(S.INVOICE).distinct().count()
    if n == 0:
        return items.sparkSession.createDataFrame(
            [], "antecedent string, consequent string, baskets bigint, support double, confidence double, lift double"
        )
    min_count = min_support * n
    item_support = items.groupBy(S.STOCK_CODE).agg(F.count(F.lit(1)).alias("b"))
    frequent = item_support.filter(F.col("b") >= min_count)
    kept = items.join(frequent.select(S.STOCK_CODE), S.STOCK_CODE, "left_semi")
    pairs = count_pairs(kept.withColumn("n", F.lit(1))).toDF("a", "c", "baskets").filter(F.col("baskets") >= min_count)
    both = pairs.select(F.col("a").alias("antecedent"), F.col("c").alias("consequent"), "baskets").unionByName(
        pairs.select(F.col("c").alias("antecedent"), F.col("a").alias("consequent"), "baskets")
    )
    sa = frequent.select(F.col(S.STOCK_CODE).alias("antecedent"), F.col("b").alias("_ba"))
    sc = frequent.select(F.col(S.STOCK_CODE).alias("consequent"), F.col("b").alias("_bc"))
    return both.join(sa, "antecedent").join(sc, "consequent").select(
        "antecedent",
        "consequent",
        "baskets",
        (F.col("baskets") / F.lit(n)).alias("support"),
        (F.col("baskets") / F.col("_ba")).alias("confidence"),
        (F.col("baskets") / F.col("_ba") / (F.col("_bc") / F.lit(n))).alias("lift"),
    )


#: Baskets that are mined together, about.
BASKETS_AT_ONCE = 200_000


def _item_bits(baskets: pa.Table, least: int) -> tuple[list[str], np.ndarray]:
    """The codes in at least ``least`` of the baskets, rarest first, each with one bit per basket."""
    lists = baskets.column("items").combine_chunks()
    codes = lists.flatten().dictionary_encode()
    numbers = codes.indices.to_numpy()
    places = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())[np.argsort(numbers, kind="stable")]
    counts = np.bincount(numbers, minlength=len(codes.dictionary))
    ends = np.cumsum(counts)
    chosen = [i for i in np.argsort(counts, kind="stable") if counts[i] >= least]
    bits = np.zeros((len(chosen), -(-len(lists) // 64) * 8), np.uint8)
    for row, i in zip(bits, chosen):
        held = np.zeros(len(row) * 8, bool)
        held[places[ends[i] - counts[i] : ends[i]]] = True
        row[:] = np.packbits(held)
    return codes.dictionary.take(pa.array(chosen, pa.int64())).to_pylist(), bits.view(np.uint64)


def _supersets(held: list[str], codes: list[str], bits: np.ndarray, least: int) -> Iterator[tuple[list[str], int]]:
    """All sets of ``held`` and some of ``codes`` that at least ``least`` baskets hold, with their number."""
    counts = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    enough = np.flatnonzero(counts >= least)
    codes, bits = [codes[i] for i in enough], bits[enough]
    for i, count in enumerate(counts[enough].tolist()):
        yield [*held, codes[i]], count
        if i + 1 < len(codes):
            yield from _supersets([*held, codes[i]], codes[i + 1 :], bits[i + 1 :] & bits[i], least)


def _frequent_here(needed: int, n: int, baskets: pa.Table) -> pa.Table:
    least = -(-needed * len(baskets) // n)
    found = list(_supersets([], *_item_bits(baskets, least), least))
    return pa.table({"items": pa.array([s for s, _ in found], pa.list_(pa.string())), "baskets": pa.array([c for _, c in found], pa.int64())})


def _count_here(baskets: pa.Table, sets: pa.Table) -> pa.Table:
    codes, bits = _item_bits(baskets, 1) if len(baskets) else ([], None)
    row = {code: i for i, code in enumerate(codes)}
    count = lambda items: int(np.bitwise_count(np.bitwise_and.reduce(bits[[row[c] for c in items]])).sum()) if all(c in row for c in items) else 0
    return pa.table({"items": sets.column("items"), "baskets": pa.array([count(x) for x in sets.column("items").to_pylist()], pa.int64())})


def frequent_itemsets(clean: DataFrame, min_support: float = 0.01) -> DataFrame:
    """All code sets, of any size, held by at least ``min_support`` of the invoices, each with its number of invoices.

    The invoices are dealt into parts of similar size, and each part is mined by
    itself.  A set that is frequent overall is so in at least one part, so the sets found
    are all that can be; they are then counted in every part.  Sets list codes in binary text order.
    """
    share_package(clean.sparkSession)
    baskets = stored(clean.groupBy(S.INVOICE).agg(F.collect_set(S.STOCK_CODE).alias("items")).select(F.hash(S.INVOICE).alias("part"), "items"))
    n = baskets.count()
    if not n:
        return baskets.select("items", F.lit(0).cast("bigint").alias("baskets"))
    needed = max(1, math.ceil(Decimal(str(min_support)) * n))  # in exact arithmetic
    parts = -(-n // BASKETS_AT_ONCE)
    dealt = baskets.withColumn("part", F.pmod("part", F.lit(parts)))
    found = dealt.groupBy("part").applyInArrow(lambda part: _frequent_here(needed, n, part), "items array<string>, baskets bigint")
    found = found.withColumn("items", F.sort_array("items"))
    if parts == 1:
        return found
    sets = stored(found.select("items").distinct())
    asked = sets.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    counted = dealt.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(lambda part, sets: _count_here(part, sets), "items array<string>, baskets bigint")
    return counted.groupBy("items").agg(F.sum("baskets").alias("baskets")).where(F.col("baskets") >= needed)
