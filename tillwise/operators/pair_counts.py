"""Counting code pairs over all invoices without a row per pair and invoice.

A task turns its invoices' codes into numbers, makes their pairs as whole
columns, and adds equal ones up before Spark gathers the pairs of all tasks by their
first product.  A task passes on all partners of a product in few rows, as most tasks
of a large table find most pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise import schema as S
from tillwise.session import share_package

#: Pairs that a task gathers before it adds equal ones up, and different pairs that it holds before it passes them on.
PAIRS_AT_ONCE = 1 << 22
PAIRS_HELD = 1 << 23

#: Pairs of the first codes that a task sees are added up in a square table of this many rows, without sorting.
TABLE_CODES = 5000

#: Partners of a product in one row between the tasks.
PARTNERS_A_ROW = 256


def _added_up(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key with the sum of its weights."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(weights[order], starts) if len(starts) else weights


def _block_pairs(codes: np.ndarray, n: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of each position with those from its start to its end: both codes and the number of line pairs.

    Each step pairs every position with its next partner, so that the arrays at hand stay small.
    """
    many = np.maximum(ends - starts, 0)
    order = np.argsort(-many, kind="stable")
    first, lines, partner = codes[order], n[order], starts[order]
    for step, left in enumerate(np.searchsorted(-many[order], -np.arange(many.max(initial=0)))):
        second = partner[:left] + step
        yield first[:left], codes[second], lines[:left] * n[second]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each pair of the batches' invoices with its number of line pairs, those of one first product next to each other."""
    numbers: dict[str, int] = {}
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = settled = 0
    table = np.zeros((TABLE_CODES, TABLE_CODES), np.int64)
    cells = table.reshape(-1)

    def rows(first: np.ndarray, second: np.ndarray, weights: np.ndarray, names: pa.Array) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(weights), 1 << 16):
            part = slice(i, i + (1 << 16))
            columns = [names.take(pa.array(first[part])), names.take(pa.array(second[part])), pa.array(weights[part])]
            yield pa.RecordBatch.from_arrays(columns, ["Product1", "Product2", "w"])

    def in_order() -> tuple[pa.Array, np.ndarray]:
        names = pa.array(list(numbers), pa.string())
        order = pc.sort_indices(names)
        return names.take(order), order.to_numpy().astype(np.int64)

    def held_rows() -> Iterator[pa.RecordBatch]:
        keys, weights = _added_up(*map(np.concatenate, zip(*held)))
        names, order = in_order()
        place = np.argsort(order)
        a, b = place[keys >> 32], place[keys & 0xFFFFFFFF]
        first, second = np.minimum(a, b), np.maximum(a, b)
        by_first = np.argsort(first, kind="stable")
        yield from rows(first[by_first], second[by_first], weights[by_first], names)

    for batch in batches:
        lists = batch.column("codes")
        encoded = lists.flatten().dictionary_encode()
        known = np.array([numbers.setdefault(code, len(numbers)) for code in encoded.dictionary.to_pylist()], np.int64)
        codes, n = known[encoded.indices.to_numpy()], batch.column("n").flatten().to_numpy()
        sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        split = np.repeat(ends - sizes + batch.column("split").to_numpy(), sizes)
        here, ends = np.arange(len(codes)), np.repeat(ends, sizes)
        whole = np.repeat(batch.column("split").to_numpy() == 0, sizes)
        # In a block of two pieces, only codes of the first are paired, with those of the second.
        starts = np.where(whole, here + 1, np.where(here < split, split, ends))
        repeated = whole & (n > 1)
        same = codes[repeated], codes[repeated], n[repeated] * (n[repeated] - 1) // 2
        all_fit = len(numbers) <= TABLE_CODES
        for a, b, weights in chain([same], _block_pairs(codes, n, starts, ends)):
            if not all_fit:
                beyond = np.maximum(a, b) >= TABLE_CODES
                held.append((np.minimum(a, b)[beyond] << 32 | np.maximum(a, b)[beyond], weights[beyond]))
                size += len(held[-1][0])
                a, b, weights = a[~beyond], b[~beyond], weights[~beyond]
            np.add.at(cells, a * TABLE_CODES + b, weights)
            if size > 2 * settled + PAIRS_AT_ONCE:
                held = [_added_up(*map(np.concatenate, zip(*held)))]
                size = settled = len(held[0][0])
            if settled > PAIRS_HELD:
                yield from held_rows()
                held, size, settled = [], 0, 0
    if held:
        yield from held_rows()
    names, order = in_order()
    order = order[order < TABLE_CODES]
    names = pa.array(list(numbers), pa.string()).take(pa.array(order))
    for low in range(0, len(order), 100):
        some = order[low : low + 100]
        both = table[some][:, order] + table[:, some].T[:, order]
        both[np.arange(len(some)), np.arange(len(some)) + low] //= 2
        first, second = np.nonzero(np.triu(both, low))
        yield from rows(first + low, second, both[first, second], names)


def _count_by_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of :func:`_count`, some hundred partners of a product to a row."""
    for pairs in _count(batches):
        first, second, weights = pairs.columns
        changes = np.flatnonzero(pc.not_equal(first[1:], first[:-1]).to_numpy(zero_copy_only=False)) + 1
        cuts = np.union1d(changes, np.arange(0, len(first), PARTNERS_A_ROW))
        ends = pa.array(np.append(cuts, len(first)), pa.int32())
        columns = [first.take(pa.array(cuts)), pa.ListArray.from_arrays(ends, second), pa.ListArray.from_arrays(ends, weights)]
        yield pa.RecordBatch.from_arrays(columns, ["Product1", "partners", "w"])


def _added_up_by_partner(product: pa.Table) -> pa.Table:
    """The partners of one product, each with the sum of its line pairs in all tasks."""
    partners = pc.list_flatten(product["partners"].combine_chunks()).dictionary_encode()
    total = np.zeros(len(partners.dictionary), np.int64)
    np.add.at(total, partners.indices.to_numpy(), pc.list_flatten(product["w"].combine_chunks()).to_numpy())
    first = pa.repeat(product["Product1"][0], len(total))
    return pa.Table.from_arrays([first, partners.dictionary, pa.array(total)], ["Product1", "Product2", "w"])


def count_pairs(counts: DataFrame, piece_codes: int = 1000) -> DataFrame:
    """Line pairs per code pair Product1 <= Product2 over all invoices, in column ``w``.

    ``counts`` has the lines ``n`` per (invoice, stock_code).  An invoice of more than
    ``piece_codes`` codes is cut into pieces, and each two of them are paired in a task of their own.
    """
    share_package(counts.sparkSession)
    baskets = counts.groupBy(S.INVOICE).agg(F.collect_list(F.struct(F.col(S.STOCK_CODE).alias("code"), F.col("n").cast("bigint").alias("n"))).alias("lines"))
    last = F.floor((F.size("lines") - 1) / piece_codes).cast("int")
    first = baskets.select("*", F.explode(F.sequence(F.lit(0), last)).alias("i"))
    blocks = first.select("*", F.explode(F.sequence("i", last)).alias("j"))
    piece = lambda at: F.slice("lines", F.col(at) * piece_codes + 1, F.lit(piece_codes))
    both = F.when(F.col("i") == F.col("j"), piece("i")).otherwise(F.concat(piece("i"), piece("j")))
    split = F.when(F.col("i") == F.col("j"), 0).otherwise(piece_codes).cast("bigint")
    dealt = blocks.select(S.INVOICE, "i", "j", both.alias("lines"), split.alias("split")).repartition(S.INVOICE, "i", "j")
    lists = dealt.select("lines.code", "lines.n", "split").toDF("codes", "n", "split")
    made = lists.mapInArrow(_count_by_first, "Product1 string, partners array<string>, w array<bigint>")
    return made.groupBy("Product1").applyInArrow(_added_up_by_partner, "Product1 string, Product2 string, w bigint")
