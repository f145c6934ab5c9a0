"""Documents with nearly the same word shingles, by an R-tree over count vectors.

A document's shingles are hashed into groups, and the number in each group is
one coordinate of a point.  Two documents share at most the sum of the smaller
coordinates; for a node of the tree, whose box has the largest coordinate of
all points below, the same sum bounds what any of them can share.  Only pairs
that pass the bound are verified on their shingles.

One tree over a whole corpus would lie in one task and, in so many dimensions,
prune little.  So documents are first gathered in neighbourhoods: two documents
meet if the least shingles of some groups agree (several sets of groups are
tried), and what meets directly or by way of others is one neighbourhood.  The
lower the wanted similarity, the more sets are tried: from 0.5 on, a pair just
similar enough fails to meet at most six times in 10**6; short documents meet
whenever they are equal in most groups.  Documents with the same shingles are joined as
one beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.runs import column, in_pieces, runs
from tillwise.llm.words import mix, shingles, slices, split_words
from tillwise.operators.graph import connected_components
from tillwise.session import stored

GROUPS = 128
#: Keys of a document, groups in a key at most, and how often a pair at the wanted similarity may share no key.
KEYS, GROUPS_PER_KEY, MISSED = range(40, GROUPS + 1), 6, 6e-6
LEAF = 32
#: Documents of a neighbourhood that one task compares with each other; larger ones are cut and their pieces paired.
PIECE = 1024
HOT_SHARE = 1000
_U = np.uint64
_NONE = np.iinfo(np.uint64).max


def _minima(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The least shingle of each group, row by row; an empty group takes that of a group drawn for it."""
    rows = len(first) - 1
    least = np.full(rows * GROUPS, _NONE, np.uint64)
    cell = np.repeat(np.arange(rows), np.diff(first)) * GROUPS + (sets % _U(GROUPS)).astype(np.int64)
    least[cell[::-1]] = sets[::-1]  # in order within a row, so the least is written last
    given = least.copy()
    empty = np.flatnonzero((least == _NONE) & np.repeat(np.diff(first) > 0, GROUPS))
    rng = np.random.default_rng(5)
    step, start = rng.integers(0, GROUPS // 2, GROUPS) * 2 + 1, rng.integers(0, GROUPS, GROUPS)
    for n in range(GROUPS):  # an odd step visits every group
        if not len(empty):
            break
        group = empty % GROUPS
        least[empty] = given[empty - group + (start[group] + n * step[group]) % GROUPS]
        empty = empty[least[empty] == _NONE]
    return least.reshape(rows, GROUPS)


def _sets(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes in order, one row after the other, and where each row's begin."""
    found, first = shingles(split_words(batch.column(batch.schema.get_field_index("text")), fold_case=True), length)
    own = [np.unique(found[a:b]) for a, b in zip(first, first[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *own]), np.concatenate(([0], np.cumsum([len(x) for x in own]))).astype(np.int64)


def chosen_groups(percent: int) -> np.ndarray:
    """The groups of each key: as few keys, of as many groups, as let pairs of ``percent`` similarity meet."""
    share = percent / 100
    equal = np.array([comb(GROUPS, n) * share**n * (1 - share) ** (GROUPS - n) for n in range(GROUPS + 1)])
    for size in range(GROUPS_PER_KEY, 0, -1):
        differs = np.array([1 - comb(n, size) / comb(GROUPS, size) for n in range(GROUPS + 1)])
        keys = next((k for k in KEYS if equal @ differs**k <= MISSED), None)
        if keys:
            break
    return np.array([np.random.default_rng(i).choice(GROUPS, size, replace=False) for i in range(keys or KEYS[-1])])


def _keys(least: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Each row's keys, from the least shingles of its groups."""
    keys = np.zeros((len(least), len(chosen)), np.uint64)
    for groups in chosen.T:
        keys = mix(keys + least[:, groups])
    return mix(keys + np.arange(len(chosen), dtype=np.uint64))


def _describe(length: int, chosen: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets, first = _sets(batch, length)
        total = np.concatenate(([_U(0)], np.cumsum(mix(sets), dtype=np.uint64)))
        other = np.concatenate(([_U(0)], np.cumsum(mix(sets ^ _U(0x5851F42D4C957F2D)), dtype=np.uint64)))
        keys = _keys(_minima(sets, first), chosen)
        offsets = pa.array(np.arange(batch.num_rows + 1) * len(chosen), pa.int32())
        yield pa.record_batch(
            {
                "doc_id": batch.column(batch.schema.get_field_index("doc_id")),
                "n_shingles": pa.array(np.diff(first), pa.int64()),
                "same": pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)),
                "same_too": pa.array((other[first[1:]] - other[first[:-1]]).view(np.int64)),
                "keys": pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64))),
            }
        )


def _shingle_sets(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets, first = _sets(batch, length)
        rest = [n for n in batch.schema.names if n != "text"]
        own = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(sets.view(np.int64)))
        yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(n)) for n in rest), own], names=[*rest, "shingles"])


class CountTree:
    """R-tree over count vectors, packed from points in order of size."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.levels = [points]
        while len(self.levels[-1]) > LEAF:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), LEAF), axis=0))

    def search(self, point: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Points that may share at least ``least`` (per point) with ``point``, likeliest first."""
        at = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            share = np.minimum(self.levels[depth][at], point).sum(axis=1)
            width = LEAF**depth
            need = least[at] if not depth else np.minimum.reduceat(least, np.arange(0, len(least), width))[at]
            fits = share >= need
            if not depth:
                return at[fits][np.argsort(-share[fits], kind="stable")]
            at = (at[fits][:, None] * LEAF + np.arange(LEAF)).reshape(-1)
            at = at[at < len(self.levels[depth - 1])]


def linked_pairs(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect whatever is linked among ``sets``; a link that would close a circle isn't looked for.

    With ``side``, only links between different sides are looked for.
    """
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")
    points = np.array([np.bincount((sets[i] % _U(GROUPS)).astype(np.int64), minlength=GROUPS) for i in order], np.int32)
    tree, part, links = CountTree(points), np.arange(len(sets)), []
    size = sizes[order]
    for n in range(1, len(order)):
        # |A and B| >= p/(100+p) * (|A|+|B|) is the same as a Jaccard similarity of p percent.
        least = np.where(np.arange(len(order)) < n, -(-percent * (size + size[n]) // (100 + percent)), 1 << 40)
        for m in tree.search(points[n], least).tolist():
            if part[n] == part[m] or side is not None and side[order[n]] == side[order[m]]:
                continue
            a, b = sets[order[n]], sets[order[m]]
            at = np.searchsorted(a, b)
            at[at == len(a)] = 0
            both = int((a[at] == b).sum())
            if 100 * both >= percent * (len(a) + len(b) - both):
                links.append((int(order[m]), int(order[n])))
                part[part == part[n]] = part[m]
    return links


def _join(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in runs(batches, "cell"):
        ids, side = column(table, "doc_id"), column(table, "piece")
        own = table.column("shingles").combine_chunks()
        at, values = own.offsets.to_numpy(), own.values.to_numpy().view(np.uint64)
        sets = [values[a:b] for a, b in zip(at, at[1:])]
        links = linked_pairs(sets, percent, side if len(np.unique(side)) > 1 else None)
        yield pa.record_batch({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})


def neighbourhoods(described: DataFrame) -> DataFrame:
    """(doc_id, place): documents that meet in a key, directly or through others, have the same place."""
    keyed = described.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("_last")).where("hub < _last")
    edges = keyed.join(shared, "key").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("place"))


def near_duplicates(docs: DataFrame, length: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (integer doc_id, text).

    A document's set is its distinct runs of ``length`` words (split at ASCII
    white space, A-Z lower-cased); one with fewer words has one run of them all.
    Documents whose sets have a Jaccard similarity of at least ``percent`` are
    linked, and component_id is the smallest doc_id reachable over links.  Null,
    empty and blank texts have an empty set and are linked with nothing, and so
    are rows without a doc_id.  Rows with the same doc_id count as linked.

    A neighbourhood of more than ``PIECE`` documents is cut into pieces that are
    compared pair by pair in tasks of their own: memory stays bounded, while the
    work within one such family grows with the square of its size.
    """
    described = stored(docs.select("doc_id", "text").mapInArrow(partial(_describe, length, chosen_groups(percent)), "doc_id bigint, n_shingles bigint, same bigint, same_too bigint, keys array<bigint>"))
    filled = described.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "same", "same_too"]
    first = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("_last"), F.count("*").alias("_n"))
    first = stored(first.where("first_id < _last").drop("_last"))
    # Copies of one text may be a large part of all rows. Fewer than HOT_SHARE texts can have that many, so those are broadcast.
    is_hot = F.col("_n") * HOT_SHARE > described.count()
    hot = F.broadcast(first.where(is_hot).drop("_n"))
    narrow = filled.select("doc_id", *same)
    copies = narrow.join(hot, same).unionByName(narrow.join(hot, same, "left_anti").join(first.where(~is_hot).drop("_n"), same))
    copies = stored(copies.where("doc_id != first_id").select("doc_id", "first_id").distinct())
    places = neighbourhoods(filled.select("doc_id", "keys").join(copies, "doc_id", "left_anti"))
    cells = in_pieces(places, "place", "doc_id", PIECE).select("cell", "piece", "doc_id")
    sets = docs.select("doc_id", "text").join(places.select("doc_id"), "doc_id").mapInArrow(partial(_shingle_sets, length), "doc_id bigint, shingles array<bigint>")
    gathered = sets.join(cells, "doc_id").repartition("cell").sortWithinPartitions("cell")
    links = gathered.mapInArrow(partial(_join, percent), "a bigint, b bigint")
    linked = connected_components(links.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))))
    return described.select("doc_id", "n_shingles").join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
