"""Ranked lexical search: the best documents for each item by the terms they share.

The documents are indexed in shards.  A shard holds, for each term, the documents
with it in blocks of 128, in narrow integers, and beside each block the best it
can offer: the most occurrences of the term and the shortest document, which is
the first, as a shard's documents are ordered by length.

A search takes an item's terms from the one that can add most to a score to the
one that can add least.  Once the terms still to come can't lift a new document
into the best found so far, only documents already met are looked up in them,
and blocks whose bound leaves such a document out are never unpacked (MaxScore
with block maxima).  Each shard gives its best, and the best of those remain.

Scores are integers, so that ranks don't depend on how the rows are dealt out.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.words import ALPHANUMERIC, slices, split_words
from tillwise.session import stored

BLOCK = 128
#: Bytes of text to a shard; a longer text has a shard of its own.
SHARD_BYTES = 16 << 20
#: Items of one pass over the index: the bound of what is sent to the tasks at once.
ITEMS = 5000
_NO_ID = np.iinfo(np.int64).min
_WIDTHS = (np.uint8, np.uint16, np.uint32)


def _pack(values: np.ndarray, lists: np.ndarray) -> dict[str, np.ndarray]:
    """Lists of integers, each in the narrowest type that its largest value allows; ``lists`` are their bounds."""
    width = np.digitize(np.maximum.reduceat(values, lists[:-1]), [1 << 8, 1 << 16]).astype(np.uint8)
    each = np.repeat(width, np.diff(lists))
    packed = {str(k): values[each == k].astype(kind) for k, kind in enumerate(_WIDTHS)}
    at = np.zeros(len(width), np.int64)
    for k in range(3):
        sizes = np.where(width == k, np.diff(lists), 0)
        at[width == k] = (np.cumsum(sizes) - sizes)[width == k]
    return packed | {"width": width, "at": at}


def _shard(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> dict:
    """The index of some documents, given as (doc_id, terms of each, hashes of all terms)."""
    ids, sizes, hashes = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(sizes, kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order))
    doc = np.repeat(place, sizes)
    by_term = np.lexsort((doc, hashes))
    hashes, doc = hashes[by_term], doc[by_term]
    new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])))
    first = np.flatnonzero(new)
    times, hashes, doc = np.diff(np.append(first, len(doc))), hashes[first], doc[first]
    lists = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1], [True])))
    blocks_of = -(-np.diff(lists) // BLOCK)
    first_block = np.concatenate(([0], np.cumsum(blocks_of)))
    starts = np.repeat(lists[:-1], blocks_of) + (np.arange(first_block[-1]) - np.repeat(first_block[:-1], blocks_of)) * BLOCK
    base = doc[starts]
    sizes = sizes[order]
    arrays = {
        "ids": ids[order], "sizes": sizes, "terms": hashes[lists[:-1]], "lists": lists, "first_block": first_block,
        "base": base, "most": np.maximum.reduceat(times, starts),
    }
    offset = doc - np.repeat(base, np.diff(np.append(starts, len(doc))))
    arrays |= {f"doc_{k}": v for k, v in _pack(offset, lists).items()} | {f"times_{k}": v for k, v in _pack(times, lists).items()}
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return {"n_docs": len(ids), "n_terms": int(sizes.sum()), "content": buffer.getvalue()}


def _index(limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, held = [], 0

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([_shard(parts)], pa.schema([("n_docs", pa.int64()), ("n_terms", pa.int64()), ("content", pa.binary())]))

    for batch in slices(batches, size=min(limit, 4 << 20)):
        found = split_words(batch.column(1), ALPHANUMERIC, fold_case=True)
        sizes = np.diff(found.rows)
        some = sizes > 0
        if not some.any():
            continue
        if parts and held + len(found.data) > limit:
            yield done()
            parts, held = [], 0
        ids = batch.column(0).fill_null(int(_NO_ID)).to_numpy()
        parts.append((ids[some], sizes[some], found.hashes))
        held += len(found.data)
    if parts:
        yield done()


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """An index of all documents (doc_id, text), one row per shard, kept in the checkpoint folder.

    Texts that are null or have no term aren't in it.
    """
    read = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(read.mapInArrow(partial(_index, shard_bytes), "n_docs bigint, n_terms bigint, content binary"))


class Shard:
    """A shard as the search reads it."""

    def __init__(self, content: bytes):
        self.parts = dict(np.load(io.BytesIO(content)))
        self.ids, self.sizes, self.terms = self.parts["ids"], self.parts["sizes"], self.parts["terms"]

    def find(self, terms: np.ndarray) -> np.ndarray:
        """Each term's list, or -1."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def length(self, lists: np.ndarray) -> np.ndarray:
        return np.where(lists < 0, 0, self.parts["lists"][lists + 1] - self.parts["lists"][lists])

    def bounds(self, which: int) -> tuple[np.ndarray, np.ndarray]:
        """Of each block of a list: its first document, which is its shortest, and the most occurrences."""
        span = slice(self.parts["first_block"][which], self.parts["first_block"][which + 1])
        return self.parts["base"][span], self.parts["most"][span]

    def unpack(self, which: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and occurrences of some blocks of a list."""
        n = self.parts["lists"][which + 1] - self.parts["lists"][which]
        spots = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        spots = spots[spots < n]

        def values(name: str) -> np.ndarray:
            at = self.parts[f"{name}_at"][which]
            return self.parts[f"{name}_{self.parts[f'{name}_width'][which]}"][at + spots].astype(np.int64)

        return self.parts["base"][self.parts["first_block"][which] + spots // BLOCK] + values("doc"), values("times")


def best_in_shard(shard: Shard, cost: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the shard's ``k`` best documents for some weighted terms.

    A term that occurs ``t`` times adds weight * (10**9 * t div (1000 * t + 12 * cost)),
    where ``cost`` grows with a document's length.
    """
    gain = lambda times, expense: 1_000_000_000 * times // (1000 * times + 12 * expense)
    lists = shard.find(terms)
    lists, weights = lists[(lists >= 0) & (weights > 0)], weights[(lists >= 0) & (weights > 0)]
    blocks = [shard.bounds(i) for i in lists]
    tops = [w * gain(most, cost[base]) for (base, most), w in zip(blocks, weights)]
    most = np.array([t.max() for t in tops], np.int64)
    order = np.argsort(-most, kind="stable")
    still = np.append(np.cumsum(most[order][::-1])[::-1], 0)  # what the terms from here on can add
    score, met, least = np.zeros(len(shard.ids), np.int64), np.zeros(0, np.int64), 0
    for step, i in enumerate(order):
        base, _ = blocks[i]
        if still[step] >= least:
            doc, times = shard.unpack(lists[i], np.arange(len(base)))
            met = np.union1d(met, doc)
        else:
            # Only documents met before can be among the best: skip blocks that can't lift any of them.
            met = met[score[met] + still[step] >= least]
            block = np.searchsorted(base, met, "right") - 1
            able = (block >= 0) & (score[met] + tops[i][block] + still[step + 1] >= least)
            doc, times = shard.unpack(lists[i], np.unique(block[able]))
            wanted = np.isin(doc, met[able], assume_unique=True)
            doc, times = doc[wanted], times[wanted]
        score[doc] += weights[i] * gain(times, cost[doc])
        if len(met) >= k:
            least = max(least, np.partition(score[met], len(met) - k)[len(met) - k])
    met = met[score[met] >= max(least, 1)]
    met = met[np.lexsort((shard.ids[met], -score[met]))][:k]
    return met, score[met]


def _search(items: list[tuple[int, np.ndarray, np.ndarray]], n_docs: int, n_terms: int, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            shard = Shard(content.as_py())
            cost = 75 + 25 * shard.sizes.astype(np.int64) * n_docs // n_terms
            for number, terms, weights in items:
                met, score = best_in_shard(shard, cost, terms, weights, k)
                ids = shard.ids[met]
                yield pa.record_batch({"item": pa.array(np.full(len(met), number)), "doc_id": pa.array(ids, mask=ids == _NO_ID), "score": pa.array(score)})


def _frequencies(terms: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each of the terms stands."""
    total = np.zeros(len(terms), np.int64)
    for batch in batches:
        for content in batch.column(0):
            shard = Shard(content.as_py())
            total += shard.length(shard.find(terms))
    found = np.flatnonzero(total)
    yield pa.record_batch({"term": pa.array(found), "n": pa.array(total[found])})


def search(index: DataFrame, items: DataFrame, k: int = 20, block: int = ITEMS) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item (item_id, text), equal scores by doc_id.

    Columns: item_id, rank (from 1), doc_id, score.  Rare terms count more, and
    repeats within a text less and less; long documents need more of them.  Equal
    items count once; different texts under one item_id are ranked one by one.
    Items whose text is null or has no term found anywhere have no rows.  A
    document without an id comes before others of equal score.  Items are taken
    in blocks of ``block`` rows, each with a pass over the index.
    """
    spark = index.sparkSession
    size = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    numbered = stored(items.select("item_id", "text").distinct().where("text is not null").withColumn("item", F.monotonically_increasing_id()))
    found = spark.createDataFrame([], "item bigint, doc_id bigint, score bigint")
    rows = numbered.select("item", "text").toLocalIterator() if size[0] else iter(())
    while held := list(islice(rows, block)):
        words = split_words(pa.array([r.text for r in held]), ALPHANUMERIC, fold_case=True)
        terms, which = np.unique(words.hashes, return_inverse=True)
        counted = index.select("content").mapInArrow(partial(_frequencies, terms), "term bigint, n bigint").groupBy("term").sum("n").toArrow()
        held_by = np.zeros(len(terms), np.int64)
        held_by[counted.column(0).to_numpy()] = counted.column(1).to_numpy()
        weight = np.floor(1000 * np.log((2 * size[0] + 2) / (2 * held_by + 1))).astype(np.int64)
        wanted = []
        for i, row in enumerate(held):
            own, times = np.unique(which[words.rows[i] : words.rows[i + 1]], return_counts=True)
            known = held_by[own] > 0
            if known.any():
                wanted.append((row.item, terms[own[known]], (times * weight[own])[known]))
        best = index.select("content").mapInArrow(partial(_search, wanted, size[0], size[1], k), "item bigint, doc_id bigint, score bigint")
        found = found.unionByName(stored(best))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    return numbered.select("item", "item_id").join(ranked, "item").select("item_id", "rank", "doc_id", "score")
