"""Remove passages that an earlier document holds, by relative Lempel-Ziv parsing.

A document is written as factors: stretches that are copied from the reference,
here the documents with a smaller doc_id.  Only factors of ``length`` words or
more matter, so the reference is indexed by its phrases of that length: a factor
begins where a phrase is found in a reference block and goes on as long as the
phrase that ends one word later is found too, in whichever block.  So a passage
that runs over the end of one factor into another isn't missed.

No task sees the whole reference.  Each phrase has an anchor, the least hash
among the runs of ten words in it, which is the same wherever the phrase stands.
Anchors change only every twenty words or so; those that occur in one document
alone are dropped, and the phrases of the others are dealt out by anchor: each
anchor's phrases are a reference block of their own.  Anchors in very many
documents are dealt out in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import carried, schema
from tillwise.llm.runs import column, runs
from tillwise.llm.words import Words, shingles, slices, split_words
from tillwise.session import stored

#: Documents whose phrases around one anchor may go to one task.
PART = 5000
_U = np.uint64
_NONE = np.iinfo(np.uint64).max


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each word's phrase, and whether a phrase begins there."""
    short = min(10, length)
    runs, first = shingles(words, short)
    counts = np.diff(words.rows)
    least = np.full(len(words.hashes), _NONE, np.uint64)
    long = counts >= short
    at = np.arange(first[-1]) + np.repeat(words.rows[:-1] - first[:-1], np.diff(first))
    least[at] = runs
    width, have = length - short + 1, 1
    while have < width:  # the least of ``width`` runs from each word on
        step = min(have, width - have)
        reached = max(0, len(least) - step)
        least[:reached] = np.minimum(least[:reached], least[step:])
        have += step
    left = np.repeat(words.rows[1:], counts) - np.arange(len(least))
    return least, (left >= length) & np.repeat(long, counts)


def _list_anchors(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column(1))
        anchors, begins = _anchors(words, length)
        row = np.repeat(np.arange(batch.num_rows), np.diff(words.rows))[begins]
        anchors = anchors[begins]
        new = np.ones(len(anchors), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
        yield pa.record_batch({"doc_id": batch.column(0).take(pa.array(row[new])), "anchor": pa.array(anchors[new].view(np.int64))})


def _list_phrases(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of each document at the anchors that others have, a row for each stretch and part."""
    for batch in slices(batches):
        words = split_words(batch.column(1))
        anchors, begins = _anchors(words, length)
        phrases, first = shingles(words, length)
        ids = column(batch, "doc_id")
        wanted, parts = batch.column(2), batch.column(3)
        out_id, out_cell, out_start, out_phrase, sizes = [], [], [], [], []
        for row in range(batch.num_rows):
            a, b = words.rows[row], words.rows[row + 1]
            own = anchors[a:b][begins[a:b]]
            shared, split = wanted[row].values.to_numpy().view(np.uint64), parts[row].values.to_numpy().astype(np.uint64)
            order = np.argsort(shared)
            shared, split = shared[order], split[order]
            at = np.minimum(np.searchsorted(shared, own), len(shared) - 1)
            start = np.flatnonzero(shared[at] == own)
            phrase = phrases[first[row] + start]
            cell = own[start] + phrase % split[at[start]]
            order = np.argsort(cell, kind="stable")
            cell, cuts = np.unique(cell[order], return_index=True)
            out_id.append(np.full(len(cell), ids[row]))
            out_cell.append(cell)
            out_start.append(start[order])
            out_phrase.append(phrase[order])
            sizes.append(np.diff(np.append(cuts, len(start))))
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), pa.int32())
        yield pa.record_batch(
            {
                "cell": pa.array(np.concatenate(out_cell).view(np.int64)),
                "doc_id": pa.array(np.concatenate(out_id), pa.int64()),
                "starts": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(out_start), pa.int32())),
                "phrases": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(out_phrase).view(np.int64))),
            }
        )


def _factors(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse the documents of each cell against all before them: a row for each with factors, (doc_id, begins, ends) in words."""
    for cell in runs(batches, "cell"):
        phrases, starts = (cell.column(name).combine_chunks() for name in ("phrases", "starts"))
        sizes = np.diff(phrases.offsets.to_numpy())
        phrase, start = phrases.flatten().to_numpy(), starts.flatten().to_numpy()
        row, docs = np.repeat(np.arange(len(sizes)), sizes), np.repeat(column(cell, "doc_id"), sizes)
        # The reference: each phrase and the first document that holds it.
        order = np.lexsort((docs, phrase))
        new = np.append(True, phrase[order][1:] != phrase[order][:-1])
        first = np.empty_like(docs)
        first[order] = docs[order][new][np.cumsum(new) - 1]
        row, start = row[first < docs], start[first < docs]
        if not len(row):
            continue
        begin = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)))
        last = np.append(begin[1:], len(row)) - 1
        found, at = np.unique(row[begin], return_index=True)
        offsets = pa.array(np.append(at, len(begin)), pa.int32())
        spans = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (start[begin], start[last] + length)]
        yield pa.record_batch({"doc_id": pa.array(column(cell, "doc_id")[found], pa.int64()), "begins": spans[0], "ends": spans[1]})


def _cut(names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        own = dict(zip(batch.schema.names, batch.columns))
        texts, n_words, n_removed = [], [], []
        for text, begins, ends in zip(own["text"].to_pylist(), own["_begins"], own["_ends"]):
            words = (text or "").encode().split()
            n_words.append(len(words))
            if begins.is_valid:
                gone = np.bincount(begins.values, minlength=len(words) + 1) - np.bincount(ends.values, minlength=len(words) + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(words))
            texts.append(None if text is None else b" ".join(words))
        own |= {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
        yield pa.RecordBatch.from_arrays([own[n] for n in names], names=names)


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` (integer doc_id, text) without the words of passages that an earlier document has too.

    A word goes if it lies in a run of ``length`` words that also stands in a
    document with a smaller doc_id.  Words are split at ASCII white space and
    compared as they are; the words left are joined by single blanks.  Added:
    n_words (before) and n_removed; columns of these names are replaced.  Null
    texts have no words and stay null.  Rows without a doc_id lose nothing and
    take nothing from others; rows with the same doc_id are one document for
    what they take from others, but each is parsed by itself.
    """
    added = {"n_words": "bigint", "n_removed": "bigint"}
    keep = carried(docs, added)
    docs = docs.select(*keep)
    # The texts are joined twice. With the same rows and columns in both joins, Spark shuffles them once.
    known = docs.where("doc_id is not null")
    texts = known.select("doc_id", "text")
    anchors = stored(texts.mapInArrow(partial(_list_anchors, length), "doc_id bigint, anchor bigint"))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"), F.ceil(F.count("*") / PART).alias("part")).where("_first < _last")
    wanted = anchors.join(shared.select("anchor", "part"), "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "part")).alias("_shared"))
    phrases = texts.join(wanted, "doc_id").select("doc_id", "text", "_shared.anchor", "_shared.part").mapInArrow(
        partial(_list_phrases, length), "cell bigint, doc_id bigint, starts array<int>, phrases array<bigint>"
    )
    factors = phrases.repartition("cell").sortWithinPartitions("cell").mapInArrow(partial(_factors, length), "doc_id bigint, begins array<int>, ends array<int>")
    spans = factors.groupBy("doc_id").agg(F.flatten(F.collect_list("begins")).alias("_begins"), F.flatten(F.collect_list("ends")).alias("_ends"))
    told = known.join(spans, "doc_id", "left").unionByName(docs.where("doc_id is null"), allowMissingColumns=True)
    return told.mapInArrow(partial(_cut, [*keep, *added]), schema(told, keep, added))
