"""Score texts with a log-bilinear language model and with plain word frequencies.

Words fall into classes: frequent ones and the end of a text have a class of
their own, the others share classes by hash.  The log-bilinear model gives a
class a score for the class before it, from the product of their vectors; it is
trained in numpy by noise-contrastive estimation on how often classes follow
each other in all training texts.  One matrix product then gives the normalised
probabilities of every class after every other.  Within a shared class, a word
has its share of the class's smoothed count, so that the probabilities of all
words, and of one unknown word for each class, sum to one.

Word counts are exact.  A table of the most frequent words goes to every worker;
the rest of a text's words are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import carried, schema
from tillwise.llm.runs import column
from tillwise.llm.words import Words, slices, split_words
from tillwise.session import stored

OWN, SHARED_BITS = 384, 7
CLASSES = OWN + (1 << SHARED_BITS)
#: Slots of the table of frequent words (16 bytes each) and the number of words that it is filled from.
SLOTS, FREQUENT = 1 << 19, 1 << 18
END = np.uint64(0xE4D0F7E87)  # stands for the end of a text among the word hashes
WIDTH, NOISE, STEPS = 24, 10, 200
_U = np.uint64


class Frequencies(NamedTuple):
    """Counts of frequent words by slot (0: free), the class of each, and the logarithm of each class's smoothed size."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    log_size: np.ndarray
    total: int
    distinct: int
    ends: int


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        word, n = np.unique(split_words(batch.column(0), fold_case=True).hashes, return_counts=True)
        yield pa.record_batch({"word": pa.array(np.append(word, END).view(np.int64)), "n": pa.array(np.append(n, batch.num_rows), pa.int64())})


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word hash occurs in the column text; the end of each text counts as a word."""
    return texts.select("text").mapInArrow(_count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _shared_class(words: np.ndarray) -> np.ndarray:
    return OWN + (words >> _U(64 - SHARED_BITS)).astype(np.int64)


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """At most ``FREQUENT`` words, most frequent first, and their counts.

    A small histogram of the counts tells from which count on; a sorted limit
    would send that many words of every partition to one task.
    """
    size = F.floor(F.log2("n") * 16)
    words, least = 0, 1 << 20
    for row in counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).orderBy(F.desc("size")).collect():
        words += row.words
        if words > FREQUENT:
            break
        least = row.size
    top = counts.where(size >= least).toArrow()
    word, n = column(top, "word").view(np.uint64), column(top, "n")
    order = np.lexsort((word, -n))
    return word[order], n[order]


def frequencies(counts: DataFrame) -> Frequencies:
    is_end = F.col("word") == int(END)
    word, n = _frequent(counts.where(~is_end))
    words, number, kinds = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int16)
    slot = (word % _U(SLOTS)).astype(np.int64)
    words[slot[::-1]], number[slot[::-1]] = word[::-1], n[::-1]  # the most frequent word of a slot is written last and stays
    kinds[slot] = _shared_class(words[slot])
    alone = np.flatnonzero(words[slot] == word)[: OWN - 1]
    kinds[slot[alone]] = np.arange(1, len(alone) + 1)  # class 0 is the end of a text
    size = np.zeros(CLASSES)
    part = F.shiftrightunsigned("word", 64 - SHARED_BITS)
    parts = counts.groupBy(part.alias("part"), is_end.alias("end")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    for row in parts:
        size[0 if row.end else OWN + row.part] += row.n + row.v
    np.subtract.at(size, _shared_class(word[alone]), n[alone] + 1)
    return Frequencies(words, number, kinds, np.log10(size + 1), sum(r.n for r in parts), sum(r.v for r in parts), sum(r.n for r in parts if r.end))


def _classes(words: Words, known: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's slot in the table and whether it is there; the classes of all words with the end put before each text and last."""
    slot = (words.hashes & _U(SLOTS - 1)).astype(np.int64)
    found = (known.words[slot] == words.hashes) & (known.counts[slot] > 0)
    kind = np.where(found, known.classes[slot], _shared_class(words.hashes))
    return slot, found, np.append(np.insert(kind, words.rows[:-1], 0), 0)


def _follow(known, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES * CLASSES, np.int64)
    for batch in slices(batches):
        kind = _classes(split_words(batch.column(0), fold_case=True), known.value)[2]
        total += np.bincount(kind[:-1] * CLASSES + kind[1:], minlength=len(total))
    some = np.flatnonzero(total)
    yield pa.record_batch({"pair": pa.array(some, pa.int64()), "n": pa.array(total[some], pa.int64())})


def train(pairs: np.ndarray, seed: int = 3) -> np.ndarray:
    """log10 of the probability of each class (column) after each class (row), from how often they follow each other.

    Noise words are drawn by overall frequency, ``NOISE`` for each real one; as
    all counts are known, their expected number is used instead of draws.
    """
    rng = np.random.default_rng(seed)
    real = pairs / max(1, pairs.sum())
    noise = (pairs.sum(axis=0) + 1.0) / (pairs.sum() + CLASSES)
    before = real.sum(axis=1, keepdims=True)
    weights = [rng.normal(0, 0.1, (CLASSES, WIDTH)), rng.normal(0, 0.1, (WIDTH, WIDTH)), np.log(noise)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, STEPS + 1):
        vectors, change, bias = weights
        moved = vectors @ change
        sure = 1 / (1 + np.exp(-np.clip(moved @ vectors.T + bias - np.log(NOISE * noise), -30, 30)))
        pull = NOISE * before * noise * sure - real * (1 - sure)
        slopes = [pull @ vectors @ change.T + pull.T @ moved, vectors.T @ pull @ vectors, pull.sum(axis=0)]
        for weight, slope, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weight -= 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    vectors, change, bias = weights
    score = vectors @ change @ vectors.T + bias
    score -= score.max(axis=1, keepdims=True)
    return ((score - np.log(np.exp(score).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def _by_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    running = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return running[rows[1:]] - running[rows[:-1]]


def _score(known, names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table, follow = known.value
    for batch in slices(batches, "_text"):
        own = dict(zip(batch.schema.names, batch.columns))
        words = split_words(own["_text"], fold_case=True)
        slot, found, kind = _classes(words, table)
        ends = words.rows + np.arange(len(words.rows))
        likely = _by_row(follow[kind[:-1], kind[1:]], ends)
        inner = np.delete(kind, ends)
        counted = np.where(found, np.log10(table.counts[slot] + 1.0), 0.0)
        alone = inner < OWN
        own |= {
            "n_tokens": pa.array(np.diff(words.rows) + 1, pa.int64()),
            "n_known": pa.array(_by_row(found, words.rows).astype(np.int64) + (table.ends > 0), pa.int64()),
            "base_score": pa.array(_by_row(counted, words.rows) + np.log10(table.ends + 1)),
            "score": pa.array(likely + _by_row(np.where(alone, 0.0, counted - table.log_size[inner]), words.rows)),
        }
        row = np.repeat(np.arange(batch.num_rows), np.diff(words.rows))[~found]
        rest = words.hashes[~found]
        order = np.lexsort((rest, row))
        row, rest = row[order], rest[order]
        new = np.ones(len(rest), bool)
        new[1:] = (rest[1:] != rest[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(new)
        offsets = pa.array(np.searchsorted(row[at], np.arange(batch.num_rows + 1)), pa.int32())
        own["_rare"] = pa.ListArray.from_arrays(offsets, pa.array(rest[at].view(np.int64)))
        own["_times"] = pa.ListArray.from_arrays(offsets, pa.array(np.diff(np.append(at, len(rest))), pa.int32()))
        yield pa.RecordBatch.from_arrays([own[n] for n in names], names=names)


_ADDED = {"n_tokens": "bigint", "n_known": "bigint", "base_score": "double", "score": "double"}


def score_texts(docs: DataFrame, teaches: Column, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) of ``docs`` with how likely each text is; rows where ``teaches`` holds are learnt from.

    Words are split at ASCII white space, with A-Z lower-cased; the end of a
    text is one more token, so a null or empty text has one.  Added: n_tokens,
    n_known (tokens that occur in the training texts), train_tokens (all of
    those), base_score (log10 of the product of the tokens' frequencies, with
    one added to each count) and score (log10 of the model's probability).
    Columns with the names of the added ones are replaced.  Without a training
    text, every token is unknown.
    """
    spark = docs.sparkSession
    keep = carried(docs, [*_ADDED, "train_tokens"], keep)
    taught = docs.where(teaches).select("text")
    counts = stored(word_counts(taught))
    known = frequencies(counts)
    pairs = np.zeros(CLASSES * CLASSES)
    found = taught.mapInArrow(partial(_follow, spark.sparkContext.broadcast(known)), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs[column(found, "pair")] = column(found, "n")
    model = spark.sparkContext.broadcast((known, train(pairs.reshape(CLASSES, CLASSES))))

    texts = docs.select(*keep, F.col("text").alias("_text"))
    added = _ADDED | {"_rare": "array<bigint>", "_times": "array<int>"}
    scored = texts.mapInArrow(partial(_score, model, [*keep, *added]), schema(texts, keep, added))
    scored = stored(scored.withColumn("_row", F.monotonically_increasing_id()))
    rare = scored.select("_row", F.explode(F.arrays_zip("_rare", "_times")).alias("x")).select("_row", F.col("x._rare").alias("word"), F.col("x._times").alias("times"))
    more = rare.join(counts, "word").groupBy("_row").agg(F.sum("times").alias("_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_log"))
    gained = F.coalesce("_log", F.lit(0.0))
    return scored.join(more, "_row", "left").select(
        *keep,
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + gained - F.col("n_tokens") * float(np.log10(known.total + known.distinct + 1))).alias("base_score"),
        (F.col("score") + gained).alias("score"),
    )
