"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords: runs of two to four
bytes of the lower-cased text in which everything but letters is a blank.
Embeddings and softmax are trained together by stochastic gradient descent in
numpy.  As both are linear, prediction needs only their product, one row of
class scores per hash bucket, so whole texts cost a table lookup per subword.
A temperature and a rejection limit are fitted on documents kept out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import carried, schema
from tillwise.llm.words import slices, utf8

BUCKETS = 1 << 14
LENGTHS = (2, 3, 4)
UNDETERMINED = "und"
_FOLD = np.zeros(256, np.uint32)
_FOLD[128:] = np.arange(128, 256)
for _upper, _lower in zip(range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1)):
    _FOLD[[_upper, _lower]] = _lower


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # bucket x language
    bias: np.ndarray
    temperature: float
    reject_below: float


def _subwords(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(n, bucket of each n-byte run, row starts) for each length; a blank is put before and after every text."""
    data, rows = utf8(column)
    text = np.zeros(len(data) + len(rows) + 1, np.uint32)
    text[np.arange(len(data)) + np.repeat(np.arange(1, len(rows)), np.diff(rows))] = _FOLD[data]
    starts = rows + np.arange(len(rows))
    code = text.copy()
    for n in range(2, max(LENGTHS) + 1):
        code = code[:-1] * np.uint32(0x01000193) + text[n - 1 :]
        if n in LENGTHS:
            bucket = (code * np.uint32(0x9E3779B1) + np.uint32(n)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - 14)
            yield n, bucket, np.minimum(starts, len(bucket))


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        parts = list(_subwords(batch.column(0)))
        buckets, shares = [], []
        for row in range(batch.num_rows):
            total = sum(np.bincount(b[at[row] : at[row + 1]], minlength=BUCKETS) for _, b, at in parts)
            found = np.flatnonzero(total)
            buckets.append(found.astype(np.int32))
            shares.append((total[found] / max(1, total.sum())).astype(np.float32))
        yield pa.record_batch({"lang": batch.column(1), "buckets": pa.array(buckets, pa.list_(pa.int32())), "shares": pa.array(shares, pa.list_(pa.float32()))})


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, per_language: int = 600, width: int = 16, epochs: int = 30, seed: int = 11) -> Model:
    """Fit on at most about ``per_language`` documents of each language, the bound of what reaches the driver.

    ``labelled`` needs doc_id, text and lang; rows with a null in text or lang
    teach nothing.  The documents are drawn by a hash of doc_id.  A fifth of
    them is kept aside to fit the temperature and the rejection limit: the
    limit lies below the confidence of all but one in a thousand of those.
    Without any labelled row, every text is undetermined and rejected.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = dict(labelled.groupBy("lang").count().collect())
    if not sizes:
        return Model([UNDETERMINED], np.zeros((BUCKETS, 1)), np.zeros(1), 1.0, 2.0)
    drawn = F.xxhash64(F.lit(seed), "doc_id") / F.lit(2.0**64) + 0.5
    few = F.lit(False)
    for lang, n in sizes.items():
        few = few | ((F.col("lang") == lang) & (drawn < per_language / n))
    rows = labelled.where(few).select("text", "lang").mapInArrow(_histograms, "lang string, buckets array<int>, shares array<float>").toArrow()
    languages = sorted(sizes)
    target = np.array([languages.index(x) for x in rows.column("lang").to_pylist()], np.int64)
    buckets, shares = rows.column("buckets").combine_chunks(), rows.column("shares").combine_chunks()
    at, flat, weight = buckets.offsets.to_numpy(), buckets.values.to_numpy(), shares.values.to_numpy()

    def dense(which: np.ndarray) -> np.ndarray:
        x = np.zeros((len(which), BUCKETS), np.float32)
        for i, row in enumerate(which):
            x[i, flat[at[row] : at[row + 1]]] = weight[at[row] : at[row + 1]]
        return x

    rng = np.random.default_rng(seed)
    order = np.argsort(rng.random(len(target)))
    aside, learn = order[: len(order) // 5], order[len(order) // 5 :]
    embed = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    out = rng.normal(0, 0.1, (width, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps = max(1, epochs * -(-len(learn) // 64))
    for step in range(steps):
        which = rng.choice(learn, min(64, len(learn)), replace=False) if len(learn) else order
        rate = np.float32(1 - step / steps)
        x = dense(which)
        mean = x @ embed
        error = _softmax(mean @ out + bias)
        error[np.arange(len(which)), target[which]] -= 1
        error /= len(which)
        embed -= 200 * rate * (x.T @ (error @ out.T))
        out -= rate * (mean.T @ error)
        bias -= np.float32(0.1) * rate * error.sum(axis=0)
    scores = embed @ out
    if not len(aside):
        return Model(languages, scores, bias, 1.0, 0.0)
    raw = np.concatenate([dense(aside[i : i + 256]) @ scores for i in range(0, len(aside), 256)]) + bias
    loss = {t: -np.log(_softmax(raw / t)[np.arange(len(aside)), target[aside]] + 1e-12).mean() for t in (0.25, 0.5, 1.0, 1.5, 2.0, 3.0, 5.0)}
    temperature = min(loss, key=loss.get)
    sure = _softmax(raw / temperature).max(axis=1)
    return Model(languages, scores, bias, temperature, float(np.quantile(sure, 0.001)))


def _predict(model: Model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        text = batch.column(batch.schema.get_field_index("_text"))
        total = np.zeros((batch.num_rows, len(model.languages)))
        count = np.zeros(batch.num_rows)
        for _, bucket, at in _subwords(text):
            count += np.diff(at)
            for i, scores in enumerate(model.scores.T.copy()):
                running = np.concatenate(([0.0], np.cumsum(scores[bucket], dtype=np.float64)))
                total[:, i] += running[at[1:]] - running[at[:-1]]
        sure = _softmax((total / np.maximum(count, 1)[:, None] + model.bias) / model.temperature)
        best = sure.argmax(axis=1)
        known = batch.column(batch.schema.get_field_index("_letters")).to_numpy(zero_copy_only=False).astype(bool) & (model.reject_below <= 1)
        lang = np.where(known, np.array(model.languages, object)[best], UNDETERMINED)
        score = np.where(known, sure[np.arange(len(best)), best], 0.0)
        keep = [n for n in batch.schema.names if n not in ("_text", "_letters")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(batch.schema.get_field_index(n)) for n in keep), pa.array(lang, pa.string()), pa.array(score), pa.array(~known | (score < model.reject_below))],
            names=[*keep, "lang_pred", "score", "rejected"],
        )


def identify(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) of ``docs`` and lang_pred, score, rejected.

    Only the text counts.  A text that is null or has no letter is ``und`` with
    score 0 and rejected; others get the likeliest language, its calibrated
    probability as score, and are rejected when that is below the model's limit.
    Columns with the names of the added ones are replaced.
    """
    added = {"lang_pred": "string", "score": "double", "rejected": "boolean"}
    keep = carried(docs, added, keep)
    read = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    return read.mapInArrow(partial(_predict, model), schema(read, keep, added))
