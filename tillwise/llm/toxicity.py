"""Toxicity scores that don't depend on which group of people a text mentions.

A linear classifier over the distinct words of a text and their beginnings,
which inflected and compound words share, learnt from labelled documents.
Insults often stand beside the names of groups, so a plain classifier holds a
neutral mention of such a group against a text.  To prevent that, every labelled
text that names a group is also seen with the name swapped for others (and for a
neutral word), and any change of the score is penalised in training.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import carried, schema
from tillwise.llm.words import Words, mix, slices, split_words

#: Letters of ASCII and everything beyond it belong to words.
_LETTERS = np.array([chr(c).isalpha() or c > 127 for c in range(256)])
#: Bytes of a word's beginning.
STEM = 6

#: Names of groups of people, and first the neutral word that may stand for any of them.
GROUP_NAMES = (
    "people", "women", "men", "girls", "boys", "muslims", "christians", "jews", "hindus", "buddhists", "atheists",
    "catholics", "protestants", "black", "white", "asian", "latino", "african", "european", "arab", "indian",
    "gay", "lesbian", "bisexual", "transgender", "straight", "immigrants", "refugees", "disabled", "deaf", "blind", "elderly",
)


class Model(NamedTuple):
    features: np.ndarray  # sorted hashes of the words and beginnings that count
    weights: np.ndarray
    bias: float


def _stems(found: Words) -> np.ndarray:
    """A hash of each word's first ``STEM`` bytes, A-Z lower-cased."""
    data = np.append(found.data, np.zeros(STEM, np.uint8))
    total = np.zeros(len(found.starts), np.uint64)
    for i in range(STEM):
        byte = np.where(found.starts + i < found.ends, data[found.starts + i], 0)
        total = total * np.uint64(257) + np.where((byte >= ord("A")) & (byte <= ord("Z")), byte + 32, byte).astype(np.uint64)
    return mix(total)


def _features(words: np.ndarray, stems: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word and each beginning as (row, hash)."""
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    return np.concatenate((row, row)), np.concatenate((words, stems))


def _examples(names: tuple[np.ndarray, np.ndarray], swaps: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct features of each text as ``swap`` 0, and those of its versions with other names as 1, 2, ..."""
    order = np.argsort(names[0])
    listed = names[0][order]
    for batch in slices(batches):
        found = split_words(batch.column(0), _LETTERS, fold_case=True)
        at = np.minimum(np.searchsorted(listed, found.hashes), len(listed) - 1)
        spots = np.flatnonzero(listed[at] == found.hashes)
        naming = np.unique(np.searchsorted(found.rows, spots, "right") - 1)
        for swap in range(swaps + 1):
            words, stems = found.hashes.copy(), _stems(found)
            if swap:
                # The first swap takes the neutral word, the others step through the list.
                name = order[at[spots]]
                other = np.zeros_like(name) if swap == 1 else (name + swap * 7) % len(listed)
                words[spots], stems[spots] = names[0][other], names[1][other]
            row, feature = _features(words, stems, found.rows)
            by_row = np.lexsort((feature, row))
            row, feature = row[by_row], feature[by_row]
            new = np.concatenate(([True], (row[1:] != row[:-1]) | (feature[1:] != feature[:-1]))) if len(row) else np.zeros(0, bool)
            row, feature = row[new], feature[new].view(np.int64)
            wanted = naming if swap else np.arange(batch.num_rows)
            ends = np.searchsorted(row, wanted, "right")
            lists = [feature[a:b] for a, b in zip(np.searchsorted(row, wanted), ends)]
            yield pa.record_batch({
                "doc": batch.column(1).take(pa.array(wanted)),
                "swap": pa.array(np.full(len(wanted), swap, np.int32)),
                "toxic": batch.column(2).take(pa.array(wanted)),
                "features": pa.array(lists, pa.list_(pa.int64())),
            })


def train(labelled: DataFrame, per_label: int = 4000, names: Sequence[str] = GROUP_NAMES, swaps: int = 4, fairness: float = 10.0) -> Model:
    """Fit on at most about ``per_label`` documents of each label: the bound of what reaches the driver.

    ``labelled`` needs doc_id, text and toxic (0 or 1); rows with a null in text
    or toxic teach nothing.  The documents are drawn by a hash of doc_id and
    weigh as much as all of their label.  ``fairness`` is the weight of the
    penalty on score changes when names of groups are swapped.  Without any
    labelled row, every text gets a score of 0.5.
    """
    labelled = labelled.where("toxic in (0, 1) and text is not null").select("text", F.xxhash64("doc_id").alias("doc"), F.col("toxic").cast("int").alias("toxic"))
    sizes = dict(labelled.groupBy("toxic").count().collect())
    total = sum(sizes.values())
    if not total:
        return Model(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    drawn, chosen = F.xxhash64(F.lit(17), "doc") / F.lit(2.0**64) + 0.5, F.lit(False)
    for label, n in sizes.items():
        chosen = chosen | ((F.col("toxic") == label) & (drawn < per_label / n))
    named = split_words(pa.array(list(names)), _LETTERS, fold_case=True)
    names = named.hashes, _stems(named)
    rows = labelled.where(chosen).mapInArrow(partial(_examples, names, swaps), "doc bigint, swap int, toxic int, features array<bigint>").toArrow()
    label, swap = rows.column("toxic").to_numpy(), rows.column("swap").to_numpy()
    lists = rows.column("features").combine_chunks()
    value, bounds = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
    example = np.repeat(np.arange(len(label)), np.diff(bounds))

    # A feature must stand in three of the drawn texts, or belong to a swapped name, to be weighed.
    known, holders = np.unique(value[swap[example] == 0], return_counts=True)
    features = np.union1d(known[holders >= 3], np.concatenate(names))
    at = np.minimum(np.searchsorted(features, value), len(features) - 1)
    hit = features[at] == value
    example, at = example[hit], at[hit]

    # Number the plain texts, and find the one that each swapped version was made of.
    plain = np.flatnonzero(swap == 0)
    doc, place = rows.column("doc").to_numpy(), np.cumsum(swap == 0) - 1
    by_doc = plain[np.argsort(doc[plain], kind="stable")]
    source = place[by_doc[np.minimum(np.searchsorted(doc[by_doc], doc), len(by_doc) - 1)]]
    is_plain = swap[example] == 0
    texts = place[example[is_plain]], at[is_plain]
    changes = _differences(texts, (example[~is_plain], at[~is_plain]), source, len(features))

    label = label[plain].astype(int)
    share = np.array([sizes.get(k, 0) / total for k in (0, 1)]) / np.maximum(1, np.bincount(label, minlength=2))
    weights, bias = _fit(len(features), texts, label, share[label], changes, fairness)
    kept = np.flatnonzero(weights)
    return Model(features[kept], weights[kept], bias)


def _differences(texts: tuple, swapped: tuple, source: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What swapping changed: (number of the version, feature, 1 if it came and -1 if it went)."""
    versions = np.unique(swapped[0])
    order = np.argsort(texts[0], kind="stable")
    first = np.searchsorted(texts[0][order], source[versions])
    size = np.searchsorted(texts[0][order], source[versions], "right") - first
    spots = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
    before = np.repeat(np.arange(len(versions)), size) * n + texts[1][order][spots]
    after = np.searchsorted(versions, swapped[0]) * n + swapped[1]
    came, went = np.setdiff1d(after, before), np.setdiff1d(before, after)
    both = np.concatenate((came, went))
    return both // n, both % n, np.repeat([1.0, -1.0], [len(came), len(went)])


def _fit(n: int, texts: tuple, label: np.ndarray, weight: np.ndarray, changes: tuple, fairness: float, sparse: float = 4e-4, steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights by accelerated proximal gradient steps; the absolute values of the weights cost ``sparse`` each.

    To the logistic loss of the texts comes the mean square of the changes that
    swaps make, ``fairness`` times.
    """
    row, at = texts
    version, changed, sign = changes
    versions = version.max() + 1 if len(version) else 0
    prior = np.clip((weight * label).sum(), 1e-4, 1 - 1e-4)
    w, bias = np.zeros(n), float(np.log(prior / (1 - prior)))
    ahead, ahead_bias, momentum = w, bias, 1.0
    # A feature's step fits the weight and size of the texts that hold it, so rare ones get larger steps.
    curve = np.bincount(at, (weight / 4 * np.minimum(np.bincount(row, minlength=len(label)), 400))[row], n)
    if versions:
        fairness /= versions
        curve += np.bincount(changed, fairness * np.bincount(version)[version], n)
    step = 1 / np.maximum(curve, 1e-6)
    for _ in range(steps):
        raw = np.bincount(row, ahead[at], len(label)) + ahead_bias
        error = weight * (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label)
        slope = np.bincount(at, error[row], n)
        if versions:
            change = fairness * np.bincount(version, sign * ahead[changed], versions)
            slope += np.bincount(changed, sign * change[version], n)
        moved = ahead - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * sparse, 0)
        new_bias = ahead_bias - error.sum()
        grown = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, ahead_bias = new + (momentum - 1) / grown * (new - w), new_bias + (momentum - 1) / grown * (new_bias - bias)
        w, bias, momentum = new, new_bias, grown
    return w, float(bias)


def _score(model: Model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        found = split_words(batch.column(batch.schema.get_field_index("_text")), _LETTERS, fold_case=True)
        raw = np.full(batch.num_rows, model.bias)
        if len(model.features):
            row, feature = _features(found.hashes, _stems(found), found.rows)
            at = np.minimum(np.searchsorted(model.features, feature), len(model.features) - 1)
            hit = model.features[at] == feature
            once = np.unique(row[hit] * len(model.features) + at[hit])
            raw += np.bincount(once // len(model.features), model.weights[once % len(model.features)], batch.num_rows)
        score = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
        keep = [n for n in batch.schema.names if n != "_text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(n)) for n in keep), pa.array(score)], names=[*keep, "toxicity"])


def score_toxicity(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) of ``docs`` and toxicity, the likelihood from 0 to 1 that the text is toxic.

    Only the text counts, all of it, each word once however often it
    occurs.  Texts that are null or have no letter get the score of a text about
    which nothing is known.  A column named toxicity is replaced.
    """
    keep = carried(docs, ["toxicity"], keep)
    read = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
    return read.mapInArrow(partial(_score, model), schema(read, keep, {"toxicity": "double"}))
