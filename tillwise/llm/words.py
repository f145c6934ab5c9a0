"""Vectorised word splitting and hashing over Arrow batches of text.

The operators on word sequences never build a Python object per word: a batch's
UTF-8 buffer is classified byte by byte with a table, and every word gets a
64-bit polynomial hash from one running sum.  Two words get the same hash when
their (optionally lower-cased) bytes are equal; for different words that
happens with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes per slice of a batch: keeps a task's arrays to some tens of MB whatever the batch holds.
SLICE_BYTES = 4 << 20
_BLOCK = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_U = np.uint64


def _word_bytes(outside: str) -> np.ndarray:
    """Which byte values belong to words: all but those in ``outside``."""
    inside = np.ones(256, dtype=bool)
    inside[[ord(c) for c in outside]] = False
    return inside


BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
#: Runs of anything but ASCII white space.
SPACED = _word_bytes(BLANKS)
#: Runs of ASCII letters and digits and of everything beyond ASCII.
ALPHANUMERIC = _word_bytes("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}
_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, key: str, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and grown per process."""
    have = _powers.get(key)
    if have is None or len(have) < n:
        steps = np.full(max(n, _BLOCK + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[key] = np.multiply.accumulate(steps)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all bits."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


class Words(NamedTuple):
    """Words of a slice: hashes, byte ranges in ``data``, each row's first word and first byte (one more at the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray
    texts: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offset in them; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null(b"" if "binary" in str(column.type) else "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of text, or one row."""
    for batch in batches:
        _, offsets = utf8(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def split_words(column: pa.Array, inside: np.ndarray = SPACED, fold_case: bool = False) -> Words:
    """All words of a string column, in order, hashed; ``fold_case`` lower-cases A-Z first."""
    data, rows = utf8(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(rows), np.int64), data, rows)
    is_word = inside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[rows] = True
    before = np.concatenate(([False], is_word[:-1]))
    after = np.concatenate((is_word[1:], [False]))
    starts = np.flatnonzero(is_word & (~before | edge[:-1]))
    ends = np.flatnonzero(is_word & (~after | edge[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    codes, at = _CODES[fold_case], 0
    while at < len(starts):
        origin = starts[at]
        until = max(at + 1, int(np.searchsorted(ends, origin + _BLOCK, "right")))
        piece = data[origin : ends[until - 1]]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * _power(_STEP, "up", len(piece)), out=total[1:])
        s, e = starts[at:until] - origin, ends[at:until] - origin
        hashes[at:until] = (total[e] - total[s]) * _power(_STEP_INVERSE, "down", len(piece) + 1)[s]
        at = until
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, rows), data, rows)


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words within a row, and each row's first run.

    A row with fewer words, but not none, gives one run of all its words.
    """
    h, rows = words.hashes, words.rows
    counts = np.diff(rows)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(runs)))
    if not first[-1]:
        return np.zeros(0, np.uint64), first
    total = np.zeros(len(h), np.uint64)
    for step in range(length):
        total[: max(0, len(h) - step)] += h[step:] * _power(_STEP, "up", length)[step]
    at = np.arange(first[-1]) + np.repeat(rows[:-1] - first[:-1], runs)
    out = mix(total[at])
    for row in np.flatnonzero((counts < length) & (counts > 0)):
        own = h[rows[row] : rows[row + 1]]
        out[first[row]] = mix((own * _power(_STEP, "up", length)[: len(own)]).sum(dtype=np.uint64, keepdims=True) + _U(len(own)))[0]
    return out, first
