"""Find personal data with patterns and a skip-chain conditional random field.

Patterns find mail addresses, IP addresses, card and phone numbers.  Other
tokens with digits are mentions too, of unknown kind, and so are words that equal
the name part of an address in the same text.  In the field, a mention's
kind depends on its shape, on the mention before it, and on distant mentions of
the same text: a number that is a phone number once is one wherever it stands in
the document, and so is the name part of a mail address.  Loopy message passing
settles the unknown kinds; what the patterns found stays as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import carried, schema
from tillwise.llm.words import slices, utf8

KINDS = ("email", "ip", "card", "phone")
NOTHING = len(KINDS)
ROUNDS = 10

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A digit before would only start the same match later: looking back keeps long numbers linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+")
_TOKEN = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z._%+-]*+[0-9][A-Za-z0-9._%+-]*+")
_WORD = re.compile(r"[A-Za-z0-9._%+-]++")
_NOT_DIGIT = re.compile("[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether a number's last digit checks the others, as in card numbers."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses; the name part is looked for only before an @, so long texts without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            free = found.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, in order."""
    spans = [(a, 0, b) for a, b in _addresses(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (x.lstrip("0") for x in m[0].split(".")))]
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind != 2 or luhn(digits)):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


class Mention(NamedTuple):
    start: int
    end: int
    kind: int  # NOTHING where the patterns found nothing
    name: str  # mentions of the same name are linked


def mentions(text: str, found: list[tuple[int, int, int]]) -> list[Mention]:
    """What the patterns found, and other numbers, names of found addresses and tokens with digits beside it, in order."""
    out = []
    for start, kind, end in found:
        own = text[start:end]
        out.append(Mention(start, end, kind, own.partition("@")[0].lower() if kind == 0 else _NOT_DIGIT.sub("", own)))
    names = {m.name for m in out if m.kind == 0}
    for pattern in (_NUMBER, _WORD, _TOKEN) if names else (_NUMBER, _TOKEN):
        taken = sorted(out)
        starts, ends = np.array([m.start for m in taken], int), np.maximum.accumulate(np.array([m.end for m in taken], int))
        for m in pattern.finditer(text):
            start, end = m.start(), m.end() - (len(m[0]) - len(m[0].rstrip("._%+-")))
            if pattern is _WORD:
                if m[0].lower() in names:
                    end = m.end()
                elif text[start:end].lower() not in names:
                    continue
            before = int(np.searchsorted(starts, end))  # mentions that begin before this one's end
            if not before or ends[before - 1] <= start:
                own = text[start:end]
                out.append(Mention(start, end, NOTHING, _NOT_DIGIT.sub("", own) if pattern is _NUMBER else own.lower()))
    return sorted(out)


def shape(text: str) -> list[float]:
    """A mention's features."""
    digits = sum("0" <= c <= "9" for c in text)
    letters = any(c.isalpha() for c in text)
    return [1.0, *(float(n == min(digits, 20)) for n in range(21)), *(float(c in text) for c in "@.-( "), float(letters), float(text.count(".") == 3)]


class Field(NamedTuple):
    """Log potentials: of a shape for each kind, of neighbouring kinds, and of the kinds of two mentions with one name."""

    shapes: np.ndarray
    neighbours: np.ndarray
    same_name: np.ndarray


def fit(documents: list[list[tuple[int, str, list[float]]]]) -> Field:
    """Learn from documents' mentions (kind, name, shape), with what the patterns found as the truth."""
    size = NOTHING + 1
    # What bears the name of something found, but wasn't found itself, says nothing about shapes.
    told = [{name for kind, name, _ in d if kind != NOTHING} for d in documents]
    clear = [(kind, s) for d, names in zip(documents, told) for kind, name, s in d if kind != NOTHING or name not in names]
    if not clear:
        return Field(np.eye(len(shape("")), size, NOTHING), np.zeros((size, size)), np.zeros((size, size)))
    kinds, x = np.array([k for k, _ in clear], int), np.array([s for _, s in clear])
    truth = np.eye(size)[kinds]
    weights = np.zeros((x.shape[1], size))
    for _ in range(300):
        z = np.exp((s := x @ weights) - s.max(axis=1, keepdims=True))
        weights -= 2.0 * (x.T @ (z / z.sum(axis=1, keepdims=True) - truth) / len(x) + 1e-4 * weights)
    near, named = np.ones((size, size)), np.ones((size, size)) + np.eye(size)
    for document in documents:
        last: dict[str, int] = {}
        for n, (kind, name, _) in enumerate(document):
            if n:
                near[document[n - 1][0], kind] += 1
            if name in last:
                named[last[name], kind] += 1
                named[kind, last[name]] += 1
            last[name] = kind
    share = (truth.sum(axis=0) + 1) / (len(kinds) + size)
    tie = lambda n: np.clip(np.log(n / n.sum() / np.outer(n.sum(axis=1), n.sum(axis=0)) * n.sum() ** 2), -3, 3)
    same = tie(named)
    # The patterns miss mentions, so that one is found and the other not says nothing against their being the same.
    same[NOTHING, :NOTHING] = same[:NOTHING, NOTHING] = -np.abs(np.log(share[:NOTHING].min())) / 2
    return Field(weights, np.clip(tie(near), -1, 1), same)


def settle(field: Field, found: list[Mention], shapes: np.ndarray) -> np.ndarray:
    """The likeliest kind of each mention, by loopy message passing."""
    size = NOTHING + 1
    own = shapes @ field.shapes
    own -= own.max(axis=1, keepdims=True)
    known = np.array([m.kind for m in found])
    addressed = {m.name for m in found if m.kind == 0}
    # A word hardly ever equals the name of an address in its text by chance, whatever its shape and neighbours.
    alone = [n for n, m in enumerate(found) if m.kind == NOTHING and m.name in addressed]
    own[alone] = [0.0, *[-50.0] * (NOTHING - 1), -5.0]
    fixed = np.flatnonzero(known != NOTHING)
    own[fixed] = -50.0
    own[fixed, known[fixed]] = 0.0
    last: dict[str, int] = {}
    skips = []
    for n, mention in enumerate(found):
        if mention.name in last:
            skips.append((last[mention.name], n))
        last[mention.name] = n
    chain = [(n, n + 1) for n in range(len(found) - 1)]
    pairs = np.array(chain + skips, int).reshape(-1, 2)
    tie = np.concatenate([np.repeat(field.neighbours[None], len(chain), 0), np.repeat(field.same_name[None], len(skips), 0)])
    source, target = np.concatenate((pairs[:, 0], pairs[:, 1])), np.concatenate((pairs[:, 1], pairs[:, 0]))
    tie = np.concatenate((tie, tie.transpose(0, 2, 1)))
    back = np.roll(np.arange(len(source)), len(pairs))
    message = np.zeros((len(source), size))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, message)
        out = (belief[source] - message[back])[:, :, None] + tie
        top = out.max(axis=1)
        new = top + np.log(np.exp(out - top[:, None]).sum(axis=1))
        message = 0.5 * message + 0.5 * (new - new.max(axis=1, keepdims=True))
    belief = own.copy()
    np.add.at(belief, target, message)
    return belief.argmax(axis=1)


def _told(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _texts(batch: pa.RecordBatch, name: str) -> Iterator[tuple[int, str]]:
    """The rows whose text has a digit or an @."""
    own = batch.column(batch.schema.get_field_index(name))
    data, rows = utf8(own)
    seen = np.concatenate(([0], np.cumsum((data == ord("@")) | (data - np.uint8(ord("0")) < 10))))
    for row in np.flatnonzero(seen[rows[1:]] > seen[rows[:-1]]).tolist():
        yield row, own[row].as_py()


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        out = [[(m.kind, m.name, shape(t[m.start : m.end])) for m in mentions(t, pattern_spans(t))] for _, t in _texts(batch, "text")]
        flat = [{"mentions": [{"kind": k, "name": n, "shape": s} for k, n, s in own]} for own in out]
        yield pa.RecordBatch.from_pylist(flat, pa.schema([("mentions", pa.list_(pa.struct([("kind", pa.int32()), ("name", pa.string()), ("shape", pa.list_(pa.float64()))])))]))


def train(docs: DataFrame, documents: int = 4000, seed: int = 23) -> Field:
    """Fit the field on at most about ``documents`` documents, drawn by a hash of doc_id."""
    drawn = docs.where(F.xxhash64(F.lit(seed), "doc_id") / F.lit(2.0**64) + 0.5 < documents / max(1, docs.count())).select("text")
    rows = drawn.mapInArrow(_sample, "mentions array<struct<kind:int,name:string,shape:array<double>>>").toLocalIterator()
    return fit([[(m.kind, m.name, m.shape) for m in row.mentions] for row in rows])


def _find(field: Field, names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        counts = np.zeros((batch.num_rows, len(KINDS)), np.int64)
        base, everything = [""] * batch.num_rows, [""] * batch.num_rows
        for row, text in _texts(batch, "_text"):
            spans = pattern_spans(text)
            for _, kind, _ in spans:
                counts[row, kind] += 1
            base[row] = everything[row] = _told(spans)
            found = mentions(text, spans)
            if len(found) > len(spans):
                kinds = settle(field, found, np.array([shape(text[m.start : m.end]) for m in found]))
                more = [(m.start, int(k), m.end) for m, k in zip(found, kinds) if m.kind == NOTHING != k]
                everything[row] = _told(sorted(spans + more))
        own = dict(zip(batch.schema.names, batch.columns)) | {f"n_{k}": pa.array(counts[:, i]) for i, k in enumerate(KINDS)}
        own |= {"pattern_spans": pa.array(base), "spans": pa.array(everything)}
        yield pa.RecordBatch.from_arrays([own[n] for n in names], names=names)


_ADDED = {f"n_{k}": "bigint" for k in KINDS} | {"pattern_spans": "string", "spans": "string"}


def find_personal_data(docs: DataFrame, field: Field, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) of ``docs`` with the personal data in ``text``.

    Added: n_email, n_ip, n_card, n_phone (what the patterns found),
    pattern_spans and spans.  Those are texts like ``ip:10:21,phone:40:55`` with
    character positions, the end not included; spans has also what the field
    added.  Null and empty texts hold nothing.  Columns with the names of the added ones are replaced.
    """
    keep = carried(docs, _ADDED, keep)
    texts = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
    return texts.mapInArrow(partial(_find, field, [*keep, *_ADDED]), schema(texts, keep, _ADDED))
