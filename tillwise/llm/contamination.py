"""Find and remove benchmark text with a generalised suffix automaton.

The automaton holds every run of words of the benchmark items.  Streaming a
document through it gives, at each word, the longest run ending there that some
item contains.  Runs of ``window`` words or more (or a whole item, if it is
shorter) are contamination.

Words are hashed a batch at a time, and only stretches of words that all occur
in the benchmark are streamed: elsewhere the run length is zero anyway.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import carried, schema
from tillwise.llm.words import ALPHANUMERIC, Words, slices, split_words

# Words of benchmark items in one automaton: about 100 MB in each worker. Larger benchmarks take several passes.
BLOCK_WORDS = 200_000


class Automaton:
    """Suffix automaton of word sequences; ``items`` gives (item_id, word numbers)."""

    def __init__(self, items: list[tuple[object, list[int]]], window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        last = 0
        for mark, (_, words) in enumerate(items):
            for word in chain(words, [-1 - mark]):  # a word of its own ends each item
                last = self._extend(last, word)
        #: items by state: those holding the state's run of ``window`` words, and whole shorter items by their length
        self.holds: dict[int, set] = {}
        self.whole: dict[int, dict[int, set]] = {}
        for item, words in items:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                if n >= window:
                    self.holds.setdefault(self._suffix(state, window), set()).add(item)
            if 0 < len(words) < window:
                self.whole.setdefault(self._suffix(state, len(words)), {}).setdefault(len(words), set()).add(item)
        self.least = min((min(len(words), window) for _, words in items if words), default=window)

    def _extend(self, last: int, word: int) -> int:
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            if self.length[target] != self.length[at] + 1:
                copy = len(self.next)
                self.next.append(dict(self.next[target]))
                self.length.append(self.length[at] + 1)
                self.link.append(self.link[target])
                self.link[target] = copy
                while at >= 0 and self.next[at].get(word) == target:
                    self.next[at][word] = copy
                    at = self.link[at]
                target = copy
            self.link[new] = target
        return new

    def _suffix(self, state: int, n: int) -> int:
        """The state of the last ``n`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= n > 0:
            state = self.link[state]
        return state

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Ranges of contaminated words, and the items they come from."""
        spans: list[tuple[int, int]] = []
        found: set = set()
        state = run = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                run = self.length[state]
            if word in self.next[state]:
                state, run = self.next[state][word], run + 1
            if run >= self.window:
                spans.append((end - run, end))
                found |= self.holds[self._suffix(state, self.window)]
            if self.whole:
                at, most = state, run
                while at > 0:
                    for n, items in self.whole.get(at, {}).items():
                        if n <= most:
                            spans.append((end - n, end))
                            found |= items
                    at = self.link[at]
                    most = self.length[at]
        return spans, found


def _blocks(items: DataFrame, window: int, block_words: int) -> Iterator[tuple[np.ndarray, Automaton]]:
    """Automata over at most ``block_words`` words (or one item) each, with the sorted word hashes they number."""
    held: list[tuple[object, np.ndarray]] = []
    size = 0

    def built() -> tuple[np.ndarray, Automaton]:
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w for _, w in held)]))
        return known, Automaton([(i, np.searchsorted(known, w).tolist()) for i, w in held], window)

    for row in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null").toLocalIterator():
        words = split_words(pa.array([row.text]), ALPHANUMERIC, fold_case=True).hashes
        if held and size + len(words) > block_words:
            yield built()
            held, size = [], 0
        held.append((row.item, words))
        size += len(words)
    yield built()


def _without(words: Words, hit: np.ndarray, row: int, text: bytes, origin: int) -> str:
    """A text without its runs of hit words and what lies within them."""
    kept, at = [], 0
    first, last = words.rows[row], words.rows[row + 1]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[first:last].astype(np.int8), [0]))))
    for begin, end in edges.reshape(-1, 2):
        kept.append(text[at : words.starts[first + begin] - origin])
        at = words.ends[first + end - 1] - origin
    return b"".join([*kept, text[at:]]).decode("utf-8", "replace")


def _scan(shared, remove: bool, names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, automaton = shared.value
    for batch in slices(batches):
        column = dict(zip(batch.schema.names, batch.columns))
        words = split_words(column["text"], ALPHANUMERIC, fold_case=True)
        number = np.searchsorted(known, words.hashes)
        inside = np.zeros(len(number) + 2, np.int8)
        if len(known):
            number[number == len(known)] = 0
            inside[1:-1] = known[number] == words.hashes
        change = np.diff(inside)
        begins, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        far = ends - begins >= automaton.least
        depth = np.zeros(len(number) + 1, np.int32)
        items = [set(x or ()) for x in column["hit_items"].to_pylist()]
        for row, spans in enumerate(column["hit_spans"].to_pylist()):
            for a, b in zip(spans[::2], spans[1::2]):
                depth[words.rows[row] + a] += 1
                depth[words.rows[row] + b] -= 1
        for begin, end in zip(begins[far].tolist(), ends[far].tolist()):
            row = int(np.searchsorted(words.rows, begin, "right")) - 1
            while begin < end:  # a stretch may go on into the next texts
                until = min(end, int(words.rows[row + 1]))
                if until - begin >= automaton.least:
                    spans, found = automaton.scan(number[begin:until].tolist())
                    for a, b in spans:
                        depth[begin + a] += 1
                        depth[begin + b] -= 1
                    items[row] |= found
                begin, row = until, row + 1
        hit = np.cumsum(depth[:-1]) > 0
        hits = np.concatenate(([0], np.cumsum(hit)))
        n_hit = hits[words.rows[1:]] - hits[words.rows[:-1]]
        spans = [[] for _ in items]
        texts = column["text"].to_pylist() if remove and n_hit.any() else None
        for row in np.flatnonzero(n_hit):
            own = hit[words.rows[row] : words.rows[row + 1]].astype(np.int8)
            spans[row] = np.flatnonzero(np.diff(np.concatenate(([0], own, [0])))).tolist()
            if texts:
                raw = texts[row].encode()
                texts[row] = _without(words, hit, row, raw, int(words.texts[row]))
        if texts:
            column["text"] = pa.array(texts, column["text"].type)
        column |= {
            "n_words": pa.array(np.diff(words.rows), pa.int64()),
            "n_hit": pa.array(n_hit, pa.int64()),
            "hit_items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            "hit_spans": pa.array(spans, pa.list_(pa.int32())),
        }
        yield pa.RecordBatch.from_arrays([column[n] for n in names], names=names)


_ADDED = {"n_words": "bigint", "n_hit": "bigint", "hit_items": "array<string>", "hit_spans": "array<int>"}


def mark_benchmark_text(
    docs: DataFrame, items: DataFrame, window: int = 10, keep: list[str] | None = None, remove: bool = False, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The columns ``keep`` (default: all) of ``docs`` with what was found in ``text``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  A word is hit if it lies in a run of ``window`` words that an
    item of ``items`` (item_id, text) also has, or in a whole shorter item.
    Added: n_words, n_hit, hit_items (ids as text, sorted) and hit_spans (begin
    and end word numbers in turn).  With ``remove``, hit runs are cut out of the
    text.  Null texts have no words and stay null; null or empty items match
    nothing; items without an id share the id ''.  Columns with the names of the
    added ones are replaced.

    Benchmarks beyond ``block_words`` words take one pass over the texts for
    each such block, so a worker never holds more than one block's automaton.
    """
    keep = carried(docs, _ADDED, keep)
    empty = {"n_words": F.lit(0), "n_hit": F.lit(0), "hit_items": F.array(), "hit_spans": F.array()}
    marked = docs.select(*dict.fromkeys([*keep, "text"]), *(empty[name].cast(kind).alias(name) for name, kind in _ADDED.items()))
    blocks = _blocks(items, window, block_words)
    block = next(blocks)
    while block:
        shared, block = docs.sparkSession.sparkContext.broadcast(block), next(blocks, None)
        names = [c for c in marked.columns if block or c in keep or c in _ADDED]
        marked = marked.mapInArrow(partial(_scan, shared, remove and not block, names), schema(marked, names))
    return marked
