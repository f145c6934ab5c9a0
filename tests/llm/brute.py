"""Plain single-process versions of the operators' rules, to hold their results against."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

BLANKS = " \t\n\x0b\x0c\r"
UPPER = {ord("A") + i: ord("a") + i for i in range(26)}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def components(nodes, links) -> dict:
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def line_dedup(docs: dict[int, str | None], min_chars: int = 10) -> dict[int, tuple[int, int, str]]:
    """doc_id -> lines, lines dropped, text left."""
    key = lambda line: line.strip(BLANKS).translate(UPPER)
    holders = defaultdict(set)
    for doc, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or min(holders[key(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def near_duplicates(docs: dict[int, str | None], length: int = 4, percent: int = 85) -> dict[int, tuple[int, int]]:
    """doc_id -> shingles, component."""
    sets = {}
    for doc, text in docs.items():
        w = words((text or "").translate(UPPER))
        sets[doc] = {tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set()
    holders = defaultdict(list)
    pairs: dict[tuple[int, int], int] = defaultdict(int)
    for doc in sorted(sets):
        for shingle in sets[doc]:
            for other in holders[shingle]:
                pairs[other, doc] += 1
            holders[shingle].append(doc)
    links = [(a, b) for (a, b), n in pairs.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    part = components(sets, links)
    return {doc: (len(sets[doc]), part[doc]) for doc in docs}


def benchmark_hits(docs: dict[int, str | None], items: dict[object, str | None], window: int = 10) -> dict[int, tuple[int, int, list[str]]]:
    """doc_id -> words, words hit, items found."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    runs = defaultdict(set)
    for item, text in items.items():
        w = split(text)
        if w:
            n = min(window, len(w))
            for i in range(len(w) - n + 1):
                runs[tuple(w[i : i + n])].add(str(item))
    sizes = {len(r) for r in runs}
    out = {}
    for doc, text in docs.items():
        w, hit, found = split(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if items_found := runs.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= items_found
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def repeated_passages(docs: dict[int, str | None], length: int = 50) -> dict[int, tuple[int, int, str]]:
    """doc_id -> words, words removed, text left."""
    first: dict[tuple, int] = {}
    split = {doc: words(text) for doc, text in docs.items()}
    for doc in sorted(docs):
        for i in range(len(split[doc]) - length + 1):
            first.setdefault(tuple(split[doc][i : i + length]), doc)
    out = {}
    for doc, w in split.items():
        gone = set()
        for i in range(len(w) - length + 1):
            if first[tuple(w[i : i + length])] < doc:
                gone |= set(range(i, i + length))
        out[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out
