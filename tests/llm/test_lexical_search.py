"""Ranks of the lexical search against scores computed document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tests.llm import brute
from tillwise.llm import lexical_search


def _terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(brute.UPPER))


def _best(counts: list[tuple], text: str | None, k: int) -> list[tuple]:
    total = sum(sum(c.values()) for _, c in counts)
    holders = {term: sum(term in c for _, c in counts) for term in set(_terms(text))}
    found = []
    for doc, c in counts:
        n, score = sum(c.values()), 0
        for term in _terms(text):
            if c[term]:
                weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[term] + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 12 * (75 + 25 * n * len(counts) // total)))
        if score:
            found.append((score, doc))
    return sorted(found, key=lambda x: (-x[0], x[1] is not None, x[1] or 0))[:k]


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß7", k=rng.randint(1, 4))) for _ in range(300)]
    made = [(i, " ".join(rng.choices(vocabulary, weights=[1 / (j + 1) for j in range(300)], k=rng.choice([3, 30, 300])))) for i in range(700)]
    return made + [(i + 1000, text) for i, text in made[:50]] + [(2000, None), (2001, ""), (2002, "...!"), (None, made[3][1]), (2003, "a " * 90_000), (7, made[7][1])]


@pytest.mark.parametrize("shard_bytes, block", [(16 << 20, 5000), (20_000, 4)])
def test_ranks_equal_those_of_all_documents(spark, docs, shard_bytes, block):
    items = [(i, docs[i * 11][1]) for i in range(12)] + [(50, "A a, É zzz"), (51, None), (52, "??"), (53, "unknown"), (50, "A a, É zzz"), (None, "ab")]
    index = lexical_search.build_index(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3), shard_bytes)
    found = lexical_search.search(index, spark.createDataFrame(items, "item_id int, text string"), k=7, block=block).collect()
    counts = [(doc, Counter(_terms(text))) for doc, text in docs]
    counts = [(doc, c) for doc, c in counts if c]
    for item, text in set(items):
        rows = sorted((r["rank"], r.score, r.doc_id) for r in found if r.item_id == item)
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert [r[1:] for r in rows] == _best(counts, text, 7), item


def test_few_blocks_are_unpacked(monkeypatch):
    """A term that most documents have is looked up only where it can matter."""
    import numpy as np

    n = 50_000
    hashes = np.concatenate([np.array([1, 2] if i % 5000 == 0 else [1, 3 + i % 7], np.uint64) for i in range(n)])
    shard = lexical_search.Shard(lexical_search._shard([(np.arange(n), np.full(n, 2), hashes)])["content"])
    unpacked = []
    unpack = lexical_search.Shard.unpack
    monkeypatch.setattr(lexical_search.Shard, "unpack", lambda self, which, blocks: unpacked.append(len(blocks)) or unpack(self, which, blocks))
    place, _ = lexical_search.best_in_shard(shard, np.full(n, 100), np.array([1, 2], np.uint64), np.array([10, 9000]), 5)
    assert shard.ids[place].tolist() == [0, 5000, 10000, 15000, 20000]
    assert sum(unpacked) <= 11


def test_empty_tables(spark, docs):
    items, table = spark.createDataFrame([(1, "a")], "item_id int, text string"), spark.createDataFrame(docs, "doc_id bigint, text string")
    assert lexical_search.search(lexical_search.build_index(table.where("false")), items).count() == 0
    assert lexical_search.search(lexical_search.build_index(table), items.where("false")).count() == 0
