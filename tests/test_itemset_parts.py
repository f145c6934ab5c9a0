"""Itemsets are the same however many parts the invoices are mined in."""

from collections import Counter
from itertools import combinations

from tillwise.operators import itemsets


def test_itemsets_of_many_parts_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "BASKETS_AT_ONCE", 30)
    held = {str(i): [c for k, c in enumerate("abcdefg", 2) if i % k == 0 or i < 9] for i in range(200)}
    lines = spark.createDataFrame([(i, c) for i, codes in held.items() for c in codes], "invoice string, stock_code string")
    n = sum(map(bool, held.values()))
    sets = Counter(s for codes in held.values() for size in range(1, 8) for s in combinations(codes, size))
    want = {s: count for s, count in sets.items() if count >= 0.1 * n}
    rows = itemsets.frequent_itemsets(lines, 0.1).collect()
    assert len(rows) == len(want) and {tuple(r["items"]): r.baskets for r in rows} == want
