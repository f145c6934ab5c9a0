"""Suggestions for baskets need no row per rule and basket."""

import pyarrow as pa

from tillwise.operators import completion


def test_best_new_products_are_picked_once_per_basket(monkeypatch):
    monkeypatch.setattr(completion, "RULES_AT_ONCE", 5)
    rules = [("a", "b", 0.9, 3.0), ("b", "c", 0.8, 2.0), ("a", "c", 0.7, 1.5), ("c", "a", 0.6, 1.2), ("b", "d", 0.5, 1.1), ("d", "a", 0.4, 1.0)]
    rules = pa.Table.from_pylist([dict(zip(("antecedent", "consequent", "confidence", "lift"), r)) for r in rules])
    batch = pa.RecordBatch.from_pydict({"invoice": ["1", "2", "3", "4"], "basket": [["a", "b"], ["x"], ["x", "a"], ["a", "b", "c", "d"]]})
    found = [tuple(r.values()) for out in completion.suggest(rules, 2, iter([batch])) for r in out.to_pylist()]
    assert found == [("1", 1, "c", 0.8, 2.0), ("1", 2, "d", 0.5, 1.1), ("3", 1, "b", 0.9, 3.0), ("3", 2, "c", 0.7, 1.5)]
