"""Counting pairs must give the plain counts, and must not pass on one row per pair and invoice."""

from collections import Counter
from itertools import combinations

import pyarrow as pa

from tillwise.operators import baskets, pair_counts
from tillwise.plans.incremental import pair_delta


def _lines(spark, invoices):
    return spark.createDataFrame([(i, c) for i, codes in invoices.items() for c in codes], "invoice string, stock_code string")


INVOICES = {"a": ["é", "B", "a", "B", "B"], "b": [f"c{i}" for i in range(23)] + ["B"], "c": ["a", "B"], "d": ["a"]}


def test_pairs_of_lines_are_counted_whatever_the_pieces(spark):
    want = Counter(tuple(sorted(pair)) for codes in INVOICES.values() for pair in combinations(codes, 2))
    counts = baskets.line_counts(_lines(spark, INVOICES))
    for piece_codes in (5, 1000):
        rows = pair_counts.count_pairs(counts, piece_codes).collect()
        assert len(rows) == len(want) and {(r.Product1, r.Product2): r.w for r in rows} == want


def test_equal_pairs_of_a_task_are_passed_on_once(monkeypatch):
    monkeypatch.setattr(pair_counts, "PAIRS_AT_ONCE", 7)
    codes = [["x", "y", "z"], ["z", "y"]] * 50
    batch = pa.RecordBatch.from_pydict({"codes": codes, "n": [[1] * len(c) for c in codes], "split": [0] * len(codes)})
    rows = [tuple(r.values()) for out in pair_counts._count(iter([batch, batch])) for r in out.to_pylist()]
    assert sorted(rows) == [("x", "y", 100), ("x", "z", 100), ("y", "z", 200)]


def test_codes_beyond_the_table_are_counted_too(monkeypatch):
    monkeypatch.setattr(pair_counts, "TABLE_CODES", 2)
    codes = [["x", "y", "z"], ["z", "y"], ["y", "x"]]
    batch = pa.RecordBatch.from_pydict({"codes": codes, "n": [[1, 2, 3], [1, 1], [1, 1]], "split": [0, 0, 0]})
    rows = [tuple(r.values()) for out in pair_counts._count(iter([batch])) for r in out.to_pylist()]
    assert sorted(rows) == [("x", "y", 3), ("x", "z", 3), ("y", "y", 1), ("y", "z", 7), ("z", "z", 3)]


def test_a_task_passes_on_many_partners_in_a_row():
    codes = [f"{i:03}" for i in range(300)]
    batch = pa.RecordBatch.from_pydict({"codes": [codes], "n": [[1] * 300], "split": [0]})
    rows = [row for out in pair_counts._count_by_first(iter([batch])) for row in out.to_pylist()]
    assert len(rows) < 2 * len(codes)
    found = [(row["Product1"], b, w) for row in rows for b, w in zip(row["partners"], row["w"], strict=True)]
    assert sorted(found) == [(a, b, 1) for a, b in combinations(codes, 2)]


def test_new_lines_change_pairs_without_a_row_per_invoice_and_pair(spark):
    old = baskets.line_counts(_lines(spark, {"1": ["a", "b"], "2": ["a", "b"]}))
    change = pair_delta(old, baskets.line_counts(_lines(spark, {"1": ["b", "c"], "3": ["c", "d"]})))
    assert sorted(map(tuple, change.collect())) == [("a", "b", 1), ("a", "c", 1), ("b", "b", 1), ("b", "c", 2), ("c", "d", 1)]
    assert "Join Inner" not in change._jdf.queryExecution().optimizedPlan().toString()
