"""Graph, itemset and sketch reports against brute-force computations."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import duckdb
import numpy as np
from pyspark.sql import functions as F

from tests.fixtures import raw_rows
from tillwise.operators import baskets, cleaning, graph, itemsets, models, sketches
from tillwise.plans import reports


def _clean(spark, data_root, sf="sf0.01"):
    return cleaning.clean_lines(spark.read.parquet(f"{data_root}/{sf}/invoice_lines.parquet"))


def test_components_match_union_find(spark, data_root):
    pairs = baskets.pair_frequencies(_clean(spark, data_root))
    got = {r.stock_code: (r.component, r.size) for r in graph.product_graph_components(pairs).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in pairs.filter("Product1 != Product2 AND Frequency >= 5").collect():
        a, b = find(r.Product1), find(r.Product2)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, data_root):
    pairs = baskets.pair_frequencies(_clean(spark, data_root, "sf0.001"))
    got = {r.stock_code: r.pagerank for r in graph.product_pagerank(pairs).collect()}
    edges = [(r.Product1, r.Product2, r.Frequency) for r in pairs.filter("Product1 != Product2").collect()]
    nodes = sorted({x for a, b, _ in edges for x in (a, b)})
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, f in edges:
        w[index[a], index[b]] += f
        w[index[b], index[a]] += f
    p = w / w.sum(axis=1, keepdims=True)
    rank = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        rank = 0.15 / len(nodes) + 0.85 * p.T @ rank
    assert set(got) == set(nodes)
    assert all(abs(got[n] - rank[index[n]]) <= 1e-4 * rank[index[n]] for n in nodes)


def test_frequent_itemsets_match_brute_force(spark):
    # Made-up baskets: sets with overlaps, repeats and one singleton.
    rows = []
    baskets_made = [["A", "B", "C"], ["A", "B"], ["A", "B", "C", "D"], ["B", "C"], ["A", "C"], ["D"], ["A", "B", "C"]]
    for i, items in enumerate(baskets_made):
        for item in items + items[:1]:
            rows.append((str(i), item, "x", "1", None, "1", None, None))
    clean = cleaning.clean_lines(raw_rows(spark, rows))
    got = {tuple(r.items): r.baskets for r in itemsets.frequent_itemsets(clean, min_support=0.3).collect()}
    expected = {}
    universe = sorted({x for b in baskets_made for x in b})
    for size in range(1, len(universe) + 1):
        for combo in itertools.combinations(universe, size):
            count = sum(1 for b in baskets_made if set(combo) <= set(b))
            if count >= 0.3 * len(baskets_made):
                expected[combo] = count
    assert got == expected


def test_sketches_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW invoice_lines AS SELECT * FROM read_parquet('{data_dir}/invoice_lines.parquet')")
    from tillwise.plans import reports_sql as Q

    exact_customers = dict(
        con.execute(f"WITH clean AS ({Q.CLEAN_LINES_SQL}) SELECT CAST(invoice_date AS DATE), count(DISTINCT customer_id) FROM clean "
                    "WHERE invoice_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1").fetchall()
    )
    got = {r.Date: r.customers_estimate for r in reports.approx_daily_customers(spark, data_dir).collect()}
    assert set(got) == set(exact_customers)
    for day, exact in exact_customers.items():
        assert abs(got[day] - exact) <= (2 if exact < 40 else 0.05 * exact)
    values = con.execute(
        f"WITH clean AS ({Q.CLEAN_LINES_SQL}) SELECT year(min(invoice_date)), month(min(invoice_date)), "
        "CAST(coalesce(sum(CAST(TotalAmount AS DECIMAL(28,6))), 0) AS DOUBLE) FROM clean WHERE invoice_date IS NOT NULL GROUP BY invoice"
    ).fetchall()
    by_month = defaultdict(list)
    for y, m, v in values:
        by_month[(y, m)].append(v)
    for r in sketches.approx_invoice_value_quantiles(_clean(spark, data_root)).collect():
        vals = sorted(by_month[(r.Year, r.Month)])
        n = len(vals)
        assert r.invoices == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_approx_top_pairs_bounds(spark, data_root):
    clean = _clean(spark, data_root)
    exact = {(r.Product1, r.Product2): r.Frequency for r in baskets.pair_frequencies(clean).collect()}
    total = sum(exact.values())
    got = {(r.Product1, r.Product2): r.frequency_estimate for r in sketches.approx_top_pairs(clean).collect()}
    assert {p for p, f in exact.items() if f >= 0.001 * total} <= set(got)
    assert all(exact[p] >= 0.0005 * total and abs(f - exact[p]) <= 0.0005 * total for p, f in got.items())


def test_rfm_rank_helper_counts_strictly_smaller(spark):
    from tillwise.operators.customers import count_strictly_less

    values = [5, 1, 3, 3, 9, 1, 1, 7, 3, 0] * 3
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r._s for r in count_strictly_less(df, "v", buckets=4).collect()}
    assert got == {i: sum(1 for w in values if w < v) for i, v in enumerate(values)}
    assert Counter(got.values())


def test_basket_completion_equals_trying_every_rule(spark):
    """Made-up baskets in which large ones hold most of what their best rules suggest."""
    baskets = {str(i): {c for j, c in enumerate("ABCDEFGHIJ") if (i * (j + 3) + j * j) % (j + 2) < 2} for i in range(60)}
    lines = spark.createDataFrame([(i, c, 1.0, False) for i, codes in baskets.items() for c in codes], "invoice string, stock_code string, quantity double, Refund boolean")
    rules = itemsets.association_rules(lines, 0.05).collect()
    expected = set()
    for invoice, codes in baskets.items():
        best = {}
        for r in rules:
            if r.antecedent in codes and r.consequent not in codes:
                best[r.consequent] = max(best.get(r.consequent, (0, 0)), (r.confidence, r.lift))
        ranked = sorted(best, key=lambda c: (-best[c][0], -best[c][1], c))[:3]
        expected |= {(invoice, i + 1, c) for i, c in enumerate(ranked)}
    got = models.basket_completion(lines, n=3, min_support=0.05).collect()
    assert expected and {(r.invoice, r["rank"], r.stock_code) for r in got} == expected


def test_a_huge_invoice_is_paired_in_many_tasks(spark):
    """A made-up invoice of 3,000 codes beside a small one."""
    big = spark.range(3000).selectExpr("'big' invoice", "concat('c', id) stock_code", "id % 3 + 1 n")
    counts = big.unionByName(spark.createDataFrame([("small", "c1", 2), ("small", "c2", 1)], "invoice string, stock_code string, n bigint"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        pairs = baskets.code_pairs(counts, piece_codes=200)
        found = pairs.where("invoice = 'big'").groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum(F.col("n1") * F.col("n2"))).collect()
    finally:
        spark.conf.set(setting, before)
    lines, squares = 6000, 1000 * (1 + 4 + 9)
    assert sum(r[1] for r in found) == 3000 * 3001 // 2 and sum(r[2] for r in found) == (lines * lines + squares) // 2
    assert len(found) >= 6 and max(r[1] for r in found) < 3000 * 3001 // 4
    assert pairs.where("invoice = 'small'").count() == 3
