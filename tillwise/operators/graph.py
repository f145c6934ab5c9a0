"""Graph analytics as iterative DataFrame jobs: connected components and PageRank.

Each round is a join and an aggregation; its result is written to the session's
checkpoint folder, so lineage and plans stay short however long the iteration
runs.  Iterations end when nothing changes any more, not after a fixed number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import stored

STEPS_PER_CHECKPOINT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); component is the smallest node reachable.

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours to the smallest one; the number of rounds grows with
    the logarithm of the longest path.  Rows are edges only, so a hub of
    millions of neighbours is never gathered in one row, and both groupings
    are combined before the shuffle.  Null nodes and loops are ignored.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = stored(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        # The same number of edges with the same sum of hashes: a round that changed nothing.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def product_graph_components(pairs: DataFrame, min_frequency: int = 5) -> DataFrame:
    """Connected components of the graph of pairs with frequency >= ``min_frequency``.

    Returns stock_code, component (its smallest code) and the component size.
    """
    linked = pairs.where((F.col("Product1") != F.col("Product2")) & (F.col("Frequency") >= min_frequency))
    parts = connected_components(linked.select(F.col("Product1").alias("a"), F.col("Product2").alias("b")))
    sizes = parts.groupBy("component").agg(F.count("*").alias("size"))
    return parts.join(sizes, "component").select(F.col("node").alias("stock_code"), "component", "size")


def product_pagerank(pairs: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """PageRank of the weighted, undirected co-purchase graph (non-self pairs, weight = frequency).

    Power iteration until no rank changes by more than its ``tolerance``-th part
    over ``STEPS_PER_CHECKPOINT`` steps, whatever the number of products.
    """
    edges = pairs.where("Product1 != Product2").select(F.col("Product1").alias("src"), F.col("Product2").alias("dst"), F.col("Frequency").alias("w"))
    edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    weights = edges.groupBy("src").agg(F.sum("w").alias("_all"))
    steps = stored(edges.join(weights, "src").select("src", "dst", (F.col("w") / F.col("_all")).alias("p")))
    nodes = stored(steps.select(F.col("src").alias("node")).distinct())
    n = nodes.count()
    ranks = nodes.withColumn("rank", F.lit(1.0 / max(1, n)))
    change = 1.0 if n else 0.0
    while change > tolerance:
        before = ranks
        for _ in range(STEPS_PER_CHECKPOINT):
            given = steps.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node"))
            ranks = given.agg((F.lit((1 - damping) / n) + damping * F.sum(F.col("p") * F.col("rank"))).alias("rank"))
        ranks = stored(ranks)
        change = ranks.join(before.withColumnRenamed("rank", "_old"), "node").agg(F.max(F.abs(F.col("rank") / F.col("_old") - 1))).first()[0]
    return ranks.select(F.col("node").alias("stock_code"), F.col("rank").alias("pagerank"))
