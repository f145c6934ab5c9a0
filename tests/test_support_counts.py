"""Invoices that hold both products of a pair are counted once each, without a row per invoice and pair."""

from pyspark.sql import functions as F

from tillwise.operators import baskets


def test_support_counts_invoices_and_joins_no_lines(spark):
    lines = spark.createDataFrame([("1", "b"), ("1", "a"), ("1", "a"), ("2", "a"), ("2", "b"), ("3", "a"), ("3", "c")], "invoice string, stock_code string")
    found = baskets.pair_basket_support(lines.withColumn("quantity", F.lit(1)))
    assert sorted(map(tuple, found.collect())) == [("a", "b", 2), ("a", "c", 1)]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
