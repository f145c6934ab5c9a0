"""Fitting a model must not go back to the invoice lines for each of its passes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwise.operators import models


@pytest.fixture()
def counted_lines(spark):
    """Clean lines, and a counter of how often they were computed."""
    reads = spark.sparkContext.accumulator(0)
    rows = [(str(i), "a", 1.0 + i % 5, float(i % 7), dt.datetime(2024, 1, 1 + i % 28, 9), i % 12, False) for i in range(120)]
    schema = "invoice string, stock_code string, quantity double, price double, invoice_date timestamp_ntz, customer_id bigint, Refund boolean"

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    lines = spark.createDataFrame(rows, schema).mapInArrow(count, schema)
    return lines.withColumn("TotalAmount", F.col("quantity") * F.col("price")), reads


def test_customer_segments_read_the_lines_twice_at_most(counted_lines):
    lines, reads = counted_lines
    assert models.customer_segments(lines, k=2).count() == 12
    assert reads.value <= 2 * 120


def test_forecast_reads_the_lines_once(counted_lines):
    lines, reads = counted_lines
    assert models.daily_sales_forecast(lines).count() == 28
    assert reads.value == 120
