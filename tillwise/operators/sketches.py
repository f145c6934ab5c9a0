"""Approximate answers with stated error bounds, cheap at any scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``; both are partial
aggregations, so every task keeps a bounded sketch and the shuffle carries
sketches, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise import schema as S
from tillwise.operators.baskets import line_counts, pair_frequencies_from_counts
from tillwise.session import stored

# Relative standard error of the distinct-count sketches (5% bounds are five standard errors).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_daily_customers(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per calendar day."""
    return (
        clean.filter(F.col(S.INVOICE_DATE).isNotNull() & F.col(S.CUSTOMER_ID).isNotNull())
        .groupBy(F.col(S.INVOICE_DATE).cast("date").alias(S.DATE))
        .agg(F.approx_count_distinct(S.CUSTOMER_ID, rsd).alias("customers_estimate"))
    )


def approx_monthly_products(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct stock codes (exact text) sold per month."""
    return (
        clean.filter(F.col(S.INVOICE_DATE).isNotNull())
        .groupBy(S.YEAR, S.MONTH)
        .agg(F.approx_count_distinct(S.STOCK_CODE, rsd).alias("products_estimate"))
    )


def approx_invoice_value_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of invoice net value per month of the invoice's first line."""
    invoices = (
        clean.filter(F.col(S.INVOICE_DATE).isNotNull())
        .groupBy(S.INVOICE)
        .agg(
            F.coalesce(F.sum(F.col(S.TOTAL_AMOUNT).cast("decimal(28,6)")), F.lit(0)).cast("double").alias("value"),
            F.min(S.INVOICE_DATE).alias("_first"),
        )
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        invoices.groupBy(F.year("_first").alias(S.YEAR), F.month("_first").alias(S.MONTH))
        .agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
        .select(S.YEAR, S.MONTH, "invoices", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_top_pairs(clean: DataFrame, support: float = 0.001) -> DataFrame:
    """Pairs bought together in at least ``support`` of all line pairs.

    A pair can't be more frequent than all line pairs with one of its codes.
    Those add up to twice the total, so at most ``2 / support`` codes reach the
    limit, and only their pairs are counted: memory doesn't grow with the
    catalogue, and the counts are exact.
    """
    counts = stored(line_counts(clean))
    lines = counts.groupBy(S.INVOICE).agg(F.sum("n").alias("_lines"))
    total = lines.agg(F.sum(F.col("_lines") * (F.col("_lines") - 1) / 2)).first()[0] or 0
    reach = counts.join(lines, S.INVOICE).groupBy(S.STOCK_CODE).agg(F.sum(F.col("n") * (F.col("_lines") - 1)).alias("_reach"))
    codes = reach.where(F.col("_reach") >= support * total).select(S.STOCK_CODE)
    pairs = pair_frequencies_from_counts(counts.join(F.broadcast(codes), S.STOCK_CODE, "left_semi"))
    return pairs.where(F.col("Frequency") >= support * total).withColumnRenamed("Frequency", "frequency_estimate")
