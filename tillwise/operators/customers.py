"""Customer analytics over the clean table: summaries, cohorts, RFM scores and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise import schema as S
from tillwise.session import stored


def customer_summary(clean: DataFrame) -> DataFrame:
    """Per customer: distinct invoices, lines, net sales, refund invoices, first and last purchase time."""
    return (
        clean.filter(F.col(S.CUSTOMER_ID).isNotNull())
        .groupBy(S.CUSTOMER_ID, S.INVOICE)
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.col(S.TOTAL_AMOUNT).cast("decimal(28,6)")).alias("_sales"),
            F.bool_or(S.REFUND).alias("_refund"),
            F.min(S.INVOICE_DATE).alias("_first"),
            F.max(S.INVOICE_DATE).alias("_last"),
        )
        .groupBy(S.CUSTOMER_ID)
        .agg(
            F.count(S.INVOICE).alias("invoices"),
            F.sum("lines").alias("lines"),
            F.coalesce(F.sum("_sales"), F.lit(0)).cast("double").alias("net_sales"),
            F.count_if("_refund").alias("refund_invoices"),
            F.min("_first").alias("first_purchase"),
            F.max("_last").alias("last_purchase"),
        )
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers by month of first purchase, and how many of them buy in each later month.

    Customer-months are distinct first (one row per customer and month), so the
    cohort join and the final count work on small, pre-aggregated data.
    """
    dated = clean.filter(F.col(S.CUSTOMER_ID).isNotNull() & F.col(S.INVOICE_DATE).isNotNull())
    active = dated.select(S.CUSTOMER_ID, F.trunc(F.col(S.INVOICE_DATE).cast("date"), "month").alias("month")).distinct()
    cohorts = active.groupBy(S.CUSTOMER_ID).agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    joined = active.join(cohorts, S.CUSTOMER_ID)
    months_since = (F.months_between(F.col("month"), F.col("cohort_month"))).cast("int").alias("months_since")
    return (
        joined.groupBy("cohort_month", months_since)
        .agg(F.count(F.lit(1)).alias("customers"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "customers", "cohort_customers")
    )


def count_strictly_less(df: DataFrame, value: str, out: str = "_s", buckets: int = 256) -> DataFrame:
    """Add ``out``: the number of rows of ``df`` whose ``value`` is strictly smaller (an exact global rank).

    Distributed without a single-task global window: distinct values are
    counted, split into ``buckets`` ranges at approximate quantiles, ranked
    inside each range, and offset by the totals of the lower ranges (at most
    ``buckets`` rows, a proven broadcast size).
    """
    from pyspark.ml.feature import Bucketizer

    values = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt")).withColumn("_v", F.col(value).cast("double"))
    cuts = values.agg(F.percentile_approx("_v", [i / buckets for i in range(1, buckets)], 10000)).first()[0] or []
    splits = [float("-inf"), *sorted(set(float(c) for c in cuts)), float("inf")]
    binned = Bucketizer(splits=splits, inputCol="_v", outputCol="_b").transform(values)
    totals = binned.groupBy("_b").agg(F.sum("_cnt").alias("_bt"))
    offsets = totals.select("_b", (F.sum("_bt").over(Window.orderBy("_b")) - F.col("_bt")).alias("_off"))
    within = Window.partitionBy("_b").orderBy(F.col("_v"))
    ranked = binned.join(F.broadcast(offsets), "_b").select(
        value, (F.col("_off") + F.sum("_cnt").over(within) - F.col("_cnt")).alias(out)
    )
    return df.join(ranked, value)


def _score(s: str, n: int) -> F.Column:
    return (F.lit(1) + F.floor(F.lit(5) * F.col(s) / F.lit(n))).cast("int")


def customer_rfm_scores(clean: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 by quintile; ties share a score.

    A score is ``1 + floor(5 s / n)`` where ``s`` counts customers with a strictly
    smaller value (strictly larger recency), computed by an exact distributed rank.
    """
    latest = clean.agg(F.max(S.INVOICE_DATE).cast("date")).first()[0]
    summary = customer_summary(clean).filter(F.col("last_purchase").isNotNull())
    base = summary.select(
        S.CUSTOMER_ID,
        F.datediff(F.lit(latest), F.col("last_purchase").cast("date")).alias("recency_days"),
        F.col("invoices").alias("frequency"),
        F.col("net_sales").alias("monetary"),
    ).withColumn("_neg_recency", -F.col("recency_days"))
    base = stored(base)  # each score ranks it anew
    n = base.count()
    if n == 0:
        empty = base.select(S.CUSTOMER_ID, "recency_days", "frequency", "monetary")
        return empty.select("*", *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")])
    scored = count_strictly_less(base, "_neg_recency", "_sr")
    scored = count_strictly_less(scored, "frequency", "_sf")
    scored = count_strictly_less(scored, "monetary", "_sm")
    return scored.select(
        S.CUSTOMER_ID,
        "recency_days",
        "frequency",
        "monetary",
        _score("_sr", n).alias("r_score"),
        _score("_sf", n).alias("f_score"),
        _score("_sm", n).alias("m_score"),
    )
