"""Sales summaries over the clean table.

Each summary is one hash aggregation with map-side partial aggregation, so the
shuffle carries at most one partial row per group and input partition.  The
distinct-invoice count is planned by Spark as a two-level aggregation
(period and invoice first, then period), which spreads the work over invoices
even when a period holds a large share of the lines.

Money is summed as ``decimal(28,6)``: each line total is rounded to six
places and the sum is then exact, so the result does not depend on how the
data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise import schema as S


def money_sum(col: Column) -> Column:
    """Exact, partition-independent sum of a double money column; 0 when all values are null."""
    return F.coalesce(F.sum(col.cast("decimal(28,6)")), F.lit(0)).cast("double")


def quantity_sum(col: Column) -> Column:
    """Sum of a double column ignoring nulls; 0 when all values are null."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def _dated(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col(S.INVOICE_DATE).isNotNull())


def daily_sales(clean: DataFrame) -> DataFrame:
    """Per calendar day: net sales, net quantity and distinct invoices; null-date lines left out."""
    return (
        _dated(clean)
        .groupBy(F.col(S.INVOICE_DATE).cast("date").alias(S.DATE))
        .agg(
            money_sum(F.col(S.TOTAL_AMOUNT)).alias("DailySales"),
            quantity_sum(F.col(S.QUANTITY)).alias("DailyQuantity"),
            F.count_distinct(S.INVOICE).alias("DailyOrders"),
        )
    )


def monthly_sales(clean: DataFrame) -> DataFrame:
    """Per year and month: the same measures, with invoices counted once per month (not summed over days)."""
    return (
        _dated(clean)
        .groupBy(S.YEAR, S.MONTH)
        .agg(
            money_sum(F.col(S.TOTAL_AMOUNT)).alias("MonthlySales"),
            quantity_sum(F.col(S.QUANTITY)).alias("MonthlyQuantity"),
            F.count_distinct(S.INVOICE).alias("MonthlyOrders"),
        )
    )


def daily_sales_trend(daily: DataFrame) -> DataFrame:
    """A gap-free daily line: sales, their mean over this and the six days before, and sales 364 days earlier.

    There is a row for each calendar day from the first to the last of
    ``daily``, with sales of 0 where it has none.  The mean is null on the first
    six days, and the comparison (the same weekday a year earlier) where it would lie before
    the first day.  Each day's sales are passed on to the days that look back on
    them, so nothing is sorted into one task.
    """
    span = daily.agg(F.min(S.DATE).alias("_first"), F.max(S.DATE).alias("_last")).where("_first is not null")
    calendar = span.select("_first", F.explode(F.sequence("_first", "_last", F.expr("interval 1 day"))).alias(S.DATE))
    sales = daily.select(S.DATE, "DailySales")
    week = sales.select(F.explode(F.sequence(S.DATE, F.date_add(S.DATE, 6), F.expr("interval 1 day"))).alias(S.DATE), "DailySales")
    week = week.groupBy(S.DATE).agg(F.sum("DailySales").alias("_week"))
    before = sales.select(F.date_add(S.DATE, 364).alias(S.DATE), F.col("DailySales").alias("_before"))
    day = F.datediff(S.DATE, "_first")
    or_none = lambda name: F.coalesce(F.col(name), F.lit(0.0))
    return (
        calendar.join(sales, S.DATE, "left")
        .join(week, S.DATE, "left")
        .join(before, S.DATE, "left")
        .select(
            S.DATE,
            or_none("DailySales").alias("DailySales"),
            F.when(day >= 6, or_none("_week") / 7).alias("average_7_days"),
            F.when(day >= 364, or_none("_before")).alias("year_earlier"),
        )
    )


def sales_change_drivers(clean: DataFrame) -> DataFrame:
    """Why net sales changed from each month with sales to the next: volume, prices, new and dropped products, refunds.

    For products bought in both months, the change in quantity at the earlier
    average price is the volume effect, and the rest the price effect.  The five
    effects add up to the change.  The months are put in order in one task; there are
    no more of them than the calendar has.
    """
    period = [S.YEAR, S.MONTH]
    amount = F.col(S.TOTAL_AMOUNT).cast("decimal(28,6)")
    dated = _dated(clean).select(*period, S.STOCK_CODE, S.QUANTITY, amount.alias("_amount"), S.REFUND)
    in_order = Window.orderBy(*period)
    totals = dated.groupBy(*period).agg(F.coalesce(F.sum("_amount"), F.lit(0)).alias("_sales"), F.coalesce(F.sum(F.when(F.col(S.REFUND), F.col("_amount"))), F.lit(0)).alias("_refunds"))
    months = totals.select("*", *(F.lag(c).over(in_order).alias(f"{c}_before") for c in ("_sales", "_refunds")), *(F.lead(c).over(in_order).alias(f"_next_{c}") for c in period))

    bought = dated.where(F.col(S.QUANTITY) > 0).groupBy(*period, S.STOCK_CODE).agg(F.sum(S.QUANTITY).alias("q"), F.sum("_amount").cast("double").alias("s"))
    # Each month's products stand beside those of the next month; sums over the two rows of a product join them.
    following = bought.join(months.select(*period, "_next_Year", "_next_Month"), period).where("_next_Year is not null")
    nothing = F.lit(None).cast("double")
    both = bought.select(*period, S.STOCK_CODE, F.col("q").alias("q1"), F.col("s").alias("s1"), nothing.alias("q0"), nothing.alias("s0")).union(
        following.select("_next_Year", "_next_Month", S.STOCK_CODE, nothing, nothing, "q", "s")
    )
    products = both.groupBy(*period, S.STOCK_CODE).agg(*(F.max(c).alias(c) for c in ("q1", "s1", "q0", "s0")))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    effects = products.groupBy(*period).agg(
        total(F.expr("(q1 - q0) * s0 / q0")).alias("volume_effect"),
        total(F.expr("s1 - q1 * s0 / q0")).alias("price_effect"),
        total(F.expr("if(q0 is null, s1, null)")).alias("new_products"),
        total(F.expr("if(q1 is null, -s0, null)")).alias("dropped_products"),
    )
    number = lambda value: F.coalesce(value.cast("double"), F.lit(0.0))
    return months.where("_sales_before is not null").join(effects, period, "left").select(
        *period,
        number(F.col("_sales")).alias("sales"),
        number(F.col("_sales_before")).alias("sales_before"),
        *(number(F.col(c)).alias(c) for c in ("volume_effect", "price_effect", "new_products", "dropped_products")),
        number(F.col("_refunds") - F.col("_refunds_before")).alias("refunds_effect"),
    )


def sort_by_period(summary: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Summaries in ascending period order, as they are published."""
    if keys is None:
        keys = [S.DATE] if S.DATE in summary.columns else [S.YEAR, S.MONTH]
    return summary.orderBy(*keys)


def refund_summary_monthly(clean: DataFrame) -> DataFrame:
    """Per month: gross sales, refunds (as a positive amount), net sales, refund lines and invoices."""
    refund = F.col(S.REFUND)
    total = F.col(S.TOTAL_AMOUNT)
    return (
        _dated(clean)
        .groupBy(S.YEAR, S.MONTH)
        .agg(
            F.coalesce(F.sum(F.when(~refund, total.cast("decimal(28,6)"))), F.lit(0)).alias("_gross"),
            F.coalesce(F.sum(F.when(refund, total.cast("decimal(28,6)"))), F.lit(0)).alias("_refund"),
            F.count(F.when(refund, 1)).alias("refund_lines"),
            F.count_distinct(F.when(refund, F.col(S.INVOICE))).alias("refund_invoices"),
        )
        .select(
            S.YEAR,
            S.MONTH,
            F.col("_gross").cast("double").alias("gross_sales"),
            (-F.col("_refund")).cast("double").alias("refunds"),
            (F.col("_gross") + F.col("_refund")).cast("double").alias("net_sales"),
            "refund_lines",
            "refund_invoices",
        )
    )


def product_sales_summary(clean: DataFrame) -> DataFrame:
    """Per stock code (exact text): lines, net quantity, net sales, distinct invoices, refund lines."""
    return clean.groupBy(S.STOCK_CODE).agg(
        F.count(F.lit(1)).alias("lines"),
        quantity_sum(F.col(S.QUANTITY)).alias("quantity"),
        money_sum(F.col(S.TOTAL_AMOUNT)).alias("sales"),
        F.count_distinct(S.INVOICE).alias("invoices"),
        F.count(F.when(F.col(S.REFUND), 1)).alias("refund_lines"),
    )


def country_monthly_sales(clean: DataFrame) -> DataFrame:
    """Net sales, quantity and distinct invoices per exact country text (null is a group) and month."""
    return (
        _dated(clean)
        .groupBy(S.COUNTRY, S.YEAR, S.MONTH)
        .agg(
            money_sum(F.col(S.TOTAL_AMOUNT)).alias("sales"),
            quantity_sum(F.col(S.QUANTITY)).alias("quantity"),
            F.count_distinct(S.INVOICE).alias("orders"),
        )
    )


def weekday_hour_profile(clean: DataFrame) -> DataFrame:
    """Net sales, quantity and distinct invoices by weekday (Monday 0) and hour of the invoice time."""
    return (
        _dated(clean)
        .groupBy(S.DAY_OF_WEEK, F.hour(S.INVOICE_DATE).alias("hour"))
        .agg(
            money_sum(F.col(S.TOTAL_AMOUNT)).alias("sales"),
            quantity_sum(F.col(S.QUANTITY)).alias("quantity"),
            F.count_distinct(S.INVOICE).alias("orders"),
        )
    )


def basket_size_distribution(clean: DataFrame) -> DataFrame:
    """How many invoices have each number of clean lines (repeats counted)."""
    sizes = clean.groupBy(S.INVOICE).agg(F.count(F.lit(1)).alias("lines_per_invoice"))
    return sizes.groupBy("lines_per_invoice").agg(F.count(F.lit(1)).alias("invoices"))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name, row count and column names, as a table instead of console text."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table"),
            "row_count",
            F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("column_names"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
