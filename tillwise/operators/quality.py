"""Load validation: why lines are rejected, per-column quality counts, exact duplicates.

All three are single passes over the raw text (the quality report is one
aggregation producing one row per column), so they can run before every load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise import schema as S
from tillwise.functions.missing import is_missing
from tillwise.functions.numeric import NUMBER_PATTERN, parse_number, whole_number_text
from tillwise.functions.temporal import is_timestamp_text

# Rejection reasons, in the order they are tested.
REASONS = ("missing_invoice", "missing_stock_code", "missing_quantity", "missing_price", "zero_quantity", "bad_price")


def rejection_reason(
    invoice: Column, stock_code: Column, quantity: Column, price: Column, numeric: bool = False
) -> Column:
    """The first cleaning rule a raw line fails, or null when cleaning keeps it.

    ``numeric`` marks quantity and price columns that a store already typed.
    """
    if numeric:
        qty = F.when(~F.isnan(quantity.cast("double")), quantity.cast("double"))
        prc = F.when(~F.isnan(price.cast("double")), price.cast("double"))
        qty_missing, price_missing = quantity.isNull(), price.isNull()
    else:
        qty, prc = parse_number(quantity), parse_number(price)
        qty_missing, price_missing = is_missing(quantity), is_missing(price)
    return (
        F.when(is_missing(invoice), F.lit("missing_invoice"))
        .when(is_missing(stock_code), F.lit("missing_stock_code"))
        .when(qty_missing, F.lit("missing_quantity"))
        .when(price_missing, F.lit("missing_price"))
        .when(F.coalesce(qty == 0, F.lit(False)), F.lit("zero_quantity"))
        .when(~F.coalesce(prc > 0, F.lit(False)), F.lit("bad_price"))
    )


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    from pyspark.sql import types as T

    numeric = not isinstance(raw.schema[S.QUANTITY].dataType, T.StringType)
    return raw.withColumn(
        "reason",
        rejection_reason(F.col(S.INVOICE), F.col(S.STOCK_CODE), F.col(S.QUANTITY), F.col(S.PRICE), numeric),
    )


def quarantine_rejected_lines(raw: DataFrame) -> DataFrame:
    """Every raw line that cleaning drops, values unchanged, with the first rule it fails."""
    return with_rejection_reason(raw).filter(F.col("reason").isNotNull())


def _malformed(column: str) -> Column | None:
    c = F.col(column)
    if column in (S.QUANTITY, S.PRICE):
        return ~c.rlike(NUMBER_PATTERN)
    if column == S.INVOICE_DATE:
        return ~is_timestamp_text(c)
    if column == S.CUSTOMER_ID:
        return whole_number_text(c).isNull()
    return None


def data_quality_report(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per raw column: input rows, missing values, and present values that fail the column's form."""
    columns = columns or [c for c in S.RAW_COLUMNS if c in raw.columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(columns):
        missing = is_missing(F.col(name))
        aggs.append(F.count(F.when(missing, 1)).alias(f"_m{i}"))
        bad = _malformed(name)
        aggs.append(F.count(F.when(~missing & bad, 1)).alias(f"_b{i}") if bad is not None else F.lit(0).cast("bigint").alias(f"_b{i}"))
    wide = raw.agg(*aggs)
    entries = [F.struct(F.lit(name).alias("column"), F.col(f"_m{i}").alias("missing"), F.col(f"_b{i}").alias("malformed")) for i, name in enumerate(columns)]
    return wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.col("e.column").alias("column"), "rows", F.col("e.missing").alias("missing"), F.col("e.malformed").alias("malformed")
    )


def duplicate_lines_report(raw: DataFrame) -> DataFrame:
    """Distinct raw rows occurring more than once (null equals null, exact text), with their copy count.

    Few rows are equal, so they are dealt out before they are counted: a task that counted a whole
    part of the input first would hold nearly all of its rows in memory.
    """
    cols = raw.columns
    return raw.repartition(*(F.col(f"`{c}`") for c in cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def suspect_lines(clean: DataFrame, quantity_factor: float = 100.0, price_factor: float = 10.0) -> DataFrame:
    """Clean lines whose quantity or price is far from the product's usual, which are likely typing errors.

    Usual are the exact medians over the product's purchases (quantity above 0).
    A quantity is suspect at more than ``quantity_factor`` times the usual, of
    either sign; a price at more than ``price_factor`` times the usual or less
    than that part of it.  ``reason`` is quantity, price or both.  A product that was
    never bought has no suspect lines.  The medians count equal values, so a best-seller's lines
    are combined before they are shuffled.
    """
    bought = clean.where(F.col(S.QUANTITY) > 0).groupBy(S.STOCK_CODE)
    usual = bought.agg(F.percentile(S.QUANTITY, 0.5).alias("usual_quantity"), F.percentile(S.PRICE, 0.5).alias("usual_price"))
    odd_quantity = F.coalesce(F.abs(S.QUANTITY) > quantity_factor * F.col("usual_quantity"), F.lit(False))
    odd_price = (F.col(S.PRICE) > price_factor * F.col("usual_price")) | (F.col(S.PRICE) * price_factor < F.col("usual_price"))
    reason = F.when(odd_quantity & odd_price, "both").when(odd_quantity, "quantity").when(odd_price, "price")
    lines = clean.select(S.INVOICE, S.STOCK_CODE, S.INVOICE_DATE, S.QUANTITY, S.PRICE, S.CUSTOMER_ID, S.TOTAL_AMOUNT)
    told = lines.join(usual, S.STOCK_CODE).withColumn("reason", reason).where("reason is not null")
    return told.select(*lines.columns, "usual_quantity", "usual_price", "reason")
