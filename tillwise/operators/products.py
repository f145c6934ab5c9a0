"""Products seen on the lines: one description per code, and the purchase behind each refund."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise import schema as S


def product_catalogue(clean: DataFrame) -> DataFrame:
    """One row per stock code: its usual description, number of wordings, first and last sale.

    The usual description is the one on most lines (equal ones: the first in
    binary text order), unchanged; null if the code has none.  Refunds don't count as
    sales.  Lines are first combined per code and description, so neither a
    best-seller's lines nor its descriptions are ever gathered.
    """
    sold = F.when(~F.col(S.REFUND), F.col(S.INVOICE_DATE))
    per_wording = clean.groupBy(S.STOCK_CODE, S.DESCRIPTION).agg(F.count("*").alias("_n"), F.min(sold).alias("_first"), F.max(sold).alias("_last"))
    ranked = F.when(F.col(S.DESCRIPTION).isNotNull(), F.struct((-F.col("_n")).alias("less"), S.DESCRIPTION))
    return (
        per_wording.groupBy(S.STOCK_CODE)
        .agg(F.min(ranked).alias("_usual"), F.count(S.DESCRIPTION).alias("wordings"), F.min("_first").alias("first_sold"), F.max("_last").alias("last_sold"))
        .select(S.STOCK_CODE, F.col(f"_usual.{S.DESCRIPTION}").alias(S.DESCRIPTION), "wordings", "first_sold", "last_sold")
    )


def refund_matches(clean: DataFrame) -> DataFrame:
    """Each refund line with the customer's latest purchase of the same product up to its time.

    Of purchases at the same time the greatest invoice text counts.  A refund
    without a customer, a time or such a purchase has nulls.

    Purchases and refunds are merged in order of time, and the last purchase is
    carried forward, so no pair of lines is ever joined.  That happens month by
    month; what earlier months leave over is carried on between the months.  So
    a customer who buys one product all the time is spread over many tasks.
    """
    key = [S.CUSTOMER_ID, S.STOCK_CODE, "_month"]
    refund_columns = [S.INVOICE, S.STOCK_CODE, S.QUANTITY, S.INVOICE_DATE, S.CUSTOMER_ID]
    traceable = F.col(S.CUSTOMER_ID).isNotNull() & F.col(S.INVOICE_DATE).isNotNull()
    lines = clean.where(F.col(S.REFUND) | (F.col(S.QUANTITY) > 0)).select(*refund_columns, S.REFUND)
    lines = lines.withColumn("_month", F.trunc(F.col(S.INVOICE_DATE).cast("date"), "month"))
    purchase = F.when(~F.col(S.REFUND), F.struct(F.col(S.INVOICE_DATE).alias("time"), F.col(S.INVOICE).alias("invoice")))
    dated = lines.where(traceable).withColumn("_purchase", purchase)

    so_far = Window.partitionBy(*key).orderBy(S.INVOICE_DATE).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_month = dated.withColumn("_match", F.max("_purchase").over(so_far)).where(F.col(S.REFUND))
    earlier = Window.partitionBy(S.CUSTOMER_ID, S.STOCK_CODE).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = dated.groupBy(*key).agg(F.max("_purchase").alias("_latest"))
    carried = months.withColumn("_earlier", F.max("_latest").over(earlier)).drop("_latest")

    match = F.coalesce("_match", "_earlier")
    found = in_month.join(carried, key, "left").select(*refund_columns, match["invoice"].alias("purchase_invoice"), match["time"].alias("purchase_date"))
    untraceable = lines.where(F.col(S.REFUND) & ~traceable).select(*refund_columns)
    return found.unionByName(untraceable, allowMissingColumns=True)
