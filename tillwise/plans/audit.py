"""Checks that a run lost nothing between the raw lines, the production tables and the published extracts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import schema as S
from tillwise.operators.quality import with_rejection_reason
from tillwise.operators.summaries import money_sum, quantity_sum
from tillwise.plans.jobs import production_tables
from tillwise.sources.extracts import extract_path, read_extract

log = logging.getLogger(__name__)


def run_audit(spark: SparkSession, raw: DataFrame, store_root: str, extract_root: str, preview_n: int = 10000) -> DataFrame:
    """Hold the stored tables and extracts of a run against each other and against its ``raw`` lines.

    One row per check: check, expected, actual, ok (equal to within a
    millionth).  Checked are the number of lines, kept and rejected; the sales
    and units of both summaries; and the rows of each extract.  Every table and
    extract is read once.  Failed checks are also logged as errors.
    """
    tables = production_tables(spark, store_root)
    one = lambda df, *sums: [float(x) for x in df.agg(*sums).first()]
    dated = F.col(S.INVOICE_DATE).isNotNull()
    rows = F.count("*")
    raw_rows, rejected = one(with_rejection_reason(raw), rows, F.count("reason"))
    clean_rows, sales, units = one(tables[S.CLEAN_TABLE], rows, money_sum(F.when(dated, F.col(S.TOTAL_AMOUNT))), quantity_sum(F.when(dated, F.col(S.QUANTITY))))
    days, daily_sales, daily_units = one(tables[S.DAILY_TABLE], rows, money_sum(F.col("DailySales")), quantity_sum(F.col("DailyQuantity")))
    months, monthly_sales, monthly_units = one(tables[S.MONTHLY_TABLE], rows, money_sum(F.col("MonthlySales")), quantity_sum(F.col("MonthlyQuantity")))
    published = {name: one(read_extract(spark, extract_path(extract_root, extract)), rows)[0] for name, extract in S.EXTRACT_NAMES.items()}
    checks = [
        ("raw_rows", raw_rows, clean_rows + rejected),
        ("daily_sales", sales, daily_sales),
        ("monthly_sales", sales, monthly_sales),
        ("daily_quantity", units, daily_units),
        ("monthly_quantity", units, monthly_units),
        ("main_data", min(clean_rows, float(preview_n)), published[S.CLEAN_TABLE]),
        ("daily_summary", days, published[S.DAILY_TABLE]),
        ("monthly_summary", months, published[S.MONTHLY_TABLE]),
        ("product_pairs", one(tables[S.PAIRS_TABLE], rows)[0], published[S.PAIRS_TABLE]),
    ]
    told = [(name, expected, actual, abs(expected - actual) <= 1e-6 * max(abs(expected), abs(actual))) for name, expected, actual in checks]
    for name, expected, actual, ok in told:
        if not ok:
            log.error("check %s failed: expected %s, found %s", name, expected, actual)
    return spark.createDataFrame(told, "check string, expected double, actual double, ok boolean")


def audit_passed(report: DataFrame) -> bool:
    """Whether every check of a :func:`run_audit` report is ok."""
    return report.where("not ok").isEmpty()
