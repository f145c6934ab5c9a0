"""Job entry points over a data folder: each runs a job end to end and returns what it wrote.

Outputs go to fresh folders under the session's checkpoint root (shared
storage on a cluster), so concurrent or repeated calls never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import schema as S
from tillwise.operators import cleaning
from tillwise.plans import audit, jobs, refresh
from tillwise.plans.reports import raw_lines, read_table
from tillwise.session import new_work_dir
from tillwise.sources import csv_files, extracts, jdbc, landed, tables

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def in_process_database_url(name: str | None = None) -> str:
    """URL of an in-memory Derby database, visible only inside this Spark process (testing, local mode)."""
    return f"jdbc:derby:memory:{name or 'tillwise_' + uuid.uuid4().hex[:12]};create=true"


def transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.transform_job(spark, raw_lines(spark, data_dir), new_work_dir(spark, "store"))


def publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store, out = new_work_dir(spark, "store"), new_work_dir(spark, "extracts")
    jobs.transform_job(spark, raw_lines(spark, data_dir), store)
    return jobs.publish_job(spark, store, out)


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    store, out, raw = new_work_dir(spark, "store"), new_work_dir(spark, "extracts"), raw_lines(spark, data_dir)
    jobs.transform_job(spark, raw, store)
    jobs.publish_job(spark, store, out)
    return audit.run_audit(spark, raw, store, out)


def refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = new_work_dir(spark, "store")
    jobs.transform_job(spark, raw_lines(spark, data_dir), store)
    return refresh.refresh_job(spark, read_table(spark, data_dir, "invoice_files"), store)


def withdraw_files_job(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Load all landed files, then withdraw those of the last ``days`` days before the latest arrival."""
    store, files = new_work_dir(spark, "store"), read_table(spark, data_dir, "invoice_files")
    jobs.transform_job(spark, raw_lines(spark, data_dir), store)
    refresh.refresh_job(spark, files, store)
    since = files.agg((F.max("landed_at") - F.expr(f"interval {days} days")).cast("string")).first()[0]
    return refresh.withdraw_files_job(spark, files.where(F.col("landed_at") > F.lit(since).cast("timestamp_ntz")), store)


def export_range_scan(spark: SparkSession, data_dir: str, rows: int = 10000, cols: int = 13) -> DataFrame:
    store, out = new_work_dir(spark, "store"), new_work_dir(spark, "extracts")
    jobs.transform_job(spark, raw_lines(spark, data_dir), store)
    jobs.publish_job(spark, store, out)
    return extracts.export_range_scan(spark, extracts.extract_path(out, S.EXTRACT_NAMES[S.CLEAN_TABLE]), rows, cols)


def sales_run(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "invoice_files")
    return jobs.sales_run(spark, files, new_work_dir(spark, "store"), new_work_dir(spark, "extracts"))


def export_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "extracts")
    paths = extracts.export_tables({"invoice_lines": raw_lines(spark, data_dir)}, out)
    return extracts.read_extract(spark, paths["invoice_lines"], S.RAW_COLUMNS)


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    store = new_work_dir(spark, "store")
    raw = raw_lines(spark, data_dir)
    tables.table_replace(spark, raw.limit(0), "raw_data", "invoice_lines", store)
    tables.table_replace(spark, raw, "raw_data", "invoice_lines", store)
    return tables.table_scan(spark, "raw_data", "invoice_lines", store)


def jdbc_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    url = in_process_database_url()
    props = {"driver": DERBY_DRIVER}
    stored = read_table(spark, data_dir, "stored_lines")
    jdbc.jdbc_replace(spark, stored, url, "RAW_DATA.STORED_LINES", props)
    return jdbc.jdbc_scan(spark, url, "RAW_DATA.STORED_LINES", props, partition_column="quantity")


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.clean_with_quarantine(spark, raw_lines(spark, data_dir), new_work_dir(spark, "store"))


def clean_lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'store')}/production/invoice_lines_clean_by_month"
    return jobs.store_clean_by_month(spark, cleaning.clean_lines(raw_lines(spark, data_dir)), path)


def inferred_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of a landing folder's raw table: the narrowest type that fits, and how many values it has.

    The values are read again with those types; a value lost that way fails the report.
    """
    raw = cleaning.normalize_missing(landed.scan_landing_folder(spark, folder))
    types = csv_files.narrowest_types(raw)
    typed = raw.select(*(csv_files.typed(F.col(f"`{c}`"), t).alias(c) for c, t in types.items()))
    count = lambda df: df.agg(*(F.count(f"`{c}`").alias(c) for c in types)).first().asDict()
    filled = count(typed)
    if filled != count(raw):
        raise ValueError("the inferred types lose values")
    return spark.createDataFrame([(c, t, filled[c]) for c, t in types.items()], "column string, type string, filled bigint")
