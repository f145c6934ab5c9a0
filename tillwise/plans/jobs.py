"""The three stage jobs and the whole run.

* ingest: landed CSV files to the raw layer (``raw_data.invoice_lines``);
* transform: raw layer to the four production tables;
* publish: production tables to four dashboard extracts;
* :func:`sales_run`: the three in order, stopping at the first failure.

Every stage writes new versions of its tables and switches to them at its end, so
a run that stops partway leaves the earlier tables as they were, and a rerun from
the start replaces them all.  The clean table is written first and the other
three are computed from the stored copy, which cuts the lineage and shares the
one clean pass between the summaries.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise import schema as S
from tillwise.operators import baskets, cleaning, export, summaries
from tillwise.session import stored
from tillwise.sources.extracts import extract_path, read_extract, write_extract
from tillwise.sources.landed import extra_columns, parse_landed_files, scan_landing_folder
from tillwise.sources.tables import new_version, switch_tables, table_replace, table_scan, write_version

log = logging.getLogger(__name__)

RAW_NAMESPACE = "raw_data"
RAW_TABLE = "invoice_lines"
PRODUCTION_NAMESPACE = "production"
STAGES = ("ingest", "transform", "publish")

COUNT_SCHEMA = T.StructType([T.StructField("table", T.StringType()), T.StructField("row_count", T.LongType())])


def _counts(spark: SparkSession, counts: dict[str, int], key: str = "table") -> DataFrame:
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(list(counts.items()), schema)


def landed_raw_lines(files: DataFrame) -> DataFrame:
    """The raw layer of landed files: the eight raw columns as text, missing tokens as null."""
    return cleaning.normalize_missing(parse_landed_files(files).select(*S.RAW_COLUMNS))


def ingest_job(spark: SparkSession, files: DataFrame | str, store_root: str) -> DataFrame:
    """Landed CSV files to the raw table; returns its row count.

    ``files`` is a landing folder or a table of (file_name, landed_at, body).
    Header columns beyond the eight known ones are kept under their own names.
    """
    if isinstance(files, str):
        records = scan_landing_folder(spark, files)
    else:
        more = extra_columns(files)
        records = parse_landed_files(files, extra=more).select(*S.RAW_COLUMNS, *(f"`{c}`" for c in more))
    raw = cleaning.normalize_missing(records)
    stored = table_replace(spark, raw, RAW_NAMESPACE, RAW_TABLE, store_root)
    n = stored.count()
    log.info("raw table: %d rows, columns %s", n, ", ".join(stored.columns))
    return _counts(spark, {RAW_TABLE: n})


def production_tables(spark: SparkSession, store_root: str) -> dict[str, DataFrame]:
    return {name: table_scan(spark, PRODUCTION_NAMESPACE, name, store_root) for name in S.PRODUCTION_TABLES}


def transform_job(spark: SparkSession, raw: DataFrame, store_root: str, k: int = 1000) -> DataFrame:
    """Raw lines to the clean table, daily and monthly summaries and the top-``k`` pair report.

    Columns beyond the eight known ones stay in the clean table.
    All four change together once the last is written: if a malformed invoice
    time or anything else fails the job, the earlier tables stay.  Returns one row
    per written table with its row count.
    """
    version = new_version()
    write = lambda name, df: write_version(spark, df, PRODUCTION_NAMESPACE, name, store_root, version)
    clean = write(S.CLEAN_TABLE, cleaning.clean_lines(raw))
    derived = {
        S.DAILY_TABLE: summaries.daily_sales(clean),
        S.MONTHLY_TABLE: summaries.monthly_sales(clean),
        S.PAIRS_TABLE: baskets.product_pair_summary(clean, k),
    }
    for name, df in derived.items():
        write(name, df)
    switch_tables(spark, PRODUCTION_NAMESPACE, list(S.PRODUCTION_TABLES), store_root, version)
    return _counts(spark, {name: df.count() for name, df in production_tables(spark, store_root).items()})


def publish_frames(tables: dict[str, DataFrame], preview_n: int = 10000) -> dict[str, DataFrame]:
    """The four extracts in published order, formatted for a spreadsheet.

    The preview's rows are stored before they are formatted.  In one query, Spark
    would format and sort the whole clean table to take the first of it.
    """
    preview = stored(export.preview_rows(tables[S.CLEAN_TABLE], preview_n))
    return {
        S.EXTRACT_NAMES[S.CLEAN_TABLE]: export.export_format(preview),
        S.EXTRACT_NAMES[S.DAILY_TABLE]: export.export_format(summaries.sort_by_period(tables[S.DAILY_TABLE], [S.DATE])),
        S.EXTRACT_NAMES[S.MONTHLY_TABLE]: export.export_format(
            summaries.sort_by_period(tables[S.MONTHLY_TABLE], [S.YEAR, S.MONTH])
        ),
        S.EXTRACT_NAMES[S.PAIRS_TABLE]: export.export_format(tables[S.PAIRS_TABLE].orderBy(*baskets.pair_order())),
    }


def publish_job(spark: SparkSession, store_root: str, extract_root: str, preview_n: int = 10000) -> DataFrame:
    """Production tables to four single-file extracts (header row first); returns value-row counts.

    Each extract is bounded (the detail extract by ``preview_n``, the others by
    the calendar and the report size), so each is written as one ordered file.
    """
    frames = publish_frames(production_tables(spark, store_root), preview_n)
    counts = {}
    for name, df in frames.items():
        path = extract_path(extract_root, name)
        write_extract(df, path, single_file=True)
        counts[name] = read_extract(spark, path).count()
    return _counts(spark, counts, key="extract")


def _total_rows(report: DataFrame) -> int:
    return int(report.agg(F.sum("row_count")).first()[0] or 0)


def sales_run(
    spark: SparkSession,
    files: DataFrame | str,
    store_root: str,
    extract_root: str,
    stages: Sequence[str] = STAGES,
    k: int = 1000,
    preview_n: int = 10000,
) -> DataFrame:
    """Ingest, transform and publish in order; a stage starts only if the previous one succeeded.

    ``files`` is a landing folder or a table of landed files.  Returns one row per
    stage reached: stage, ok, and rows (total rows the stage wrote, null when it
    failed; the error is logged).
    """
    results: list[tuple[str, bool, int | None]] = []
    for stage in stages:
        try:
            if stage == "ingest":
                report = ingest_job(spark, files, store_root)
            elif stage == "transform":
                report = transform_job(spark, table_scan(spark, RAW_NAMESPACE, RAW_TABLE, store_root), store_root, k)
            elif stage == "publish":
                report = publish_job(spark, store_root, extract_root, preview_n)
            else:
                raise ValueError(f"unknown stage {stage!r}")
            results.append((stage, True, _total_rows(report)))
        except Exception:
            log.exception("stage %s failed", stage)
            results.append((stage, False, None))
            break
    schema = T.StructType(
        [T.StructField("stage", T.StringType()), T.StructField("ok", T.BooleanType()), T.StructField("rows", T.LongType())]
    )
    return spark.createDataFrame(results, schema)


def run_succeeded(report: DataFrame) -> bool:
    """Overall success of a :func:`sales_run` report: every stage ran and finished."""
    rows = report.collect()
    return len(rows) == len(STAGES) and all(r["ok"] for r in rows)


def run_outputs(spark: SparkSession, store_root: str, extract_root: str) -> DataFrame:
    """Row counts of every output of a run: the raw table, four production tables and four extracts."""
    counts = {RAW_TABLE: table_scan(spark, RAW_NAMESPACE, RAW_TABLE, store_root).count()}
    for name, df in production_tables(spark, store_root).items():
        counts[name] = df.count()
    for name in S.EXTRACT_NAMES.values():
        counts[name] = read_extract(spark, extract_path(extract_root, name)).count()
    return _counts(spark, counts, key="output")


QUARANTINE_TABLE = "invoice_lines_rejected"


def clean_with_quarantine(spark: SparkSession, raw: DataFrame, store_root: str) -> DataFrame:
    """Write the clean table and, beside it, every rejected raw line with its reason; returns the rejected lines."""
    from tillwise.operators.quality import quarantine_rejected_lines

    version = new_version()
    write_version(spark, cleaning.clean_lines(raw), PRODUCTION_NAMESPACE, S.CLEAN_TABLE, store_root, version)
    rejected = write_version(spark, quarantine_rejected_lines(raw), PRODUCTION_NAMESPACE, QUARANTINE_TABLE, store_root, version)
    switch_tables(spark, PRODUCTION_NAMESPACE, [S.CLEAN_TABLE, QUARANTINE_TABLE], store_root, version)
    return rejected


def store_clean_by_month(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    """Store the clean table partitioned by Year and Month, replacing any earlier table.

    Null-date lines land in the default (null) partition.  Writing sorts a task's
    lines by month, so they are first dealt out by day into tasks of moderate size,
    however much a part of the input holds.  A task still has the lines of few
    months.  Returns one row per stored partition with its row count.
    """
    clean = clean.hint("rebalance", S.YEAR, S.MONTH, S.DAY)
    clean.write.mode("overwrite").partitionBy(S.YEAR, S.MONTH).parquet(path)
    stored = spark.read.parquet(path)
    return stored.groupBy(S.YEAR, S.MONTH).agg(F.count(F.lit(1)).alias("rows"))


def read_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """One month of a month-partitioned clean table; the filter prunes every other partition."""
    return spark.read.parquet(path).filter((F.col(S.YEAR) == year) & (F.col(S.MONTH) == month))


def jdbc_transform_job(
    spark: SparkSession,
    url: str,
    raw_table: str,
    properties: dict | None = None,
    namespace: str = "PRODUCTION",
    k: int = 1000,
    partition_column: str | None = None,
) -> DataFrame:
    """Transform a raw table typed by a SQL store and write the four tables back to the database.

    The clean table is checkpointed (written once to the checkpoint folder) so the
    database is read once, a malformed date fails the job before any database write,
    and the summaries do not re-read the database.  Returns one row per table.
    """
    from tillwise.session import checkpoint_root
    from tillwise.sources import jdbc

    checkpoint_root(spark)
    raw = jdbc.jdbc_scan(spark, url, raw_table, properties, partition_column=partition_column)
    clean = cleaning.clean_stored_lines(raw).checkpoint(eager=True)
    outputs = {
        S.CLEAN_TABLE: clean,
        S.DAILY_TABLE: summaries.daily_sales(clean),
        S.MONTHLY_TABLE: summaries.monthly_sales(clean),
        S.PAIRS_TABLE: baskets.product_pair_summary(clean, k),
    }
    for name, df in outputs.items():
        jdbc.jdbc_replace(spark, df, url, f"{namespace}.{name}", properties)
    return _counts(spark, {name: jdbc.table_size(spark, url, f"{namespace}.{name}", properties) for name in outputs})
