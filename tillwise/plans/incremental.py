"""Incremental upkeep of the daily summary and of pair frequencies.

Daily summary.  The store keeps *invoice-day partials* (per date and invoice:
exact money sum, quantity sum) partitioned by ``source``, one source per
merged batch of lines.  A merge writes its batch's partials with a dynamic
partition overwrite of its own source, recomputes only the dates the batch
touched (a pushed-down ``Date IN (...)`` filter over the partials), and
overwrites only those ``Date`` partitions of the summary.  Untouched days are
never rewritten, distinct invoices are counted across all sources, and
replaying a batch under the same source id rewrites the same partitions, so a
rerun (or a crash and retry anywhere in the merge) changes nothing.

Pair frequencies.  The store keeps lines per (invoice, code) and, in buckets, the
pair counts.  New lines only add pairs inside the invoices they touch; the change
for those invoices is computed from their old and new line counts, so the
rest of the data is never recounted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import schema as S
from tillwise.operators.baskets import line_counts
from tillwise.operators.pair_counts import count_pairs
from tillwise.sources.tables import read_if_present

SUMMARY_COLUMNS = [S.DATE, "DailySales", "DailyQuantity", "DailyOrders"]
# A batch without a dated line writes no partition, so the stores are read with these schemas.
_PARTIALS = "Date date, invoice string, sales decimal(38,6), quantity double, source string"
_SUMMARY = "DailySales double, DailyQuantity double, DailyOrders bigint, Date date"


def invoice_day_partials(clean: DataFrame) -> DataFrame:
    """Per calendar date and invoice: exact net sales and net quantity of the dated clean lines."""
    return (
        clean.filter(F.col(S.INVOICE_DATE).isNotNull())
        .groupBy(F.col(S.INVOICE_DATE).cast("date").alias(S.DATE), S.INVOICE)
        .agg(
            F.sum(F.col(S.TOTAL_AMOUNT).cast("decimal(28,6)")).alias("sales"),
            F.sum(S.QUANTITY).alias("quantity"),
        )
    )


def _overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def merge_daily(spark: SparkSession, clean: DataFrame, source: str, state_path: str, summary_path: str) -> list:
    """Merge one batch of clean lines, under the id ``source``, into the stored daily summary.

    Returns the dates the batch touched.
    """
    partials = invoice_day_partials(clean).withColumn("source", F.lit(source)).sortWithinPartitions(S.DATE)
    _overwrite_partitions(partials, state_path, "source")
    partials = read_if_present(spark, state_path, _PARTIALS)
    touched = [r[0] for r in partials.filter(F.col("source") == source).select(S.DATE).distinct().collect()]
    if not touched:
        return []
    day_rows = (
        partials.filter(F.col(S.DATE).isin(touched))
        .groupBy(S.DATE, S.INVOICE)
        .agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"))
        .groupBy(S.DATE)
        .agg(
            F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("DailySales"),
            F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("DailyQuantity"),
            F.count(F.lit(1)).alias("DailyOrders"),
        )
    )
    _overwrite_partitions(day_rows, summary_path, S.DATE)
    return touched


def init_daily_store(spark: SparkSession, clean: DataFrame, store: str) -> DataFrame:
    """Start a daily store from a full clean table (source ``base``); returns the summary."""
    merge_daily(spark, clean, "base", f"{store}/daily_partials", f"{store}/daily_summary")
    return read_daily_summary(spark, f"{store}/daily_summary")


def read_daily_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The stored daily summary in its published column order."""
    return read_if_present(spark, summary_path, _SUMMARY).select(*SUMMARY_COLUMNS)


_MERGED_FILES = "file_name string, source string"
_FINISHED = "source string"


def merge_files_into_daily(spark: SparkSession, files: DataFrame, store: str) -> DataFrame:
    """Merge landed files not merged before into the daily summary kept under ``store``.

    A batch's file names are recorded under its id before anything is merged, and
    the id is marked as finished at the end.  A merge that was interrupted in
    between is first repeated with exactly its own files, which rewrites what it
    wrote; only then do newer files form a batch.
    """
    from tillwise.operators.cleaning import clean_lines
    from tillwise.plans.jobs import landed_raw_lines

    batches, finished = f"{store}/daily_merged_files", f"{store}/daily_finished"

    def merge(source: str) -> None:
        names = read_if_present(spark, batches, _MERGED_FILES).where(F.col("source") == source).select("file_name")
        own = files.join(names, "file_name", "left_semi")
        if own.select("file_name").distinct().count() != names.count():
            raise LookupError(f"files of the interrupted merge {source} are missing")
        merge_daily(spark, clean_lines(landed_raw_lines(own)), source, f"{store}/daily_partials", f"{store}/daily_summary")
        spark.createDataFrame([(source,)], _FINISHED).coalesce(1).write.mode("append").parquet(finished)

    recorded = read_if_present(spark, batches, _MERGED_FILES)
    for row in recorded.select("source").distinct().join(read_if_present(spark, finished, _FINISHED), "source", "left_anti").collect():
        merge(row.source)
    fresh = files.select("file_name").distinct().join(recorded.select("file_name"), "file_name", "left_anti")
    if not fresh.isEmpty():
        source = f"files-{uuid.uuid4().hex[:12]}"
        _overwrite_partitions(fresh.withColumn("source", F.lit(source)), batches, "source")
        merge(source)
    return read_daily_summary(spark, f"{store}/daily_summary")


def pair_delta(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Change in pair frequencies when ``new_counts`` lines join the invoices of ``old_counts``.

    Both inputs are (invoice, stock_code, n).  Only invoices present in ``new_counts`` contribute:
    their pairs are counted with the new lines and without them.
    """
    old = old_counts.join(new_counts.select(S.INVOICE).distinct(), S.INVOICE, "left_semi").select(S.INVOICE, S.STOCK_CODE, "n")
    both = old.unionByName(new_counts).groupBy(S.INVOICE, S.STOCK_CODE).agg(F.sum("n").alias("n"))
    before = count_pairs(old.groupBy(S.INVOICE, S.STOCK_CODE).agg(F.sum("n").alias("n")))
    change = count_pairs(both).unionByName(before.withColumn("w", -F.col("w")))
    return change.groupBy("Product1", "Product2").agg(F.sum("w").alias("d")).where("d != 0")


PAIR_BUCKETS = 64
_BUCKETED = "Product1 string, Product2 string, Frequency bigint, bucket int, version int"
_COUNTED = "invoice string, stock_code string, n bigint, version int"
_VERSIONS = "version int, bucket int"


def _bucketed(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("bucket", F.pmod(F.hash("Product1", "Product2"), F.lit(PAIR_BUCKETS)))


def _finish_version(spark: SparkSession, store: str, version: int, buckets: list[int]) -> None:
    """Make a version's line counts and buckets count; one small append, so it happens wholly or not at all."""
    rows = spark.createDataFrame([(version, b) for b in [-1, *buckets]], _VERSIONS)
    rows.coalesce(1).write.mode("append").parquet(f"{store}/pair_versions")


def _write_version(df: DataFrame, path: str, version: int, *partition_by: str) -> None:
    _overwrite_partitions(df.withColumn("version", F.lit(version)), path, "version", *partition_by)


def init_pair_store(spark: SparkSession, clean: DataFrame, store: str) -> None:
    """Start a pair store from a full clean table: its line counts and pair frequencies."""
    from tillwise.operators.baskets import pair_frequencies_from_counts

    _write_version(line_counts(clean), f"{store}/line_counts", 0)
    counts = spark.read.schema(_COUNTED).parquet(f"{store}/line_counts").drop("version")
    pairs = _bucketed(pair_frequencies_from_counts(counts)).repartition("bucket")
    _write_version(pairs, f"{store}/pairs", 0, "bucket")
    _finish_version(spark, store, 0, list(range(PAIR_BUCKETS)))


def read_pairs(spark: SparkSession, store: str) -> DataFrame:
    """The stored pair frequencies: of each bucket, its latest finished version."""
    latest = read_if_present(spark, f"{store}/pair_versions", _VERSIONS).where("bucket >= 0").groupBy("bucket").agg(F.max("version").alias("version"))
    stored = spark.read.schema(_BUCKETED).parquet(f"{store}/pairs")
    return stored.join(F.broadcast(latest), ["bucket", "version"]).select("Product1", "Product2", "Frequency")


def merge_files_into_pairs(spark: SparkSession, files: DataFrame, store: str) -> DataFrame:
    """Add the pairs of landed files not merged before to the stored pair frequencies.

    A merge appends the line counts of its own files and rewrites only the
    buckets of pairs that change; all else stays untouched.  It counts once its
    version is recorded as finished: whatever an interrupted merge wrote is
    ignored and overwritten by the next one.
    """
    from tillwise.operators.cleaning import clean_lines
    from tillwise.plans.jobs import landed_raw_lines
    from tillwise.session import checkpoint_root

    checkpoint_root(spark)
    version = read_if_present(spark, f"{store}/pair_versions", _VERSIONS).agg(F.max("version")).first()[0]
    merged = read_if_present(spark, f"{store}/pair_merged_files", "file_name string, version int").where(F.col("version") <= version)
    fresh = files.select("file_name").distinct().join(merged.select("file_name"), "file_name", "left_anti").checkpoint(eager=True)
    if not fresh.isEmpty():
        own = files.join(fresh, "file_name", "left_semi")
        _write_version(line_counts(clean_lines(landed_raw_lines(own))), f"{store}/line_counts", version + 1)
        counts = spark.read.schema(_COUNTED).parquet(f"{store}/line_counts")
        old = counts.where(F.col("version") <= version).groupBy(S.INVOICE, S.STOCK_CODE).agg(F.sum("n").alias("n"))
        change = _bucketed(pair_delta(old, counts.where(F.col("version") == version + 1).drop("version"))).checkpoint(eager=True)
        buckets = [r.bucket for r in change.select("bucket").distinct().collect()]
        updated = (
            _bucketed(read_pairs(spark, store))
            .where(F.col("bucket").isin(buckets))
            .unionByName(change.withColumnRenamed("d", "Frequency"))
            .groupBy("bucket", "Product1", "Product2")
            .agg(F.sum("Frequency").alias("Frequency"))
        )
        _write_version(updated.repartition("bucket"), f"{store}/pairs", version + 1, "bucket")
        _write_version(fresh, f"{store}/pair_merged_files", version + 1)
        _finish_version(spark, store, version + 1, buckets)
    return read_pairs(spark, store)
