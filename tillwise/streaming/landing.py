"""Continuous jobs over a landing folder of delivered CSV files.

The stream source is Spark's file source: it records which files each
micro-batch read in the query's checkpoint, so a stopped query restarts from
its recorded progress, reads files that landed while it was down, and never
reads a finished file twice.  Landed files arrive either as the CSV files
themselves (``fmt="text"``: whole-file text plus path and modification time)
or as Parquet deliveries of (file_name, landed_at, body) rows.

Sinks are idempotent per micro-batch: the raw-line sink is Spark's exactly-once
file sink, and the ``foreachBatch`` sinks overwrite partitions keyed by the
batch id, so a batch replayed after a failure rewrites what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise import schema as S
from tillwise.operators.cleaning import clean_lines, normalize_missing
from tillwise.operators.quality import with_rejection_reason
from tillwise.plans.incremental import merge_daily, read_daily_summary
from tillwise.session import checkpoint_root
from tillwise.sources.landed import extra_columns, file_records, header_has_extra_columns, parse_landed_files
from tillwise.sources.tables import read_if_present

FILES_SCHEMA = "file_name string, landed_at timestamp_ntz, body string"


def landed_file_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of landed files as (file_name, landed_at, body)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "text":
        return (
            reader.format("text")
            .option("wholetext", "true")
            .load(path)
            .select(
                F.col("_metadata.file_path").alias("file_name"),
                F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
                F.col("value").alias("body"),
            )
        )
    return reader.schema(FILES_SCHEMA).parquet(path)


def _start(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()


def stream_ingest_files(files: DataFrame, raw_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Continuously append the records of landed files to the raw table (with their file name)."""
    raw = normalize_missing(parse_landed_files(files).select("file_name", "record_no", *S.RAW_COLUMNS), S.RAW_COLUMNS)
    writer = raw.writeStream.format("parquet").option("path", raw_path).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def read_stream_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table written by :func:`stream_ingest_files` (committed batches only)."""
    columns = ", ".join(f"{c} string" for c in S.RAW_COLUMNS)
    return read_if_present(spark, raw_path, f"file_name string, record_no int, {columns}")


_LOADED = "file_name string, landed_at timestamp_ntz, digest string, loaded boolean, batch bigint"


def stream_load_once(files: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Continuously load landed files into a raw table, each content once, however late a copy arrives.

    ``<store>/loads`` records every file by a digest of its content: loaded, or
    skipped as a copy.  A batch is held against the records of earlier batches only
    and overwrites its own, so a batch repeated after a stop gives the same.  All
    header columns are kept.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_if_present(spark, f"{store}/loads", _LOADED).where(F.col("loaded") & (F.col("batch") < batch_id)).select("digest")
        keyed = batch.withColumn("digest", F.concat(F.sha2("body", 256), F.lit("-"), F.octet_length("body")))
        first = keyed.groupBy("digest").agg(F.min(F.struct("landed_at", "file_name")).alias("_first")).join(earlier, "digest", "left_anti")
        told = keyed.join(first, "digest", "left").withColumn("loaded", F.struct("landed_at", "file_name").eqNullSafe(F.col("_first")))
        new = told.where("loaded").select("file_name", "landed_at", "body")
        more = extra_columns(new)
        raw = normalize_missing(parse_landed_files(new, extra=more).select(*S.RAW_COLUMNS, *(f"`{c}`" for c in more)))
        for name, df in (("raw", raw), ("loads", told.select("file_name", "landed_at", "digest", "loaded"))):
            writer = df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("batch").parquet(f"{store}/{name}")

    return _start(files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint), available_now)


def read_loaded_once(spark: SparkSession, store: str) -> DataFrame:
    """The raw table kept by :func:`stream_load_once`; columns that a file lacks are null."""
    if read_if_present(spark, f"{store}/loads", _LOADED).where("loaded").isEmpty():
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in S.RAW_COLUMNS))
    return spark.read.option("mergeSchema", "true").parquet(f"{store}/raw").drop("batch")


def landed_clean_lines(files: DataFrame) -> DataFrame:
    """Clean lines of a batch of landed files, keeping file name and landing time.

    Many files may have landed in one delivery, which a single task reads, so they are dealt out to all cores before they are parsed.
    """
    dealt = files.repartition(files.sparkSession.sparkContext.defaultParallelism, "file_name")
    raw = parse_landed_files(dealt).select("file_name", "landed_at", *S.RAW_COLUMNS)
    return clean_lines(raw)


def stream_daily_sales(files: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the daily sales summary under ``store`` up to date as files land."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_daily(batch.sparkSession, landed_clean_lines(batch), f"batch-{batch_id}", f"{store}/partials", f"{store}/summary")

    writer = files.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def is_late(allowed_lateness_hours: float = 72.0):
    """True for a dated line whose invoice time is more than the allowed lateness before its file landed."""
    limit = F.col("landed_at") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(allowed_lateness_hours * 3600.0))
    return F.coalesce(F.col(S.INVOICE_DATE) < limit, F.lit(False))


def stream_daily_sales_late_cut(
    files: DataFrame, store: str, checkpoint: str, allowed_lateness_hours: float = 72.0, available_now: bool = True
) -> StreamingQuery:
    """Daily sales over on-time lines only; late lines go to a side table with their file name.

    Lateness compares each line with its own file's landing time, so the result
    does not depend on how files are grouped into micro-batches.
    """

    checkpoint_root(files.sparkSession)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clean = landed_clean_lines(batch)
        flagged = clean.withColumn("_late", is_late(allowed_lateness_hours)).checkpoint(eager=True)
        (
            flagged.filter("_late").drop("_late").withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
            .parquet(f"{store}/late_lines")
        )
        merge_daily(spark, flagged.filter(~F.col("_late")), f"batch-{batch_id}", f"{store}/partials", f"{store}/summary")

    writer = files.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def validate_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per file: records, clean rows, rejected rows and extra header columns; plus the rejected records."""
    per_file = file_records(files).select(
        "file_name", F.size("records").cast("bigint").alias("records"), header_has_extra_columns(F.col("header")).alias("has_extra_columns")
    )
    raw = parse_landed_files(files).select("file_name", "record_no", *S.RAW_COLUMNS)
    judged = with_rejection_reason(raw)
    rejected = judged.filter(F.col("reason").isNotNull())
    counts = rejected.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected"))
    report = per_file.join(counts, "file_name", "left").select(
        "file_name",
        "records",
        (F.col("records") - F.coalesce(F.col("rejected"), F.lit(0))).alias("clean_rows"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        "has_extra_columns",
    )
    return report, rejected


def stream_validate_files(files: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate each arriving file; the report and the quarantined records are written per batch."""

    def check(batch: DataFrame, batch_id: int) -> None:
        report, rejected = validate_files(batch)
        for name, df in (("file_report", report), ("quarantine", rejected)):
            (
                df.withColumn("batch", F.lit(batch_id))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
                .parquet(f"{store}/{name}")
            )

    writer = files.writeStream.foreachBatch(check).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def read_file_report(spark: SparkSession, store: str) -> DataFrame:
    report = read_if_present(spark, f"{store}/file_report", "file_name string, records bigint, clean_rows bigint, rejected bigint, has_extra_columns boolean")
    return report.select("file_name", "records", "clean_rows", "rejected", "has_extra_columns")


def read_summary(spark: SparkSession, store: str) -> DataFrame:
    return read_daily_summary(spark, f"{store}/summary")
