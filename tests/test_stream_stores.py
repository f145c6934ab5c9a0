"""Stream stores after batches that bring nothing to sum up: header-only files, late lines only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillwise.streaming import landing

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
# Made-up deliveries, one batch each: no record, a late line, a line in time.
DELIVERIES = [HEADER, HEADER + "1,A,Mug,1,2021-01-01 09:00:00,2.5,,UK\n", HEADER + "2,A,Mug,3,2021-03-02 09:00:00,2.5,,UK\n"]


def _run(spark, folder, start, deliveries):
    for i, body in enumerate(deliveries):
        row = (f"{i}.csv", dt.datetime(2021, 3, 3), body)
        spark.createDataFrame([row], "file_name string, landed_at timestamp_ntz, body string").coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        stream = landing.landed_file_stream(spark, f"{folder}/landing", max_files_per_trigger=1)
        start(stream, folder, f"{folder}/progress").awaitTermination()


def test_late_cut_without_a_line_in_time(spark, scratch_dir):
    _run(spark, scratch_dir, landing.stream_daily_sales_late_cut, DELIVERIES[:2])
    assert landing.read_summary(spark, scratch_dir).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/late_lines").count() == 1


def test_late_cut_goes_on_after_such_batches(spark, scratch_dir):
    _run(spark, scratch_dir, landing.stream_daily_sales_late_cut, DELIVERIES)
    assert [tuple(r) for r in landing.read_summary(spark, scratch_dir).collect()] == [(dt.date(2021, 3, 2), 7.5, 3.0, 1)]


def test_daily_sales_and_reports_of_an_empty_file(spark, scratch_dir):
    _run(spark, f"{scratch_dir}/sales", landing.stream_daily_sales, DELIVERIES[:1])
    assert landing.read_summary(spark, f"{scratch_dir}/sales").count() == 0
    _run(spark, f"{scratch_dir}/checked", landing.stream_validate_files, DELIVERIES[:1])
    assert [r.records for r in landing.read_file_report(spark, f"{scratch_dir}/checked").collect()] == [0]
    assert landing.read_stream_raw(spark, f"{scratch_dir}/nowhere").count() == 0


def test_files_of_one_delivery_are_parsed_by_several_tasks(spark):
    rows = [(f"{i}.csv", dt.datetime(2021, 3, 3), DELIVERIES[2]) for i in range(20)]
    files = spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, body string").coalesce(1)
    lines = landing.landed_clean_lines(files).select("file_name", F.spark_partition_id().alias("task")).collect()
    assert len(lines) == 20 and len({line.task for line in lines}) > 1
