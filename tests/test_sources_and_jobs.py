"""Round trips of every source and sink, and the stage jobs' write and failure behaviour."""

from __future__ import annotations

import csv
import io
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.fixtures import EDGE_CSV, raw_from_csv, raw_rows
from tillwise import schema as S
from tillwise.functions.missing import MISSING_TOKENS
from tillwise.operators import cleaning
from tillwise.plans import jobs
from tillwise.sources import extracts, tables


def _python_parse(body: str) -> list[tuple]:
    """Brute-force check: Python's csv module on one landed document."""
    text = body[1:] if body.startswith("﻿") else body
    rows = list(csv.reader(io.StringIO(text, newline="")))
    if not rows:
        return []
    header, out = rows[0], []
    for rec in rows[1:]:
        if not rec:
            continue
        pos = {h: i for i, h in enumerate(header)}
        out.append(tuple((rec[pos[h]] or None) if h in pos and pos[h] < len(rec) else None for h in S.CSV_HEADER_TO_COLUMN))
    return out


def test_extract_round_trip_keeps_text(spark, scratch_dir):
    # Made-up values with quotes, commas, line breaks and edge spaces.
    raw = raw_rows(spark, [(' a "q", b ', "x\ny", "  ", "0", None, "", "NA", "t ")])
    path = extracts.export_tables({"t": raw}, scratch_dir)["t"]
    back = extracts.read_extract(spark, path, S.RAW_COLUMNS).collect()
    assert [tuple(r) for r in back] == [(' a "q", b ', "x\ny", "  ", "0", "", "", "NA", "t ")]
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.startswith(",".join(S.RAW_COLUMNS))


def test_table_replace_replaces_rows_and_schema(spark, scratch_dir):
    first = spark.createDataFrame([(1,)], "a int")
    tables.table_replace(spark, first, "ns", "t", scratch_dir)
    second = raw_rows(spark, [("1", "A", None, "1", None, "1", None, None)] * 2)
    tables.table_replace(spark, second, "ns", "t", scratch_dir)
    back = tables.table_scan(spark, "ns", "t", scratch_dir)
    assert back.columns == S.RAW_COLUMNS and back.count() == 2


def test_transform_job_fails_before_other_tables_on_bad_date(spark, scratch_dir):
    raw = raw_rows(spark, [("1", "A", "x", "1", "2022-02-30 10:00:00", "1.5", None, "UK")])
    with pytest.raises(Exception):
        jobs.transform_job(spark, raw, scratch_dir)
    for name in (S.DAILY_TABLE, S.MONTHLY_TABLE, S.PAIRS_TABLE):
        assert not os.path.exists(os.path.join(scratch_dir, "production", name))


def _files(spark, bodies):
    return spark.createDataFrame(
        [(f"landing/f{i}.csv", b) for i, b in enumerate(bodies)], "file_name string, body string"
    ).withColumn("landed_at", F.lit("2023-10-01 00:00:00").cast("timestamp_ntz"))


def test_sales_run_stops_at_first_failure(spark, scratch_dir):
    bad = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n1,A,x,1,unknown,2,,UK\n"
    report = jobs.sales_run(spark, _files(spark, [bad]), f"{scratch_dir}/s", f"{scratch_dir}/e").collect()
    assert [(r.stage, r.ok) for r in report] == [("ingest", True), ("transform", False)]
    assert report[1].rows is None


def test_further_header_columns_reach_the_clean_table(spark, scratch_dir):
    body = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country,Sales Channel,Year\n1,A,x,1,2021-01-04 10:00:00,2,,UK,web,FY20\n"
    assert jobs.run_succeeded(jobs.sales_run(spark, _files(spark, [body]), f"{scratch_dir}/s", f"{scratch_dir}/e"))
    line = jobs.production_tables(spark, f"{scratch_dir}/s")[S.CLEAN_TABLE].first()
    assert (line["Sales Channel"], line[S.YEAR]) == ("web", 2021)
    assert extracts.read_extract(spark, f"{scratch_dir}/e/Main Data").first()["Sales Channel"] == "web"


def test_rerun_after_stop_equals_clean_run(spark, scratch_dir):
    files = _files(spark, [EDGE_CSV])
    jobs.sales_run(spark, files, f"{scratch_dir}/a", f"{scratch_dir}/ae")
    clean_run = {tuple(r) for r in jobs.run_outputs(spark, f"{scratch_dir}/a", f"{scratch_dir}/ae").collect()}
    jobs.sales_run(spark, files, f"{scratch_dir}/b", f"{scratch_dir}/be", stages=("ingest", "transform"))
    for _ in range(2):
        assert jobs.run_succeeded(jobs.sales_run(spark, files, f"{scratch_dir}/b", f"{scratch_dir}/be"))
        rerun = {tuple(r) for r in jobs.run_outputs(spark, f"{scratch_dir}/b", f"{scratch_dir}/be").collect()}
        assert rerun == clean_run
    assert (S.EXTRACT_NAMES[S.CLEAN_TABLE], 10) in clean_run


def test_publish_extracts_have_no_nulls_and_keep_order(spark, scratch_dir):
    raw = raw_from_csv(spark, scratch_dir, EDGE_CSV)
    jobs.transform_job(spark, raw, f"{scratch_dir}/s")
    counts = {r.extract: r.row_count for r in jobs.publish_job(spark, f"{scratch_dir}/s", f"{scratch_dir}/e").collect()}
    assert counts == {"Main Data": 10, "Daily Summary": 3, "Monthly Summary": 2, "Product Pairs": 7}
    main = extracts.export_range_scan(spark, f"{scratch_dir}/e/Main Data", rows=4, cols=13).collect()
    assert len(main) == 4 and len(main[0]) == 13 and main[0].invoice_date == "2010-01-04 09:00:00"
    daily = [r.Date for r in extracts.read_extract(spark, f"{scratch_dir}/e/Daily Summary").collect()]
    assert daily == sorted(daily)


def test_month_partitions_prune(spark, scratch_dir):
    raw = raw_from_csv(spark, scratch_dir, EDGE_CSV)
    path = f"{scratch_dir}/by_month"
    counts = {(r.Year, r.Month): r.rows for r in jobs.store_clean_by_month(spark, cleaning.clean_lines(raw), path).collect()}
    assert counts == {(2010, 1): 7, (None, None): 2, (2010, 2): 1}
    one = jobs.read_month(spark, path, 2010, 2)
    assert one.count() == 1
    one.createOrReplaceTempView("one_month")
    plan = spark.sql("EXPLAIN SELECT * FROM one_month").first()[0]
    assert "PartitionFilters: [isnotnull(Year" in plan and "(Month#" in plan


def test_missing_tokens_listed_once():
    assert len(MISSING_TOKENS) == len(set(MISSING_TOKENS)) == 18
