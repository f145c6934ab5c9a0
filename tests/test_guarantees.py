"""What the jobs promise: nothing is cut off, interrupted work can be repeated, and values stay exact."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.fixtures import raw_rows
from tillwise import schema as S
from tillwise.functions.display import timestamp_text
from tillwise.functions.numeric import parse_integer, whole_number_text
from tillwise.operators import cleaning, graph, models, quality, sketches, summaries
from tillwise.plans import incremental, jobs, runs
from tillwise.sources import csv_files, tables
from tillwise.streaming import landing

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"


def _line(invoice, code, quantity="1", when="2023-01-02 10:00:00", price="2", customer="7", text="x"):
    return (str(invoice), code, text, quantity, when, price, customer, "UK")


def _file(name, *lines):
    return name, dt.datetime(2023, 1, 5), "\n".join([HEADER, *(",".join(x) for x in lines)])


def _files(spark, *rows):
    return spark.createDataFrame(rows, landing.FILES_SCHEMA)


def test_landed_files_of_any_width_are_read_whole(spark, scratch_dir):
    wide = ",".join(f"Extra {i}" for i in range(20)) + "," + HEADER + "\r\n" + "e," * 20 + '1,A,"a ""b"",\nc",2,,3,7,UK'
    with open(os.path.join(scratch_dir, "lines.csv"), "w", newline="") as out:
        out.write("﻿" + wide)
    jobs.ingest_job(spark, scratch_dir, f"{scratch_dir}-store")
    [row] = tables.table_scan(spark, "raw_data", "invoice_lines", f"{scratch_dir}-store").collect()
    assert (row.description, row.quantity, row.invoice_date, row.country) == ('a "b",\nc', "2", None, "UK")
    assert len(row) == 28 and row["Extra 19"] == "e"


def test_inferred_types_fit_every_value(spark, scratch_dir):
    (folder := f"{scratch_dir}/in") and os.makedirs(folder)
    for name, lines in (("a", "1,7.5,x,,01\n2, 8 ,y,,+2"), ("b", "9223372036854775807,1e3,,,3\n")):
        with open(f"{folder}/{name}.csv", "w") as out:
            out.write("Invoice,Price,Country,Customer ID,Quantity\n" + lines)
    found = {r.column: (r.type, r.filled) for r in runs.inferred_columns(spark, folder).collect()}
    assert found["invoice"] == ("bigint", 3) and found["quantity"] == ("bigint", 3)
    assert found["price"] == ("double", 3) and found["country"] == ("string", 2) and found["customer_id"] == ("double", 0)
    assert csv_files.csv_scan_inferred(spark, f"{folder}/a.csv").dtypes[:3] == [("Invoice", "bigint"), ("Price", "double"), ("Country", "string")]


def test_long_chain_of_products_is_one_component(spark):
    chain = [(f"P{i:03}", f"P{i + 1:03}", 5) for i in range(120)] + [("P500", "P501", 9), ("P501", "P502", 4)]
    found = graph.product_graph_components(spark.createDataFrame(chain, "Product1 string, Product2 string, Frequency bigint")).collect()
    assert {(r.component, r.size) for r in found} == {("P000", 121), ("P500", 2)}


def test_recommendations_for_who_bought_most_of_the_catalogue(spark):
    codes = [f"C{i:02}" for i in range(40)]
    lines = [_line(f"1{c}", code, customer="1") for c, code in enumerate(codes[:33])]
    lines += [_line(f"2{c}{k}", codes[(k * 7 + c) % 40], customer=str(k)) for k in range(2, 12) for c in range(6)]
    clean = cleaning.clean_lines(raw_rows(spark, lines))
    found = models.product_recommendations(clean).collect()
    owned = {(r.customer_id, r.stock_code) for r in clean.select("customer_id", "stock_code").collect()}
    by_customer = {k: [r.stock_code for r in found if r.customer_id == k] for k in range(1, 12)}
    assert sorted(by_customer[1]) == codes[33:]
    assert all(len(by_customer[k]) == 10 for k in range(2, 12))
    assert not owned & {(r.customer_id, r.stock_code) for r in found}


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_interrupted_merge_is_repeated_before_new_files(spark, scratch_dir, monkeypatch, writes):
    incremental.init_daily_store(spark, cleaning.clean_lines(raw_rows(spark, [_line(1, "A")])), scratch_dir)
    first, second = _file("f1", _line(2, "A")), _file("f2", _line(3, "A", when="2023-01-03 10:00:00"))
    write, done = incremental._overwrite_partitions, []

    def stopping(*args):
        write(*args)
        done.append(1)
        if len(done) == writes:
            raise InterruptedError

    monkeypatch.setattr(incremental, "_overwrite_partitions", stopping)
    with pytest.raises(InterruptedError):
        incremental.merge_files_into_daily(spark, _files(spark, first), scratch_dir)
    monkeypatch.setattr(incremental, "_overwrite_partitions", write)
    for _ in range(2):
        found = incremental.merge_files_into_daily(spark, _files(spark, first, second), scratch_dir).collect()
        assert {(str(r.Date), r.DailySales, r.DailyOrders) for r in found} == {("2023-01-02", 4.0, 2), ("2023-01-03", 2.0, 1)}


def test_pair_merge_rewrites_only_changed_buckets(spark, scratch_dir):
    old = [_line(i, code) for i in range(3) for code in ("A", "B", f"C{i}")]
    incremental.init_pair_store(spark, cleaning.clean_lines(raw_rows(spark, old)), scratch_dir)
    files = _files(spark, _file("f1", _line(0, "A"), _line(9, "X"), _line(9, "Y")))
    for _ in range(2):
        found = {(r.Product1, r.Product2): r.Frequency for r in incremental.merge_files_into_pairs(spark, files, scratch_dir).collect()}
        assert found == {("A", "B"): 4, ("A", "A"): 1, ("A", "C0"): 2, ("B", "C0"): 1, ("X", "Y"): 1} | {(p, f"C{i}"): 1 for p in "AB" for i in (1, 2)}
        assert 0 < len(os.listdir(f"{scratch_dir}/pairs/version=1")) <= 4
    assert not os.path.exists(f"{scratch_dir}/pairs/version=2")


def test_failed_transform_leaves_the_earlier_tables(spark, scratch_dir):
    jobs.transform_job(spark, raw_rows(spark, [_line(1, "A"), _line(1, "B")]), scratch_dir)
    read = lambda: {name: sorted(map(str, df.collect())) for name, df in jobs.production_tables(spark, scratch_dir).items()}
    before = read()
    with pytest.raises(Exception, match="malformed|CANNOT_PARSE_TIMESTAMP"):
        jobs.transform_job(spark, raw_rows(spark, [_line(2, "C", when="2022-02-30 10:00:00")]), scratch_dir)
    assert read() == before and all(before.values())


def test_times_are_shown_as_stored_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        shown = spark.sql("SELECT TIMESTAMP_NTZ'2021-03-28 01:30:00' AS t").select(timestamp_text(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert shown == "2021-03-28 01:30:00"


def test_whole_numbers_are_exact(spark):
    texts = {"1000102.0": 1000102, "1000102.0000001": None, "12e1": 120, "10e-1": 1, "1e-1": None, " -7. ": -7, ".0": 0, "9223372036854775808": None, "x": None}
    df = spark.createDataFrame([(t,) for t in [*texts, "1e40"]], "t string")
    assert {r[0]: r[1] for r in df.select("t", parse_integer(F.col("t"))).collect()} == texts | {"1e40": None}
    assert df.where("t = '1e40'").select(whole_number_text(F.col("t"))).first()[0] == "1" + "0" * 40


def test_stored_text_is_real_text(spark):
    row = ("1", "A", "None", 2, "2023-01-02 10:00:00", 1.5, 100.0, "NA")
    stored = spark.createDataFrame([row], "invoice string, stock_code string, description string, quantity bigint, invoice_date string, price double, customer_id double, country string")
    [found] = cleaning.clean_stored_lines(stored).collect()
    assert (found.description, found.country, found.customer_id) == ("None", "NA", 100)


def test_quality_report_counts(spark):
    lines = [_line(1, "A", "2", price="1.5"), _line("", "NA", "12pcs", "31/12/2022 09:15", "inf", "1.5"), _line(2, "B", " 3 ", "None", "0x10", "1e40")]
    found = {r.column: (r.rows, r.missing, r.malformed) for r in quality.data_quality_report(raw_rows(spark, lines)).collect()}
    assert found["invoice"] == (3, 1, 0) and found["stock_code"] == (3, 1, 0)
    assert found["quantity"] == (3, 0, 1) and found["price"] == (3, 0, 2)
    assert found["invoice_date"] == (3, 1, 1) and found["customer_id"] == (3, 0, 1)


def test_table_counts_and_monthly_products(spark):
    raw = raw_rows(spark, [_line(1, "A"), _line(1, "a"), _line(2, "A"), _line(2, "B", when="2023-02-01 00:00:00")])
    [row] = summaries.table_counts({"t": raw}).collect()
    assert (row.table, row.row_count, row.column_names) == ("t", 4, S.RAW_COLUMNS)
    found = sketches.approx_monthly_products(cleaning.clean_lines(raw)).collect()
    assert {(r.Year, r.Month, r.products_estimate) for r in found} == {(2023, 1, 2), (2023, 2, 1)}


def test_segments_tell_large_customers_from_small(spark):
    lines = [_line(f"{c}-{i}", "A", "50" if c < 5 else "1", customer=str(c)) for c in range(10) for i in range(20 if c < 5 else 1)]
    found = {r.customer_id: r.segment for r in models.customer_segments(cleaning.clean_lines(raw_rows(spark, lines)), k=2).collect()}
    assert len({found[c] for c in range(5)}) == len({found[c] for c in range(5, 10)}) == 1 and found[0] != found[9]


def test_forecast_follows_trend_and_weekday(spark):
    start = dt.datetime(2023, 1, 2, 10)
    sales = lambda n: 100 + 2 * n + 40 * ((start + dt.timedelta(days=n)).weekday() == 4)
    lines = [_line(n, "A", "1", str(start + dt.timedelta(days=n)), str(sales(n))) for n in range(84)]
    found = {r.Date: r.forecast_sales for r in models.daily_sales_forecast(cleaning.clean_lines(raw_rows(spark, lines)), 14).collect()}
    assert len(found) == 14
    assert all(abs(found[(start + dt.timedelta(days=n)).date()] - sales(n)) < 3 for n in range(84, 98))


def test_basket_completion_suggests_what_others_added(spark):
    lines = [_line(i, code) for i in range(9) for code in ("A", "B", "C")] + [_line(20, "A"), _line(20, "B"), _line(21, "D")]
    found = models.basket_completion(cleaning.clean_lines(raw_rows(spark, lines)), n=1).collect()
    assert [(r.invoice, r.stock_code, r.confidence) for r in found] == [("20", "C", 0.9)]


def test_late_lines_go_to_the_side_table(spark, scratch_dir):
    lines = [_line(1, "A", when="2023-01-02 00:00:00"), _line(2, "A", when="2023-01-01 23:59:59"), _line(3, "A", when="")]
    _files(spark, _file("f", *lines)).write.parquet(f"{scratch_dir}/in")
    landing.stream_daily_sales_late_cut(landing.landed_file_stream(spark, f"{scratch_dir}/in"), scratch_dir, f"{scratch_dir}/state").awaitTermination()
    assert [(str(r.Date), r.DailyOrders) for r in landing.read_summary(spark, scratch_dir).collect()] == [("2023-01-02", 1)]
    assert [(r.invoice, r.file_name) for r in spark.read.parquet(f"{scratch_dir}/late_lines").collect()] == [("2", "f")]


def test_rejected_lines_go_to_quarantine(spark, scratch_dir):
    _files(spark, _file("f", _line(1, "A"), _line(2, "A", "0"), _line(3, "A", price="abc"))).write.parquet(f"{scratch_dir}/in")
    landing.stream_validate_files(landing.landed_file_stream(spark, f"{scratch_dir}/in"), scratch_dir, f"{scratch_dir}/state").awaitTermination()
    assert {(r.invoice, r.reason) for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()} == {("2", "zero_quantity"), ("3", "bad_price")}
    assert [tuple(r) for r in landing.read_file_report(spark, scratch_dir).collect()] == [("f", 3, 1, 2, False)]
