"""Cleaning, summaries and pairs on hand-made lines with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import EDGE_CSV, raw_from_csv, raw_rows
from tillwise.operators import baskets, cleaning, export, quality, summaries


@pytest.fixture()
def edge(spark, scratch_dir):
    return raw_from_csv(spark, scratch_dir, EDGE_CSV)


def test_clean_table_keeps_refunds_duplicates_and_null_quantity(edge):
    clean = cleaning.clean_lines(edge).collect()
    assert len(clean) == 10
    assert [r.invoice for r in clean] == ["1", "1", "1", "2", "2", "C3", "C3", "4", "4", "5"]
    assert [r.Refund for r in clean] == [False] * 5 + [True, True] + [False] * 3
    assert [r.TotalAmount for r in clean] == [3.0, 3.0, 4.0, 2.0, 12.0, -1.5, -4.0, 1.0, 1.0, None]
    assert clean[0].DayOfWeek == 0 and clean[3].DayOfWeek == 6
    assert clean[2].description == 'Tray, 7" round'
    assert clean[9].quantity is None and clean[9].customer_id == 102
    assert clean[7].country is None and clean[8].description is None and clean[7].description == "0"


def test_daily_and_monthly_sales(edge):
    clean = cleaning.clean_lines(edge)
    daily = {r.Date: (r.DailySales, r.DailyQuantity, r.DailyOrders) for r in summaries.daily_sales(clean).collect()}
    assert daily == {
        dt.date(2010, 1, 4): (10.0, 5.0, 1),
        dt.date(2010, 1, 10): (8.5, 2.0, 2),
        dt.date(2010, 2, 1): (0.0, 0.0, 1),
    }
    monthly = {(r.Year, r.Month): tuple(r)[2:] for r in summaries.monthly_sales(clean).collect()}
    assert monthly == {(2010, 1): (18.5, 7.0, 3), (2010, 2): (0.0, 0.0, 1)}


def test_pair_report_multiplies_descriptions_and_breaks_ties(edge):
    clean = cleaning.clean_lines(edge)
    rows = [tuple(r) for r in baskets.product_pair_summary(clean).collect()]
    tray = 'Tray, 7" round'
    assert rows == [
        ("A", "Mug", "B", tray, 4),
        ("A", "Mug large", "B", tray, 4),
        ("10", "", "9", "0", 1),
        ("A", "Mug", "A", "Mug", 1),
        ("A", "Mug", "A", "Mug large", 1),
        ("A", "Mug large", "A", "Mug", 1),
        ("A", "Mug large", "A", "Mug large", 1),
    ]
    assert baskets.product_lookup(clean).count() == 5


def test_top_pairs_shortcut_equals_full_ranking(edge):
    clean = cleaning.clean_lines(edge)
    pairs, lookup = baskets.pair_frequencies(clean), baskets.product_lookup(clean)
    for k in (1, 2, 3, 5, 7, 100):
        full = [tuple(r) for r in baskets.top_pairs(baskets.describe_pairs(pairs, lookup), k).collect()]
        fast = [tuple(r) for r in baskets.top_described_pairs(pairs, lookup, k).collect()]
        assert full == fast


def test_export_format_blanks_and_fills(edge):
    out = export.export_format(cleaning.clean_lines(edge)).collect()
    assert out[3].customer_id == 0
    assert out[7].invoice_date == "NaT" and out[7].description == "" and out[7].country == ""
    assert out[9].quantity == 0.0 and out[9].TotalAmount == 0.0
    assert out[0].invoice_date == "2010-01-04 09:00:00"
    assert all(v is not None for r in out for v in r)


def test_quarantine_reasons_partition_the_input(edge):
    rejected = quality.quarantine_rejected_lines(edge).collect()
    assert [r.reason for r in rejected] == [
        "zero_quantity", "bad_price", "bad_price", "bad_price",
        "missing_invoice", "missing_stock_code", "missing_quantity", "missing_price",
    ]
    assert len(rejected) + cleaning.clean_lines(edge).count() == edge.count()


def test_bad_date_on_kept_line_fails(spark):
    raw = raw_rows(spark, [("1", "A", "x", "1", "not a date", "1.5", None, "UK")])
    with pytest.raises(Exception, match="not a date"):
        cleaning.clean_lines(raw).collect()


def test_bad_date_on_dropped_line_is_ignored(spark):
    raw = raw_rows(spark, [(None, "A", "x", "1", "31/12/2022 09:15", "1.5", None, "UK")])
    assert cleaning.clean_lines(raw).count() == 0


def test_no_pairs_gives_empty_report_with_schema(spark):
    raw = raw_rows(spark, [("1", "A", "x", "1", "2021-01-04 10:00:00", "1.5", None, "UK")])
    out = baskets.product_pair_summary(cleaning.clean_lines(raw))
    assert out.count() == 0
    assert out.columns == ["Product1", "Product1_Description", "Product2", "Product2_Description", "Frequency"]


def test_empty_input_gives_empty_tables(spark, scratch_dir):
    raw = raw_from_csv(spark, scratch_dir, "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n")
    clean = cleaning.clean_lines(raw)
    for df in (clean, summaries.daily_sales(clean), summaries.monthly_sales(clean), baskets.product_pair_summary(clean)):
        assert df.count() == 0


def test_tie_cut_is_stable_across_partitionings(spark):
    rows = [("1", f"P{i:02d}", "d", "1", "2021-01-04 10:00:00", "1", None, "UK") for i in range(50)]
    raw = raw_rows(spark, rows)
    first = [tuple(r) for r in baskets.product_pair_summary(cleaning.clean_lines(raw.repartition(1))).collect()]
    second = [tuple(r) for r in baskets.product_pair_summary(cleaning.clean_lines(raw.repartition(7))).collect()]
    assert len(first) == 1000 and first == second
    assert first[0][:3] == ("P00", "d", "P01")


def test_big_basket_counts_every_line_pair(spark):
    rows = [("9", f"C{c:03d}", "d", "1", "2021-01-04 10:00:00", "1", None, "UK") for c in range(100) for _ in range(20)]
    clean = cleaning.clean_lines(raw_rows(spark, rows))
    freq = baskets.pair_frequencies(clean)
    assert freq.count() == 5050
    assert freq.agg({"Frequency": "sum"}).first()[0] == 2000 * 1999 // 2
    assert baskets.basket_pairs(clean).count() == 2000 * 1999 // 2


def test_split_invoice_counts_once_per_month(spark):
    raw = raw_rows(
        spark,
        [
            ("7", "A", "x", "1", "2021-03-01 23:50:00", "1", None, "UK"),
            ("7", "B", "x", "1", "2021-03-02 00:10:00", "1", None, "UK"),
        ],
    )
    clean = cleaning.clean_lines(raw)
    assert sorted(r.DailyOrders for r in summaries.daily_sales(clean).collect()) == [1, 1]
    assert [r.MonthlyOrders for r in summaries.monthly_sales(clean).collect()] == [1]


def test_extra_columns_pass_through(spark, scratch_dir):
    text = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Channel\n1,A,x,1,2021-01-04 10:00:00,2,web\n"
    clean = cleaning.clean_lines(raw_from_csv(spark, scratch_dir, text))
    assert "Channel" in clean.columns and clean.first().Channel == "web"


def test_number_forms(spark):
    texts = [" 12", "4.", ".95", "1e1", "-0", "+6", "2.0", "abc", "12pcs", "1,000", "inf", "1d", "two", "--1", "0x10", "£2.10"]
    raw = raw_rows(spark, [("1", "A", "x", t, None, t, None, None) for t in texts])
    got = [r.quantity for r in cleaning.coerce_numeric(raw).collect()]
    assert got[:7] == [12.0, 4.0, 0.95, 10.0, -0.0, 6.0, 2.0]
    assert got[7:] == [None] * 9


def test_missing_tokens_are_exact(spark):
    from tillwise.functions.missing import MISSING_TOKENS

    values = ["", *MISSING_TOKENS, " NA", "Null", "0"]
    raw = raw_rows(spark, [(v, v, v, v, v, v, v, v) for v in values])
    got = [r.invoice for r in cleaning.normalize_missing(raw).collect()]
    assert got == [None] * (1 + len(MISSING_TOKENS)) + [" NA", "Null", "0"]


def test_invoice_baskets_sorted_binary(spark):
    raw = raw_rows(spark, [("1", c, "x", "1", None, "1", None, None) for c in ["9", "10", "a", "A", "9"]])
    assert cleaning.clean_lines(raw).transform(baskets.invoice_baskets).first().basket == ["10", "9", "9", "A", "a"]
