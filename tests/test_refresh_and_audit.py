"""Refreshing the production tables equals building them anew, whatever the order, the copies and the stops."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tests.fixtures import EDGE_CSV, raw_from_csv
from tillwise import schema as S
from tillwise.operators import baskets, cleaning
from tillwise.operators.pair_counts import count_pairs
from tillwise.plans import audit, incremental, jobs, refresh
from tillwise.sources import tables
from tillwise.sources.extracts import extract_path, write_extract

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
# Made-up lines: invoice 1 goes on, invoice 7 is new and has no date, one record is rejected.
BODIES = {
    "a.csv": HEADER + "1,C,Cup,2,2010-01-04 09:00:00,3,100,UK\n1,A,Mug,1,2010-01-05 09:00:00,1.5,100,UK\n",
    "b.csv": HEADER + '7,A,Mug,1,,1.5,,UK\n7,B,"Tray, new",2,,4,,UK\n,B,x,1,,4,,UK\n',
    "a_resent.csv": HEADER + "1,C,Cup,2,2010-01-04 09:00:00,3,100,UK\n1,A,Mug,1,2010-01-05 09:00:00,1.5,100,UK\n",
    "empty.csv": HEADER,
}


def _files(spark, *names, bodies=BODIES):
    rows = [(n, dt.datetime(2010, 3, 1 + i), bodies[n]) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, body string")


def _rows(spark, store):
    return {name: Counter(map(tuple, df.select(sorted(df.columns)).collect())) for name, df in jobs.production_tables(spark, store).items()}


@pytest.fixture()
def built(spark, scratch_dir):
    """A store built from the small raw table, and what a full build over all files gives."""
    raw = raw_from_csv(spark, scratch_dir, EDGE_CSV)
    store, whole = f"{scratch_dir}/store", f"{scratch_dir}/whole"
    jobs.transform_job(spark, raw, store)
    jobs.transform_job(spark, raw.unionByName(jobs.landed_raw_lines(_files(spark, "a.csv", "b.csv", "empty.csv"))), whole)
    return store, _rows(spark, whole)


def test_refresh_equals_a_full_build(spark, built):
    store, expected = built
    report = {r.table: r for r in refresh.refresh_job(spark, _files(spark, *BODIES), store).collect()}
    assert _rows(spark, store) == expected
    assert {name: report[name].row_count for name in report} == {name: sum(rows.values()) for name, rows in expected.items()}
    assert tables.table_scan(spark, "production", refresh.LEDGER, store).where("loaded").count() == 3
    rejected = tables.table_scan(spark, "production", refresh.REJECTED, store).collect()
    assert [(r.file_name, r.reason) for r in rejected] == [("b.csv", "missing_invoice")]
    assert spark.table(f"production.{S.CLEAN_TABLE}").count() == report[S.CLEAN_TABLE].row_count


def test_the_first_refresh_counts_pairs_once(spark, built, monkeypatch):
    store, expected = built
    count, counted = count_pairs, []
    for module in (baskets, incremental):
        monkeypatch.setattr(module, "count_pairs", lambda counts: counted.append(counts) or count(counts))
    refresh.refresh_job(spark, _files(spark, "a.csv"), store)
    assert len(counted) == 1
    refresh.refresh_job(spark, _files(spark, "b.csv", "empty.csv"), store)
    assert _rows(spark, store) == expected


def test_files_in_several_runs_and_again(spark, built):
    store, expected = built
    for names in (["a_resent.csv"], ["b.csv", "a.csv"], ["empty.csv"], list(BODIES)):
        refresh.refresh_job(spark, _files(spark, *names), store)
    assert _rows(spark, store) == expected


def test_a_stop_at_any_write_changes_nothing(spark, built, monkeypatch):
    store, expected = built
    refresh.refresh_job(spark, _files(spark, "b.csv"), store)
    before, write, writes = _rows(spark, store), refresh.write_version, []

    def stopping(*args):
        writes.append(args)
        if len(writes) == stop:
            raise KeyboardInterrupt
        return write(*args)

    monkeypatch.setattr(refresh, "write_version", stopping)
    for stop in (2, 5, 8):
        writes.clear()
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_job(spark, _files(spark, *BODIES), store)
        assert _rows(spark, store) == before
    monkeypatch.setattr(refresh, "write_version", write)
    refresh.refresh_job(spark, _files(spark, *BODIES), store)
    assert _rows(spark, store) == expected


def test_a_malformed_time_changes_nothing(spark, built):
    store, _ = built
    before = _rows(spark, store)
    with pytest.raises(Exception, match="invoice_date"):
        refresh.refresh_job(spark, _files(spark, "bad.csv", bodies={"bad.csv": HEADER + "9,A,Mug,1,soon,1.5,,UK\n"}), store)
    assert _rows(spark, store) == before


def test_many_parts_become_one(spark, built, monkeypatch):
    store, expected = built
    monkeypatch.setattr(tables, "MOST_PARTS", 2)
    for name in ("empty.csv", "a.csv", "b.csv"):
        refresh.refresh_job(spark, _files(spark, name), store)
    assert _rows(spark, store) == expected


@pytest.fixture()
def without_a(spark, scratch_dir):
    """A store with all files loaded, and what a full build without the content of a.csv gives."""
    raw = raw_from_csv(spark, scratch_dir, EDGE_CSV)
    store, whole = f"{scratch_dir}/store", f"{scratch_dir}/rest"
    jobs.transform_job(spark, raw, store)
    refresh.refresh_job(spark, _files(spark, "a.csv"), store)
    refresh.refresh_job(spark, _files(spark, "a_resent.csv"), store)
    refresh.refresh_job(spark, _files(spark, "b.csv", "empty.csv"), store)
    jobs.transform_job(spark, raw.unionByName(jobs.landed_raw_lines(_files(spark, "b.csv", "empty.csv"))), whole)
    return store, _rows(spark, whole)


def test_withdrawn_files_leave_no_trace(spark, without_a):
    store, expected = without_a
    full = _rows(spark, store)
    refresh.withdraw_files_job(spark, _files(spark, "a.csv"), store)
    assert _rows(spark, store) == full  # the copy stays
    for _ in range(2):
        refresh.withdraw_files_job(spark, _files(spark, "a.csv", "a_resent.csv"), store)
        assert _rows(spark, store) == expected
    refresh.refresh_job(spark, _files(spark, "a.csv"), store)
    assert _rows(spark, store) == full


def test_withdrawing_all_files_restores_the_first_build(spark, built, scratch_dir):
    store, _ = built
    first = _rows(spark, store)
    refresh.withdraw_files_job(spark, _files(spark, *BODIES), store)
    assert _rows(spark, store) == first
    refresh.refresh_job(spark, _files(spark, *BODIES), store)
    copy = _files(spark, "b_copy.csv", bodies={"b_copy.csv": BODIES["b.csv"]})
    refresh.refresh_job(spark, copy, store)
    refresh.withdraw_files_job(spark, _files(spark, *BODIES), store)
    rejected = lambda: [(r.file_name, r.reason) for r in tables.table_scan(spark, "production", refresh.REJECTED, store).collect()]
    assert rejected() == [("b_copy.csv", "missing_invoice")]
    refresh.withdraw_files_job(spark, copy, store)
    assert _rows(spark, store) == first and rejected() == []


def test_a_stopped_withdrawal_changes_nothing(spark, without_a, monkeypatch):
    store, expected = without_a
    before, write, writes = _rows(spark, store), refresh.write_version, []

    def stopping(*args):
        writes.append(args)
        if len(writes) == stop:
            raise KeyboardInterrupt
        return write(*args)

    monkeypatch.setattr(refresh, "write_version", stopping)
    for stop in (3, 6, 11):
        writes.clear()
        with pytest.raises(KeyboardInterrupt):
            refresh.withdraw_files_job(spark, _files(spark, "a.csv", "a_resent.csv"), store)
        assert _rows(spark, store) == before
    monkeypatch.setattr(refresh, "write_version", write)
    refresh.withdraw_files_job(spark, _files(spark, "a.csv", "a_resent.csv"), store)
    assert _rows(spark, store) == expected


def test_audit_finds_a_damaged_table(spark, scratch_dir):
    raw, store, out = raw_from_csv(spark, scratch_dir, EDGE_CSV), f"{scratch_dir}/store", f"{scratch_dir}/out"
    jobs.transform_job(spark, raw, store)
    jobs.publish_job(spark, store, out)
    report = audit.run_audit(spark, raw, store, out)
    assert audit.audit_passed(report) and report.count() == 9
    daily = jobs.production_tables(spark, store)[S.DAILY_TABLE]
    tables.table_replace(spark, daily.where("Date != '2010-01-04'"), "production", S.DAILY_TABLE, store)
    write_extract(cleaning.clean_lines(raw).limit(3).select("invoice"), extract_path(out, "Main Data"))
    failed = {r.check for r in audit.run_audit(spark, raw, store, out).collect() if not r.ok}
    assert failed == {"daily_sales", "daily_quantity", "daily_summary", "main_data"}
