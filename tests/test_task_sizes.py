"""Steps must stay small enough for one task's memory, and their code short enough for Java to compile."""

import re

import pytest
from pyspark.sql import functions as F

from tests.fixtures import raw_rows
from tillwise.operators import cleaning, products, quality
from tillwise.plans import jobs

#: Java leaves methods of more bytes than this uncompiled.
LONGEST_METHOD = 8000


def _line(day, customer="100"):
    return ("1", "A", "Mug", "1", f"2021-{1 + day % 2:02d}-{1 + day // 2:02d} 10:00:00", "1.5", customer, "UK")


@pytest.fixture()
def setting(spark):
    """Sets a session setting until the test ends."""
    names = []
    yield lambda name, value: (names.append((name, spark.conf.get(name))), spark.conf.set(name, value))
    for name, value in names:
        spark.conf.set(name, value)


def test_refund_matching_runs_compiled(spark, scratch_dir, setting, capsys):
    setting("spark.sql.adaptive.enabled", "false")  # so that the plan shows all code before it runs
    raw_rows(spark, [_line(0)]).write.parquet(f"{scratch_dir}/raw")
    products.refund_matches(cleaning.clean_lines(spark.read.parquet(f"{scratch_dir}/raw"))).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= LONGEST_METHOD


def test_lines_are_dealt_out_before_copies_are_counted(spark, capsys):
    report = quality.duplicate_lines_report(raw_rows(spark, [_line(0), _line(0), _line(1), _line(2, None), _line(2, None)]))
    assert sorted((r.invoice_date, r.copies) for r in report.collect()) == [("2021-01-01 10:00:00", 2), ("2021-01-02 10:00:00", 2)]
    capsys.readouterr()
    report.explain()
    above, below = capsys.readouterr().out.rsplit("Exchange", 1)
    assert "HashAggregate" in above and "HashAggregate" not in below


def test_one_large_input_part_is_stored_by_several_tasks(spark, scratch_dir, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    clean = cleaning.clean_lines(raw_rows(spark, [_line(day) for day in range(40)]).coalesce(1))
    rows = jobs.store_clean_by_month(spark, clean, f"{scratch_dir}/months").collect()
    assert sorted(map(tuple, rows)) == [(2021, 1, 20), (2021, 2, 20)]
    january = jobs.read_month(spark, f"{scratch_dir}/months", 2021, 1)
    assert january.select(F.input_file_name()).distinct().count() > 1


def test_the_preview_is_taken_without_sorting_the_whole_table(spark, scratch_dir, capsys):
    jobs.transform_job(spark, raw_rows(spark, [_line(day) for day in range(40)]), f"{scratch_dir}/store")
    preview = jobs.publish_frames(jobs.production_tables(spark, f"{scratch_dir}/store"), preview_n=3)["Main Data"]
    assert [r.invoice_date for r in preview.collect()] == [f"2021-01-0{day} 10:00:00" for day in (1, 2, 3)]
    capsys.readouterr()
    preview.explain()
    assert "rangepartitioning" not in capsys.readouterr().out
