"""Every report with an SQL statement of its result equals that SQL's result on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duckdb_frame
from tillwise.plans import reports
from tillwise.plans import reports_sql as Q

CASES = {
    "normalize_missing": Q.NORMALIZE_MISSING_SQL,
    "drop_incomplete": Q.DROP_INCOMPLETE_SQL,
    "coerce_numeric": Q.COERCE_NUMERIC_SQL,
    "flag_refunds": Q.FLAG_REFUNDS_SQL,
    "keep_valid_lines": Q.KEEP_VALID_LINES_SQL,
    "line_totals": Q.LINE_TOTALS_SQL,
    "parse_timestamps": Q.PARSE_TIMESTAMPS_SQL,
    "calendar_features": Q.CALENDAR_FEATURES_SQL,
    "clean_lines": Q.CLEAN_LINES_SQL,
    "clean_stored_lines": Q.CLEAN_STORED_LINES_SQL,
    "daily_sales": Q.DAILY_SALES_SQL,
    "monthly_sales": Q.MONTHLY_SALES_SQL,
    "refund_summary_monthly": Q.REFUND_SUMMARY_MONTHLY_SQL,
    "product_sales_summary": Q.PRODUCT_SALES_SUMMARY_SQL,
    "country_monthly_sales": Q.COUNTRY_MONTHLY_SALES_SQL,
    "weekday_hour_profile": Q.WEEKDAY_HOUR_PROFILE_SQL,
    "basket_size_distribution": Q.BASKET_SIZE_DISTRIBUTION_SQL,
    "pair_frequencies": Q.PAIR_FREQUENCIES_SQL,
    "product_lookup": Q.PRODUCT_LOOKUP_SQL,
    "describe_pairs": Q.DESCRIBE_PAIRS_SQL,
    "top_pairs": Q.TOP_PAIRS_SQL,
    "product_pair_summary": Q.PRODUCT_PAIR_SUMMARY_SQL,
    "pair_basket_support": Q.PAIR_BASKET_SUPPORT_SQL,
    "top_partners_per_product": Q.TOP_PARTNERS_PER_PRODUCT_SQL,
    "temporal_to_text": Q.TEMPORAL_TO_TEXT_SQL,
    "fill_missing_numbers": Q.FILL_MISSING_NUMBERS_SQL,
    "blank_zero_text": Q.BLANK_ZERO_TEXT_SQL,
    "export_format": Q.EXPORT_FORMAT_SQL,
    "preview_rows": Q.PREVIEW_ROWS_SQL,
    "delimited_lines": Q.DELIMITED_LINES_SQL,
    "duplicate_lines_report": Q.DUPLICATE_LINES_REPORT_SQL,
    "customer_summary": Q.CUSTOMER_SUMMARY_SQL,
    "cohort_retention": Q.COHORT_RETENTION_SQL,
    "customer_rfm_scores": Q.CUSTOMER_RFM_SCORES_SQL,
    "association_rules": Q.ASSOCIATION_RULES_SQL,
    "redelivered_file_dedup": Q.REDELIVERED_FILE_DEDUP_SQL,
    "product_catalogue": Q.PRODUCT_CATALOGUE_SQL,
    "refund_matches": Q.REFUND_MATCHES_SQL,
    "daily_sales_trend": Q.DAILY_SALES_TREND_SQL,
    "suspect_lines": Q.SUSPECT_LINES_SQL,
    "sales_change_drivers": Q.SALES_CHANGE_DRIVERS_SQL,
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_root, name, dataset):
    """``odd`` is the small copy of the tables with extra nulls, repeated rows and repeated keys."""
    data_dir = f"{data_root}/{dataset}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"{dataset} tables not present")
    expected = duckdb_frame(data_dir, CASES[name])
    assert_same_rows(getattr(reports, name)(spark, data_dir), expected)
