"""Report entry points over a data folder.

Each function takes a session and a folder holding the input tables as
Parquet (``invoice_lines``, ``invoice_files``, ``stored_lines``) and returns
the report as a lazy DataFrame.  They are thin: all logic lives in
:mod:`tillwise.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import baskets, cleaning, customers, export, files, graph, itemsets, models, products, quality, sketches, summaries


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lines(raw_lines(spark, data_dir))


def normalize_missing(spark, data_dir):
    return cleaning.normalize_missing(raw_lines(spark, data_dir))


def drop_incomplete(spark, data_dir):
    return cleaning.drop_incomplete(cleaning.normalize_missing(raw_lines(spark, data_dir)))


def coerce_numeric(spark, data_dir):
    return cleaning.coerce_numeric(raw_lines(spark, data_dir))


def parse_timestamps(spark, data_dir):
    return cleaning.parse_timestamps(drop_incomplete(spark, data_dir))


def flag_refunds(spark, data_dir):
    return cleaning.flag_refunds(coerce_numeric(spark, data_dir))


def keep_valid_lines(spark, data_dir):
    return cleaning.keep_valid_lines(coerce_numeric(spark, data_dir))


def line_totals(spark, data_dir):
    return cleaning.line_totals(coerce_numeric(spark, data_dir))


def calendar_features(spark, data_dir):
    return cleaning.calendar_features(parse_timestamps(spark, data_dir), with_date=True)


def clean_lines(spark, data_dir):
    return clean(spark, data_dir)


def clean_stored_lines(spark, data_dir):
    return cleaning.clean_stored_lines(read_table(spark, data_dir, "stored_lines"))


def daily_sales(spark, data_dir):
    return summaries.daily_sales(clean(spark, data_dir))


def monthly_sales(spark, data_dir):
    return summaries.monthly_sales(clean(spark, data_dir))


def refund_summary_monthly(spark, data_dir):
    return summaries.refund_summary_monthly(clean(spark, data_dir))


def product_sales_summary(spark, data_dir):
    return summaries.product_sales_summary(clean(spark, data_dir))


def country_monthly_sales(spark, data_dir):
    return summaries.country_monthly_sales(clean(spark, data_dir))


def weekday_hour_profile(spark, data_dir):
    return summaries.weekday_hour_profile(clean(spark, data_dir))


def basket_size_distribution(spark, data_dir):
    return summaries.basket_size_distribution(clean(spark, data_dir))


def invoice_baskets(spark, data_dir):
    return baskets.invoice_baskets(clean(spark, data_dir))


def basket_pairs(spark, data_dir):
    return baskets.basket_pairs(clean(spark, data_dir))


def pair_frequencies(spark, data_dir):
    return baskets.pair_frequencies(clean(spark, data_dir))


def product_lookup(spark, data_dir):
    return baskets.product_lookup(clean(spark, data_dir))


def describe_pairs(spark, data_dir):
    c = clean(spark, data_dir)
    return baskets.describe_pairs(baskets.pair_frequencies(c), baskets.product_lookup(c))


def top_pairs(spark, data_dir, k: int = 1000):
    c = clean(spark, data_dir)
    return baskets.top_described_pairs(baskets.pair_frequencies(c), baskets.product_lookup(c), k)


def product_pair_summary(spark, data_dir, k: int = 1000):
    return baskets.product_pair_summary(clean(spark, data_dir), k)


def pair_basket_support(spark, data_dir):
    return baskets.pair_basket_support(clean(spark, data_dir))


def top_partners_per_product(spark, data_dir, k: int = 10):
    return baskets.top_partners_per_product(baskets.pair_frequencies(clean(spark, data_dir)), k)


def export_format(spark, data_dir):
    return export.export_format(clean(spark, data_dir))


def temporal_to_text(spark, data_dir):
    return export.temporal_to_text(clean(spark, data_dir))


def fill_missing_numbers(spark, data_dir):
    return export.fill_missing_numbers(clean(spark, data_dir))


def blank_zero_text(spark, data_dir):
    return export.blank_zero_text(clean(spark, data_dir))


def preview_rows(spark, data_dir, n: int = 10000):
    return export.preview_rows(clean(spark, data_dir), n)


def delimited_lines(spark, data_dir):
    return export.delimited_lines(raw_lines(spark, data_dir))


def table_counts(spark, data_dir):
    names = ["invoice_lines", "invoice_files", "stored_lines"]
    return summaries.table_counts({n: read_table(spark, data_dir, n) for n in names})


# Load validation.


def data_quality_report(spark, data_dir):
    return quality.data_quality_report(raw_lines(spark, data_dir))


def duplicate_lines_report(spark, data_dir):
    return quality.duplicate_lines_report(raw_lines(spark, data_dir))


# Customers, sketches, basket mining and graphs.


def customer_summary(spark, data_dir):
    return customers.customer_summary(clean(spark, data_dir))


def cohort_retention(spark, data_dir):
    return customers.cohort_retention(clean(spark, data_dir))


def customer_rfm_scores(spark, data_dir):
    return customers.customer_rfm_scores(clean(spark, data_dir))


def approx_daily_customers(spark, data_dir):
    return sketches.approx_daily_customers(clean(spark, data_dir))


def approx_monthly_products(spark, data_dir):
    return sketches.approx_monthly_products(clean(spark, data_dir))


def approx_invoice_value_quantiles(spark, data_dir):
    return sketches.approx_invoice_value_quantiles(clean(spark, data_dir))


def approx_top_pairs(spark, data_dir):
    return sketches.approx_top_pairs(clean(spark, data_dir))


def association_rules(spark, data_dir):
    return itemsets.association_rules(clean(spark, data_dir))


def frequent_itemsets(spark, data_dir):
    return itemsets.frequent_itemsets(clean(spark, data_dir))


def product_graph_components(spark, data_dir):
    return graph.product_graph_components(baskets.pair_frequencies(clean(spark, data_dir)))


def product_pagerank(spark, data_dir):
    return graph.product_pagerank(baskets.pair_frequencies(clean(spark, data_dir)))


def redelivered_file_dedup(spark, data_dir):
    return files.redelivered_file_dedup(read_table(spark, data_dir, "invoice_files"))


def customer_segments(spark, data_dir):
    return models.customer_segments(clean(spark, data_dir))


def product_recommendations(spark, data_dir):
    return models.product_recommendations(clean(spark, data_dir))


def daily_sales_forecast(spark, data_dir):
    return models.daily_sales_forecast(clean(spark, data_dir))


def basket_completion(spark, data_dir):
    return models.basket_completion(clean(spark, data_dir))


def product_catalogue(spark, data_dir):
    return products.product_catalogue(clean(spark, data_dir))


def refund_matches(spark, data_dir):
    return products.refund_matches(clean(spark, data_dir))


def daily_sales_trend(spark, data_dir):
    return summaries.daily_sales_trend(summaries.daily_sales(clean(spark, data_dir)))


def suspect_lines(spark, data_dir):
    return quality.suspect_lines(clean(spark, data_dir))


def sales_change_drivers(spark, data_dir):
    return summaries.sales_change_drivers(clean(spark, data_dir))
