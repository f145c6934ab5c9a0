"""Reading delimited text files with a header row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.numeric import parse_number

# Options shared by readers of our CSV: a header row, RFC 4180 quoting with doubled quotes.
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "FAILFAST"}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None, multiline: bool = True) -> DataFrame:
    """Read UTF-8 CSV with a header and quoted fields; every column is text unless ``schema`` says otherwise.

    ``multiline`` admits line breaks inside quoted fields but makes each file one
    split; turn it off for large files known to hold none, so they split.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def typed(text: Column, kind: str) -> Column:
    """A text column as ``kind``: bigint, double or string."""
    return text if kind == "string" else F.trim(text).try_cast("bigint") if kind == "bigint" else parse_number(text)


def narrowest_types(df: DataFrame) -> dict[str, str]:
    """For each text column, bigint if every value is a whole number of 64 bits, else double if every value is a number, else string.

    All values are looked at.  A column without values is double; dates stay string.
    """
    aggregates = []
    for i, name in enumerate(df.columns):
        text = F.col(f"`{name}`")
        whole = F.coalesce(text.rlike(r"^\s*[+-]?\d+\s*$") & typed(text, "bigint").isNotNull(), F.lit(False))
        aggregates += [F.count(text).alias(f"n{i}"), F.count(F.when(whole, 1)).alias(f"w{i}"), F.count(typed(text, "double")).alias(f"d{i}")]
    found = df.agg(*aggregates).first()
    kinds = {}
    for i, name in enumerate(df.columns):
        n, whole, number = found[f"n{i}"], found[f"w{i}"], found[f"d{i}"]
        kinds[name] = "double" if not n else "bigint" if whole == n else "double" if number == n else "string"
    return kinds


def csv_scan_inferred(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV with each column in the narrowest type that fits all its values (see ``narrowest_types``)."""
    text = csv_scan(spark, path, multiline=multiline)
    return text.select(*(typed(F.col(f"`{c}`"), kind).alias(c) for c, kind in narrowest_types(text).items()))
