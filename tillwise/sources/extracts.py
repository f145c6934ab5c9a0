"""Dashboard extracts: delimited text with a header row, and reading them back.

An extract that must keep its row order (the published summaries and the
capped detail table, all bounded in size) is written as one file after a
global sort; unbounded tables are written in parallel parts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Writer options: keep leading and trailing spaces, quote with doubled quotes, null as an empty cell.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def extract_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


#: Rows in one file of an extract in parts. Cells may hold line breaks, so one task reads a whole file.
ROWS_A_FILE = 1_000_000


def write_extract(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> None:
    """Clear the target, then write a header row and one record per row.

    ``single_file`` keeps the order of an already sorted, size-bounded table.
    """
    out = df.coalesce(1) if single_file else df
    rows = 0 if single_file else ROWS_A_FILE
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", rows).option("sep", sep).csv(path)


def export_tables(tables: Mapping[str, DataFrame], root: str, sep: str = ",", single_file: bool = False) -> dict[str, str]:
    """Write each named table as an extract under ``root``; returns the paths written."""
    paths = {}
    for name, df in tables.items():
        path = extract_path(root, name)
        write_extract(df, path, sep, single_file)
        paths[name] = path
    return paths


def read_extract(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read an extract back with every cell as text; blank cells read as the empty string, never null."""
    reader = spark.read.option("header", "true").option("quote", '"').option("escape", '"').option("multiLine", "true")
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType(), True) for c in columns]))
    df = reader.csv(path)
    return df.select([F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def export_range_scan(spark: SparkSession, path: str, rows: int = 10000, cols: int | None = None) -> DataFrame:
    """The leading ``rows`` value rows and ``cols`` columns of a single-file extract, in its order."""
    df = read_extract(spark, path)
    if cols is not None:
        df = df.select(df.columns[:cols])
    return df.limit(rows)
