"""Small hand-made invoice lines for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillwise import schema as S
from tillwise.operators.cleaning import select_renamed
from tillwise.sources.csv_files import csv_scan

# Eighteen lines exercising every cleaning and pairing rule: duplicates, a doubled quote,
# refunds, null and token values, junk numbers, a second description, dropped lines.
EDGE_CSV = '''Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1,A,Mug,2,2010-01-04 09:00:00,1.5,100,UK
1,A,Mug,2,2010-01-04 09:00:00,1.5,100,UK
1,B,"Tray, 7"" round",1,2010-01-04 09:00:00,4,100,UK
2,A,Mug large,1,2010-01-10 10:30:00,2,,FR
2,B,"Tray, 7"" round",3,2010-01-10 10:30:00,4,,FR
C3,A,Mug,-1,2010-01-10 11:00:00,1.5,100,UK
C3,B,"Tray, 7"" round",-1,2010-01-10 11:00:00,4,100,UK
4,9,0,1,,1,101,NA
4,10,,1,,1,101,NA
5,A,Mug,abc,2010-02-01 00:00:00,1.5,102.0,UK
6,A,Dropped,0,2010-02-02 08:00:00,1.5,102,UK
6,B,Dropped,1,2010-02-02 08:00:00,0,102,UK
6,B,Dropped,1,2010-02-02 08:00:00,-2,102,UK
6,B,Dropped,1,2010-02-02 08:00:00,abc,102,UK
,A,Dropped,1,not a date,1.5,102,UK
6,N/A,Dropped,1,2010-02-02 08:00:00,1.5,102,UK
6,A,Dropped,,2010-02-02 08:00:00,1.5,102,UK
6,A,Dropped,1,2010-02-02 08:00:00,NaN,102,UK
'''


def write_csv(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def raw_from_csv(spark: SparkSession, folder: str, text: str, name: str = "lines.csv") -> DataFrame:
    """Read CSV text with the landed-file header and rename its columns to the raw layer's names."""
    df = csv_scan(spark, write_csv(folder, name, text))
    mapping = {h: S.CSV_HEADER_TO_COLUMN.get(h, h) for h in df.columns}
    return select_renamed(df, mapping)


def raw_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw text lines from tuples in raw column order."""
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in S.RAW_COLUMNS))
