"""Turning tables into dashboard-ready extracts.

Formatting is one schema-driven ``select`` per table, so it adds no shuffle;
the capped detail extract is a distributed top-n (``TakeOrderedAndProject``)
that never sorts the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise import schema as S
from tillwise.functions.display import blank_zero, cell_text, date_text, timestamp_text

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


def _q(name: str):
    return F.col(f"`{name}`")


def temporal_to_text(df: DataFrame) -> DataFrame:
    """Every timestamp column as ``YYYY-MM-DD HH:MM:SS`` and every date as ``YYYY-MM-DD``; null as ``NaT``."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, _TIMESTAMPS):
            cols.append(timestamp_text(_q(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(date_text(_q(f.name)).alias(f.name))
        else:
            cols.append(_q(f.name))
    return df.select(cols)


def fill_missing_numbers(df: DataFrame) -> DataFrame:
    """Every null (or NaN) in a numeric column becomes 0 of that column's type."""
    cols = []
    for f in df.schema.fields:
        c = _q(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            cols.append(F.when(c.isNull() | F.isnan(c), F.lit(0)).otherwise(c).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, _NUMERIC):
            cols.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        else:
            cols.append(c)
    return df.select(cols)


def blank_zero_text(df: DataFrame) -> DataFrame:
    """In every text column, null and the exact text ``'0'`` become the empty string."""
    return df.select(
        [blank_zero(_q(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else _q(f.name) for f in df.schema.fields]
    )


def export_format(df: DataFrame) -> DataFrame:
    """Make any table fit for a spreadsheet: times as text, numbers without nulls, '0' text blanked."""
    return blank_zero_text(fill_missing_numbers(temporal_to_text(df)))


def preview_order(df: DataFrame) -> list:
    """Invoice time ascending (nulls last), invoice, stock code, then every other column (nulls first)."""
    lead = [S.INVOICE_DATE, S.INVOICE, S.STOCK_CODE]
    order = [_q(S.INVOICE_DATE).asc_nulls_last(), _q(S.INVOICE).asc_nulls_first(), _q(S.STOCK_CODE).asc_nulls_first()]
    order += [_q(c).asc_nulls_first() for c in df.columns if c not in lead]
    return order


def preview_rows(clean: DataFrame, n: int = 10000) -> DataFrame:
    """The first ``n`` clean lines in the fixed preview order; summaries elsewhere still cover all rows."""
    return clean.orderBy(*preview_order(clean)).limit(n)


def delimited_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """Each row as one line of text, cells joined by ``sep``; a null cell is empty. No quoting."""
    return df.select(F.concat_ws(sep, *[cell_text(_q(c)) for c in df.columns]).alias("line"))
