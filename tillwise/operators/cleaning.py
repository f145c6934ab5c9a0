"""Cleaning raw invoice lines into the typed clean table.

All steps are narrow (no shuffle): Spark runs the whole chain in one
whole-stage-codegen span right after the scan, so at any scale the clean
table costs one pass over the raw data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise import schema as S
from tillwise.functions.missing import null_if_missing
from tillwise.functions.numeric import parse_integer, parse_number, whole_number
from tillwise.functions.temporal import parse_timestamp_strict


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def normalize_missing(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn empty strings and missing-value tokens into null in every text column (or ``columns``)."""
    targets = set(columns) if columns is not None else {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select([null_if_missing(F.col(f"`{c}`")).alias(c) if c in targets else F.col(f"`{c}`") for c in df.columns])


def drop_incomplete(df: DataFrame, required: Iterable[str] = S.REQUIRED_COLUMNS) -> DataFrame:
    """Drop a line when any required field is null; junk text counts as present."""
    return df.dropna(how="any", subset=list(required))


def parse_timestamps(df: DataFrame, column: str = S.INVOICE_DATE) -> DataFrame:
    """Parse the invoice time text strictly into ``timestamp_ntz``; null stays null, junk fails the job."""
    if not _is_text(df, column):
        return df.withColumn(column, F.col(column).cast("timestamp_ntz"))
    return df.withColumn(column, parse_timestamp_strict(F.col(column), column))


def _to_double(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if _is_text(df, name):
        return parse_number(col)
    as_double = col.cast("double")
    return F.when(~F.isnan(as_double), as_double)


def coerce_numeric(df: DataFrame, columns: Iterable[str] = (S.QUANTITY, S.PRICE)) -> DataFrame:
    """Quantity and price as doubles; unparseable text and NaN become null instead of failing."""
    cols = set(columns)
    return df.select([_to_double(df, c).alias(c) if c in cols else F.col(f"`{c}`") for c in df.columns])


def coerce_identifiers(df: DataFrame, columns: Iterable[str] = (S.CUSTOMER_ID,)) -> DataFrame:
    """Identifiers as bigint: ``1000102.0`` (text or double) becomes 1000102; anything else null."""
    cols = {c for c in columns if c in df.columns}

    def convert(name: str) -> Column:
        return parse_integer(F.col(name)) if _is_text(df, name) else whole_number(F.col(name))

    return df.select([convert(c).alias(c) if c in cols else F.col(f"`{c}`") for c in df.columns])


def flag_refunds(df: DataFrame, quantity: str = S.QUANTITY) -> DataFrame:
    """Add ``Refund``: the quantity is negative; false when it is null."""
    return df.withColumn(S.REFUND, F.coalesce(F.col(quantity) < 0, F.lit(False)))


def keep_valid_lines(df: DataFrame, quantity: str = S.QUANTITY, price: str = S.PRICE) -> DataFrame:
    """Keep lines whose quantity is not 0 (null kept, -0 is 0) and whose price is above 0 (null dropped)."""
    return df.filter(~F.col(quantity).eqNullSafe(0) & (F.col(price) > 0))


def line_totals(df: DataFrame, quantity: str = S.QUANTITY, price: str = S.PRICE) -> DataFrame:
    """Add ``TotalAmount``: quantity times price, signed and unrounded; null when either is null."""
    return df.withColumn(S.TOTAL_AMOUNT, F.col(quantity) * F.col(price))


def calendar_features(df: DataFrame, column: str = S.INVOICE_DATE, with_date: bool = False) -> DataFrame:
    """Add Year, Month, Day and DayOfWeek (Monday 0 to Sunday 6) of the invoice time; optionally Date.

    Columns that already have one of these names are replaced.
    """
    ts = F.col(column)
    added = {c.lower() for c in (S.YEAR, S.MONTH, S.DAY, S.DAY_OF_WEEK)}
    out = df.select(
        *[F.col(f"`{c}`") for c in df.columns if c.lower() not in added],
        F.year(ts).alias(S.YEAR),
        F.month(ts).alias(S.MONTH),
        F.dayofmonth(ts).alias(S.DAY),
        F.weekday(ts).alias(S.DAY_OF_WEEK),
    )
    if with_date:
        out = out.withColumn(S.DATE, ts.cast("date"))
    return out


def clean_lines(raw: DataFrame, types: Mapping[str, str] | None = None, tokens: bool = True) -> DataFrame:
    """The clean invoice-line table.

    Steps, in the order that fixes the semantics: missing tokens to null,
    drop incomplete lines, strict time parsing, numeric coercion (junk to
    null), identifiers to bigint, refund flag, validity filter, line totals and
    calendar parts.  Refunds and repeated lines stay.  ``types`` casts
    pass-through columns.  Without ``tokens``, only null is missing, and text
    such as ``None`` is a value.
    """
    df = normalize_missing(raw) if tokens else raw
    df = drop_incomplete(df)
    df = parse_timestamps(df)
    df = coerce_numeric(df)
    df = coerce_identifiers(df)
    if types:
        df = df.select([F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else F.col(f"`{c}`") for c in df.columns])
    df = flag_refunds(df)
    df = keep_valid_lines(df)
    df = line_totals(df)
    return calendar_features(df)


def clean_stored_lines(stored: DataFrame) -> DataFrame:
    """The clean table from a raw layer that a SQL store typed: missing values are null there, and all text is real."""
    return clean_lines(stored, tokens=False)


def select_renamed(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Choose, order and rename columns: ``{source: target}`` in output order."""
    return df.select([F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])
