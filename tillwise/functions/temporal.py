"""Strict invoice-time parsing and calendar parts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice times are written YYYY-MM-DD HH:MM:SS, without a time zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def is_timestamp_text(col: Column) -> Column:
    """True when the text is YYYY-MM-DD HH:MM:SS naming a real calendar time (never raises)."""
    parsed = F.try_to_timestamp(col, F.lit(TIMESTAMP_FORMAT))
    return F.coalesce(col.rlike(TIMESTAMP_PATTERN) & parsed.isNotNull(), F.lit(False))


def parse_timestamp_strict(col: Column, label: str = "invoice_date") -> Column:
    """Parse to ``timestamp_ntz``; null stays null and any other malformed text fails the job.

    The failure is raised by the expression itself, so it fires only on rows that are
    actually evaluated, and it does not depend on the session's ANSI setting.
    Once the pattern holds, a cast reads the same times as the format does, in a fraction of the time.
    """
    parsed = F.when(col.rlike(TIMESTAMP_PATTERN), col.try_cast("timestamp_ntz"))
    failure = F.raise_error(F.concat(F.lit(f"malformed {label}: "), col))
    return F.when(col.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(F.coalesce(parsed, failure))
