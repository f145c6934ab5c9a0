"""Display formatting for spreadsheet-style extracts.

These rules lose information on purpose (a null identifier shows as 0, a
text cell ``'0'`` shows blank), so they are applied only to extracts, never
to stored tables.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A missing timestamp or date is shown as this text.
MISSING_TIME_TEXT = "NaT"


def timestamp_text(col: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` (always with the time part), or ``NaT`` when null.

    A timestamp without time zone is shown as it is, whatever the session's time zone.
    """
    return F.coalesce(F.substring(col.cast("string"), 1, 19), F.lit(MISSING_TIME_TEXT))


def date_text(col: Column) -> Column:
    """``YYYY-MM-DD``, or ``NaT`` when null."""
    return F.coalesce(col.cast("string"), F.lit(MISSING_TIME_TEXT))


def blank_zero(col: Column) -> Column:
    """Null text and text exactly equal to ``'0'`` become empty; ``'00'``, ``' 0'``, ``'10'`` stay."""
    return F.when(col.isNull() | (col == "0"), F.lit("")).otherwise(col)


def cell_text(col: Column) -> Column:
    """A cell as text; null contributes the empty string."""
    return F.coalesce(col.cast("string"), F.lit(""))
