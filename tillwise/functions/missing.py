"""Missing-value tokens.

Spreadsheet and CSV exports write a missing value as an empty field or as a
token such as ``NA``.  These helpers treat all of them as SQL null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard missing-value tokens of CSV readers (the empty string is handled separately).
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def is_missing(col: Column) -> Column:
    """True when the text is null, empty or exactly one of the missing tokens (no trimming)."""
    return col.isNull() | col.isin("", *MISSING_TOKENS)


def null_if_missing(col: Column) -> Column:
    """The text itself, or null when it is missing."""
    return F.when(col.isin("", *MISSING_TOKENS), F.lit(None)).otherwise(col)
