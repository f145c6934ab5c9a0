"""Text to number conversion that never fails.

A plain cast would accept ``1d`` (Java's double suffix) and ``inf``; the
pattern below admits only decimal numbers with an optional sign, fraction
and exponent, spaces allowed around them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional spaces and sign, digits with optional point and digits
# (or a point and digits), optional exponent, optional spaces.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_number(col: Column) -> Column:
    """Double value of a decimal-number text; null for anything else."""
    return F.when(col.rlike(NUMBER_PATTERN), F.trim(col).try_cast("double"))


_PLAIN_WHOLE = r"^\d{1,18}(\.0*)?$"
_NUMBER_PARTS = r"^\s*([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?\s*$"


def whole_number_text(col: Column) -> Column:
    """The digits of the whole number that a decimal text denotes, exactly (``12e1`` gives 120); null otherwise.

    Works on the text, so neither a tiny fraction nor a number beyond every integer type is rounded.
    Numbers of more than 60 digits are cut to that length.
    """
    part = lambda n: F.regexp_extract(col, _NUMBER_PARTS, n)
    digits, exponent = F.concat(part(2), part(3)), part(4)
    far = F.when(F.startswith(exponent, F.lit("-")), F.lit(-1_000_000)).otherwise(F.lit(1_000_000))
    power = F.when(exponent == "", F.lit(0)).otherwise(F.coalesce(exponent.try_cast("int"), far))
    kept = F.rtrim(digits, F.lit("0"))
    zeros = power - F.length(part(3)) + F.length(digits) - F.length(kept)
    exact = F.when(F.ltrim(digits, F.lit("0")) == "", F.lit("0")).when(
        zeros >= 0, F.concat(part(1), kept, F.repeat(F.lit("0"), F.least(zeros, F.lit(60))))
    )
    return F.when(col.rlike(_PLAIN_WHOLE), F.substring_index(col, ".", 1)).when(col.rlike(NUMBER_PATTERN), exact)


def parse_integer(col: Column) -> Column:
    """The whole number a decimal text denotes (``1000102.0`` gives 1000102); null for others and beyond 64 bits.

    The long expression for unusual texts is applied as a function of its own.  Written out wherever a
    query uses the number, it would make the code of a step too long for Java to compile.
    """
    unusual = F.get(F.transform(F.array(col), whole_number_text), F.lit(0))
    return F.when(col.rlike(_PLAIN_WHOLE), F.substring_index(col, ".", 1)).otherwise(unusual).try_cast("bigint")


def whole_number(col: Column) -> Column:
    """A numeric column as bigint when it holds a whole number, else null (NaN included)."""
    as_double = col.cast("double")
    return F.when(~F.isnan(as_double) & (as_double == F.floor(as_double)), as_double.try_cast("bigint"))
