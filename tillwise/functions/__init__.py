"""Column expressions built only from ``pyspark.sql.functions`` built-ins."""

from tillwise.functions.missing import MISSING_TOKENS, is_missing, null_if_missing
from tillwise.functions.numeric import NUMBER_PATTERN, parse_integer, parse_number
from tillwise.functions.temporal import TIMESTAMP_FORMAT, TIMESTAMP_PATTERN, is_timestamp_text, parse_timestamp_strict

__all__ = [
    "MISSING_TOKENS",
    "NUMBER_PATTERN",
    "TIMESTAMP_FORMAT",
    "TIMESTAMP_PATTERN",
    "is_missing",
    "is_timestamp_text",
    "null_if_missing",
    "parse_integer",
    "parse_number",
    "parse_timestamp_strict",
]
