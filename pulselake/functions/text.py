"""Strict parsing of numbers and dates from string columns.

Spark's built-in casts either raise or are too lenient ("1d", "NaN", "2023" as a date), so each parser
validates the format with a regex first. Invalid values become null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_US_DATE = r"([0-9]{2})/([0-9]{2})/([0-9]{4})"


def _full_match_or_null(text: Column, pattern: str) -> Column:
    # A failed `try_cast` throws and catches an exception internally, so null out invalid values before casting.
    return F.when(text.rlike(rf"^{pattern}\z"), text)


def _padded_match_or_null(text: Column, pattern: str) -> Column:
    return _full_match_or_null(text, rf"\s*{pattern}\s*")


def integer_from_text(text: Column, to: str = "bigint") -> Column:
    """Parse an optionally signed integer within the range of type `to`, ignoring surrounding whitespace."""
    return _padded_match_or_null(text, _INTEGER).try_cast(to)


def decimal_from_text(text: Column) -> Column:
    """Parse a decimal number with optional fraction and exponent as a double, ignoring surrounding whitespace."""
    return _padded_match_or_null(text, _DECIMAL).try_cast("double")


def date_from_text(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format, ignoring surrounding whitespace."""
    return _padded_match_or_null(text, _ISO_DATE).try_cast("date")


def birth_date(text: Column | str) -> Column:
    """Parse a valid date formatted exactly as MM/dd/yyyy or yyyy-MM-dd."""
    iso_text = F.regexp_replace(text, rf"^{_US_DATE}\z", "$3-$1-$2")
    return _full_match_or_null(iso_text, _ISO_DATE).try_cast("date")


def strict_cast(text: Column, to: str) -> Column:
    """Cast a string column to the SQL type `to` using the matching strict parser."""
    if to in ("int", "bigint"):
        return integer_from_text(text, to)
    if to == "double":
        return decimal_from_text(text)
    if to == "date":
        return date_from_text(text)
    if to == "string":
        return text
    raise ValueError(f"text cannot be read as {to}")


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
