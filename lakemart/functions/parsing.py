"""Parsers from raw text to typed values. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions import ColumnOrName, as_column

# Marker for a missing value in the exports.
NULL_TOKEN = "\\N"

# Stricter than Spark's casts, which also accept control characters, "7.5f", hexadecimal floats and "NaN".
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_DECIMAL_PATTERN = (
    r"\A\s*[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*\z"
)


def present(text: ColumnOrName) -> Column:
    """Replace empty strings and the null token with null."""
    text = as_column(text)
    return F.when(~text.isin("", NULL_TOKEN), text)


def whole_number(text: ColumnOrName) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer, ignoring surrounding whitespace."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal as a 32-bit float. A single NaN or infinity would corrupt downstream averages."""
    text = as_column(text)
    value = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("float"))
    # Modulo infinity preserves finite values and turns an overflow into NaN, without parsing the text twice.
    return F.nanvl(value % F.expr("float('inf')"), F.expr("float(NULL)"))


def flag(text: ColumnOrName, true_text: str = "1") -> Column:
    """Parse a boolean: true for exactly ``true_text``, null for null and false otherwise."""
    return as_column(text) == true_text


def split_list(text: ColumnOrName) -> Column:
    """Split on commas, preserving order and whitespace; null becomes an empty array."""
    return F.coalesce(F.split(text, ","), F.expr("CAST(array() AS array<string>)"))
