"""Column expressions for parsing and normalizing string keys."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakecull.functions.columns import as_column

# An optional sign and ASCII digits, optionally space-padded. Spark's cast alone would also trim tabs and line breaks.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
# Characters that spreadsheets add around a key: space, tab, CR, LF, no-break space and double quote.
_STRIP_CHARS = ' \t\r\n\N{NO-BREAK SPACE}"'
_TOKEN_CHARACTER = "[A-Za-z0-9-]"
# One quoted segment of a CSV record. A quote immediately after it forms an escaped (doubled) quote.
_QUOTED_SEGMENT_PATTERN = '"([^"]*)"(?=("?))'


def cast_key(
    column: str | Column, dtype: str = "bigint", strict: bool = False
) -> Column:
    """Cast a string to an integer key. Invalid input returns null, or fails the job if ``strict``."""
    text = as_column(column)
    key = F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(dtype))
    if not strict:
        return key
    cast_error = F.raise_error(F.concat(F.lit(f"not a {dtype} key: "), text))
    return F.when(text.isNotNull() & key.isNull(), cast_error).otherwise(key)


def is_unreadable_key(column: str | Column, dtype: str = "bigint") -> Column:
    """Return true for non-null strings that cannot be parsed as an integer key."""
    return as_column(column).isNotNull() & cast_key(column, dtype).isNull()


def normalize_key(column: str | Column) -> Column:
    """Remove whitespace, quotes and leading zeros from a key, and uppercase its ASCII letters."""
    return F.ltrim(
        F.translate(as_column(column), ascii_lowercase + _STRIP_CHARS, ascii_uppercase),
        F.lit("0"),
    )


def tokens(column: str | Column, min_length: int = 1) -> Column:
    """Extract maximal runs of ASCII letters, digits and hyphens in order, skipping any shorter than ``min_length``."""
    return F.regexp_extract_all(
        as_column(column), F.lit(f"{_TOKEN_CHARACTER}{{{min_length:d},}}"), 0
    )


def strip_quoted_segments(column: str | Column) -> Column:
    """Remove the quoted segments from a raw CSV record. An unclosed quote is left in place."""
    return F.regexp_replace(as_column(column), _QUOTED_SEGMENT_PATTERN, "")


def csv_record_status(column: str | Column) -> Column:
    """Validate a raw single-field CSV record, returning ``ok`` or the code of the first failed check."""
    record = as_column(column)
    unquoted = strip_quoted_segments(column)
    return (
        F.when(record.isNull() | (record == ""), "blank")
        .when(unquoted.contains('"'), "open_quote")
        .when(unquoted.rlike("[\r\n]"), "line_break")
        .when(unquoted.contains(","), "extra_field")
        .otherwise("ok")
    )


def decode_csv_field(column: str | Column) -> Column:
    """Decode a well-formed CSV field. Quoted segments may start anywhere, and doubled quotes in them are unescaped."""
    return F.regexp_replace(as_column(column), _QUOTED_SEGMENT_PATTERN, "$1$2")
