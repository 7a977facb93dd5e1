"""Parsers for the string fields of a sales export. Unparseable values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

# Missing-value placeholders written by spreadsheets and dataframe libraries. Matched exactly.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NUMBER_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_SLASH_TIMESTAMP_PATTERN = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}(?::[0-9]{2}){1,2})\z"
)

# Supported formats, shown for December 1: 2009-12-01 07:45:00, 12/1/2009 7:45 and
# 01/12/2009 07:45:00. Slash formats accept a one- or two-digit day, month and hour, and
# optional seconds.
ISO, MONTH_FIRST, DAY_FIRST = DATE_FORMATS = ("iso", "month_first", "day_first")
_ISO_REPLACEMENTS = {MONTH_FIRST: "$3-$1-$2 $4", DAY_FIRST: "$3-$2-$1 $4"}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_CSV_LINE_PATTERN = rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"


def is_missing(text: Column) -> Column:
    """Return whether a field is null, empty or a missing-value placeholder."""
    return text.isNull() | text.isin(*MISSING_TOKENS)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse a plain number as ``data_type``, truncating any fraction. Overflow yields null."""
    return when(
        text.rlike(_NUMBER_PATTERN), substring_index(text, ".", 1).try_cast(data_type)
    )


def parse_price(text: Column) -> Column:
    """Parse a plain number as a decimal, rounded half-up to three places."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("decimal(18,3)"))


def parse_timestamp_ntz(text: Column, date_format: Column | str = ISO) -> Column:
    """Parse a timestamp without a time zone, returning null if it is invalid.

    ``date_format`` is one of ``DATE_FORMATS``, or a column holding the format name for each row.
    """
    if isinstance(date_format, Column):
        cases = (
            when(date_format == name, parse_timestamp_ntz(text, name))
            for name in DATE_FORMATS
        )
        return coalesce(*cases)
    if date_format not in DATE_FORMATS:
        raise ValueError(
            f"Unknown date format {date_format!r}; choose among {DATE_FORMATS}"
        )
    if date_format == ISO:
        return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    iso_text = regexp_replace(
        text, _SLASH_TIMESTAMP_PATTERN, _ISO_REPLACEMENTS[date_format]
    )
    return when(
        text.rlike(_SLASH_TIMESTAMP_PATTERN), iso_text.try_cast("timestamp_ntz")
    )


def split_csv(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes. Return null for an unclosed or stray quote.

    Spark's CSV reader would silently repair such malformed lines, but they must be quarantined.
    """
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_CSV_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a header name, and replace spaces with underscores."""
    return translate(lower(trim(name)), " ", "_")
