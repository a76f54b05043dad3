"""Parsers for raw review fields. Invalid input returns null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    sha2,
    when,
)

from starsift.functions.text import WHITESPACE

# Feed conventions: the review ID separator, date format and accepted boolean values.
ID_SEPARATOR = "||"
DATE_PATTERN = r"\A([0-9]{1,2}) ([0-9]{1,2}), (?!0000)([0-9]{4})\z"
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")


def content_id(*parts: Column | str) -> Column:
    """Return the hex SHA-256 hash of the concatenated parts. Null parts are skipped, so the ID is never null."""
    return sha2(concat_ws(ID_SEPARATOR, *parts), 256)


def whole_number(value: Column) -> Column:
    """Cast a number or numeric string to int, truncating toward zero; null for NaN or 32-bit overflow."""
    return value.try_cast("double").try_cast("int")


def month_day_year(text: Column) -> Column:
    """Parse a date formatted as ``3 9, 2023`` or ``03 09, 2023``; null for other formats and invalid dates."""
    iso_date = regexp_replace(text, DATE_PATTERN, "$3-$1-$2")
    return when(text.rlike(DATE_PATTERN), iso_date.try_cast("date"))


def flag(value: Column) -> Column:
    """Parse a yes/no value as a boolean, ignoring case and surrounding whitespace; null if unrecognized."""
    normalized = lower(btrim(value.cast("string"), lit(WHITESPACE)))
    return when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )
