"""Trimming and pattern matching for strings from user input or upstream systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace allowed around a value: space, tab, carriage return and line feed.
PADDING = " \t\r\n"
_ANY_PADDING = r"[ \t\r\n]*+"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(PADDING))


def spells(text: Column, pattern: str) -> Column:
    """Check whether the string fully matches a regex, ignoring surrounding whitespace. Null input returns null."""
    return text.rlike(rf"\A{_ANY_PADDING}(?:{pattern}){_ANY_PADDING}\z")


def starts_with_digit(text: Column) -> Column:
    """Check whether the first character is 0-9. Two comparisons are much cheaper than a regex."""
    return (text >= "0") & (text < ":")


def is_missing(text: Column, any_case: bool = False) -> Column:
    """Check whether the string is null, blank or the placeholder ``NULL``."""
    return text.isNull() | (
        ~starts_with_digit(text)
        & spells(text, "(?i:NULL)?" if any_case else "(?:NULL)?")
    )
