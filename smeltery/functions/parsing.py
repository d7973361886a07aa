"""Strict parsers that convert strings to typed values and return null for invalid input.

Spark's casts are too lenient for raw feeds: they accept ``2024`` as a date, ``12.5d`` as a number
and ``yes`` as a boolean. Each parser therefore validates the format before casting. The casts
already ignore leading and trailing whitespace.

A regex match costs more than a cast, so dates and amounts in the common format, where the cast
alone is strict enough, take a fast path that skips the regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions.text import spells, starts_with_digit

MONEY = "decimal(38,9)"
SCORE = "decimal(9,2)"

_DIGITS = "0123456789"
_YEAR = r"(?!0000)\d{4}"
_PLAIN_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?\d++"


def _usual_date(text: Column) -> Column:
    """Check for the date fast path: strings that cast successfully only if they are ``YYYY-MM-DD``."""
    has_dashes = (F.instr(text, "-") == 5) & (F.locate("-", text, 6) == 8)
    return (
        (F.octet_length(text) == 10)
        & (text >= "1")
        & has_dashes
        & F.lit(_DIGITS).contains(text.substr(10, 1))
    )


def _usual_number(text: Column) -> Column:
    """Check for the numeric fast path: strings that cast only if they are digits with at most one decimal point.

    Strings with commas also fall back to the regex: they are common, and a cast is slow to reject them.
    """
    is_fast_path = starts_with_digit(text) & (F.octet_length(text) == F.length(text))
    for char in "eExX,":
        is_fast_path &= ~text.contains(char)
    return is_fast_path & F.lit(_DIGITS).contains(text.substr(-1, 1))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in year-month-day format. Month and day may have one digit."""
    return F.when(
        _usual_date(text) | spells(text, rf"{_YEAR}-\d\d?-\d\d?"), text.try_cast("date")
    )


def parse_time(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD hh:mm:ss`` as TIMESTAMP_NTZ. The separator may be a space or ``T``."""
    return F.when(
        spells(text, rf"{_YEAR}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"),
        text.try_cast("timestamp_ntz"),
    )


def parse_money(text: Column) -> Column:
    """Parse a decimal with up to 29 integer digits, rounded half up to nine places. Accepts scientific notation."""
    decimal_value = text.try_cast(MONEY)
    # Detect tiny values like 1e-99999999 as doubles: rescaling them as decimals would stall the task.
    scientific_value = F.when(
        F.abs(text.try_cast("double")) < 1e-10, F.lit(0).cast(MONEY)
    ).otherwise(decimal_value)
    is_plain = _usual_number(text) | spells(text, _PLAIN_NUMBER)
    return F.when(is_plain, decimal_value).when(
        spells(text, _PLAIN_NUMBER + _EXPONENT), scientific_value
    )


def parse_float(text: Column) -> Column:
    """Parse a double. Accepts the same formats as :func:`parse_money` at any magnitude, plus infinity."""
    pattern = rf"{_PLAIN_NUMBER}(?:{_EXPONENT})?|[+-]?(?i:inf|infinity)"
    return F.when(_usual_number(text) | spells(text, pattern), text.try_cast("double"))


def parse_score(text: Column) -> Column:
    """Parse a plain decimal with up to seven integer digits, rounded half away from zero to two places."""
    return F.when(spells(text, r"[+-]?\d++(?:\.\d++)?"), text.try_cast(SCORE))


def parse_count(text: Column) -> Column:
    """Parse an integer with one to nine digits."""
    return F.when(spells(text, r"[+-]?\d{1,9}"), text.try_cast("bigint"))


def parse_flag(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case. The common uppercase forms skip the regex."""
    fast_path = F.when(text == "FALSE", False).when(text == "TRUE", True)
    return fast_path.when(spells(text, "(?i:false)"), False).when(
        spells(text, "(?i:true)"), True
    )
