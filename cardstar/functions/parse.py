"""Parsing of raw feed text into typed values.

Every leaf of the landing records is a nullable string. These functions turn text
into numbers, flags, dates and times with built-in expressions only, so they stay in
whole-stage code generation. A text that does not match its rule becomes null; no
parser raises, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# An optionally signed decimal number with an optional fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Month of one or two digits, a slash, and a year of four or two digits.
MONTH_YEAR_TEXT = r"^([0-9]{1,2})/([0-9]{4}|[0-9]{2})$"
# ISO date, optionally followed by a space or T and HH:MM or HH:MM:SS[.fraction].
TIMESTAMP_TEXT = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
                  r"(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}(?:[.][0-9]+)?))?)?$")
# Spellings read as true and as false, after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")
# Two-digit years from this value up are 19xx; below it, 20xx.
CENTURY_PIVOT = 69


def _text(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _only(text: Column, allowed: str) -> Column:
    """True when ``text`` is non-empty and uses only characters of ``allowed``.

    ``translate`` deletes the allowed characters; anything left over is a reason to
    reject the text. It is far cheaper per row than a regular expression, and the cast
    that follows enforces the order of sign, digits, point and exponent.
    """
    return (F.length(text) > 0) & (F.translate(text, allowed, "") == "")


def _integral(col: Column | str, type_name: str) -> Column:
    text = F.trim(_text(col))
    return F.when(_only(text, "0123456789+-"), text.try_cast(type_name))


def parse_int(col: Column | str) -> Column:
    """Digits with an optional sign, within 32-bit range ('0002' is 2), else null."""
    return _integral(col, "int")


def parse_long(col: Column | str) -> Column:
    """Digits with an optional sign, within 64-bit range, else null."""
    return _integral(col, "bigint")


def parse_decimal(col: Column | str) -> Column:
    """A signed decimal number with optional fraction and exponent, as a double.

    Only digits, sign, point and exponent letters may appear, which rules out the
    special words ('NaN', 'Infinity') and suffixes the double cast would accept.
    """
    text = F.trim(_text(col))
    return F.when(_only(text, "0123456789+-.eE"), text.try_cast("double"))


def parse_money(col: Column | str, strip: str = "$,") -> Column:
    """Money text: every character of ``strip`` is removed, then the decimal rule.

    '$1,204.50' is 1204.5, '$-77.00' is -77.0, '(5.00)' and '' are null. With
    ``strip="$,%"`` a percentage such as '15%' reads as 15.0, not rescaled.
    """
    cleaned = F.translate(_text(col), strip, "")
    return parse_decimal(cleaned)


def parse_flag(col: Column | str) -> Column:
    """Yes/no text in any spelling as a boolean; anything else is null."""
    word = F.lower(F.trim(_text(col)))
    return (F.when(word.isin(*TRUE_WORDS), F.lit(True))
            .when(word.isin(*FALSE_WORDS), F.lit(False)))


def parse_month_year(col: Column | str) -> Column:
    """'MM/YYYY', 'M/YYYY', 'MM/YY' or 'M/YY' as the first day of that month.

    Two-digit years 69-99 are 19xx and 00-68 are 20xx. Months outside 1-12 and any
    other shape give null.
    """
    text = F.trim(_text(col))
    month = F.regexp_extract(text, MONTH_YEAR_TEXT, 1)
    year_text = F.regexp_extract(text, MONTH_YEAR_TEXT, 2)
    two_digit = year_text.try_cast("int")
    year = (F.when(F.length(year_text) == 4, year_text.try_cast("int"))
            .when(two_digit >= CENTURY_PIVOT, two_digit + 1900)
            .otherwise(two_digit + 2000))
    month_num = month.try_cast("int")
    ok = text.rlike(MONTH_YEAR_TEXT) & month_num.between(1, 12)
    return F.when(ok, F.make_date(year, month_num, F.lit(1)))


def parse_timestamp(col: Column | str) -> Column:
    """ISO-like date-time text read as UTC, whatever the session time zone.

    Accepts 'YYYY-MM-DD', optionally followed by a space or 'T' and 'HH:MM' or
    'HH:MM:SS' with an optional fraction (kept to microseconds). Impossible dates or
    times give null. After one shape check the text is completed to full seconds,
    given an explicit UTC zone and read by Spark's native timestamp cast.
    """
    text = F.trim(_text(col))
    full = (F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00")))
            .when(F.length(text) == 16, F.concat(text, F.lit(":00")))
            .otherwise(text))
    return F.when(text.rlike(TIMESTAMP_TEXT), F.concat(full, F.lit("Z")).try_cast("timestamp"))
