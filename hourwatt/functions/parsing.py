"""Parsers for the number and timestamp formats used by the publishers.

Leading and trailing spaces are ignored. Every parser returns null for invalid input, regardless of the session's ANSI
mode and time zone; use ``parse_status`` to distinguish missing values from malformed ones.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnan,
    lit,
    regexp_replace,
    replace,
    timestamp_add,
    trim,
    try_make_timestamp_ntz,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

from hourwatt.functions.clock import add_hours, timestamp_literal

# Allow at most 308 integer digits, the most that always fits in a double.
_PLAIN_NUMBER_PATTERN = r"^[+-]?0*[0-9]{1,308}(?:\.[0-9]+)?\z"
_LENIENT_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# These patterns only validate the format. The cast then rejects invalid dates and times of day.
_TIME_OF_DAY_PATTERN = r"(?:[ T]\d\d:\d\d:\d\d|[ T]\d\d:\d\d|)\z"
_ISO_TIMESTAMP_PATTERN = r"^[1-9]\d\d\d-\d\d-\d\d" + _TIME_OF_DAY_PATTERN
_SLASH_TIMESTAMP_PATTERN = r"^\d\d/\d\d/[1-9]\d\d\d" + _TIME_OF_DAY_PATTERN
_MAX_SPAN_HOURS = 9000 * 366 * 24


def finite(number: Column) -> Column:
    """Replace NaN and infinities with null, as Spark would otherwise propagate them into averages."""
    return when(F.abs(number) < float("inf"), number)


def whole_number(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint."""
    text = trim(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def plain_number(text: Column) -> Column:
    """Parse an optionally signed number of the form ``123`` or ``123.45`` as a double."""
    return _parse_double(trim(text))


def decimal_comma(text: Column) -> Column:
    """Parse a number with ``.`` for thousands and ``,`` for decimals: ``1.234,5`` is 1234.5, and ``61.07`` is 6107."""
    return _parse_double(_normalize_decimal_comma(trim(text)))


def parse_lenient_number(
    text: Column, decimal_mark: Literal["point", "comma"]
) -> Column:
    """Parse a finite number using ``decimal_mark``, allowing an exponent or no leading digit: ``1.5e3``, ``.5``."""
    text = (
        _normalize_decimal_comma(trim(text)) if decimal_mark == "comma" else trim(text)
    )
    return finite(when(text.rlike(_LENIENT_NUMBER_PATTERN), text.try_cast("double")))


def parse_number(text: Column, uses_comma: Column) -> Column:
    """Parse with ``decimal_comma`` where ``uses_comma`` is true, and with ``plain_number`` otherwise."""
    return when(uses_comma, decimal_comma(text)).otherwise(plain_number(text))


def _normalize_decimal_comma(text: Column) -> Column:
    return replace(replace(text, lit("."), lit("")), lit(","), lit("."))


def _parse_double(text: Column) -> Column:
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double"))


def mixed_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, ``MM/dd/yyyy`` or, failing that, ``dd/MM/yyyy``, each with an optional time of day."""
    text = trim(text)

    def parse_slash_date(replacement: str) -> Column:
        return regexp_replace(text, "^(..)/(..)/(....)", replacement).try_cast(
            "timestamp_ntz"
        )

    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    ).when(
        text.rlike(_SLASH_TIMESTAMP_PATTERN),
        coalesce(parse_slash_date("$3-$1-$2"), parse_slash_date("$3-$2-$1")),
    )


def parse_timestamp_with_patterns(text: Column, patterns: Sequence[str]) -> Column:
    """Parse a timestamp with the first matching Spark datetime pattern. Years outside 1000 to 9999 yield null."""
    # Only the zone-aware parser can return null on failure. Parsing as UTC makes the conversion to NTZ lossless.
    utc_text = concat(trim(text), lit(" +0000"))
    utc_ts = coalesce(
        *(try_to_timestamp(utc_text, lit(f"{pattern} Z")) for pattern in patterns)
    )
    ts = timestamp_add(
        "MICROSECOND", unix_micros(utc_ts), timestamp_literal("1970-01-01")
    )
    return when(year(ts).between(1000, 9999), ts)


def timestamp_from_parts(year_month: Column, day: Column, hour: Column) -> Column:
    """Build a timestamp from ``YYYYMM``, a day and an hour offset from midnight, so hour 24 rolls over to the next day.

    Returns null unless both the date and the result fall in the years 1000 to 9999.
    """
    in_range = (
        year_month.between(100001, 999912)
        & day.between(1, 31)
        & hour.between(-_MAX_SPAN_HOURS, _MAX_SPAN_HOURS)
    )
    date_parts = [
        part.cast("int") for part in (year_month / 100, year_month % 100, day)
    ]
    ts = add_hours(
        try_make_timestamp_ntz(*date_parts, lit(0), lit(0), lit(0)), hour.cast("int")
    )
    return when(in_range & (hour.between(0, 23) | year(ts).between(1000, 9999)), ts)


def is_missing_text(text: Column) -> Column:
    """Check whether the text is null, blank or the string ``NaN``."""
    return text.isNull() | trim(text).isin("", "NaN")


def is_missing_number(value: Column) -> Column:
    """Check whether the value is null or NaN."""
    return value.isNull() | isnan(value)


def parse_status(parsed: Column, is_missing: Column) -> Column:
    """Return ``ok`` if the value was parsed, ``missing`` if the input was missing, or ``junk`` if it was malformed."""
    return when(parsed.isNotNull(), "ok").when(is_missing, "missing").otherwise("junk")
