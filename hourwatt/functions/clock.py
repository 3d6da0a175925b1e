"""Date and time helpers for ``timestamp_ntz`` columns. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, month, timestamp_add, weekday, year

MICROS_PER_HOUR = 3_600_000_000


def timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(text).cast("timestamp_ntz")


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add a whole number of hours to ``ts``."""
    return timestamp_add("HOUR", lit(hours), ts)


def epoch_micros(ts: str) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    seconds = (col(ts) - timestamp_literal("1970-01-01")).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("bigint")


def year_month(ts: Column | str) -> Column:
    """Return the year and month as a ``YYYYMM`` integer."""
    return year(ts) * 100 + month(ts)


def calendar_fields(ts: Column | str) -> dict[str, Column]:
    """Return columns for the hour (0-23), day of week (Monday is 0), month and a 0/1 weekend flag."""
    return {
        "hour": hour(ts),
        "day_of_week": weekday(ts),
        "month": month(ts),
        "is_weekend": (weekday(ts) >= 5).cast("int"),
    }
