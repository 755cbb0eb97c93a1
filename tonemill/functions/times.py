"""Timestamp parsing and truncation for posts, independent of the session time zone and time parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonemill.functions.rewriting import let

_WEEKDAYS = "Mon Tue Wed Thu Fri Sat Sun".split()
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_POSTED_PATTERN = (
    rf"\A(?:{'|'.join(_WEEKDAYS)}) (?:{'|'.join(_MONTHS)}) \d\d "
    r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d UTC (?!0000)\d{4}\z"
)


def parse_posting_time(column: str = "posted") -> Column:
    """The instant named by text like ``Mon Apr 01 09:05:00 UTC 2024``; null for other forms and impossible dates."""

    def build_timestamp(parts: Column) -> Column:
        month = F.find_in_set(parts[1], F.lit(",".join(_MONTHS)))
        day, hour, minute, second, year = (
            parts[index].cast("int") for index in (2, 3, 4, 5, 7)
        )
        return F.try_make_timestamp(
            year, month, day, hour, minute, second, F.lit("UTC")
        )

    return F.when(
        F.col(column).rlike(_POSTED_PATTERN),
        let(F.split(F.replace(column, F.lit(":"), F.lit(" ")), " "), build_timestamp),
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)
