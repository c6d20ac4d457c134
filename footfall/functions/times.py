"""UTC calendar arithmetic on epoch seconds, independent of the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
# The last second of the year 9999.
MAX_EPOCH = 253_402_300_799
# Maximum delay between event time and delivery before a page view counts as late.
ALLOWED_DELAY = 2 * DAY


def day_start_epoch(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def period_number(epoch: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``epoch``, counted from 1970; negative before 1970."""
    return F.floor(epoch / period_seconds)


def utc_date(epoch: Column) -> Column:
    return F.date_from_unix_date(period_number(epoch, DAY).cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def date_partition_columns(day: Column) -> dict[str, Column]:
    """Return zero-padded partition columns for a year/month/day layout."""
    return {
        "year": F.lpad(F.year(day).cast("string"), 4, "0"),
        "month": F.lpad(F.month(day).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
    }


def event_epoch() -> Column:
    """Return the event time of a stored page view in epoch seconds."""
    return F.unix_seconds("event_time").alias("epoch")


def event_day() -> Column:
    """Return the UTC event date of a stored page view."""
    return utc_date(F.unix_seconds("event_time")).alias("event_day")


def local_to_utc_epoch(local_epoch: Column, time_zone: str) -> Column:
    """Convert a local time in ``time_zone`` that was parsed as UTC to the correct epoch seconds.

    An ambiguous time, such as at the end of daylight saving time, resolves to the earlier instant.
    """
    if time_zone == "UTC":
        return local_epoch
    return F.unix_seconds(
        F.to_utc_timestamp(F.timestamp_seconds(local_epoch), time_zone)
    )


def parse_epoch(date_text: Column, time_text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` and ``HH:MM:SS`` in UTC to epoch seconds; null if the date or time is invalid.

    Trailing spaces are allowed after the date. Any other trailing characters, year 0000 and leap seconds yield null.
    """
    is_well_formed = date_text.rlike(
        r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
    ) & time_text.rlike(r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    days = F.unix_date(date_text.substr(1, 10).try_cast("date")).cast("long")
    hours, minutes, seconds = (
        time_text.substr(start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(
        is_well_formed, days * DAY + hours * HOUR + minutes * MINUTE + seconds
    )
