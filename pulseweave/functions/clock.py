"""Time arithmetic in microseconds since the epoch, so no result depends on the session's time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from pulseweave.functions.numbers import floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH_DATE = dt.date(1970, 1, 1)

# Sentinel earlier than any real timestamp, with headroom to avoid arithmetic overflow.
MIN_TIMESTAMP_MICROS = -(2**62)

_ISO_DATE_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?+"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
# ISO 8601 also allows omitting the separators, seconds or minutes, and using a comma as the decimal separator.
_ISO_ANY_FORM = (
    r"\A(?=\d{8}|\d{4}-\d\d-)(\d{4})-?(\d\d)-?(\d\d)"
    r"T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d++))?)?)?"
    rf"({_ISO_ZONE})?\z"
)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return floor_div(pmod(unix_micros(timestamp), lit(DAY)), HOUR).cast("int")


def format_utc_time(timestamp: Column | str) -> Column:
    """Format the UTC time of day as ``HH:MM:SS``, preserving nulls."""
    seconds = pmod(unix_seconds(timestamp), lit(DAY // SECOND))
    hour, minute, second = (
        lpad((floor_div(seconds, unit) % 60).cast("string"), 2, "0")
        for unit in (3600, 60, 1)
    )
    return concat(hour, lit(":"), minute, lit(":"), second)


def utc_day_start(date: dt.date) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_micros(lit((date - EPOCH_DATE).days * DAY))


def in_date_range(timestamp: Column, start_date: dt.date, end_date: dt.date) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range, in a form that allows predicate pushdown."""
    return (timestamp >= utc_day_start(start_date)) & (
        timestamp < utc_day_start(end_date + dt.timedelta(days=1))
    )


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add microseconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def sample_time(first_sample_at: Column, sample_index: Column, fs: Column) -> Column:
    """Compute a sample's timestamp at a sampling rate of ``fs`` Hz, rounded half up to the microsecond."""
    sampling_rate = fs.cast("long")
    return add_micros(
        first_sample_at,
        floor_div(sample_index * (2 * SECOND) + sampling_rate, 2 * sampling_rate),
    )


def first_sample_index_from(
    timestamp: Column, first_sample_at: Column, fs: Column
) -> Column:
    """Return the index of the first sample whose ``sample_time`` is at or after ``timestamp``."""
    elapsed_micros = unix_micros(timestamp) - unix_micros(first_sample_at)
    return -floor_div(fs * (1 - 2 * elapsed_micros), 2 * SECOND)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no zone. Return null for invalid input.

    The patterns reject values that a plain cast would accept, such as a bare year or a time without a date. Nearly
    all inputs use the full extended format with a zone; other formats are normalized to it before casting.
    """
    with_separators = regexp_replace(text, _ISO_ANY_FORM, r"$1-$2-$3T$4:$5:$6.$7\0$8")
    normalized = regexp_replace(
        regexp_replace(with_separators, ":(?=[:.])", ":00"), r"\.\d++\z", "$0Z"
    )
    with_zone = when(text.rlike(rf"{_ISO_DATE_TIME}{_ISO_ZONE}\z"), text).when(
        text.rlike(_ISO_ANY_FORM), normalized
    )
    return with_zone.try_cast("timestamp")
