"""Time expressions for the platform's text stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'Www Mmm dd HH:mm:ss +hhmm yyyy', the platform's created_at form.
PLATFORM_FORM = r"^[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_platform_time(text) -> Column:
    """Read ``Mon Mar 04 00:00:07 +0200 2024`` as the instant it denotes.

    The weekday is not checked; any other form (ISO text included) gives NULL.
    """
    c = _col(text)
    return F.when(c.rlike(PLATFORM_FORM),
                  F.try_to_timestamp(F.substring(c, 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy")))


def parse_iso_instant(text) -> Column:
    """Read ISO-8601 text such as ``2024-03-04T07:49:13.000Z`` (UTC if no zone)."""
    return _col(text).try_cast("timestamp")


def parse_loose_stamp(text) -> Column:
    """Read ``2024-3-4 8:05:09`` style wall-clock text (1- or 2-digit fields)."""
    c = _col(text)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"),
                  F.try_to_timestamp(c, F.lit("yyyy-M-d H:m:s")))


def print_second(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def shift_hours(ts, hours: int) -> Column:
    """A timestamp moved by a fixed number of hours."""
    return _col(ts) + F.make_dt_interval(hours=F.lit(hours))


def epoch_millis_to_ts(text) -> Column:
    """Epoch milliseconds (number or text) as a timestamp."""
    return F.timestamp_millis(_col(text).try_cast("bigint"))


def whole_seconds_between(later, earlier) -> Column:
    """``later - earlier`` in whole seconds, rounded toward zero."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (micros / F.lit(1_000_000)).cast("bigint")
