"""Time and date expressions.

Quote times are epoch microseconds; tick minutes and bar dates are UTC.
Day arithmetic is done on epoch numbers so that it does not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.schemas import DISPLAY_ZONE

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000

# A tick store minute: four-digit year, two-digit month, day, hour and minute.
TICK_MINUTE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})\z"

# Date bounds typed into the query form: yyyy/M/d, yyyy-M-d or yyyy M d
# (the space form may repeat spaces), nothing before or after.
DATE_BOUND_PATTERNS = [
    r"^(\d{4})/(\d{1,2})/(\d{1,2})\z",
    r"^(\d{4})-(\d{1,2})-(\d{1,2})\z",
    r"^(\d{4}) +(\d{1,2}) +(\d{1,2})\z",
]


def epoch_to_minute(time_us: Column) -> Column:
    """Epoch microseconds to the UTC minute that contains them (truncated, not rounded)."""
    us = time_us.cast("bigint")
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_MINUTE)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session zone."""
    us = F.unix_micros(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def minute_number(ts: Column) -> Column:
    """Whole minutes since the epoch (a BIGINT that orders like the timestamp)."""
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(MICROS_PER_MINUTE))) / F.lit(MICROS_PER_MINUTE)).cast("bigint")


def day_key(date: Column, days_back: int = 0) -> Column:
    """Zero-padded ``yyyy/MM/dd`` folder key of a date, or of a day ``days_back`` earlier."""
    d = date.cast("date")
    if days_back:
        d = F.date_sub(d, days_back)
    return F.date_format(d, "yyyy/MM/dd")


def to_local_time(ts: Column, zone: str = DISPLAY_ZONE) -> Column:
    """Wall-clock time of a UTC instant in ``zone`` (daylight saving applied), zone-less.

    Each UTC minute keeps its own row: the repeated autumn hour gives two
    instants with the same wall-clock value, never a merge.  The UTC wall
    clock is read in the session zone, which barsmith jobs pin to UTC (see
    ``barsmith.session.use_utc``).
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))


def parse_tick_minute(text: Column) -> Column:
    """A tick store minute ``yyyy-MM-dd HH:mm`` read as UTC; null unless it is a real minute."""
    parts = [F.regexp_extract(text, TICK_MINUTE_PATTERN, i).cast("int") for i in range(1, 6)]
    stamp = F.try_make_timestamp(*parts, F.lit(0).cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(text.rlike(TICK_MINUTE_PATTERN), stamp)


def parse_date_bound(text: Column) -> Column:
    """A free-text date bound to a DATE, or null when it is not a usable bound.

    Accepted forms are ``yyyy/M/d``, ``yyyy-M-d`` and ``yyyy M d`` with one or
    more spaces in the last form; month and day take one or two digits and
    must make a real calendar date.  Anything else, surrounding whitespace
    included, gives null, which callers treat as "unbounded".
    """
    result = None
    for pattern in DATE_BOUND_PATTERNS:
        y, m, d = (F.regexp_extract(text, pattern, i) for i in (1, 2, 3))
        candidate = F.try_to_date(F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")), "yyyy-MM-dd")
        branch = F.when(text.rlike(pattern), candidate)
        result = branch if result is None else F.coalesce(result, branch)
    return result


def utc_instant(value) -> Column:
    """A timestamp literal for a UTC instant (naive datetimes and strings are read as UTC)."""
    from datetime import datetime, timezone

    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))
