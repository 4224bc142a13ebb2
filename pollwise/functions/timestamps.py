"""Stamp parsing and formatting that never depends on the session time zone.

Stamps are stored as ISO-8601 text of mixed precision and zones. Every
function here works on the epoch value of an instant (or on a zone-free
TIMESTAMP_NTZ wall clock derived from it), so the answer is the same whatever
``spark.sql.session.timeZone`` or the host zone is.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T' or space, time with 0 to 6 fraction digits,
# then an offset (+hh:mm / -hh:mm), 'Z', or nothing (meaning UTC).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# The stored stamp format: six fraction digits, dropped when all zero, and +00:00.
_WALL_CLOCK_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_stamp(text: Column | str) -> Column:
    """ISO-8601 text -> UTC instant (TIMESTAMP); null for null or invalid text.

    Offsets and ``Z`` convert to UTC; text without a zone is read as UTC, not
    in the session zone. Impossible dates (2026-02-30T25:00) give null.
    """
    text = _col(text)
    # Once the text has the strict shape, a zone is present exactly when it
    # ends in 'Z' or its sixth character from the end is the offset sign.
    has_zone = F.endswith(text, F.lit("Z")) | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))


def floor_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``, by epoch arithmetic (zone-free)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_wall_clock(ts: Column | str) -> Column:
    """The instant's UTC wall-clock time as a zone-free TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def zone_wall_clock(ts: Column | str, zone: str) -> Column:
    """The instant's wall-clock time in ``zone`` (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def format_stamp(ts: Column | str) -> Column:
    """UTC instant -> ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``; fraction left out when zero."""
    text = F.date_format(utc_wall_clock(ts), _WALL_CLOCK_FORMAT)
    return F.concat(F.regexp_replace(text, r"\.000000$", ""), F.lit("+00:00"))


def format_in_zone(ts: Column | str, zone: str, pattern: str) -> Column:
    """Render an instant in ``zone`` with a datetime pattern."""
    return F.date_format(zone_wall_clock(ts, zone), pattern)


def to_utc_datetime(value: str | datetime) -> datetime:
    """Python-side: ISO text or datetime -> aware UTC datetime (naive means UTC)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def epoch_micros(value: str | datetime) -> int:
    """Exact microseconds since the epoch of an instant given as text or datetime."""
    dt = to_utc_datetime(value)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_literal(value: str | datetime) -> Column:
    """A TIMESTAMP literal for an instant, exact to the microsecond, zone-free."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))
