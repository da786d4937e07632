"""Parsing the text times that arrive in raw records and object names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 in UTC: date, 'T' or a space, time with an optional fraction, then 'Z', '+00:00' or nothing.
ISO_UTC_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|\+00:00)?\z"

# Stamp embedded in landed object names: wall-clock yyyyMMdd_HHmmss.
STAMP_FORMAT = "yyyyMMdd_HHmmss"

# Zone of the wall-clock stamps in object names.
STAMP_ZONE = "America/Los_Angeles"


def parse_iso_utc(text: Column) -> Column:
    """Timestamp of an ISO-8601 UTC text; any other text, or an impossible date, gives null."""
    date_part = F.regexp_extract(text, ISO_UTC_PATTERN, 1)
    time_part = F.regexp_extract(text, ISO_UTC_PATTERN, 2)
    explicit = F.concat(date_part, F.lit("T"), time_part, F.lit("Z"))
    return F.when(text.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(explicit))


def parse_stamp(stamp: Column) -> Column:
    """Wall-clock value of a yyyyMMdd_HHmmss stamp, kept as is (no zone conversion).

    Impossible dates and times give null.  Requires a UTC session zone.
    """
    return F.try_to_timestamp(stamp, F.lit(STAMP_FORMAT))


def wall_clock_to_utc(wall: Column, zone: str = STAMP_ZONE) -> Column:
    """The UTC instant of a wall-clock time in ``zone``.

    A repeated wall time (autumn) takes the earlier instant; a skipped one
    (spring) uses the offset in force before the change.
    """
    return F.to_utc_timestamp(wall, zone)
