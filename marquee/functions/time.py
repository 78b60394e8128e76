"""UTC calendar arithmetic that does not depend on the session time zone.

``date_trunc`` and ``to_date`` follow ``spark.sql.session.timeZone``; these
helpers work on epoch microseconds, so an hour or a day is always the UTC
one, whatever zone the session uses for display.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000


def _truncate(ts: Column, unit_micros: int) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(F.floor(micros / F.lit(unit_micros)).cast("bigint") * F.lit(unit_micros))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return _truncate(ts, _MICROS_PER_HOUR)


def utc_minute(ts: Column) -> Column:
    """Start of the minute holding ``ts``."""
    return _truncate(ts, _MICROS_PER_MINUTE)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of the UTC day (0-23) holding ``ts``."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3_600)), F.lit(24)).cast("int")
