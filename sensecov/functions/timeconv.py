"""Epochs, instants and local wall-clock time.

All conversions are independent of ``spark.sql.session.timeZone``: instants
are built from integral microseconds, and local time is derived with an
explicit zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def seconds_to_instant(col: Column) -> Column:
    """Epoch seconds (possibly fractional) to an instant, rounded to the microsecond."""
    micros = F.round(col.cast("double") * F.lit(1_000_000.0)).try_cast("bigint")
    return F.timestamp_micros(micros)


def millis_to_instant(col: Column) -> Column:
    """Epoch milliseconds to an instant."""
    return F.timestamp_millis(col.try_cast("bigint"))


def local_wallclock(ts: Column, tz: str) -> Column:
    """The wall-clock time of instant ``ts`` in zone ``tz``, as timestamp_ntz."""
    local_micros = F.unix_micros(F.from_utc_timestamp(ts, F.lit(tz)))
    return F.timestamp_add("MICROSECOND", local_micros, _epoch_ntz())


def local_day(ts: Column, tz: str) -> Column:
    """The calendar date of instant ``ts`` in zone ``tz``."""
    return F.to_date(local_wallclock(ts, tz))
