"""UTC timestamp arithmetic that is independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, lit, minute, pmod, unix_date

# Refresh slots start at 00:00 and 12:00 in Asia/Taipei, which is 16:00 and 04:00 UTC.
_SLOT_MINUTES = 12 * 60
_FIRST_SLOT_MINUTE = 4 * 60


def date_literal(day: datetime.date) -> Column:
    return lit(day.isoformat()).cast("date")


def timestamp_literal(timestamp: datetime.datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(datetime.UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_epoch_minute(timestamp: Column) -> Column:
    """Convert ``timestamp`` to whole minutes since the Unix epoch."""
    epoch_day = unix_date(timestamp.cast("date")).cast("bigint")
    return (epoch_day * 24 + hour(timestamp)) * 60 + minute(timestamp)


def from_epoch_minute(epoch_minute: Column) -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL 1 MINUTE") * epoch_minute


def slot_start(timestamp: Column) -> Column:
    """Return the start of the twelve-hour refresh slot containing ``timestamp``."""
    epoch_minute = to_epoch_minute(timestamp)
    return from_epoch_minute(
        epoch_minute - pmod(epoch_minute - _FIRST_SLOT_MINUTE, _SLOT_MINUTES)
    )
