"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def as_utc(moment: datetime) -> datetime:
    """Convert `moment` to UTC, treating a naive datetime as already in UTC."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def instant(moment: datetime) -> Column:
    """Return `moment` as a timestamp literal."""
    return F.timestamp_micros(
        F.lit((as_utc(moment) - _EPOCH) // timedelta(microseconds=1))
    )


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(utc_day_sql(column))


def utc_day_sql(column: str) -> str:
    """Return the SQL expression for `utc_day`."""
    return f"date_from_unix_date(int({_floor_micros_sql(column, _DAY_MICROS)} div {_DAY_MICROS}))"


def utc_hour(column: str) -> Column:
    """Truncate a timestamp column to the start of its UTC hour."""
    return F.expr(f"timestamp_micros({_floor_micros_sql(column, _HOUR_MICROS)})")


def _floor_micros_sql(column: str, interval_micros: int) -> str:
    return f"(unix_micros({column}) - pmod(unix_micros({column}), {interval_micros}))"
