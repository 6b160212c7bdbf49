"""Arithmetic on dates and timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc`, `date_format` and `timestampdiff` convert a `timestamp_ntz` using the
session time zone, which shifts values around daylight-saving transitions. These expressions
avoid that conversion, so results do not depend on the session time zone.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(ts: Column) -> Column:
    """Return the date part of a timestamp."""
    return ts.cast("date")


def format_date(value: Column) -> Column:
    """Format a date or timestamp as `YYYY-MM-DD`."""
    return day_of(value).cast("string")


def format_month(value: Column) -> Column:
    """Format a date or timestamp as `YYYY-MM`."""
    date_str = format_date(value)
    return F.left(date_str, F.length(date_str) - len("-DD"))


def start_of_day(value: Column) -> Column:
    """Truncate a date or timestamp to midnight, as a `timestamp_ntz`."""
    return day_of(value).cast("timestamp_ntz")


def at_time_of_day(day: Column, time_of_day: time) -> Column:
    """Combine `day` and `time_of_day` into a timestamp."""
    return start_of_day(day) + F.expr(
        f"INTERVAL '{time_of_day.isoformat()}' HOUR TO SECOND"
    )


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def micros_between(start: Column, end: Column) -> Column:
    """Return the signed number of whole microseconds from `start` to `end`."""
    return F.call_function(
        "div", end - start, interval_literal(timedelta(microseconds=1))
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed fractional hours from `start` to `end`, or null if either is null."""
    return micros_between(start, end) / MICROS_PER_HOUR


def epoch_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(_EPOCH), ts)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return (
        timestamp_literal(_EPOCH) + interval_literal(timedelta(microseconds=1)) * micros
    )


def micros_after_time(ts: Column, time_of_day: time) -> Column:
    """Return the microseconds from `time_of_day` to `ts` on the same day; negative if earlier."""
    return micros_between(at_time_of_day(ts, time_of_day), ts)


def format_time_of_day(ts: Column) -> Column:
    """Format the time of day as `HH:MM:SS.ffffff`, which sorts chronologically."""
    time_str = F.substring_index(ts.cast("string"), " ", -1)
    padding = F.when(time_str.contains("."), "0").otherwise(".000000")
    return F.rpad(time_str, len("HH:MM:SS.ffffff"), padding)


def epoch_hour(ts: Column) -> Column:
    """Convert `ts` to whole hours since the Unix epoch; consecutive hours differ by one."""
    return F.unix_date(day_of(ts)).cast("bigint") * 24 + F.hour(ts)


def from_epoch_hour(hours: Column) -> Column:
    """Convert an `epoch_hour` value to the timestamp at the start of that hour."""
    return timestamp_literal(_EPOCH) + interval_literal(timedelta(hours=1)) * hours


def in_month(column: Column, month: str) -> Column:
    """Check whether a date is in the `YYYY-MM` month, using a range to allow predicate pushdown."""
    month_start = F.lit(date.fromisoformat(f"{month}-01"))
    return (column >= month_start) & (column < F.add_months(month_start, 1))


def between_symmetric(column: Column, bound_a: Column, bound_b: Column) -> Column:
    """Check an inclusive range with bounds in either order. A null bound matches nothing."""
    return column.between(bound_a, bound_b) | column.between(bound_b, bound_a)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict `YYYY-MM-DD` date from year 1 onwards; return null for anything else."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def mean_hours(total_micros: Column, count: Column) -> Column:
    """Return the mean duration in hours, rounded half-even to two places; null if `count` is 0.

    Uses integer division to distinguish exact ties from values close to a tie.
    """
    half_step = F.nullif(count, F.lit(0)).cast("decimal(19,0)") * (
        MICROS_PER_HOUR // 200
    )
    # A non-zero remainder breaks a rounding tie in the direction of its sign.
    half_steps = (
        F.call_function("div", total_micros, half_step)
        + F.sign(total_micros % half_step) / 2
    )
    return F.rint(half_steps / 2).cast("bigint") / 100
