"""Timezone-naive date and time functions.

Readings have no time zone and every day has 24 hours. ``date_trunc``, ``timestampdiff`` and
``date_format`` convert through the session time zone and shift times that fall in a daylight
saving gap, so the library uses these functions instead.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    month,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    trunc,
    unix_date,
    when,
    year,
)

ColumnOrName = Column | str

# An extract covers whole days unless times are specified.
DAY_START = "00:00"
DAY_END = "23:59"

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"


def _to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return when(_to_column(text).rlike(rf"\A(?:{pattern})\z"), _to_column(text))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null if it is invalid."""
    return null_unless_matches(text, DATE_PATTERN).try_cast("date")


def parse_timestamp(text: ColumnOrName, seconds: bool) -> Column:
    """Parse strict ``YYYY-MM-DD HH:MM`` (plus ``:SS`` if ``seconds``); return null if invalid."""
    pattern = f"{DATE_PATTERN} {TIME_PATTERN}" + (":[0-5][0-9]" if seconds else "")
    return null_unless_matches(text, pattern).try_cast("timestamp_ntz")


def timestamp_ntz_literal(value: date | str) -> Column:
    """Return a date or timestamp as a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def minutes(count: int) -> Column:
    """Return an interval literal of ``count`` minutes."""
    return expr(f"INTERVAL {count:d} MINUTES")


def hours(count: int) -> Column:
    """Return an interval literal of ``count`` hours."""
    return minutes(60 * count)


def interval_to_seconds(interval: ColumnOrName) -> Column:
    """Convert the interval between two timestamps to fractional seconds."""
    return _to_column(interval).cast("decimal(20,6)").cast("double")


def day_of(ts: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return _to_column(ts).cast("date")


def midnight(day: ColumnOrName) -> Column:
    """Return the timestamp at the start of a day."""
    return _to_column(day).cast("timestamp_ntz")


def month_start(ts: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(ts), "month")


def epoch_hour(ts: ColumnOrName) -> Column:
    """Return the number of whole wall-clock hours since 1970-01-01."""
    return unix_date(day_of(ts)).cast("bigint") * 24 + F.hour(ts)


def epoch_minute(ts: ColumnOrName) -> Column:
    """Return the number of whole wall-clock minutes since 1970-01-01."""
    return epoch_hour(ts) * 60 + F.minute(ts)


def hour_start(epoch_hours: ColumnOrName) -> Column:
    """Return the start timestamp of an :func:`epoch_hour` value."""
    return timestamp_ntz_literal("1970-01-01") + _to_column(epoch_hours).cast(
        "interval hour"
    )


def epoch_hour_to_date(epoch_hours: ColumnOrName) -> Column:
    """Return the date of an :func:`epoch_hour` value."""
    return date_from_unix_date(floor(_to_column(epoch_hours) / 24).cast("int"))


def hour_of_day(epoch_hours: ColumnOrName) -> Column:
    """Return the hour of day (0-23) of an :func:`epoch_hour` value."""
    return pmod(_to_column(epoch_hours), lit(24)).cast("int")


def month_bounds(start: ColumnOrName) -> Column:
    """Return the one-month period from ``start`` as an inclusive ``struct(date_from, date_to)``."""
    end = date_sub(add_months(start, 1), 1)
    return struct(_to_column(start).alias("date_from"), end.alias("date_to"))


def months_covering(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return an array of month start dates covering ``first`` through ``last``, inclusive."""
    start, end = month_start(first), month_start(last)
    month_diff = (year(end) - year(start)) * 12 + month(end) - month(start)
    return transform(
        sequence(lit(0), month_diff), lambda offset: add_months(start, offset)
    )


def span_start(day: ColumnOrName, time: ColumnOrName) -> Column:
    """Return the inclusive lower bound of a range that starts on ``day`` at ``HH:MM``."""
    hour, minute = (substring(time, pos, 2).cast("int") for pos in (1, 4))
    return midnight(day) + (hour * 60 + minute).cast("interval minute")


def span_end(day: ColumnOrName, time: ColumnOrName) -> Column:
    """Return the exclusive upper bound of a range whose last minute is ``HH:MM`` on ``day``."""
    return span_start(day, time) + minutes(1)
