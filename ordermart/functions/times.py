"""Timezone-naive date and timestamp expressions, independent of the session time zone and daylight saving time."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.values import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Match exactly YYYY-MM-DD HH:MM:SS. Year 0000 is excluded because it is not a valid calendar year.
_TIMESTAMP_REGEX = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS`` timestamp, returning null instead of raising on invalid input."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_REGEX), text.try_cast("timestamp_ntz"))


def normalize_timestamp_text(text: ColumnOrName, pattern: str) -> Column:
    """Convert text matching a Spark datetime ``pattern`` to the `parse_time` format; leave other text unchanged."""
    # Only Spark's record parsers, such as from_json, both ignore the time zone and return null instead of raising.
    json_record = F.to_json(F.struct(as_column(text).alias("time")))
    parsed = F.from_json(
        json_record, "time timestamp_ntz", {"timestampNTZFormat": pattern}
    )["time"]
    return F.coalesce(F.substring_index(parsed.cast("string"), ".", 1), text)


def timestamp_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the 24-hour periods from ``start`` to ``end``, rounding down: 23 hours gives 0, -1 hour gives -1."""
    return F.floor(elapsed_seconds(start, end) / SECONDS_PER_DAY)


def calendar_date(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(calendar_date(end), calendar_date(start))


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return F.make_timestamp_ntz(
        F.year(time),
        F.month(time),
        F.dayofmonth(time),
        F.hour(time),
        F.lit(0),
        F.lit(0),
    )


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(calendar_date(time), "month")


def year_month_key(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return an integer ``YYYYMM`` key, or 0 if the year or month is null."""
    return F.coalesce(as_column(year) * 100 + as_column(month), F.lit(0))


def month_name(month: ColumnOrName) -> Column:
    """Return the full English name for a month number."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(15)), "MMMM")
