"""Calendar expressions.  Timestamps are local wall-clock times without a
time zone (``timestamp_ntz``), so no conversion ever happens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first (weekday index 0..6).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def day_name(ts: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(ts, "EEEE")


def weekday(d: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(d)


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number, weeks starting on Monday."""
    return F.weekofyear(ts)


def month_start(ts: Column) -> Column:
    """First day of the calendar month."""
    return F.trunc(F.to_date(ts), "month")


def whole_days_between(earlier: Column, later: Column) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later``, rounded down."""
    return F.timestamp_diff("DAY", earlier, later)


def weekday_names_table(spark):
    """Seven rows: weekday (0 = Monday) and its name."""
    return spark.createDataFrame(
        list(enumerate(WEEKDAY_NAMES)), "weekday int, day_name string"
    )
