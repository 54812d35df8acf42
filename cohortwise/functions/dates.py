"""Column expressions for dates, timestamps and ages. Days, months and years are always in UTC."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.functions import ColumnOrName

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
DAYS_PER_YEAR = 365

# In both patterns, group 1 captures the value without its time zone.
_DATE_PATTERN = r"\A(?!0000)(\d{4}(?:-\d\d){0,2})\z"
_INSTANT_PATTERN = (
    r"\A(?!0000)"
    r"(\d{4}-\d\d-\d\dT\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?|\d{4}(?:-\d\d){0,2}\z)"
    r"(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def _extract_first_match(text: ColumnOrName, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def _pad_partial_date(partial_date: Column, template: str) -> Column:
    """Right-pad ``partial_date`` with the remaining characters of ``template``."""
    return F.concat(partial_date, F.substr(F.lit(template), F.length(partial_date) + 1))


def parse_date(text: ColumnOrName) -> Column:
    """Parse YYYY, YYYY-MM or YYYY-MM-DD. A missing month or day defaults to 1; invalid input returns null."""
    return _pad_partial_date(
        _extract_first_match(text, _DATE_PATTERN), "0001-01-01"
    ).try_cast("date")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse a year, year-month, date or ISO 8601 datetime as a timestamp; invalid input returns null.

    Missing components default to their minimum, and the time zone defaults to UTC.
    """
    local_datetime = _extract_first_match(text, _INSTANT_PATTERN)
    # The substring only includes the appended Z when the input has no time zone.
    zone = F.substr(
        F.concat(text, F.lit("Z")),
        F.length(local_datetime) + 1,
        F.greatest(F.length(text) - F.length(local_datetime), F.lit(1)),
    )
    return F.concat(
        _pad_partial_date(local_datetime, "0001-01-01T00:00:00"), zone
    ).try_cast("timestamp")


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Return the number of days from 1970-01-01 to a timestamp's UTC date."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(timestamp))


def utc_year(timestamp: ColumnOrName) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def utc_midnight(date_col: ColumnOrName) -> Column:
    """Convert a date to a timestamp at 00:00 UTC."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)


def age_on(birth_date: ColumnOrName, as_of: Column | date | None = None) -> Column:
    """Compute age in completed 365-day years at ``as_of`` (default: today). Negative for a later birth date."""
    end_date = utc_date(F.current_timestamp()) if as_of is None else F.lit(as_of)
    return F.floor(F.datediff(end_date, birth_date) / DAYS_PER_YEAR)
