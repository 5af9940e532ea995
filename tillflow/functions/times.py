"""UTC date arithmetic and ISO-8601 parsing and formatting.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions import ColumnOrName, as_column
from tillflow.functions.measures import floor_divide

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_CALENDAR_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_DATE = rf"\A{_CALENDAR_DAY}\z"
_ISO_TIME = rf"\A{_CALENDAR_DAY}T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
_BASIC_WITH_SECONDS = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"
_BASIC_WITHOUT_SECONDS = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(?!:)"
_ISO_MINUTES_LENGTH = len("2024-01-31T23:59")
_ISO_SECONDS_LENGTH = len("2024-01-31T23:59:59")
_ISO_MICROS_LENGTH = len("2024-01-31T23:59:59.999999")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamp(time: ColumnOrName, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + to_micros(offset))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / 1e6


def time_bucket(time: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `width` that contains `time`."""
    return floor_divide(F.unix_micros(time), F.lit(to_micros(width)))


def time_bucket_start(bucket: ColumnOrName, width: timedelta) -> Column:
    return F.timestamp_micros(as_column(bucket) * to_micros(width))


def utc_day(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_week(time: ColumnOrName) -> Column:
    """Return the Monday of the UTC week."""
    return F.trunc(utc_day(time), "week")


def utc_month(time: ColumnOrName) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(utc_day(time), "month")


def utc_quarter(time: ColumnOrName) -> Column:
    """Return the first day of the UTC quarter."""
    return F.trunc(utc_day(time), "quarter")


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on `day` as a literal, so that comparisons are pushed down to the Parquet scan."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def next_month(day: date) -> date:
    """Return the first day of the following month."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def in_month(time: str, day: date) -> Column:
    """Check whether `time` is in the UTC month of `day`. Unlike `utc_month`, this allows predicate pushdown."""
    return (F.col(time) >= utc_midnight(day.replace(day=1))) & (
        F.col(time) < utc_midnight(next_month(day))
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd date, returning null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input.

    A plain cast would also accept a bare year or time of day, and would default to the session time zone.
    """
    text = as_column(text)
    is_normalized = (F.substring(text, 5, 1) == "-") & ~text.contains(",")
    extended = F.regexp_replace(
        F.translate(text, ",", "."), _BASIC_WITH_SECONDS, "$1-$2-$3T$4:$5:$6"
    )
    extended = F.regexp_replace(extended, _BASIC_WITHOUT_SECONDS, "$1-$2-$3T$4:$5")
    return F.when(is_normalized, _parse_extended(text)).otherwise(
        _parse_extended(extended)
    )


def _parse_extended(text: Column) -> Column:
    """Parse the ISO-8601 extended format (dashes and colons), with a period as the decimal separator."""
    after_minutes = F.substr(text, F.lit(_ISO_MINUTES_LENGTH + 1))
    full_timestamp = F.concat(
        F.left(text, F.lit(_ISO_MINUTES_LENGTH)),
        F.when(after_minutes.startswith(":"), "").otherwise(":00"),
        after_minutes,
        F.when(after_minutes.rlike("[Z+-]"), "").otherwise("Z"),
    )
    return F.when(text.rlike(_ISO_TIME), full_timestamp.try_cast("timestamp"))


def iso_time_text(time: ColumnOrName) -> Column:
    """Format a timestamp as ISO-8601 in UTC with no offset, including six fractional digits unless all are zero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_text = F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch).cast("string")
    text = F.replace(utc_text, F.lit(" "), F.lit("T"))
    return F.when(
        F.length(text) > _ISO_SECONDS_LENGTH, F.rpad(text, _ISO_MICROS_LENGTH, "0")
    ).otherwise(text)
