"""Window, date and time-of-day expressions, epoch-based to be independent of session time zone."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MINUTES_PER_DAY = DAY // MINUTE

WINDOW_SECONDS = 5 * MINUTE
SLACK_SECONDS = 5

# Dayparts as (start hour, exclusive end hour). All other hours are off-peak.
DAYPARTS = {
    "morning commute": (7, 10),
    "midday": (11, 14),
    "evening": (17, 20),
    "nightlife": (20, 23),
    "late night": (23, 2),
}
OFF_PEAK = "off-peak"

_MICROS_PER_SECOND = 1_000_000


def _floor_micros(ts: str, seconds: int) -> str:
    return (
        f"(unix_micros({ts}) - pmod(unix_micros({ts}), {seconds * _MICROS_PER_SECOND}))"
    )


def period_number(ts: str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` between the epoch and ``ts``."""
    return expr(f"{_floor_micros(ts, seconds)} div {seconds * _MICROS_PER_SECOND}")


def window_start(ts: str, seconds: int = WINDOW_SECONDS) -> Column:
    """Return the start of the half-open, epoch-aligned tumbling window containing ``ts``."""
    return expr(f"timestamp_micros({_floor_micros(ts, seconds)})")


def window_end(ts: str, seconds: int = WINDOW_SECONDS) -> Column:
    """Return the exclusive end of the window containing ``ts``."""
    return expr(
        f"timestamp_micros({_floor_micros(ts, seconds)} + {seconds * _MICROS_PER_SECOND})"
    )


def window_time(ts: str, seconds: int = WINDOW_SECONDS) -> Column:
    """Return the last millisecond of the window containing ``ts``, the window key in all tables."""
    return expr(
        f"timestamp_micros({_floor_micros(ts, seconds)} + {seconds * _MICROS_PER_SECOND - 1000})"
    )


def add_seconds(ts: str, seconds: int) -> Column:
    """Shift ``ts`` by an exact number of seconds."""
    return expr(f"timestamp_micros(unix_micros({ts}) + {seconds * _MICROS_PER_SECOND})")


def utc_date(ts: str) -> Column:
    """Return the UTC calendar date of ``ts``."""
    return expr(
        f"date_from_unix_date(int({_floor_micros(ts, DAY)} div {DAY * _MICROS_PER_SECOND}))"
    )


def minute_of_day(ts: str) -> Column:
    """Return the whole minutes since UTC midnight, 0 to 1439."""
    return expr(
        f"int(pmod(unix_micros({ts}), {DAY * _MICROS_PER_SECOND}) div {MINUTE * _MICROS_PER_SECOND})"
    )


def hour_of_day(ts: str) -> Column:
    """Return the UTC hour, 0 to 23."""
    return expr(
        f"int(pmod(unix_micros({ts}), {DAY * _MICROS_PER_SECOND}) div {HOUR * _MICROS_PER_SECOND})"
    )


def format_time_12h(minute: str) -> Column:
    """Format a minute of the day as 12-hour time, e.g. ``4:59 PM``."""
    return expr(
        f"format_string('%d:%02d %s', ({minute} div 60 + 11) % 12 + 1, {minute} % 60,"
        f" if({minute} < 720, 'AM', 'PM'))"
    )


def format_time_24h(minute: str) -> Column:
    """Format a minute of the day as 24-hour time, e.g. ``16:59``."""
    return expr(f"format_string('%02d:%02d', {minute} div 60, {minute} % 60)")


def time_zone_or_utc(spark: SparkSession, zone_id: str) -> Column:
    """Return the IANA time zone ``zone_id``, or UTC if it is null or unknown to Spark's JVM."""
    available_ids = getattr(spark._jvm, "java.time.ZoneId").getAvailableZoneIds()
    joined_ids = getattr(spark._jvm, "java.lang.String").join("', '", available_ids)
    return expr(f"if({zone_id} IN ('{joined_ids}'), {zone_id}, 'UTC')")


def daypart(hour: str) -> Column:
    """Return the name of the daypart containing ``hour``."""
    return _lookup_by_hour(hour, [_get_daypart_name(h) for h in range(24)])


def daypart_with_hours(hour: str) -> Column:
    """Return the daypart with its time range, e.g. ``midday hours (11:00 AM - 2:00 PM)``."""
    return _lookup_by_hour(
        hour, [_format_daypart_hours(_get_daypart_name(h)) for h in range(24)]
    )


def _get_daypart_name(hour: int) -> str:
    for name, (start, end) in DAYPARTS.items():
        if (hour - start) % 24 < (end - start) % 24:
            return name
    return OFF_PEAK


def _format_daypart_hours(name: str) -> str:
    if name not in DAYPARTS:
        return f"{name} hours"
    bounds = (
        f"{(hour + 11) % 12 + 1}:00 {'AM' if hour < 12 else 'PM'}"
        for hour in DAYPARTS[name]
    )
    return f"{name} hours ({' - '.join(bounds)})"


def _lookup_by_hour(hour: str, labels: list[str]) -> Column:
    quoted_labels = ", ".join(f"'{label}'" for label in labels)
    return expr(f"array({quoted_labels})[int({hour})]")
