"""Column expressions that extract the event name, attendance and time ranges from event notes."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from kerbwatch.functions.clock import MINUTES_PER_DAY

_TIME_PATTERN = r"(?<!\d)(1[0-2]|[1-9]):([0-5]\d) (AM|PM)"
_TIME_RANGE_PATTERN = rf"{_TIME_PATTERN}(?: and | to | - |-){_TIME_PATTERN}"
_GROUPED_NUMBER_PATTERN = r"(?<!\d)\d{1,3}(?:,\d{3})+(?!\d)"
_HEADING_PATTERN = r"\A# ([^\r\n]*)"


def event_name(text: str, fallback: str) -> Column:
    """Extract the heading on the first line of ``text``, or use ``fallback`` if there is none."""
    heading = f"regexp_extract({text}, r'{_HEADING_PATTERN}', 1)"
    return expr(f"if(startswith({text}, '# '), {heading}, {fallback})")


def extract_attendance(text: str) -> Column:
    """Extract the first comma-grouped number, e.g. 12,400; null if absent or on overflow."""
    number = f"regexp_extract({text}, r'{_GROUPED_NUMBER_PATTERN}', 0)"
    return expr(f"try_cast(replace({number}, ',') AS bigint)")


def extract_time_ranges(text: str) -> Column:
    """Extract the time ranges in ``text``, left to right, as (start_minute, end_minute) structs."""

    def build_minute_sql(first_group: int) -> str:
        hours, minutes, am_pm = (
            f"regexp_extract(found, r'{_TIME_RANGE_PATTERN}', {first_group + offset})"
            for offset in range(3)
        )
        return f"int({hours}) % 12 * 60 + int({minutes}) + if({am_pm} = 'PM', 720, 0)"

    return expr(
        f"""transform(
            regexp_extract_all({text}, r'{_TIME_RANGE_PATTERN}', 0),
            found -> struct({build_minute_sql(1)} AS start_minute, {build_minute_sql(4)} AS end_minute))"""
    )


def _contains_minute_sql(span: str, minute: str) -> str:
    elapsed = f"pmod({minute} - {span}.start_minute, {MINUTES_PER_DAY})"
    return (
        f"{elapsed} < pmod({span}.end_minute - {span}.start_minute, {MINUTES_PER_DAY})"
    )


def contains_minute(span: str, minute: str) -> Column:
    """Check whether a minute of the day is in an end-exclusive range that may cross midnight."""
    return expr(_contains_minute_sql(span, minute))


def first_active_event(events: str, minute: str) -> Column:
    """Return the first event active at ``minute``, along with its first matching time range.

    ``events`` is an array of structs with ``event_name``, ``attendance`` and ``ranges``.
    """
    return expr(f"""get(filter(
            transform({events}, event -> struct(
                event.event_name AS event_name,
                event.attendance AS attendance,
                get(filter(event.ranges, span -> {_contains_minute_sql("span", minute)}), 0) AS span)),
            event -> event.span IS NOT NULL), 0)""")


def to_disjoint_ranges(ranges: str) -> Column:
    """Split ``ranges`` into disjoint ranges that cover the same minutes and never cross midnight."""
    boundaries = f"concat({ranges}.start_minute, {ranges}.end_minute, array(0, {MINUTES_PER_DAY}))"
    return expr(
        f"""filter(
            flatten(transform(
                array(sort_array(array_distinct({boundaries}))),
                cuts -> transform(
                    slice(cuts, 2, size(cuts) - 1),
                    (cut, i) -> struct(cuts[i] AS start_minute, cut AS end_minute)))),
            piece -> exists({ranges}, span -> {_contains_minute_sql("span", "piece.start_minute")}))"""
    )
