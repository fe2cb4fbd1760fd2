"""Text templates and formatters for surges. The functions expect the standard surge columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull, size, when

from kerbwatch.functions import clock
from kerbwatch.functions.text import format_template

# Search query and description templates. Stored vectors and scores depend on the exact wording.
QUESTION_TEMPLATE = (
    "Massive scooter dropoff surge detected in {zone} at {time}. What events, games, concerts are"
    " happening in {zone} that would cause mass arrival of people?"
)
DESCRIPTION_TEMPLATE = (
    "Massive scooter dropoff surge detected in {zone} at {time} ({time_24h}) during {period}."
    " Expected: {expected} dropoffs, Actual: {actual} dropoffs (+{uplift}%). Average battery level"
    " of parked scooters: {battery}%. What events, games, concerts, or gatherings are happening in"
    " {zone} that would cause a mass arrival of people?"
)

# Templates for the LLM prompt that asks for a surge's cause.
HIT_TEMPLATE = "Document %d (Score: %.6f):\nSource: %s\n%s\n\n"
PROMPT_TEMPLATE = (
    "Work out why scooters are piling up, using only the documents below. In one or two sentences,"
    " name the events that are active at the surge time, with their attendance and time ranges, and"
    " mention that the average battery level is {battery}%.\n\n"
    "USER QUERY: {description}\n\n"
    "RETRIEVED DOCUMENTS:\n{context}"
    "Provide only the reason, no additional text."
)

_EVENT_FOUND_TEMPLATE = "The surge coincides with {name}{crowd}, from {start} to {end}."
_NO_EVENT_MESSAGE = "No event was found that is running at this time."
_NO_DOCUMENTS_MESSAGE = "No documents were retrieved, so the cause is still unknown."
_REASON_TEMPLATE = (
    "{cause} The parked scooters have an average battery level of {battery}%."
)


def format_question(minute_of_day: str) -> Column:
    """Format the search query for a surge at ``minute_of_day``."""
    return format_template(
        QUESTION_TEMPLATE, zone="zone", time=clock.format_time_12h(minute_of_day)
    )


def uplift_pct(whole_multiples: bool = False) -> Column:
    """Return the percentage uplift over the forecast; null if the forecast is null or zero.

    With ``whole_multiples`` the ratio is truncated first, so 41 against 3 gives 1200, not 1266.7.
    """
    excess = "(dropoff_count - expected_dropoffs)"
    forecast = "nullif(expected_dropoffs, 0)"
    if whole_multiples:
        return expr(f"100D * ({excess} div {forecast})")
    return expr(f"round(100D * {excess} / {forecast}, 1)")


def format_description(minute_of_day: str, uplift: str) -> Column:
    """Format a surge description with its zone, time, drop-off counts and battery level."""
    return format_template(
        DESCRIPTION_TEMPLATE,
        zone="zone",
        time=clock.format_time_12h(minute_of_day),
        time_24h=clock.format_time_24h(minute_of_day),
        period=clock.daypart_with_hours(f"{minute_of_day} div 60"),
        expected=expr("coalesce(string(expected_dropoffs), 'n/a')"),
        actual="dropoff_count",
        uplift=expr(f"coalesce(string(CAST({uplift} AS decimal(38, 1))), 'n/a')"),
        battery="avg_battery_level",
    )


def context(hits: str) -> Column:
    """Format the retrieved documents as prompt context, untruncated and in rank order."""
    format_args = "hit.hit_rank, hit.score, coalesce(hit.document_id, ''), coalesce(hit.chunk, '')"
    formatted_hits = (
        f"transform({hits}, hit -> format_string('{HIT_TEMPLATE}', {format_args}))"
    )
    return expr(f"array_join({formatted_hits}, '')")


def prompt() -> Column:
    """Build the LLM prompt from the ``description`` and ``context`` columns."""
    return format_template(
        PROMPT_TEMPLATE,
        battery="avg_battery_level",
        description="description",
        context="context",
    )


def format_reason(event: str, hits: str) -> Column:
    """Format a two-sentence surge explanation from ``hits`` and their active ``event``, if any."""
    attendance = f"format_number({event}.attendance, 0)"
    event_message = format_template(
        _EVENT_FOUND_TEMPLATE,
        name=expr(f"coalesce(nullif({event}.event_name, ''), 'an unnamed event')"),
        crowd=expr(f"coalesce(' (attendance ' || {attendance} || ')', '')"),
        start=clock.format_time_12h(f"{event}.span.start_minute"),
        end=clock.format_time_12h(f"{event}.span.end_minute"),
    )
    fallback_message = when(size(hits) == 0, _NO_DOCUMENTS_MESSAGE).otherwise(
        _NO_EVENT_MESSAGE
    )
    cause = when(isnull(event), fallback_message).otherwise(event_message)
    return format_template(_REASON_TEMPLATE, cause=cause, battery="avg_battery_level")
