"""Parse a dispatch agent's free-text responses into an action log, and audit them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbwatch.functions import clock, reports
from kerbwatch.functions.strict_json import items, parse_object, scalar
from kerbwatch.operators.alerts import filter_surge_alerts
from kerbwatch.operators.dispatch import ACTION, CRITICAL_BATTERY, DELIVERED_STATUSES
from kerbwatch.sources.schemas import AGENT_ACTION, WINDOW_KEY


def with_response_sections(calls: DataFrame) -> DataFrame:
    """Add ``ops_summary``, ``dispatch_json`` and ``api_response``, extracted from ``response``."""
    return calls.withColumns(reports.extract_sections("response"))


def latest_per_zone(calls: DataFrame) -> DataFrame:
    """Return each zone's action for its latest window, with its total number of ``actions``."""
    fields = ", ".join(name for name in calls.columns if name != "zone")
    zone_summary = calls.groupBy("zone").agg(
        expr(f"max_by(struct({fields}), struct(window_time, call_id)) AS latest"),
        expr("count(*) AS actions"),
    )
    latest = with_response_sections(
        zone_summary.selectExpr("zone", "latest.*", "actions")
    )
    return latest.selectExpr(
        "zone", *(name for name in AGENT_ACTION if name != "zone"), "actions"
    )


def audit_rules(calls: DataFrame, alerts: DataFrame) -> DataFrame:
    """Check each call's request against the dispatch rules; null if a rule can't be evaluated."""
    keys = [
        "action",
        "zone",
        "estimated_swaps_needed",
        "crews",
        "move_tasks_suppressed",
    ]
    parsed = with_response_sections(calls).withColumn(
        "request", parse_object("dispatch_json", keys)
    )
    requests = parsed.selectExpr(
        "call_id",
        "alert_id",
        "ops_summary IS NOT NULL AND dispatch_json IS NOT NULL AND api_response IS NOT NULL"
        " AS has_sections",
        "request IS NOT NULL AS json_valid",
        f"{scalar('request.action', 'string')} AS sent_action",
        f"{scalar('request.zone', 'string')} AS sent_zone",
        f"{scalar('request.estimated_swaps_needed', 'double')} AS sent_swaps",
        f"{scalar('request.move_tasks_suppressed', 'boolean')} AS sent_suppression",
        f"array_size({items('request.crews')}) AS sent_crews",
    )
    expected_swaps = "unique_vehicles * (100L - avg_battery_level) / 100"
    rules = {
        "action_ok": f"sent_action = '{ACTION}'",
        "zone_ok": "sent_zone = zone",
        "swaps_ok": f"sent_swaps BETWEEN floor({expected_swaps}) AND ceil({expected_swaps})",
        "moves_ok": "event_confirmed IS NOT TRUE OR sent_suppression",
        "crews_ok": f"avg_battery_level >= {CRITICAL_BATTERY} OR sent_crews > 0",
    }
    return requests.join(
        alerts.selectExpr("*", "true AS known"), "alert_id", "left"
    ).selectExpr(
        "call_id",
        "has_sections",
        "json_valid",
        *(
            f"if(json_valid AND known, ({rule}) IS TRUE, NULL) AS {name}"
            for name, rule in rules.items()
        ),
    )


def summarize_crew_load(calls: DataFrame, crews: DataFrame) -> DataFrame:
    """Count each crew's total and out-of-zone dispatches, and flag whether it is on the roster."""
    parsed = with_response_sections(calls).withColumn(
        "request", parse_object("dispatch_json", ["crews"])
    )
    crew_id = scalar("try_variant_get(crew, '$.crew_id')", "string")
    dispatches = parsed.selectExpr(
        *WINDOW_KEY,
        f"explode(array_distinct(transform({items('request.crews')}, crew -> {crew_id}))) crew_id",
    )
    dispatch_counts = (
        dispatches.filter("crew_id IS NOT NULL").groupBy("crew_id", *WINDOW_KEY).count()
    )
    roster = crews.selectExpr("crew_id", "zone AS home_zone", "true AS listed")
    return (
        dispatch_counts.join(roster, "crew_id", "left")
        .groupBy("crew_id")
        .agg(
            expr("sum(count) AS calls"),
            expr("count(*) AS surges"),
            expr("max(window_time) AS last_window_time"),
            expr("bool_or(listed IS TRUE) AS on_roster"),
            expr("sum(count * int(zone != home_zone)) AS out_of_zone"),
        )
    )


def find_undelivered_surges(alerts: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the surges with no call showing that the dispatch service accepted a request."""
    parsed = with_response_sections(calls).withColumn(
        "reply", parse_object("api_response", ["status"])
    )
    attempts = parsed.groupBy(*WINDOW_KEY).agg(
        expr("count(*) AS calls"),
        expr("max(call_id) AS last_call_id"),
        expr("max_by(api_response, call_id) AS last_reply"),
        expr(
            f"bool_or({scalar('reply.status', 'string')} IN {DELIVERED_STATUSES}) AS delivered"
        ),
    )
    surges = (
        filter_surge_alerts(alerts)
        .groupBy(*WINDOW_KEY)
        .agg(expr("min(alert_id) AS alert_id"))
    )
    undelivered_surges = surges.join(attempts, WINDOW_KEY, "left").filter(
        "delivered IS NOT TRUE"
    )
    return undelivered_surges.fillna({"calls": 0}).drop("delivered")


def compute_response_latencies(
    alerts: DataFrame, calls: DataFrame, limit_seconds: int = clock.HOUR
) -> DataFrame:
    """Compute the latency of responses within ``limit_seconds`` of their surge (batch or stream)."""
    surges = filter_surge_alerts(alerts).selectExpr(
        "alert_id AS surge_id",
        *WINDOW_KEY,
        f"avg_battery_level < {CRITICAL_BATTERY} is_critical",
    )
    join_condition = expr(
        "alert_id = surge_id AND ended_ts >= window_time"
        f" AND ended_ts <= window_time + INTERVAL {limit_seconds} SECONDS"
    )
    matched_calls = calls.selectExpr("call_id", "alert_id", "ended_ts").join(
        surges, join_condition
    )
    return matched_calls.selectExpr(
        "call_id",
        "alert_id",
        *WINDOW_KEY,
        "(unix_micros(ended_ts) - unix_micros(window_time)) div 1000 AS latency_ms",
        f"latency_ms < {clock.MINUTE * 1000} AS within_minute",
        "is_critical",
    )
